"""As-of joins: match each left row to the nearest right row in time with the same join key.

Both tables are unioned into one timeline per key and the nearest match is filled along it, which avoids a pairwise
join and costs a single sort. The timelines of hot keys are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, lit, struct, when

from churnwell.operators.groups import union_by_name
from churnwell.operators.ordering import with_running_aggregates
from churnwell.operators.skew import HotKeys, find_hot_keys, salted_left_join

_TIME = "_time"
_MATCH = "_match"
_IS_LEFT = "_asks"


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its time.

    Timestamp ties resolve to the greatest right row. Null keys and null times never match.
    """
    return _asof_join(left, right, key, left_time, right_time, False, hot_keys).select(
        *left.columns, f"{_MATCH}.*"
    )


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join each row to the first right row with the same key that is strictly later, by at most ``tolerance``.

    Timestamp ties resolve to the greatest right row. Null keys and null times never match.
    """
    matched = _asof_join(left, right, key, left_time, right_time, True, hot_keys)
    within_tolerance = col(_MATCH)[right_time] <= col(left_time) + tolerance
    return matched.withColumn(_MATCH, when(within_tolerance, col(_MATCH))).select(
        *left.columns, f"{_MATCH}.*"
    )


def _asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    forward: bool,
    hot_keys: HotKeys | None,
) -> DataFrame:
    payload = struct(
        right_time, *(name for name in right.columns if name not in (key, right_time))
    )
    tagged_right = right.filter(
        col(key).isNotNull() & col(right_time).isNotNull()
    ).select(
        key,
        col(right_time).alias(_TIME),
        payload.alias(_MATCH),
        lit(False).alias(_IS_LEFT),
    )
    tagged_left = left.withColumns({_TIME: col(left_time), _IS_LEFT: lit(True)})

    hot_keys = (
        find_hot_keys(key, tagged_left, tagged_right) if hot_keys is None else hot_keys
    )
    if not hot_keys:
        return _match_per_key(tagged_left, tagged_right, key, forward)
    is_hot = hot_keys.contains(key)
    return union_by_name(
        [
            _match_per_key(
                tagged_left.filter(~is_hot), tagged_right.filter(~is_hot), key, forward
            ),
            _match_skewed_keys(
                tagged_left.filter(is_hot), tagged_right.filter(is_hot), key, forward
            ),
        ]
    )


def _timeline_order(forward: bool) -> list[Column]:
    """Return a sort order that puts each right row before the left rows it can match."""
    return [desc(_TIME), desc(_IS_LEFT)] if forward else [asc(_TIME), asc(_IS_LEFT)]


def _match_per_key(
    left: DataFrame, right: DataFrame, key: str, forward: bool
) -> DataFrame:
    running_window = (
        Window.partitionBy(key)
        .orderBy(*_timeline_order(forward), _MATCH)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = union_by_name([left, right])
    return timeline.withColumn(
        _MATCH, last(_MATCH, ignorenulls=True).over(running_window)
    ).filter(_IS_LEFT)


def _match_skewed_keys(
    left: DataFrame, right: DataFrame, key: str, forward: bool
) -> DataFrame:
    """Match each distinct (key, time) once on an evenly partitioned timeline, then join the matches back.

    Heavily duplicated rows can make a single (key, time) hot as well, so that join is salted.
    """
    timeline = union_by_name([left.select(key, _TIME, _IS_LEFT).dropna(), right])
    deduped = timeline.groupBy(key, _TIME, _IS_LEFT).agg(F.max(_MATCH).alias(_MATCH))
    filled = with_running_aggregates(
        deduped, {_MATCH: F.min if forward else F.max}, _timeline_order(forward), [key]
    )
    join_key = struct(key, _TIME).alias("_instant")
    matches = filled.filter(_IS_LEFT).select(
        join_key, col(f"{_MATCH}_so_far").alias(_MATCH)
    )
    return salted_left_join(left.select("*", join_key), "_instant", matches)
