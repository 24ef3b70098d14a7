"""Apply allow and block rules to pages by host and path, without joining the pages to the rules.

Every rule that could match a URL can be derived from it: a suffix of its host labels, a prefix of its path, and
either verdict. These candidates, across all pages, form the universe of a Bloom filter cascade, which gives an exact
membership test against the rule set. Pages are never shuffled, so skew on a host adds no cost.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    every,
    explode,
    flatten,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.bloom_cascade import BloomCascade, digest, estimate_cascade_bytes
from churnwell.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_CASCADE_BYTES = 64 * 2**20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` (host plus path), and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
    all subdomains if its path is a prefix of the URL's. A null path is treated as empty, and rules without a host are
    ignored. The longest rule takes precedence, then the longer host, then ``block``. Unmatched URLs get ``default``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or lacks ``://`` has an empty
    host and path. If the cascade would exceed ``max_cascade_bytes``, the rules are applied in batches, one pass each.
    """
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    shape = array(size(split("host", r"\.")), length("path"))
    is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    # Safe to collect: the row count is bounded by the maximum label count times the maximum path length.
    stats = (
        rules.groupBy(shape.alias("shape"))
        .agg(count("*").alias("n"), every(is_valid).alias("known"))
        .collect()
    )
    if default not in (ALLOW, BLOCK) or not all(row.known for row in stats):
        raise ConfigurationError(f"a verdict is {ALLOW} or {BLOCK}")

    url_text = coalesce(col(url).cast("string"), lit(""))
    host, path = (regexp_extract(url_text, _HOST_AND_PATH, group) for group in (1, 2))
    candidates_col = frames.unique_column_name(pages, "spelled")
    match_col = frames.unique_column_name(pages, "fitting")
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    pages = pages.withColumn(
        candidates_col, _candidate_rules([row.shape for row in stats])
    )
    candidate_keys = transform(candidates_col, _rule_key)
    universe = pages.select(explode(candidate_keys).alias("key"))
    universe_size = 2 * len(stats) * pages.count()

    n_batches = 1
    n_rules = sum(row.n for row in stats)
    while (
        n_batches < n_rules
        and estimate_cascade_bytes(-(-n_rules // n_batches), universe_size)
        > max_cascade_bytes
    ):
        n_batches += 1
    rule_keys = rules.select(_rule_key(struct("*")).alias("key"))
    pages = pages.withColumn(match_col, lit(None))
    for i in range(n_batches):
        cascade = BloomCascade.build(
            rule_keys.filter(pmod(xxhash64("key"), n_batches) == i),
            universe,
            universe_size,
        )
        membership = _look_up(
            pages.sparkSession.sparkContext.broadcast(cascade), candidate_keys
        )
        best_match = array_max(
            zip_with(
                candidates_col, membership, lambda rule, is_match: when(is_match, rule)
            )
        )
        pages = (materialize(pages) if i else pages).withColumn(
            match_col, greatest(match_col, best_match)
        )

    matched = col(match_col)
    rule = concat(matched["host"], matched["path"])
    verdict = coalesce(matched["verdict"], lit(default))
    return pages.withColumns({"rule": rule, "verdict": verdict}).drop(
        candidates_col, match_col
    )


def _candidate_rules(shapes: Sequence[list[int]]) -> Column:
    """Generate a page's candidate rules for each shape (host label count, path length) in the rule set.

    The struct fields are ordered so that candidates compare by precedence.
    """
    n_labels = when(col("host") != "", size(split("host", r"\."))).otherwise(0)

    def build_candidates(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        lengths = (length(host) + shape[1]).alias("length"), length(host).alias(
            "host_length"
        )
        url_parts = host.alias("host"), left("path", shape[1]).alias("path")
        return array(
            *(
                struct(*lengths, lit(verdict).alias("verdict"), *url_parts)
                for verdict in (ALLOW, BLOCK)
            )
        )

    all_shapes = from_json(lit(str(sorted(shapes))), "array<array<int>>")
    eligible_shapes = F.filter(
        all_shapes, lambda shape: (shape[0] <= n_labels) & (shape[1] <= length("path"))
    )
    return flatten(transform(eligible_shapes, build_candidates))


def _look_up(cascade: Broadcast[BloomCascade], keys: Column) -> Column:
    """Test each key in an array column for membership in the cascade."""

    def check_membership(key_lists: pa.ListArray) -> pa.ListArray:
        offsets = pc.subtract(key_lists.offsets, key_lists.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, cascade.value.contains(key_lists.flatten())
        )

    return frames.apply_arrow_udf(check_membership, keys, "array<boolean>")


def _rule_key(rule: Column) -> Column:
    """Hash a rule into a lookup key. ``#`` is a safe delimiter because a URL's host and path cannot contain it."""
    return digest(concat_ws("#", rule["verdict"], rule["host"], rule["path"]))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
