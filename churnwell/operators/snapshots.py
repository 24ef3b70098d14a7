"""Time series access to a table of scored feature snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnwell.functions.times import timestamp_literal
from churnwell.schemas import SNAPSHOT_TIME_COL
from churnwell.session import collect_bounded

MAX_SNAPSHOTS = 100_000


class SnapshotSeries:
    """The snapshots of a table, each being the rows that share one ``feature_created_at``.

    The times are looked up once and then used as literals, so reading a snapshot skips the files and
    partitions of the others. The first and the last need no list of all of them.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows = df

    @cached_property
    def times(self) -> list[datetime]:
        """All snapshot timestamps in ascending order, for jobs that iterate over snapshots."""
        timestamp_rows = collect_bounded(
            self.rows.select(SNAPSHOT_TIME_COL).dropna().distinct(),
            MAX_SNAPSHOTS,
            "snapshots",
        )
        return sorted(row[SNAPSHOT_TIME_COL] for row in timestamp_rows)

    def taken_at(self, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the rows of the snapshots with the given timestamps."""
        return self.rows.filter(
            col(SNAPSHOT_TIME_COL).isin([timestamp_literal(ts) for ts in timestamps])
        )

    @property
    def earliest(self) -> DataFrame:
        """The earliest (baseline) snapshot."""
        return self.taken_at(self._ends[:1])

    @property
    def latest(self) -> DataFrame:
        """The latest (current) snapshot."""
        return self.taken_at(self._ends[-1:])

    @property
    def earliest_time(self) -> datetime | None:
        """The earliest snapshot timestamp, or None if there are no snapshots."""
        return min(self._ends, default=None)

    @property
    def latest_time(self) -> datetime | None:
        """The latest snapshot timestamp, or None if there are no snapshots."""
        return max(self._ends, default=None)

    @cached_property
    def _ends(self) -> list[datetime]:
        return [
            ts
            for ts in self.rows.agg(
                F.min(SNAPSHOT_TIME_COL), F.max(SNAPSHOT_TIME_COL)
            ).first()
            if ts
        ]
