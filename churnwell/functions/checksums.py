"""Dataset checksums that can be computed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, sha2, when, xxhash64

from churnwell.functions.documents import row_as_json


def content_checksum(record: Column) -> Column:
    """Aggregate a group's non-null records into a 64-character hex checksum.

    Two independent hashes per record are summed without overflow, and the count and the sums are hashed
    with SHA-256. The result is independent of row order and partitioning, but changes if a record is
    modified, added, removed or duplicated. It detects accidental corruption, not tampering.
    """
    hash_sums = [
        F.sum(
            when(record.isNotNull(), xxhash64(lit(salt), record).cast("decimal(28,0)"))
        ).cast("string")
        for salt in (1, 2)
    ]
    return sha2(concat_ws(":", count(record).cast("string"), *hash_sums), 256)


def data_version(df: DataFrame) -> str:
    """Return a short, order-independent checksum of a DataFrame's rows."""
    return df.agg(content_checksum(row_as_json(df.columns))).first()[0][:16]
