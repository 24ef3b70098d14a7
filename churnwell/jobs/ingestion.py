"""Ingestion job: land each source as an immutable snapshot in the raw zone and record a manifest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churnwell.config import Source
from churnwell.errors import ConfigurationError
from churnwell.functions.documents import get_json_text
from churnwell.functions.parsing import parse_as
from churnwell.functions.times import utc_now
from churnwell.operators.groups import union_by_name
from churnwell.operators.quality import profile_primary_key
from churnwell.schemas import STRING
from churnwell.session import collect_bounded
from churnwell.sources.csv_sections import read_objects
from churnwell.sources.database import read_database
from churnwell.sources.json_lines import documents, read_staged_lines
from churnwell.sources.landing import (
    LandingZone,
    build_csv_payloads,
    build_jsonl_payloads,
    build_table_payloads,
)

MAX_SOURCES = 1_000


def run_ingestion(
    spark: SparkSession,
    sources: Sequence[Source],
    raw_root: str,
    source_names: Sequence[str] | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest the named sources (all sources by default) and return their manifest rows.

    To resume an interrupted run, rerun it with the same ``loaded_at``.
    """
    sources_by_name = {source.name: source for source in sources}
    names = list(dict.fromkeys(source_names or sources_by_name))
    unknown = [name for name in names if name not in sources_by_name]
    if unknown or not names:
        raise ConfigurationError(
            f"unknown sources {unknown}; the configured ones are {list(sources_by_name)}"
        )
    payloads = union_by_name([extract(spark, sources_by_name[name]) for name in names])
    return LandingZone(spark, raw_root).land(payloads, names, loaded_at or utc_now())


def ingest_objects(objects: DataFrame, raw_root: str, loaded_at: datetime) -> DataFrame:
    """Ingest a DataFrame of CSV objects, each tagged with its ``source_name``, and return the manifest rows."""
    source_rows = collect_bounded(
        objects.select("source_name").distinct(), MAX_SOURCES, "sources"
    )
    names = sorted(row["source_name"] for row in source_rows)
    return LandingZone(objects.sparkSession, raw_root).land(
        build_csv_payloads(objects), names, loaded_at
    )


def extract(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source into raw zone payloads according to its type. Raises if a file is missing."""
    if source.source_type == "database":
        return build_table_payloads(read_database(spark, source), source.name)
    if source.source_type == "jsonl":
        return build_jsonl_payloads(read_staged_lines(spark, source.uri), source.name)
    if source.source_type == "object_store_csv" and "://" not in source.uri:
        raise ConfigurationError(
            f"source {source.name!r} needs a location with a scheme, such as s3a://"
        )
    return build_csv_payloads(
        read_objects(
            spark, source.uri, source.options.get("encoding", "utf-8"), source.name
        )
    )


def check_keys(
    spark: SparkSession, sources: Sequence[Source], raw_root: str, loaded_at: datetime
) -> DataFrame:
    """Profile the ``primary_key`` in the ``loaded_at`` snapshot of each source that declares one."""
    profiles = []
    for source in sources:
        if key_name := source.landed_key:
            lines = read_staged_lines(
                spark, LandingZone(spark, raw_root).folder(source.name, loaded_at)
            )
            key = parse_as(get_json_text(col("document"), key_name), STRING).alias(
                key_name
            )
            profile = profile_primary_key(
                documents(lines).select(key, "line_text"), key_name
            )
            profiles.append(profile.select(lit(source.name).alias("source_name"), "*"))
    if not profiles:
        raise ConfigurationError("no source declares a primary_key")
    return union_by_name(profiles)
