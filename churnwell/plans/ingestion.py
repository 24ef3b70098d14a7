"""Queries that read CSV exports, land them, and load and verify the raw zone."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import ArrayType

from churnwell.functions.documents import as_object, as_string, get_json_field
from churnwell.functions.times import STAMP_PATTERN, parse_stamp
from churnwell.jobs.ingestion import ingest_objects
from churnwell.jobs.raw_audit import RawAuditTable
from churnwell.jobs.raw_changes import record_changes
from churnwell.plans import AS_OF
from churnwell.schemas import CUSTOMER_ID_COL, SOURCE_KEYS, SOURCE_SCHEMAS, STRING
from churnwell.session import new_run_dir
from churnwell.sources import csv_files, json_lines, raw_zone
from churnwell.sources.tables import publish, read_table

logger = logging.getLogger(__name__)

# Fields extracted from each landed event: the source schema's columns plus the optional tags.
EVENT_DOCUMENT = {
    **{field.name: field.dataType for field in SOURCE_SCHEMAS["product_events"]},
    "context.tags": ArrayType(STRING),
}


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Land each source's CSV exports as one JSON Lines snapshot, and return the manifest."""
    return ingest_objects(
        read_table(spark, data_dir, "source_objects"),
        output or new_run_dir(spark, "raw"),
        as_of,
    )


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every field of the CSV exports as a raw string. ``undecodable_csv_files`` lists the skipped files."""
    return csv_files.raw_fields(_read_csv_blocks(spark, data_dir))


def undecodable_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV exports that do not match their declared encoding, with the reason, so their owners can fix them."""
    return csv_files.rejected_files(
        _read_csv_blocks(spark, data_dir, headers_only=True)
    )


def csv_typed_scan(
    spark: SparkSession, data_dir: str, source: str = "product_events"
) -> DataFrame:
    """Parse one source's CSV records using its declared schema, counting the fields that fail to parse."""
    objects = read_table(spark, data_dir, "source_objects").filter(
        col("source_name") == source
    )
    return csv_files.typed_records(objects, SOURCE_SCHEMAS[source])


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export to help find files with inconsistent schemas."""
    return csv_files.infer_types(_read_csv_blocks(spark, data_dir))


def jsonl_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the events of all landed snapshots into typed rows, taking the load time from the directory name.

    Files with a malformed line are skipped entirely. Each file's name and validation result are written to ``output``.
    """
    snapshots = raw_zone.select_snapshot_lines(
        read_table(spark, data_dir, "staged_lines"), "product_events"
    )
    lines = snapshots.filter(col("loaded_at_utc").rlike(rf"\A{STAMP_PATTERN}\z"))
    output = output or new_run_dir(spark, "file_verdicts")
    loaded_at = parse_stamp(col("loaded_at_utc")).alias("loaded_at")
    events, validation_results = json_lines.parse_and_validate(
        lines, loaded_at, *json_lines.extract_typed_fields(EVENT_DOCUMENT)
    )
    if message := json_lines.describe_malformed(publish(validation_results, output)):
        logger.error("%s; they are skipped, and listed in %s", message, output)
    return events.drop("source_file")


def malformed_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged JSON Lines files that a load rejects as malformed, with the valid record count of each."""
    lines = json_lines.filter_by_filename(read_table(spark, data_dir, "staged_lines"))
    return json_lines.filter_malformed_files(json_lines.file_verdicts(lines))


def raw_audit_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the staged JSON Lines files into the audit table, and return one row per stored document."""
    audit_table = RawAuditTable(spark, output or new_run_dir(spark, "raw_audit"))
    audit_table.load(read_table(spark, data_dir, "staged_lines"), as_of)
    raw = col("raw")
    return audit_table.read().select(
        "source_file",
        as_string(get_json_field(raw, CUSTOMER_ID_COL)).alias(CUSTOMER_ID_COL),
        size(as_object(raw)).alias("field_count"),
        col("line_text").alias("raw_json"),
    )


def staged_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landed file's record count and chained SHA-256 for reconciliation with the sender's values."""
    return json_lines.compute_file_checksums(
        json_lines.filter_by_filename(read_table(spark, data_dir, "staged_lines"))
    )


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw snapshot's size and checksum with the previous load to detect stale data or volume drops."""
    return raw_zone.with_previous_load_diff(
        raw_zone.build_snapshot_manifest(read_table(spark, data_dir, "staged_lines"))
    )


def raw_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    primary_keys: Mapping[str, str] = SOURCE_KEYS,
) -> DataFrame:
    """Record each raw snapshot's inserts, updates, deletes and changed fields since the previous valid snapshot."""
    lines = read_table(spark, data_dir, "staged_lines")
    return record_changes(
        lines, primary_keys, output or new_run_dir(spark, "raw_changes")
    )


def _read_csv_blocks(
    spark: SparkSession, data_dir: str, headers_only: bool = False
) -> DataFrame:
    return csv_files.split_into_blocks(
        read_table(spark, data_dir, "source_objects"), headers_only
    )
