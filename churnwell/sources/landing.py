"""Land sources in the raw zone as immutable JSON Lines snapshots, tracked in a manifest.

Every source type is first converted to *payloads*: rows of ``source_name``, ``kind`` and ``line``, where the line
is either a record or the validation result for one input file. All sources are then written in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    create_map,
    explode,
    lit,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from churnwell.errors import SourceError
from churnwell.functions.checksums import content_checksum
from churnwell.functions.documents import JSON_OPTIONS, row_as_json
from churnwell.functions.times import format_stamp
from churnwell.operators.groups import union_by_name
from churnwell.schemas import LONG, STRING, struct
from churnwell.session import run_in_parallel, spread
from churnwell.sources import csv_files, files, json_lines
from churnwell.sources.batches import BatchLog

MANIFEST_SCHEMA = struct(
    source_name=STRING,
    accepted_files=LONG,
    rejected_files=LONG,
    records=LONG,
    destination_uri=STRING,
    checksum=STRING,
    loaded_at_utc=STRING,
)
FILE_VALIDATION_SCHEMA = struct(object_key=STRING, error=STRING)

_RECORD, _VERDICT = "record", "verdict"
_FILE_STATUS_FOLDER = "_ingestion/files"

# The start marker is written first and identifies the staging directory; the success marker follows all part files.
_BEGUN, _FINISHED = "_from_", "_SUCCESS"


def build_csv_payloads(objects_df: DataFrame) -> DataFrame:
    """Build payloads from CSV objects: every record as text, plus a validation result for each file."""
    blocks_df = csv_files.with_json_lines(csv_files.split_into_blocks(objects_df))
    validation_result = when(
        col("is_first"), array(row_as_json(FILE_VALIDATION_SCHEMA.names))
    )
    lines_by_kind = create_map(lit(_RECORD), "lines", lit(_VERDICT), validation_result)
    return blocks_df.select(
        "source_name", explode(lines_by_kind).alias("kind", "lines")
    ).select("source_name", "kind", explode("lines").alias("line"))


def build_jsonl_payloads(lines_df: DataFrame, source_name: str) -> DataFrame:
    """Build payloads from JSON Lines files, raising ``SourceError`` if any file has a malformed line."""
    records_df, validation_df = json_lines.parse_and_validate(
        lines_df, to_json("document").alias("record")
    )
    json_lines.require_well_formed(validation_df)
    accepted_files_df = validation_df.withColumnRenamed("source_file", "object_key")
    return _build_payloads(records_df, source_name, _RECORD, col("record")).union(
        _build_payloads(
            accepted_files_df, source_name, _VERDICT, row_as_json(["object_key"])
        )
    )


def build_table_payloads(df: DataFrame, source_name: str) -> DataFrame:
    """Build payloads from table rows, preserving their JSON types."""
    return _build_payloads(spread(df), source_name, _RECORD, row_as_json(df.columns))


class LandingZone:
    """Snapshot writer for the raw zone under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.manifest = BatchLog(spark, f"{self.root}/_manifest", MANIFEST_SCHEMA)

    def folder(self, source_name: str, loaded_at: datetime) -> str:
        """Return the snapshot directory for a source and load time."""
        if not source_name or source_name[0] in "._" or set(source_name) & set("/:"):
            raise SourceError(f"{source_name!r} cannot name a folder of the raw zone")
        return f"{self.root}/{source_name}/loaded_at={format_stamp(loaded_at)}"

    def land(
        self, payloads_df: DataFrame, source_names: Sequence[str], loaded_at: datetime
    ) -> DataFrame:
        """Write one snapshot per source and return their manifest rows.

        Each snapshot is staged, moved into place one part file at a time, and committed with a success marker. This
        avoids directory renames, which are not atomic on object stores. Reruns with the same ``loaded_at`` are
        idempotent: committed snapshots are left unchanged with no duplicate manifest row, and partial ones are resumed.
        """
        snapshot_dirs = {name: self.folder(name, loaded_at) for name in source_names}
        if pending_sources := [
            name
            for name, snapshot_dir in snapshot_dirs.items()
            if not self._finish(snapshot_dir)
        ]:
            with files.staging_folder(self.spark, self.root) as staging_dir:
                source_no = array_position(
                    lit(pending_sources), col("source_name")
                ).alias("source_no")
                indexed_df = payloads_df.select(source_no, "kind", "line").filter(
                    col("source_no") > 0
                )
                indexed_df.write.partitionBy("source_no", "kind").text(
                    f"{staging_dir}/lines"
                )
                for source_index, name in enumerate(pending_sources, 1):
                    files.touch(
                        self.spark,
                        f"{snapshot_dirs[name]}/{_BEGUN}{staging_dir.rpartition('/')[2]}_{source_index}",
                    )
                    self._finish(snapshot_dirs[name])

        is_current_run = (col("loaded_at_utc") == format_stamp(loaded_at)) & col(
            "source_name"
        ).isin(*source_names)
        recorded_sources = {
            row["source_name"]
            for row in self.manifest.read()
            .filter(is_current_run)
            .take(len(source_names))
        }
        if unrecorded_sources := [
            name for name in source_names if name not in recorded_sources
        ]:
            manifest_df = union_by_name(
                [self._summarise(name, loaded_at) for name in unrecorded_sources]
            )
            self.manifest.append(manifest_df, self.manifest.next_batch())
        return self.manifest.read().filter(is_current_run)

    def lines_and_listing(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw zone's staged lines and file listing, excluding started but uncommitted snapshots.

        Snapshots written by other tools have neither a start nor a success marker and are included as is.
        """

        def find_dirs_with_marker(marker: str) -> set[str]:
            marker_paths = files.glob_paths(
                self.spark, f"{files.escape_glob(self.root)}/*/loaded_at=*/{marker}"
            )
            return {
                path.removeprefix(f"{self.root}/").rpartition("/")[0]
                for path in marker_paths
            }

        # List success markers first to avoid a partial read of a snapshot that commits concurrently.
        committed_dirs = find_dirs_with_marker(_FINISHED)
        lines_df = json_lines.read_staged_lines(self.spark, self.root)
        listing_df = json_lines.list_staged_files(self.spark, self.root)
        is_visible = ~substring_index("source_file", "/", 2).isin(
            sorted(find_dirs_with_marker(f"{_BEGUN}*") - committed_dirs)
        )
        return lines_df.filter(is_visible), listing_df.filter(is_visible)

    def read(
        self, source_name: str, loaded_at: datetime, schema: StructType
    ) -> DataFrame:
        """Read a snapshot landed from a table, using that table's schema."""
        snapshot_dir = files.escape_glob(self.folder(source_name, loaded_at))
        return (
            self.spark.read.schema(schema)
            .options(**JSON_OPTIONS)
            .json(snapshot_dir, mode="FAILFAST")
        )

    def file_verdicts(self, source_name: str, loaded_at: datetime) -> DataFrame:
        """Read the validation results for a snapshot's input files. Rejected files have a non-null ``error``."""
        snapshot_dir = files.escape_glob(self.folder(source_name, loaded_at))
        return self.spark.read.schema(FILE_VALIDATION_SCHEMA).json(
            f"{snapshot_dir}/{_FILE_STATUS_FOLDER}"
        )

    def _finish(self, snapshot_dir: str) -> bool:
        """Complete any pending commit and return whether the snapshot exists."""
        file_names = [
            path.rpartition("/")[2]
            for path in files.glob_paths(
                self.spark, f"{files.escape_glob(snapshot_dir)}/*"
            )
        ]
        if file_names and _FINISHED not in file_names:
            staging_refs = [
                name.removeprefix(_BEGUN)
                for name in file_names
                if name.startswith(_BEGUN)
            ]
            run_id, _, source_index = "".join(staging_refs).partition("_")
            staging_dir = f"{self.root}/{files.STAGING}/{run_id}/lines"
            if len(staging_refs) != 1 or not files.exists(self.spark, staging_dir):
                raise SourceError(
                    f"{snapshot_dir} holds a snapshot without a marker that cannot be completed"
                )
            self._publish(f"{staging_dir}/source_no={source_index}", snapshot_dir)
        return bool(file_names)

    def _publish(self, staging_dir: str, snapshot_dir: str) -> None:
        move_tasks = []
        for kind, target_dir in (
            (_RECORD, snapshot_dir),
            (_VERDICT, f"{snapshot_dir}/{_FILE_STATUS_FOLDER}"),
        ):
            files.make_dirs(self.spark, target_dir)
            for source_path in files.glob_paths(
                self.spark, f"{files.escape_glob(staging_dir)}/kind={kind}/part-*"
            ):
                target_path = f"{target_dir}/{source_path.rpartition('/')[2].removesuffix('.txt')}.jsonl"
                move_tasks.append(partial(self._move_once, source_path, target_path))
        run_in_parallel(self.spark, move_tasks)
        files.touch(self.spark, f"{snapshot_dir}/{_FINISHED}")

    def _move_once(self, source_path: str, target_path: str) -> None:
        """Move a file unless the target exists. Object stores move by copying, so a failure can leave both copies."""
        if not files.exists(self.spark, target_path):
            files.move(self.spark, source_path, target_path)

    def _summarise(self, source_name: str, loaded_at: datetime) -> DataFrame:
        """Build a manifest row from the landed files so that it reflects what was actually written."""
        snapshot_dir = self.folder(source_name, loaded_at)
        landed_df = union_by_name(
            [
                self.spark.read.text(files.escape_glob(snapshot_dir)),
                self.file_verdicts(source_name, loaded_at),
            ]
        )
        return landed_df.agg(
            lit(source_name).alias("source_name"),
            (count("object_key") - count("error")).alias("accepted_files"),
            count("error").alias("rejected_files"),
            count("value").alias("records"),
            lit(snapshot_dir).alias("destination_uri"),
            content_checksum(col("value")).alias("checksum"),
            lit(format_stamp(loaded_at)).alias("loaded_at_utc"),
        )


def _build_payloads(
    df: DataFrame, source_name: str, kind: str, line: Column
) -> DataFrame:
    return df.select(
        lit(source_name).alias("source_name"),
        lit(kind).alias("kind"),
        line.alias("line"),
    )
