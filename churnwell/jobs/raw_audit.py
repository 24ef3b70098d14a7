"""Raw load job: copy staged JSON Lines files into an audit table of complete documents."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnwell.functions.times import timestamp_literal
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import LONG, STRING, TIMESTAMP, VARIANT, struct
from churnwell.sources import json_lines
from churnwell.sources.batches import BatchLog

AUDIT_ROW_SCHEMA = struct(
    raw=VARIANT, line_text=STRING, source_file=STRING, loaded_at=TIMESTAMP
)
FILE_LOAD_SCHEMA = struct(source_file=STRING, records=LONG, malformed_lines=LONG)


def build_audit_rows(documents: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert parsed lines to the audit table schema."""
    return documents.withColumns(
        {"raw": col("document"), "loaded_at": timestamp_literal(loaded_at)}
    ).select(*AUDIT_ROW_SCHEMA.names)


class RawAuditTable:
    """The audit table under ``root``, with a log of the files processed by each load.

    ``raw`` is a variant, so any field can be queried, as in ``variant_get(raw, '$.context.attempt', 'int')``.
    A variant rounds numbers of more than 38 digits, so ``line_text`` preserves the original document text.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._documents = BatchLog(spark, f"{root}/documents", AUDIT_ROW_SCHEMA)
        self._files = BatchLog(spark, f"{root}/files", FILE_LOAD_SCHEMA)

    def load(
        self,
        lines: DataFrame,
        loaded_at: datetime,
        pattern: str = json_lines.JSONL_FILE_PATTERN,
    ) -> None:
        """Append the files that match ``pattern`` and have not been loaded yet.

        A malformed line rejects its entire file, which is retried if resubmitted. The file log is written last
        and acts as the commit marker, so documents from an interrupted load are never visible.
        """
        lines = json_lines.filter_by_filename(lines, pattern)
        if self._files.batches():
            loaded_files = (
                self._files.read()
                .filter(col("malformed_lines") == 0)
                .select("source_file")
            )
            lines = lines.join(
                broadcast_if_small(loaded_files), "source_file", "left_anti"
            )

        documents, file_stats = json_lines.parse_and_validate(
            lines, "document", "line_text"
        )
        if not file_stats.isEmpty():
            batch_id = uuid.uuid4().hex
            self._documents.append(build_audit_rows(documents, loaded_at), batch_id)
            self._files.append(file_stats, batch_id)

    def read(self) -> DataFrame:
        """Return the documents from all committed loads."""
        return self._documents.read(self._files.batches())

    def rejected_files(self) -> DataFrame:
        """Return the files that were rejected and have not been loaded since."""
        best_attempt = F.min(F.struct("malformed_lines", "records")).alias("best")
        file_stats = self._files.read().groupBy("source_file").agg(best_attempt)
        return json_lines.filter_malformed_files(
            file_stats.select("source_file", "best.records", "best.malformed_lines")
        )
