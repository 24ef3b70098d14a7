"""Validation jobs: fail on invalid customer data, or quarantine invalid rows or snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from churnwell.operators.quality import (
    CUSTOMER_CHECKS,
    AcceptedValues,
    Check,
    flag_invalid_rows,
    enforce_quality_gate,
    run_checks,
    unexpected_values,
)
from churnwell.session import materialize
from churnwell.sources import raw_zone
from churnwell.sources.tables import publish


def enforce_customer_checks(
    customers: DataFrame, checks: Sequence[Check] = CUSTOMER_CHECKS
) -> DataFrame:
    """Return the check results if all checks pass; otherwise raise, so that downstream jobs do not run."""
    results = materialize(run_checks(customers, checks, list_values=False))
    value_checks = [check for check in checks if isinstance(check, AcceptedValues)]
    enforce_quality_gate(
        results, unexpected_values(customers, value_checks) if value_checks else None
    )
    return results


def quarantine_rows(
    df: DataFrame, output: str, checks: Sequence[Check] = CUSTOMER_CHECKS
) -> DataFrame:
    """Write every row once, under ``quarantined=false`` or ``quarantined=true``, with the checks it fails."""
    return publish(flag_invalid_rows(df, checks), output, partition_by=["quarantined"])


def quarantine_snapshots(lines: DataFrame, source: str, output: str) -> DataFrame:
    """Validate every raw snapshot of a source and write the results. The raw files are not modified.

    ``in_use`` marks the latest snapshot that is not quarantined, which is the one used to build features.
    """
    checks = raw_zone.SNAPSHOT_CHECKS.get(source, ())
    results = raw_zone.check_snapshots(
        raw_zone.select_snapshot_lines(lines, source), checks
    )
    valid_loaded_at = when(~col("quarantined"), col("loaded_at_utc"))
    latest_valid_loaded_at = F.max(valid_loaded_at).over(
        Window.partitionBy("source_name")
    )
    return publish(
        results.withColumn(
            "in_use", col("loaded_at_utc").eqNullSafe(latest_valid_loaded_at)
        ),
        output,
    )
