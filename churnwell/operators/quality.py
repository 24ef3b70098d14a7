"""Data quality checks at the table, group and row level."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    forall,
    inline,
    left,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from churnwell.errors import DataQualityError
from churnwell.functions.numbers import nan_to_null
from churnwell.functions.parsing import parse_as
from churnwell.operators.groups import melt, join_aggregates, union_by_name
from churnwell.operators.skew import salted_left_join, measure_size_bytes
from churnwell.schemas import CUSTOMER_ID_COL, DOUBLE, PLAN_TYPES, REVENUE_COL, STRING
from churnwell.session import collect_bounded

logger = logging.getLogger(__name__)

MAX_CHECK_RESULTS = 100_000
MAX_LISTED_BYTES = 256 * 2**20
MAX_REPORTED_VALUES = 10


@dataclass(frozen=True)
class Check:
    """Base class for single-column checks. Subclasses define the failure condition."""

    name: ClassVar[str]
    column: str

    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that fail the check. A null result counts as a pass."""
        raise NotImplementedError

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame | None:
        """Return each invalid value with its ``violations`` count, or None for row-level checks."""
        return None


@dataclass(frozen=True)
class NotNull(Check):
    """Check that a column contains no nulls or NaNs."""

    name: ClassVar[str] = "not_null"

    def broken(self, df: DataFrame) -> Column:
        return nan_to_null(df, self.column).isNull()


@dataclass(frozen=True)
class UniqueKey(Check):
    """Check for duplicate keys. A key with three rows counts as two violations, and nulls compare as equal."""

    name: ClassVar[str] = "unique_key"

    @property
    def marker(self) -> str:
        """Name of the temporary column where ``flag_invalid_rows`` stores each key's duplicate count."""
        return f"_surplus_{self.column}"

    def broken(self, df: DataFrame) -> Column:
        return col(self.marker) > 0

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        duplicate_counts = df.groupBy(*by, self.column).agg(
            (F.count("*") - 1).alias("violations")
        )
        return duplicate_counts.filter(col("violations") > 0)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that all non-missing values are in ``values``. Each distinct unexpected value is one violation."""

    name: ClassVar[str] = "accepted_values"
    values: tuple[Any, ...]

    def broken(self, df: DataFrame) -> Column:
        return ~nan_to_null(df, self.column).isin(*self.values)

    def unexpected(self, df: DataFrame) -> Column:
        """Return the value cast to a string if it fails the check, otherwise null."""
        return when(self.broken(df), col(self.column).cast("string"))

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return (
            df.filter(self.broken(df))
            .select(*by, self.column)
            .distinct()
            .withColumn("violations", lit(1))
        )


@dataclass(frozen=True)
class NumericRange(Check):
    """Check that values are within inclusive bounds. Strings are parsed as numbers where possible."""

    name: ClassVar[str] = "numeric_range"
    minimum: float | None = None
    maximum: float | None = None

    def number(self, df: DataFrame) -> Column:
        """Return the numeric value to check, or null if it is missing."""
        if df.schema[self.column].dataType == STRING:
            return parse_as(col(self.column), DOUBLE)
        return nan_to_null(df, self.column)

    def below(self, df: DataFrame) -> Column:
        """Return whether the value is below the minimum."""
        return lit(False) if self.minimum is None else self.number(df) < self.minimum

    def above(self, df: DataFrame) -> Column:
        """Return whether the value is above the maximum."""
        return lit(False) if self.maximum is None else self.number(df) > self.maximum

    def broken(self, df: DataFrame) -> Column:
        return self.below(df) | self.above(df)


# Checks that the customer table must pass before feature engineering.
CUSTOMER_CHECKS = (
    NotNull(CUSTOMER_ID_COL),
    NotNull("signup_date"),
    NotNull("plan_type"),
    NotNull(REVENUE_COL),
    UniqueKey(CUSTOMER_ID_COL),
    AcceptedValues("plan_type", PLAN_TYPES),
    NumericRange(REVENUE_COL, minimum=0),
)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check] = CUSTOMER_CHECKS,
    by: Sequence[str] = (),
    list_values: bool = True,
) -> DataFrame:
    """Return one result per group and check, with ``gate_passed`` set if the group passed every check.

    Row-level checks share a single aggregation. With ``list_values``, each result includes the check's distinct
    unexpected values. If that list is too large for one row it is null, but counts and pass/fail flags remain
    exact. Use ``unexpected_values`` to get the values as rows, with no size limit.
    """
    checks_by_alias = {f"_check_{index}": check for index, check in enumerate(checks)}
    row_aggs = [F.count("*").alias("_rows")]
    value_results = []
    for alias, check in checks_by_alias.items():
        if (violations_df := check.offenders(df, by)) is None:
            row_aggs.append(
                _check_result_struct(count_if(check.broken(df))).alias(alias)
            )
        else:
            values = (
                _collect_unexpected_values(violations_df, check)
                if list_values and isinstance(check, AcceptedValues)
                else None
            )
            value_results.append(
                violations_df.groupBy(*by).agg(
                    _check_result_struct(_total(col("violations")), values).alias(alias)
                )
            )
    aggregates = [df.groupBy(*by).agg(*row_aggs), *value_results]
    results = array(
        *(
            struct(
                lit(check.name).alias("check_name"),
                lit(check.column).alias("column_name"),
                coalesce(alias, _check_result_struct(lit(0))).alias("outcome"),
            )
            for alias, check in checks_by_alias.items()
        )
    )
    gate_passed = forall(results, lambda result: result["outcome"]["violations"] == 0)
    results_df = join_aggregates(aggregates, by).select(
        *by, inline(results), gate_passed.alias("gate_passed")
    )
    passed = (col("outcome.violations") == 0).alias("passed")
    return results_df.select(
        *by, "check_name", "column_name", "outcome.*", passed, "gate_passed"
    )


def enforce_quality_gate(
    results_df: DataFrame, unexpected_df: DataFrame | None = None
) -> None:
    """Block downstream jobs if any check failed by raising a ``DataQualityError`` that lists every failure.

    Failures are based on violation counts. Pass the output of ``unexpected_values`` to include example values.
    """

    def format_failure(name: str, column: str, violations: int) -> str:
        detail = f"{name}({column}): {violations} violations"
        if unexpected_df is None or name != AcceptedValues.name:
            return detail
        values = unexpected_df.filter(col("column_name") == column).select(
            left("unexpected_value", lit(100))
        )
        return f"{detail} {[value for (value,) in values.orderBy(1).take(MAX_REPORTED_VALUES)]}"

    failed_df = results_df.filter(~col("passed")).select(
        "check_name", "column_name", "violations"
    )
    if failures := collect_bounded(failed_df, MAX_CHECK_RESULTS, "failed checks"):
        raise DataQualityError(
            "failed quality checks: "
            + "; ".join(format_failure(*failure) for failure in failures)
        )


def flag_invalid_rows(
    df: DataFrame, checks: Sequence[Check] = CUSTOMER_CHECKS
) -> DataFrame:
    """Add each row's ``failed_checks`` and a ``quarantined`` flag that is true if any check failed.

    All rows with a duplicate key are flagged, since there is no way to tell which one is correct.
    """
    enriched_df = df
    for check in checks:
        if isinstance(check, UniqueKey):
            duplicate_counts = check.offenders(df).withColumnRenamed(
                "violations", check.marker
            )
            enriched_df = salted_left_join(enriched_df, check.column, duplicate_counts)
    failed_checks = array(
        *(when(check.broken(enriched_df), check.name) for check in checks)
    )
    flagged_df = enriched_df.select(
        *df.columns, array_distinct(array_compact(failed_checks)).alias("failed_checks")
    )
    return flagged_df.withColumn("quarantined", size("failed_checks") > 0)


def missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            count_if(NotNull(name).broken(df)).alias("missing_count"),
        )
        for name in df.columns
    ]
    counts = df.agg(array(*profiles).alias("columns")).select(inline("columns"))
    return counts.withColumn("passed", col("missing_count") == 0)


def profile_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row primary key profile that distinguishes exact duplicates from conflicting records."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    key_counts = row_counts.groupBy(key).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_versions")
    )
    rows_per_key = col("_rows")
    profile = key_counts.agg(
        lit(key).alias("key_column"),
        _total(rows_per_key).alias("total_rows"),
        _total(when(col(key).isNull(), rows_per_key)).alias("null_keys"),
        _total(rows_per_key - 1).alias("duplicate_count"),
        _total(rows_per_key - col("_versions")).alias("exact_copies"),
        count_if(col(key).isNotNull() & (col("_versions") > 1)).alias(
            "conflicting_keys"
        ),
    )
    return profile.withColumn("passed", col("null_keys") + col("duplicate_count") == 0)


def unexpected_values(df: DataFrame, checks: Sequence[AcceptedValues]) -> DataFrame:
    """Return one row per column and unexpected value, with its frequency. Safe for high-cardinality columns."""
    values = melt(
        df, [], {check.column: check.unexpected(df) for check in checks}, "column_name"
    )
    return (
        values.dropna(subset="value")
        .groupBy("column_name", col("value").alias("unexpected_value"))
        .agg(F.count("*").alias("row_count"))
    )


def profile_ranges(
    df: DataFrame, checks: Sequence[NumericRange], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing, below-minimum and above-maximum values per group and checked column."""
    profiles = [
        struct(
            lit(check.column).alias("column_name"),
            F.count(check.number(df)).alias("checked_values"),
            count_if(check.number(df).isNull()).alias("missing_count"),
            count_if(check.below(df)).alias("below_min"),
            count_if(check.above(df)).alias("above_max"),
        )
        for check in checks
    ]
    counts = (
        df.groupBy(*by)
        .agg(array(*profiles).alias("columns"))
        .select(*by, inline("columns"))
    )
    return counts.withColumn("passed", col("below_min") + col("above_max") == 0)


def compute_join_coverage(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str = CUSTOMER_ID_COL
) -> DataFrame:
    """For each child table, count matched, null-key and orphan rows, and ``parent`` keys with no child rows.

    Per-key counts for all tables are computed in a single shuffle, without running any joins.
    """
    tables = [parent, *children.values()]
    keys = union_by_name(
        [
            table.select(key, lit(index).alias("_table"))
            for index, table in enumerate(tables)
        ]
    )
    counts = keys.groupBy(key).agg(
        *(
            count_if(col("_table") == index).alias(f"_rows_{index}")
            for index in range(len(tables))
        )
    )
    has_key = col(key).isNotNull()
    in_parent = col("_rows_0") > 0
    is_parent_key = has_key & in_parent
    is_orphan = has_key & ~in_parent

    def build_coverage_struct(name: str, row_count: Column) -> Column:
        return struct(
            lit(name).alias("table_name"),
            _total(when(is_parent_key, row_count)).alias("matched_rows"),
            _total(when(~has_key, row_count)).alias("null_key_rows"),
            _total(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan & (row_count > 0)).alias("orphan_customers"),
            count_if(is_parent_key & (row_count == 0)).alias("customers_without_rows"),
        )

    reports = [
        build_coverage_struct(name, col(f"_rows_{index}"))
        for index, name in enumerate(children, 1)
    ]
    return counts.agg(array(*reports).alias("tables")).select(inline("tables"))


def _collect_unexpected_values(violations_df: DataFrame, check: Check) -> Column:
    if measure_size_bytes(violations_df.select(check.column)) > MAX_LISTED_BYTES:
        logger.warning(
            "%s(%s) fails with too many different values to list",
            check.name,
            check.column,
        )
        return lit(None)
    return sort_array(collect_list(check.column))


def _total(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))


def _check_result_struct(
    violations: Column, unexpected: Column | None = None
) -> Column:
    values = array() if unexpected is None else unexpected
    return struct(
        violations.cast("long").alias("violations"),
        values.cast("array<string>").alias("unexpected_values"),
    )
