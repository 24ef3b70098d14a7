"""Tests for the data quality checks and the quality gate."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from churnwell.errors import DataQualityError, SchemaError
from churnwell.jobs.validation import enforce_customer_checks
from churnwell.operators.quality import (
    AcceptedValues,
    NotNull,
    NumericRange,
    UniqueKey,
    profile_ranges,
    run_checks,
)
from churnwell.plans import validation
from churnwell.sources.tables import read_table
from tests.compare import assert_rows
from tests.made_up import NAN, make_df, read_rows

CUSTOMERS_SCHEMA = "customer_id string, signup_date date, plan_type string, monthly_recurring_revenue double"
DAY = date(2024, 5, 1)


def violations(df, check):
    return run_checks(df, [check]).first()["violations"]


def test_valid_customers_pass_quality_gate(spark):
    results = enforce_customer_checks(
        make_df(
            spark, [("a", DAY, "pro", 49.0), ("b", DAY, "basic", 0.0)], CUSTOMERS_SCHEMA
        )
    )
    assert [row["passed"] and row["gate_passed"] for row in results.collect()] == [
        True
    ] * 7


def test_quality_gate_error_lists_every_failed_check(spark):
    with pytest.raises(DataQualityError) as exc_info:
        enforce_customer_checks(
            make_df(
                spark,
                [("a", None, "gold", -1.0), ("a", DAY, "pro", NAN)],
                CUSTOMERS_SCHEMA,
            )
        )
    for detail in (
        "not_null(signup_date): 1",
        "not_null(monthly_recurring_revenue): 1",
        "unique_key(customer_id): 1",
        "accepted_values(plan_type): 1 violations ['gold']",
        "numeric_range(monthly_recurring_revenue): 1",
    ):
        assert detail in str(exc_info.value)


def test_unique_key_counts_duplicates_and_treats_null_keys_as_equal(spark):
    assert (
        violations(
            make_df(spark, [("a",), ("a",), ("a",), (None,), (None,)], "k string"),
            UniqueKey("k"),
        )
        == 3
    )


def test_nan_counts_as_missing_not_out_of_range(spark):
    df = make_df(
        spark, [(value,) for value in (-1.0, 0.0, 10.0, 11.0, NAN, None)], "x double"
    )
    assert violations(df, NotNull("x")) == 2
    assert violations(df, NumericRange("x", maximum=10)) == 1
    assert violations(df, AcceptedValues("x", (0.0, 10.0))) == 2
    assert_rows(
        profile_ranges(df, [NumericRange("x", 0, 10)]), [("x", 4, 2, 1, 1, False)]
    )


def test_unexpected_values_over_size_limit_are_counted_but_not_collected(
    spark, monkeypatch
):
    monkeypatch.setattr("churnwell.operators.quality.MAX_LISTED_BYTES", 1_000)
    df = spark.range(5_000)
    check = AcceptedValues("id", (0, 1))
    assert run_checks(df, [check], list_values=False).first()["violations"] == 4_998
    assert run_checks(df, [check]).first()[2:] == (4_998, None, False, False)
    with pytest.raises(
        DataQualityError, match=r"4998 violations \[('\d+'(, )?){10}\]$"
    ):
        enforce_customer_checks(df, [check])


def test_groups_are_checked_independently(spark):
    df = make_df(spark, [("a", 1), ("a", 1), ("b", 1), (None, None)], "g string, k int")
    results = run_checks(df, [UniqueKey("k"), NotNull("k")], ["g"])
    assert_rows(
        results.select("g", "gate_passed").distinct(),
        [("a", False), ("b", True), (None, False)],
    )


def test_quarantine_writes_each_row_once_and_accepted_rows_pass_quality_gate(
    spark, odd_tables, tmp_path
):
    validation.quarantine_bad_customers(spark, odd_tables, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(str(tmp_path / f"quarantined={flag}"))
        for flag in ("false", "true")
    )
    assert_rows(
        accepted.union(quarantined).drop("failed_checks"),
        read_rows(odd_tables, "crm_customers"),
    )
    enforce_customer_checks(accepted)


def test_read_table_raises_on_missing_column(spark, tmp_path):
    make_df(spark, [("a", 1)], "customer_id string, churned int").write.parquet(
        str(tmp_path / "observed_labels.parquet")
    )
    with pytest.raises(SchemaError, match="label_observed_at"):
        read_table(spark, str(tmp_path), "observed_labels")


def test_read_table_casts_to_schema_and_handles_glob_characters_in_path(
    spark, tmp_path
):
    rows = [("a", 1, datetime(2025, 1, 1))]
    data_dir = str(tmp_path / "labels [1]")
    source_df = make_df(
        spark, rows, "customer_id string, churned long, label_observed_at timestamp_ntz"
    )
    source_df.write.parquet(f"{data_dir}/observed_labels.parquet")
    df = read_table(spark, data_dir, "observed_labels")
    assert dict(df.dtypes)["churned"] == "int"
    assert_rows(df, rows)
