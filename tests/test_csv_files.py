"""Tests for reading CSV exports, checked against a reference parser."""

from __future__ import annotations

import csv
import io
from collections import Counter
from itertools import zip_longest

import pytest
from churnwell.jobs.ingestion import run_ingestion
from churnwell.jobs.open_features import (
    EVENT_TYPE,
    SOURCE_COLUMN,
    get_discovered_columns,
    run_open_feature_job,
)
from churnwell.plans import AS_OF, features, ingestion
from churnwell.plans.features_sql import CHURN_FEATURES
from churnwell.schemas import SOURCE_SCHEMAS
from tests.brute_force import parse_csv_records, parse
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import read_rows, write_tables


def read_decodable_files(data_dir, source=None):
    """Return the object key, header and records of each decodable CSV file."""
    return [
        (key, records[0], records[1:])
        for key, source_name, encoding, content in read_rows(data_dir, "source_objects")
        if source in (None, source_name)
        and (records := parse_csv_records(content, encoding))
    ]


def read_typed_records(data_dir, source):
    """Yield the object key, parsed values and raw strings of each record in a source."""
    for key, header, records in read_decodable_files(data_dir, source):
        for record in records:
            raw_values = [
                dict(zip(header, record)).get(name)
                for name in SOURCE_SCHEMAS[source].names
            ]
            types = [field.dataType.simpleString() for field in SOURCE_SCHEMAS[source]]
            yield key, list(map(parse, raw_values, types)), raw_values


def test_raw_scan_preserves_all_fields(spark, data_dir):
    expected = [
        (key, record_no, column_no, name, value)
        for key, header, records in read_decodable_files(data_dir)
        for record_no, record in enumerate(records, 1)
        for column_no, (name, value) in enumerate(
            zip_longest(header, record[: len(header)]), 1
        )
    ]
    assert_rows(ingestion.csv_raw_scan(spark, data_dir), expected)


def test_undecodable_files_are_listed(spark, data_dir):
    objects = read_rows(data_dir, "source_objects")
    expected = [
        (source, key)
        for key, source, encoding, content in objects
        if parse_csv_records(content, encoding) is None
    ]
    assert_rows(
        ingestion.undecodable_csv_files(spark, data_dir).drop("error"), expected
    )


def test_typed_scan_counts_parse_failures(spark, data_dir):
    expected = [
        (
            key,
            *values,
            sum(
                bool(text) and value is None for value, text in zip(values, raw_values)
            ),
        )
        for key, values, raw_values in read_typed_records(data_dir, "product_events")
    ]
    assert_rows(ingestion.csv_typed_scan(spark, data_dir), expected)


def test_inferred_types_parse_all_values(spark, data_dir):
    candidate_types = {
        "integer": ["int"],
        "double": ["double"],
        "boolean": ["boolean"],
        "date": ["date"],
        "timestamp": ["date", "timestamp_ntz"],
        "string": ["string"],
    }

    def can_parse_all(raw_values, type_name):
        return all(
            any(parse(text, dtype) is not None for dtype in candidate_types[type_name])
            for text in raw_values
        )

    expected = []
    for key, header, records in read_decodable_files(data_dir):
        for index, column in enumerate(header):
            values = [
                text for record in records for text in record[index : index + 1] if text
            ]
            inferred = (
                next(name for name in candidate_types if can_parse_all(values, name))
                if values
                else "string"
            )
            expected.append((key, index + 1, column, len(values), inferred))
    assert_rows(ingestion.csv_schema_inference(spark, data_dir), expected)


def test_csv_features_match_sql_on_parsed_records(spark, data_dir, tmp_path):
    table_names = dict(
        zip(SOURCE_SCHEMAS, ("crm_customers", "subscriptions", "product_events"))
    )
    parsed = {
        table: [values for _, values, _ in read_typed_records(data_dir, source)]
        for source, table in table_names.items()
    }
    assert_matches_sql(
        features.features_from_csv(spark, data_dir),
        CHURN_FEATURES,
        write_tables(tmp_path, parsed),
    )


def test_open_schema_features_include_extra_columns_and_event_types(spark, data_dir):
    customers = read_decodable_files(data_dir, "customers")
    columns = sorted(
        {name for _, header, _ in customers for name in header}
        - set(SOURCE_SCHEMAS["customers"].names)
    )
    events = [values for _, values, _ in read_typed_records(data_dir, "product_events")]
    types = sorted(
        {event[3] for event in events}
        - {None, "login", "feature_use", "support_ticket", "payment_failed"}
    )
    counts = Counter((event[1], event[3]) for event in events if event[0])
    active_ids = {event[1] for event in events} - {None}
    expected = []
    for fields in (
        dict(zip_longest(header, record))
        for _, header, records in customers
        for record in records
    ):
        customer_id, values = fields.get("customer_id") or None, [
            fields.get(column) or None for column in columns
        ]
        event_counts = [
            counts[customer_id, event_type] if customer_id in active_ids else None
            for event_type in types
        ]
        expected.append((customer_id, columns, values, types, event_counts))

    result = features.open_schema_features(spark, data_dir)
    base_df = features.features_from_csv(spark, data_dir)
    assert_rows(result.select("customer_id", *result.columns[-4:]), expected)
    assert result.dtypes[:-4] == base_df.dtypes
    assert_rows(result.select(*base_df.columns), base_df.collect())


def test_rerun_discovers_new_columns_without_name_collisions(spark, tmp_path):
    def run_job(customers, events):
        for name, text in {
            "customers": customers,
            "subscriptions": "customer_id",
            "product_events": events,
        }.items():
            (tmp_path / f"{name}.csv").write_text(text)
        run_open_feature_job(spark, str(tmp_path), str(tmp_path / "out"), AS_OF)
        stored = spark.read.parquet(str(tmp_path / "out"))
        [row], kinds = stored.collect(), (SOURCE_COLUMN, EVENT_TYPE)
        return [
            {
                name: row[column]
                for column, name in get_discovered_columns(stored, kind).items()
            }
            for kind in kinds
        ]

    events = "event_id,customer_id,event_type\n1,a,login"
    assert run_job("customer_id\na", events) == [{}, {}]
    events += "\n2,a,Login\n3,a,type_1_login\n4,a,type_1_login\n5,nobody,region"
    assert run_job("customer_id,Region,login,a.b\na,1, 2 ,", events) == [
        {"Region": "1", "login": " 2 ", "a.b": None},
        {"Login": 1, "region": 0, "type_1_login": 2},
    ]
