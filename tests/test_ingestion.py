"""Tests for landing sources and for loading and validating the raw zone. Malformed lines are synthetic test data."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col, to_json, variant_get
from pyspark.sql.types import ArrayType

from churnwell.config import Source
from churnwell.errors import ConfigurationError, SourceError
from churnwell.functions.checksums import content_checksum
from churnwell.functions.documents import with_parsed_json
from churnwell.jobs.ingestion import check_keys, run_ingestion
from churnwell.jobs.raw_audit import RawAuditTable
from churnwell.plans import AS_OF, features, ingestion, validation
from churnwell.plans.ingestion_sql import MANIFEST_DIFF_WITHOUT_CHECKSUM
from churnwell.schemas import DOUBLE, SOURCE_SCHEMAS, STRING
from churnwell.sources import files, json_lines
from churnwell.sources.batches import BatchLog
from churnwell.sources.landing import LandingZone, build_table_payloads
from churnwell.sources.raw_zone import parse_records
from churnwell.streaming.ingestion import load_raw_files
from tests.brute_force import parse_csv_records
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    ONE_YEAR_AGO,
    MALFORMED_JSON,
    make_df,
    generate_edge_case_rows,
    read_rows,
    write_tables,
)
from tests.stops import stopped_at


def read_landed_lines(snapshot_dir):
    return [
        line
        for path in sorted(snapshot_dir.glob("*.jsonl"))
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def test_records_land_exactly_once_with_sorted_keys(spark, data_dir, tmp_path):
    expected = {}
    for _, source, encoding, content in read_rows(data_dir, "source_objects"):
        expected.setdefault(source, []).append(parse_csv_records(content, encoding))
    manifest = ingestion.ingest_sources(spark, data_dir, str(tmp_path)).collect()

    assert sorted(row["source_name"] for row in manifest) == sorted(expected)
    for row in manifest:
        accepted_files = [
            records for records in expected[row["source_name"]] if records is not None
        ]
        documents = [
            tuple(
                sorted(dict(zip_longest(records[0], record[: len(records[0])])).items())
            )
            for records in accepted_files
            for record in records[1:]
        ]
        snapshot = tmp_path / row["source_name"] / "loaded_at=20250701T000000Z"
        assert Counter(
            tuple(json.loads(line).items()) for line in read_landed_lines(snapshot)
        ) == Counter(documents)
        rejected_count = len(expected[row["source_name"]]) - len(accepted_files)
        assert row[1:5] == (
            len(accepted_files),
            rejected_count,
            len(documents),
            f"file:{snapshot}",
        )
        assert (
            re.fullmatch("[0-9a-f]{64}", row["checksum"])
            and row["loaded_at_utc"] == "20250701T000000Z"
        )
        file_status_df = LandingZone(spark, str(tmp_path)).file_verdicts(
            row["source_name"], AS_OF
        )
        assert file_status_df.filter("error IS NOT NULL").count() == rejected_count


@pytest.mark.parametrize(
    "stop", [(LandingZone, "_publish", 2), (files, "move", 2), (BatchLog, "append", 1)]
)
def test_rerun_completes_interrupted_ingestion(spark, odd_tables, tmp_path, stop):
    expected = (
        ingestion.ingest_sources(spark, odd_tables).drop("destination_uri").collect()
    )
    with stopped_at(*stop):
        ingestion.ingest_sources(spark, odd_tables, str(tmp_path))
    committed_sources = {
        marker.parts[-3] for marker in tmp_path.glob("*/loaded_at=*/_SUCCESS")
    }
    visible_df, _ = LandingZone(spark, str(tmp_path)).lines_and_listing()
    assert visible_df.count() == sum(
        row["records"] for row in expected if row["source_name"] in committed_sources
    )
    for _ in range(2):
        ingestion.ingest_sources(spark, odd_tables, str(tmp_path))
    assert_rows(
        LandingZone(spark, str(tmp_path)).manifest.read().drop("destination_uri"),
        expected,
    )


def test_source_types_land_identical_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('plan,id\n"pro, yearly",1\n,é\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(
        'id,plan\né,\n1,"pro, yearly"\n', encoding="iso-8859-1"
    )
    (tmp_path / "c.jsonl").write_text(
        '{"plan": "pro, yearly", "id": "1"}\n\n{"id": "\\u00e9", "plan": ""}\n'
    )
    sources = [
        Source("local", "local_csv", str(tmp_path / "a.csv")),
        Source(
            "large", "local_csv", str(tmp_path / "a.csv"), options={"splittable": True}
        ),
        Source(
            "remote",
            "object_store_csv",
            (tmp_path / "b.csv").as_uri(),
            options={"encoding": "iso-8859-1"},
        ),
        Source("lines", "jsonl", str(tmp_path / "c.jsonl")),
    ]
    manifest = run_ingestion(spark, sources, str(tmp_path / "raw")).collect()
    assert [(row["records"], row["checksum"]) for row in manifest] == [
        (2, manifest[0]["checksum"])
    ] * 4
    assert {row["accepted_files"] for row in manifest} == {1}

    filtered_manifest = run_ingestion(
        spark, sources, str(tmp_path / "raw"), ["lines"], AS_OF
    )
    assert [row["source_name"] for row in filtered_manifest.collect()] == ["lines"]


def test_committed_snapshot_is_not_overwritten(spark, tmp_path):
    source = Source("crm", "local_csv", str(tmp_path / "crm.csv"))
    for content in ("id\n1\n", "id\n2\n3\n"):
        (tmp_path / "crm.csv").write_text(content)
        assert (
            run_ingestion(spark, [source], str(tmp_path), loaded_at=AS_OF).first()[
                "records"
            ]
            == 1
        )
    assert read_landed_lines(tmp_path / "crm" / "loaded_at=20250701T000000Z") == [
        '{"id":"1"}'
    ]


def test_unreadable_or_misconfigured_sources_raise(spark, tmp_path):
    (tmp_path / "cut.jsonl").write_text('{"id": 1}\n{"id": \n')
    cases = [
        (
            Source("s", "local_csv", str(tmp_path / "absent.csv")),
            SourceError,
            "absent.csv",
        ),
        (
            Source("s", "jsonl", str(tmp_path / "absent.jsonl")),
            SourceError,
            "absent.jsonl",
        ),
        (Source("s", "jsonl", str(tmp_path / "cut.jsonl")), SourceError, "cut.jsonl"),
        (
            Source("../s", "local_csv", str(tmp_path / "cut.jsonl")),
            SourceError,
            "folder",
        ),
        (
            Source("s", "object_store_csv", "bucket/key.csv"),
            ConfigurationError,
            "scheme",
        ),
        (Source("s", "database", "jdbc:none"), ConfigurationError, "table or a query"),
    ]
    for source, error, message in cases:
        with pytest.raises(error, match=message):
            run_ingestion(spark, [source], str(tmp_path / "raw"))
    with pytest.raises(ConfigurationError, match="other"):
        run_ingestion(spark, [cases[0][0]], str(tmp_path / "raw"), ["other"])
    with pytest.raises(ConfigurationError, match="ftp"):
        Source("s", "ftp", "somewhere")
    assert not (tmp_path / "raw").exists()


def test_jdbc_ingestion_preserves_timestamps_and_keys(spark, tmp_path, far_from_utc):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    rows = [("E1", datetime(2025, 1, 1, 10, 0, 0, 123456))]
    url = "jdbc:derby:memory:product;create=true"
    make_df(spark, rows, "EVENT_ID string, EVENT_TIMESTAMP timestamp_ntz").write.jdbc(
        url, "EVENTS"
    )
    sources = [Source("events", "database", url, "EVENT_ID", "EVENTS")]
    raw_root = str(tmp_path / "raw")
    run_ingestion(spark, sources, raw_root, loaded_at=AS_OF)

    landed = parse_records(
        json_lines.read_staged_lines(spark, raw_root), SOURCE_SCHEMAS["product_events"]
    )
    assert_rows(landed.select("event_id", "event_timestamp"), rows)
    assert check_keys(spark, sources, raw_root, AS_OF).first()["passed"]


def test_table_round_trips_through_landing_zone(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    events = generate_edge_case_rows()["product_events"]
    zone.land(
        build_table_payloads(make_df(spark, events, "product_events"), "events"),
        ["events"],
        AS_OF,
    )
    assert_rows(zone.read("events", AS_OF, SOURCE_SCHEMAS["product_events"]), events)


def test_checksum_ignores_row_order_and_detects_content_changes(spark):
    variants = {
        "a": "xyz",
        "shuffled": "zxy",
        "changed": "xyw",
        "short": "xy",
        "doubled": "xyzz",
        "tripled": "xyzzz",
    }
    rows = [(name, record) for name, records in variants.items() for record in records]
    df = make_df(spark, rows, "name string, record string").repartition(5)
    checksums = dict(df.groupBy("name").agg(content_checksum(col("record"))).collect())
    assert (
        checksums["a"] == checksums["shuffled"]
        and len(set(checksums.values())) == len(variants) - 1
    )


def test_manifest_diff_matches_line_comparison(spark, data_dir):
    diff = ingestion.manifest_diff(spark, data_dir)
    assert_matches_sql(diff.drop("checksum"), MANIFEST_DIFF_WITHOUT_CHECKSUM, data_dir)


def test_json_parsing_requires_single_well_formed_object(spark):
    valid = {
        '{"a": 1, "a": 2}': '{"a":2}',
        ' \t{"a": {"b": [null]}} ': '{"a":{"b":[null]}}',
        "{}": "{}",
    }
    invalid = [
        *MALFORMED_JSON,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1},"1"]',
        "null",
        "",
        None,
    ]
    parsed = with_parsed_json(
        make_df(spark, [(text,) for text in [*valid, *invalid]], "text string"), "text"
    )
    assert_rows(
        parsed.select("text", to_json("document")),
        [*valid.items(), *((text, None) for text in invalid)],
    )


def test_read_jsonl_applies_schema_and_rejects_malformed_files(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        '{"n": "1.5", "in": {"tags": ["x", 1]}}\r\n\n{"n": 2}\n'
    )
    fields = {"n": DOUBLE, "in.tags": ArrayType(STRING)}
    assert_rows(
        json_lines.read_jsonl(spark, str(tmp_path), fields),
        [(1.5, ["x", None]), (2.0, None)],
    )
    for name in ("b.jsonl", "c.jsonl"):
        (tmp_path / name).write_text("{")
    with pytest.raises(SourceError, match="b.jsonl, c.jsonl"):
        json_lines.read_jsonl(spark, str(tmp_path), fields)


def test_file_checksum_is_preserved_across_input_splits(spark, tmp_path, as_if_large):
    lines = [json.dumps({"n": i}) for i in range(3000)]
    (tmp_path / "a b+c%.jsonl").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        checksums = json_lines.compute_file_checksums(
            json_lines.read_staged_lines(spark, str(tmp_path), numbered=True)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    content = "".join(lines).encode()
    assert_rows(
        checksums,
        [("a b+c%.jsonl", 3000, len(content), hashlib.sha256(content).hexdigest())],
    )


def test_audit_load_skips_loaded_files_and_retries_rejected_files(spark, tmp_path):
    audit = RawAuditTable(spark, str(tmp_path))
    base_lines = [
        ("a.jsonl", 1, '{"n": {"m": 1}}'),
        ("a.jsonl", 2, '{"n": {"m": 1}}'),
        ("c.txt", 1, '{"n": {"m": 9}}'),
    ]

    def load(*extra_lines):
        audit.load(make_df(spark, [*base_lines, *extra_lines], "staged_lines"), AS_OF)
        return audit.read().select(
            "source_file", variant_get("raw", "$.n.m", "int"), "loaded_at"
        )

    for write_no in (1, 2):
        with stopped_at(BatchLog, "append", write_no):
            load(("b.jsonl", 1, '{"n":'))
    audit.load(make_df(spark, [], "staged_lines"), AS_OF)
    assert audit.read().isEmpty()
    assert_rows(load(("b.jsonl", 1, '{"n":')), [("a.jsonl", 1, AS_OF)] * 2)
    assert_rows(audit.rejected_files(), [("b.jsonl", 0, 1)])
    for _ in range(2):
        assert_rows(
            load(("b.jsonl", 1, '{"n": {"m": 2}}')),
            [("a.jsonl", 1, AS_OF)] * 2 + [("b.jsonl", 2, AS_OF)],
        )
    assert audit.rejected_files().isEmpty()


def test_raw_zone_features_record_snapshot_lineage(spark, odd_tables, tmp_path):
    features.features_from_raw_zone(
        spark, odd_tables, str(tmp_path), datetime(2025, 7, 2)
    )
    assert spark.read.json(
        str(tmp_path / "_lineage" / "data_version")
    ).first().asDict() == {
        "customers": "20250602T000000Z",
        "subscriptions": "20250601T000000Z",
        "product_events": "20250309T023000Z",
    }
    assert spark.read.parquet(str(tmp_path)).count() == 20


def test_snapshot_directory_without_success_marker_raises(spark, odd_tables, tmp_path):
    (tmp_path / "customers/loaded_at=20250701T000000Z").mkdir(parents=True)
    (tmp_path / "customers/loaded_at=20250701T000000Z/part-0.jsonl").write_text("{}")
    with pytest.raises(SourceError, match="without a marker"):
        ingestion.ingest_sources(spark, odd_tables, str(tmp_path))


def test_audit_table_preserves_arbitrarily_large_numbers(spark, tmp_path):
    line = '{"long": 1234567890123456789012345678901234567890123, "large": 1e400}'
    data_dir = write_tables(tmp_path, {"staged_lines": [("a.jsonl", 1, line)]})
    assert_rows(ingestion.raw_audit_load(spark, data_dir), [("a.jsonl", None, 2, line)])


@pytest.mark.parametrize(
    "line",
    [
        pytest.param(json.dumps({"text": "a\n" * 10_500_000}), id="string"),
        pytest.param(json.dumps({"k" * 60_000: 1}), id="key"),
        pytest.param('{"n": ' + "7" * 2_000 + "}", id="number"),
        pytest.param('{"n": ' + "[" * 1_500 + "]" * 1_500 + "}", id="nesting"),
    ],
)
def test_json_exceeding_parser_limits_is_not_reported_as_malformed(
    spark, tmp_path, line
):
    rows = {
        "staged_lines": [("a.jsonl", 1, line)],
        "scoring_requests": [("R", AS_OF, line)],
    }
    with pytest.raises(
        Exception,
        match="a.jsonl has a line beyond the JSON limits: strings of 20 million",
    ):
        ingestion.malformed_staged_files(spark, write_tables(tmp_path, rows)).collect()
    assert (
        validation.validate_scoring_requests(spark, str(tmp_path)).first()["outcome"]
        == "beyond_parser_limits"
    )


def test_long_line_with_syntax_error_is_reported_as_malformed(spark, tmp_path):
    lines = [
        ("a.jsonl", 1, '{"a": "' + "x" * 5_000),
        ("a.jsonl", 2, '{"a": "\\q", "b": "' + "x" * 5_000 + '"}'),
    ]
    malformed_df = ingestion.malformed_staged_files(
        spark, write_tables(tmp_path, {"staged_lines": lines})
    )
    assert_rows(malformed_df, [("a.jsonl", 0, 2)])


def test_loads_old_files_and_retries_all_rejected_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("churnwell.streaming.ingestion.RETRIED_FILES_AT_ONCE", 2)
    raw_dir = tmp_path / "raw"
    audit = RawAuditTable(spark, str(tmp_path / "audit"))
    raw_dir.mkdir()
    for name in "abc":
        (raw_dir / f"{name}.jsonl").write_text("{")
    assert load_raw_files(audit, str(raw_dir)).when_done().count() == 3
    for name in "abcd":
        (raw_dir / f"{name}.jsonl").write_text("{}")
    os.utime(raw_dir / "d.jsonl", (ONE_YEAR_AGO, ONE_YEAR_AGO))
    assert (
        load_raw_files(audit, str(raw_dir)).when_done().isEmpty()
        and audit.read().count() == 4
    )


def test_deleted_rejected_file_is_omitted_from_result_but_retained_in_audit(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    audit = RawAuditTable(spark, str(tmp_path / "audit"))
    raw_dir.mkdir()
    # Write deliberately truncated JSON documents.
    for name in ("gone", "still here"):
        (raw_dir / f"{name}.jsonl").write_text("{")
    assert load_raw_files(audit, str(raw_dir)).when_done().count() == 2
    (raw_dir / "gone.jsonl").unlink()
    assert_rows(
        load_raw_files(audit, str(raw_dir)).when_done(), [("still here.jsonl", 0, 1)]
    )
    (raw_dir / "still here.jsonl").unlink()
    assert (
        load_raw_files(audit, str(raw_dir)).when_done().isEmpty()
        and audit.rejected_files().count() == 2
    )
