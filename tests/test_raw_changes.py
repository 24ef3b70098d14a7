"""Check raw snapshot change detection on synthetic data against hand-computed results and a Python reference."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

from churnwell.jobs import raw_changes
from churnwell.plans.ingestion import raw_snapshot_changes
from churnwell.schemas import SOURCE_KEYS
from tests.compare import assert_rows
from tests.made_up import read_rows, write_tables
from tests.stops import stopped_at


def read_valid_snapshots(data_dir):
    """Yield (source, load timestamp, records by key) in sorted order, skipping snapshots with malformed lines."""
    lines_by_snapshot = defaultdict(list)
    for file_name, _, line in read_rows(data_dir, "staged_lines"):
        if match := re.fullmatch(r"([^/]+)/loaded_at=([^/]+)/[^/]*\.jsonl", file_name):
            lines_by_snapshot[match.groups()] += [line] if line.strip() else []
    for (source, loaded_at), lines in sorted(lines_by_snapshot.items()):
        by_key = defaultdict(list)
        try:
            for record in map(json.loads, lines):
                if isinstance(key := record.get(SOURCE_KEYS.get(source)), str) and key:
                    by_key[key].append(
                        {
                            field: json.dumps(value, sort_keys=True)
                            for field, value in record.items()
                        }
                    )
        except (ValueError, AttributeError):
            continue
        yield source, loaded_at, by_key


def test_changes_match_python_reference(spark, data_dir):
    expected, latest_by_source = [], {}
    for source, loaded_at, current in read_valid_snapshots(data_dir):
        previous_loaded_at, previous = latest_by_source.get(source, (None, {}))
        for key in {*current, *previous}:
            versions = new, old = current.get(key, []), previous.get(key, [])
            counts = [
                Counter(frozenset(record.items()) for record in records)
                for records in versions
            ]
            change_type = (
                "repeats_changed" if counts[0].keys() == counts[1].keys() else "updated"
            )
            change_type = "inserted" if not old else change_type if new else "deleted"
            names = sorted(set().union(*new, *old)) if change_type == "updated" else []
            changed_fields = [
                name
                for name in names
                if {r.get(name) for r in new} != {r.get(name) for r in old}
            ]
            if counts[0] != counts[1]:
                expected.append(
                    (
                        source,
                        loaded_at,
                        key,
                        previous_loaded_at,
                        change_type,
                        len(new),
                        len(old),
                        changed_fields,
                    )
                )
        latest_by_source[source] = loaded_at, dict(current)
    assert_rows(raw_snapshot_changes(spark, data_dir), expected)


def test_changes_match_hand_computed_values_and_rerun_is_idempotent(spark, tmp_path):
    snapshots = {
        "1": [
            '{"id": "same", "x": "é"}',
            '{"id": "twice"}',
            '{"id": "null", "x": null}',
            '{"id": "gone"}',
        ],
        "2": ['{"id": "cut off"'],
        "3": [
            '{"x": "\\u00e9", "id": "same"}',
            *['{"id": "twice"}'] * 2,
            '{"id": "null", "y": []}',
            '{"id": 5}',
        ],
    }
    staged_lines = [
        (f"crm/loaded_at={loaded_at}/a.jsonl", line_no, line)
        for loaded_at, lines in snapshots.items()
        for line_no, line in enumerate(lines, 1)
    ]
    data_dir = write_tables(tmp_path, {"staged_lines": staged_lines})
    for _ in range(2):
        changes = raw_snapshot_changes(
            spark, data_dir, str(tmp_path / "out"), {"crm": "id"}
        )
    assert_rows(
        changes.drop("source_name"),
        [
            *(
                ("1", key, None, "inserted", 1, 0, [])
                for key in ("same", "twice", "null", "gone")
            ),
            ("3", "twice", "1", "repeats_changed", 2, 1, []),
            ("3", "null", "1", "updated", 1, 1, ["x", "y"]),
            ("3", "gone", "1", "deleted", 0, 1, []),
        ],
    )
    report = spark.read.json(str(tmp_path / "out/snapshots")).select(
        "loaded_at_utc", "left_out", "keyless_records"
    )
    assert_rows(report, [("1", False, 0), ("2", True, 0), ("3", False, 1)])


def test_late_files_recompute_only_affected_diffs(spark, tmp_path):
    def write_batch(part, **keys_by_snapshot):
        staged_lines = [
            (
                f"customers/loaded_at={loaded_at}/{part}.jsonl",
                line_no,
                json.dumps({"customer_id": key}),
            )
            for loaded_at, keys in keys_by_snapshot.items()
            for line_no, key in enumerate(keys, 1)
        ]
        return write_tables(tmp_path, {"staged_lines": staged_lines}, part)

    output = str(tmp_path / "out")
    raw_snapshot_changes(spark, write_batch(0, t1="ab", t2="a", t4="abc"), output)
    initial_changes = spark.read.parquet(f"{output}/changes")
    oldest_file = (
        initial_changes.filter("loaded_at_utc = 't1'")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    data_dir = write_batch(1, t2="b", t3="abc", t5="bc")
    with stopped_at(raw_changes, "write_reports"):
        raw_snapshot_changes(spark, data_dir, output)

    expected = [
        ("t1", "a", "inserted"),
        ("t1", "b", "inserted"),
        ("t3", "c", "inserted"),
        ("t5", "a", "deleted"),
    ]
    for changes in (
        raw_snapshot_changes(spark, data_dir, output),
        spark.read.parquet(f"{output}/changes"),
    ):
        assert_rows(
            changes.select("loaded_at_utc", "record_key", "change_type"), expected
        )
    assert oldest_file in changes.inputFiles()
