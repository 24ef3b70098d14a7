"""Streams end with the batch answer however their input is cut up, and whenever they are stopped."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from churnwell.plans import features, streams, streams_sql
from churnwell.schemas import DATE, struct
from churnwell.sources.batches import BatchLog
from churnwell.sources.json_lines import stream_staged_lines
from churnwell.sources.tables import read_table, stream_table
from churnwell.streaming.features import maintain_engagement
from churnwell.streaming.history import PartitionedHistory
from churnwell.streaming.ingestion import load_raw_lines
from churnwell.streaming.live import create_streaming_session
from churnwell.streaming.serving import score_requests
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    ONE_YEAR_AGO,
    SNAPSHOT_TIMES,
    make_df,
    generate_edge_case_rows,
    make_snapshot_row,
    write_tables,
)
from tests.stops import stopped_at

STREAMED_TABLES = {
    streams.stream_raw_load: ["staged_lines"],
    streams.stream_event_quality: ["product_events"],
    streams.stream_engagement_features: ["product_events"],
    streams.stream_latest_subscription: ["subscriptions"],
    streams.stream_online_features: ["scored_snapshots"],
    streams.stream_score_requests: ["scoring_requests"],
    streams.stream_daily_prediction_shift: ["prediction_logs"],
    streams.stream_delayed_accuracy: ["prediction_logs", "observed_labels"],
    streams.stream_feature_drift: ["scored_snapshots"],
}


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_restarts_lose_no_row_and_count_none_twice(spark, tmp_path, query):
    rows = generate_edge_case_rows()
    names = STREAMED_TABLES[query]
    if query is streams.stream_feature_drift:
        rows["scored_snapshots"].sort(key=lambda row: row[1] != SNAPSHOT_TIMES[0])
    data_dir = write_tables(
        tmp_path / "in", {name: rows[name] for name in rows if name not in names}
    )
    output = str(tmp_path / "out")
    sql = getattr(streams_sql, query.__name__.upper())

    def deliver(part):
        thirds = {
            name: rows[name][
                len(rows[name]) * part // 3 : len(rows[name]) * (part + 1) // 3
            ]
            for name in names
        }
        write_tables(tmp_path / "in", thirds, part)

    deliver(0)
    assert_matches_sql(query(spark, data_dir, output), sql, data_dir)
    deliver(1)
    for after_writing in (False, True):
        with stopped_at(BatchLog, "append", after=after_writing):
            query(spark, data_dir, output)
    deliver(2)
    for path in tmp_path.glob("in/*/part-2.parquet"):
        os.utime(path, (ONE_YEAR_AGO, ONE_YEAR_AGO))
    for _ in range(2):
        assert_matches_sql(query(spark, data_dir, output), sql, data_dir)


@pytest.mark.parametrize(
    "query", [streams.stream_event_quality, streams.stream_delayed_accuracy]
)
def test_rows_that_arrive_roughly_in_order_of_time(spark, tmp_path, query):
    rows = generate_edge_case_rows()
    random = Random(5)
    batches = {}
    for name in STREAMED_TABLES[query]:
        for row in rows[name]:
            time = next((value for value in row if isinstance(value, datetime)), None)
            month = (
                time.month % 12 + (random.random() < 0.1)
                if time
                else random.randrange(8)
            )
            batches.setdefault(month, {table: [] for table in STREAMED_TABLES[query]})[
                name
            ].append(row)
    for month in sorted(batches):
        data_dir = write_tables(tmp_path / "in", batches[month], month)
        result = query(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result, getattr(streams_sql, query.__name__.upper()), data_dir)


def test_looking_back_reads_only_the_days_needed_despite_late_rows_and_wrong_clocks(
    spark, tmp_path
):
    history = PartitionedHistory(
        spark, str(tmp_path / "seen [1]"), struct(day=DATE), col("day")
    )
    old = date(1969, 12, 31)
    june = date(2025, 6, 1)
    future = date(2030, 1, 1)

    def arrive(batch, days, margin_days=0):
        arriving = history.add(
            make_df(spark, [(day,) for day in days], "day date"), batch
        )
        return history.near(arriving, batch, margin_days)

    assert (
        arrive(
            "0", [old, None, *(june - timedelta(days) for days in range(40)), future]
        )
        is None
    )
    assert arrive("1", [june + timedelta(5)], margin_days=4).isEmpty()
    for _ in range(2):
        near = arrive(
            "2",
            [
                None,
                old,
                june - timedelta(30),
                june + timedelta(6),
                future + timedelta(1),
            ],
        )
        assert_rows(near, [(None,), (old,), (june - timedelta(30),)])
        assert len({path.split("/")[-3] for path in near.inputFiles()}) == 5
    near = arrive("3", [june + timedelta(2), june + timedelta(4)], margin_days=2)
    assert_rows(near, [(june + timedelta(days),) for days in (0, 5, 6)])


def test_state_is_on_disk_and_the_callers_session_is_left_alone(
    spark, odd_tables, tmp_path, far_from_utc
):
    before = spark.conf.getAll
    streams.stream_daily_prediction_shift(spark, odd_tables, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert (
        create_streaming_session(spark).conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )
    assert spark.conf.getAll == before and SparkSession.active() is spark


def test_a_late_row_of_the_baseline_moves_the_reference_mean(spark, tmp_path):
    write_tables(
        tmp_path, {"prediction_logs": [("R", "a", 0.5, "m", "1", datetime(2025, 2, 1))]}
    )
    for part, (score, expected) in enumerate([(0.1, (0.1, True)), (0.9, (0.5, False))]):
        rows = {
            "scored_snapshots": [
                make_snapshot_row(f"C{part}", datetime(2025, 1, 1), 1.0, score=score)
            ]
        }
        shift = streams.stream_daily_prediction_shift(
            spark, write_tables(tmp_path, rows, part), str(tmp_path / "out")
        )
        assert_rows(shift.select("reference_mean", "shifted"), [expected])


def test_a_baseline_is_not_fixed_before_there_is_a_snapshot(spark, tmp_path):
    rows = generate_edge_case_rows()
    for part in range(2):
        snapshots = rows["scored_snapshots"] if part else []
        arriving = {
            "scored_snapshots": snapshots,
            "prediction_logs": [] if part else rows["prediction_logs"],
        }
        data_dir = write_tables(tmp_path, arriving, part)
        for query in (
            streams.stream_feature_drift,
            streams.stream_daily_prediction_shift,
        ):
            result = query(spark, data_dir, str(tmp_path / query.__name__))
            assert_matches_sql(
                result, getattr(streams_sql, query.__name__.upper()), data_dir
            )


def test_snapshots_may_be_partitioned_by_their_time(
    spark, odd_tables, tmp_path, far_from_utc
):
    snapshots = read_table(spark, odd_tables, "scored_snapshots")
    snapshots.write.partitionBy("feature_created_at").parquet(
        str(tmp_path / "scored_snapshots.parquet")
    )
    assert_rows(
        read_table(spark, str(tmp_path), "scored_snapshots"), snapshots.collect()
    )
    assert_matches_sql(
        streams.stream_feature_drift(spark, str(tmp_path)),
        streams_sql.STREAM_FEATURE_DRIFT,
        odd_tables,
    )


def test_a_folder_name_is_not_taken_for_a_pattern(spark, tmp_path):
    rows = [("S1", "a", None, None, None, None, None)]
    data_dir = write_tables(tmp_path / "billing [1]", {"subscriptions": rows})
    assert_rows(streams.stream_latest_subscription(spark, data_dir), rows)


def test_a_late_label_displaces_the_one_matched_so_far(spark, tmp_path):
    def arrive(part, predictions=(), labels=()):
        data_dir = write_tables(
            tmp_path, {"prediction_logs": predictions, "observed_labels": labels}, part
        )
        return streams.stream_delayed_accuracy(
            spark, data_dir, str(tmp_path / "out")
        ).drop("scored_day")

    assert_rows(arrive(0, labels=[("a", 1, datetime(2025, 1, 20))]), [])
    assert_rows(
        arrive(1, predictions=[("R", "a", 0.9, "m", "1", datetime(2025, 1, 1))]),
        [(1, 0, 0, 0, 1.0)],
    )
    assert_rows(
        arrive(2, labels=[("a", 0, datetime(2025, 1, 10))]), [(0, 1, 0, 0, 0.0)]
    )
    too_late_or_early = [
        ("a", 1, datetime(2025, 1, 31)),
        ("a", 1, datetime(2024, 12, 5)),
    ]
    assert_rows(arrive(3, labels=too_late_or_early), [(0, 1, 0, 0, 0.0)])
    assert_rows(arrive(4, labels=[(None, 1, None)]), [(0, 1, 0, 0, 0.0)])


def test_a_running_stream_takes_up_files_as_they_appear(spark, tmp_path):
    events = generate_edge_case_rows()["product_events"]
    data_dir = write_tables(tmp_path, {"product_events": events[:100]})
    stream = stream_table(spark, data_dir, "product_events", files_per_batch=1)
    live = maintain_engagement(stream, str(tmp_path / "out"), "100 milliseconds")
    try:
        live.query.processAllAvailable()
        write_tables(tmp_path / "upload", {"product_events": events[100:]}, 1)
        name = "product_events.parquet/part-1.parquet"
        (tmp_path / "upload" / name).rename(tmp_path / name)
        live.query.processAllAvailable()
        assert_matches_sql(
            live.read(), streams_sql.STREAM_ENGAGEMENT_FEATURES, data_dir
        )
    finally:
        live.query.stop()


def test_raw_files_are_loaded_once_as_they_land(spark, tmp_path):
    def load():
        lines = stream_staged_lines(spark, str(tmp_path / "raw"))
        return load_raw_lines(lines, str(tmp_path / "audit")).when_done()

    expected = []
    for name in (
        "crm/loaded_at=1/a.jsonl",
        "crm/loaded_at=2/a.jsonl",
        "_staging/run/a.jsonl",
    ):
        (tmp_path / "raw" / name).parent.mkdir(parents=True)
        # The second line is cut off on purpose.
        (tmp_path / "raw" / name).write_text('{"customer_id": "a"}\n{"customer_id":\n')
        expected += [] if name.startswith("_") else [(name, 1, 1, 1)]
        assert_rows(load(), expected)
