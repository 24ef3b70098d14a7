"""Tests for the CLI and configuration loading."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from churnwell.cli import main
from churnwell.config import DEFAULT_MONITORING, DEFAULT_TRAINING, load_config
from churnwell.errors import ConfigurationError

AS_OF = "--as-of=2025-07-01T02:00:00+02:00"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_command


@pytest.fixture
def config(tmp_path):
    """Write a config file and synthetic CSV exports in which low-revenue customers churn."""
    customers = [
        f"C{i},2024-01-01,pro,{i + (i % 3 > 0) * 100},{int(i % 3 == 0)}"
        for i in range(48)
    ]
    exports = {
        "customers": [
            "customer_id,signup_date,plan_type,monthly_recurring_revenue,churned",
            *customers,
        ],
        "subscriptions": [
            "subscription_id,customer_id,billing_interval",
            "S1,C1,annual",
        ],
        "product_events": [
            "event_id,customer_id,event_timestamp,event_type",
            "E1,C1,2025-01-01T10:00:00,login",
        ],
    }
    for name, lines in exports.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    sources = {
        name: {"source_type": "local_csv", "uri": str(tmp_path / f"{name}.csv")}
        for name in exports
    }
    sources["customers"]["primary_key"] = "customer_id"
    settings = {
        "data_sources": sources,
        "training": {"candidates": ["logistic_regression"], "folds": 2},
    }
    (tmp_path / "config.yaml").write_text(json.dumps(settings))
    return tmp_path / "config.yaml"


def test_pipeline_runs_end_to_end_from_ingestion_to_scoring(run, config, tmp_path):
    raw, curated, registry = (
        tmp_path / name for name in ("raw", "curated", "registry")
    )
    manifest = run("ingest", "--config", config, "--raw-root", raw, AS_OF)
    assert sorted((row["records"], row["loaded_at_utc"]) for row in manifest)[-1] == (
        48,
        "20250701T000000Z",
    )
    [key_check] = run("check-keys", "--config", config, "--raw-root", raw, AS_OF)
    assert (key_check["source_name"], key_check["total_rows"], key_check["passed"]) == (
        "customers",
        48,
        True,
    )
    assert run("load-raw", "--raw-root", raw, "--output", tmp_path / "audit") == []
    [changes] = run(
        "changes",
        "--config",
        config,
        "--raw-root",
        raw,
        "--output",
        tmp_path / "changes",
    )
    assert (changes["source_name"], changes["change_type"], changes["count"]) == (
        "customers",
        "inserted",
        48,
    )
    assert run(
        "features", "--input-root", tmp_path, "--output", curated, "--open-schema"
    ) == [{"count": 48}]
    assert len(run("validate", "--input-root", tmp_path)) == 7
    assert run("features", "--raw-root", raw, "--output", curated, AS_OF) == [
        {"count": 48}
    ]
    merged = run(
        "refresh-store", "--input-root", tmp_path, "--store", tmp_path / "store", AS_OF
    )
    assert merged == [{"merge_action": "inserted", "count": 48}]
    assert (
        run(
            "refresh-store",
            "--input-root",
            tmp_path,
            "--store",
            tmp_path / "store",
            "--stale-only",
        )
        == []
    )

    [report] = run(
        "train",
        "--config",
        config,
        "--input-root",
        tmp_path,
        "--artifact-dir",
        registry,
        AS_OF,
    )
    assert report["champion"] == "logistic_regression"
    scored = run(
        "score",
        "--features",
        curated,
        "--artifact-dir",
        registry,
        "--log",
        tmp_path / "log",
        AS_OF,
    )
    assert {row["churn_prediction"]: row["count"] for row in scored} == {0: 32, 1: 16}


def test_serving_uses_released_model_not_latest_registered(
    run, config, tables, tmp_path
):
    path_args = "--data-dir", tables, "--artifact-dir", tmp_path / "registry"
    deploy_args = (
        "release",
        "deploy",
        *path_args,
        "--model=churn_logistic_regression",
        "--version=1",
        "--first-version=7",
    )

    def get_served_versions(output, *options):
        return {
            row["model_version"]
            for row in run("serve", *path_args, "--output", tmp_path / output, *options)
        }

    run("train", "--config", config, "--input-root", tables, *path_args[2:], AS_OF)
    [action] = run(*deploy_args, "--approved", "--minimum-auc=0.999", AS_OF)
    assert (
        action["outcome"] == "failed_offline" and 0.78 < action["offline_auc"] < 0.999
    )
    assert get_served_versions("released") == {"7"} and get_served_versions(
        "pinned", "--model=churn_logistic_regression"
    ) == {"1"}
    assert run("release", "rollback", *path_args)[0]["outcome"] == "nothing_to_undo"


def test_queries_run_by_name_and_feed_the_monitor(run, small_tables, tmp_path):
    snapshot = tmp_path / "snapshot"
    assert (
        len(
            run(
                "query",
                "score_current_customers",
                "--data-dir",
                small_tables,
                "--result",
                snapshot,
            )
        )
        == 50
    )
    snapshot_args = "--reference", snapshot, "--current", snapshot
    [report] = run(
        "monitor", *snapshot_args, "--output", tmp_path / "report", "--min-records=5"
    )
    assert report["retraining_decision"] == {"should_retrain": False, "reasons": []}


def test_failures_print_error_and_exit_with_status_one(run, odd_tables, tmp_path):
    assert "unique_key(customer_id)" in run(
        "validate", "--input-root", odd_tables, status=1
    )
    assert "no such file" in run(
        "features", "--input-root", tmp_path, "--output", tmp_path / "out", status=1
    )
    assert "absent.yaml" in run(
        "ingest", "--config", tmp_path / "absent.yaml", "--raw-root", tmp_path, status=1
    )
    assert "takes no output" in run(
        "query", "roc_curve", "--data-dir", odd_tables, "--output", tmp_path, status=1
    )


def test_example_config_matches_defaults(monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("BILLING_PASSWORD", "not-a-real-password")
    config = load_config(str(Path(__file__).parent.parent / "config.example.yaml"))
    assert (config.training, config.monitoring) == (
        DEFAULT_TRAINING,
        DEFAULT_MONITORING,
    )
    assert config.sources[1].options["connection"]["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(config)


@pytest.mark.parametrize(
    "text",
    [
        "training: {metrik: f1}",
        "training: {metric: luck}",
        "training: {folds: 1}",
        "a: [",
    ],
)
def test_invalid_config_raises_configuration_error(tmp_path, text):
    (tmp_path / "config.yaml").write_text(text)
    with pytest.raises(ConfigurationError):
        load_config(str(tmp_path / "config.yaml"))
