"""Model health reports: feature drift, prediction shift, accuracy degradation and the retraining decision."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from churnwell.config import DEFAULT_MONITORING, MonitoringSettings
from churnwell.functions.scores import mean_score
from churnwell.functions.signals import (
    accuracy_drop,
    prediction_shift,
    retraining_decision,
)
from churnwell.functions.times import timestamp_literal
from churnwell.operators.drift import Baseline, BinningSettings
from churnwell.operators.evaluation import accuracy
from churnwell.operators.groups import join_aggregates
from churnwell.operators.labels import with_labels
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.schemas import (
    BOOLEAN,
    CUSTOMER_ID_COL,
    DOUBLE,
    LONG,
    NUMERIC_INPUTS,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
    STRING,
    TIMESTAMP,
    struct,
)
from churnwell.session import (
    collect_bounded,
    run_in_parallel,
    create_local_df,
    materialize,
)

HEALTH_REPORT_SCHEMA = struct(
    current_records=LONG,
    feature_drift=ArrayType(struct(feature=STRING, psi=DOUBLE, drifted=BOOLEAN)),
    accuracy_degradation=struct(
        reference_accuracy=DOUBLE,
        current_accuracy=DOUBLE,
        absolute_drop=DOUBLE,
        degraded=BOOLEAN,
    ),
    prediction_distribution_shift=struct(
        reference_mean=DOUBLE,
        current_mean=DOUBLE,
        absolute_shift=DOUBLE,
        shifted=BOOLEAN,
    ),
    retraining_decision=struct(should_retrain=BOOLEAN, reasons=ArrayType(STRING)),
)

BASELINE_TIME_COL = "baseline_created_at"
BACKTEST_SCHEMA = struct(
    feature_created_at=TIMESTAMP,
    baseline_created_at=TIMESTAMP,
    current_records=LONG,
    drifted=BOOLEAN,
    shifted=BOOLEAN,
    degraded=BOOLEAN,
    should_retrain=BOOLEAN,
)


def health_report(
    reference_df: DataFrame,
    current_df: DataFrame,
    reference_accuracy: float | None,
    current_accuracy: float | None,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Build a nested health report comparing two scored snapshots, using precomputed accuracies."""
    metric_dfs = [
        _aggregate_feature_drift(
            Baseline.fit(reference_df).compare(
                current_df, threshold=settings.psi_threshold
            )
        ),
        reference_df.agg(mean_score(col(SCORE_COL)).alias("reference_mean")),
        current_df.agg(
            count("*").alias("current_records"),
            mean_score(col(SCORE_COL)).alias("current_mean"),
        ),
    ]
    accuracies = {
        "reference_accuracy": reference_accuracy,
        "current_accuracy": current_accuracy,
    }
    metrics_df = join_aggregates(metric_dfs).withColumns(
        {name: lit(value).cast("double") for name, value in accuracies.items()}
    )
    return _build_reports(metrics_df, [], settings)


def build_snapshot_reports(
    series: SnapshotSeries,
    labels_df: DataFrame,
    snapshot_times: Sequence[datetime],
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Build a nested report comparing each requested snapshot to the earliest, with accuracy from delayed labels."""
    baseline, summaries_df = run_in_parallel(
        labels_df.sparkSession,
        [
            lambda: Baseline.fit(series.earliest),
            lambda: _summarize_snapshots(
                series.taken_at([*series.times[:1], *snapshot_times]), labels_df
            ),
        ],
    )
    return _compare_to_baseline(
        baseline, series.earliest_time, series, summaries_df, snapshot_times, settings
    )


def flatten_reports(reports_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten nested reports, returning the PSI values as a single array in feature order."""
    return reports_df.select(
        *by,
        "current_records",
        col("feature_drift.psi").alias("psi"),
        _drifted_features().alias("drifted_features"),
        "prediction_distribution_shift.*",
        "accuracy_degradation.*",
        "retraining_decision.*",
    )


def explode_feature_drift(reports_df: DataFrame) -> DataFrame:
    """Explode nested reports to one row per feature, each with its report's retraining decision."""
    exploded_df = reports_df.select(
        posexplode("feature_drift").alias("place", "drift"), "retraining_decision"
    )
    return exploded_df.select(
        "drift.feature",
        (col("place") + 1).alias("feature_no"),
        "drift.psi",
        "drift.drifted",
        "retraining_decision.*",
    )


def compute_drift_history(
    series: SnapshotSeries, settings: MonitoringSettings = DEFAULT_MONITORING
) -> DataFrame:
    """Compute drift for each snapshot after the first, against both the earliest and the previous snapshot."""
    snapshot_times = series.times
    reference_df = series.taken_at(snapshot_times[:-1]).withColumnRenamed(
        SNAPSHOT_TIME_COL, BASELINE_TIME_COL
    )
    baselines = Baseline.fit(
        reference_df, BinningSettings(segments=[BASELINE_TIME_COL])
    )

    # Safe to broadcast: two rows per snapshot, and the snapshot count has already been checked.
    comparisons_df = create_local_df(
        reference_df.sparkSession,
        (
            {
                SNAPSHOT_TIME_COL: current_time,
                BASELINE_TIME_COL: previous_time if is_previous else snapshot_times[0],
                "_is_previous": is_previous,
            }
            for previous_time, current_time in zip(snapshot_times, snapshot_times[1:])
            for is_previous in (False, True)
        ),
        struct(
            feature_created_at=TIMESTAMP,
            baseline_created_at=TIMESTAMP,
            _is_previous=BOOLEAN,
        ),
    )
    current_df = series.rows.join(broadcast(comparisons_df), SNAPSHOT_TIME_COL)
    is_previous = col("_is_previous")
    return (
        baselines.compare(
            current_df, [SNAPSHOT_TIME_COL, "_is_previous"], settings.psi_threshold
        )
        .groupBy(SNAPSHOT_TIME_COL, "feature")
        .agg(
            F.max(when(~is_previous, col("psi"))).alias("psi"),
            F.max(~is_previous & col("drifted")).alias("drifted"),
            F.max(when(is_previous, col("psi"))).alias("psi_vs_previous"),
        )
    )


def backtest_policy(
    series: SnapshotSeries,
    labels_df: DataFrame,
    settings: MonitoringSettings = DEFAULT_MONITORING,
    lookahead: int = 4,
) -> DataFrame:
    """Backtest the retraining policy. A snapshot that triggers retraining becomes the baseline for later ones.

    The baseline depends on earlier decisions, so snapshots are processed sequentially. Profiles and accuracies
    are precomputed; each iteration then evaluates the next ``lookahead`` snapshots in one job, which keeps
    the cost linear in the number of snapshots.
    """
    spark = labels_df.sparkSession
    baseline_candidates_df = series.taken_at(series.times[:-1])
    profiles_df, summaries_df = run_in_parallel(
        spark,
        [
            lambda: materialize(
                Baseline.fit(
                    baseline_candidates_df,
                    BinningSettings(segments=[SNAPSHOT_TIME_COL]),
                ).profile
            ),
            lambda: _summarize_snapshots(series.rows, labels_df),
        ],
    )

    decisions: list[dict] = []
    baseline_time = series.earliest_time
    while batch_times := series.times[1 + len(decisions) :][:lookahead]:
        baseline = Baseline.from_profile(
            profiles_df.filter(
                col(SNAPSHOT_TIME_COL) == timestamp_literal(baseline_time)
            ).drop(SNAPSHOT_TIME_COL)
        )
        reports_df = _compare_to_baseline(
            baseline, baseline_time, series, summaries_df, batch_times, settings
        )
        decisions_df = flatten_reports(reports_df, [SNAPSHOT_TIME_COL]).withColumns(
            {
                BASELINE_TIME_COL: timestamp_literal(baseline_time),
                "drifted": size("drifted_features") > 0,
            }
        )
        for decision in sorted(
            collect_bounded(
                decisions_df.select(*BACKTEST_SCHEMA.names), lookahead, "decisions"
            )
        ):
            decisions.append(decision.asDict())
            if decision["should_retrain"]:
                baseline_time = decision[SNAPSHOT_TIME_COL]
                break
    return create_local_df(spark, decisions, BACKTEST_SCHEMA)


def _summarize_snapshots(snapshots_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute each snapshot's row count, mean score and accuracy."""
    joined_df = with_labels(
        snapshots_df.select(CUSTOMER_ID_COL, SNAPSHOT_TIME_COL, SCORE_COL),
        labels_df,
        SNAPSHOT_TIME_COL,
    )
    return materialize(
        joined_df.groupBy(SNAPSHOT_TIME_COL).agg(
            count("*").alias("current_records"),
            mean_score(col(SCORE_COL)).alias("current_mean"),
            accuracy().alias("current_accuracy"),
        )
    )


def _compare_to_baseline(
    baseline: Baseline,
    baseline_time: datetime | None,
    series: SnapshotSeries,
    summaries_df: DataFrame,
    snapshot_times: Sequence[datetime],
    settings: MonitoringSettings,
) -> DataFrame:
    reference_row = summaries_df.filter(
        col(SNAPSHOT_TIME_COL) == timestamp_literal(baseline_time)
    ).first()
    metrics_df = summaries_df.filter(
        col(SNAPSHOT_TIME_COL).isin(
            [timestamp_literal(time) for time in snapshot_times]
        )
    ).withColumns(
        {
            f"reference_{name}": lit(
                reference_row and reference_row[f"current_{name}"]
            ).cast("double")
            for name in ("mean", "accuracy")
        }
    )
    drift_df = baseline.compare(
        series.taken_at(snapshot_times), [SNAPSHOT_TIME_COL], settings.psi_threshold
    )
    return _build_reports(
        join_aggregates(
            [_aggregate_feature_drift(drift_df, [SNAPSHOT_TIME_COL]), metrics_df],
            [SNAPSHOT_TIME_COL],
        ),
        [SNAPSHOT_TIME_COL],
        settings,
    )


def _aggregate_feature_drift(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect per-feature drift into one array per group, in model input order."""
    drift_by_feature = map_from_entries(
        collect_list(F.struct("feature", F.struct("feature", "psi", "drifted")))
    )
    ordered_drift = transform(
        lit(list(NUMERIC_INPUTS)), lambda feature: col("_entries")[feature]
    )
    return (
        drift_df.groupBy(*by)
        .agg(drift_by_feature.alias("_entries"))
        .select(*by, ordered_drift.alias("feature_drift"))
    )


def _drifted_features() -> Column:
    return F.filter("feature_drift", lambda entry: entry["drifted"])["feature"]


def _build_reports(
    metrics_df: DataFrame, by: Sequence[str], settings: MonitoringSettings
) -> DataFrame:
    degradation = F.struct(
        *accuracy_drop(col("reference_accuracy"), col("current_accuracy"), settings)
    )
    shift = F.struct(
        *prediction_shift(col("reference_mean"), col("current_mean"), settings)
    )
    decision = retraining_decision(
        col("current_records"),
        _drifted_features(),
        degradation["degraded"],
        shift["shifted"],
        settings,
    )
    return metrics_df.select(
        *by,
        "current_records",
        "feature_drift",
        degradation.alias("accuracy_degradation"),
        shift.alias("prediction_distribution_shift"),
        F.struct(*decision).alias("retraining_decision"),
    )
