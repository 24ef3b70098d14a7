"""Daily pipeline: ingest, validate, build features, train, deploy, monitor and decide whether to retrain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from churnwell.config import (
    DEFAULT_MONITORING,
    DEFAULT_TRAINING,
    MonitoringSettings,
    TrainingSettings,
)
from churnwell.functions.times import format_stamp
from churnwell.jobs.monitoring import write_health_report
from churnwell.jobs.scoring import publish_scored_snapshot
from churnwell.jobs.training import train_and_register
from churnwell.jobs.validation import quarantine_rows
from churnwell.ml.candidates import LOGISTIC_REGRESSION
from churnwell.ml.registry import ModelRegistry
from churnwell.ml.scoring import ChurnModel
from churnwell.operators.features import churn_features, select_training_data
from churnwell.operators.groups import union_by_name
from churnwell.operators.health import HEALTH_REPORT_SCHEMA
from churnwell.operators.sampling import class_sizes
from churnwell.operators.skew import NO_HOT_KEYS
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.schemas import INT, LONG, MODEL_KEY_COLS, SOURCE_SCHEMAS, STRING, struct
from churnwell.session import create_local_df
from churnwell.sources.batches import BatchLog
from churnwell.sources.feature_store import FeatureStore
from churnwell.sources.landing import LandingZone, build_table_payloads
from churnwell.sources.tables import publish, read_reports

STAGES = ("ingest", "validate", "features", "train", "deploy", "monitor", "retrain")
STAGE_SCHEMA = struct(stage_no=INT, stage=STRING, records=LONG, detail=STRING)

# Random forests and boosted trees are tuned in the training job; the daily refit uses the cheapest candidate.
DAILY_CANDIDATES = (LOGISTIC_REGRESSION,)


@dataclass(frozen=True)
class DailyRun:
    """A single run of the daily pipeline. All state that persists across runs is stored under ``root``.

    ``sources`` maps ``customers``, ``subscriptions`` and ``product_events`` to their DataFrames. If training yields
    no champion, scoring uses ``fallback_model`` or, with ``follow_registry``, the latest registered champion if any.
    ``initial_features`` seeds the feature table when it is created.
    """

    spark: SparkSession
    root: str
    as_of: datetime
    sources: Mapping[str, DataFrame]
    scored_snapshots: DataFrame
    fallback_model: ChurnModel
    reference_accuracy: float | None = None
    current_accuracy: float | None = None
    initial_features: DataFrame | None = None
    training: TrainingSettings = DEFAULT_TRAINING
    monitoring: MonitoringSettings = DEFAULT_MONITORING
    follow_registry: bool = False

    def run(self) -> DataFrame:
        """Run the stages in order and return one summary row per stage. An error aborts the remaining stages.

        Stages exchange data only through storage, and each is logged on completion, so a rerun with the
        same ``as_of`` resumes from the first incomplete stage.
        """
        stage_log = BatchLog(self.spark, self._today("stages"), STAGE_SCHEMA)
        for stage_no, stage in enumerate(STAGES, 1):
            if not stage_log.has(stage):
                record_count, detail = getattr(self, stage)()
                log_entry = {
                    "stage_no": stage_no,
                    "stage": stage,
                    "records": record_count,
                    "detail": detail,
                }
                stage_log.append(
                    create_local_df(self.spark, [log_entry], STAGE_SCHEMA), stage
                )
        return stage_log.read().orderBy("stage_no")

    def ingest(self) -> tuple[int, str]:
        """Write source snapshots to the raw zone for downstream stages to read."""
        payloads_df = union_by_name(
            [build_table_payloads(self.sources[name], name) for name in SOURCE_SCHEMAS]
        )
        manifest_df = self._raw_zone.land(payloads_df, list(SOURCE_SCHEMAS), self.as_of)
        return (
            manifest_df.agg(F.sum("records")).first()[0],
            f"landed {', '.join(SOURCE_SCHEMAS)}",
        )

    def validate(self) -> tuple[int, str]:
        """Quarantine customer rows that fail a data quality check."""
        checked_df = quarantine_rows(
            self._landed("customers"), self._today("customers")
        )
        valid_count, quarantined_count = checked_df.agg(
            count_if(~col("quarantined")), count_if("quarantined")
        ).first()
        return valid_count, f"quarantined {quarantined_count} customer rows"

    def features(self) -> tuple[int, str]:
        """Publish features for valid customers and upsert them into the feature table."""
        reader = self.spark.read.schema(
            f"{SOURCE_SCHEMAS['customers'].toDDL()}, quarantined boolean"
        )
        valid_df = (
            reader.parquet(self._today("customers"))
            .filter(~col("quarantined"))
            .drop("quarantined")
        )
        source_dfs = self._landed("subscriptions"), self._landed("product_events")
        curated_df = publish(
            churn_features(valid_df, *source_dfs, self.as_of, hot=NO_HOT_KEYS),
            self._today("features"),
        )
        store = FeatureStore(self.spark, f"{self.root}/feature_store")
        store.create(self.initial_features)
        store.merge(curated_df, f"daily_{format_stamp(self.as_of)}")
        return (
            store.table().read().count(),
            "merged the curated features into the offline table",
        )

    def train(self) -> tuple[int, str]:
        """Train on the labelled customers and register the champion if it meets the minimum score."""
        training_df = select_training_data(
            self.spark.read.parquet(self._today("features"))
        )
        class_counts = class_sizes(training_df)
        if len(class_counts) < 2 or min(class_counts.values()) < self.training.folds:
            return (
                sum(class_counts.values()),
                "too few labelled customers of each class to train",
            )
        result = train_and_register(
            training_df,
            self._registry.root,
            self.as_of,
            self.training,
            DAILY_CANDIDATES,
        )
        if (champion := result.champion) is None:
            return sum(class_counts.values()), "no candidate reached the minimum score"
        self._champion.append(
            create_local_df(self.spark, [champion.asDict()], self._champion.schema),
            "train",
        )
        return (
            sum(class_counts.values()),
            f"registered {champion['model_name']} version {champion['model_version']}",
        )

    def deploy(self) -> tuple[int, str]:
        """Score valid customers, using the exact model version registered by this run if there is one."""
        champion = self._champion.read().first() or (
            self.follow_registry and self._registry.newest()
        )
        model = (
            self._registry.load(*(champion[name] for name in MODEL_KEY_COLS))
            if champion
            else self.fallback_model
        )
        features_df = self.spark.read.parquet(self._today("features"))
        scored_df = publish_scored_snapshot(
            features_df, model, f"{self.root}/scored_customers", self.as_of
        )
        return scored_df.count(), f"scored with {model.name} version {model.version}"

    def monitor(self) -> tuple[int, str]:
        """Write a health report comparing the latest scored snapshot with the earliest."""
        series = SnapshotSeries(self.scored_snapshots)
        accuracies = (self.reference_accuracy, self.current_accuracy)
        path = self._today("health_report")
        report = write_health_report(
            series.earliest, series.latest, path, *accuracies, self.monitoring
        ).first()
        drifted_count = sum(entry["drifted"] for entry in report["feature_drift"])
        return report["current_records"], f"{drifted_count} features drifted"

    def retrain(self) -> tuple[int, str]:
        """Return the report's decision for the retraining job. The record count is 1 if retraining is due, else 0."""
        decision = read_reports(
            self.spark, self._today("health_report"), HEALTH_REPORT_SCHEMA
        ).first()["retraining_decision"]
        return (
            int(decision["should_retrain"]),
            "; ".join(decision["reasons"]) or "no signal fired",
        )

    @property
    def _raw_zone(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/raw")

    @property
    def _registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.root}/registry")

    @property
    def _champion(self) -> BatchLog:
        return BatchLog(
            self.spark,
            self._today("champion"),
            struct(**dict.fromkeys(MODEL_KEY_COLS, STRING)),
        )

    def _today(self, name: str) -> str:
        return f"{self.root}/days/{format_stamp(self.as_of)}/{name}"

    def _landed(self, source_name: str) -> DataFrame:
        return self._raw_zone.read(source_name, self.as_of, SOURCE_SCHEMAS[source_name])
