"""Command-line interface with one subcommand per job, for use by a scheduler. Results are printed as JSON Lines."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from churnwell.config import Config, load_config
from churnwell.errors import ChurnwellError, ConfigurationError
from churnwell.functions.documents import JSON_OPTIONS
from churnwell.functions.times import as_utc, format_stamp, utc_now
from churnwell.jobs import (
    feature_store,
    features,
    ingestion,
    monitoring,
    scoring,
    training,
    validation,
)
from churnwell.jobs.open_features import run_open_feature_job
from churnwell.jobs.raw_audit import RawAuditTable
from churnwell.jobs.raw_changes import record_changes
from churnwell.jobs.release import ModelId, ReleaseManager
from churnwell.ml.registry import ModelRegistry
from churnwell.ml.scoring import ChurnModel
from churnwell.plans.catalogue import queries_by_name
from churnwell.plans.monitoring import daily_churn_run
from churnwell.plans.release import build_evaluation_datasets
from churnwell.session import build_session
from churnwell.sources import files, json_lines
from churnwell.sources.feature_store import FeatureStore
from churnwell.sources.landing import LandingZone
from churnwell.sources.tables import publish, read_parquet, read_table, stream_table
from churnwell.streaming.ingestion import load_raw_files
from churnwell.streaming.live import create_streaming_session
from churnwell.streaming.serving import score_requests

PRINTED_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 on a ``ChurnwellError``, such as a failed quality gate."""
    try:
        arguments = build_parser().parse_args(argv)
        arguments.config = (
            load_config(arguments.config)
            if getattr(arguments, "config", None)
            else Config()
        )
        spark = SparkSession.getActiveSession() or build_session(
            f"churnwell {arguments.job}"
        )
        result_df = arguments.command(spark, arguments)
        rows = result_df.select(to_json(struct("*"), JSON_OPTIONS)).take(
            PRINTED_ROWS + 1
        )
    except ChurnwellError as error:
        print(f"churnwell: {error}", file=sys.stderr)
        return 1
    for (line,) in rows[:PRINTED_ROWS]:
        print(line)
    if len(rows) > PRINTED_ROWS:
        print(
            f"churnwell: only the first {PRINTED_ROWS} rows are shown", file=sys.stderr
        )
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="churnwell", description="Customer-churn data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, command: Command, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    def with_as_of(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        help_text = "the run's time, ISO 8601, in UTC unless it has a zone; repeat it to resume a run (default: now)"
        subparser.add_argument("--as-of", type=time, default=utc_now(), help=help_text)
        return subparser

    def with_config(
        subparser: argparse.ArgumentParser, required: bool = False
    ) -> argparse.ArgumentParser:
        subparser.add_argument("--config", required=required, help="a YAML file")
        return subparser

    sources_help = (
        "a folder with the three sources, as Parquet tables or as CSV exports"
    )
    tables_help = "a folder with the standard tables"
    registry_help = "the model registry"

    ingest = with_config(
        with_as_of(add_job("ingest", _run_ingest, raw_root="the raw zone")),
        required=True,
    )
    ingest.add_argument(
        "--source", action="append", help="only this source; can be repeated"
    )

    check_keys = with_config(
        add_job("check-keys", _run_check_keys, raw_root="the raw zone"), required=True
    )
    check_keys.add_argument(
        "--as-of", type=time, required=True, help="the time of the ingestion to check"
    )

    load_raw = add_job(
        "load-raw", _run_load_raw, raw_root="the raw zone", output="the audit table"
    )
    load_raw.add_argument(
        "--pattern",
        default=json_lines.JSONL_FILE_PATTERN,
        help="a regular expression for file names",
    )

    with_config(
        add_job(
            "changes", _run_changes, raw_root="the raw zone", output="the change table"
        ),
        required=True,
    )

    validate = add_job("validate", _run_validate, input_root=sources_help)
    validate.add_argument(
        "--quarantine", help="write good and bad rows apart here instead of failing"
    )

    build_features = with_as_of(
        add_job(
            "features",
            _run_features,
            output="the curated dataset, which is overwritten",
        )
    )
    build_features.add_argument(
        "--allow-gaps",
        action="store_true",
        help="go on despite undecodable files or unsound sources",
    )
    build_features.add_argument(
        "--open-schema",
        action="store_true",
        help="keep all further customer columns and event types",
    )
    input_group = build_features.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input-root", help=sources_help)
    input_group.add_argument(
        "--raw-root", help="the raw zone, of which the newest sound snapshots are used"
    )

    refresh = with_as_of(
        add_job(
            "refresh-store",
            _run_refresh_store,
            input_root=sources_help,
            store="the feature store",
        )
    )
    refresh.add_argument(
        "--stale-only",
        action="store_true",
        help="only offline rows that are missing or outdated",
    )

    with_config(
        with_as_of(
            add_job(
                "train", _run_train, input_root=sources_help, artifact_dir=registry_help
            )
        )
    )

    release = with_config(
        with_as_of(
            add_job(
                "release",
                _run_release,
                data_dir=tables_help,
                artifact_dir=registry_help,
            )
        )
    )
    release.add_argument("action", choices=("deploy", "rollback"))
    release.add_argument(
        "--model",
        help="the candidate's registered name (default: it is in model_terms)",
    )
    release.add_argument("--version", help="the candidate's version")
    release.add_argument(
        "--approved", action="store_true", help="someone has approved this deployment"
    )
    release.add_argument(
        "--minimum-auc",
        type=float,
        help="the least offline ROC AUC (default: the configured one)",
    )
    release.add_argument(
        "--first-version",
        help="the version of model_terms that served before any release",
    )

    score = with_as_of(
        add_job(
            "score",
            _run_score,
            features="Parquet rows",
            artifact_dir=registry_help,
            log="the prediction log",
        )
    )
    score.add_argument(
        "--data-dir",
        help="a folder with model_terms, if the model in service is in that table",
    )
    serve = add_job(
        "serve",
        _run_serve,
        data_dir=tables_help,
        artifact_dir=registry_help,
        output="the prediction log and stream state",
    )
    serve.add_argument(
        "--interval",
        help="run on, a batch every '1 minute' or the like (default: stop when caught up)",
    )
    for subparser in (score, serve):
        subparser.add_argument(
            "--model", help="a registered name to use instead of the model in service"
        )
        subparser.add_argument(
            "--version", help="a version of that model (default: the newest)"
        )

    monitor = with_config(
        add_job(
            "monitor",
            _run_monitor,
            reference="the baseline snapshot",
            current="the current one",
            output="the report",
        )
    )
    monitor.add_argument(
        "--min-records",
        type=int,
        help="the fewest current rows on which to decide to retrain",
    )

    daily = with_config(
        with_as_of(
            add_job(
                "daily",
                _run_daily,
                data_dir=tables_help,
                output="what lasts from day to day",
            )
        )
    )
    daily.add_argument(
        "--follow-registry",
        action="store_true",
        help="keep an earlier champion if today has none",
    )
    for subparser in (monitor, daily):
        for snapshot in ("reference", "current"):
            subparser.add_argument(
                f"--{snapshot}-accuracy",
                type=float,
                help=f"the {snapshot} accuracy, if it is known",
            )

    query = add_job("query", _run_query, data_dir=tables_help)
    query.add_argument(
        "name", choices=queries_by_name(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--as-of", type=time, help="the reporting time, for queries that have one"
    )
    query.add_argument(
        "--output",
        help="where a query that writes keeps its tables, models or stream state",
    )
    query.add_argument(
        "--result", help="overwrite this Parquet dataset with the whole result"
    )
    return parser


def time(text: str) -> datetime:
    """Parse an ISO 8601 argument into a naive UTC datetime."""
    return as_utc(datetime.fromisoformat(text))


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Land the configured sources in the raw zone."""
    sources = arguments.config.sources
    return ingestion.run_ingestion(
        spark, sources, arguments.raw_root, arguments.source, arguments.as_of
    )


def _run_check_keys(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Report on the declared keys in the snapshots that were landed at the given time."""
    return ingestion.check_keys(
        spark, arguments.config.sources, arguments.raw_root, arguments.as_of
    )


def _run_load_raw(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Copy new raw files into the audit table, and print the files that are rejected."""
    return load_raw_files(
        RawAuditTable(spark, arguments.output),
        arguments.raw_root,
        pattern=arguments.pattern,
    ).when_done()


def _run_changes(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Record what each raw snapshot changed, by the configured primary keys."""
    primary_keys = {
        source.name: source.landed_key
        for source in arguments.config.sources
        if source.primary_key
    }
    lines_df, _ = LandingZone(spark, arguments.raw_root).lines_and_listing()
    return (
        record_changes(lines_df, primary_keys, arguments.output)
        .groupBy("source_name", "loaded_at_utc", "change_type")
        .count()
    )


def _run_validate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Check the customers, and fail if any check does."""
    customers_df = features.source_from_folder(spark, arguments.input_root, "customers")
    if arguments.quarantine:
        return (
            validation.quarantine_rows(customers_df, arguments.quarantine)
            .groupBy("failed_checks")
            .count()
        )
    return validation.enforce_customer_checks(customers_df)


def _run_features(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Build and publish the curated features."""
    if arguments.raw_root and arguments.open_schema:
        raise ConfigurationError("--open-schema needs --input-root")
    run_from_sources = (
        run_open_feature_job if arguments.open_schema else features.run_feature_job
    )
    run_job = features.run_raw_zone_job if arguments.raw_root else run_from_sources
    root = arguments.raw_root or arguments.input_root
    return (
        run_job(spark, root, arguments.output, arguments.as_of, arguments.allow_gaps)
        .groupBy()
        .count()
    )


def _run_refresh_store(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Merge current features into the feature store."""
    customers_df = features.source_from_folder(spark, arguments.input_root, "customers")
    events_df = features.source_from_folder(
        spark, arguments.input_root, "product_events"
    )
    store = FeatureStore(spark, arguments.store)
    if arguments.stale_only:
        return (
            feature_store.refresh_stale(store, customers_df, events_df, arguments.as_of)
            .groupBy("refresh_reason")
            .count()
        )
    return (
        feature_store.refresh_all(store, customers_df, events_df, arguments.as_of)
        .groupBy("merge_action")
        .count()
    )


def _run_train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Tune and compare the candidates, and register the champion."""
    settings = arguments.config.training
    return training.run_training(
        spark, settings, arguments.input_root, arguments.artifact_dir, arguments.as_of
    ).report


def _run_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Put a model in service if it passes its gates, or undo the last deployment."""
    manager = _build_release_manager(
        spark,
        arguments,
        arguments.first_version and ModelId(None, arguments.first_version),
    )
    action_args = (
        arguments.action,
        arguments.model,
        arguments.version,
        arguments.approved,
        arguments.minimum_auc,
    )
    action_id = " ".join(map(str, (format_stamp(arguments.as_of), *action_args)))
    settings = arguments.config.training
    if arguments.action == "rollback":
        manager.roll_back(action_id)
    elif arguments.version is None:
        raise ConfigurationError("a deployment needs --version")
    else:
        eval_datasets = build_evaluation_datasets(
            spark, arguments.data_dir, arguments.as_of, settings
        )
        min_auc = (
            (settings.minimum_score or 0.0)
            if arguments.minimum_auc is None
            else arguments.minimum_auc
        )
        manager.release(
            action_id,
            ModelId(arguments.model, arguments.version),
            eval_datasets,
            arguments.approved,
            min_auc,
        )
    return manager.log.read([action_id])


def _run_serve(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Answer the stream of scoring requests with the model in service."""
    requests_df = stream_table(
        create_streaming_session(spark), arguments.data_dir, "scoring_requests"
    )
    predictions_df = score_requests(
        requests_df, _model(spark, arguments), arguments.output, arguments.interval
    ).when_done()
    return predictions_df.groupBy(
        "model_name", "model_version", "churn_prediction"
    ).count()


def _run_score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Score feature rows with the model in service into the prediction log."""
    model = _model(spark, arguments)
    predictions_df = scoring.score_to_log(
        read_parquet(spark, arguments.features), model, arguments.log, arguments.as_of
    )
    return predictions_df.groupBy("request_id", "churn_prediction").count()


def _run_monitor(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compare two scored snapshots and write the health report."""
    settings = arguments.config.monitoring
    if arguments.min_records is not None:
        settings = replace(settings, min_scored_records=arguments.min_records)
    paths = arguments.reference, arguments.current, arguments.output
    return monitoring.run_monitoring(
        spark, *paths, *_get_accuracies(arguments), settings
    )


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the whole day, from ingestion to the retraining decision."""
    settings = (
        _get_accuracies(arguments),
        arguments.config.monitoring,
        arguments.config.training,
        arguments.follow_registry,
    )
    return daily_churn_run(
        spark, arguments.data_dir, arguments.output, arguments.as_of, *settings
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    query = queries_by_name()[arguments.name]
    options = {
        name: value
        for name in ("as_of", "output")
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ConfigurationError(
            f"{arguments.name} takes no {' or '.join(sorted(unsupported))}"
        )
    result_df = query(spark, arguments.data_dir, **options)
    return publish(result_df, arguments.result) if arguments.result else result_df


def _build_release_manager(
    spark: SparkSession,
    arguments: argparse.Namespace,
    initial_model: ModelId | None = None,
) -> ReleaseManager:
    has_terms = arguments.data_dir and files.exists(
        spark, f"{arguments.data_dir}/model_terms.parquet"
    )
    terms_df = (
        read_table(spark, arguments.data_dir, "model_terms") if has_terms else None
    )
    return ReleaseManager(
        ModelRegistry(spark, arguments.artifact_dir), terms_df, initial_model
    )


def _model(spark: SparkSession, arguments: argparse.Namespace) -> ChurnModel:
    manager = _build_release_manager(spark, arguments)
    pinned_model = (arguments.model, arguments.version)
    return manager.registry.load(*pinned_model) if any(pinned_model) else manager.load()


def _get_accuracies(arguments: argparse.Namespace) -> tuple[float | None, float | None]:
    return arguments.reference_accuracy, arguments.current_accuracy
