"""Queries that prepare data for training: splits, class weights and preprocessing."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from churnwell.config import DEFAULT_TRAINING, TrainingSettings
from churnwell.ml.preprocessing import entry_columns, fit_preprocessing
from churnwell.operators import input_statistics, sampling
from churnwell.operators.features import labelled
from churnwell.operators.groups import filter_unique_keys
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.schemas import CUSTOMER_ID_COL, LABEL_COL, SNAPSHOT_TIME_COL
from churnwell.session import materialize, new_run_dir
from churnwell.sources.tables import read_table


def stratified_split(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Split labelled customers into reproducible training and holdout sets, stratified by churn label."""
    return sampling.with_holdout(
        _load_labelled_customers(spark, data_dir), settings.holdout_share, settings.seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Assign labelled customers to shuffled cross-validation folds, stratified by churn label."""
    return sampling.with_folds(
        _load_labelled_customers(spark, data_dir), settings.folds, settings.seed
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give churners and non-churners equal total weight."""
    return sampling.with_class_weights(_load_labelled_customers(spark, data_dir))


def numeric_preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's exact median, mean and scale for imputing and standardising numeric features."""
    return input_statistics.compute_numeric_statistics(
        read_table(spark, data_dir, "scored_snapshots"), [SNAPSHOT_TIME_COL]
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's one-hot vocabulary and imputation value for every categorical feature."""
    return input_statistics.build_category_vocabulary(
        read_table(spark, data_dir, "scored_snapshots"), [SNAPSHOT_TIME_COL]
    )


def preprocess_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the preprocessing pipeline on the earliest snapshot and vectorise all snapshot rows.

    The fitted pipeline is saved to ``output``, which must not already exist.
    """
    snapshots = read_table(spark, data_dir, "scored_snapshots")
    output = output or new_run_dir(spark, "preprocessing")
    fit_preprocessing(SnapshotSeries(snapshots).earliest).save(output)
    pipeline_model = PipelineModel.load(output)
    vector = array(*entry_columns(pipeline_model)).cast("array<double>")
    return pipeline_model.transform(snapshots).select(
        CUSTOMER_ID_COL, SNAPSHOT_TIME_COL, vector.alias("model_vector")
    )


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "crm_customers").select(
        CUSTOMER_ID_COL, LABEL_COL
    )
    return materialize(labelled(filter_unique_keys(customers, CUSTOMER_ID_COL)))
