"""Configuration classes, defaults and a YAML loader for the ingestion, training and monitoring jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any, TypeVar

from churnwell.errors import ConfigurationError
from churnwell.schemas import LABEL_COL, MODEL_METRICS

Section = TypeVar("Section")

# Customers at or above this churn probability are flagged; each flag costs one retention offer.
DECISION_THRESHOLD = 0.5
OFFER_COST = 25.0

# An outcome is attributed to a prediction if it is observed within this many days after it.
LABEL_HORIZON_DAYS = 30

SOURCE_TYPES = ("local_csv", "object_store_csv", "jsonl", "database")


@dataclass(frozen=True)
class Source:
    """Configuration for one data source. ``uri`` is a file path, a directory or a JDBC URL."""

    name: str
    source_type: str
    uri: str
    primary_key: str | None = None
    table: str | None = None
    query: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.source_type not in SOURCE_TYPES:
            raise ConfigurationError(
                f"source {self.name!r} has the unknown type {self.source_type!r}; use one of {SOURCE_TYPES}"
            )

    @property
    def landed_key(self) -> str | None:
        """The primary key column name in the raw zone, where database column names are lowercased."""
        return (
            self.primary_key.lower()
            if self.primary_key and self.source_type == "database"
            else self.primary_key
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the target column, candidate models, model selection and the champion's minimum score."""

    candidates: Sequence[str] = (
        "logistic_regression",
        "random_forest",
        "boosted_trees",
    )
    metric: str = "roc_auc"
    minimum_score: float | None = 0.78
    holdout_share: float = 0.25
    folds: int = 3
    seed: int = 42
    parallel_fits: int = 12
    target: str = LABEL_COL

    def __post_init__(self) -> None:
        if self.metric not in MODEL_METRICS:
            raise ConfigurationError(
                f"unknown metric {self.metric!r}; use one of {MODEL_METRICS}"
            )
        if not 0 < self.holdout_share < 1:
            raise ConfigurationError("holdout_share must lie between 0 and 1")
        if self.folds < 2:
            raise ConfigurationError("cross-validation needs at least 2 folds")


@dataclass(frozen=True)
class MonitoringSettings:
    """Thresholds for the monitoring signals, and flags for which signals trigger retraining."""

    psi_threshold: float = 0.2
    accuracy_drop_threshold: float = 0.05
    prediction_shift_threshold: float = 0.15
    min_scored_records: int = 1000
    trigger_on_drift: bool = True
    trigger_on_accuracy_drop: bool = True
    trigger_on_prediction_shift: bool = True


DEFAULT_TRAINING = TrainingSettings()
DEFAULT_MONITORING = MonitoringSettings()


@dataclass(frozen=True)
class Config:
    """The contents of a configuration file."""

    sources: Sequence[Source] = ()
    training: TrainingSettings = DEFAULT_TRAINING
    monitoring: MonitoringSettings = DEFAULT_MONITORING


def load_config(path: str) -> Config:
    """Read the ``data_sources``, ``training`` and ``monitoring`` sections of a YAML file.

    ``${NAME}`` placeholders in values are expanded from environment variables, which keeps passwords out of the file.
    """
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError("reading a configuration file needs PyYAML") from error
    try:
        with open(path, encoding="utf-8") as file:
            raw_config = _expand_env_vars(yaml.safe_load(file) or {})
    except (OSError, yaml.YAMLError) as error:
        raise ConfigurationError(f"cannot read the configuration: {error}") from error
    sources = raw_config.get("data_sources") or {}
    return Config(
        sources=tuple(
            _parse_section(Source, {"name": name, **values})
            for name, values in sources.items()
        ),
        training=_parse_section(TrainingSettings, raw_config.get("training") or {}),
        monitoring=_parse_section(
            MonitoringSettings, raw_config.get("monitoring") or {}
        ),
    )


def _expand_env_vars(node: Any) -> Any:
    if isinstance(node, dict):
        return {key: _expand_env_vars(value) for key, value in node.items()}
    if isinstance(node, list):
        return tuple(_expand_env_vars(value) for value in node)
    return os.path.expandvars(node) if isinstance(node, str) else node


def _parse_section(section_cls: type[Section], values: Mapping[str, Any]) -> Section:
    try:
        return section_cls(**values)
    except TypeError as error:
        valid_fields = ", ".join(setting.name for setting in fields(section_cls))
        raise ConfigurationError(
            f"{error}; the settings are: {valid_fields}"
        ) from error
