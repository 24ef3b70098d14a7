"""Release job: deploy a model only after offline evaluation, shadow evaluation and approval, with rollback support."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from churnwell.config import DEFAULT_TRAINING
from churnwell.errors import ChurnwellError, ModelError
from churnwell.ml.comparison import holdout_figures
from churnwell.ml.registry import ModelRegistry
from churnwell.ml.scoring import ChurnModel, TermsModel
from churnwell.schemas import (
    BOOLEAN,
    DOUBLE,
    INPUT_TYPES,
    INT,
    SCORE_COL,
    STRING,
    struct,
)
from churnwell.session import run_in_parallel, create_local_df
from churnwell.sources.batches import BatchLog

logger = logging.getLogger(__name__)

DEPLOYED = "deployed"

_MODEL_ID_SCHEMA = struct(name=STRING, version=STRING)
RELEASE_ACTION_SCHEMA = struct(
    action_no=INT,
    action_id=STRING,
    candidate=_MODEL_ID_SCHEMA,
    approved=BOOLEAN,
    minimum_auc=DOUBLE,
    offline_auc=DOUBLE,
    shadow_auc=DOUBLE,
    serving_shadow_auc=DOUBLE,
    outcome=STRING,
    served_before=_MODEL_ID_SCHEMA,
    serving=_MODEL_ID_SCHEMA,
)


class ModelId(NamedTuple):
    """A model version in the registry or, if ``name`` is ``None``, in the model terms table."""

    name: str | None
    version: str


@dataclass(frozen=True)
class EvaluationData:
    """Labelled data for model evaluation: training examples (offline) and previously scored rows (shadow)."""

    offline: DataFrame
    shadow: DataFrame
    _aucs: dict[ModelId, list[float | None]] = field(default_factory=dict)

    def aucs(self, model_id: ModelId, model: ChurnModel) -> list[float | None]:
        """Return a model's offline and shadow ROC AUC. Each is ``None`` unless its data contains both classes."""

        def compute_auc(df: DataFrame) -> float | None:
            return next(
                (metrics["roc_auc"] for metrics in holdout_figures([model], df)), None
            )

        if model_id not in self._aucs:
            tasks = [
                lambda: compute_auc(self.offline),
                lambda: compute_auc(self.shadow),
            ]
            self._aucs[model_id] = run_in_parallel(self.offline.sparkSession, tasks)
        return self._aucs[model_id]


class ReleaseManager:
    """Manages a registry's log of releases and rollbacks, whose latest row identifies the serving model.

    Each action is committed by a single log write, so an interruption leaves exactly one serving model, and
    actions are idempotent by id. ``initial_model_id`` identifies the serving model before any deployment.
    """

    def __init__(
        self,
        registry: ModelRegistry,
        model_terms: DataFrame | None = None,
        initial_model_id: ModelId | None = None,
    ) -> None:
        self.registry = registry
        self.model_terms = model_terms
        self.first = initial_model_id
        self.log = BatchLog(
            registry.spark, f"{registry.root}/releases", RELEASE_ACTION_SCHEMA
        )

    def in_service(self) -> ModelId | None:
        """Return the id of the serving model, if there is one."""
        last_action = self.log.read().orderBy(desc("action_no")).first()
        return (
            ModelId(*last_action["serving"])
            if last_action and last_action["serving"]
            else self.first
        )

    def load(self, pinned: ModelId | None = None) -> ChurnModel:
        """Load the serving model, or the ``pinned`` version if given. Raises if the version is unknown.

        If the registry has never had a release, falls back to the most recently registered model.
        """
        model_id = pinned or self.in_service()
        if model_id is None:
            if self.log.batches():
                raise ModelError(f"no model of {self.registry.root} is in service")
            return self.registry.load()
        if model_id.name is not None:
            return self.registry.load(*model_id)
        if self.model_terms is None:
            raise ModelError(
                f"version {model_id.version} is in a table of model terms, which was not given"
            )
        return TermsModel.load(self.model_terms, model_id.version)

    def release(
        self,
        action_id: str,
        candidate: ModelId,
        evaluation_data: EvaluationData,
        approved: bool = False,
        minimum_auc: float = DEFAULT_TRAINING.minimum_score,
    ) -> Row:
        """Deploy ``candidate`` if it passes every release gate, and return the action's log entry.

        In order, it must reach ``minimum_auc`` offline, outperform the serving model on shadow data, be approved, and
        pass a smoke test.
        """
        if self.log.has(action_id):
            return self.log.read([action_id]).first()
        serving = self.in_service()
        model = self.load(candidate)
        offline_auc, shadow_auc = evaluation_data.aucs(candidate, model)
        baseline_auc = serving and evaluation_data.aucs(serving, self.load(serving))[1]
        if offline_auc is None or offline_auc < minimum_auc:
            outcome = "failed_offline"
        elif shadow_auc is None or (
            baseline_auc is not None and shadow_auc <= baseline_auc
        ):
            outcome = "failed_shadow"
        elif not approved:
            outcome = "awaiting_approval"
        else:
            outcome = DEPLOYED if self._predicts(model) else "failed_smoke"
        return self._record(
            action_id,
            candidate=candidate,
            approved=approved,
            minimum_auc=minimum_auc,
            offline_auc=offline_auc,
            shadow_auc=shadow_auc,
            serving_shadow_auc=baseline_auc,
            outcome=outcome,
            served_before=serving,
            serving=candidate if outcome == DEPLOYED else serving,
        )

    def roll_back(self, action_id: str) -> Row:
        """Restore the model replaced by the last deployment, skipping the release gates, and return the log entry."""
        serving = self.in_service()
        deployment = (
            self.log.read()
            .filter(col("outcome") == DEPLOYED)
            .orderBy(desc("action_no"))
            .first()
        )
        rollback_target = deployment and deployment["served_before"]
        outcome = "rolled_back" if rollback_target else "nothing_to_undo"
        return self._record(
            action_id,
            outcome=outcome,
            served_before=serving,
            serving=rollback_target or serving,
        )

    def _record(self, action_id: str, **fields: object) -> Row:
        action = {
            "action_no": len(self.log.batches()) + 1,
            "action_id": action_id,
            **fields,
        }
        self.log.append(
            create_local_df(self.registry.spark, [action], RELEASE_ACTION_SCHEMA),
            action_id,
        )
        return self.log.read([action_id]).first()

    def _predicts(self, model: ChurnModel) -> bool:
        """Return whether the model can score an all-null record, since a request may omit every input."""
        smoke_test_df = create_local_df(
            self.registry.spark, [dict.fromkeys(INPUT_TYPES)], struct(**INPUT_TYPES)
        )
        try:
            return (
                not model.score(smoke_test_df)
                .filter(col(SCORE_COL).between(0, 1))
                .isEmpty()
            )
        except (ChurnwellError, PySparkException) as error:
            logger.error(
                "%s version %s failed its trial prediction: %s",
                model.name,
                model.version,
                error,
            )
            return False
