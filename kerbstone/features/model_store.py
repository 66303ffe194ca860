"""Versioned risk models that can replace rule-based scoring wherever a `Scorer` is accepted."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.features.models import AdditiveModel, fit_score_regressor
from kerbstone.features.registry import PREDICTION_INPUTS, FeatureValue
from kerbstone.features.risk import risk_level_sql, select_prediction_inputs
from kerbstone.features.training import NoTrainingRows
from kerbstone.sources import files
from kerbstone.sources.folders import (
    SUCCESS_MARKER,
    list_completed_runs,
    create_run,
    read_run_note,
    parse_run_number,
)

# Pickled models are broadcast to every worker, so anything larger than this is rejected.
MOST_MODEL_BYTES = 256 << 20


class Estimator(Protocol):
    """A picklable model from any library that is installed on the executors."""

    def predict(self, inputs: pd.DataFrame) -> np.ndarray:
        """Return the risk score for each row."""


def get_input_defaults() -> dict[str, FeatureValue]:
    """Map each prediction input name to the default used to fill nulls."""
    return {feature.name: feature.prediction_default for feature in PREDICTION_INPUTS}


@dataclass(frozen=True)
class RiskModel:
    """A trained `Scorer`, with the `inputs` and defaults used in training.

    An additive model is evaluated as a column expression. Any other `Estimator` is unpickled once
    per Python worker and run on Arrow batches. Scores are clamped to [0, 1] and rounded to four
    decimal places; NaN is treated as 0.
    """

    estimator: AdditiveModel | Estimator
    inputs: Mapping[str, FeatureValue]
    training_rows: int

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self.inputs.items() <= get_input_defaults().items():
            raise ValueError(
                f"the registry no longer serves the model's inputs {self.inputs}"
            )
        score = F.least(
            F.greatest(F.nanvl(self._raw_score, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)
        )
        scored_df = df.withColumn("risk_score", F.round(score, 4))
        return scored_df.withColumn("risk_level", F.expr(risk_level_sql("risk_score")))

    @cached_property
    def _raw_score(self) -> Column:
        if isinstance(self.estimator, AdditiveModel):
            return F.expr(self.estimator.total(self.estimator.offsets[0]))
        # Workers reuse broadcast values across tasks, so the list also caches the unpickled model.
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            [_pickle_estimator(self.estimator)]
        )

        @F.pandas_udf("double")
        def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model_cache = broadcast_model.value
            if isinstance(model_cache[0], bytes):
                model_cache[0] = cloudpickle.loads(model_cache[0])
            for batch in batches:
                yield pd.Series(np.asarray(model_cache[0].predict(batch), float))

        return predict_batches(F.struct(*self.inputs))


def train_risk_model(training_df: DataFrame) -> RiskModel:
    """Train a `risk_score` model on the prediction inputs only, prepared as at serving time."""
    examples = select_prediction_inputs(
        training_df.where("risk_score IS NOT NULL"), "risk_score"
    )
    if not (row_count := examples.count()):
        raise NoTrainingRows("there are no rows to learn from")
    inputs = get_input_defaults()
    return RiskModel(fit_score_regressor(examples, list(inputs)), inputs, row_count)


@dataclass(frozen=True)
class ModelStore:
    """Versioned model storage. Loading can run arbitrary code, so only trusted jobs may write."""

    spark: SparkSession
    path: str

    def save(self, model: RiskModel) -> int:
        """Save the model as the next version and return the version number."""
        fields = {"inputs": model.inputs, "training_rows": model.training_rows}
        if isinstance(model.estimator, AdditiveModel):
            fields["additive"] = asdict(model.estimator)
        else:
            fields["pickled"] = base64.b64encode(
                _pickle_estimator(model.estimator)
            ).decode()
        folder = create_run(self.spark, self.path, note=json.dumps(fields, indent=1))
        files.write_text(self.spark, f"{folder}/{SUCCESS_MARKER}", "")
        return parse_run_number(folder)

    def load(self, version: int | None = None) -> RiskModel:
        """Load the given model version, or the latest by default."""
        folders_by_version = {
            parse_run_number(folder): folder
            for folder in list_completed_runs(self.spark, self.path)
        }
        folder = folders_by_version.get(
            max(folders_by_version, default=0) if version is None else version
        )
        if folder is None:
            raise FileNotFoundError(f"{self.path} holds no such model")
        fields = json.loads(read_run_note(self.spark, folder))
        if "additive" in fields:
            return RiskModel(AdditiveModel(**fields.pop("additive")), **fields)
        return RiskModel(
            cloudpickle.loads(base64.b64decode(fields.pop("pickled"))), **fields
        )


def _pickle_estimator(estimator: Estimator) -> bytes:
    if len(pickled := cloudpickle.dumps(estimator)) > MOST_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(pickled)} bytes is too large to send to every worker"
        )
    return pickled
