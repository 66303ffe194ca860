"""Risk models fitted with Spark ML using only the training set's features.

The models are additive: each feature contributes a linear term and step functions at its
quantiles, and an L1 penalty selects a sparse subset of terms. This generalises from a few drives
far better than a tree, is interpretable term by term, and predicts as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.features.registry import FEATURE_NAMES, TIME, VIEWS
from kerbstone.features.risk import LEVELS
from kerbstone.functions.times import in_time_range
from kerbstone.session import cached

QUANTILE_STEPS = 16
# L1 penalties for the score model and for the level model's term selection.
SCORE_PENALTY = 0.001
SELECTION_PENALTY = 0.02
# L2 penalty and maximum number of iterations for the level model.
LEVEL_PENALTY = 0.002
LEVEL_PASSES = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A weighted sum of SQL terms.

    The score model has a single offset, its intercept. The level model has one offset per boundary
    between levels, and a row is above a boundary if the sum plus that offset is positive.
    """

    weights: Mapping[str, float]
    offsets: Sequence[float]

    def total(self, offset: float) -> str:
        """Return the SQL expression for the weighted sum plus `offset`."""
        weighted_terms = "".join(
            f" + {weight}D * {term}" for term, weight in self.weights.items()
        )
        return f"({offset}D{weighted_terms})"


def split_by_time(df: DataFrame, test_start: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets at `test_start`.

    A random split would leak data because neighbouring rows share feature values.
    """
    is_test = in_time_range(TIME, test_start, None)
    return df.filter(~is_test), df.filter(is_test)


def fit_score_regressor(
    training_df: DataFrame, features: Sequence[str] = FEATURE_NAMES
) -> AdditiveModel:
    """Fit a lasso regression of `risk_score` on the given features."""
    return _fit_lasso(
        training_df.withColumn("label", F.col("risk_score")), SCORE_PENALTY, features
    )


def fit_level_classifier(training_df: DataFrame) -> AdditiveModel:
    """Fit an ordinal logistic regression for `risk_level`.

    Each row is expanded into one binary example per boundary, labelled 1 if it is above that
    boundary. A one-pass lasso selects the terms first, so the iterative fit caches narrow rows.
    """
    level_index = F.array_position(F.lit(list(LEVELS)), F.col("risk_level")) - 1.0
    labelled_df = training_df.withColumn("label", level_index)
    selection_model = _fit_lasso(labelled_df, SELECTION_PENALTY, FEATURE_NAMES)
    terms = list(selection_model.weights)
    boundaries = range(len(LEVELS) - 1)
    if not terms:
        return AdditiveModel(
            {}, [selection_model.offsets[0] - boundary - 0.5 for boundary in boundaries]
        )
    binary_examples = labelled_df.withColumn(
        "boundary", F.explode(F.lit(list(boundaries)))
    ).select(
        _assemble_vector([*terms, "double(boundary)"]),
        F.expr("double(label > boundary) AS label"),
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=LEVEL_PENALTY)
    with cached(binary_examples):
        model = estimator.setMaxIter(LEVEL_PASSES).fit(binary_examples)
    *weights, boundary_weight = model.coefficients.toArray().tolist()
    return AdditiveModel(
        _get_nonzero_weights(terms, weights),
        [model.intercept + boundary_weight * b for b in boundaries],
    )


def predict_score(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Add a `predicted_score` column, clamped to [0, 1]."""
    score_sql = f"greatest(0D, least({model.total(model.offsets[0])}, 1D))"
    return df.withColumn("predicted_score", F.expr(score_sql))


def predict_level(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Add a `predicted_level` column."""
    level_index_sql = " + ".join(
        f"int({model.total(offset)} > 0)" for offset in model.offsets
    )
    return df.withColumn(
        "predicted_level", F.lit(list(LEVELS))[F.expr(level_index_sql)]
    )


def _fit_lasso(
    examples: DataFrame, penalty: float, features: Sequence[str]
) -> AdditiveModel:
    """Fit `label` in two passes: one for the quantiles, one for the normal equations."""
    value_exprs = [
        f"if(abs(double({f})) < double('inf'), double({f}), NULL)" for f in features
    ]
    probabilities = ", ".join(
        f"{step / QUANTILE_STEPS}D" for step in range(1, QUANTILE_STEPS)
    )
    stats = (
        f"struct(percentile_approx({v}, array({probabilities})), max(abs({v})))"
        for v in value_exprs
    )
    min_label, max_label, *stats = examples.selectExpr(
        "min(label)", "max(label)", *stats
    ).first()
    if min_label == max_label:
        return AdditiveModel({}, [min_label or 0.0])
    null_indicator_cols = (view.features[0].name for view in VIEWS)
    terms = [
        f"double({name} IS NULL)" for name in null_indicator_cols if name in features
    ]
    for value_expr, (quantiles, max_abs) in zip(value_exprs, stats):
        # Scale to [-1, 1] so that no finite value can overflow the sums of squares.
        terms.append(f"(coalesce({value_expr}, 0) / {max_abs or 1.0}D)")
        terms += [
            f"if({value_expr} <= {threshold}D, 1D, 0D)"
            for threshold in sorted(set(quantiles or ()))
        ]
    estimator = LinearRegression(regParam=penalty, elasticNetParam=1, solver="normal")
    model = estimator.fit(examples.select(_assemble_vector(terms), "label"))
    return AdditiveModel(
        _get_nonzero_weights(terms, model.coefficients.toArray().tolist()),
        [model.intercept],
    )


def _assemble_vector(terms: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")


def _get_nonzero_weights(
    terms: Sequence[str], weights: Sequence[float]
) -> dict[str, float]:
    return {term: weight for term, weight in zip(terms, weights, strict=True) if weight}
