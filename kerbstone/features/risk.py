"""Declarative risk rules, used both to label training data and to score predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbstone.features.registry import PREDICTION_INPUTS, to_sql_literal


@dataclass(frozen=True)
class ThresholdRule:
    """Assigns the points of the first (threshold, points) band matching `feature test threshold`."""

    name: str
    feature: str
    test: str
    bands: tuple[tuple[float, float], ...]

    def points(self, value: str) -> str:
        cases = (
            f"WHEN {value} {self.test} {threshold} THEN {points}D"
            for threshold, points in self.bands
        )
        return f"CASE {' '.join(cases)} END"


@dataclass(frozen=True)
class LinearRule:
    """Assigns `weight` points per unit of the feature; a true boolean counts as 1."""

    name: str
    feature: str
    weight: float

    def points(self, value: str) -> str:
        return f"{value} * {self.weight}D"


Rule = ThresholdRule | LinearRule

# Adds `risk_score` and `risk_level` to a batch or streaming DataFrame of prediction inputs.
Scorer = Callable[[DataFrame], DataFrame]

# Points per feature, the point total that maps to a score of 1, and the minimum score per level.
RULES: tuple[Rule, ...] = (
    ThresholdRule("speed", "avg_speed_10s", ">", ((60, 0.25), (40, 0.15))),
    ThresholdRule(
        "obstacle", "obstacle_distance_min", "<", ((10, 0.4), (20, 0.25), (30, 0.1))
    ),
    LinearRule("pedestrian", "pedestrian_count", 0.15),
    LinearRule("siren", "siren_detected", 0.2),
    LinearRule("missing", "sensor_missing_rate", 0.3),
)
FULL_SCORE_POINTS = 1.5
LEVEL_THRESHOLDS = {"HIGH": 0.7, "MEDIUM": 0.4}
LEVELS = ("LOW", "MEDIUM", "HIGH")


def point_columns(rules: Sequence[Rule] = RULES) -> list[str]:
    """Return the name of each rule's points column."""
    return [f"{rule.name}_points" for rule in rules]


def risk_level_sql(score: str) -> str:
    """Build a SQL expression that maps a score to its risk level."""
    cases = (
        f"WHEN {score} >= {threshold}D THEN '{level}'"
        for level, threshold in LEVEL_THRESHOLDS.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{LEVELS[0]}' END"


def with_risk(features_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add each rule's points, `risk_score` and `risk_level`. Null and NaN features score 0.

    The level is derived from the score rounded to 9 decimals, so that floating-point error cannot
    push a score that is exactly on a threshold below it.
    """
    column_names = point_columns(rules)
    point_exprs = [
        f"coalesce({rule.points(f'nanvl(double({rule.feature}), NULL)')}, 0) AS {name}"
        for rule, name in zip(rules, column_names)
    ]
    return (
        features_df.drop("risk_score", "risk_level")
        .selectExpr("*", *point_exprs)
        .selectExpr(
            "*",
            f"least(({' + '.join(column_names)}) / {FULL_SCORE_POINTS}D, 1D) AS risk_score",
        )
        .selectExpr("*", f"{risk_level_sql('round(risk_score, 9)')} AS risk_level")
    )


def select_prediction_inputs(
    features_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select `passthrough_columns` and the prediction inputs, filling null inputs with defaults."""
    return features_df.selectExpr(
        *passthrough_columns,
        *(
            f"coalesce({f.name}, {to_sql_literal(f.prediction_default, f.data_type)}) AS {f.name}"
            for f in PREDICTION_INPUTS
        ),
    )


def score_by_rules(inputs: DataFrame) -> DataFrame:
    """Apply the risk rules as a `Scorer`, rounding the score to four decimals."""
    return with_risk(inputs).selectExpr(
        *inputs.columns, "round(round(risk_score, 9), 4) AS risk_score", "risk_level"
    )


def predict(
    features_df: DataFrame, *passthrough_columns: str, scorer: Scorer = score_by_rules
) -> DataFrame:
    """Return the prediction inputs with a risk score and level from the rules or a saved model."""
    return scorer(select_prediction_inputs(features_df, *passthrough_columns))
