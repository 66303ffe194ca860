"""Batch feature lookups and predictions served from the online table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbstone.features.registry import FEATURES, ENTITY_KEY, VIEWS, to_sql_literal
from kerbstone.features.risk import Scorer, predict, score_by_rules
from kerbstone.functions.strings import is_blank
from kerbstone.operators.skew import is_auto_broadcast, salted_join

FEATURE_REFS = tuple(ref for view in VIEWS for ref in view.refs)


def _join_online_features(requests_df: DataFrame, online_df: DataFrame) -> DataFrame:
    """Add online features and a `found` flag, salting the join as requests may be skewed by vehicle.

    The distinct requested keys are semi-joined to the bucketed table first, so only its matching
    rows are shuffled.
    """
    requested_keys_df = requests_df.select(ENTITY_KEY).distinct()
    lookup_df = (
        online_df
        if is_auto_broadcast(online_df)
        else online_df.join(requested_keys_df, ENTITY_KEY, "left_semi")
    )
    flagged_df = lookup_df.selectExpr("*", "true AS found")
    return salted_join(
        requests_df, flagged_df, [ENTITY_KEY], spread_by=["request_id"], how="left"
    )


def lookup(requests_df: DataFrame, online_df: DataFrame) -> DataFrame:
    """Return one row per request and requested feature; a null `features` list selects all.

    Short names are resolved to `view:feature`, unknown features are returned with a null value,
    and vehicles missing from the table get the registry's lookup defaults.
    """
    all_refs_sql = f"array({', '.join(map(repr, FEATURE_REFS))})"
    ref_map_args = ", ".join(
        f"'{f.name}', '{ref}', '{ref}', '{ref}'"
        for f, ref in zip(FEATURES, FEATURE_REFS)
    )
    value_cases = " ".join(
        f"WHEN '{ref}' THEN if(found, double({f.name}), {to_sql_literal(f.lookup_default, 'double')})"
        for f, ref in zip(FEATURES, FEATURE_REFS)
    )
    return (
        _join_online_features(
            requests_df.select("request_id", ENTITY_KEY, "features"), online_df
        )
        .selectExpr(
            "*", f"posexplode(coalesce(features, {all_refs_sql})) AS (item_index, item)"
        )
        .selectExpr("*", f"try_element_at(map({ref_map_args}), item) AS resolved")
        .selectExpr(
            "request_id",
            "item_index",
            "coalesce(resolved, item) AS feature_ref",
            "resolved IS NOT NULL AS known",
            "found IS TRUE AS found",
            f"CASE resolved {value_cases} END AS value",
        )
    )


def get_online_features(
    vehicles_df: DataFrame, online_df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return the features and a `found` flag for each distinct, non-blank vehicle ID.

    `features` accepts short names or `view:feature` and defaults to all. The event time of each
    selected view is included. Vehicles missing from the table get the registry's lookup defaults.
    """
    requested = set(FEATURE_REFS if features is None else features)
    if unknown := requested - {*FEATURE_REFS, *(feature.name for feature in FEATURES)}:
        raise ValueError(f"unknown features: {', '.join(sorted(unknown))}")
    selected_features = [
        feature
        for feature, ref in zip(FEATURES, FEATURE_REFS)
        if requested & {feature.name, ref}
    ]
    requested_keys_df = (
        vehicles_df.select(ENTITY_KEY).filter(~is_blank(ENTITY_KEY)).distinct()
    )
    return requested_keys_df.join(
        online_df.selectExpr("*", "true AS found"), ENTITY_KEY, "left"
    ).selectExpr(
        ENTITY_KEY,
        "found IS TRUE AS found",
        *(
            view.timestamp
            for view in VIEWS
            if set(view.features) & set(selected_features)
        ),
        *(
            f"if(found, {f.name}, {to_sql_literal(f.lookup_default, f.data_type)}) {f.name}"
            for f in selected_features
        ),
    )


def predict_vehicles(
    online_df: DataFrame, requests_df: DataFrame, scorer: Scorer = score_by_rules
) -> DataFrame:
    """Predict the current risk for every vehicle in the online table or the requests."""
    requested_keys_df = (
        requests_df.select(ENTITY_KEY).filter(~is_blank(ENTITY_KEY)).distinct()
    )
    return predict(
        online_df.join(requested_keys_df, ENTITY_KEY, "full"), ENTITY_KEY, scorer=scorer
    )


def predict_requests(
    requests_df: DataFrame, online_df: DataFrame, scorer: Scorer = score_by_rules
) -> DataFrame:
    """Predict the current risk for each request's vehicle."""
    features_df = _join_online_features(
        requests_df.select("request_id", ENTITY_KEY), online_df
    )
    return predict(features_df, "request_id", ENTITY_KEY, scorer=scorer)
