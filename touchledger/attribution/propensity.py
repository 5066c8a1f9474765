"""Predict a new account's propensity to pay soon after registering, based on its pre-registration visits.

The model is a logistic regression. Once fitted it is one coefficient per term, so scoring is a plain SQL expression.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchledger.attribution.journeys import Journeys
from touchledger.functions.dates import sql_literal
from touchledger.operators.joins import lookup

VISIT_INPUTS = ("page_views", "is_significant", "is_paid")

_PLATFORM_BUCKETS = 8
_TERMS = {
    "intercept": "1D",
    "depth": "log1p(greatest(mean_page_views, 0D))",
    "activity": "ln(candidate_count)",
    "significant_share": "significant / candidate_count",
    "paid_share": "paid / candidate_count",
    **{
        f"platform_{n}": f"double(pmod(hash(platform), {_PLATFORM_BUCKETS}) = {n})"
        for n in range(_PLATFORM_BUCKETS)
    },
}
# Minimum absolute correlation with the label, in standard errors, to select a feature. Page depth is always included.
_MIN_EVIDENCE = 3.5
_RIDGE_PENALTY = 0.001


def build_registration_features(
    visits: DataFrame,
    conversions: DataFrame,
    members: DataFrame,
    registrations: DataFrame,
) -> DataFrame:
    """Build one row of point-in-time features for each registration that has candidate visits."""
    journeys = Journeys(visits, conversions.filter("kind = 'registration'"), members)
    totals = journeys.candidate_sums(
        pages="page_views",
        paged_visits="int(page_views IS NOT NULL)",
        significant="int(is_significant)",
        paid="int(is_paid)",
    )
    features = totals.selectExpr(
        *("account_id", "conversion_ts", "candidate_count", "significant", "paid"),
        "coalesce(try_divide(pages, paged_visits), 0D) AS mean_page_views",
    )
    return features.join(registrations.select("account_id", "platform"), "account_id")


def with_labels(
    features: DataFrame, conversions: DataFrame, horizon: timedelta
) -> DataFrame:
    """Add ``label``: 1 if the account made an approved payment within ``horizon`` of registering, otherwise 0."""
    signups = conversions.filter("kind = 'registration'").selectExpr(
        "account_id", "conversion_ts AS registered_at"
    )
    within_horizon = f"conversion_ts >= registered_at AND conversion_ts <= registered_at + {sql_literal(horizon)}"
    payments = lookup(
        conversions.filter("outcome = 'approved'"),
        signups,
        ["account_id"],
        how="inner",
        where=within_horizon,
    )
    payers = payments.selectExpr("account_id", "1 AS label").distinct()
    return features.join(payers, "account_id", "left").fillna(0, ["label"])


def fit(training_df: DataFrame) -> dict[str, float]:
    """Select features, fit the model and return its coefficients by term. The input is read several times.

    Unless both classes are present, return an intercept-only model based on the smoothed positive rate.
    """
    candidate_features = [name for name in _TERMS if name not in ("intercept", "depth")]
    features = training_df.selectExpr(
        "label", *(f"{sql} AS {name}" for name, sql in _TERMS.items())
    )
    correlations = (
        f"coalesce(try_divide(covar_pop(label, {name}), stddev_pop(label) * stddev_pop({name})), 0D) AS {name}"
        for name in candidate_features
    )
    summary = features.selectExpr(
        "count(*) AS size", "count_if(label = 1) AS payers", *correlations
    ).first()
    if summary.payers in (0, summary.size):
        return {
            "intercept": math.log(
                (summary.payers + 1) / (summary.size - summary.payers + 1)
            )
        }

    selected_features = [
        "depth",
        *(
            name
            for name in candidate_features
            if abs(summary[name]) * math.sqrt(summary.size) >= _MIN_EVIDENCE
        ),
    ]
    vectors = VectorAssembler(
        inputCols=selected_features, outputCol="features"
    ).transform(features)
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(vectors)
    return {
        "intercept": model.intercept,
        **dict(
            zip(selected_features, model.coefficients.toArray().tolist(), strict=True)
        ),
    }


def predict_probability(weights: Mapping[str, float]) -> Column:
    """Return an expression over an account's features for the probability that it pays within the horizon."""
    log_odds = " + ".join(
        f"{weight!r}D * ({_TERMS[term]})" for term, weight in sorted(weights.items())
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")
