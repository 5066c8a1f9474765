"""Train the payment propensity model and score new registrations with the published model."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from touchledger.attribution import propensity
from touchledger.attribution.conversions import before_day
from touchledger.plans.tables import Tables
from touchledger.sources.scratch import create_literal_df, stage
from touchledger.sources.warehouse import Warehouse

_MODEL_TABLE = "propensity_model"


def train(
    warehouse: Warehouse,
    tables: Tables,
    test_from: date | None = None,
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Fit and publish the model, and return all examples with scores. The test set starts at ``test_from``.

    Only registrations whose full ``horizon`` has elapsed are used, since more recent ones may still convert.
    """
    label_cutoff = tables.settings.run_day - horizon
    features = _build_features(tables).filter(before_day("conversion_ts", label_cutoff))
    split_expr = f"IF({before_day('conversion_ts', test_from or label_cutoff)}, 'train', 'test') AS data_split"
    examples = stage(
        propensity.with_labels(features, tables.conversions, horizon).selectExpr(
            "*", split_expr
        )
    )

    weights = propensity.fit(examples.filter("data_split = 'train'"))
    rows = [{"term": term, "weight": weight} for term, weight in weights.items()]
    warehouse.replace(
        _MODEL_TABLE,
        create_literal_df(tables.spark, rows, "term string, weight double"),
    )
    return examples.select(
        "account_id",
        "data_split",
        "label",
        "mean_page_views",
        _load_score_column(warehouse),
    )


def score_registrations(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Score every registration that has attribution candidates, regardless of age, with the published model."""
    score = _load_score_column(warehouse)
    return _build_features(tables).select("account_id", "conversion_ts", score)


def _build_features(tables: Tables) -> DataFrame:
    return propensity.build_registration_features(
        *tables.attribution_inputs(*propensity.VISIT_INPUTS), tables.registrations
    )


def _load_score_column(warehouse: Warehouse) -> Column:
    return propensity.predict_probability(
        dict(warehouse.read(_MODEL_TABLE).collect())
    ).alias("score")
