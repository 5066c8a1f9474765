"""Tests for the payment propensity model on held-out registrations."""

from datetime import date

import pandas as pd
import pytest

from tests.sql_results import assert_same_rows
from touchledger.attribution.propensity import fit, predict_probability
from touchledger.jobs.propensity import score_registrations, train
from touchledger.queries.base import load_landed_tables


def compute_roc_auc(pdf: pd.DataFrame, score_col: str) -> float:
    n_pos = pdf.label.sum()
    return (pdf[score_col].rank()[pdf.label == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(pdf) - n_pos)
    )


def test_model_generalizes_to_later_registrations_and_is_persisted(
    spark, warehouse, sample_data
):
    tables = load_landed_tables(spark, str(sample_data / "sf0.1"))
    scored_df = train(warehouse, tables, test_from=date(2025, 10, 20))
    splits = dict(list(scored_df.toPandas().groupby("data_split")))
    assert (
        compute_roc_auc(splits["test"], "score")
        >= compute_roc_auc(splits["test"], "mean_page_views") - 0.02
    )
    assert splits["train"].score.mean() == pytest.approx(
        splits["train"].label.mean(), abs=0.03
    )

    rescored_df = score_registrations(warehouse, tables).select("account_id", "score")
    assert rescored_df.count() > scored_df.count()
    assert_same_rows(
        rescored_df.join(scored_df, "account_id", "left_semi"),
        scored_df.select("account_id", "score"),
    )


def test_fit_learns_signal_and_excludes_noise_features(spark):
    examples = spark.range(4_000).selectExpr(
        "id",
        "double(pmod(hash(id, 1), 9)) AS mean_page_views",
        "4 AS candidate_count",
        "pmod(hash(id, 2), 5) AS significant",
        "pmod(hash(id, 3), 5) AS paid",
        "string(pmod(hash(id, 4), 3)) AS platform",
        "int(pmod(hash(id, 5), 100) < 10 + 20 * pmod(hash(id, 3), 5)) AS label",
    )
    weights = fit(examples.where("id < 2000"))
    assert weights.keys() == {"intercept", "depth", "paid_share"}
    holdout_df = examples.where("id >= 2000").withColumn(
        "score", predict_probability(weights)
    )
    assert compute_roc_auc(holdout_df.toPandas(), "score") > 0.78
