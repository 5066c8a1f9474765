"""Attribution tests on small journeys with hand-calculated expected credit."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from tests.made_up_feeds import write_feeds
from tests.sql_results import assert_same_rows
from touchledger.attribution.credits import Attribution
from touchledger.attribution.journeys import Journeys
from touchledger.attribution.markov import compute_removal_effects
from touchledger.attribution.models import (
    LINEAR,
    MEASURES,
    MODEL_NAMES,
    SingleTouch,
    get_standard_model,
    make_time_decay_model,
)
from touchledger.attribution.pairwise import choose_by_order, credit_by_weight
from touchledger.operators.accounts import flag_payments
from touchledger.plans.tables import LandedTables
from touchledger.queries.base import RUN_SETTINGS, load_landed_tables
from touchledger.reports.revenue import build_attribution_views
from touchledger.settings import Settings
from touchledger.sources.landing import Landing
from touchledger.sources.scratch import create_literal_df, stage_all

REVENUE_COLUMNS = [f"approved_sum_{model}" for model in MODEL_NAMES]


def make_landed_tables(spark, folder, visits, sign_ins, payment) -> LandedTables:
    """Build tables from (id, client, day, channel, campaign) visits at noon, (client, account) pairs and a payment."""
    day = date(2025, 9, 19)
    feeds = {
        "tracker_visits": [
            {
                "load_seq": load_seq,
                "export_day": day,
                "visit_id": visit_id,
                "client_id": client,
                "date_time": f"2025-{visit_day} 12:00:00",
                "last_traffic_type": channel,
                "last_utm_campaign": campaign,
            }
            for load_seq, (visit_id, client, visit_day, channel, campaign) in enumerate(
                visits
            )
        ],
        "visitor_params": [
            {
                "client_id": client,
                "param_key": "UserID",
                "param_value": account,
                "seen_day": day,
                "arrived_day": day,
            }
            for client, account in sign_ins
        ],
        "payment_docs": [
            {"payment_id": "p", "dump_day": day, "status": "approved", **payment}
        ],
        "channel_rules": [
            {
                "priority": priority,
                "channel": channel,
                "needs_referrer": False,
                "traffic_type": channel,
            }
            for priority, channel in enumerate(["organic", "direct", "ad_platform"])
        ],
    }
    return LandedTables(
        Landing(spark, write_feeds(folder, feeds)), Settings(run_day=date(2025, 9, 20))
    )


def test_five_models_on_one_journey(spark, tmp_path):
    visits = [
        ("v0", "c", "08-30", "organic", None),
        ("v1", "c", "09-01", "direct", None),
        ("v2", "c", "09-02", "ad_platform", "X"),
        ("v3", "c", "09-09", "organic", None),
        ("v4", "c", "09-15", "direct", None),
    ]
    payment = {
        "account_id": "A",
        "amount": 300.0,
        "created_at": datetime(2025, 9, 16, 9),
    }
    mart = make_landed_tables(spark, tmp_path, visits, [("c", "A")], payment).mart(
        "visit_id",
        "last_significant_source",
        "last_significant_campaign",
        "is_new_user",
        *REVENUE_COLUMNS,
    )
    assert sorted(map(tuple, mart.collect())) == [
        ("v1", "organic", None, True, 0, 300, 0, 0, 0),
        ("v2", "ad_platform", "X", False, 0, 0, 0, 150, pytest.approx(100)),
        ("v3", "organic", None, False, 0, 0, 300, 150, pytest.approx(200)),
        ("v4", "organic", None, False, 300, 0, 0, 0, 0),
    ]


def test_multi_account_user_without_significant_visits_receives_credit(spark, tmp_path):
    visits = [
        ("w1", "c2", "09-05", "organic", None),
        ("w2", "c2", "09-06", "direct", None),
    ]
    visits += [
        ("w3", "c3", "09-07", "direct", None),
        ("w4", "c9", "09-07", "organic", None),
    ]
    payment = {
        "account_id": "B",
        "amount": 100.0,
        "created_at": datetime(2025, 9, 8, 9),
    }
    tables = make_landed_tables(
        spark, tmp_path, visits, [("c2", "B"), ("c3", "B"), ("c3", "C")], payment
    )
    assert sorted(
        map(tuple, tables.mart("visit_id", "uid", *REVENUE_COLUMNS[:4]).collect())
    ) == [
        ("w1", "B", 0, 100, 100, 50),
        ("w2", "B", 0, 0, 0, 0),
        ("w3", "B|C", 100, 0, 0, 50),
        ("w4", "c_c9", 0, 0, 0, 0),
    ]


def test_payment_is_split_across_visits_eligible_at_conversion_time(spark):
    """The direct visit gets full credit for the first payment and none for payments after a significant visit."""
    visit_specs = {"direct": (1, False), "A": (3, True), "B": (4, True), "C": (6, True)}
    visits = [
        {
            "visit_id": visit_id,
            "visit_ts": datetime(2025, 9, day),
            "user_key": "u",
            "is_significant": is_significant,
        }
        for visit_id, (day, is_significant) in visit_specs.items()
    ]
    payments = [
        {
            "conversion_id": f"p{day}",
            "conversion_ts": datetime(2025, 9, day),
            "amount": amount,
        }
        for day, amount in ((2, 7), (5, 100), (7, 30))
    ]
    credits = Attribution(
        create_literal_df(
            spark,
            visits,
            "visit_id string, visit_ts timestamp_ntz, user_key string, is_significant boolean",
        ),
        create_literal_df(
            spark,
            payments,
            "conversion_id string, conversion_ts timestamp_ntz, amount double",
        ).selectExpr(
            "*", "'payment' AS kind", "'approved' AS outcome", "'a' AS account_id"
        ),
        create_literal_df(
            spark,
            [{"user_key": "u", "account_id": "a"}],
            "user_key string, account_id string",
        ),
        [LINEAR],
    ).by_model_and_visit()
    assert dict(credits.select("visit_id", "approved_sum").collect()) == {
        "direct": 7,
        "A": 60,
        "B": 60,
        "C": 10,
    }


def test_attempt_is_flagged_retried_only_if_approval_follows_within_an_hour(spark):
    cases = {
        "exactly an hour later": ("declined", "10:00:00", "11:00:00", "retried"),
        "just over an hour later": (
            "declined",
            "10:00:00",
            "11:00:00.000001",
            "failed",
        ),
        "at the same instant": ("declined", "10:00:00", "10:00:00", "failed"),
        "earlier": ("declined", "10:30:00", "10:10:00", "failed"),
        "later in the same hour": ("created", "10:10:00", "10:30:00", "retried"),
        "too late in the next hour": ("", "10:10:00", "11:30:00", "failed"),
        "unknown status": (None, "10:00:00", "20:00:00", None),
    }
    rows = [
        {"account_id": case, "status": status, "created_local": f"2025-09-19 {time}"}
        for case, (attempt_status, attempted_at, approved_at, _) in cases.items()
        for status, time in ((attempt_status, attempted_at), ("approved", approved_at))
    ]
    payments = create_literal_df(
        spark, rows, "account_id string, status string, created_local timestamp_ntz"
    )
    attempts = flag_payments(payments, timedelta(hours=1)).filter(
        "NOT status <=> 'approved'"
    )
    assert {row.account_id: row.outcome for row in attempts.collect()} == {
        case: v[3] for case, v in cases.items()
    }


@pytest.fixture(scope="module")
def inputs(spark, awkward_data):
    return stage_all(
        *load_landed_tables(spark, awkward_data).attribution_inputs(
            "is_significant", "duration"
        )
    )


def test_shares_sum_to_one_and_totals_match_across_models(inputs):
    attribution = Attribution(
        *inputs, [get_standard_model(name, RUN_SETTINGS) for name in MODEL_NAMES]
    )
    shares = (
        attribution.ledger()
        .groupBy("model", "kind", "conversion_id")
        .sum("share")
        .collect()
    )
    assert shares and all(row[-1] == pytest.approx(1) for row in shares)

    totals = (
        attribution.by_model_and_visit()
        .groupBy("model")
        .sum(*MEASURES)
        .drop("model")
        .collect()
    )
    assert list(map(tuple, totals)) == [pytest.approx(tuple(totals[0]))] * len(
        MODEL_NAMES
    )


def test_running_total_time_decay_matches_pairwise(inputs):
    by_totals = Attribution(
        *inputs, [make_time_decay_model(replace(RUN_SETTINGS, half_life_days=0.5))]
    ).by_model_and_visit()
    assert_same_rows(
        by_totals.drop("model"),
        credit_by_weight(*inputs, weight=F.pow(0.5, col("age_days") / 0.5)),
    )


def test_pairwise_ordering_matches_single_touch_model(inputs):
    columns = ("kind", "conversion_id", "visit_id")
    single_touch = Attribution(
        *inputs, [SingleTouch("longest", prefer=("duration",))]
    ).choices()
    pairwise = choose_by_order(*inputs, order=[desc_nulls_last("duration"), "age_days"])
    assert_same_rows(single_touch.select(*columns), pairwise.select(*columns))


def test_zero_weight_conversions_are_not_attributed(inputs):
    credits = credit_by_weight(*inputs, weight="IF(kind = 'payment', 1, 0)")
    registrations, visit_count = credits.selectExpr(
        "sum(registrations)", "count(*)"
    ).first()
    assert registrations == 0 and visit_count > 0


def make_sequential_visits(spark, count: int, user_key_expr: str):
    """Build significant visits at one-minute intervals from the start of the reporting window."""
    visit_ts_expr = (
        "TIMESTAMP_NTZ '2025-09-01 00:00:00' + id * INTERVAL 1 MINUTE AS visit_ts"
    )
    visits = spark.range(count).selectExpr(
        "string(id) AS visit_id", visit_ts_expr, f"{user_key_expr} AS user_key"
    )
    return visits.withColumn("is_significant", lit(True))


def make_payments(
    spark, count: int, account_id_expr: str, day_expr: str = "'2025-11-30'"
):
    return spark.range(count).selectExpr(
        *(
            "'payment' AS kind",
            "string(id) AS conversion_id",
            f"{account_id_expr} AS account_id",
        ),
        *(
            f"to_timestamp_ntz({day_expr}) AS conversion_ts",
            "'approved' AS outcome",
            "100D AS amount",
        ),
    )


def test_time_decay_does_not_underflow_with_short_half_life(spark):
    """Two visits an hour apart split a payment 1:2, even across a band boundary or when 2,000 half-lives old."""
    user_by_hour = {
        "0": "old",
        "1": "old",
        "899": "across",
        "900": "across",
        "2": "mixed",
        "2100": "mixed",
    }
    decode_args = ", ".join(
        f"{int(hour) * 60}, '{user}'" for hour, user in user_by_hour.items()
    )
    visits = make_sequential_visits(
        spark, 130_000, f"decode(id, {decode_args})"
    ).filter("user_key IS NOT NULL")
    members = visits.selectExpr("user_key", "user_key AS account_id").distinct()
    payments = make_payments(spark, 3, "array('old', 'across', 'mixed')[id]")
    attribution = Attribution(
        visits,
        payments,
        members,
        [make_time_decay_model(replace(RUN_SETTINGS, half_life_days=1 / 24))],
    )
    revenue = {
        int(row.visit_id) // 60: row.approved_sum
        for row in attribution.by_model_and_visit().collect()
    }
    shares = {
        int(row.visit_id) // 60: 100 * row.share
        for row in attribution.ledger().collect()
    }
    expected = {0: 100 / 3, 1: 200 / 3, 899: 100 / 3, 900: 200 / 3, 2100: 100}
    assert (revenue, shares) == (
        pytest.approx(expected),
        pytest.approx(expected | {2: 0}),
    )


def test_shared_terminal_visits_are_not_duplicated_per_account(spark):
    """200 accounts with 17 users each share one terminal with 5,000 visits. Each account has one payment."""
    visits = make_sequential_visits(
        spark, 8_200, "IF(id < 5000, 'terminal', string(id))"
    )
    unshared_members = spark.range(5_000, 8_200).selectExpr(
        "string(id) AS user_key", "string(id % 200) AS account_id"
    )
    members = unshared_members.union(
        spark.range(200).selectExpr("'terminal'", "string(id)")
    )
    payments = make_payments(spark, 200, "string(id)")
    assert Journeys(visits, payments, members).events.count() == 8_200 + 200 * 17


def test_account_with_many_users_and_payments_has_one_journey(spark):
    visits = make_sequential_visits(spark, 400, "string(id % 200)")
    payments = make_payments(spark, 300, "'a'")
    members = spark.range(200).selectExpr("string(id) AS user_key", "'a' AS account_id")
    assert Journeys(visits, payments, members).events.count() == 400 + 300
    credits = Attribution(visits, payments, members, [LINEAR]).by_model_and_visit()
    assert [row.approved_sum for row in credits.collect()] == [
        pytest.approx(300 * 100 / 400)
    ] * 400


def test_removal_effects_support_many_channels(spark):
    visits = make_sequential_visits(spark, 2_001, "string(id)").withColumn(
        "last_source", col("visit_id")
    )
    members = spark.range(2).selectExpr(
        "string(id) AS user_key", "string(id) AS account_id"
    )
    effects = compute_removal_effects(
        visits,
        make_payments(spark, 2, "string(id)"),
        members,
        RUN_SETTINGS.report_start,
    ).collect()
    assert len(effects) == 2_001
    assert {
        row.source: row.removal_effect for row in effects if row.removal_effect
    } == {"0": 0.5, "1": 0.5}


def test_event_date_view_rejects_multi_touch_models(spark, awkward_data):
    with pytest.raises(ValueError, match="no view"):
        build_attribution_views(
            load_landed_tables(spark, awkward_data), [("event", "linear")]
        )
