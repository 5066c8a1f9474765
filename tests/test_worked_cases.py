"""Tests of the mart and reports against hand-calculated results for a synthetic week with two visitors."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.made_up_feeds import write_feeds
from touchledger.plans.mart import build_visit_mart
from touchledger.plans.tables import LandedTables
from touchledger.reports import advertising, goals, revenue
from touchledger.settings import Settings
from touchledger.sources.landing import Landing
from touchledger.sources.scratch import stage

RUN_DAY = date(2025, 9, 8)
AD = {
    "last_platform_type": "Search",
    "last_banner_id": "7",
    "last_banner_name": "Banner",
}
GOALS = {
    "goal_ids": "[5,5,6]",
    "goal_times": "['2025-09-01 10:00:30','2025-09-01 10:01:30',soon]",
}
VISITS = {
    "free": (
        "ann",
        "01 10",
        AD | GOALS | {"last_targeting": "boots", "last_click_campaign_id": "42"},
    ),
    "priced": (
        "ann",
        "01 11",
        AD
        | {
            "last_targeting": "shoes (ad display criteria)",
            "last_utm_campaign": "old_42",
        },
    ),
    "stale": (
        "ann",
        "02 10",
        {
            "last_traffic_type": "direct",
            "last_banner_id": "7",
            "last_click_campaign_id": "42",
        },
    ),
    "organic": ("ann", "03 10", {"last_traffic_type": "organic"}),
    "back": ("ann", "04 10", {"last_traffic_type": "direct", "bounce": "1"}),
    "by_ad": (
        "bob",
        "01 12",
        AD
        | {"last_targeting": "hats", "last_utm_content": "red", "ref_from": "unknown"},
    ),
    "invited": ("bob", "05 12", {"ref_from": "ANN"}),
}
RULES = {
    "invitation": {"needs_referrer": True},
    "ad_platform_search": {"platform_type": "Search"},
    "organic": {"traffic_type": "organic"},
    "direct": {"traffic_type": "direct"},
}


def make_cost_row(load_seq: int, clicks: int, cost: int, **overrides: str) -> dict:
    dimensions = {
        "report_date": "2025-09-01",
        "campaign_id": "42",
        "campaign_name": "Autumn",
        "ad_group_name": "A",
    }
    metrics = {
        "impressions": "200",
        "click_count": str(clicks),
        "cost_micros": str(cost * 10**6),
    }
    return (
        {"load_seq": load_seq, "export_day": RUN_DAY} | dimensions | metrics | overrides
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build tables where Ann registers and pays 90 just after visit 'priced' and the ad is retitled on September 3."""

    def make_ad_page(day: int, title: str) -> dict:
        ad = {
            "ad_id": 7,
            "campaign_id": 42,
            "ad_type": "TEXT_AD",
            "text_ad": {"title": title},
        }
        return {"page_id": day, "snapshot_day": date(2025, 9, day), "ads": [ad]}

    def make_visit(seq: int, visit_id: str) -> dict:
        client, day_hour, fields = VISITS[visit_id]
        row = {
            "load_seq": seq,
            "export_day": RUN_DAY,
            "visit_id": visit_id,
            "date_time": f"2025-09-{day_hour}:00:00",
        }
        return (
            row
            | {
                "client_id": client,
                "duration": str(10 * seq),
                "page_views": "2",
                "bounce": "0",
            }
            | fields
        )

    conversion = {"account_id": "A", "created_at": datetime(2025, 9, 1, 8, 30)}
    sign_in = {"client_id": "ann", "param_key": "UserID", "param_value": "A"}
    feeds = {
        "tracker_visits": [
            make_visit(seq, visit_id) for seq, visit_id in enumerate(VISITS)
        ],
        "visitor_params": [sign_in | {"seen_day": RUN_DAY, "arrived_day": RUN_DAY}],
        "user_docs": [conversion | {"affiliate_settings": {"ref_code": "ANN"}}],
        "payment_docs": [
            conversion
            | {
                "payment_id": "p",
                "dump_day": RUN_DAY,
                "status": "approved",
                "amount": 90.0,
            }
        ],
        "ad_cost_reports": [make_cost_row(0, clicks=4, cost=80, ad_id="7")],
        "keyword_cost_reports": [
            make_cost_row(0, clicks=1, cost=0, criterion="boots"),
            make_cost_row(1, clicks=1, cost=25, criterion="shoes"),
            make_cost_row(2, clicks=2, cost=5, criterion="shoes", ad_group_name="B"),
            make_cost_row(3, clicks=0, cost=50, criterion="hats"),
        ],
        "ad_pages": [make_ad_page(1, "Old"), make_ad_page(3, "New")],
        "channel_rules": [
            {"priority": priority, "channel": channel, "needs_referrer": False}
            | conditions
            for priority, (channel, conditions) in enumerate(RULES.items())
        ],
    }
    landed = LandedTables(
        Landing(spark, write_feeds(tmp_path_factory.mktemp("week"), feeds)),
        Settings(RUN_DAY),
    )
    return landed.with_mart(stage(build_visit_mart(landed)))


def by_visit(tables, *columns: str) -> dict:
    rows = tables.mart("visit_id", *columns).collect()
    return {
        row.visit_id: tuple(row)[1:]
        for row in rows
        if any(value is not None for value in tuple(row)[1:])
    }


def test_uses_zero_keyword_cost_but_falls_back_to_ad_cost_without_clicks(tables):
    expected = {
        "free": (Decimal(0), "keyword"),
        "priced": (Decimal(10), "keyword"),
        "by_ad": (Decimal(20), "ad"),
    }
    assert by_visit(tables, "ad_cost", "cost_basis") == expected


def test_stale_ad_fields_of_unpaid_visits_are_ignored(tables):
    title = "Old [01.01.25—03.09.25]\nNew"
    assert by_visit(
        tables,
        "last_campaign",
        "last_content",
        "last_phrase",
        "last_ad_id",
        "last_ad_title",
    ) == {
        "free": ("Autumn (42)", "Banner", "boots", "7", title),
        "priced": ("Autumn (42)", "Banner", "shoes (ad display criteria)", "7", title),
        "by_ad": (None, "red", "hats", "7", title),
        "invited": ("ANN", None, None, None, None),
    }


def test_significant_visit_fields_are_carried_forward_including_nulls(tables):
    actual = by_visit(
        tables,
        "last_significant_source",
        "last_significant_campaign",
        "last_significant_ad_id",
    )
    assert actual["stale"] == ("ad_platform_search", "Autumn (42)", "7")
    assert actual["organic"] == actual["back"] == ("organic", None, None)


def test_first_referral_uses_only_first_visit(tables):
    assert by_visit(tables, "first_source") == {}


def test_goal_metrics(tables):
    assert sorted(goals.goal_completions(tables).drop("source").collect()) == [
        ("5", 2, 1, 1, 1 / 3, 60),
        ("6", 1, 1, 1, 1 / 3, None),
    ]


def test_funnel_and_drilldown_metrics(tables):
    assert tuple(revenue.build_conversion_funnel(tables).filter("is_total").first())[
        2:
    ] == (7, 2, 1, 1, 0.5, 1, 0.5)
    campaigns = (
        revenue.build_utm_drilldown(tables)
        .filter("depth = 2")
        .select("campaign", "visits", "users", "revenue")
    )
    assert set(campaigns.collect()) == {("Autumn (42)", 2, 1, 90), (None, 1, 1, 0)}


def test_period_comparison_and_metric_series(tables):
    comparison_df = revenue.compare_periods(tables, date(2025, 9, 3), date(2025, 9, 4))
    metrics = {row.metric: tuple(row)[1:] for row in comparison_df.collect()}
    assert (metrics["visits"], metrics["revenue"]) == (
        (2, 4, -2, -0.5),
        (0, 90, -90, -1),
    )
    assert metrics["spend"] == (None, 30, None, None)
    series = revenue.build_metric_series(
        tables, "revenue", "phrase", "week", "linear", {"content": ["Banner"]}
    )
    assert [(row.period_start, row.metric_value) for row in series.collect()] == [
        (date(2025, 9, 1), 45)
    ] * 2


def test_advertising_metrics(tables):
    ad = advertising.ad_economics(tables, "last_click", ["ad_id"]).first()
    assert (ad.spend, ad.roas, ad.drr, ad.efficiency) == (30, 3, 1 / 3, 2)
    assert (
        ad.cost_per_visit,
        ad.cost_per_user,
        ad.cost_per_registration,
        ad.cost_per_payment,
    ) == (10, 15, 30, 30)
    assert tuple(advertising.weekly_delivery(tables).first())[2:] == (
        "Autumn",
        200,
        4,
        80,
        0.02,
        20,
        400,
    )
    unpaid = advertising.masked_cost_metrics(tables).filter("source = 'direct'").first()
    assert (unpaid.has_cost, unpaid.revenue, unpaid.spend, unpaid.roas) == (
        False,
        0,
        None,
        None,
    )


def test_visit_filter_compares_revenue_with_cost_of_matching_visits(tables):
    selections = {
        "ads": {"campaign": ["Autumn (42)"]},
        "visits": {"content": ["Banner"]},
    }
    comparison_df = advertising.compare_selections(
        tables, *tables.settings.report_days, selections
    ).filter("ad_id = 7")
    assert sorted(comparison_df.collect()) == [
        ("ads", 7, 200, 4, 80, 90, 1.125, False, False),
        ("visits", 7, None, None, 10, 90, 9, False, False),
    ]
