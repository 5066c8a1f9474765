"""Tests for incremental updates of campaigns, creatives and images across runs."""

import json
import random
from datetime import date
from pathlib import Path

import pytest
from tests.sql_results import rows_of
from touchledger.operators.campaigns import CAMPAIGN_SCHEMA, get_campaigns_to_fetch
from touchledger.operators.creatives import build_title_history
from touchledger.queries.ads import flatten_ad_pages
from touchledger.queries.base import load_landed_tables

BACKFILL_DAY = date(2025, 1, 1)


def text_ad(ad_id: int, title: str = "A", state: str = "ON") -> dict:
    return {
        "ad_id": ad_id,
        "ad_type": "TEXT_AD",
        "ad_state": state,
        "text_ad": {"title": title},
    }


def test_campaign_ids_fall_back_to_ad_costs_without_campaigns_table(
    spark, warehouse, awkward_data
):
    costs = load_landed_tables(spark, awkward_data).ad_costs
    snapshots = flatten_ad_pages(spark, awkward_data)
    to_fetch = rows_of(
        get_campaigns_to_fetch(
            warehouse.read("campaigns", CAMPAIGN_SCHEMA), costs, snapshots
        )
    )
    assert {row["origin"] for row in to_fetch} == {"ad_costs"}
    assert sorted(row["campaign_id"] for row in to_fetch) == sorted(
        {row.campaign_id for row in costs.collect()} - {None}
    )
