"""Tests for the physical plan properties that determine whether a locally correct job scales to a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from touchledger.attribution.models import MEASURES
from touchledger.operators.joins import lookup
from touchledger.plans import mart
from touchledger.queries import attribution, reports, visits
from touchledger.queries.base import load_landed_tables
from touchledger.reports import revenue


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's plan, preceded by any plans printed while building it."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [visits.build_visit_mart, attribution.credit_ledger, attribution.conversion_paths],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_data, explained_writes, plan_of, query
):
    plans = plan_of(query(spark, awkward_data))
    assert "tracker_visits" in plans
    assert not re.findall(r"EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plans)
    # Only each task's partial max of the dump day is shuffled to a single partition.
    assert set(
        re.findall(r"Input \[(\d+)\]: \[(\w+).*\nArguments: SinglePartition", plans)
    ) == {("1", "max")}


def test_six_lookups_shuffle_visits_when_broadcast_is_disabled(
    spark, awkward_data, configure, explained_writes, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    non_measure_columns = [
        name for name in mart.DERIVED_COLUMNS if not name.startswith(tuple(MEASURES))
    ]
    plans = plan_of(
        load_landed_tables(spark, awkward_data).mart("visit_id", *non_measure_columns)
    )
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*)", plans
    )
    visit_shuffles = [
        (columns, keys) for columns, keys in shuffles if "visit_id#" in columns
    ]
    assert sum("xxhash64" in keys for _, keys in visit_shuffles) == 6
    assert [
        bool(re.search(r"\buid#", columns))
        for columns, keys in visit_shuffles
        if "_person" in keys
    ] == [False]


def test_mart_projection_prunes_unused_columns_and_feeds(spark, awkward_data, plan_of):
    plan = plan_of(load_landed_tables(spark, awkward_data).mart("visit_day", "uid"))
    visit_columns = {
        "load_seq",
        "export_day",
        "visit_id",
        "date_time",
        "client_id",
        "user_hash",
    }
    assert get_scanned_columns(plan) == visit_columns | {
        "param_key",
        "param_value",
        "seen_day",
        "arrived_day",
    }


def test_lookup_does_not_broadcast_small_fact_table(spark, plan_of):
    large_lookup_df = spark.range(10**9).selectExpr("id", "id AS value")
    assert "Broadcast" not in plan_of(
        lookup(spark.range(3), large_lookup_df, ["id"], how="inner")
    )


PUBLISHED_MARTS = {
    reports.refresh_dashboard_tables: 2,
    visits.restate_mart: 2,
    visits.build_visit_mart: 1,
}
