"""Skew handling for hot keys preserves results and distributes the work across partitions."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, lit, spark_partition_id
from tests.sql_results import assert_same_rows
from touchledger.operators import joins
from touchledger.operators import running as running_totals
from touchledger.operators.joins import lookup, range_join
from touchledger.operators.running import Timeline

SIZE_DEPENDENT_QUERIES = (
    "build_visit_mart",
    "visit_identity",
    "carry_significant",
    "channel_rule_audit",
    "link_conversions",
    "attribute_custom_order",
    "attribute_custom_weight",
    "visit_credits",
    "credit_ledger",
    "explain_revenue_changes",
    "revenue_metrics",
    "attribute_markov",
    "run_error_budget",
)


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame in which a third of the rows share the same ``key`` and ``instant``."""
    return spark.range(num_rows).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        "IF(id % 3 = 0, 0, hash(id)) AS instant",
    )


def largest_partition_share(df: DataFrame, column: str) -> float:
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    sizes = [size for _, size in by_partition.agg(count(column)).collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("include_own", [False, True])
def test_sliced_running_totals_match_plain_window(
    spark, monkeypatch, backwards, include_own
):
    monkeypatch.setattr(running_totals, "ROWS_PER_SLICE", 50)
    df = make_skewed_df(spark, 6_000).selectExpr(
        "*", "nullif(pmod(hash(id, 1), 50), 7) AS value", "id % 2 AS side"
    )
    timeline = Timeline(df, "key", ["instant", "id"])
    assert [row.key for row in timeline.hot_keys.collect()] == ["hot"]

    order = [(desc if backwards else asc)(name) for name in ("instant", "id")]
    window = (
        Window.partitionBy("key", "side")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, include_own - 1)
    )
    totals = {
        "total": F.sum("value").over(window),
        "high": F.max("id").over(window),
        "low": F.min("id").over(window),
    }
    sliced_df = timeline.running(
        df,
        sums={"total": "value"},
        maxima={"high": "id"},
        minima={"low": "id"},
        apart_by=["side"],
        backwards=backwards,
        include_own=include_own,
    )
    assert_same_rows(sliced_df, df.withColumns(totals))


def test_running_totals_split_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_skewed_df(spark, 1_500_000)
    numbered_df = Timeline(df, "key", ["instant", "id"]).running(
        df, sums={"number": "1"}
    )
    assert largest_partition_share(numbered_df, "number") < 0.08


def test_lookup_splits_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_skewed_df(spark, 300_000).repartition(16)
    counts_df = df.groupBy("key").count()
    sums_df = df.groupBy("key").agg(F.sum("id").alias("total"))
    joined_df = lookup(lookup(df, counts_df, ["key"]), sums_df, ["key"]).selectExpr(
        "id + count + total AS all"
    )
    assert largest_partition_share(joined_df, "all") < 0.08


def test_range_join_returns_each_match_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 40)
    left = make_skewed_df(spark, 900)
    right = make_skewed_df(spark, 1_500).selectExpr("key", "id AS later")
    condition = expr("id <= later AND later < id + 1200")
    assert_same_rows(
        range_join(left, right, "key", condition),
        left.join(right, "key").filter(condition),
    )


def test_range_join_handles_hot_key_missing_from_one_side(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 40)
    left = make_skewed_df(spark, 900)
    right = left.filter("key != 'hot'").selectExpr("key", "id AS later")
    for sides in ((left, right), (right, left)):
        assert_same_rows(range_join(*sides, "key", lit(True)), left.join(right, "key"))
