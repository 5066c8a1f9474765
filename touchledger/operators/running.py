"""Skew-resistant running aggregates that spread each hot key across multiple tasks.

Adaptive query execution splits skewed joins but not skewed windows, so hot keys are range-partitioned into
consecutive slices. Each slice is aggregated, and the aggregate of all preceding slices is prepended as a
carry-in row. A window per slice then produces the same result as a window over the whole key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from touchledger.functions.expressions import as_column
from touchledger.operators.joins import lookup
from touchledger.sources.scratch import stage

# Hot key detection samples one in this many rows. This is also the minimum average slice size.
ROWS_PER_SLICE = 10_000
# A key is split only if it has enough rows for at least this many slices.
MIN_SLICES_PER_KEY = 5

Expressions = Mapping[str, Column | str]


class Timeline:
    """Computes running aggregates over each key's ordered rows, splitting hot keys into slices.

    The constructor scans ``df`` to detect hot keys, and ``running`` rescans its input if there are
    any, so pass stored or staged tables to both. Slicing affects only performance, never results.

    Args:
        key: Non-null string column to partition by.
        order: Columns to sort by within each key.

    Attributes:
        hot_keys: DataFrame of hot keys, or None if there are none.
    """

    def __init__(self, df: DataFrame, key: str, order: Sequence[str]):
        self._key = key
        self._order = list(order)
        sample = df.filter(pmod(xxhash64(key, *order), lit(ROWS_PER_SLICE)) == 0)
        hot_counts = (
            sample.groupBy(key).count().filter(f"count >= {MIN_SLICES_PER_KEY}")
        )
        # Slices beyond twice the number of shuffle partitions would not improve parallelism.
        max_slices = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._slices = min(
            max_slices,
            sum(
                row["count"]
                for row in hot_counts.orderBy(desc("count")).take(max_slices)
            ),
        )
        self.hot_keys = stage(hot_counts.select(key)) if self._slices else None

    def running(
        self,
        df: DataFrame,
        *,
        sums: Expressions | None = None,
        maxima: Expressions | None = None,
        minima: Expressions | None = None,
        apart_by: Sequence[str] = (),
        backwards: bool = False,
        include_own: bool = True,
    ) -> DataFrame:
        """Add one column per named expression, aggregated over the key's rows up to the current row.

        Args:
            apart_by: Additional columns to partition the window by.
            backwards: Aggregate from the current row to the key's last row instead.
            include_own: Whether the window frame includes the current row.
        """
        agg_specs = ((F.sum, sums or {}), (F.max, maxima or {}), (F.min, minima or {}))
        inputs = {
            name: as_column(expr)
            for _, exprs in agg_specs
            for name, expr in exprs.items()
        }
        aggregates = {
            name: agg_func(name) for agg_func, exprs in agg_specs for name in exprs
        }
        direction = desc if backwards else asc
        keys = [self._key, *apart_by]
        order = [direction(name) for name in self._order]
        if self.hot_keys is None:
            return _add_running_totals(df, inputs, aggregates, keys, order, include_own)

        hot_rows, other_rows = (
            lookup(df, self.hot_keys, [self._key], how=how) for how in ("semi", "anti")
        )
        hot_rows = hot_rows.repartitionByRange(self._slices, *keys, *self._order)
        # Stage to pin the slice boundaries, which Spark would otherwise resample on every read.
        hot_rows = stage(hot_rows.withColumn("_slice", spark_partition_id()))
        sliced = hot_rows.unionByName(other_rows.withColumn("_slice", lit(0)))
        subtotal_exprs = (agg.alias(name) for name, agg in aggregates.items())
        subtotals = (
            hot_rows.withColumns(inputs).groupBy(*keys, "_slice").agg(*subtotal_exprs)
        )
        preceding = _add_running_totals(
            subtotals, {}, aggregates, keys, [direction("_slice")], include_own=False
        )
        carry_in = preceding.select(
            *keys,
            "_slice",
            struct(*aggregates).alias("_earlier"),
            lit(False).alias("_is_own"),
        )

        combined = sliced.withColumn("_is_own", lit(True)).unionByName(
            carry_in, allowMissingColumns=True
        )
        for name, row_value in inputs.items():
            inputs[name] = when(col("_is_own"), row_value).otherwise(
                col("_earlier")[name]
            )
        result = _add_running_totals(
            combined,
            inputs,
            aggregates,
            [*keys, "_slice"],
            [asc("_is_own"), *order],
            include_own,
        )
        return result.filter("_is_own").drop("_slice", "_earlier", "_is_own")


def _add_running_totals(
    df: DataFrame,
    inputs: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[Column],
    include_own: bool,
) -> DataFrame:
    """Add running ``aggregates`` of ``inputs``. Inputs mostly duplicate other columns, so are added after the sort."""
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return sorted_df.withColumns(dict(inputs)).withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
