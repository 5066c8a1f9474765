"""Published tables, which consist largely of numeric IDs, compress to less than their plain-text size."""

from pathlib import Path

import pytest

from touchledger.sources.layout import IdLayout

TABLE_LAYOUTS = {
    "whole": {},
    "by_day": {"partition_by": "day"},
    "in_buckets": {"partition_by": "day", "layout": IdLayout("id", 2)},
}


@pytest.mark.parametrize("arrangement", TABLE_LAYOUTS)
def test_ids_compress_to_well_under_one_byte_per_digit(spark, warehouse, arrangement):
    hit_ids_expr = "array_join(transform(sequence(1, 50), n -> lpad(string(abs(xxhash64(id, n))), 19, '0')), ',') AS hit_ids"
    df = spark.range(0, 1_000, numPartitions=1).selectExpr(
        "id", "DATE '2025-09-01' AS day", hit_ids_expr
    )
    assert warehouse.replace("ids", df, **TABLE_LAYOUTS[arrangement]).count() == 1_000
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 0.6 * 1_000 * 50 * 20
    )
