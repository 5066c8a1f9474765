"""Bloom filters let small loads skip scanning stored IDs, and bucketing avoids shuffling the mart's wide rows."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.sql_results import assert_same_rows
from touchledger.operators.exports import HITS
from touchledger.sources import layout
from touchledger.sources.layout import IdLayout, filter_by_ids
from touchledger.sources.scratch import create_literal_df

# A Bloom filter false positive normally only costs a read, but here that read would fail. These IDs produce none.
RANDOM_IDS = "string(abs(xxhash64(2, number)))"
RISING_IDS = "string(1000000 + number)"


def make_raw_hits(
    spark, id_expr: str, start: int, stop: int, duplicate_of: int | None = None
):
    """Build 1,000 synthetic hits per day from 2025-09-01, optionally appending one with hit ``duplicate_of``'s ID."""
    range_df = spark.range(start, stop + (duplicate_of is not None))
    return range_df.selectExpr(
        "id", f"IF(id = {stop}, {duplicate_of or 0}L, id) AS number"
    ).selectExpr(
        "id AS load_seq",
        "date_add(DATE '2025-09-02', int(id div 1000)) AS export_day",
        f"{id_expr} AS hit_id",
        "date_sub(export_day, 1) || ' 10:00:00' AS date_time",
        "'1' AS is_page_view",
        "'1' AS not_bounce",
    )


def corrupt_data_pages(directory: str) -> None:
    """Zero out the data pages of a directory's Parquet files, leaving footers and Bloom filters intact."""
    for file in Path(directory).glob("*.parquet"):
        row_group, content = pq.read_metadata(file).row_group(0), bytearray(
            file.read_bytes()
        )
        size = sum(
            row_group.column(i).total_compressed_size
            for i in range(row_group.num_columns)
        )
        content[4 : 4 + size] = bytes(size)
        file.write_bytes(content)
        file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize("most_probed", [3, 100])
def test_filter_by_ids_handles_special_characters_above_and_below_probe_limit(
    spark, monkeypatch, most_probed
):
    monkeypatch.setattr(layout, "MOST_PROBED_IDS", most_probed)
    expected_ids = ["", "it's", "a\\", "${spark.app.name}", "two\nlines", "é", "%_"]
    ids_df = create_literal_df(
        spark, [{"id": text} for text in (*expected_ids, None, "absent")], "id string"
    )
    stored_df = create_literal_df(
        spark, [{"id": text} for text in (*expected_ids, None, "other")], "id string"
    )
    assert sorted(
        row.id for row in filter_by_ids(stored_df, ids_df).collect()
    ) == sorted(expected_ids)


def test_large_load_uses_more_partitions_than_session_default(spark):
    hits_df = HITS.as_stored(make_raw_hits(spark, RISING_IDS, 0, 10))
    row_counts = {date(2025, 9, day): 400_000 for day in range(1, 11)}
    partitioned_df = IdLayout("hit_id").arrange(
        hits_df, "hit_day", "load_seq", row_counts
    )
    assert partitioned_df.rdd.getNumPartitions() == 40
    assert_same_rows(partitioned_df, hits_df)
