"""Log segment summaries merge in any order, stay small, and match line-level run results. All logs are synthetic."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up_feeds import make_feed_df, write_feeds
from tests.sql_results import SqlResults, assert_same_rows
from touchledger.quality import log_summaries
from touchledger.quality.log_summaries import lines_to_segments, merge_segments
from touchledger.streaming.logs import build_run_alerts_stream, build_run_board_stream


def generate_logs(count: int) -> list[list[dict]]:
    """Generate logs with missing lines. Some have so many errors that most cannot affect the result."""
    rng, logs = random.Random(1), []
    messages = [
        "[INFO]",
        "[ERROR]",
        "[CRITICAL]",
        "[ERROR] [CRITICAL]",
        "Sync started",
        "[ERROR] Sync started",
    ]
    for log_id in range(count):
        weights = [
            rng.choice([3, 30, 90]),
            12,
            rng.random(),
            rng.random(),
            2 * rng.random(),
            0.3,
        ]
        line_numbers = [line_no for line_no in range(-5, 90) if rng.random() < 0.97]
        timestamps = (
            f"2025-09-01 02:{rng.randrange(70):02d}:00 " * rng.randrange(2)
            for _ in line_numbers
        )
        lines = zip(
            line_numbers,
            timestamps,
            rng.choices(messages, weights, k=len(line_numbers)),
            strict=True,
        )
        logs.append(
            [
                {"log_id": str(log_id), "line_no": line_no, "line_text": ts + msg}
                for line_no, ts, msg in lines
            ]
        )
    return logs


@pytest.mark.parametrize(
    ("name", "stream"),
    [
        ("stream_run_progress", build_run_board_stream()),
        ("stream_log_watch", build_run_alerts_stream()),
    ],
)
def test_overlapping_out_of_order_segments_match_batch_result(
    spark, warehouse, tmp_path, monkeypatch, name, stream
):
    monkeypatch.setattr(log_summaries, "SECTION_BITS", 6)
    rng = random.Random(2)
    logs = generate_logs(60)
    batches = [[], [], [], []]
    for lines in logs:
        for start in range(0, len(lines), 16):
            rng.choice(batches).extend(
                lines[max(start - rng.randrange(12), 0) : start + 16]
            )
        rng.choice(batches).extend(rng.sample(lines, 6))
    for batch in batches:
        stream.update(warehouse, make_feed_df(spark, "loader_logs", batch))
    landing_dir = write_feeds(
        tmp_path, {"loader_logs": [line for lines in logs for line in lines]}
    )
    assert_same_rows(stream.read(warehouse), SqlResults(landing_dir)[name])


def make_log_lines(spark, start: int, stop: int, text_expr: str):
    return spark.range(start, stop).selectExpr(
        "'long.log' AS log_id", "id AS line_no", f"{text_expr} AS line_text"
    )


@pytest.mark.parametrize(
    "run_length", [1_000, 10**9], ids=["a_run_per_segment", "one_endless_run"]
)
def test_rows_written_per_segment_stay_bounded(spark, warehouse, run_length):
    text_expr = f"CASE WHEN id % {run_length} = 0 THEN 'Sync started' WHEN id % 100 = 50 THEN '[ERROR]' ELSE '[INFO]' END"

    def ingest_and_count_writes(start: int, stop: int) -> int:
        before = set(Path(warehouse.root).rglob("*.parquet"))
        build_run_board_stream().update(
            warehouse, make_log_lines(spark, 1_000 * start, 1_000 * stop, text_expr)
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(warehouse.root).rglob("*.parquet")) - before
        )

    rows_written = [
        ingest_and_count_writes(*segment_range)
        for segment_range in pairwise((0, 1, 98, 99, 100))
    ]
    assert (
        rows_written[0] == 13
        and rows_written[-1] <= 30
        and sum(rows_written) <= 30 * 100
    )
    assert build_run_board_stream().read(warehouse).filter(
        "judged_lines = 451"
    ).count() == -(-100_000 // run_length)


def test_consecutive_errors_merge_into_six_segments(spark):
    summary = merge_segments(
        lines_to_segments(make_log_lines(spark, 1, 50_001, "'[ERROR]'"))
    )
    bounds = sorted(map(tuple, summary.select("line_no", "last_line_no").collect()))
    assert bounds == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 50_000)]
