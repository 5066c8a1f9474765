"""Streams that tail loader logs to maintain one alert per run that must be aborted and a status table of all runs.

Each stream stores a summary per run. A batch rewrites only the first affected run and those after it, which for an
in-order segment is just the last run. Write volume therefore scales with batch size rather than log length.
A late-arriving segment may start a new run mid-log, in which case subsequent runs are renumbered.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.operators.joins import lookup
from touchledger.quality import log_summaries
from touchledger.quality.logs import MAX_ERRORS
from touchledger.session import run_concurrently
from touchledger.sources.scratch import stage
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.runner import Stream
from touchledger.streaming.state import KeyedTable

RunEvaluator = Callable[[DataFrame, int], DataFrame]


def build_run_alerts_stream(max_errors: int = MAX_ERRORS) -> Stream:
    """Build the stream that maintains ``run_alerts``. ``max_errors`` must not change for a given warehouse."""
    result_schema = "abort_line_no bigint, reason string, line_text string"
    return _build_log_stream(
        "run_alerts", result_schema, log_summaries.run_alerts, max_errors
    )


def build_run_board_stream(max_errors: int = MAX_ERRORS) -> Stream:
    """Build the stream that maintains ``run_board``: each run's state (open, ended or aborted) and last log time."""
    progress_schema = "judged_lines bigint, last_line_no bigint, errors_seen bigint, last_seen_at timestamp_ntz"
    return _build_log_stream(
        "run_board",
        f"run_state string, {progress_schema}",
        log_summaries.summarize_run_progress,
        max_errors,
    )


def _build_log_stream(
    table: str, result_schema: str, evaluate_runs: RunEvaluator, max_errors: int
) -> Stream:
    build_run_table = partial(KeyedTable, key="log_id", parts=("run_no",))
    result_table = build_run_table(
        table, schema=f"log_id string, run_no bigint, {result_schema}"
    )
    summary_table = build_run_table(
        f"{table}_summaries", schema=f"{log_summaries.SEGMENT_SCHEMA}, run_no bigint"
    )

    def upsert_runs(warehouse: Warehouse, lines: DataFrame) -> None:
        existing = _filter_from_first_affected_run(
            summary_table.rows_of(warehouse, lines), lines
        )
        existing = stage(existing) if warehouse.has(summary_table.name) else existing
        updated = stage(_merge_new_lines(existing, lines, max_errors))
        affected_runs = existing.unionByName(updated)
        with warehouse.change() as change:
            outputs = {
                summary_table: updated,
                result_table: evaluate_runs(updated, max_errors),
            }
            run_concurrently(
                warehouse.spark,
                [
                    partial(
                        target.replace,
                        warehouse,
                        change,
                        affected_runs,
                        outputs[target],
                    )
                    for target in outputs
                ],
            )

    return Stream("loader_logs", result_table, upsert_runs)


def _filter_from_first_affected_run(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each log's stored segments, starting from the run that contains its first new line."""
    with_first_new = lookup(
        existing,
        lines.groupBy("log_id").agg(expr("min(line_no) AS first_new")),
        ["log_id"],
    )
    first_affected = with_first_new.groupBy("log_id").agg(
        expr("max(IF(line_no <= first_new, run_no, 0)) AS first_touched")
    )
    return lookup(
        existing,
        first_affected,
        ["log_id"],
        how="semi",
        where="run_no >= first_touched",
    )


def _merge_new_lines(
    existing: DataFrame, lines: DataFrame, max_errors: int
) -> DataFrame:
    """Merge new lines into each log's trailing runs, continuing the numbering of the preceding runs."""
    segments = existing.drop("run_no").unionByName(
        log_summaries.lines_to_segments(lines)
    )
    numbered = log_summaries.number_runs(
        log_summaries.merge_segments(segments, max_errors)
    )
    run_offsets = existing.groupBy("log_id").agg(
        expr("greatest(min(run_no) - 1, 0) AS earlier_runs")
    )
    renumbered = lookup(numbered, run_offsets, ["log_id"]).withColumn(
        "run_no", expr("run_no + coalesce(earlier_runs, 0)")
    )
    return renumbered.drop("earlier_runs")
