"""Partial log summaries that can be merged in any order and give the same run outcomes as the raw lines.

A summary is a set of *segments*, each a range of consecutive line numbers. A line that starts a run or could abort one
gets its own segment. All other lines are merged into segments that store only their bounds and last timestamp. That
includes an error that follows ``max_errors`` others with no gap or run start between them: its run aborts before that
line regardless of any late-arriving data.

    lines      1 start   2 ... 40   41 error   42 ... 90       (not seen yet)       200 ... 260
    summary    [1]       [2, 40]    [41]       [42, 90]                             [200, 260]

Merging takes the union of the ranges rather than adding counts, so segments may overlap or be delivered twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from touchledger.operators.joins import lookup
from touchledger.operators.running import Timeline
from touchledger.quality.logs import MAX_ERRORS, budget_of_runs, flag_lines
from touchledger.sources.scratch import stage

# A segment spans ``line_no`` to ``last_line_no`` inclusive. Only error and critical lines keep their text.
SEGMENT_SCHEMA = """
    log_id string, line_no bigint, last_line_no bigint, last_time struct<line_no: bigint, logged_at: timestamp_ntz>,
    is_start boolean, is_error boolean, is_critical boolean, line_text string"""
# Segments never cross a multiple of 2**SECTION_BITS, which caps each window partition at that many log lines.
SECTION_BITS = 18

_FLAGS = ("is_start", "is_error", "is_critical")


def lines_to_segments(lines: DataFrame) -> DataFrame:
    """Convert each log line to a single-line segment."""
    return flag_lines(lines, "line_text").selectExpr(
        "log_id",
        "line_no",
        "line_no AS last_line_no",
        "IF(logged_at IS NULL, NULL, struct(line_no, logged_at)) AS last_time",
        "started_at IS NOT NULL AS is_start",
        "is_error",
        "is_critical",
        "IF(is_error OR is_critical, line_text, NULL) AS line_text",
    )


def merge_segments(segments: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Merge segments into a minimal summary with at most ``2 * max_errors + 2`` rows per run start or gap."""
    frame_prefix = "ORDER BY line_no, last_line_no, line_text NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    partition_by = "PARTITION BY log_id, section"
    is_fault = "(is_error OR is_critical)"
    starts_group = "is_start OR reach IS NULL OR reach < line_no - 1"
    annotated = (
        segments.distinct()
        .selectExpr("*", f"shiftright(line_no, {SECTION_BITS}) AS section")
        .selectExpr(
            "*",
            f"max(last_line_no) OVER ({partition_by} {frame_prefix} 1 PRECEDING) AS reach",
        )
        .selectExpr(
            "*",
            f"count_if({starts_group}) OVER ({partition_by} {frame_prefix} CURRENT ROW) AS piece",
        )
        .selectExpr(
            "*",
            f"count_if({is_fault}) OVER ({partition_by}, piece {frame_prefix} CURRENT ROW) AS faults",
        )
        .selectExpr(
            "*", f"is_start OR {is_fault} AND faults <= {max_errors} AS matters"
        )
    )
    merged = annotated.groupBy(
        "log_id", "section", "piece", least("faults", lit(max_errors)), "matters"
    ).agg(
        expr("min(line_no) AS line_no"),
        expr("max(last_line_no) AS last_line_no"),
        expr("max(last_time) AS last_time"),
        *(expr(f"bool_or(matters AND {flag}) AS {flag}") for flag in _FLAGS),
        expr("max(IF(matters, line_text, NULL)) AS line_text"),
    )
    return merged.select(segments.columns)


def number_runs(summary: DataFrame) -> DataFrame:
    """Add ``run_no`` to each segment: the cumulative count of run starts in its log."""
    summary = stage(summary)
    return Timeline(summary, "log_id", ["line_no"]).running(
        summary, sums={"run_no": "int(is_start)"}
    )


def run_alerts(numbered: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Return one row per run that must abort, with the triggering line and the reason."""
    line_texts = numbered.selectExpr(
        "log_id", "line_no AS abort_line_no", "line_text"
    ).filter("line_text IS NOT NULL")
    alerts = budget_of_runs(numbered, max_errors).join(
        line_texts, ["log_id", "abort_line_no"]
    )
    return alerts.select("log_id", "run_no", "abort_line_no", "reason", "line_text")


def summarize_run_progress(
    numbered: DataFrame, max_errors: int = MAX_ERRORS
) -> DataFrame:
    """Return one row per run with its state ('open', 'ended' or 'aborted') and its progress up to any abort."""
    run_key = ["log_id", "run_no"]
    budgets = budget_of_runs(numbered, max_errors)
    evaluated = lookup(numbered, budgets, run_key).filter(
        "abort_line_no IS NULL OR line_no <= abort_line_no"
    )
    runs = evaluated.groupBy(*run_key, "abort_line_no", "errors_seen").agg(
        expr("sum(last_line_no - line_no + 1) AS judged_lines"),
        expr("max(last_line_no) AS last_line_no"),
        expr("max(last_time).logged_at AS last_seen_at"),
    )
    state = "CASE WHEN abort_line_no IS NOT NULL THEN 'aborted' WHEN run_no < last_run THEN 'ended' ELSE 'open' END"
    return lookup(
        runs,
        numbered.groupBy("log_id").agg(F.max("run_no").alias("last_run")),
        ["log_id"],
    ).selectExpr(
        *run_key,
        f"{state} AS run_state",
        "judged_lines",
        "last_line_no",
        "errors_seen",
        "last_seen_at",
    )
