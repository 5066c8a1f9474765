"""Line numbering and multiline record reassembly for text files that are read in parallel.

In multiline mode, Spark's CSV reader assigns each file to a single task, because a task that starts mid-file cannot
know whether it is inside a quoted field. To keep files splittable, this module evaluates each line for both starting
states, then resolves the actual state with running aggregates over the few lines that can change it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, monotonically_increasing_id

from touchledger.operators.joins import lookup
from touchledger.operators.running import Timeline
from touchledger.sources.scratch import stage

# File metadata that a scan must select to use the functions in this module.
FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_name AS _name",
    "_metadata.file_block_start AS _block",
)

# A field is quoted only if it starts with a quote. Inside it, a doubled quote is an escape and a lone quote closes it.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^\t]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z"


def get_part_sort_keys() -> list[Column]:
    """Return sort keys that order files numerically by part number (of any length), then by ``_name``.

    The part number is the number after "part" or "page", falling back to the last number before the extensions.
    """
    part_number_sql = r"""ltrim('0', coalesce(
        nullif(regexp_extract(_name, r'(?:part|page)[-_]?(\d+)'), ''), regexp_extract(_name, r'(\d+)(?:\.[a-z]\w*)*\z')
    ))"""
    return [length(expr(part_number_sql)), expr(part_number_sql), col("_name")]


def number_lines(scanned: DataFrame, delivery: str = "_file") -> DataFrame:
    """Add each row's line number within its file (``_line``) and across all files of its ``delivery`` (``_place``).

    Staging materializes the row ids, which are consecutive per block, so the windows process only one row per block.
    """
    lines = stage(
        scanned.withColumn("_row", monotonically_increasing_id()), compact=True
    )
    block_aggs = expr("count(*) AS size"), expr("max(_row) AS last_row")
    blocks = lines.groupBy(
        col(delivery).alias("delivery"), "_file", "_name", "_block"
    ).agg(*block_aggs)
    windows = {
        "_to_line": Window.partitionBy("delivery", "_file").orderBy("_block"),
        "_to_place": Window.partitionBy("delivery").orderBy(
            *get_part_sort_keys(), "_file", "_block"
        ),
    }
    offsets = (
        (F.sum("size").over(window) - col("last_row")).alias(name)
        for name, window in windows.items()
    )
    with_offsets = lookup(
        lines, stage(blocks.select("_file", "_block", *offsets)), ["_file", "_block"]
    )
    return with_offsets.selectExpr(
        "*", "_row + _to_line AS _line", "_row + _to_place AS _place"
    ).drop("_row", *windows)


def ends_in_quotes_sql(line_sql: str) -> str:
    """Return a SQL predicate that checks whether the first line of a TSV record ends inside a quoted field."""
    return f"""(contains({line_sql}, '"') AND NOT {line_sql} RLIKE r'{_COMPLETE_RECORD_PATTERN}')"""


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into one row per record, with the first line's metadata and the full text as ``value``.

    Only lines of multiline records are regrouped. A line whose quote is never closed is left unchanged.
    """
    span_lines = _find_multiline_spans(lines).selectExpr(
        "_file", "first AS _first", "explode(sequence(first, last)) AS _line"
    )
    with_spans = lookup(lines, stage(span_lines), ["_file", "_line"])
    metadata_columns = ", ".join(name for name in lines.columns if name != "value")
    grouped = with_spans.filter("_first IS NOT NULL").groupBy("_file", "_first")
    merged = grouped.agg(
        expr(f"min_by(struct({metadata_columns}), _line) AS head"),
        expr(
            "array_join(sort_array(collect_list(struct(_line, value))).value, char(10)) AS value"
        ),
    )
    return (
        with_spans.filter("_first IS NULL")
        .drop("_first")
        .unionByName(merged.select("head.*", "value"))
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline record.

    Most lines preserve the quote state and are filtered out. The rest either *toggle* the state or *set* it
    unconditionally, so the state at the start of a line is the last one set, with any later toggles applied.
    """
    continuation_sql = """concat('"', value)"""
    end_states = lines.filter("""contains(value, '"')""").selectExpr(
        "_file",
        "_line",
        f"{ends_in_quotes_sql('value')} AS if_outside",
        f"{ends_in_quotes_sql(continuation_sql)} AS if_inside",
    )
    transitions = stage(end_states.filter("if_outside OR NOT if_inside"))
    timeline = Timeline(transitions, "_file", ["_line"])
    with_toggles = timeline.running(
        transitions, sums={"flips": "int(if_outside != if_inside)"}, include_own=False
    ).fillna(0)
    set_state_sql = "IF(if_outside = if_inside, struct(_line, int(if_inside) + flips AS parity), NULL)"
    with_last_set = timeline.running(
        with_toggles, maxima={"last_set": set_state_sql}, include_own=False
    )
    start_states = with_last_set.withColumn(
        "begins_inside", expr("(coalesce(last_set.parity, 0) + flips) % 2 = 1")
    )
    with_record_start = timeline.running(
        start_states, maxima={"first": "IF(begins_inside, NULL, _line)"}
    )
    return with_record_start.filter("begins_inside AND NOT if_inside").selectExpr(
        "_file", "first", "_line AS last"
    )
