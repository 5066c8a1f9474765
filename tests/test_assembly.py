"""The mart is assembled in the single shuffle that partitions wide tracker rows for writing. All rows are synthetic."""

import re
from datetime import date

import pytest
from touchledger.plans import tables
from touchledger.queries.base import load_landed_tables
from touchledger.sources import layout
from touchledger.sources.layout import IdLayout
from touchledger.sources.scratch import create_literal_df

DAY, NEXT_DAY = date(2025, 9, 1), date(2025, 9, 2)


@pytest.mark.parametrize("rows_per_task", [1, 1_000])
def test_assemble_keeps_only_first_line_and_its_attributes_per_selected_key(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(layout, "ROWS_PER_ASSEMBLY", rows_per_task)

    def make_df(fields: str, *rows: tuple):
        schema = f"day date, id string, {fields}"
        return create_literal_df(
            spark,
            [dict(zip(re.findall(r"(\w+) \w+", schema), row)) for row in rows],
            schema,
        )

    lines = make_df(
        "seq bigint, url string",
        *[
            (DAY, "a", 2, "later"),
            (DAY, "a", 1, "first"),
            (DAY, "a", 1, "first"),
            (NEXT_DAY, "a", 3, "next"),
        ],
        *[
            (DAY, "b", None, "unnumbered"),
            (DAY, "b", 4, "later"),
            (DAY, "c", 5, "unwanted"),
            (DAY, None, 6, "no id"),
        ],
    )
    selected = make_df(
        "uid string",
        (DAY, "a", "u"),
        (DAY, "b", None),
        (DAY, "d", "no line"),
        (DAY, None, "no id"),
    )
    titles = make_df(
        "seq bigint, title string",
        (DAY, "a", 2, "lost"),
        (DAY, "b", None, "own"),
        (DAY, "b", 4, "lost"),
    )
    credits = make_df("credit int", (DAY, "a", 7), (DAY, "c", 8))
    assembled = IdLayout("id").assemble(
        lines, selected, [titles, credits], "day", "seq", {DAY: 4}
    )
    assert assembled.columns == ["day", "id", "seq", "url", "uid", "title", "credit"]
    assert sorted(assembled.collect()) == [
        (DAY, "a", 1, "first", "u", None, 7),
        (DAY, "b", None, "unnumbered", None, "own", None),
    ]


def test_hot_key_pruning_keeps_first_line_of_latest_export(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(tables, "LINES_PER_DRAW", 20)
    lines = spark.range(3_000).selectExpr(
        "id AS load_seq",
        "DATE '2025-09-01' AS visit_day",
        "date_add(visit_day, IF(id < 1000, 1, 2)) AS export_day",
        "IF(id % 2 = 0, 'frequent', string(id)) AS visit_id",
    )
    monkeypatch.setattr(tables.LandedTables, "visit_lines", lambda _: lines)
    candidates = (
        load_landed_tables(spark, awkward_data).contending_lines(lines).collect()
    )
    hot_key_seqs = [line.load_seq for line in candidates if line.visit_id == "frequent"]
    assert (
        min(hot_key_seqs) == 1_000
        and len(hot_key_seqs) < 300
        and len(candidates) - len(hot_key_seqs) == 1_000
    )
