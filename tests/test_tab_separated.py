"""Reading a TSV export in parallel returns the same rows as a single reader. All exports are synthetic."""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path

import pytest

from touchledger.sources import tab_separated
from touchledger.sources.tab_separated import MalformedExportError, read_exports

DAY, FIELDS = date(2025, 9, 2), ("a", "b", "c")


def read(spark, base_dir, *parts: str | bytes, suffix: str = ".tsv") -> list[tuple]:
    paths = [
        base_dir / f"export_day={DAY}" / f"part-{part_no}{suffix}"
        for part_no in range(len(parts))
    ]
    paths[0].parent.mkdir(parents=True, exist_ok=True)
    for path, content in zip(paths, parts, strict=True):
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return sorted(
        map(
            tuple,
            read_exports(spark, [(DAY, str(path)) for path in paths], FIELDS).collect(),
        )
    )


def written(records: list, line_ending: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator=line_ending).writerows(
        [FIELDS, *records]
    )
    return buffer.getvalue()


def generate_edge_case_records(count: int) -> list[tuple]:
    """Generate records with embedded quotes, tabs, newlines and record-like text, plus one with a very long field."""
    rng, tokens = random.Random(0), [
        '"',
        '""',
        "\t",
        "\n",
        "\n\n",
        "x",
        "é",
        " ",
        "\\",
        "#",
        "\np\tq\tr\n",
    ]
    records = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in FIELDS)
        for _ in range(count)
    ]
    return [
        *records[: count // 2],
        ("long", "a\tb\tc\n" * 600, ""),
        *records[count // 2 :],
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_file_splits_inside_quoted_fields_preserve_records(
    spark, tmp_path, configure, monkeypatch, ending
):
    records = generate_edge_case_records(600)
    task_counts = []
    number_lines = tab_separated.number_lines
    parts = written(records[:500], ending), written(records[500:], ending)
    unsplit_rows = read(spark, tmp_path, *parts)

    def record_task_count(scanned_df, *args):
        task_counts.append(
            scanned_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return number_lines(scanned_df, *args)

    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    monkeypatch.setattr(tab_separated, "number_lines", record_task_count)
    assert read(spark, tmp_path, *parts) == unsplit_rows
    assert [row[2:] for row in unsplit_rows] == records and min(task_counts) >= 10


def test_mid_field_quotes_are_literal_and_blank_lines_are_skipped(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}a\tb\tc\n15" screen\t"x"\t\n\n#\t 2" \tlast'
    expected = [('15" screen', "x", ""), ("#", ' 2" ', "last")]
    assert [row[2:] for row in read(spark, tmp_path / "plain", text)] == expected
    assert [
        row[2:]
        for row in read(spark, tmp_path, gzip.compress(text.encode()), suffix=".tsv.gz")
    ] == expected


def test_preserves_load_seq_provided_by_export(spark, tmp_path):
    assert read(spark, tmp_path, "a\tb\tc\tload_seq\n1\t2\t3\t77\n") == [
        (77, DAY, "1", "2", "3")
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (
            'a\tb\tc\n1\t"two\nlines"\t3\n1\t2\t"cut\noff',
            "line 4 of part-0.tsv opens a quote that is never closed",
        ),
        (
            'a\tb\tc\n1\t"two\nlines"\t3\t4\n',
            "line 2 of part-0.tsv has the wrong number of fields",
        ),
        ("a\tb\tc\ta\n", "the header names a field twice"),
    ],
    ids=["unclosed", "too_long", "header"],
)
def test_malformed_export_reports_first_error(spark, tmp_path, text, reason):
    with pytest.raises(MalformedExportError) as exc_info:
        read(spark, tmp_path, text)
    assert exc_info.value.reasons == {DAY: reason}


def test_staged_lines_are_much_smaller_than_raw_text(spark, tmp_path):
    rng = random.Random(1)
    text = written([[str(rng.getrandbits(300)) for _ in FIELDS] for _ in range(2_000)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("stage-*/*.parquet"))
    assert len(read(spark, tmp_path, text)) == 2_000
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_dir.glob("stage-*/*.parquet")) - before
        )
        < 0.6 * len(text)
    )
