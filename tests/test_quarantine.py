"""Streams skip a malformed cost report and ingest it once it is corrected. All reports are synthetic."""

import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.test_exports import COST_HEADER, HIT_HEADER, hit
from touchledger.operators.exports import AD_COSTS, HITS
from touchledger.sources.landing import Landing
from touchledger.streaming.exports import build_spend_stream, build_table_stream

CUT_OFF = f"{COST_HEADER}\n2025-09-01\t42\tAut"
ERROR_PAGE = "<html>503</html>"


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def make_cost_report(costs: dict[int, int]) -> str:
    return "\n".join(
        [
            COST_HEADER,
            *(
                f"2025-09-0{day}\t42\tAutumn\tShoes\t7\t10\t1\t{costs[day]}"
                for day in costs
            ),
        ]
    )


def write_export(
    landing: Landing,
    day: int,
    text: str,
    filename: str | None = None,
    feed: str = AD_COSTS.source,
) -> Path:
    path = Path(
        landing.folder,
        feed,
        f"export_day=2025-09-0{day}",
        filename or f"report_2025090{day}.tsv",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_file = Path(landing.folder, "draft")
    temp_file.write_text(text)
    return temp_file.replace(path)


def spend(warehouse) -> dict[int, int]:
    return {
        row.cost_day.day: row.cost_micros
        for row in build_spend_stream().read(warehouse).collect()
    }


def test_initially_empty_file_is_ingested_once_populated(landing, warehouse):
    for text in ("", make_cost_report({1: 100})):
        write_export(landing, 2, text)
        build_spend_stream().drain(landing, warehouse)
    assert spend(warehouse) == {1: 100}


def test_malformed_tracker_export_fails_stream_until_replaced(landing, warehouse):
    write_export(
        landing, 2, f"{HIT_HEADER}\n{hit('a', '09-01')}", "part-2.tsv", HITS.source
    )
    malformed_file = write_export(
        landing, 2, f"{HIT_HEADER}\nb\t2025", "part-3.tsv", HITS.source
    )
    with pytest.raises(StreamingQueryException, match="wrong number of fields"):
        build_table_stream(HITS).drain(landing, warehouse)
    malformed_file.unlink()
    write_export(
        landing, 2, f"{HIT_HEADER}\n{hit('b', '09-01')}", "part-1.tsv", HITS.source
    )
    assert [
        row.hit_id
        for row in build_table_stream(HITS)
        .drain(landing, warehouse)
        .sort("load_seq")
        .collect()
    ] == ["b", "a"]
