"""Tests for full and incremental loads of TSV exports."""

import random
from datetime import date
from pathlib import Path

import pytest
from tests.sql_results import assert_same_rows, rows_of
from touchledger.operators.exports import HITS
from touchledger.sources.landing import Landing
from touchledger.sources.schemas import VISIT_FIELDS

HIT_HEADER = "ym:pv:watchID\tym:pv:dateTime\tym:pv:isPageView\tym:pv:notBounce"
COST_HEADER = (
    "Date\tCampaignId\tCampaignName\tAdGroupName\tAdId\tImpressions\tClicks\tCost"
)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def export(landing: Landing, feed: str, day: str, part: int, *lines: str) -> None:
    path = Path(landing.folder, feed, f"export_day=2025-{day}", f"part-{part}.tsv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def hit(hit_id: str, day: str, is_page_view: str = "1") -> str:
    return f"{hit_id}\t2025-{day} 10:00:00\t{is_page_view}\t0"


def read_stored_hits(warehouse) -> dict[str, tuple]:
    return {
        row.hit_id: (str(row.hit_day)[5:], row.is_page_view)
        for row in warehouse.read("hits").collect()
    }


def assert_matches_full_load(warehouse, landing: Landing, feed) -> None:
    assert_same_rows(
        warehouse.read(feed.table),
        feed.with_partition(feed.current_rows(landing.read(feed.source))),
    )


def test_part_files_with_arbitrary_names_are_ordered_by_part_number(landing):
    def write_and_read_parts(day: str, *filenames: str):
        partition_dir = Path(landing.folder, HITS.source, f"export_day=2025-{day}")
        partition_dir.mkdir(parents=True)
        for filename in filenames:
            (partition_dir / filename).write_text(
                f"{HIT_HEADER}\n{hit(filename, '09-01')}\n"
            )
        lines = landing.read(HITS.source, [date.fromisoformat(f"2025-{day}")])
        return [line.hit_id for line in sorted(lines.collect())]

    filenames = ["hits-2025-09-05-part-9.tsv", "hits [2025-09-05] 10.tsv"]
    assert write_and_read_parts("09-05", *filenames) == filenames
    assert write_and_read_parts("09-06", "b.tsv", "a.tsv") == ["a.tsv", "b.tsv"]
    filenames = [
        "part-007.tsv",
        "report_20250902.tsv",
        "part-99999999.tsv",
        f"part-{10**30}.tsv",
    ]
    assert write_and_read_parts("09-07", *reversed(filenames)) == filenames


def test_rejects_export_with_missing_columns(landing):
    export(landing, HITS.source, "09-02", 0, "hit_id\tdate_time")
    with pytest.raises(ValueError, match="is_page_view, not_bounce"):
        landing.read(HITS.source)
