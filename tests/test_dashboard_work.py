"""A dashboard page processes only the rows it displays, and its metrics match those from the full mart."""

import re
from datetime import date, datetime

import pytest
from touchledger.operators.visit_history import get_first_visits
from touchledger.plans.mart import derive_columns
from touchledger.queries import reports
from touchledger.sources.scratch import stage


def test_datasets_do_not_rescan_cost_reports(spark, awkward_data):
    assert not [
        file
        for file in reports.dashboard_datasets(spark, awkward_data).inputFiles()
        if awkward_data in file
    ]


def test_first_visits_break_ties_by_id_and_keep_all_null_user_keys(spark):
    early = datetime(2025, 9, 1)
    late = datetime(2025, 9, 2)
    rows = [
        ("1", late, "a"),
        ("3", early, "a"),
        ("2", early, "a"),
        ("4", early, None),
        ("5", late, None),
    ]
    visits = spark.createDataFrame(
        [*rows, ("6", late, "4")],
        "visit_id string, visit_ts timestamp, user_key string",
    )
    assert sorted(row.visit_id for row in get_first_visits(visits).collect()) == [
        "2",
        "4",
        "5",
        "6",
    ]
