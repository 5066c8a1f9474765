"""Helpers for validating the built-in queries against reference SQL or brute-force implementations."""

import csv
import inspect
from collections import Counter, defaultdict
from collections.abc import Callable
from importlib import resources
from itertools import pairwise

import numpy as np

from tests.sql_results import Rows, SqlResults, assert_same_rows, rows_of
from touchledger.operators.channels import CONDITIONS
from touchledger.queries import visits
from touchledger.queries.base import RUN_SETTINGS

# Maps stored table names to their SQL definition names, where the two differ.
TABLE_DEFINITIONS = {
    **{table: f"load_{table}" for table in ("visits", "ad_costs", "keyword_costs")},
    **{
        table: f"sync_{table}"
        for table in ("referrers", "identity_pairs", "payments", "registrations")
    },
    **{table: f"sync_{table}" for table in ("campaigns", "creatives", "images")},
    "visit_mart": "build_visit_mart",
    "quality_report": "quality_verdicts",
}


def assert_query_result(query_name: str, rows: Rows, sql: SqlResults) -> None:
    """Validate a query's rows with its custom check, falling back to the SQL definition of the same name."""
    if query_name in _CHECKS:
        _CHECKS[query_name](rows, sql)
    else:
        assert_same_rows(rows, sql[query_name])


def _select_columns(rows: Rows, *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def _check_quality_report(rows: Rows, sql: SqlResults) -> None:
    assert_same_rows(
        _select_columns(rows, "check_name", "status", "check_value"),
        sql["quality_verdicts"],
    )
    assert all(
        row["checked_at"] == RUN_SETTINGS.run_at and row["category"] and row["details"]
        for row in rows
    )


def _check_restatement(rows: Rows, sql: SqlResults) -> None:
    columns = ("uid", "source", "approved_count", "failed_count")
    query = """SELECT visit_id, uid, last_source, approved_count_last_click, failed_count_last_click
                FROM build_visit_mart WHERE visit_day < DATE '2025-11-24'"""
    marts = (run.select(query) for run in (sql.a_week_ago(), sql))
    old, new = (
        {row.pop("visit_id"): tuple(row.values()) for row in mart} for mart in marts
    )
    expected = [
        {
            "visit_id": visit_id,
            "change_kind": (
                "added"
                if visit_id not in old
                else "removed" if visit_id not in new else "changed"
            ),
            **{
                f"old_{name}": value
                for name, value in zip(
                    columns, old.get(visit_id, [None] * 4), strict=True
                )
            },
            **{
                f"new_{name}": value
                for name, value in zip(
                    columns, new.get(visit_id, [None] * 4), strict=True
                )
            },
        }
        for visit_id in old | new
        if old.get(visit_id) != new.get(visit_id)
    ]
    assert_same_rows(rows, expected)


def _check_restated_creatives(rows: Rows, sql: SqlResults) -> None:
    runs = (
        sql.without("snapshot_day = DATE '2025-11-10'", "ad_pages", "ad_lookups"),
        sql,
    )
    old, new = (
        {(row["ad_id"], row["valid_from"]): row for row in run["sync_creatives"]}
        for run in runs
    )

    def classify_change(key: tuple) -> str:
        if key in old and key in new:
            return "same" if old[key] == new[key] else "changed"
        return "added" if key in new else "removed"

    expected = [
        row
        | {
            "change_kind": classify_change(key),
            "old_valid_to": old.get(key, {}).get("valid_to"),
        }
        for key, row in (old | new).items()
    ]
    assert_same_rows(rows, expected)


def _check_revenue_changes(rows: Rows, sql: SqlResults) -> None:
    query = """SELECT model, conversion_id, last_source, share * amount AS revenue
                FROM credit_ledger JOIN report_visits USING (visit_id) WHERE outcome = 'approved'"""
    runs = sql.a_week_ago(), sql
    ledgers = [run.select(query) for run in runs]
    old, new = (
        {row["payment_id"]: row for row in run["flag_payments"]} for run in runs
    )
    old_credited_ids, new_credited_ids = (
        {entry["conversion_id"] for entry in ledger} for ledger in ledgers
    )

    def get_change_cause(payment_id: str) -> str:
        causes = {
            "new": payment_id not in old,
            "vanished": payment_id not in new,
            "changed": old.get(payment_id) != new.get(payment_id),
            "linked": payment_id not in old_credited_ids,
            "unlinked": payment_id not in new_credited_ids,
        }
        return next((name for name, applies in causes.items() if applies), "kept")

    totals_by_group = defaultdict(
        lambda: {"payments": set(), "old_revenue": 0.0, "new_revenue": 0.0}
    )
    for column, ledger in zip(("old_revenue", "new_revenue"), ledgers, strict=True):
        for entry in ledger:
            totals = totals_by_group[
                entry["model"],
                entry["last_source"],
                get_change_cause(entry["conversion_id"]),
            ]
            totals["payments"].add(entry["conversion_id"])
            totals[column] += entry["revenue"]
    expected = [
        {
            "model": model,
            "source": source,
            "cause": cause,
            **totals,
            "payments": len(totals["payments"]),
        }
        for (model, source, cause), totals in totals_by_group.items()
    ]
    assert_same_rows(rows, expected)


def _check_refreshed_tables(rows: Rows, sql: SqlResults) -> None:
    query = """
        SELECT 'dashboard_aggregates' AS table_name, visit_day AS report_day, count(*) AS row_count,
               (sum(visits) FILTER (dimension = 'source'))::BIGINT AS visits,
               sum(revenue_last_click) FILTER (dimension = 'source') AS revenue
        FROM dashboard_aggregates GROUP BY 2
        UNION ALL
        SELECT 'credit_ledger', conversion_ts::DATE, count(*), NULL,
               coalesce(sum(amount) FILTER (model = 'last_click' AND outcome = 'approved'), 0)
        FROM credit_ledger GROUP BY 2
        UNION ALL
        SELECT 'user_summaries', visit_day, count(DISTINCT [last_source]), count(*), NULL
        FROM report_visits GROUP BY 2"""
    runs = {RUN_SETTINGS.previous_run_day: sql.a_week_ago(), RUN_SETTINGS.run_day: sql}
    assert_same_rows(
        rows,
        [
            {"run_day": day, **row}
            for day, run in runs.items()
            for row in run.select(query)
        ],
    )


def _check_removal_effects(rows: Rows, sql: SqlResults) -> None:
    """Check Markov removal effects by raising the transition matrix to a high power with each channel removed."""
    journeys = sql["channel_journeys"]
    journey_counts = Counter(
        channel for journey in journeys for channel in set(journey["channels"])
    )
    start_state, conversion_state, null_state = range(3)
    channel_states = {
        channel: index for index, channel in enumerate(journey_counts, start=3)
    }
    transition_counts = np.zeros((len(channel_states) + 3,) * 2)
    transition_counts[conversion_state, conversion_state] = transition_counts[
        null_state, null_state
    ] = 1
    for journey in journeys:
        end_state = conversion_state if journey["converts"] else null_state
        for transition in pairwise(
            [start_state, *map(channel_states.get, journey["channels"]), end_state]
        ):
            transition_counts[transition] += 1

    def get_conversion_rate(removed_state: int) -> float:
        transition_probs = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_probs[removed_state] = np.eye(len(transition_counts))[null_state]
        return float(
            np.linalg.matrix_power(transition_probs, 2**20)[
                start_state, conversion_state
            ]
        )

    expected = [
        {
            "source": channel,
            "journeys": journey_counts[channel],
            "base_rate": get_conversion_rate(null_state),
            "rate_without": get_conversion_rate(state),
            "removal_effect": (
                1 - get_conversion_rate(state) / get_conversion_rate(null_state)
                if get_conversion_rate(null_state)
                else 0.0
            ),
        }
        for channel, state in channel_states.items()
    ]
    assert_same_rows(rows, expected)


def _check_user_estimates(rows: Rows, sql: SqlResults) -> None:
    key_cols = ("grain", "period_start", "all_sources", "source", "visits")
    exact_counts = {
        tuple(map(row.get, key_cols)): row["users"]
        for row in sql["exact_unique_users"]
        if row["grain"] != "day"
    }
    assert len(rows) == len(exact_counts)
    for row in rows:
        exact_users = exact_counts[tuple(map(row.get, key_cols))]
        assert abs(row["approx_users"] - exact_users) <= max(3, 0.05 * exact_users)


def _check_lag_quantiles(rows: Rows, sql: SqlResults) -> None:
    lags_by_group = {
        (row["outcome"], row["source"]): np.array(row["lags"])
        for row in sql["conversion_lags"]
    }
    assert len(rows) == len(lags_by_group)
    for row in rows:
        lags = lags_by_group[row["outcome"], row["source"]]
        assert (row["conversions"], row["max_lag"]) == (len(lags), lags.max())
        for percentile in (50, 90, 99):
            estimate = row[f"lag_p{percentile}"]
            assert estimate in lags
            assert (
                (lags < estimate).mean() - 0.005
                <= percentile / 100
                <= (lags <= estimate).mean() + 0.005
            )


def _check_propensity_examples(rows: Rows, sql: SqlResults) -> None:
    assert_same_rows(
        _select_columns(rows, "account_id", "data_split", "label", "mean_page_views"),
        sql["propensity_examples"],
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def _check_dashboard(rows: Rows, sql: SqlResults) -> None:
    assert len({(row["dataset"], row["row_key"], row["field"]) for row in rows}) == len(
        rows
    )
    tiles = [
        row
        for row in rows
        if (row["dataset"], row["field"]) == ("kpi_tiles", "current_value")
    ]
    expected = [
        {"row_key": f'{{"metric":"{row["metric"]}"}}', "number": row["current_value"]}
        for row in sql["compare_periods"]
    ]
    assert_same_rows(_select_columns(tiles, "row_key", "number"), expected)


def _check_dashboard_by_event(rows: Rows, sql: SqlResults) -> None:
    """Check that visits are reported by visit date and revenue by payment date."""
    expected = sql.select("""
        SELECT '{"period_start":"' || day || '"}' AS row_key, unnest(['visits', 'revenue']) AS field,
               unnest([count(*) FILTER (amount IS NULL), coalesce(sum(amount), 0)]) AS number
        FROM (SELECT visit_id, visit_day AS day, NULL AS amount FROM report_visits
              UNION ALL
              SELECT visit_id, conversion_ts::DATE, if(outcome = 'approved', amount, 0) FROM attribute_first_touch)
        JOIN load_visits USING (visit_id)
        WHERE device IN (1, 2) AND day >= DATE '2025-11-01' GROUP BY day""")
    series = [
        row
        for row in rows
        if row["dataset"] == "kpi_sparklines" and row["field"] in ("visits", "revenue")
    ]
    assert_same_rows(_select_columns(series, "row_key", "field", "number"), expected)


def _check_rule_comparison(rows: Rows, sql: SqlResults) -> None:
    """Check the rule comparison by applying the starter rules to every visit in priority order."""
    rules_csv = (
        resources.files("touchledger.sources")
        .joinpath("starter_channel_rules.csv")
        .read_text(encoding="utf-8")
    )
    rules = sorted(
        csv.DictReader(rules_csv.splitlines()[1:]),
        key=lambda rule: int(rule["priority"]),
    )

    def matches(rule: dict, visit: dict) -> bool:
        referrer_ok = (
            rule["needs_referrer"] == "false" or visit["ref_label"] is not None
        )
        return referrer_ok and all(
            rule[field] in ("", visit[field]) for field in CONDITIONS
        )

    expected_counts = Counter(
        (
            visit["source"],
            next((rule["channel"] for rule in rules if matches(rule, visit)), None),
        )
        for visit in sql.select("SELECT * FROM classified_arrivals WHERE side = 'last'")
    )
    assert {
        (row["source"], row["proposed_source"]): row["visits"] for row in rows
    } == expected_counts


_CHECKS: dict[str, Callable[[Rows, SqlResults], None]] = {
    "quality_report": _check_quality_report,
    "restate_mart": _check_restatement,
    "restate_creatives": _check_restated_creatives,
    "explain_revenue_changes": _check_revenue_changes,
    "refresh_dashboard_tables": _check_refreshed_tables,
    "attribute_markov": _check_removal_effects,
    "approx_unique_users": _check_user_estimates,
    "approx_conversion_lag": _check_lag_quantiles,
    "payment_propensity": _check_propensity_examples,
    "dashboard_datasets": _check_dashboard,
    "dashboard_by_event_date": _check_dashboard_by_event,
    "compare_rule_tables": _check_rule_comparison,
}
