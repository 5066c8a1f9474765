"""Expected values for each dashboard dataset, aggregated in pure Python from the reference SQL results."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from statistics import median

from tests.sql_results import Rows, SqlResults
from touchledger.queries.base import RUN_SETTINGS
from touchledger.reports.metrics import DIMENSIONS

SINGLE_TOUCH_MODELS = ("last_click", "first_touch", "lsig_touch")
TILE_METRICS = (
    "visits",
    "users",
    "new_users",
    "registrations",
    "payments",
    "failed_payments",
    "revenue",
    "spend",
    "roas",
)
DRILLDOWN_LEVELS = ("source", "campaign", "content", "phrase")


def normalize_for_comparison(actual: Rows, expected: Rows) -> list[Rows]:
    """Project both row lists onto the columns of ``actual`` and cast integers to floats."""
    columns = list(actual[0]) if actual else []
    return [
        [
            {
                name: float(row[name]) if type(row[name]) is int else row[name]
                for name in columns
            }
            for row in rows
        ]
        for rows in (actual, expected)
    ]


def _apply_filters(rows: Rows, filters: dict) -> Rows:
    return [
        row
        for row in rows
        if all(row[DIMENSIONS[name]] in values for name, values in filters.items())
    ]


def _campaign_of_each_ad(sql: SqlResults) -> dict[str, int | None]:
    versions = sorted(
        sql["sync_creatives"], key=lambda version: version["valid_to"] or date.max
    )
    return {str(version["ad_id"]): version["campaign_id"] for version in versions}


def _build_event_time_rows(mart: Rows, ledger: Rows) -> Rows:
    visits = {
        row["visit_id"]: {
            k: v for k, v in row.items() if not k.endswith(SINGLE_TOUCH_MODELS)
        }
        for row in mart
    }
    events = []
    for entry in (entry for entry in ledger if entry["model"] in SINGLE_TOUCH_MODELS):
        model, outcome, visit = (
            entry["model"],
            entry["outcome"],
            visits[entry["visit_id"]],
        )
        measures = {
            f"{outcome}_count_{model}": 1,
            f"{outcome}_sum_{model}": entry["amount"],
        }
        measures[f"registrations_{model}"] = outcome == "registered"
        dimensions = {name: visit[name] for name in ("is_paid", *DIMENSIONS.values())}
        events.append(
            dimensions | measures | {"visit_day": entry["conversion_ts"].date()}
        )
    return [*visits.values(), *events]


def _compute_metrics(rows: Rows, model: str) -> dict:
    visits = [row for row in rows if "visit_id" in row]
    users = len({row["uid"] for row in visits} - {None})
    new_users = sum(row["is_new_user"] for row in visits)
    measures = ("registrations", "approved_count", "failed_count", "approved_sum")
    registrations, payments, failed_payments, revenue = (
        _sum(rows, f"{measure}_{model}") or 0.0 for measure in measures
    )
    spend = _sum(rows, "ad_cost")
    revenue_by_model = {
        name: _sum(rows, f"approved_sum_{name}") or 0.0
        for name in (*SINGLE_TOUCH_MODELS, "linear", "timedecay")
    }
    unit_counts = {"visit": len(visits), "user": users, "new_user": new_users}
    unit_counts |= {"registration": registrations, "payment": payments}
    mean_columns = {
        "mean_duration": "duration",
        "pages_per_visit": "page_views",
        "bounce_rate": "bounce",
    }
    return {
        **{f"{unit}s": count for unit, count in unit_counts.items()},
        **{
            f"cost_per_{unit}": _ratio(spend, count)
            for unit, count in unit_counts.items()
        },
        **{
            metric: _ratio(
                _sum(rows, column), sum(row[column] is not None for row in visits)
            )
            for metric, column in mean_columns.items()
        },
        **{
            f"revenue_{name}": model_revenue
            for name, model_revenue in revenue_by_model.items()
        },
        **{
            f"roas_{name}": _ratio(model_revenue, spend)
            for name, model_revenue in revenue_by_model.items()
        },
        "failed_payments": failed_payments,
        "revenue": revenue,
        "spend": spend,
        "mean_payment": _ratio(revenue, payments),
        "failure_rate": _ratio(failed_payments, payments + failed_payments),
        "user_to_registration": _ratio(registrations, users),
        "registration_to_payment": _ratio(payments, registrations),
        "user_to_payment": _ratio(payments, users),
        "roas": _ratio(revenue, spend),
        "drr": _ratio(spend, revenue),
        "efficiency": _ratio(revenue - (spend or 0), spend),
    }


def _compute_delivery_metrics(costs: Rows) -> dict:
    impressions, clicks, spend = (
        _sum(costs, column) for column in ("impressions", "click_count", "cost")
    )
    cost_metrics = {
        "cpc": _ratio(spend, clicks),
        "cpm": _ratio(spend and 1000 * spend, impressions),
    }
    traffic_metrics = {
        "impressions": impressions,
        "click_count": clicks,
        "ctr": _ratio(clicks, impressions),
    }
    return {"spend": spend} | traffic_metrics | cost_metrics


def _build_tile(metric: str, current: float | None, previous: float | None) -> dict:
    abs_change = None if None in (current, previous) else current - previous
    changes = {"abs_change": abs_change, "rel_change": _ratio(abs_change, previous)}
    return {
        "metric": metric,
        "current_value": current,
        "previous_value": previous,
    } | changes


def _find_anomalies(rows: Rows) -> Iterable[dict]:
    visit_counts = Counter(
        (row["last_source"], row["visit_day"]) for row in rows if "visit_id" in row
    )
    for source in {source for source, _ in visit_counts}:
        for day in (
            RUN_SETTINGS.report_start + timedelta(offset)
            for offset in range(
                7, (RUN_SETTINGS.run_day - RUN_SETTINGS.report_start).days
            )
        ):
            count = visit_counts[source, day]
            baseline = median(
                visit_counts[source, day - timedelta(lag)] for lag in range(1, 8)
            )
            if baseline >= 5 and not baseline / 2 <= count <= 2 * baseline:
                anomaly_type = "spike" if count > baseline else "drop"
                yield {
                    "source": source,
                    "visit_day": day,
                    "visits": count,
                    "baseline": baseline,
                    "verdict": anomaly_type,
                }


def _group_rows(rows: Rows, key_funcs: dict[str, Callable]) -> list[tuple[dict, Rows]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key_func(row) for key_func in key_funcs.values())].append(row)
    return [
        (dict(zip(key_funcs, key, strict=True)), group) for key, group in groups.items()
    ]


def _filter_date_range(
    rows: Iterable[dict], start_date: date, end_date: date, date_col: str = "visit_day"
) -> Rows:
    return [
        row for row in rows if row[date_col] and start_date <= row[date_col] <= end_date
    ]


def _make_level_getter(level: str) -> Callable:
    return lambda row: row[f"last_{level}"]


def _sum(rows: Rows, column: str) -> float | None:
    values = [row[column] for row in rows if row.get(column) is not None]
    return float(sum(values)) if values else None


def _ratio(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)
