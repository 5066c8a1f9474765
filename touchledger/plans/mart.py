"""The visit mart: one row per visit in the reporting window, with its user, channel, cost and attribution credit.

Row-level columns are derived first. The resulting narrow table is staged and feeds two passes: user history
and attribution. The many remaining tracker fields are joined only at the end.
If no traffic source is inherited between visits, ad and cost lookups are deferred and run on paid visits only.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, struct, when

from touchledger.attribution.conversions import filter_conversions_by_date
from touchledger.attribution.credits import Attribution, get_credit_columns
from touchledger.attribution.models import (
    FIRST_TOUCH,
    LAST_CLICK,
    MODEL_NAMES,
    Model,
    get_standard_model,
)
from touchledger.functions.dates import sql_literal, in_date_range
from touchledger.operators.identity import get_long_uids, restore_uids
from touchledger.operators.visit_history import (
    HISTORY_INPUTS,
    get_first_visits,
    with_history,
)
from touchledger.plans.base_tables import BaseTables
from touchledger.plans.steps import (
    POST_HISTORY_STEPS,
    PRE_HISTORY_STEPS,
    CHANNEL_STEPS,
    COST_STEPS,
    FIRST_ARRIVAL_STEPS,
    FIRST_CHANNEL_STEPS,
    LAST_ARRIVAL_STEPS,
    TOUCH_STEPS,
)
from touchledger.session import run_concurrently
from touchledger.settings import Settings
from touchledger.sources.layout import IdLayout
from touchledger.sources.scratch import stage

TOUCH_COLUMNS = ("visit_id", "visit_ts", "user_key")
LEVELS = ("source", "campaign", "content", "phrase", "ad_title", "ad_id")
_CREDIT_COLUMNS = tuple(
    column for model in MODEL_NAMES for column in get_credit_columns(model)
)
DERIVED_COLUMNS = (
    "uid",
    "user_key",
    "uid_source",
    "is_new_user",
    "is_significant",
    "is_paid",
    "last_ref_label",
    *(
        f"{side}_{level}"
        for side in ("last", "first", "last_significant")
        for level in LEVELS
    ),
    "ad_cost",
    "cost_basis",
    *_CREDIT_COLUMNS,
)
# Columns the full mart cannot derive from a visit's own row, excluding credit, cost and first-click columns.
_LOOKUP_COLUMNS = (
    *(
        "visit_day",
        "visit_id",
        "long_uid",
        "user_key",
        "uid_source",
        "is_new_user",
        "first_ref_label",
    ),
    *("last_ref_label", "last_source", "last_paid_campaign", "last_ad_title"),
    *(f"last_significant_{level}" for level in LEVELS),
)


def build_visit_mart(tables: BaseTables) -> DataFrame:
    """Build the full mart, ready to be written by day without further repartitioning.

    Wide tracker rows are shuffled once, into their output files, or not at all if bucketed. Columns that depend on
    lookups or other visits are computed on narrow rows and joined in. The rest are derived row by row.
    """
    (wide_visits, num_buckets), (derived, credits, touches), *clicks = run_concurrently(
        tables.spark,
        [
            tables.whole_visits,
            partial(
                _derive_visits_and_credits,
                tables,
                [*_LOOKUP_COLUMNS, *_CREDIT_COLUMNS],
                timed=True,
            ),
            *(
                partial(
                    steps.clicks_by_line, tables, _in_report_window(tables.settings)
                )
                for steps in (COST_STEPS, FIRST_ARRIVAL_STEPS)
            ),
        ],
    )
    # Stage the long UIDs, or Spark may shuffle the visits before it discovers how small the lookup table is.
    derived = restore_uids(
        derived.select(*_LOOKUP_COLUMNS), stage(get_long_uids(tables.clients))
    )
    credits = credits.selectExpr("date(visit_ts) AS visit_day", "* EXCEPT (visit_ts)")
    daily_counts = (
        {} if num_buckets else dict(touches.groupBy("visit_day").count().collect())
    )
    mart = IdLayout("visit_id", num_buckets).assemble(
        wide_visits, derived, [*clicks, credits], "visit_day", "load_seq", daily_counts
    )
    for steps in (
        COST_STEPS,
        PRE_HISTORY_STEPS.without_lookups(),
        FIRST_CHANNEL_STEPS,
        FIRST_ARRIVAL_STEPS,
    ):
        mart = steps.after_clicks(tables, mart)
    fields = (f"`{name}`" for name in wide_visits.columns if name != "visit_id")
    return mart.fillna(0, _CREDIT_COLUMNS).select("visit_id", *fields, *DERIVED_COLUMNS)


def derive_columns(
    tables: BaseTables,
    columns: Sequence[str],
    *,
    whole_history: bool = False,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Return the requested visit fields and derived columns, for the reporting window or for all dated visits.

    Args:
        days: Inclusive date range of visits to return. Visits outside it still count towards history and attribution.
    """
    if not whole_history and _can_defer_ad_lookups(columns):
        return _derive_with_deferred_ad_lookups(
            tables, columns, *(days or tables.settings.report_days)
        ).select(*columns)
    mart, credits, _ = _derive_visits_and_credits(
        tables,
        [*columns, "visit_day"] if days else columns,
        whole_history=whole_history,
    )
    if credits is not None:
        mart = mart.join(credits, "visit_id", "left").fillna(
            0, credits.drop("visit_id").columns
        )
    return (mart.filter(in_date_range("visit_day", *days)) if days else mart).select(
        *columns
    )


def _can_defer_ad_lookups(columns: Sequence[str]) -> bool:
    """Return whether the columns need ad lookups and depend on other visits, but only for credit or ``is_new_user``."""
    requested = set(columns)
    history_steps = (
        POST_HISTORY_STEPS.behind(requested - {"last_ad_title"}).steps
        or FIRST_CHANNEL_STEPS.behind(requested).steps
    )
    if history_steps or requested.intersection(HISTORY_INPUTS) - {"is_new_user"}:
        return False
    return bool(
        LAST_ARRIVAL_STEPS.behind(requested).dimensions
        and requested & {"is_new_user", *_CREDIT_COLUMNS}
    )


def _derive_with_deferred_ad_lookups(
    tables: BaseTables, columns: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Resolve user and channel for the whole reporting window, then enrich and return only visits in the date range."""
    ad_steps = LAST_ARRIVAL_STEPS.behind(columns)
    models = _get_required_models(tables.settings, columns)
    output_filter = in_date_range("visit_day", first_day, last_day)
    setup_tasks = [
        partial(tables.prepare, *ad_steps.dimensions),
        partial(_stage_touches, tables, {*columns, *ad_steps.reads}, output_filter),
    ]
    if models:
        # Conversions only credit preceding visits, so those before the date range can be skipped.
        setup_tasks.append(
            lambda: filter_conversions_by_date(
                tables.conversions, tables.members, first_day, date.max
            )
        )
    _, visits, *conversion_inputs = run_concurrently(tables.spark, setup_tasks)

    def compute_credits() -> DataFrame:
        credits = Attribution(
            visits.select(*_get_credit_inputs(models)), *conversion_inputs[0], models
        ).by_visit()
        return credits.filter("visit_id IS NOT NULL")

    enrich = partial(ad_steps.on_staged, tables, visits.filter(output_filter))
    mart, *enrichments = run_concurrently(
        tables.spark, [enrich, compute_credits] if models else [enrich]
    )
    defaults = {name: 0 for name in columns if name in _CREDIT_COLUMNS}
    if "is_new_user" in columns:
        first_visits = get_first_visits(
            visits.select(*TOUCH_COLUMNS, "visit_day")
        ).filter(output_filter)
        enrichments.append(first_visits.selectExpr("visit_id", "true AS is_new_user"))
        defaults["is_new_user"] = False
    for enrichment in enrichments:
        keyed = enrichment.withColumnRenamed("visit_id", "_id")
        mart = mart.join(keyed, expr("visit_id <=> _id"), "left").drop("_id")
    return mart.fillna(defaults)


def _stage_touches(
    tables: BaseTables, fields: Collection[str], shown: Column
) -> DataFrame:
    """Stage the reporting window's visits with user and channel. Other ``fields`` are null unless ``shown`` is true."""
    in_window = _in_report_window(tables.settings)
    core_cols = {"load_seq", "visit_id", "visit_ts", "visit_day", *TOUCH_STEPS.reads}
    classify = CHANNEL_STEPS.prepared(tables, {*core_cols, *fields}, in_window)

    def classify_and_pack(df: DataFrame) -> DataFrame:
        classified = classify(df)
        detail_cols = classified.drop(*core_cols).columns
        return classified.withColumn(
            "_details", when(shown, struct(*detail_cols))
        ).drop(*detail_cols)

    identify = TOUCH_STEPS.prepared(
        tables,
        {*TOUCH_COLUMNS, "visit_day", "is_significant", "_details", *fields},
        in_window,
    )
    visits = identify(tables.map_visits(classify_and_pack).filter(in_window))
    return stage(visits.select("*", "_details.*").drop("_details"), compact=True)


def _derive_visits_and_credits(
    tables: BaseTables,
    columns: Sequence[str],
    *,
    whole_history: bool = False,
    timed: bool = False,
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return visits with all non-credit ``columns``, any requested credits, and the visits eligible for credit.

    Args:
        timed: Whether to include the visit timestamp in the credits.
    """
    settings = tables.settings

    # Resolve dependencies backwards from the requested columns to find what each earlier phase must provide.
    post_history_steps = POST_HISTORY_STEPS.behind(columns)
    post_history_cols = {"visit_id", *columns, *post_history_steps.reads}
    first_channel_steps = FIRST_CHANNEL_STEPS.behind(post_history_cols)
    required_cols = {"visit_day", *post_history_cols, *first_channel_steps.reads}
    history_cols = [name for name in HISTORY_INPUTS if name in required_cols]
    models = _get_required_models(settings, required_cols)
    required_cols.update(
        _get_credit_inputs(models), *(HISTORY_INPUTS[name] for name in history_cols)
    )
    input_filter = (
        isnotnull("visit_day")
        if whole_history
        else _affects_report_window(settings, history_cols)
    )

    def prepare_visits() -> DataFrame:
        enriched = _derive_row_level_columns(tables, input_filter, required_cols)
        return stage(enriched, compact=True) if history_cols or models else enriched

    output_filter = input_filter if whole_history else _in_report_window(settings)
    setup_tasks = [
        prepare_visits,
        partial(
            post_history_steps.prepared, tables, {"visit_id", *columns}, output_filter
        ),
    ]
    if models:
        setup_tasks += [
            lambda: stage(tables.conversions),
            lambda: stage(tables.members),
        ]
    visits, finalize, *conversions_and_members = run_concurrently(
        tables.spark, setup_tasks
    )

    mart = (
        with_history(visits, history_cols, settings.report_start)
        if history_cols
        else visits
    )
    mart = finalize(
        first_channel_steps.prepared(tables, post_history_cols, output_filter)(
            mart.filter(output_filter)
        )
    )
    touches = visits.filter(_in_report_window(settings))
    credits = None
    if models:
        credits = Attribution(
            touches.select(*_get_credit_inputs(models)),
            *conversions_and_members,
            models,
        ).by_visit(timed)
    return mart, credits, touches


def _derive_row_level_columns(
    tables: BaseTables, input_filter: Column, columns: Collection[str]
) -> DataFrame:
    """Return visits matching ``input_filter``, with the requested ``columns`` that do not depend on other visits."""
    steps = PRE_HISTORY_STEPS.behind(columns)
    input_cols = {"load_seq", *columns, *steps.reads}

    def classify() -> DataFrame:
        return tables.map_visits(
            CHANNEL_STEPS.behind(input_cols).prepared(tables, input_cols, input_filter)
        )

    classified, enrich = run_concurrently(
        tables.spark, [classify, partial(steps.prepared, tables, columns, input_filter)]
    )
    return enrich(classified.filter(input_filter))


def _in_report_window(settings: Settings) -> Column:
    return in_date_range("visit_day", *settings.report_days)


def _affects_report_window(settings: Settings, history_cols: Sequence[str]) -> Column:
    """Build the input filter, including visits before the reporting window only if a history column needs them."""
    if set(history_cols) <= {"is_new_user"}:
        return _in_report_window(settings)
    return expr(f"visit_day <= {sql_literal(settings.report_end)}")


def _get_required_models(settings: Settings, columns: Collection[str]) -> list[Model]:
    return [
        get_standard_model(name, settings)
        for name in MODEL_NAMES
        if set(columns).intersection(get_credit_columns(name))
    ]


def _get_credit_inputs(models: Sequence[Model]) -> Sequence[str]:
    if not models:
        return ()
    return (
        TOUCH_COLUMNS
        if set(models) <= {LAST_CLICK, FIRST_TOUCH}
        else (*TOUCH_COLUMNS, "is_significant")
    )
