"""Command-line interface for the daily run, derived tables, reports and streams of a warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from touchledger.attribution.models import MODEL_NAMES
from touchledger.functions.dates import GRAINS
from touchledger.jobs import (
    advertising,
    daily,
    deliveries,
    exports,
    marts,
    migration,
    propensity,
    retention,
)
from touchledger.operators.exports import COST_FEEDS, DAILY_FEEDS, HITS
from touchledger.operators.maintenance import union_all
from touchledger.plans.tables import StoredTables, is_current
from touchledger.reports import dashboard, traffic
from touchledger.reports.catalog import REPORTS
from touchledger.reports.metrics import DIMENSIONS, METRICS, resolve_filters
from touchledger.reports.restatement import compute_revenue_changes
from touchledger.reports.revenue import MODELS_BY_TIME_MODE
from touchledger.session import build_session
from touchledger.settings import Settings
from touchledger.sources.landing import Landing
from touchledger.sources.scratch import staging_scope
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.exports import build_spend_stream, build_table_stream
from touchledger.streaming.identity import build_identity_stream
from touchledger.streaming.logs import build_run_alerts_stream, build_run_board_stream
from touchledger.streaming.payments import build_failed_payments_stream

log = logging.getLogger(__name__)

FEEDS = {feed.table: feed for feed in (*DAILY_FEEDS, HITS)}
DERIVED_TABLES = marts.DASHBOARD_TABLES | {"propensity_model": propensity.train}
STREAMS = {
    **{
        table: lambda settings, feed=feed: build_table_stream(feed)
        for table, feed in FEEDS.items()
    },
    "ad_spend": lambda settings: build_spend_stream(),
    "identity": lambda settings: build_identity_stream(settings.history_start),
    "failed_payments": build_failed_payments_stream,
    "log_watch": lambda settings: build_run_alerts_stream(),
    "run_board": lambda settings: build_run_board_stream(),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    try:
        spark = build_session(options.master)
        with staging_scope(spark):
            warehouse = Warehouse(spark, options.warehouse)
            options.command(
                options,
                (
                    StoredTables(warehouse, _build_settings(options))
                    if "run_day" in options
                    else warehouse
                ),
            )
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def _cmd_pending(options: Namespace, tables: StoredTables) -> None:
    """Show which days of each daily feed still have to be fetched."""
    _write_or_show(
        exports.pending_requests(tables.warehouse, tables.settings), options.output
    )


def _cmd_daily(options: Namespace, tables: StoredTables) -> None:
    """Load every feed, rebuild the mart, run quality checks and refresh the dashboard tables."""
    daily.run_daily(
        Landing(tables.spark, options.landing), tables.warehouse, tables.settings
    )


def _cmd_status(options: Namespace, warehouse: Warehouse) -> None:
    """Show the status of the last run and the stored quality report."""
    _write_or_show(daily.run_status(warehouse), options.output)


def _cmd_deliveries(options: Namespace, warehouse: Warehouse) -> None:
    """Show the status of each export in the last load, most recent first."""
    report = union_all(
        deliveries.delivery_report(warehouse, feed) for feed in FEEDS.values()
    )
    _write_or_show(report.orderBy(report.export_day.desc(), "feed"), options.output)


def _cmd_quarantine(options: Namespace, warehouse: Warehouse) -> None:
    """Show each cost report as quarantined, repaired or loaded. Quarantined reports come first, with the reason."""
    report = union_all(
        deliveries.quarantine_report(warehouse, feed) for feed in COST_FEEDS
    )
    _write_or_show(
        report.orderBy(report.reason.isNull(), report.export_day.desc(), "feed"),
        options.output,
    )


def _cmd_copies(options: Namespace, warehouse: Warehouse) -> None:
    """List the stored copies of the rebuilt tables, flagging superseded copies that can be deleted."""
    _write_or_show(
        retention.list_stored_copies(warehouse, options.tables).orderBy(
            "run_day", "table_name"
        ),
        options.output,
    )


def _changes(options: Namespace, tables: StoredTables) -> None:
    """Explain how each channel's revenue has changed since the stored run for --previous-run-day."""
    previous_run = tables.settings.previous_run()
    previous_tables = StoredTables(
        retention.as_of_run(tables.warehouse, previous_run.run_day), previous_run
    )
    _write_or_show(compute_revenue_changes(previous_tables, tables), options.output)


def _cmd_rewind(options: Namespace, warehouse: Warehouse) -> None:
    """Show the creative history as it was before the given day's snapshot."""
    _write_or_show(advertising.creatives_before(warehouse, options.day), options.output)


def _cmd_bucket(options: Namespace, warehouse: Warehouse) -> None:
    """Rewrite visits into the given number of buckets by ID, so the mart build avoids shuffling visit columns."""
    migration.fit_buckets(warehouse, FEEDS["visits"], options.count)


def _cmd_load(options: Namespace, tables: StoredTables) -> None:
    """Load new exports for a single feed, such as hits, which the daily run skips."""
    daily.load_feed(
        tables.warehouse, Landing(tables.spark, options.landing), FEEDS[options.name]
    )


def _cmd_publish(options: Namespace, tables: StoredTables) -> None:
    """Rebuild a table derived from the mart."""
    DERIVED_TABLES[options.name](tables.warehouse, tables)


def _cmd_report(options: Namespace, tables: StoredTables) -> None:
    """Compute a report from the stored tables."""
    _write_or_show(REPORTS[options.name](tables), options.output)


def _cmd_dashboard(options: Namespace, tables: StoredTables) -> None:
    """Compute all dashboard datasets from the stored tables."""
    events = (
        tables.load("event_credits")
        if is_current(tables.warehouse, "event_credits")
        else None
    )
    view = replace(
        _build_view(options, tables.settings), link_template=options.link_template
    )
    for name, dataset in dashboard.datasets(tables, view, events).items():
        _write_or_show(dataset.rows, f"{options.output}/{name}")


def _cmd_chart(options: Namespace, tables: StoredTables) -> None:
    """Compute the data for one chart from the published dashboard_aggregates."""
    aggregates = _read_derived_table(tables.warehouse, "dashboard_aggregates")
    view = _build_view(options, tables.settings)
    view = replace(view, filters=resolve_filters(tables, view.filters))
    _write_or_show(dashboard.chart_from_aggregates(aggregates, view), options.output)


def _cmd_users(options: Namespace, tables: StoredTables) -> None:
    """Estimate unique users per period and channel from the published user_sketches."""
    sketches = _read_derived_table(tables.warehouse, "user_sketches")
    _write_or_show(
        traffic.estimate_users(sketches, tables.settings.report_start), options.output
    )


def _cmd_score(options: Namespace, tables: StoredTables) -> None:
    """Predict each registration's payment probability with the published propensity_model."""
    _write_or_show(
        propensity.score_registrations(tables.warehouse, tables), options.output
    )


def _cmd_stream(options: Namespace, tables: StoredTables) -> None:
    """Incrementally update a table from newly landed files."""
    stream = STREAMS[options.name](tables.settings)
    stream.start(
        Landing(tables.spark, options.landing), tables.warehouse, every=options.every
    ).awaitTermination()


def _cmd_streamed(options: Namespace, tables: StoredTables) -> None:
    """Show a stream's output table."""
    _write_or_show(
        STREAMS[options.name](tables.settings).read(tables.warehouse), options.output
    )


def _read_derived_table(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.read(table)
    if not is_current(warehouse, table):
        log.warning("%s describes an earlier mart; publish it again", table)
    return df


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        run_day=options.run_day,
        report_start=options.report_start,
        history_start=options.history_start,
        previous_run_day=options.previous_run_day,
        utc_offset_hours=options.utc_offset_hours,
        retry_window=timedelta(minutes=options.retry_minutes),
        half_life_days=options.half_life_days,
    )


def _build_view(options: Namespace, settings: Settings) -> dashboard.View:
    return dashboard.View(
        first_day=options.first_day or settings.report_start,
        last_day=options.last_day or settings.report_end,
        model=options.model,
        time_mode=options.time_mode,
        grain=options.grain,
        metric=options.metric,
        dimension=options.dimension,
        filters={dimension: values for dimension, *values in options.filter},
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="touchledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    landing_parser = ArgumentParser(add_help=False)
    output_parser = ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="the folder in which the feeds land"
    )
    output_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the top rows are shown",
    )

    def add_run_command(
        name: str,
        handler: Callable[[Namespace, StoredTables], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[_build_run_parser(), *parents], help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_run_command("pending", _cmd_pending, output_parser)
    add_run_command("daily", _cmd_daily, landing_parser)
    add_run_command("load", _cmd_load, landing_parser).add_argument(
        "name", choices=FEEDS
    )
    add_run_command("publish", _cmd_publish).add_argument(
        "name", choices=DERIVED_TABLES
    )
    add_run_command("report", _cmd_report, output_parser).add_argument(
        "name", choices=REPORTS
    )
    add_run_command("chart", _cmd_chart, _build_view_parser(), output_parser)
    add_run_command("users", _cmd_users, output_parser)
    add_run_command("score", _cmd_score, output_parser)
    add_run_command("changes", _changes, output_parser)

    dashboard_parser = add_run_command(
        "dashboard", _cmd_dashboard, _build_view_parser()
    )
    dashboard_parser.add_argument(
        "--output",
        required=True,
        help="a new folder, which gets one Parquet table per dataset",
    )
    dashboard_parser.add_argument(
        "--link-template",
        help="the address of an ad in the platform, with {ad_id} or {campaign_id}",
    )

    stream_parser = add_run_command("stream", _cmd_stream, landing_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    add_run_command("streamed", _cmd_streamed, output_parser).add_argument(
        "name", choices=STREAMS
    )

    def add_warehouse_command(
        name: str,
        handler: Callable[[Namespace, Warehouse], None],
        *parents: ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=[_build_warehouse_parser(), *parents], help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_warehouse_command("status", _cmd_status, output_parser)
    add_warehouse_command("deliveries", _cmd_deliveries, output_parser)
    add_warehouse_command("quarantine", _cmd_quarantine, output_parser)
    add_warehouse_command("copies", _cmd_copies, output_parser).add_argument(
        "--tables", nargs="+", default=retention.REBUILT_TABLES
    )
    add_warehouse_command("rewind", _cmd_rewind, output_parser).add_argument(
        "day", type=date.fromisoformat
    )
    add_warehouse_command("bucket", _cmd_bucket).add_argument("count", type=int)
    return parser


def _build_warehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _build_run_parser() -> ArgumentParser:
    parse_date = date.fromisoformat
    parser = _build_warehouse_parser()
    parser.add_argument(
        "--run-day",
        required=True,
        type=parse_date,
        help="reports end with the day before",
    )
    parser.add_argument(
        "--report-start",
        type=parse_date,
        default=Settings.report_start,
        help="the first day of reports",
    )
    parser.add_argument(
        "--history-start",
        type=parse_date,
        default=Settings.history_start,
        help="the first day of sign-ins",
    )
    parser.add_argument(
        "--previous-run-day",
        type=parse_date,
        help="an earlier run to reconstruct if nothing is stored yet",
    )
    parser.add_argument(
        "--utc-offset-hours", type=int, default=Settings.utc_offset_hours
    )
    parser.add_argument(
        "--retry-minutes",
        type=float,
        default=Settings.retry_window / timedelta(minutes=1),
    )
    parser.add_argument("--half-life-days", type=float, default=Settings.half_life_days)
    return parser


def _build_view_parser() -> ArgumentParser:
    defaults = dashboard.View
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--first-day", type=date.fromisoformat)
    parser.add_argument("--last-day", type=date.fromisoformat)
    parser.add_argument("--model", choices=MODEL_NAMES, default=defaults.model)
    parser.add_argument(
        "--time-mode", choices=MODELS_BY_TIME_MODE, default=defaults.time_mode
    )
    parser.add_argument("--grain", choices=GRAINS, default=defaults.grain)
    parser.add_argument(
        "--metric", choices=METRICS, default=defaults.metric, metavar="METRIC"
    )
    parser.add_argument("--dimension", choices=DIMENSIONS, default=defaults.dimension)
    parser.add_argument(
        "--filter",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    return parser
