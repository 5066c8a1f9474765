"""Queries that run each streaming job until it has processed all landed files."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.queries.base import RUN_SETTINGS, load_feeds
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.exports import build_spend_stream, build_visits_stream
from touchledger.streaming.identity import build_identity_stream
from touchledger.streaming.logs import build_run_alerts_stream, build_run_board_stream
from touchledger.streaming.payments import build_failed_payments_stream
from touchledger.streaming.runner import Stream


def stream_visit_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main columns of the visits table, updated incrementally as export files land."""
    visits = _drain_stream(spark, folder, build_visits_stream())
    return visits.select(
        "visit_id",
        "load_seq",
        "export_day",
        "visit_ts",
        "client_id",
        "page_views",
        "duration",
    )


def stream_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily spend per campaign, corrected whenever a later report restates a day."""
    return _drain_stream(spark, folder, build_spend_stream()).drop("cost_month")


def stream_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each browser's unified user, updated for sign-ins regardless of how late they arrive."""
    return _drain_stream(
        spark,
        folder,
        build_identity_stream(RUN_SETTINGS.history_start, RUN_SETTINGS.run_day),
    )


def stream_failed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed payments with no successful retry, updated as payments and status changes arrive."""
    return _drain_stream(spark, folder, build_failed_payments_stream(RUN_SETTINGS))


def stream_log_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each loader run that must be aborted."""
    return _drain_stream(spark, folder, build_run_alerts_stream())


def stream_run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loader run's state (open, ended or aborted) and last log timestamp, updated as logs arrive."""
    return _drain_stream(spark, folder, build_run_board_stream())


def _drain_stream(spark: SparkSession, folder: str, stream: Stream) -> DataFrame:
    return stream.drain(load_feeds(spark, folder), Warehouse.scratch(spark))
