"""Run settings and loaders shared by the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from touchledger.jobs.daily import run_daily
from touchledger.plans.tables import LandedTables
from touchledger.session import apply_default_config
from touchledger.settings import Settings
from touchledger.sources.landing import Landing
from touchledger.sources.warehouse import Warehouse

RUN_SETTINGS = Settings(run_day=date(2025, 12, 1), previous_run_day=date(2025, 11, 24))


def load_feeds(spark: SparkSession, folder: str) -> Landing:
    """Apply the library's default config to the session and return a reader for the raw feeds in ``folder``."""
    return Landing(apply_default_config(spark), folder)


def load_landed_tables(spark: SparkSession, folder: str) -> LandedTables:
    """Return the tables derived from the feeds in ``folder`` using ``RUN_SETTINGS``."""
    return LandedTables(load_feeds(spark, folder), RUN_SETTINGS)


def build_two_run_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Build a new warehouse from the previous run, limited to data delivered by then, followed by the current run."""
    warehouse = Warehouse.scratch(spark)
    landing = load_feeds(spark, folder)
    previous_settings = RUN_SETTINGS.previous_run()
    run_daily(landing.as_known_to(previous_settings), warehouse, previous_settings)
    run_daily(landing, warehouse, RUN_SETTINGS)
    return warehouse
