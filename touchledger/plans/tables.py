"""Input tables for the data-quality checks and reports, independent of their source.

``StoredTables`` reads the tables published by the daily run and is used by production reports.
``LandedTables`` derives the same tables from the raw feeds, so any report also runs without a warehouse.
"""

import copy
from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators import accounts, aliases, identity
from touchledger.operators.campaigns import (
    CAMPAIGN_SCHEMA,
    get_latest_campaign_names,
    merge_campaigns,
)
from touchledger.operators.creatives import CREATIVE_SCHEMA, CreativeMerge
from touchledger.operators.exports import (
    AD_COSTS,
    HITS,
    KEYWORD_COSTS,
    VISITS,
    DailyFeed,
)
from touchledger.operators.joins import lookup
from touchledger.operators.listings import (
    IMAGE_SCHEMA,
    flatten_ads,
    flatten_images,
    get_latest_images,
)
from touchledger.operators.maintenance import get_latest_exports, find_duplicate_keys
from touchledger.plans.base_tables import BaseTables
from touchledger.plans.mart import TOUCH_COLUMNS, derive_columns
from touchledger.session import run_concurrently
from touchledger.settings import Settings
from touchledger.sources.landing import Landing
from touchledger.sources.scratch import create_literal_df, stage
from touchledger.sources.warehouse import Warehouse

# State key for the mart version, which changes on every publish and is recorded by each derived table.
MART_VERSION = "visit_mart.version"
# Sample one in this many landed rows to detect skewed visit ids. About this many rows per skewed id survive pruning.
LINES_PER_DRAW = 1_000

_TIMESTAMP_SCHEMA = "created_utc timestamp_ntz, created_local timestamp_ntz"
_PLACEMENT_SCHEMA = """
    load_seq bigint, export_day date, cost_day date, campaign_id bigint, campaign_name string, ad_group_name string"""
_SPEND_SCHEMA = (
    "impressions int, click_count int, cost_micros bigint, cost decimal(19,6)"
)

# Schemas of the mart's optional input tables. A table that was never loaded is treated as empty.
OPTIONAL_SCHEMAS = {
    "referrers": "identifier string, ref_label string",
    "identity_pairs": "client_id string, account_id string",
    "payments": f"payment_id string, account_id string, amount double, status string, provider string, {_TIMESTAMP_SCHEMA}",
    "registrations": f"account_id string, {_TIMESTAMP_SCHEMA}, platform string",
    "ad_costs": f"{_PLACEMENT_SCHEMA}, ad_id string, {_SPEND_SCHEMA}",
    "keyword_costs": f"{_PLACEMENT_SCHEMA}, criterion string, criterion_type string, {_SPEND_SCHEMA}",
    "campaigns": CAMPAIGN_SCHEMA,
    "creatives": CREATIVE_SCHEMA,
    "images": IMAGE_SCHEMA,
}


def is_current(warehouse: Warehouse, table: str) -> bool:
    """Return whether a derived table exists and was built from the current mart version."""
    return warehouse.has(table) and warehouse.state(f"{table}.mart") == warehouse.state(
        MART_VERSION
    )


class Tables(BaseTables):
    """The base tables plus the visit mart, which is derived on demand unless it is stored or supplied."""

    _mart: DataFrame | None = None

    def mart(self, *columns: str) -> DataFrame:
        """Return the given columns of the visit mart."""
        columns = list(dict.fromkeys(columns))
        return (
            self._read_mart(columns)
            if self._mart is None
            else self._mart.select(columns)
        )

    def with_mart(self, mart: DataFrame) -> Self:
        """Return a copy that uses the given mart, such as a filtered one or one staged for several reports."""
        tables = copy.copy(self)
        tables._mart = mart
        return tables

    def with_staged(self, *names: str) -> Self:
        """Return a copy with the named tables materialized, for reports that read them repeatedly."""

        def stage_table(name: str) -> tuple[str, DataFrame]:
            return name, stage(getattr(self, name))

        tables = copy.copy(self)
        vars(tables).update(
            run_concurrently(self.spark, [partial(stage_table, name) for name in names])
        )
        return tables

    def _read_mart(self, columns: list[str]) -> DataFrame:
        return derive_columns(self, columns)

    def attribution_inputs(
        self, *visit_columns: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the visits, conversions and members for attribution, with extra mart columns on the visits."""
        return self.mart(*TOUCH_COLUMNS, *visit_columns), self.conversions, self.members

    @cached_property
    def campaign_aliases(self) -> DataFrame:
        """All aliases of each campaign. Access this before filtering the mart, which supplies the link tags."""
        return self.derive_aliases()

    def derive_aliases(self) -> DataFrame:
        """Recompute ``campaign_aliases`` from its source tables."""
        _, visits = run_concurrently(
            self.spark,
            [
                partial(self.prepare, "campaigns", "creatives"),
                partial(self.mart, *aliases.TAG_INPUTS),
            ],
        )
        return aliases.campaign_aliases(
            self.campaigns, self.creatives, [self.ad_costs, self.keyword_costs], visits
        )


class StoredTables(Tables):
    """Tables that the jobs have published to a warehouse."""

    def __init__(self, warehouse: Warehouse, settings: Settings):
        super().__init__(warehouse.spark, settings)
        self.warehouse = warehouse

    def load(self, table: str) -> DataFrame:
        return self.warehouse.read(table, OPTIONAL_SCHEMAS.get(table))

    def whole_visits(self) -> tuple[DataFrame, int]:
        (visits, _), layout = super().whole_visits(), self.warehouse.layout(
            VISITS.table
        )
        first_day, last_day = self.settings.report_days
        partitions = (
            self.warehouse.dated_folders(VISITS.table)
            if layout and layout.buckets
            else {}
        )
        if folders := {
            day: folder
            for day, folder in partitions.items()
            if first_day <= day <= last_day
        }:
            return (
                layout.read(
                    visits, f"{self.warehouse.root}/{VISITS.table}", VISITS.day, folders
                ),
                layout.buckets,
            )
        return visits, 0

    @cached_property
    def campaign_aliases(self) -> DataFrame:
        """The published campaign aliases, recomputed if missing or built from an earlier mart version."""
        table = "campaign_aliases"
        return (
            self.load(table)
            if is_current(self.warehouse, table)
            else self.derive_aliases()
        )

    @cached_property
    def visit_mart(self) -> DataFrame:
        """The published mart with all its columns."""
        return self.load("visit_mart")

    def _read_mart(self, columns: list[str]) -> DataFrame:
        return self.visit_mart.select(columns)


class LandedTables(Tables):
    """Tables derived from the landed feeds, equivalent to a full load into an empty warehouse."""

    def __init__(self, landing: Landing, settings: Settings):
        super().__init__(landing.spark, settings)
        self.landing = landing

    def previous_run(self) -> "LandedTables":
        """Return the tables as of the run on ``settings.previous_run_day``."""
        previous_settings = self.settings.previous_run()
        return LandedTables(
            self.landing.as_known_to(previous_settings), previous_settings
        )

    def load(self, table: str) -> DataFrame:
        read, settings = self.landing.read, self.settings
        loaders = {
            "visits": lambda: self._current_rows(VISITS),
            "hits": lambda: self._current_rows(HITS),
            "ad_costs": lambda: self._current_rows(AD_COSTS),
            "keyword_costs": lambda: self._current_rows(KEYWORD_COSTS),
            "referrers": lambda: accounts.build_referrer_lookup(read("user_docs")),
            "registrations": lambda: accounts.flatten_users(
                read("user_docs"), settings.utc_offset_hours
            ),
            "payments": lambda: accounts.flatten_payments(
                accounts.get_latest_dump(read("payment_docs")),
                settings.utc_offset_hours,
            ),
            "identity_pairs": lambda: self.sightings.select(
                "client_id", "account_id"
            ).distinct(),
            "campaigns": lambda: stage(self._directory()),
            "creatives": lambda: self.creative_merge.versions(),
            "images": lambda: get_latest_images(flatten_images(read("image_pages"))),
            "channel_rules": self.landing.channel_rules,
        }
        return loaders[table]()

    def map_visits(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` before deduplicating the visits, so that only its output columns are shuffled."""
        return VISITS.without_repeats(transform(self._unrestated(self.visit_lines())))

    def contending_lines(self, lines: DataFrame) -> DataFrame:
        self.prepare("_frequent_visits")
        current_rows = self._unrestated(lines)
        if self._frequent_visits is None:
            return current_rows
        return lookup(
            current_rows,
            self._frequent_visits,
            VISITS.key,
            how="anti",
            where="load_seq > drawn_seq",
        )

    def _unrestated(self, lines: DataFrame) -> DataFrame:
        self.prepare("_visit_exports")
        return get_latest_exports(lines, VISITS.day, among=self._visit_exports)

    @cached_property
    def _visit_exports(self) -> DataFrame:
        """The latest export day for each visit day."""
        latest = (
            self.visit_lines()
            .groupBy(VISITS.day)
            .agg(F.max("export_day").alias("export_day"))
            .collect()
        )
        return create_literal_df(
            self.spark,
            [row.asDict() for row in latest],
            f"{VISITS.day} date, export_day date",
        )

    @cached_property
    def _frequent_visits(self) -> DataFrame | None:
        """Visit ids sampled more than once, or None. Deduplication keeps the first row, so pruning later ones is safe."""
        sampled = (
            self._unrestated(self.visit_lines())
            .select(*VISITS.key, "load_seq")
            .sample(1 / LINES_PER_DRAW, seed=0)
        )
        skewed_keys = stage(
            find_duplicate_keys(
                sampled, VISITS.key, F.min("load_seq").alias("drawn_seq")
            )
        )
        return skewed_keys if skewed_keys.count() else None

    def visit_lines(self) -> DataFrame:
        return self._typed_visit_lines

    @cached_property
    def _typed_visit_lines(self) -> DataFrame:
        return VISITS.clean(self.landing.read(VISITS.source))

    @cached_property
    def sightings(self) -> DataFrame:
        """All observations that link an account to a browser."""
        visitor_params = self.landing.read("visitor_params")
        return identity.sightings(
            visitor_params, self.settings.history_start, self.settings.run_day
        )

    @cached_property
    def creative_merge(self) -> CreativeMerge:
        """The merge of all ad snapshots into an empty creative history."""
        snapshots = flatten_ads(self.landing.read("ad_pages"))
        lookups = self.landing.read("ad_lookups")
        empty_history = create_literal_df(self.spark, [], CREATIVE_SCHEMA)
        return CreativeMerge(
            empty_history, snapshots, lookups, self.settings.history_start
        )

    def _current_rows(self, feed: DailyFeed) -> DataFrame:
        return feed.current_rows(self.landing.read(feed.source))

    def _directory(self) -> DataFrame:
        if self.settings.previous_run_day:
            previous_campaigns = self.previous_run()._directory()
        else:
            previous_campaigns = create_literal_df(self.spark, [], CAMPAIGN_SCHEMA)
        latest_names = get_latest_campaign_names(self.ad_costs, self.keyword_costs)
        return merge_campaigns(previous_campaigns, latest_names, self.settings.run_day)
