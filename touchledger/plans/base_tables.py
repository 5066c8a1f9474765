"""Base tables for a single run, and the dimension tables used to enrich visits in the mart."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.attribution.conversions import conversions
from touchledger.functions.dates import in_date_range
from touchledger.operators import accounts, identity
from touchledger.operators.channels import ChannelRules
from touchledger.operators.costs import compute_daily_cpc
from touchledger.operators.creatives import build_title_history
from touchledger.session import run_concurrently
from touchledger.settings import Settings
from touchledger.sources.scratch import stage


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.load(name))


class BaseTables(ABC):
    """Input tables for the mart. Each attribute is initialized lazily on first access."""

    visits = _lazy_table("visits")
    hits = _lazy_table("hits")
    referrers = _lazy_table("referrers")
    identity_pairs = _lazy_table("identity_pairs")
    payments = _lazy_table("payments")
    registrations = _lazy_table("registrations")
    ad_costs = _lazy_table("ad_costs")
    keyword_costs = _lazy_table("keyword_costs")
    campaigns = _lazy_table("campaigns")
    creatives = _lazy_table("creatives")
    images = _lazy_table("images")

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._preparing: dict[str, threading.Lock] = {}

    @abstractmethod
    def load(self, table: str) -> DataFrame:
        """Load a base table by name."""

    def map_visits(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the visits. It must be row-wise and preserve the visit ID and ``load_seq``."""
        return transform(self.visits)

    def whole_visits(self) -> tuple[DataFrame, int]:
        """Return the reporting window's full-width ``contending_lines`` and their ID bucket count (0 if unbucketed)."""
        return (
            self.contending_lines(
                self.visit_lines().filter(
                    in_date_range("visit_day", *self.settings.report_days)
                )
            ),
            0,
        )

    def contending_lines(self, df: DataFrame) -> DataFrame:
        """Filter ``visit_lines`` to deduplication candidates, where the first loaded per ID and day is the visit."""
        return df

    def visit_lines(self) -> DataFrame:
        """Return all visit records, possibly with extra rows, from the source that is cheapest to scan."""
        return self.visits

    def prepare(self, *names: str) -> None:
        """Initialize the named attributes concurrently, since some trigger a few small Spark jobs."""

        def initialize_once(name: str) -> None:
            with self._preparing.setdefault(name, threading.Lock()):
                getattr(self, name)

        run_concurrently(
            self.spark, [partial(initialize_once, name) for name in set(names)]
        )

    @cached_property
    def rules(self) -> ChannelRules:
        """The channel classification rules."""
        return ChannelRules(self.load("channel_rules"))

    @cached_property
    def clients(self) -> DataFrame:
        """The mapping from each signed-in browser to its unified user."""
        return identity.resolve_client_identity(self.identity_pairs)

    @cached_property
    def members(self) -> DataFrame:
        """The accounts linked to each unified user."""
        return identity.get_member_keys(self.identity_pairs)

    @cached_property
    def conversions(self) -> DataFrame:
        """The payments and registrations to attribute."""
        flagged_payments = accounts.flag_payments(
            self.payments, self.settings.retry_window
        )
        return conversions(flagged_payments, self.registrations, self.settings.run_day)

    @cached_property
    def keyword_cpc(self) -> DataFrame:
        """The daily cost per click of each keyword."""
        return compute_daily_cpc(self.keyword_costs, "criterion", self.settings.run_day)

    @cached_property
    def ad_cpc(self) -> DataFrame:
        """The daily cost per click of each ad."""
        return compute_daily_cpc(self.ad_costs, "ad_id", self.settings.run_day)

    @cached_property
    def titles(self) -> DataFrame:
        """The title history of each ad."""
        return stage(build_title_history(self.creatives))
