"""Visit enrichment steps, each declaring its input and output columns.

Catalyst cannot prune across a staged table. Declaring dependencies lets a report that needs only a few
mart columns skip the source reads and joins required by the rest.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from touchledger.operators import campaigns, channels, costs, creatives, identity
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.plans.base_tables import BaseTables
from touchledger.session import run_concurrently
from touchledger.sources.scratch import stage


class Step(NamedTuple):
    """A step that adds the columns in ``gives``. Its ``operator`` takes the visits, then the ``dimensions`` tables.

    Click-level steps (``on_clicks``) apply only to paid traffic and read only tracker fields. They run on the
    distinct combinations of those fields, and their results are added to the visits in a single join.
    """

    gives: Sequence[str]
    reads: Sequence[str]
    dimensions: Sequence[str]
    operator: Callable[..., DataFrame]
    on_clicks: bool = False


@dataclass(frozen=True)
class Steps:
    """Steps in execution order, click-level steps first. ``side`` selects their traffic source (first or last)."""

    side: str
    steps: Sequence[Step]

    @property
    def reads(self) -> set[str]:
        """The input columns of all steps, plus the channel column if it is needed to identify paid traffic."""
        channel_cols = {f"{self.side}_source" for step in self.steps if step.on_clicks}
        return channel_cols.union(*(step.reads for step in self.steps))

    @property
    def dimensions(self) -> set[str]:
        """The names of the ``BaseTables`` attributes used by the steps."""
        return {name for step in self.steps for name in step.dimensions}

    @property
    def _click_fields(self) -> list[str]:
        return sorted(
            {name for step in self.steps if step.on_clicks for name in step.reads}
        )

    @property
    def _click(self) -> str:
        return f"struct({', '.join(self._click_fields)})"

    def without_lookups(self) -> "Steps":
        """Return only the steps that need no dimension tables."""
        return Steps(self.side, [step for step in self.steps if not step.dimensions])

    def behind(self, columns: Collection[str]) -> "Steps":
        """Return only the steps that ``columns`` depend on, directly or transitively."""
        required_steps, required_cols = [], set(columns)
        for step in reversed(self.steps):
            if required_cols.intersection(step.gives):
                required_steps.insert(0, step)
                required_cols.update(step.reads)
        return Steps(self.side, required_steps)

    def prepared(
        self, tables: BaseTables, output_cols: Collection[str], day_filter: Column
    ) -> Callable[[DataFrame], DataFrame]:
        """Prepare the dimensions and return a transform that applies all steps to visits and keeps ``output_cols``.

        Args:
            day_filter: Predicate on ``visit_day`` that all input visits must meet. Only matching clicks are looked up.
        """
        tables.prepare(*self.dimensions)
        click_key = self._click
        clicks = self._clicks(tables, day_filter)

        def transform(visits: DataFrame) -> DataFrame:
            if not self.steps:
                return visits.select(
                    [name for name in visits.columns if name in output_cols]
                )
            input_cols = [
                name
                for name in visits.columns
                if name in {"visit_id", "visit_day", *self.reads}
            ]
            passthrough_cols = [
                name
                for name in visits.columns
                if name in output_cols and name not in input_cols
            ]
            # Pack the passthrough columns: a join copies a struct as one block, but separate columns individually.
            visits = visits.select(
                *input_cols, struct(*passthrough_cols).alias("_idle")
            )
            if clicks is not None:
                paid_click_key = (
                    f"IF({channels.is_paid(f'{self.side}_source')}, {click_key}, NULL)"
                )
                visits = lookup(
                    visits, clicks, {"click": paid_click_key}, spread_by="visit_id"
                )
            visits = _apply_steps(
                [step for step in self.steps if not step.on_clicks], visits, tables
            )
            return visits.select(
                *(name for name in visits.columns if name in output_cols), "_idle.*"
            )

        return transform

    def clicks_by_line(self, tables: BaseTables, day_filter: Column) -> DataFrame:
        """Return click-level outputs per matching record, assuming it is paid. Skip records with all-null ad fields."""
        tables.prepare(*self.dimensions)
        has_ad_fields = coalesce(
            *(name for name in self._click_fields if name != "visit_day")
        ).isNotNull()
        records = tables.visit_lines().filter(day_filter & has_ad_fields)
        keyed = records.selectExpr(
            "visit_day", "visit_id", "load_seq", "export_day", f"{self._click} AS click"
        )
        clicks, candidates = run_concurrently(
            tables.spark,
            [
                partial(self._clicks, tables, day_filter),
                partial(tables.contending_lines, keyed),
            ],
        )
        return lookup(candidates.drop("export_day"), clicks, ["click"]).drop("click")

    def after_clicks(self, tables: BaseTables, visits: DataFrame) -> DataFrame:
        """Null out the already joined ``clicks_by_line`` columns for unpaid visits, then apply the remaining steps."""
        is_paid = expr(channels.is_paid(f"{self.side}_source"))
        masked_cols = {
            name: when(is_paid, col(name))
            for step in self.steps
            if step.on_clicks
            for name in step.gives
        }
        return _apply_steps(
            [step for step in self.steps if not step.on_clicks],
            visits.withColumns(masked_cols),
            tables,
        )

    def on_staged(self, tables: BaseTables, visits: DataFrame) -> DataFrame:
        """Apply all steps to staged visits. Requires click-level steps, for which only paid visits are shuffled."""
        tables.prepare(*self.dimensions)
        is_paid = expr(channels.is_paid(f"{self.side}_source"))
        paid_visits = visits.filter(is_paid)
        enriched = lookup(
            paid_visits, self._clicks_of(tables, paid_visits), {"click": self._click}
        )
        remaining_steps = [step for step in self.steps if not step.on_clicks]
        return _apply_steps(
            remaining_steps, union_all([enriched, visits.filter(~is_paid)]), tables
        )

    def _clicks(self, tables: BaseTables, day_filter: Column) -> DataFrame | None:
        """Return click-level outputs per distinct ``click`` on the matching days, or None without click-level steps."""
        return (
            self._clicks_of(tables, tables.visit_lines().filter(day_filter))
            if self._click_fields
            else None
        )

    def _clicks_of(self, tables: BaseTables, visits: DataFrame) -> DataFrame:
        fields = self._click_fields
        distinct_clicks = visits.select(fields).distinct()
        enriched = _apply_steps(
            [step for step in self.steps if step.on_clicks], distinct_clicks, tables
        )
        return stage(enriched.selectExpr(f"{self._click} AS click", "*").drop(*fields))


def _apply_steps(steps: Sequence[Step], df: DataFrame, tables: BaseTables) -> DataFrame:
    for step in steps:
        df = step.operator(df, *(getattr(tables, name) for name in step.dimensions))
    return df


def _prefix_with_side(side: str, *fields: str) -> list[str]:
    return [f"{side}_{field}" for field in fields]


def _channel_step(side: str) -> Step:
    input_cols = [
        *_prefix_with_side(side, "ref_label", *channels.ARRIVAL_CONDITIONS),
        *channels.VISIT_CONDITIONS,
    ]
    return Step(
        [f"{side}_source"],
        input_cols,
        ["rules"],
        lambda visits, rules: rules.classify(visits, side),
    )


def _ad_steps(side: str) -> list[Step]:
    add_prefix = partial(_prefix_with_side, side)
    return [
        Step(
            add_prefix("paid_campaign"),
            add_prefix("utm_campaign", "click_campaign_id", "click_campaign_name"),
            ["campaigns"],
            partial(campaigns.resolve_paid_campaign, side=side),
            on_clicks=True,
        ),
        Step(
            add_prefix("campaign"),
            add_prefix("ref_label", "paid_campaign", "utm_campaign"),
            [],
            partial(campaigns.resolve_campaign, side=side),
        ),
        Step(
            add_prefix("content", "phrase"),
            add_prefix(
                "platform_type", "utm_content", "banner_name", "utm_term", "targeting"
            ),
            [],
            partial(campaigns.resolve_content_and_phrase, side=side),
        ),
        Step(
            add_prefix("ad_id"),
            add_prefix("source", "banner_id"),
            [],
            partial(campaigns.resolve_ad_id, side=side),
        ),
    ]


def _title_step(side: str) -> Step:
    attach = partial(
        creatives.attach_titles, side=side, ad_id=f"nullif({side}_banner_id, '0')"
    )
    return Step(
        [f"{side}_ad_title"], [f"{side}_banner_id"], ["titles"], attach, on_clicks=True
    )


def _attach_last_significant_title(visits: DataFrame, titles: DataFrame) -> DataFrame:
    return creatives.attach_titles(
        visits,
        titles,
        "last_significant",
        "last_significant_ad_id",
        spread_by="visit_id",
    )


def _attach_last_title(visits: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``last_ad_title``, reusing the last significant title if present: ad visits are paid, hence significant."""
    if "last_significant_ad_title" in visits.columns:
        return visits.selectExpr(
            "*",
            "IF(last_ad_id IS NULL, NULL, last_significant_ad_title) AS last_ad_title",
        )
    return creatives.attach_titles(
        visits, titles, "last", "last_ad_id", spread_by="visit_id"
    )


# Channel classification runs first because it reduces many columns to one before any shuffle.
CHANNEL_STEPS = Steps(
    "last",
    [
        Step(["last_ref_label"], ["ref_from"], ["referrers"], channels.label_referrals),
        _channel_step("last"),
    ],
)
# Cost per click changes daily, so these click keys have high cardinality.
COST_STEPS = Steps(
    "last",
    [
        Step(
            ["ad_cost", "cost_basis"],
            ["visit_day", "last_targeting", "last_banner_id"],
            ["keyword_cpc", "ad_cpc"],
            costs.allocate_cost,
            on_clicks=True,
        ),
    ],
)
# Visit columns required for attribution.
TOUCH_STEPS = Steps(
    "last",
    [
        Step(
            ["is_significant", "is_paid"], ["last_source"], [], channels.flag_channels
        ),
        Step(
            ["user_key", "uid_source", "long_uid"],
            ["client_id", "user_hash"],
            ["clients"],
            identity.identify_visits,
        ),
    ],
)
# Remaining row-level columns. The user lookup runs last because it is the one that always needs a shuffle.
PRE_HISTORY_STEPS = Steps(
    "last", [*COST_STEPS.steps, *_ad_steps("last"), *TOUCH_STEPS.steps]
)
# The visit's own traffic source details below channel level, used when no later visit inherits them.
LAST_ARRIVAL_STEPS = Steps(
    "last", [*COST_STEPS.steps, _title_step("last"), *_ad_steps("last")]
)
# The channel of the first traffic source depends on the user's first referral link.
FIRST_CHANNEL_STEPS = Steps("first", [_channel_step("first")])
# Remaining columns of the first traffic source.
FIRST_ARRIVAL_STEPS = Steps("first", [_title_step("first"), *_ad_steps("first")])
# FIRST_ARRIVAL_STEPS, plus columns too large to carry through the window functions: ad titles and the UID.
POST_HISTORY_STEPS = Steps(
    "first",
    [
        *FIRST_ARRIVAL_STEPS.steps,
        Step(
            ["last_significant_ad_title"],
            ["last_significant_ad_id"],
            ["titles"],
            _attach_last_significant_title,
        ),
        Step(["last_ad_title"], ["last_ad_id"], ["titles"], _attach_last_title),
        Step(["uid"], ["user_key", "long_uid"], ["clients"], identity.restore_uids),
    ],
)
