"""Apply dashboard filters to ads and their metrics.

The ad platform has no visitor data, so filters on campaign, ad ID and ad title select ads with their full billed cost,
whether or not they have visits. Any other filter selects visits. In that case spend is the cost allocated to those
visits, and impressions and clicks are null, so filtered revenue is never compared with an ad's total spend.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchledger.functions.dates import in_date_range
from touchledger.operators.creatives import get_latest_versions
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.plans.tables import Tables
from touchledger.reports.metrics import (
    Filters,
    dimension_column,
    select_facts,
    apply_filters,
    resolve_filters,
)

AD_FILTERS = ("campaign", "ad_id", "ad_title")


class AdSlice:
    """The ads, costs and paid visits that match a date range and a set of filters.

    A campaign matches on any of its aliases, and ads belong to the campaign of their latest version. A source
    filter that includes every paid channel is ignored.

    Attributes:
        costs: Rows in the ad cost schema: billed costs, or one row per visit if a visit-level filter applies.
        is_billed: Whether ``costs`` holds billed costs. If so, missing metrics default to 0 instead of null.
    """

    def __init__(
        self,
        tables: Tables,
        first_day: date,
        last_day: date,
        model: str = "last_click",
        filters: Filters | None = None,
    ):
        self._tables = tables
        filters = resolve_filters(tables, filters or {})
        self._on_ads = {
            name: values for name, values in filters.items() if name in AD_FILTERS
        }
        visit_filters = {
            name: values for name, values in filters.items() if name not in AD_FILTERS
        }
        if "source" in visit_filters and set(visit_filters["source"]) >= set(
            tables.rules.paid_channels
        ):
            del visit_filters["source"]
        self.is_billed = not visit_filters

        columns = (
            "visit_day",
            "is_paid",
            "last_ad_id",
            *map(dimension_column, visit_filters),
        )
        paid_visits = select_facts(
            tables,
            ["revenue", "spend"] if visit_filters else ["revenue"],
            *columns,
            model=model
        ).filter("is_paid")
        visits = apply_filters(
            paid_visits.filter(in_date_range("visit_day", first_day, last_day)),
            visit_filters,
        )
        self._visits = self.of_selected_ads(
            visits.withColumnRenamed("last_ad_id", "ad_id")
        )
        if self.is_billed:
            self.costs = self.of_selected_ads(
                tables.ad_costs.filter(in_date_range("cost_day", first_day, last_day))
            )
        else:
            self.costs = lookup(
                self._visits, self._campaign_of_each_ad(), {"ad": "ad_id"}
            ).selectExpr(
                "ad_id",
                "campaign_id",
                "visit_day AS cost_day",
                "int(NULL) AS impressions",
                "int(NULL) AS click_count",
                "ad_cost AS cost",
            )

    def of_selected_ads(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``ad_id`` matches the ad-level filters."""
        tables, ad_selections = self._tables, []
        if "ad_id" in self._on_ads:
            df = df.filter(
                col("ad_id").cast("string").isin(list(map(str, self._on_ads["ad_id"])))
            )
        if "ad_title" in self._on_ads:
            title_matches = tables.titles.filter(
                col("title_history").isin(list(self._on_ads["ad_title"]))
            )
            ad_selections.append(title_matches.selectExpr("string(ad_id) AS ad"))
        if "campaign" in self._on_ads:
            ad_selections.append(
                self._on_ads["campaign"].owned(self._campaign_of_each_ad())
            )
        for ads in ad_selections:
            df = lookup(df, ads.select("ad"), {"ad": "string(ad_id)"}, how="semi")
        return df

    def with_figures(self, ads: DataFrame) -> DataFrame:
        """Add ``impressions``, ``click_count``, ``spend``, ``revenue`` and ``roas`` to a table with one row per ad."""
        ad_metrics = self._entries().groupBy("ad_id").agg(*_sum_aggregates())
        return self._completed(lookup(ads, ad_metrics, {"ad_id": "string(ad_id)"}))

    def total(self) -> DataFrame:
        """Aggregate the metrics of all matching records into one row, including those with an unknown ad."""
        return self._completed(self._entries().agg(*_sum_aggregates()))

    def _entries(self) -> DataFrame:
        costs = self.costs.select("ad_id", "impressions", "click_count", "cost")
        return union_all([costs, self._visits.select("ad_id", "approved_sum")])

    def _completed(self, totals: DataFrame) -> DataFrame:
        zero_fill_columns = (
            ["impressions", "click_count", "spend", "revenue"]
            if self.is_billed
            else ["revenue"]
        )
        return totals.fillna(0, zero_fill_columns).selectExpr(
            "*", "IF(spend > 0, revenue / spend, NULL) AS roas"
        )

    def _campaign_of_each_ad(self) -> DataFrame:
        return get_latest_versions(self._tables.creatives).selectExpr(
            "string(ad_id) AS ad", "campaign_id"
        )


def _sum_aggregates() -> list[Column]:
    return [
        F.sum("impressions").alias("impressions"),
        F.sum("click_count").alias("click_count"),
        F.sum("cost").cast("double").alias("spend"),
        F.sum("approved_sum").alias("revenue"),
    ]
