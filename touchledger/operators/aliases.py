"""Build the campaign alias table and resolve campaign filters against it.

A campaign is identified by its id on the ad platform, its label in reports, a former name in old cost records, and a
UTM tag in visits. One lookup table maps all of these to the campaign, so that a filter restricts visits, ads and
billing data to the same campaigns, regardless of which alias is used.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from touchledger.operators.campaigns import CAMPAIGN_LABEL
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.sources.scratch import create_literal_df, stage

# In priority order: an alias that matches several kinds for the same campaign gets the first.
ALIAS_KINDS = ("id", "label", "name", "former_name", "tag")
# The mart columns used to derive tag aliases.
TAG_INPUTS = ("is_paid", "last_campaign", "last_utm_campaign")


def campaign_aliases(
    directory: DataFrame,
    creatives: DataFrame,
    cost_tables: Sequence[DataFrame],
    visits: DataFrame,
) -> DataFrame:
    """Return one row per ``alias`` and ``campaign_id``, with the ``alias_kind`` and the alias's ``campaign_count``.

    A tag maps to a campaign if a paid visit with that tag was resolved to it. Strings are matched exactly.
    """
    labels_df = directory.selectExpr("campaign_id", f"{CAMPAIGN_LABEL} AS label")
    tags_df = (
        visits.filter("is_paid").select("last_utm_campaign", "last_campaign").distinct()
    )
    sources_by_kind = {
        "id": ([directory, creatives], "string(campaign_id)"),
        "label": ([labels_df], "label"),
        "name": ([directory], "campaign_name"),
        "former_name": (cost_tables, "campaign_name"),
        "tag": (
            [lookup(tags_df, labels_df, {"label": "last_campaign"}, how="inner")],
            "last_utm_campaign",
        ),
    }
    candidates_df = union_all(
        source_df.selectExpr(
            f"{alias_expr} AS alias",
            "campaign_id",
            f"{ALIAS_KINDS.index(kind)} AS kind",
        )
        for kind, (source_dfs, alias_expr) in sources_by_kind.items()
        for source_df in source_dfs
    )
    alias_kind = lit(list(ALIAS_KINDS))[F.min("kind")].alias("alias_kind")
    aliases_df = stage(
        candidates_df.dropna().groupBy("alias", "campaign_id").agg(alias_kind)
    )
    return lookup(
        aliases_df,
        aliases_df.groupBy("alias").agg(count("*").alias("campaign_count")),
        ["alias"],
    )


class CampaignSelection:
    """A resolved campaign filter. Create it once and reuse it for every dataset on a page.

    A string selects all campaigns with that alias, which may be none. A number is used directly as a campaign id.
    The selected ids and aliases remain DataFrames, since any number of campaigns may share a generic tag.

    Args:
        load_aliases: Returns the ``campaign_aliases`` table. It is not called when ids are sufficient.
    """

    def __init__(
        self,
        spark: SparkSession,
        filter_values: Collection[str | int],
        load_aliases: Callable[[], DataFrame],
    ):
        self._spark, self._aliases = spark, load_aliases
        self._texts = sorted(
            {value for value in filter_values if isinstance(value, str)}
        )
        self._ids = sorted(
            {value for value in filter_values if not isinstance(value, str)}
        )

    @cached_property
    def campaigns(self) -> DataFrame:
        """The ``campaign_id`` of each selected campaign."""
        requested_ids_df = create_literal_df(
            self._spark,
            [{"campaign_id": id_} for id_ in self._ids],
            "campaign_id bigint",
        )
        if not self._texts:
            return requested_ids_df
        return requested_ids_df.union(
            self._aliases().filter(col("alias").isin(self._texts)).select("campaign_id")
        ).distinct()

    @cached_property
    def _names(self) -> DataFrame:
        requested_aliases_df = create_literal_df(
            self._spark, [{"alias": alias} for alias in self._texts], "alias string"
        )
        matched_aliases_df = lookup(
            self._aliases(), self.campaigns, ["campaign_id"], how="semi"
        )
        return stage(
            requested_aliases_df.union(matched_aliases_df.select("alias")).distinct()
        )

    def named(self, df: DataFrame, alias_col: str) -> DataFrame:
        """Semi-join to keep rows whose ``alias_col`` matches a filter string or any alias of a selected campaign."""
        return lookup(df, self._names, {"alias": alias_col}, how="semi")

    def owned(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``campaign_id`` is selected."""
        return lookup(df, self.campaigns, ["campaign_id"], how="semi")
