"""Maintain and query the ad creative history, a type 2 slowly changing dimension (SCD).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while it is open.
An ad has at most one listing (snapshot row) and one version per day, so group sizes are bounded by the day count.

Some fields are overwritten in place, so earlier states cannot be reconstructed from the history alone. A *journal*
acts as the change log for those fields: it has a row whenever a snapshot opens or updates a version.
"""

from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, desc_nulls_first, expr, lit, struct

from touchledger.functions.dates import sql_literal
from touchledger.operators.joins import lookup
from touchledger.operators.listings import TEXT_FIELDS
from touchledger.operators.maintenance import get_first_per_group, union_all
from touchledger.sources.scratch import stage

# A change in any of these fields opens a new version. State and status are updated in place.
CONTENT_FIELDS = ("ad_type", *TEXT_FIELDS)
CREATIVE_SCHEMA = (
    "ad_id bigint, valid_from date, valid_to date, campaign_id bigint, ad_group_id bigint, "
    + ", ".join(f"{name} string" for name in ("ad_state", "status", *CONTENT_FIELDS))
)

IN_PLACE_FIELDS = ("campaign_id", "ad_group_id", "ad_state", "status")

_AD_WINDOW = "OVER (PARTITION BY ad_id ORDER BY snapshot_day)"


class SnapshotCoverage(NamedTuple):
    """The listed and open ad counts for a snapshot day, and whether they meet the coverage threshold."""

    day: date
    listed: int
    open: int
    is_trusted: bool


class CreativeMerge:
    """Merge any number of daily snapshots into the creative history in a single batch.

    An ad missing from a snapshot is closed only if a lookup confirmed its deletion and the snapshot
    lists at least ``min_coverage`` of the open ads; a smaller snapshot was probably truncated.

    Args:
        history: The existing versions. No snapshot may be older than the last one applied to them.
        snapshots: One row per ``snapshot_day`` and ad.
        lookups: The follow-up requests that checked whether specific ads still exist.
        backfill_day: The date a new ad's first version is backdated to, so that earlier clicks also join to it.

    Attributes:
        coverage: One entry per snapshot day, in date order.
    """

    def __init__(
        self,
        history: DataFrame,
        snapshots: DataFrame,
        lookups: DataFrame,
        backfill_day: date,
        min_coverage: float = 0.8,
    ):
        self._history = history
        self._backfill_day = backfill_day
        listings = stage(
            _listings(history, snapshots, _find_confirmed_deletions(lookups))
        )
        with_closures, self.coverage = _close_ads_on_trusted_days(
            listings, Fraction(str(min_coverage))
        )
        content_struct = f"struct({', '.join(CONTENT_FIELDS)})"
        self._listings = with_closures.selectExpr(
            "*",
            f"lag(closed_on IS NULL, 1, false) {_AD_WINDOW} AS was_open",
            f"NOT lag({content_struct}) {_AD_WINDOW} <=> {content_struct} AS is_edited",
            f"NOT lag(struct(ad_state, status)) {_AD_WINDOW} <=> struct(ad_state, status) AS is_restated",
        ).selectExpr("*", "is_edited OR NOT was_open AS opens")

    def versions(self) -> DataFrame:
        """Return the history with all snapshots applied."""
        parent_id_aggs = (
            expr(
                f"max_by({name}, IF((opens OR is_restated) AND {name} IS NOT NULL, turn, NULL)) AS {name}"
            )
            for name in ("campaign_id", "ad_group_id")
        )
        latest_fields = ", ".join(
            [
                "coalesce(closed_on, next_day) AS valid_to",
                "ad_state",
                "status",
                *CONTENT_FIELDS,
            ]
        )
        versions = (
            self._listings.selectExpr(
                "*",
                f"count_if(opens) {_AD_WINDOW} AS version",
                f"row_number() {_AD_WINDOW} AS turn",
            )
            .groupBy("ad_id", "version")
            .agg(
                expr("coalesce(min(valid_from), min(snapshot_day)) AS opened_on"),
                expr(f"max_by(struct({latest_fields}), turn) AS latest"),
                *parent_id_aggs,
            )
        )
        existing_ads = self._history.selectExpr("ad_id", "true AS is_known").distinct()
        backfill_start = f"least(opened_on, {sql_literal(self._backfill_day)})"
        dated_versions = versions.join(existing_ads, "ad_id", "left").selectExpr(
            "*",
            "latest.*",
            f"IF(version = 1 AND is_known IS NULL, {backfill_start}, opened_on) AS valid_from",
        )
        # Drop versions superseded on the day they opened, since their validity interval is empty.
        merged = dated_versions.filter(
            "valid_to IS NULL OR valid_from < valid_to"
        ).select(self._history.columns)
        return self._history.filter("valid_to IS NOT NULL").unionByName(merged)

    def journal(self) -> DataFrame:
        """Return the values of ``IN_PLACE_FIELDS`` after each snapshot that opened or updated a version."""
        changes = self._listings.selectExpr(
            "*", f"count_if(opens) {_AD_WINDOW} AS version"
        ).filter("opens OR is_restated")
        version_window = "OVER (PARTITION BY ad_id, version ORDER BY snapshot_day)"
        filled_ids = {
            name: expr(f"last({name}, true) {version_window}")
            for name in ("campaign_id", "ad_group_id")
        }
        entries = changes.withColumns(filled_ids).selectExpr(
            "ad_id", *IN_PLACE_FIELDS, "snapshot_day AS changed_on"
        )
        return entries.filter("changed_on IS NOT NULL")

    def counts(self) -> dict[str, int]:
        """Count the versions that the snapshots ``opened``, ``closed`` and ``updated`` in place."""
        totals = self._listings.selectExpr(
            "count_if(opens AND valid_from IS NULL) AS opened",
            "count_if(was_open AND is_edited) + count(closed_on) AS closed",
            "count_if(is_restated AND NOT opens) AS updated",
        )
        return totals.first().asDict()

    def differences(self) -> DataFrame:
        """Return, for each snapshot, the listed ads with no open version and the open ads missing from it."""
        days = _day_array([entry.day for entry in self.coverage])
        missing_days = f"filter({days}, day -> {_in_gap('day')} AND (closed_on IS NULL OR day <= closed_on))"
        new_days = (
            "IF(was_open OR valid_from IS NOT NULL, array(), array(snapshot_day))"
        )
        diff = self._listings.selectExpr(
            "ad_id",
            "snapshot_day",
            f"explode(concat({new_days}, {missing_days})) AS day",
        )
        side_expr = "IF(day = snapshot_day, 'snapshot_only', 'history_only') AS side"
        return diff.selectExpr("day AS snapshot_day", "ad_id", side_expr)


def _find_confirmed_deletions(lookups: DataFrame) -> DataFrame:
    """Return ``gone_days`` per ad: days it was requested but not found, excluding days with any failed request."""
    failed_days = (
        lookups.filter("error_code IS NOT NULL").select("snapshot_day").distinct()
    )
    valid_lookups = lookup(lookups, failed_days, ["snapshot_day"], how="anti")
    ad_results = union_all(
        valid_lookups.selectExpr(
            "snapshot_day", f"explode({ids_col}) AS ad_id", f"{is_found} AS is_found"
        )
        for ids_col, is_found in (("asked_ids", False), ("found_ids", True))
    )
    daily_results = ad_results.groupBy("ad_id", "snapshot_day").agg(
        expr("bool_or(is_found) AS is_found")
    )
    return (
        daily_results.filter("NOT is_found")
        .groupBy("ad_id")
        .agg(expr("collect_list(snapshot_day) AS gone_days"))
    )


def _listings(
    history: DataFrame, snapshots: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return each ad listing with the date of the ad's next listing and the confirmed deletions in between.

    A stored open version is treated as the ad's earliest listing; only those rows have a ``valid_from``.
    """
    stored = history.filter("valid_to IS NULL").selectExpr(
        "* EXCEPT (valid_to)", "CAST(NULL AS DATE) AS snapshot_day"
    )
    listings = union_all([snapshots, stored]).selectExpr(
        "*", f"lead(snapshot_day) {_AD_WINDOW} AS next_day"
    )
    joined = listings.join(deletions, "ad_id", "left")
    return joined.withColumn(
        "gone_days", expr(f"filter(gone_days, day -> {_in_gap('day')})")
    )


def _close_ads_on_trusted_days(
    listings: DataFrame, min_coverage: Fraction
) -> tuple[DataFrame, list[SnapshotCoverage]]:
    """Add ``closed_on``, the first trusted day after a listing with a confirmed deletion, and report daily coverage.

    A day is trusted if it meets ``min_coverage``, which depends on the ads closed before it. All days start
    as trusted, and those below the threshold are excluded iteratively until none of them closes an ad.
    Excluding a day only leaves more ads open, so exclusions are never reversed. Usually converges in two passes.
    """
    untrusted: list[date] = []
    while True:
        result = listings.selectExpr(
            "*",
            f"array_min(array_except(gone_days, {_day_array(untrusted)})) AS closed_on",
        )
        events = result.selectExpr("""stack(2,
                snapshot_day, 'listed',
                coalesce(closed_on, next_day), IF(closed_on IS NULL, 'relisted', 'closed')
            ) AS (day, move)""").filter("day IS NOT NULL OR move = 'listed'")
        count_exprs = (
            expr(f"count_if(move = '{event}') AS {event}")
            for event in ("listed", "relisted", "closed")
        )
        daily_counts = sorted(
            events.groupBy("day").agg(*count_exprs).collect(),
            key=lambda row: row.day or date.min,
        )

        coverage, newly_untrusted, open_count = [], [], 0
        for row in daily_counts:
            open_count += row.listed - row.relisted
            is_trusted = row.listed > 0 and row.listed >= min_coverage * open_count
            if row.day and row.listed:
                coverage.append(
                    SnapshotCoverage(row.day, row.listed, open_count, is_trusted)
                )
            if row.closed and not is_trusted:
                newly_untrusted.append(row.day)
            open_count -= row.closed
        if not newly_untrusted:
            return result, coverage
        untrusted += newly_untrusted


def _in_gap(day_col: str) -> str:
    return f"(snapshot_day IS NULL OR {day_col} > snapshot_day) AND (next_day IS NULL OR {day_col} < next_day)"


def _day_array(days: list[date]) -> str:
    return f"CAST(array({', '.join(map(sql_literal, days))}) AS ARRAY<DATE>)"


def roll_back_history(history: DataFrame, journal: DataFrame, day: date) -> DataFrame:
    """Reconstruct the history as it was before the snapshots from ``day`` onward were applied."""
    before = f"< {sql_literal(day)}"
    latest_entries = get_first_per_group(
        journal.filter(f"changed_on {before}"), ["ad_id"], [desc("changed_on")]
    )
    open_at_cutoff = history.filter(
        f"valid_from {before} AND (valid_to {before}) IS NOT TRUE"
    ).drop(*IN_PLACE_FIELDS)
    # Drop ads with no earlier journal entry: they were first listed later, although their first version is backdated.
    reopened = open_at_cutoff.join(latest_entries, "ad_id").withColumn(
        "valid_to", lit(None).cast("date")
    )
    return history.filter(f"valid_to {before}").unionByName(
        reopened.select(history.columns)
    )


def diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each version in either history as 'added', 'removed', 'changed' or 'same', and add ``old_valid_to``.

    The remaining columns come from ``after``, or from ``before`` for removed versions.
    """
    keys = ["ad_id", "valid_from"]
    fields = after.drop(*keys).columns
    old, new = (
        df.select(*keys, struct(*fields).alias(side))
        for df, side in ((before, "old"), (after, "new"))
    )
    kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old <=> new THEN 'same' END"
    joined = old.join(new, keys, "full").withColumn("shown", coalesce("new", "old"))
    return joined.selectExpr(
        *keys,
        f"nvl({kind}, 'changed') AS change_kind",
        "old.valid_to old_valid_to",
        "shown.*",
    )


def get_latest_versions(creatives: DataFrame) -> DataFrame:
    """Return each ad's open version, or its last version if the ad was deleted."""
    return get_first_per_group(
        creatives, ["ad_id"], [desc_nulls_first("valid_to"), desc("valid_from")]
    )


def build_title_history(creatives: DataFrame) -> DataFrame:
    """Build a newline-separated label of each ad's titles. If there are several, past ones include their date range."""
    ranges = (
        creatives.filter("title IS NOT NULL")
        .groupBy("ad_id", "title")
        .agg(
            expr("min(valid_from) AS since"),
            expr("IF(bool_or(valid_to IS NULL), NULL, max(valid_to)) AS until"),
        )
    )
    ad_titles = ranges.groupBy("ad_id").agg(
        expr("sort_array(collect_list(struct(since, title, until))) AS titles")
    )
    dated_title = "concat(t.title, ' [', date_format(t.since, 'dd.MM.yy'), '—', date_format(t.until, 'dd.MM.yy'), ']')"
    labels = f"transform(titles, t -> IF(t.until IS NULL OR size(titles) = 1, t.title, {dated_title}))"
    return ad_titles.selectExpr(
        "ad_id",
        f"array_join({labels}, char(10)) AS title_history",
        "CAST(size(titles) AS BIGINT) AS title_count",
    )


def attach_titles(
    rows: DataFrame,
    titles: DataFrame,
    side: str,
    ad_id: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add the ad's full title history as ``<side>_ad_title``, using the SQL expression ``ad_id`` as the join key."""
    labels = titles.selectExpr(
        "CAST(ad_id AS STRING) AS ad_id", f"title_history AS {side}_ad_title"
    )
    return lookup(rows, labels, {"ad_id": ad_id}, spread_by=spread_by)


def join_creative_at_click(visits: DataFrame, creatives: DataFrame) -> DataFrame:
    """Join each visit that has a ``last_ad_id`` to the creative version valid on its ``visit_day``."""
    clicks = visits.filter("last_ad_id IS NOT NULL").withColumnRenamed(
        "last_ad_id", "ad_id"
    )
    versions = creatives.selectExpr(
        "CAST(ad_id AS STRING) AS ad_id",
        "valid_from",
        "valid_to",
        "title",
        "body",
        "image_hash",
    )
    return lookup(clicks, versions, ["ad_id"], where=is_valid_on("visit_day")).drop(
        "valid_to"
    )


def is_valid_on(day_col: str) -> str:
    """Return a SQL predicate for whether a version was valid on the date in ``day_col``."""
    return f"valid_from <= {day_col} AND (valid_to IS NULL OR {day_col} < valid_to)"
