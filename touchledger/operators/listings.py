"""Flatten the ad platform's paginated ad and image listings into tables.

A listing with a failed page is incomplete, so its entire snapshot day is skipped. Otherwise, every ad on
the missing page would appear to have been deleted.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    desc,
    from_json,
    json_object_keys,
    lit,
)

from touchledger.functions.dates import collect_distinct_days, on_days
from touchledger.operators.maintenance import get_first_per_group

log = logging.getLogger(__name__)

TEXT_FIELDS = ("title", "title2", "body", "href", "display_url_path", "image_hash")

# Maps image fields in the platform's response to column names.
IMAGE_FIELDS = {
    "AdImageHash": "image_hash",
    "Name": "image_name",
    "Type": "image_type",
    "Subtype": "image_subtype",
    "OriginalUrl": "original_url",
    "PreviewUrl": "preview_url",
}
IMAGE_SCHEMA = (
    ", ".join(f"{column} string" for column in IMAGE_FIELDS.values())
    + ", listed_on date"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def find_failed_days(
    requests: DataFrame, failure_condition: Column | str = "error_code IS NOT NULL"
) -> list[date]:
    """Return the sorted snapshot days with at least one failed request."""
    return sorted(
        collect_distinct_days(requests.filter(failure_condition), "snapshot_day")
    )


def flatten_ads(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot day and ad, reading only the payload fields for the ad's type."""
    complete_pages = _exclude_days(pages, find_failed_days(pages), "ad")
    exploded = complete_pages.selectExpr(
        "snapshot_day", "page_id", "posexplode(ads) AS (position, ad)"
    )
    text_exprs = {
        name: f"IF(ad.ad_type = 'TEXT_AD', ad.text_ad.{name}, NULL)"
        for name in TEXT_FIELDS
    }
    text_exprs["body"] = (
        f"IF(ad.ad_type = 'DYNAMIC_TEXT_AD', ad.dynamic_text_ad.body, {text_exprs['body']})"
    )
    ads = exploded.filter("ad.ad_id IS NOT NULL").selectExpr(
        "page_id",
        "position",
        "snapshot_day",
        *(
            f"ad.{name}"
            for name in ("ad_id", "campaign_id", "ad_group_id", "ad_state", "status")
        ),
        "nullif(ad.ad_type, '') AS ad_type",
        *(f"nullif({expr}, '') AS {name}" for name, expr in text_exprs.items()),
    )
    return get_first_per_group(
        ads, ["snapshot_day", "ad_id"], ["page_id", "position"]
    ).drop("page_id", "position")


def flatten_images(pages: DataFrame) -> DataFrame:
    """Return every image record from complete listings, with its ``snapshot_day``, ``page_id`` and ``position``."""
    complete_pages = _exclude_days(
        pages, find_failed_days(pages, ~_is_success("body")), "image"
    )
    # Extract items as strings first so that one malformed item does not invalidate the whole page.
    items_expr = (
        "from_json(body, 'result struct<AdImages: array<string>>').result.AdImages"
    )
    item_schema = ", ".join(f"{field} string" for field in IMAGE_FIELDS)
    return (
        complete_pages.selectExpr(
            "snapshot_day", "page_id", f"posexplode({items_expr}) AS (position, item)"
        )
        .selectExpr(
            "snapshot_day",
            "page_id",
            "position",
            f"inline(array(from_json(item, '{item_schema}')))",
        )
        .withColumnsRenamed(IMAGE_FIELDS)
        .filter("image_hash IS NOT NULL")
    )


def get_latest_images(images: DataFrame) -> DataFrame:
    """Return the first record from each image hash's latest snapshot, with the snapshot day as ``listed_on``."""
    latest = get_first_per_group(
        images, ["image_hash"], [desc("snapshot_day"), "page_id", "position"]
    )
    return latest.selectExpr(*IMAGE_FIELDS.values(), "snapshot_day AS listed_on")


def _is_success(body_col: str) -> Column:
    """Check that the response body is exactly one JSON object and has no ``error`` key."""
    # Spark stops parsing after the first value, so wrap the body in an array to detect trailing content.
    parsed_array = from_json(
        F.expr(f"concat('[', {body_col}, ', 0]')"), "array<string>", _STRICT_JSON
    )
    has_error = array_contains(json_object_keys(body_col), "error")
    return coalesce((array_size(parsed_array) == 2) & ~has_error, lit(False))


def _exclude_days(pages: DataFrame, days: list[date], listing_type: str) -> DataFrame:
    for day in days:
        log.warning(
            "The %s listing of %s has a failed page and is skipped", listing_type, day
        )
    return pages.filter(~on_days("snapshot_day", days))
