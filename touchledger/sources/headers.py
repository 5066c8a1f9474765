"""Mapping from tracker and ad platform export headers to column names."""

import re

# Header fields whose column name is not a plain snake_case conversion.
_COLUMN_NAME_OVERRIDES = {
    "visitID": "visit_id",
    "watchID": "hit_id",
    "watchIDs": "hit_ids",
    "isNewUser": "is_new_client",
    "visitDuration": "duration",
    "regionCountry": "country",
    "regionCity": "city",
    "counterUserIDHash": "user_hash",
    "goalsID": "goal_ids",
    "goalsDateTime": "goal_times",
    "from": "ref_from",
    "clientTimeZone": "time_zone",
    "deviceCategory": "device",
    "operatingSystem": "os_name",
    "cookieEnabled": "cookies_on",
    "javascriptEnabled": "scripts_on",
    "TrafficSource": "traffic_type",
    "ReferalSource": "ref_domain",
    "DirectPlatformType": "platform_type",
    "DirectPhraseOrCond": "targeting",
    "DirectClickOrder": "click_campaign_id",
    "DirectClickOrderName": "click_campaign_name",
    "DirectClickBanner": "banner_id",
    "DirectClickBannerName": "banner_name",
    "Date": "report_date",
    "Clicks": "click_count",
    "Cost": "cost_micros",
}

_HEADER_FIELD_PATTERN = re.compile(
    r"(?s)(?:ym:\w+:)?(?:cross_device_(?P<side>last_significant|last|first))?(?P<name>.*)"
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(
    r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
)


def to_column_name(header_field: str) -> str:
    """The column for a header field: ``ym:s:cross_device_lastUTMSource`` becomes ``last_utm_source``.

    A field that already carries its column's name stays as it is.
    """
    attribution_prefix, name = _HEADER_FIELD_PATTERN.fullmatch(header_field).group(
        "side", "name"
    )
    column = (
        _COLUMN_NAME_OVERRIDES.get(name)
        or _CAMEL_CASE_BOUNDARY_PATTERN.sub("_", name).lower()
    )
    return f"{attribution_prefix}_{column}" if attribution_prefix else column
