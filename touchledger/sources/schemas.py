"""Explicit schemas for all landed feeds. Types are never inferred from data."""

# Each visit has two sets of traffic source fields, prefixed for last-touch and first-touch attribution.
ATTRIBUTION_SIDES = ("last", "first")
TRAFFIC_SOURCE_FIELDS = (
    "traffic_type",
    "ref_domain",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "platform_type",
    "targeting",
    "click_campaign_id",
    "click_campaign_name",
    "banner_id",
    "banner_name",
)
VISIT_FIELDS = (
    "visit_id",
    "date_time",
    "client_id",
    "user_hash",
    "ref_from",
    "page_views",
    "duration",
    "is_new_client",
    "bounce",
    "device",
    "time_zone",
    "cookies_on",
    "scripts_on",
    "country",
    "city",
    "browser",
    "browser_language",
    "os_name",
    "start_url",
    "hit_ids",
    "goal_ids",
    "goal_times",
    *(
        f"{prefix}_{field}"
        for prefix in ATTRIBUTION_SIDES
        for field in TRAFFIC_SOURCE_FIELDS
    ),
)
HIT_FIELDS = ("hit_id", "date_time", "is_page_view", "not_bounce")

_PLACEMENT_FIELDS = ("report_date", "campaign_id", "campaign_name", "ad_group_name")
_AD_METRIC_FIELDS = ("impressions", "click_count", "cost_micros")
AD_COST_FIELDS = (*_PLACEMENT_FIELDS, "ad_id", *_AD_METRIC_FIELDS)
KEYWORD_COST_FIELDS = (
    *_PLACEMENT_FIELDS,
    "criterion",
    "criterion_type",
    *_AD_METRIC_FIELDS,
)


def build_export_schema(fields: tuple[str, ...]) -> str:
    """Build the DDL schema for an export: load metadata columns followed by ``fields`` as strings."""
    return ", ".join(
        ["load_seq bigint", "export_day date", *(f"{field} string" for field in fields)]
    )


FEED_SCHEMAS = {
    "tracker_visits": build_export_schema(VISIT_FIELDS),
    "tracker_hits": build_export_schema(HIT_FIELDS),
    "ad_cost_reports": build_export_schema(AD_COST_FIELDS),
    "keyword_cost_reports": build_export_schema(KEYWORD_COST_FIELDS),
    "visitor_params": "client_id string, param_key string, param_value string, seen_day date, arrived_day date",
    "user_docs": """
        account_id string, created_at timestamp_ntz, platform string, referrer string,
        affiliate_settings struct<ref_code: string>""",
    "payment_docs": """
        payment_id string, dump_day date, account_id string, amount double, status string, provider string,
        created_at timestamp_ntz""",
    "ad_pages": """
        page_id bigint, snapshot_day date, error_code int,
        ads array<struct<
            ad_id: bigint, campaign_id: bigint, ad_group_id: bigint, ad_state: string, status: string, ad_type: string,
            text_ad: struct<
                title: string, title2: string, body: string, href: string, display_url_path: string, image_hash: string
            >,
            dynamic_text_ad: struct<body: string>
        >>""",
    "ad_lookups": """
        lookup_id bigint, snapshot_day date, error_code int, asked_ids array<bigint>, found_ids array<bigint>""",
    "image_pages": "page_id bigint, snapshot_day date, body string",
    "channel_rules": """
        priority bigint, channel string, needs_referrer boolean, utm_source string, utm_medium string, utm_term string,
        platform_type string, ref_domain string, traffic_type string, country string, browser_language string""",
    "loader_logs": "log_id string, line_no bigint, line_text string",
}

# Delivery date column for each feed that has one.
DELIVERY_DAY_COLUMNS = {
    "tracker_visits": "export_day",
    "tracker_hits": "export_day",
    "ad_cost_reports": "export_day",
    "keyword_cost_reports": "export_day",
    "visitor_params": "arrived_day",
    "payment_docs": "dump_day",
    "ad_pages": "snapshot_day",
    "ad_lookups": "snapshot_day",
    "image_pages": "snapshot_day",
}
