"""Streaming identity resolution: updates each browser's unified user as sign-in events arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.jobs.identity import PAIR_KEY
from touchledger.operators.identity import resolve_client_identity, sightings
from touchledger.operators.maintenance import union_all
from touchledger.sources.scratch import stage
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.runner import Stream
from touchledger.streaming.state import KeyedTable

_SEEN_RANGE_SCHEMA = "first_seen_day date, last_seen_day date"
_BROWSER_ACCOUNTS_TABLE = KeyedTable(
    "browser_accounts",
    "client_id",
    f"client_id string, account_id string, {_SEEN_RANGE_SCHEMA}",
)
_BROWSER_USERS_TABLE = KeyedTable(
    "browser_users",
    "client_id",
    f"client_id string, uid string, account_count bigint, {_SEEN_RANGE_SCHEMA}",
)


def build_identity_stream(first_day: date, last_day: date = date.max) -> Stream:
    """Build the identity stream for sign-in events from ``first_day`` through ``last_day``, inclusive."""
    return Stream(
        "visitor_params",
        _BROWSER_USERS_TABLE,
        partial(_upsert_identities, first_day=first_day, last_day=last_day),
    )


def _upsert_identities(
    warehouse: Warehouse, parameters: DataFrame, first_day: date, last_day: date
) -> None:
    """Upsert the batch's browser-account pairs into ``browser_accounts`` and its browsers into ``browser_users``."""
    batch_pairs = sightings(parameters, first_day, last_day).selectExpr(
        *PAIR_KEY, "seen_day AS first_seen_day", "seen_day AS last_seen_day"
    )
    seen_range_aggs = expr("min(first_seen_day) AS first_seen_day"), expr(
        "max(last_seen_day) AS last_seen_day"
    )
    pairs = stage(
        union_all(
            [_BROWSER_ACCOUNTS_TABLE.rows_of(warehouse, batch_pairs), batch_pairs]
        )
        .groupBy(*PAIR_KEY)
        .agg(*seen_range_aggs)
    )
    users = resolve_client_identity(pairs).join(
        pairs.groupBy("client_id").agg(*seen_range_aggs), "client_id"
    )
    with warehouse.change() as change:
        _BROWSER_ACCOUNTS_TABLE.replace(warehouse, change, batch_pairs, pairs)
        _BROWSER_USERS_TABLE.replace(warehouse, change, batch_pairs, users)
