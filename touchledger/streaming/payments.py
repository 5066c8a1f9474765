"""A stream that tracks failed payments with no successful retry as payments and status changes arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from touchledger.operators.accounts import flag_payments, flatten_payments
from touchledger.operators.maintenance import get_first_per_group, union_all
from touchledger.settings import Settings
from touchledger.sources.scratch import stage
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming.runner import Stream
from touchledger.streaming.state import KeyedTable

_PAYMENT_SCHEMA = "payment_id string, account_id string, status string, amount double, created_local timestamp_ntz"
_PAYMENT_STATES_TABLE = KeyedTable(
    "payment_states", "account_id", f"{_PAYMENT_SCHEMA}, dump_day date"
)
_PAYMENT_ACCOUNTS_TABLE = KeyedTable(
    "payment_accounts", "payment_id", "payment_id string, account_id string"
)
_FAILED_PAYMENTS_TABLE = KeyedTable("failed_payments", "account_id", _PAYMENT_SCHEMA)


def build_failed_payments_stream(settings: Settings) -> Stream:
    """Build the stream that maintains ``failed_payments``, using the UTC offset and retry window in ``settings``."""
    return Stream(
        "payment_docs",
        _FAILED_PAYMENTS_TABLE,
        partial(_upsert_payments, settings=settings),
    )


def _upsert_payments(
    warehouse: Warehouse, documents: DataFrame, settings: Settings
) -> None:
    """Upsert the documents into ``payment_states`` and recompute failures for the affected accounts.

    A late approval therefore clears a failure, and a reversed approval restores it. If a payment
    moves to another account, both accounts are recomputed.
    """
    incoming = flatten_payments(documents, settings.utc_offset_hours, "dump_day")
    affected_accounts = stage(
        union_all([incoming, _PAYMENT_ACCOUNTS_TABLE.rows_of(warehouse, incoming)])
        .select("account_id")
        .distinct()
    )
    combined_states = union_all(
        [_PAYMENT_STATES_TABLE.rows_of(warehouse, affected_accounts), incoming]
    )
    latest_states = stage(
        get_first_per_group(combined_states, ["payment_id"], [desc("dump_day")])
    )
    failures = flag_payments(latest_states, settings.retry_window).filter(
        "outcome = 'failed'"
    )
    with warehouse.change() as change:
        _PAYMENT_ACCOUNTS_TABLE.replace(warehouse, change, latest_states, latest_states)
        _PAYMENT_STATES_TABLE.replace(
            warehouse, change, affected_accounts, latest_states
        )
        _FAILED_PAYMENTS_TABLE.replace(warehouse, change, affected_accounts, failures)
