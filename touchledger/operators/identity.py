"""Cross-browser identity resolution based on signed-in accounts.

A unified user id, ``uid``, concatenates a browser's account ids, so it can be very long for a public
terminal. Shuffles and distinct counts use ``user_key`` instead, a compact surrogate key for the uid.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from touchledger.functions.dates import sql_literal, in_date_range
from touchledger.operators.graphs import connected_components
from touchledger.operators.joins import lookup
from touchledger.sources.scratch import stage

# The visitor parameter in which the site reports the signed-in account.
ACCOUNT_PARAMETER = "UserID"


def sightings(visitor_params: DataFrame, first_day: date, run_day: date) -> DataFrame:
    """Extract the browser-account pairs seen in the date range and received by ``run_day``."""
    return (
        visitor_params.filter(
            f"param_key = '{ACCOUNT_PARAMETER}' AND client_id != '' AND param_value != ''"
        )
        .filter(in_date_range("seen_day", first_day, run_day))
        .filter(f"arrived_day <= {sql_literal(run_day)}")
        .selectExpr("client_id", "param_value AS account_id", "seen_day", "arrived_day")
    )


def user_key(uid_expr: str) -> Column:
    """Return a key of at most 65 characters, hashing long uids. Hashed keys are longer than any unhashed uid."""
    return expr(
        f"IF({_is_long_uid(uid_expr)}, concat('#', sha2({uid_expr}, 256)), {uid_expr})"
    )


def _is_long_uid(uid_expr: str) -> str:
    return f"octet_length({uid_expr}) > 64"


def resolve_client_identity(sign_ins: DataFrame) -> DataFrame:
    """Return one row per signed-in browser, with its ``uid``, ``account_count`` and ``user_key``.

    Linking is limited to one hop. Linking transitively through shared browsers would let one public
    terminal merge all its visitors into a single user.
    """
    return _resolve_clients(sign_ins).drop("accounts")


def get_identity_members(sign_ins: DataFrame) -> DataFrame:
    """Return one row per (``uid``, ``account_id``), so that joins do not duplicate payments across devices."""
    households = (
        _resolve_clients(sign_ins)
        .groupBy("accounts")
        .agg(expr("count(*) AS client_count"))
    )
    return households.selectExpr(
        "array_join(accounts, '|') AS uid",
        "explode(accounts) AS account_id",
        "client_count",
    )


def get_member_keys(sign_ins: DataFrame) -> DataFrame:
    """Return the ``get_identity_members`` bridge table in compact form: (``user_key``, ``account_id``)."""
    return (
        _resolve_clients(sign_ins)
        .selectExpr("user_key", "explode(accounts) AS account_id")
        .distinct()
    )


def _resolve_clients(sign_ins: DataFrame) -> DataFrame:
    clients = sign_ins.groupBy("client_id").agg(
        expr("sort_array(collect_set(account_id)) AS accounts")
    )
    with_uid = clients.selectExpr(
        "*",
        "array_join(accounts, '|') AS uid",
        "bigint(size(accounts)) AS account_count",
    )
    return with_uid.withColumn("user_key", user_key("uid"))


def identify_visits(visits: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``user_key`` and ``uid_source`` from sign-ins, falling back to the tracker's user hash, then the client id.

    ``long_uid`` preserves anonymous uids that are long enough to be hashed, for use by ``restore_uids``.
    """
    joined = lookup(visits, clients.drop("uid"), ["client_id"], spread_by="visit_id")
    anonymous_uid = "coalesce(concat('h_', user_hash), concat('c_', client_id))"
    uid_source = """CASE
        WHEN account_count > 1 THEN 'household'
        WHEN account_count = 1 THEN 'account'
        WHEN user_hash IS NOT NULL THEN 'hash'
        ELSE 'client_id'
    END"""
    identity_cols = {
        "long_uid": expr(
            f"IF(user_key IS NULL AND {_is_long_uid(anonymous_uid)}, {anonymous_uid}, NULL)"
        ),
        "user_key": coalesce("user_key", user_key(anonymous_uid)),
        "uid_source": expr(uid_source),
    }
    return joined.withColumns(identity_cols).drop("account_count")


def get_long_uids(clients: DataFrame) -> DataFrame:
    """Return the distinct (``user_key``, ``uid``) pairs for uids long enough to be hashed."""
    return clients.filter(_is_long_uid("uid")).select("user_key", "uid").distinct()


def restore_uids(visits: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``uid`` to identified visits. Most uids equal their key, so only the few hashed ones are looked up."""
    hashed_key = f"IF({_is_long_uid('user_key')}, user_key, NULL)"
    joined = lookup(
        visits, get_long_uids(clients), {"user_key": hashed_key}, spread_by="visit_id"
    )
    return joined.withColumn("uid", coalesce("uid", "long_uid", "user_key"))


def find_identity_components(sign_ins: DataFrame) -> DataFrame:
    """Find the connected components of accounts linked by shared browsers, and compute their sizes.

    A component with multiple uids is split by one-hop identity resolution. Each browser is represented by
    its minimum account id, so a browser with n accounts yields n - 1 edges instead of one per pair.
    """
    clients = stage(
        _resolve_clients(sign_ins).selectExpr(
            "user_key", "accounts", "accounts[0] AS low"
        )
    )
    members = clients.selectExpr("user_key", "low", "explode(accounts) AS account_id")
    roots = connected_components(
        members.filter("account_id != low")
        .selectExpr("account_id AS high", "low")
        .distinct()
    )
    component_members = lookup(members, roots, {"node": "account_id"}).selectExpr(
        "account_id",
        "coalesce(root, account_id) AS component_id",
        "IF(account_id = low, user_key, NULL) AS client_user",
    )
    component_sizes = component_members.groupBy("component_id").agg(
        expr("count(DISTINCT account_id) AS account_count"),
        expr("count(client_user) AS client_count"),
        expr("count(DISTINCT client_user) AS uid_count"),
    )
    return lookup(
        component_members.select("account_id", "component_id").distinct(),
        component_sizes,
        ["component_id"],
    )
