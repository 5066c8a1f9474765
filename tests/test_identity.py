"""Tests for incremental identity pair collection and account graph traversal."""

import random
from datetime import date

from tests.sql_results import assert_same_rows, rows_of
from touchledger.operators.graphs import connected_components, find_roots
from touchledger.operators.identity import sightings
from touchledger.sources.scratch import create_literal_df


def make_identity_observations(spark, **days_by_client: tuple[int, int]):
    """Build observations of one account from each client ID's (seen, arrived) days in November 2025."""
    rows = [
        {
            "client_id": client,
            "account_id": "A",
            "seen_day": date(2025, 11, seen),
            "arrived_day": date(2025, 11, arrived),
        }
        for client, (seen, arrived) in days_by_client.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "client_id string, account_id string, seen_day date, arrived_day date",
    )


def read_identity_pairs(warehouse) -> list[tuple]:
    return sorted(
        (row.client_id, row.added_on.day, row.added_by)
        for row in warehouse.read("identity_pairs").collect()
    )


def test_long_chains_and_large_stars_are_single_components(spark):
    nodes = random.Random(0).sample(range(10_000), 900)
    chain, star = nodes[:600], nodes[600:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = create_literal_df(
        spark,
        [{"high": max(edge), "low": min(edge)} for edge in edges],
        "high int, low int",
    )
    expected = [
        {"node": node, "root": min(group)}
        for group in (chain, star)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_find_roots_resolves_long_chain_and_returns_null_for_paths_into_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        1000: 1004,
        2000: 2000,
    }
    parents |= {node: node - 1 for node in range(1001, 1400)}
    rows = [{"node": node, "parent": parent} for node, parent in parents.items()]
    results = rows_of(
        find_roots(create_literal_df(spark, rows, "node int, parent int"))
    )
    assert len(results) == len(parents)
    for row in results:
        assert (row["root"], row["depth"]) == (
            (0, row["node"]) if row["node"] < 300 else (None, None)
        )
