"""Join-based graph algorithms whose iteration count grows logarithmically with the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots themselves get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither step increases the edge count or collects a node's adjacency list.

    Args:
        edges: Columns ``high`` and ``low``, where ``high`` is the larger endpoint.
    """
    edges = stage(edges.selectExpr("high", "low", "true AS moved"))
    while not edges.filter("moved").isEmpty():
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), {"high": "low"})
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), ["high"])
    relinked = joined.selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return relinked.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``; both are null if it never reaches a root.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. Depths under a
    root are contiguous, so once an iteration resolves no node, the rest are in a cycle or lead into one.

    Args:
        parents: One row per ``node``. Its ``parent`` is another row's node, or null.
    """
    pointers = stage(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS ahead",
            "IF(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS done",
        )
    )
    resolved = []
    while not (newly_resolved := pointers.filter("done")).isEmpty():
        targets = union_all([pointers, *resolved]).toDF(
            "ahead", "further", "more", "at_root"
        )
        resolved.append(newly_resolved)
        joined = lookup(pointers.filter("NOT done"), targets, ["ahead"], how="inner")
        pointers = stage(
            joined.selectExpr(
                "node", "further AS ahead", "steps + more AS steps", "at_root AS done"
            )
        )
    all_pointers = union_all([pointers, *resolved])
    return all_pointers.selectExpr(
        "node", "IF(done, ahead, NULL) AS root", "IF(done, steps, NULL) AS depth"
    )
