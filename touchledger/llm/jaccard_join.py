"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two similar documents share at least one of their first few shingles,
the prefix. Extending both prefixes by ``level - 1`` guarantees an overlap of at least ``level``. Each document uses
the level that minimises the estimated total cost of scanning posting lists and verifying candidates.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from touchledger.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from touchledger.llm.blocks import TextBlocks, FeatureCounts, Features
from touchledger.llm.frames import KeyedFrame, as_ratio, with_optimizer_barrier, stage
from touchledger.llm.texts import TextBuffer, mix64, rabin_karp
from touchledger.operators.graphs import connected_components
from touchledger.operators.joins import lookup, range_join
from touchledger.operators.maintenance import get_first_per_group

MAX_PREFIX_LEVEL = 8
# Joining one posting list entry costs about as much as comparing this many shingles during verification.
SHINGLES_PER_LIST_ENTRY = 20

_SETS_SCHEMA = "key long, size long, digest long, second_digest long, level long, unique long, shared array<long>"
_DIGEST_COLUMNS = ["digest", "second_digest"]
_ENTRY_COLUMNS = ["key", "size", "level", "unique", "position"]


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A null or blank text has no shingles and never matches. Shingles are compared by
    64-bit hash. Identical sets are deduplicated before the join and represented by their first document.

    Every input row is a separate document, even if its id is null or duplicated. Null ids sort last, and rows with
    the same id are ordered by the hash of their text. The constructor computes and materialises the shingle sets.
    Long texts are not truncated. Ids must be integers.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self._ratio = as_ratio(threshold)
        self._corpus = KeyedFrame(docs_df, id=id_col, text=text_col)
        blocks = TextBlocks(self._corpus.rows.select("key", "text"))
        build_signatures = partial(_build_set_signatures, shingle_words, self._ratio)
        self._sets = stage(
            blocks.with_counts(
                partial(_extract_shingle_features, shingle_words),
                build_signatures,
                _SETS_SCHEMA,
            )
        )
        self._distinct = stage(
            get_first_per_group(
                self._sets.filter("size(shared) > 0"), _DIGEST_COLUMNS, ["key"]
            )
        )

    def groups(self) -> DataFrame:
        """Assign each document to its connected component in the similarity graph.

        The first pass compares documents with the leaders of their posting lists, which connects most of a large
        component using a few edges per member. The second pass verifies all candidate pairs not yet connected.

        Returns:
            The input columns plus ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``
            (true for the component's first row). These overwrite any input columns with the same names.
        """
        prefixes_df = self._prefixes()
        initial_roots_df = connected_components(
            self._links(self._leader_candidates(prefixes_df))
        )
        clustered_df = lookup(
            prefixes_df, initial_roots_df, {"node": "key"}
        ).withColumn("part", coalesce("root", "key"))
        new_edges_df = stage(
            self._links(self._candidates_across_parts(clustered_df)).select(
                "high", "low"
            )
        )
        roots_df = (
            initial_roots_df
            if new_edges_df.isEmpty()
            else connected_components(new_edges_df.union(initial_roots_df))
        )

        set_roots_df = lookup(self._distinct, roots_df, {"node": "key"}).selectExpr(
            *_DIGEST_COLUMNS, "coalesce(root, key) AS root"
        )
        members_df = lookup(self._sets, set_roots_df, _DIGEST_COLUMNS).selectExpr(
            "key", "size", "coalesce(root, key) AS component"
        )
        members_df = self._corpus.keys_to_ids(
            members_df.withColumn("kept", expr("key = component")), "component"
        )
        output_exprs = {
            "n_shingles": "size",
            "component_id": "component",
            "kept": "kept",
        }
        return self._corpus.restore(
            lookup(self._corpus.rows, members_df, ["key"]), output_exprs
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets as ``low_id``, ``high_id`` and ``jaccard``.

        Each set is identified by its first document. Unlike ``groups``, this is quadratic in the size of a
        near-duplicate cluster; the work is distributed across tiles.
        """
        edges_df = self._links(
            self._candidates_across_parts(
                self._prefixes().withColumn("part", col("key"))
            )
        )
        id_pairs_df = self._corpus.keys_to_ids(
            self._corpus.keys_to_ids(edges_df, "low"), "high"
        )
        return id_pairs_df.selectExpr("low AS low_id", "high AS high_id", "jaccard")

    def _suffices(self, overlap_sql: str, total_size_sql: str) -> str:
        """Build a SQL predicate that checks whether an overlap meets the threshold, given the sum of both set sizes."""
        return f"({overlap_sql}) * {sum(self._ratio.as_integer_ratio())}L >= ({total_size_sql}) * {self._ratio.numerator}"

    def _slack(self) -> str:
        """Build a SQL expression for the maximum number of a set's shingles that can be missing from a matching set."""
        return f"size * {self._ratio.denominator - self._ratio.numerator} DIV {self._ratio.denominator}"

    def _prefixes(self) -> DataFrame:
        prefix_sql = (
            f"slice(shared, 1, int({self._slack()} + level - unique)) AS prefix"
        )
        return self._distinct.selectExpr("key", "size", "level", "unique", prefix_sql)

    def _leader_candidates(self, prefixes_df: DataFrame) -> DataFrame:
        """Pair documents with their posting list leaders, keeping pairs that occur in at least ``level`` lists.

        A list's leader is the document in which the shingle has the lowest position.
        """
        postings_df = _entries(prefixes_df)
        leader_expr = F.min(struct("position", "key", "size", "level", "unique")).alias(
            "leader"
        )
        list_stats_df = (
            postings_df.groupBy("shingle")
            .agg(leader_expr, expr("count(*) AS length"))
            .filter("length > 1")
        )
        leaders_df = list_stats_df.selectExpr(
            "shingle", *(f"leader.{name} AS other_{name}" for name in _ENTRY_COLUMNS)
        )
        size_filter = self._suffices(
            "least(size - unique, other_size - other_unique)", "size + other_size"
        )
        matches_df = lookup(
            postings_df,
            leaders_df,
            ["shingle"],
            how="inner",
            where=f"key != other_key AND {size_filter}",
        )
        pairs_df = _to_candidate_pairs(matches_df)
        return pairs_df.groupBy(*pairs_df.columns).count().filter("count >= level")

    def _candidates_across_parts(self, prefixes_df: DataFrame) -> DataFrame:
        """Return all cross-component pairs whose prefix overlap is at least the lower of their two levels."""
        pairs_df = _to_candidate_pairs(
            self._first_matches(
                _entries(prefixes_df).filter(f"position <= {self._slack()}")
            )
        ).distinct()
        return _with_overlap(pairs_df, self._prefixes(), "prefix").filter(
            "overlap >= level"
        )

    def _first_matches(self, postings_df: DataFrame) -> DataFrame:
        """Self-join each posting list, keeping pairs that could match if this is their rarest shared shingle.

        At least one side is outside the list's largest component, so pairs within that component are never generated.
        """
        component_counts = (
            postings_df.groupBy("shingle", "part").count().groupBy("shingle")
        )
        list_stats_df = component_counts.agg(
            expr("max(struct(count, part)).part AS largest"), expr("count(*) AS parts")
        )
        multi_component_df = stage(
            lookup(
                postings_df,
                list_stats_df.filter("parts > 1").drop("parts"),
                ["shingle"],
                how="inner",
            )
        )
        smaller_sets_df = multi_component_df.filter(
            self._suffices("size - position", "2 * size")
        )
        left_df = smaller_sets_df.selectExpr(
            "xxhash64(shingle, part = largest) AS list", "part", *_ENTRY_COLUMNS
        )
        probe_flags_sql = "IF(part = largest, array(false), array(false, true))"
        right_df = multi_component_df.selectExpr(
            "*", f"explode({probe_flags_sql}) AS inside"
        ).selectExpr(
            "xxhash64(shingle, inside) AS list",
            *(f"{name} AS other_{name}" for name in ("part", *_ENTRY_COLUMNS)),
        )
        order_filter = "(size < other_size OR size = other_size AND key < other_key)"
        position_filter = self._suffices(
            "least(size - position, other_size - other_position)", "size + other_size"
        )
        return range_join(
            left_df,
            right_df,
            "list",
            expr(f"part != other_part AND {order_filter} AND {position_filter}"),
            fineness=4,
        )

    def _links(self, candidates_df: DataFrame) -> DataFrame:
        verified_df = _with_overlap(candidates_df, self._distinct, "shared").filter(
            self._suffices("overlap", "sizes")
        )
        return verified_df.selectExpr(
            "high", "low", "overlap / (sizes - overlap) AS jaccard"
        )


def _to_candidate_pairs(matches_df: DataFrame) -> DataFrame:
    return matches_df.selectExpr(
        "greatest(key, other_key) AS high",
        "least(key, other_key) AS low",
        "size + other_size AS sizes",
        "least(level, other_level) AS level",
    )


def _with_overlap(
    pairs_df: DataFrame, sets_df: DataFrame, shingles_col: str
) -> DataFrame:
    """Add ``overlap``, the intersection size of each pair's ``shingles_col`` arrays in ``sets_df``."""
    for side in ("high", "low"):
        pairs_df = lookup(
            pairs_df,
            sets_df.selectExpr("key", f"{shingles_col} AS of_{side}"),
            {"key": side},
        )
    overlap_df = pairs_df.selectExpr(
        "high",
        "low",
        "sizes",
        "level",
        "size(array_intersect(of_high, of_low)) AS overlap",
    )
    return with_optimizer_barrier(overlap_df, "overlap")


def _entries(prefixes_df: DataFrame) -> DataFrame:
    """Build the inverted index: one row per prefix shingle, with its position in the full set."""
    exploded_df = prefixes_df.selectExpr(
        "*", "posexplode(prefix) AS (position, shingle)"
    ).drop("prefix")
    return exploded_df.withColumn("position", expr("unique + position"))


def _hash_shingles(shingle_words: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count of each text."""
    texts = TextBuffer(pc.ascii_lower(rows["text"]))
    word_starts, word_stops = texts.words()
    word_counts = texts.per_text(word_starts)
    widths = np.minimum(word_counts, shingle_words)
    num_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], num_shingles)
    return (
        rabin_karp(
            texts.hashes(word_starts, word_stops),
            starts,
            starts + np.repeat(widths, num_shingles),
        ),
        num_shingles,
    )


def _extract_shingle_features(shingle_words: int, rows: pa.Table) -> Features:
    return Features(_hash_shingles(shingle_words, rows)[0])


def _build_set_signatures(
    shingle_words: int,
    ratio: Fraction,
    _block: int,
    rows: pa.Table,
    counts: FeatureCounts,
) -> pa.Table:
    """Compute each set's size, digests, prefix level, count of ``unique`` shingles and array of ``shared`` shingles.

    A set whose prefix contains only unique shingles cannot match, so its ``shared`` array is left empty.
    """
    shingles, frequencies, sizes = counts.rarest_first(
        *_hash_shingles(shingle_words, rows)
    )
    offsets = lengths_to_offsets(sizes)

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[offsets])

    unique_counts = sum_per_set(frequencies == 1)
    prefix_lengths = (
        sizes * (ratio.denominator - ratio.numerator) // ratio.denominator + 1
    )
    shared_counts = np.where(unique_counts < prefix_lengths, sizes - unique_counts, 0)
    mixed_hashes = mix64(shingles)
    columns = {
        "key": rows["key"],
        "size": sizes,
        "digest": sum_per_set(mixed_hashes.view(np.int64)),
        "second_digest": sum_per_set(mix64(mixed_hashes).view(np.int64)),
        "level": _choose_prefix_levels(frequencies, sizes, prefix_lengths),
        "unique": unique_counts,
        "shared": list_array(
            shingles[concat_ranges(offsets[:-1] + unique_counts, shared_counts)].view(
                np.int64
            ),
            shared_counts,
        ),
    }
    return pa.table(columns)


def _choose_prefix_levels(
    frequencies: np.ndarray, sizes: np.ndarray, min_lengths: np.ndarray
) -> np.ndarray:
    """Choose the level with the lowest estimated cost per set, given its shingle frequencies and minimum prefix length.

    The cost covers scanning every posting list in the prefix and verifying the candidates. The candidate count is
    bounded because each must appear in a posting list of the minimum prefix and accounts for ``level`` postings.
    """
    levels = np.arange(1, MAX_PREFIX_LEVEL + 1)
    offsets = lengths_to_offsets(sizes)[:-1, None]
    sizes = sizes[:, None]
    lengths = min_lengths[:, None] + levels - 1
    cumulative_postings = lengths_to_offsets(frequencies - 1)
    num_postings = (
        cumulative_postings[offsets + np.minimum(lengths, sizes)]
        - cumulative_postings[offsets]
    )
    costs = (
        num_postings
        + np.minimum(num_postings[:, :1], num_postings / levels)
        * 2
        * sizes
        / SHINGLES_PER_LIST_ENTRY
    )
    return levels[np.where(lengths <= sizes, costs, np.inf).argmin(axis=1)]
