"""Brute-force reference implementations that compute the operators' expected output from lists of rows."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby
from operator import mul

from pyspark.sql import DataFrame


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = Counter(
        repr(list(row.values())) for row in actual_df.toArrow().to_pylist()
    )
    expected = Counter(repr(list(row)) for row in expected_rows)
    unexpected, missing = (
        [row[:700] for row in rows][:3]
        for rows in (actual - expected, expected - actual)
    )
    assert (unexpected, missing) == ([], [])


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open intervals."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "stop": run[-1][1] + 1} for run in runs]


def expected_contamination(
    docs: list[tuple], items: list[tuple], window_size: int
) -> list[tuple]:
    """Return (id, text, word count, matched word count, matched spans, item ids, contaminated) for each document."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), min(window_size, len(tokenize(text)) or window_size)
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in docs:
        hit_positions, hit_item_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(tokenize(text), length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    hit_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                text,
                len(tokenize(text)),
                len(hit_positions),
                positions_to_spans(hit_positions),
                sorted(hit_item_ids - {None}),
                bool(hit_positions),
            )
        )
    return results


def repeated_passages(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return (id, deduplicated text, word count, removed word count, removed spans) for each document."""
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in sliding_windows(words(text), window_size)
    )
    results = []
    for doc_id, text in docs:
        duplicate_starts = (
            start
            for start, ngram in enumerate(sliding_windows(words(text), window_size))
            if ngram_counts[ngram] > 1
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        word_matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        deduped_text = text
        for span in reversed(positions_to_spans(removed_positions)):
            deduped_text = (
                deduped_text[: word_matches[span["start"]].start()]
                + deduped_text[word_matches[span["stop"] - 1].end() :]
            )
        results.append(
            (
                doc_id,
                deduped_text,
                len(word_matches),
                len(removed_positions),
                positions_to_spans(removed_positions),
            )
        )
    return results


def expected_url_verdict(
    url: str | None, rules: list[tuple], default_verdict: str
) -> tuple:
    """Return (host, path, matched rule, verdict) for the URL, using the longest matching rule."""
    without_scheme = url.split("://", 1)[1] if url and "://" in url else ""
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return host, path, rule, verdict


def expected_byte_dedup(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return (id, deduplicated bytes, byte count, removed byte count, removed spans) for each document."""
    min_id_by_ngram: dict[tuple, float] = {}
    for doc_id, text in sorted(docs, key=lambda doc: -rank(doc[0])):
        min_id_by_ngram |= dict.fromkeys(
            sliding_windows((text or "").encode(), window_size), rank(doc_id)
        )
    results = []
    for doc_id, text in docs:
        data = (text or "").encode()
        duplicate_starts = (
            start
            for start, ngram in enumerate(sliding_windows(data, window_size))
            if min_id_by_ngram[ngram] < rank(doc_id)
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in removed_positions
        )
        results.append(
            (
                doc_id,
                deduped_bytes,
                len(data),
                len(removed_positions),
                positions_to_spans(removed_positions),
            )
        )
    return results


def rank(row_id: int | None) -> float:
    return math.inf if row_id is None else row_id


def is_jaccard_similar(left: set, right: set, threshold_pct: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def expected_line_dedup(sorted_docs: list[tuple], threshold_pct: int) -> list[tuple]:
    """Return (id, deduplicated text, line count, removed line indices) for each document."""
    seen_word_sets, results = set(), []
    for doc_id, text in sorted_docs:
        lines, removed_indices = text.split("\n") if text else [], []
        for index, line in enumerate(lines):
            word_set = frozenset(words(lower(line)))
            if any(
                is_jaccard_similar(word_set, seen, threshold_pct)
                for seen in seen_word_sets
            ):
                removed_indices.append(index)
            seen_word_sets.add(word_set)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((doc_id, text and deduped_text, len(lines), removed_indices))
    return results


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(lower(text))
    return (
        set(sliding_windows(tokens, min(shingle_size, len(tokens))))
        if tokens
        else set()
    )


def find_component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        if roots[src] != roots[dst]:
            new_root, old_root = sorted((roots[src], roots[dst]))
            roots = [new_root if root == old_root else root for root in roots]
    return roots


def shingle_groups(
    sorted_docs: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, text, shingle count, component id, is component root) for each document."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in sorted_docs]
    edges = (
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if is_jaccard_similar(
            shingle_sets[pair[0]], shingle_sets[pair[1]], threshold_pct
        )
    )
    roots = enumerate(find_component_roots(len(shingle_sets), edges))
    return [
        (
            *sorted_docs[node],
            len(shingle_sets[node]),
            sorted_docs[root][0],
            node == root,
        )
        for node, root in roots
    ]


def vector_groups(sorted_rows: list[tuple], threshold: float) -> list[tuple]:
    """Return (id, degree, component id, is component root) for each vector."""
    unit_vectors = {
        node: [x / math.hypot(*vector) for x in vector]
        for node, (_, vector) in enumerate(sorted_rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    same_dim_pairs = (
        pair
        for pair in combinations(unit_vectors, 2)
        if len(unit_vectors[pair[0]]) == len(unit_vectors[pair[1]])
    )
    edges = [
        (src, dst)
        for src, dst in same_dim_pairs
        if sum(map(mul, unit_vectors[src], unit_vectors[dst])) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = enumerate(find_component_roots(len(sorted_rows), edges))
    return [
        (sorted_rows[node][0], degrees[node], sorted_rows[root][0], node == root)
        for node, root in roots
    ]
