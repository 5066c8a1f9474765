"""Test near-duplicate line removal against a brute-force comparison of each line with all earlier lines."""

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, apply_random_edits, sort_by_id_and_hash, table
from touchledger.llm import blocks, line_dedup, packets
from touchledger.llm.line_dedup import remove_similar_lines


@pytest.mark.parametrize("name", CORPORA)
def test_removed_lines_match_brute_force(spark, name):
    docs = table(spark, CORPORA[name])
    assert_rows(
        remove_similar_lines(docs),
        brute_force.expected_line_dedup(sort_by_id_and_hash(docs), 80),
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = [(1, "a b c d\n\nA B C D E"), (2, "a b c d e f\n \na b c")]
    assert_rows(
        remove_similar_lines(table(spark, docs)),
        [(1, "a b c d\n", 3, [2]), (2, " \na b c", 3, [0])],
    )


def test_finds_all_matches_with_sliced_posting_lists_multiple_passes_and_long_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "OCCURRENCES_PER_SLICE", 20)
    monkeypatch.setattr(line_dedup, "FIRST_TRIES", 1)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(packets, "MOST_DIRECT_ADDRESSES", 1)
    rng = random.Random(3)
    lines = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randrange(1, 12)))
        for _ in range(500)
    ]
    for size in (70, 79, 80, 90, 700, 20_000):
        original = " ".join(f"word{i}" for i in range(size))
        lines += [
            apply_random_edits(rng, original, min(size, 800) * edits // 12)
            for edits in range(5)
        ]
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    assert_rows(
        remove_similar_lines(table(spark, docs), threshold=0.7),
        brute_force.expected_line_dedup(docs, 70),
    )


def generate_line_signatures(count: int) -> list[pa.RecordBatch]:
    """Build ``_emit_postings`` input for synthetic 12-word lines, using the same vocabulary for any ``count``."""
    vocabulary = np.array([f"w{i}" for i in range(5_000)], object)
    sampled_words = vocabulary[
        (len(vocabulary) ** np.random.default_rng(0).random((count, 12))).astype(int)
    ]
    rows = pa.table(
        {"key": np.arange(count), "text": list(map(" ".join, sampled_words))}
    )
    router = packets.Post.serving(1)
    counts = blocks.FeatureCounts(
        blocks._total(
            blocks._emit_partial_counts(
                0, line_dedup._extract_word_features(rows), router
            ),
            router,
        )
    )
    lines = line_dedup._build_line_signatures(Fraction(4, 5), 0, rows, counts)
    all_true = [np.ones(count, bool)]
    return (
        lines.append_column("listed", all_true)
        .append_column("probing", all_true)
        .to_batches()
    )


def test_candidate_pairs_scale_near_linearly_with_line_count(monkeypatch):
    pair_counts = []
    original_screen = line_dedup._screen

    def counting_screen(field, threshold, probes, candidates):
        pair_counts[-1] += len(probes)
        return original_screen(field, threshold, probes, candidates)

    monkeypatch.setattr(line_dedup, "_screen", counting_screen)
    for count in (25_000, 50_000, 100_000):
        pair_counts.append(0)
        batches = line_dedup._emit_postings(
            Fraction(4, 5), 4, packets.Post.serving(1), generate_line_signatures(count)
        )
        line_dedup._probe_posting_lists(
            Fraction(4, 5), 4, pa.Table.from_batches(batches)
        )
    assert (
        pair_counts[1] <= 2.5 * pair_counts[0]
        and pair_counts[2] <= 2.5 * pair_counts[1]
    )


def test_probing_many_slices_uses_bounded_memory():
    lines = generate_line_signatures(2_000)[0]
    places = pa.ListArray.from_arrays(
        lines["places"].offsets, lines["places"].values.to_numpy() | 10
    )
    lines = lines.set_column(lines.column_names.index("places"), "places", places)
    tracemalloc.start()
    batches = line_dedup._emit_postings(
        Fraction(4, 5), 1_024, packets.Post.serving(8), [lines]
    )
    num_postings = sum(sum(batch["records"].to_pylist()) for batch in batches)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        num_postings == 2**10 * len(places.values) > 2_000_000 and peak_bytes < 80 << 20
    )
