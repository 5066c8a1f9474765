"""Remove near-duplicate lines using an exact set-similarity join on their words.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). With words sorted by ascending frequency, two similar lines must
share a prefix word, and that word's position bounds the size of a match. Candidate pairs are pruned by a parity bitmap
filter (Sandes, Teodoro and Melo, 2020), which has no false negatives, and then verified against their word sets.

The posting list of a frequent word grows with the corpus, as would the cost of scanning it. Similar lines also share
two words of a prefix extended by one, so short lines are indexed by the frequent word paired with a second word.

One earlier match is enough to remove a line. Each line starts with a few candidates and is retried with a higher limit
only if none matched and more remain. This resolves large near-duplicate clusters without enumerating all their pairs
or missing a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, collect_set, explode, expr
from pyspark.sql.types import StructType

from touchledger.llm.arrays import (
    mark_run_starts,
    list_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    rebatch,
    find_runs,
)
from touchledger.llm.blocks import TextBlocks, FeatureCounts, Features
from touchledger.llm.frames import (
    BATCH_BYTES,
    WORD_PATTERN,
    KeyedFrame,
    as_ratio,
    broadcast_if_small,
    stage,
    with_arrow_columns,
)
from touchledger.llm.packets import PACKET_SCHEMA, Post, make_records, unpack
from touchledger.llm.texts import TextBuffer, mix64
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import get_first_per_group, union_all

# Approximate number of word occurrences per posting list slice. Each slice is bucketed separately.
OCCURRENCES_PER_SLICE = 200_000
# Initial limit on the candidates and slices a line tries per prefix word, and its multiplier for each later pass.
FIRST_TRIES, MORE_TRIES = 4, 256
# The maximum line size for word-pair indexing grows by this much each time the word's frequency doubles.
# Longer lines would produce too many pairs.
PAIRED_SIZE_PER_DOUBLING = 3
# Maximum number of postings a task builds at a time, regardless of how many slices its lines probe.
POSTINGS_PER_BATCH = 1 << 18

# Lines with at least this many words would saturate a 64-bit bitmap, so they also get a 256-bit one.
_WIDE_BITMAP_THRESHOLD = 80
_WIDE_BITMAP_COLUMNS = [f"wide_{part}" for part in range(4)]
_BITMAP_COLUMNS = ["narrow", *_WIDE_BITMAP_COLUMNS]
# Index entry columns: the hash of a word or word pair, and the position of the word (the rarer one for a pair).
# The low _POWER_BITS bits of the packed position store log2 of the posting list's slice count.
_ENTRY, _POWER_BITS = ("words", "places"), 5
_LINES_SCHEMA = (
    "key long, line int, size int, digest long, second_digest long, "
    + ", ".join(
        [
            *(f"{name} array<int>" for name in _ENTRY),
            *(f"{name} long" for name in _BITMAP_COLUMNS),
        ]
    )
)
_POSTING_DTYPE = np.dtype(
    [(name, "i8") for name in ("key", *_BITMAP_COLUMNS)]
    + [(name, "u4") for name in ("list", "line", "size", "reach")]
    + [(name, "?") for name in ("listed", "probing", "has_more")],
    align=True,
)
_CANDIDATES_SCHEMA = "key long, line int, other_key long, other_line int"
_PAIRS_PER_BATCH = 1 << 18


def remove_similar_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on line feeds and ordered by document id, then by position. Words are runs of characters other
    than ASCII whitespace, with A to Z lowercased. Matching uses the original input, so a removed line can still cause
    later ones to be removed. Lines without words are always kept. Words are compared by 64-bit hashes, and whole word
    sets by 128-bit digests.

    Each input row produces one output row, and texts and lines are never truncated. Ids must be integers. Null ids
    sort last, and rows with the same id are ordered by text hash, so only one of a set of duplicate rows keeps its
    lines. Null text stays null. Null and empty texts have zero lines.

    Returns:
        The input columns with the text reduced to the remaining lines, plus ``n_lines`` (the original line count) and
        ``removed_lines`` (zero-based line numbers). These overwrite any input columns with the same names.
    """
    ratio = as_ratio(threshold)
    corpus = KeyedFrame(docs, id=id_col, text=text_col)
    texts = corpus.rows.select("key", "text")
    blocks = TextBlocks(corpus.rows)
    lines = blocks.with_counts(
        _extract_word_features, partial(_build_line_signatures, ratio), _LINES_SCHEMA
    )
    distinct_lines = stage(
        get_first_per_group(lines, ["digest", "second_digest"], ["key", "line"]).drop(
            "digest", "second_digest"
        )
    )
    near_duplicates = union_all(
        _find_duplicate_lines(distinct_lines, texts, ratio, blocks.post)
    )
    votes = distinct_lines.selectExpr("key", "line", "1Y AS vote").union(
        near_duplicates.selectExpr("key", "line", "-1Y")
    )
    schema = StructType(
        [*corpus.rows.schema, *StructType.fromDDL("n_lines long, removed array<int>")]
    )
    deduplicated = blocks.with_packets(blocks.alongside(votes), _filter_lines, schema)
    return corpus.restore(
        deduplicated, {"n_lines": "n_lines", "removed_lines": "removed"}
    )


def _filter_lines(_block: int, rows: pa.Table, votes: pa.Table) -> pa.Table:
    """Keep blank lines and the first occurrence of each word set (vote +1), unless it is a near duplicate (vote -1)."""
    text = rows["text"].combine_chunks()
    split_text = pc.split_pattern(text.fill_null(""), "\n")
    lines = split_text.flatten()
    lines_per_doc = split_text.value_lengths().to_numpy()
    doc_idx = parent_indices(lines_per_doc)
    offsets = lengths_to_offsets(lines_per_doc)
    voted_idx = (
        offsets[np.searchsorted(rows["key"].to_numpy(), votes["key"].to_numpy())]
        + votes["line"].to_numpy()
    )
    is_removed = np.bincount(voted_idx, votes["vote"].to_numpy(), len(lines)) == 0
    is_removed[is_removed.copy()] = np.asarray(
        pc.match_substring_regex(lines.filter(is_removed), WORD_PATTERN)
    )

    n_removed = np.bincount(doc_idx[is_removed], minlength=len(rows))
    remaining = pc.binary_join(
        list_array(lines.filter(~is_removed), lines_per_doc - n_removed), "\n"
    )
    filtered = rows.set_column(
        rows.column_names.index("text"),
        "text",
        pc.if_else(n_removed > 0, remaining, text),
    )
    n_lines = lines_per_doc.astype(np.int64) * (
        pc.binary_length(text).fill_null(0).to_numpy() > 0
    )
    removed_lines = list_array(
        concat_ranges(0, lines_per_doc)[is_removed].astype(np.int32), n_removed
    )
    return filtered.append_column("n_lines", pa.array(n_lines)).append_column(
        "removed", removed_lines
    )


def _extract_word_features(rows: pa.Table) -> Features:
    texts = TextBuffer(pc.ascii_lower(rows["text"]))
    return Features(texts.hashes(*texts.words()))


def _build_line_signatures(
    ratio: Fraction, _block: int, rows: pa.Table, counts: FeatureCounts
) -> pa.Table:
    """Compute the word set size, digests, index entries and bitmaps of each non-blank line."""
    texts = TextBuffer(pc.ascii_lower(rows["text"]))
    starts, stops = texts.words()
    line_ends = np.flatnonzero(texts.data == ord("\n"))
    lengths = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    lines_per_doc = texts.per_text(line_ends)
    has_words = lengths > 0
    words, frequencies, sizes = counts.rarest_first(
        texts.hashes(starts, stops), lengths[has_words]
    )
    offsets = lengths_to_offsets(sizes)[:-1]

    bits = np.uint64(1) << (words >> 58)
    is_wide = sizes >= _WIDE_BITMAP_THRESHOLD
    wide_bitmaps = np.zeros((len(_WIDE_BITMAP_COLUMNS), len(sizes)), np.uint64)
    in_wide_line = np.repeat(is_wide, sizes)
    wide_bits = bits[in_wide_line]
    part_ids = (words[in_wide_line] >> 56).astype(np.uint8) & 3
    for part_id, part in enumerate(wide_bitmaps):
        part[is_wide] = np.bitwise_xor.reduceat(
            wide_bits * (part_ids == part_id), lengths_to_offsets(sizes[is_wide])[:-1]
        )
    columns = {
        "key": np.repeat(rows["key"].to_numpy(), lines_per_doc)[has_words],
        "line": concat_ranges(0, lines_per_doc)[has_words].astype(np.int32),
        "size": sizes.astype(np.int32),
        "digest": np.add.reduceat(words, offsets).view(np.int64),
        "second_digest": np.add.reduceat(mix64(words), offsets).view(np.int64),
        **_entries(ratio, words, frequencies, sizes),
        "narrow": np.bitwise_xor.reduceat(bits, offsets).view(np.int64),
    }
    return pa.table(
        columns
        | dict(zip(_WIDE_BITMAP_COLUMNS, wide_bitmaps.view(np.int64), strict=True))
    )


def _entries(
    ratio: Fraction, words: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.ListArray]:
    """Build each line's inverted index entries from its words, sorted rarest first. Words that occur once are skipped.

    Two similar lines join on their two rarest shared words if neither exceeds the first word's size limit, and
    otherwise on that word alone. A line that could have matches of both kinds is indexed both ways.
    """
    offsets = lengths_to_offsets(sizes)[:-1]
    n_singletons = np.add.reduceat(frequencies == 1, offsets, dtype=np.int64)
    prefix_lengths = sizes + sizes * -ratio.numerator // ratio.denominator + 1
    n_indexed = np.maximum(prefix_lengths - n_singletons, 0)
    line_idx = parent_indices(n_indexed)
    position = concat_ranges(n_singletons, n_indexed)
    word_idx = offsets[line_idx] + position
    size = sizes[line_idx]
    prefix_length = prefix_lengths[line_idx]

    size_limit = PAIRED_SIZE_PER_DOUBLING * np.frexp(frequencies[word_idx])[1]
    # If the prefix covers the whole line, a match may share only one word.
    needs_single = (
        np.maximum(size, _max_match_size(ratio, size, position)) > size_limit
    ) | (prefix_length == size)
    n_entries = needs_single + (size <= size_limit) * (
        np.minimum(prefix_length, size - 1) - position
    )
    first_idx = np.repeat(word_idx, n_entries)
    pair_offsets = concat_ranges(1 - needs_single, n_entries)
    hashes = words[first_idx]
    pair_idx = np.flatnonzero(pair_offsets)
    hashes[pair_idx] += mix64(words[first_idx[pair_idx] + pair_offsets[pair_idx]])
    log2_slices = np.frexp((frequencies[word_idx] - 1) // OCCURRENCES_PER_SLICE)[1]
    columns = hashes, np.repeat(position << _POWER_BITS | log2_slices, n_entries)
    entries_per_line = np.bincount(line_idx, n_entries, len(sizes)).astype(np.int64)
    return {
        name: list_array(values.astype(np.int32), entries_per_line)
        for name, values in zip(_ENTRY, columns, strict=True)
    }


def _max_match_size(
    ratio: Fraction, sizes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the maximum size of a matching line that shares no word before the given position."""
    return (sizes - positions) * (
        ratio.numerator + ratio.denominator
    ) // ratio.numerator - sizes


def _find_duplicate_lines(
    lines: DataFrame, texts: DataFrame, ratio: Fraction, post: Post
) -> Iterator[DataFrame]:
    """Yield the ``key`` and ``line`` of lines with an earlier match, one pass at a time, until all are resolved."""
    tries = FIRST_TRIES
    join_input = lines.selectExpr("*", "true AS listed", "true AS probing")
    while True:
        candidates = stage(_candidates(join_input, ratio, tries, post))
        matched = stage(
            _verify_candidates(candidates.filter("other_key IS NOT NULL"), texts, ratio)
        )
        yield matched
        unresolved = candidates.filter("other_key IS NULL").join(
            matched, ["key", "line"], "left_anti"
        )
        unresolved = stage(unresolved.select("key", "line"))
        if unresolved.isEmpty():
            return
        probe_lines = stage(
            lines.join(broadcast_if_small(unresolved), ["key", "line"], "left_semi")
        )
        indexed_lines = _get_matching_entries(probe_lines, lines).selectExpr(
            "*", "true AS listed", "false AS probing"
        )
        tries = tries * MORE_TRIES
        join_input = indexed_lines.unionByName(
            probe_lines.selectExpr("*", "false listed", "true probing")
        )


def _get_matching_entries(probe_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode ``lines`` to one row per index entry, keeping only the entries shared with ``probe_lines``."""
    probe_keys = broadcast_if_small(
        probe_lines.selectExpr("explode(words) AS word").distinct()
    )
    entries = lines.withColumn("entry", explode(arrays_zip(*_ENTRY)))
    matched = lookup(entries, probe_keys, {"word": "entry.words"}, how="semi")
    return matched.withColumns({name: array(f"entry.{name}") for name in _ENTRY}).drop(
        "entry"
    )


def _candidates(lines: DataFrame, ratio: Fraction, tries: int, post: Post) -> DataFrame:
    """Pair probe lines with earlier indexed lines that pass all filters.

    A null ``other_key`` marks a line that has untried candidates.
    """
    packets = lines.mapInArrow(
        partial(_emit_postings, ratio, tries, post), PACKET_SCHEMA
    )
    buckets = post.deliver(packets, _POSTING_DTYPE)
    return buckets.applyInArrow(
        lambda bucket: _probe_posting_lists(ratio, tries, bucket), _CANDIDATES_SCHEMA
    ).distinct()


def _emit_postings(
    ratio: Fraction, tries: int, post: Post, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each entry to its line's slice of the posting list, and probe-only copies to the following slices."""
    for batch in rebatch(batches, BATCH_BYTES):
        # Sort by size so that the all-zero wide bitmaps of short lines compress well.
        batch = batch.sort_by("size")
        common_cols = (
            name for name in _POSTING_DTYPE.names if name in batch.column_names
        )
        lines = make_records(
            _POSTING_DTYPE,
            len(batch),
            **{name: np.asarray(batch[name]) for name in common_cols},
        )
        line_hashes = mix64(mix64(lines["key"].astype(np.uint64)) + lines["line"]).view(
            np.int64
        )
        entry_to_line = parent_indices(batch["words"].value_lengths().to_numpy())
        words, packed_positions = (
            batch[name].flatten().to_numpy().astype(np.int64) for name in _ENTRY
        )
        slice_counts = 1 << (packed_positions & (1 << _POWER_BITS) - 1)
        max_sizes = _max_match_size(
            ratio,
            batch["size"].to_numpy()[entry_to_line],
            packed_positions >> _POWER_BITS,
        )
        fanout = np.where(
            np.asarray(batch["probing"])[entry_to_line],
            np.minimum(slice_counts, tries),
            1,
        )

        for chunk in slice_by_weight(fanout, POSTINGS_PER_BATCH):
            entry_idx = chunk.start + parent_indices(fanout[chunk])
            step = concat_ranges(0, fanout[chunk])
            line_idx = entry_to_line[entry_idx]
            word = words[entry_idx]
            n_slices = slice_counts[entry_idx]
            list_ids = mix64(
                (
                    word << 32
                    | (((line_hashes[line_idx] ^ word) + step) & (n_slices - 1))
                ).view(np.uint64)
            )
            postings = lines.take(line_idx)
            postings["list"], postings["reach"], postings["has_more"] = (
                list_ids,
                max_sizes[entry_idx],
                n_slices > tries,
            )
            postings["listed"] &= step == 0
            yield from post.pack(
                int(line_hashes[line_idx[0]]), post.address_of(list_ids), postings
            ).to_batches()


def _probe_posting_lists(ratio: Fraction, tries: int, packets: pa.Table) -> pa.Table:
    """Scan each probe's posting list within its size bounds, doubling the stride, for up to ``tries`` candidates."""
    postings = unpack(packets, _POSTING_DTYPE)
    order = np.argsort(postings["list"].astype(np.uint64) << 32 | postings["size"])
    field = {name: postings[name][order] for name in _POSTING_DTYPE.names}
    list_keys = field["list"].astype(np.uint64) << 32
    sizes = field["size"].astype(np.uint64)
    indexed = np.flatnonzero(field["listed"])
    probes = np.flatnonzero(field["probing"])
    min_sizes = (sizes * ratio.numerator + ratio.denominator - 1) // ratio.denominator
    cursors = np.searchsorted((list_keys | sizes)[indexed], list_keys | min_sizes)
    ends = np.searchsorted(
        (list_keys | sizes)[indexed], list_keys | field["reach"], side="right"
    )

    remaining_tries = np.full(len(order), tries)
    stride = 16
    pairs = [np.empty((2, 0), np.int64)]
    while len(
        probes := probes[
            (cursors[probes] < ends[probes]) & (remaining_tries[probes] > 0)
        ]
    ):
        n_reads = np.minimum(ends[probes] - cursors[probes], stride)
        for chunk in slice_by_weight(n_reads, _PAIRS_PER_BATCH):
            own, other = (
                np.repeat(probes[chunk], n_reads[chunk]),
                indexed[concat_ranges(cursors[probes[chunk]], n_reads[chunk])],
            )
            own, other = _screen(field, ratio, own, other)
            run_starts, n_candidates = find_runs(mark_run_starts(own))
            pairs.append(
                np.stack([own, other])[
                    :, concat_ranges(0, n_candidates) < remaining_tries[own]
                ]
            )
            remaining_tries[own[run_starts]] -= n_candidates
        cursors[probes] += n_reads
        stride *= 2

    unfinished = np.flatnonzero(
        field["probing"]
        & (field["has_more"] | (cursors < ends) | (remaining_tries < 0))
    )
    own, other = np.concatenate([*pairs, [unfinished, unfinished]], axis=1)
    keys = field["key"]
    lines = field["line"].astype(np.int32)
    other_cols = (
        pa.array(column[other], mask=own == other) for column in (keys, lines)
    )
    return pa.table(
        [keys[own], lines[own], *other_cols], ["key", "line", "other_key", "other_line"]
    )


def _screen(
    field: dict, ratio: Fraction, own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that pass the bitmap filter, where ``other`` is earlier and ``own`` is within its size bound."""
    sizes = field["size"]
    keys = field["key"]
    lines = field["line"]

    def hamming_distance(name: str) -> np.ndarray:
        return np.bitwise_count((field[name][own] ^ field[name][other]).view(np.uint64))

    # Each differing bit implies a word found in only one of the lines. The epsilon allows for rounding error.
    max_distance = (sizes[own] + sizes[other]) * float((1 - ratio) / (1 + ratio)) + 1e-6
    candidate_idx = np.flatnonzero(hamming_distance("narrow") <= max_distance)
    own, other, max_distance = (
        own[candidate_idx],
        other[candidate_idx],
        max_distance[candidate_idx],
    )
    both_wide = np.minimum(sizes[own], sizes[other]) >= _WIDE_BITMAP_THRESHOLD
    passes_wide = (
        both_wide
        * np.sum([hamming_distance(name) for name in _WIDE_BITMAP_COLUMNS], axis=0)
        <= max_distance
    )
    is_earlier = (keys[other] < keys[own]) | (keys[other] == keys[own]) & (
        lines[other] < lines[own]
    )
    is_candidate = passes_wide & is_earlier & (sizes[own] <= field["reach"][other])
    return own[is_candidate], other[is_candidate]


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the lines that meet the Jaccard threshold with any candidate, using word sets rebuilt from ``texts``."""
    line_refs = pairs.selectExpr(
        "stack(2, key, line, other_key, other_line) AS (key, line)"
    )
    lines_by_doc = stage(
        line_refs.groupBy("key").agg(collect_set("line").alias("wanted"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(lines_by_doc, "4 * size(wanted)"), "key"
    )
    tokenized = with_arrow_columns(
        candidate_docs,
        "sets array<struct<line: int, words: array<long>>>",
        lambda: _extract_word_sets,
    )
    word_sets = stage(tokenized.selectExpr("key", "inline(sets)"))

    other_word_sets = word_sets.toDF("other_key", "other_line", "other_words")
    joined = lookup(
        lookup(pairs, word_sets, ["key", "line"]),
        other_word_sets,
        ["other_key", "other_line"],
    )
    overlap = "size(array_intersect(words, other_words))"
    total = "(size(words) + size(other_words))"
    is_similar = expr(
        f"bool_or({overlap} * {ratio.numerator + ratio.denominator}L >= {total} * {ratio.numerator}L)"
    )
    return (
        joined.groupBy("key", "line")
        .agg(is_similar.alias("similar"))
        .filter("similar")
        .drop("similar")
    )


def _extract_word_sets(batch: pa.RecordBatch) -> tuple:
    """Return each document's ``wanted`` line numbers with the distinct word hashes of those lines."""
    lines = pc.split_pattern(batch["text"], "\n")
    line_numbers = batch["wanted"].flatten()
    lines_per_doc = batch["wanted"].value_lengths().to_numpy()
    selected = lines.values.take(
        np.repeat(lines.offsets.to_numpy()[:-1], lines_per_doc)
        + line_numbers.to_numpy()
    )
    texts = TextBuffer(pc.ascii_lower(selected))
    starts, stops = texts.words()
    encoded = pa.array(texts.hashes(starts, stops).view(np.int64)).dictionary_encode()
    entries = np.sort(
        parent_indices(texts.per_text(starts)) << 32 | encoded.indices.to_numpy()
    )
    entries = entries[mark_run_starts(entries)]
    words = list_array(
        encoded.dictionary.take(entries & 0xFFFFFFFF),
        np.bincount(entries >> 32, minlength=len(selected)),
    )
    return (
        list_array(
            pa.StructArray.from_arrays([line_numbers, words], ["line", "words"]),
            lines_per_doc,
        ),
    )
