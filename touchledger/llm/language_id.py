"""Train a language classifier on a corpus's own labels, and predict the language of each byte and each document."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from touchledger.llm.arrays import (
    mark_run_starts,
    list_array,
    parent_indices,
    concat_ranges,
    find_runs,
)
from touchledger.llm.frames import (
    AliasedFrame,
    ascii_lower,
    broadcast_if_small,
    stage,
    with_arrow_columns,
)
from touchledger.llm.gru import PADDING, Network
from touchledger.llm.texts import TextBuffer
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import get_first_per_group

UNDETERMINED = "und"
# Texts are split into segments of this many bytes for batching. The hidden state carries over between segments;
# only the training gradients are truncated at segment boundaries.
SEGMENT_BYTES = 64

_SEGMENTS_PER_BATCH = 1_024
# A training batch has two lanes (parallel sequences) per language, clamped to these bounds. At each segment, a lane
# resamples its language and, independently, resets its hidden state, each with probability 1 / _CHANGE_EVERY.
_LEAST_LANES = 48
_MOST_LANES = 512
_CHANGE_EVERY = 3


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are empty if there was no labelled training text."""

    languages: tuple[str, ...] = ()
    network: Network | None = None


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_size: int = 4_000,
    hidden: int = 12,
    steps: int = 150,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the network on the driver, using segments at random offsets in at most ``sample_size`` documents.

    Rows with no label or no letters are excluded. The sample is stratified: each remaining language gets an equal
    quota of at least one document. Sampling is hash-based, so it does not depend on row order or partitioning. Ids are
    used only in that hash; they may be of any type, null or duplicated. Segments are extracted on the executors, so
    the driver collects only about as many as training needs, regardless of text length.
    """
    input_df = AliasedFrame(labelled_df, id=id_col, text=text_col, lang=lang_col).rows
    valid_df = input_df.filter(isnotnull("lang") & has_letter("text"))
    hashed_df = valid_df.select(
        "lang", "text", xxhash64(lit(seed), "id", "text").alias("draw")
    )
    keys_df = stage(hashed_df.drop("text").distinct())
    class_counts = stage(keys_df.groupBy("lang").count())
    if not (num_languages := class_counts.count()):
        return LanguageModel()
    batch_size = min(max(2 * num_languages, _LEAST_LANES), _MOST_LANES)
    rng = np.random.default_rng(seed)
    sample_df = _sample_per_language(
        keys_df, class_counts, max(1, sample_size // num_languages)
    )
    segment_table = _sample_segments(
        hashed_df, sample_df, ceil(steps * batch_size / num_languages)
    )
    languages, offsets, class_counts = np.unique(
        segment_table["lang"].to_numpy(), return_index=True, return_counts=True
    )
    texts = TextBuffer(segment_table["segment"])
    segments = _build_padded_segments(texts, texts.starts, texts.lengths)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        labels = np.arange(batch_size) % len(languages)
        for _ in range(steps):
            keep_language, keep_state = (
                rng.integers(_CHANGE_EVERY, size=(2, batch_size)) > 0
            )
            labels = np.where(
                keep_language, labels, rng.integers(len(languages), size=batch_size)
            )
            tokens = segments[
                offsets[labels] + rng.integers(class_counts[labels])
            ].T.copy()
            # Randomly truncate some segments to simulate short texts.
            tokens[
                np.arange(SEGMENT_BYTES)[:, None]
                >= rng.integers(4, 4 * SEGMENT_BYTES, batch_size)
            ] = PADDING
            yield tokens, labels, keep_state

    network = Network.untrained(len(languages), hidden, rng)
    network.train(generate_batches(), np.linspace(0.08, 0.005, steps).tolist())
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    with_lead: bool = False,
    with_spans: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's language from its text alone, using the highest mean probability over all bytes.

    The network processes the full text in both directions, with A to Z lowercased. Each input row produces one output
    row, and ties go to the language that sorts first. A text that is null or has no letters is labelled 'und' with
    a score and lead of 0, as is every text if the model is untrained.

    Args:
        with_lead: Add ``lead``, the margin over the second-best language as a fraction of the score. Unlike the score,
            it does not shrink as the number of languages grows, so it is better suited to a rejection threshold.
        with_spans: Add ``lang_spans``, the half-open ranges of consecutive bytes with the same predicted language.

    Returns:
        The input columns plus ``lang_pred``, its mean probability ``score``, and any requested optional columns.
        These overwrite any input columns with the same names.
    """
    frame = AliasedFrame(docs_df, text=text_col)
    schema = "best string, score double, second double, spans array<struct<start: long, stop: long, lang: string>>"
    scored_df = with_arrow_columns(
        frame.rows, schema, lambda: partial(_classify, model, with_spans)
    )
    flagged_df = scored_df.withColumn("has_letter", has_letter("text"))
    output_exprs = {
        "lang_pred": f"IF(has_letter, best, '{UNDETERMINED}')",
        "score": "IF(has_letter, least(score, 1D), 0D)",
    }
    if with_lead:
        output_exprs["lead"] = "IF(has_letter AND score > 0, 1 - second / score, 0D)"
    return frame.restore(
        flagged_df, output_exprs | ({"lang_spans": "spans"} if with_spans else {})
    )


def has_letter(text_col: str) -> Column:
    """Check whether the column contains a letter in any script. Text without letters has no language."""
    return col(text_col).rlike(r"\p{L}")


def _sample_per_language(
    keys_df: DataFrame, counts_df: DataFrame, quota: int
) -> DataFrame:
    """Sample up to ``quota`` rows per language, adding each language's sample size as ``taken``."""
    # Prefilter so only about twice the quota reaches the window, even for frequent languages. The margin protects small quotas.
    candidates_df = lookup(keys_df, broadcast_if_small(counts_df), ["lang"]).filter(
        f"pmod(draw, count) < {2 * quota + 32}"
    )
    ranked_df = candidates_df.selectExpr(
        "lang", "draw", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS place"
    )
    return ranked_df.filter(f"place <= {quota}").selectExpr(
        "lang", "draw", "count(*) OVER (PARTITION BY lang) AS taken"
    )


def _sample_segments(
    hashed_df: DataFrame, sample_df: DataFrame, min_segments: int
) -> pa.Table:
    """Collect at least ``min_segments`` per language from random offsets in the sampled texts, sorted by language."""
    # Only the sample is broadcast.
    texts_df = get_first_per_group(
        hashed_df.join(broadcast(sample_df), ["lang", "draw"]),
        ["lang", "draw"],
        ["draw"],
    )
    bytes_df = texts_df.select(
        "lang", "draw", "taken", ascii_lower("text").cast("binary").alias("data")
    )
    start_sql = f"int(pmod(xxhash64(draw, turn), greatest(length(data) - {SEGMENT_BYTES}, 0) + 1)) + 1"
    segments_sql = f"transform(sequence(1, ceil({min_segments} / taken)), turn -> substring(data, {start_sql}, {SEGMENT_BYTES}))"
    segments_df = bytes_df.selectExpr(
        "lang", f"explode_outer({segments_sql}) AS segment"
    )
    return segments_df.toArrow().sort_by(
        [("lang", "ascending"), ("segment", "ascending")]
    )


def _build_padded_segments(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of byte tokens per start offset, padded to ``SEGMENT_BYTES``."""
    tokens = sliding_window_view(np.pad(texts.data, (0, SEGMENT_BYTES)), SEGMENT_BYTES)[
        starts
    ].astype(np.int16)
    tokens[np.arange(SEGMENT_BYTES) >= lengths[:, None]] = PADDING
    return tokens


def _classify(model: LanguageModel, with_spans: bool, batch: pa.RecordBatch) -> tuple:
    """Return each text's predicted language, top two mean probabilities and spans (empty unless ``with_spans``)."""
    texts = TextBuffer(pc.ascii_lower(batch["text"]))
    languages = pa.array(model.languages or [UNDETERMINED])
    segment_counts = -(-texts.lengths // SEGMENT_BYTES) * (model.network is not None)
    text_indices = parent_indices(segment_counts)
    offsets = SEGMENT_BYTES * concat_ranges(0, segment_counts)
    segments = _build_padded_segments(
        texts,
        texts.starts[text_indices] + offsets,
        texts.lengths[text_indices] - offsets,
    )
    states = (
        model.network.entry_states(segments, text_indices)
        if len(text_indices)
        else None
    )
    probability_sums = np.zeros((len(batch), len(languages)))
    labels = [np.empty(0, np.int16)]
    for chunk in (
        slice(start, start + _SEGMENTS_PER_BATCH)
        for start in range(0, len(text_indices), _SEGMENTS_PER_BATCH)
    ):
        tokens = np.ascontiguousarray(segments[chunk].T)
        probabilities = model.network.probabilities(tokens, states[:, chunk])
        valid_mask = tokens != PADDING
        probabilities *= valid_mask[:, None]
        np.add.at(probability_sums, text_indices[chunk], probabilities.sum(axis=0).T)
        if with_spans:
            labels.append(probabilities.argmax(axis=1).astype(np.int16).T[valid_mask.T])
    spans = _build_language_spans(
        np.concatenate(labels),
        texts.lengths * (segment_counts > 0) * with_spans,
        languages,
    )
    sorted_scores = (
        np.sort(np.pad(probability_sums, ((0, 0), (1, 0))), axis=1)
        / np.maximum(texts.lengths, 1)[:, None]
    )
    return (
        languages.take(probability_sums.argmax(axis=1)),
        sorted_scores[:, -1],
        sorted_scores[:, -2],
        spans,
    )


def _build_language_spans(
    labels: np.ndarray, lengths: np.ndarray, languages: pa.Array
) -> pa.ListArray:
    text_indices = parent_indices(lengths)
    offsets = concat_ranges(0, lengths)
    run_starts, run_lengths = find_runs(mark_run_starts(text_indices, labels))
    fields = (
        offsets[run_starts],
        offsets[run_starts] + run_lengths,
        languages.take(labels[run_starts]),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
    return list_array(
        spans, np.bincount(text_indices[run_starts], minlength=len(lengths))
    )
