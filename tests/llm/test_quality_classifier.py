"""Tests for text statistics, boosted shape functions and interactions, and classifier accuracy on held-out data."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table
from touchledger.llm import additive_model, queries
from touchledger.llm.quality_classifier import (
    model_to_df,
    score_quality,
    train_quality_model,
)
from touchledger.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate spam-like text that repeats a few uppercase words."""
    return (generate_text(rng, 5).upper() + " $$$ ") * rng.randrange(3, 30)


@pytest.fixture(scope="module")
def labelled() -> tuple[list, list]:
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            (
                generate_text(rng, 20 + doc_id)
                if doc_id % 4
                else generate_low_quality_text(rng)
            ),
        )
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
    docs += [
        (None, "no id"),
        (1, None),
        docs[2],
        (300, ""),
        (301, "undecided"),
        (302, "out of range"),
    ]
    return docs, [
        *labels,
        *labels[:9],
        (None, 1),
        (300, 0),
        (300, 1),
        (301, None),
        (302, 7),
        (999, 0),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_quality_model(
        table(spark, labelled[0]), table(spark, labelled[1], LABELS_SCHEMA)
    )


def test_statistics_match_hand_computed_values():
    text = "Buy now 4 u!\n\nBuy now 4 u!\n## é"
    expected = {
        "log_bytes": math.log(33),
        "upper_case_share": 2 / 32,
        "beyond_ascii_share": 2 / 32,
        "symbol_share": 2 / 32,
        "white_space_share": 10 / 32,
        "log_words": math.log(11),
        "mean_word_bytes": 2.2,
        "letterless_word_share": 0.3,
        "capitalised_word_share": 0.2,
        "distinct_word_share": 0.6,
        "top_word_share": 0.2,
        "repeated_2_gram_share": 3 / 9,
        "repeated_5_gram_share": 0,
        "mean_line_words": 10 / 3,
        "sentence_end_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array([text]))[0].tolist(),
            strict=True,
        )
    )
    assert {name: stats[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    batch_stats = compute_text_statistics(pa.array(EDGE_CASE_TEXTS))
    assert np.array_equal(
        batch_stats,
        np.concatenate(
            [
                compute_text_statistics(pa.array([text], "string"))
                for text in EDGE_CASE_TEXTS
            ]
        ),
    )
    assert np.isfinite(batch_stats).all() and not batch_stats[:2].any()


def test_boosting_learns_non_monotonic_effect_and_pairwise_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 5))
    xor_labels = (features[:, 1] > 0.5) != (features[:, 3] > 0.5)
    interval_labels = np.abs(features[:, 0] - 0.5) < 0.2

    def fit_and_evaluate(
        labels: np.ndarray, num_pairs: int
    ) -> tuple[additive_model.AdditiveModel, float]:
        trained = additive_model.fit(
            features[:5_000],
            labels[:5_000].astype(float),
            pairs=num_pairs,
            rounds=60,
            rate=0.2,
        )
        return trained, np.mean(
            (trained.probabilities(features[5_000:]) > 0.5) == labels[5_000:]
        )

    assert fit_and_evaluate(interval_labels, 0)[1] > 0.97
    assert fit_and_evaluate(xor_labels, 0)[1] < 0.6
    interaction_model, accuracy = fit_and_evaluate(xor_labels, 1)
    assert interaction_model.terms[-1].features == (1, 3) and accuracy > 0.95


def test_scores_match_exported_model_tables(spark, model):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_low_quality_text(rng),
        generate_text(rng, 100),
        generate_text(rng, 100_000),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (0, texts[-2])]
    cells = model_to_df(spark, model).collect()
    scored = score_quality(table(spark, rows), model).collect()
    assert [(row.doc_id, row.text) for row in scored] == rows
    for row in scored:
        stats = dict(
            zip(
                STATISTICS,
                compute_text_statistics(pa.array([row.text], "string"))[0].tolist(),
                strict=True,
            )
        )
        logit = sum(
            cell.logit
            for cell in cells
            if all(
                (low is None or stats[name] > low)
                and (high is None or stats[name] <= high)
                for name, low, high in zip(
                    cell.statistics, cell.above, cell.up_to, strict=True
                )
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert [row.predicted for row in scored[-5:]] == [0, 1, 1, 1, 1]


def test_training_sample_is_bounded_and_independent_of_row_order(
    spark, labelled, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        additive_model,
        "fit",
        lambda values, labels, **_: samples.append(np.c_[values, labels]),
    )
    for step in (1, -1):
        docs, labels = (rows[::step] for rows in labelled)
        train_quality_model(
            table(spark, docs * 2), table(spark, labels, LABELS_SCHEMA), sample_size=50
        )
    assert len(samples[0]) == 50 and np.array_equal(*samples)


def test_handles_empty_tables_single_class_labels_and_score_at_threshold(spark, model):
    docs = table(spark, [(1, "abc"), (2, None)])
    assert_rows(score_quality(table(spark, []), model), [])
    untrained = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert_rows(
        score_quality(docs, untrained, threshold=0.5),
        [(1, "abc", 0.5, 1), (2, None, 0.5, 1)],
    )
    single_class_model = train_quality_model(
        docs, table(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_quality(docs, single_class_model).collect()
    ] == pytest.approx([0.75] * 2)


def test_held_out_accuracy_without_label_leakage(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.1")
    labels = dict(
        queries.read_table(spark, folder, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    table(spark, flipped, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    rows = queries.score_document_quality(spark, folder).collect()
    assert sorted(rows) == sorted(
        queries.score_document_quality(spark, str(tmp_path)).collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert {row.doc_id for row in rows if row.held_out} & labels.keys() == held_out
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.doc_id in held_out
            ]
        )
        > 0.93
    )
