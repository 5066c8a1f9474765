"""Tests for GRU gradients, model training and language identification on unseen texts."""

import random
import string

import numpy as np
import pytest

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import table
from touchledger.llm import gru
from touchledger.llm.gru import PADDING, Network
from touchledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
RISING, FALLING = "abcé", "écba"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, RISING * i, "rising") for i in range(1, 40)]
    rows += [
        (None, FALLING * 50, "falling"),
        (1, FALLING * 9, "falling"),
        (1, FALLING * 9, "falling"),
    ]
    rows += [(50, "xyz", None), (51, None, "mute"), (52, "123", "mute")]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA), steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = Network.untrained(3, 4, rng)
    weights = [
        5 * weight.astype(np.float64)
        for weight in (initial.inputs, initial.recurrent, initial.outputs)
    ]
    network = Network(*weights)
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 2, 1])
    symbols[4:, 0] = PADDING
    for weight, gradient in zip(
        weights, network.gradients(symbols, labels)[1], strict=True
    ):
        delta = rng.normal(0, 1e-6, weight.shape)
        weight += delta
        loss_plus = network.gradients(symbols, labels)[0]
        weight -= 2 * delta
        loss_minus = network.gradients(symbols, labels)[0]
        weight += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_probabilities():
    network = Network.untrained(3, 4, np.random.default_rng(0))
    padded = np.array([[1], [2], [3], [PADDING], [PADDING]])
    assert network.probabilities(padded)[:3] == pytest.approx(
        network.probabilities(padded[:3])
    )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = (
        RISING * 70,
        FALLING * 3,
        RISING * 5_000 + FALLING * 45_000,
        None,
        "",
        " 12 -- 😀",
    )
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[0])]
    predictions = identify_languages(table(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score, 1)"
    )
    known = [
        (0, "rising", 1.0),
        (None, "rising", 1.0),
        (1, "falling", 1.0),
        (1, "falling", 1.0),
        (2, "falling", 0.9),
    ]
    assert model.languages == ("falling", "rising")
    assert_rows(
        predictions, [*known, (3, "und", 0.0), (4, "und", 0.0), (5, "und", 0.0)]
    )


def test_spans_split_at_language_boundary(spark, model):
    docs = table(spark, [(1, RISING * 64 + FALLING * 128), (2, None)])
    (first, second), null_text_spans = (
        row.lang_spans
        for row in identify_languages(docs, model, with_spans=True).collect()
    )
    # The boundary is at byte 320, but the same two-byte letter ends one language and starts the other.
    assert (first, second, null_text_spans) == (
        (0, first.stop, "rising"),
        (first.stop, 960, "falling"),
        [],
    )
    assert 318 <= first.stop <= 322


def test_empty_tables(spark, model):
    assert_rows(identify_languages(table(spark, []), model), [])
    untrained = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(table(spark, [(1, "abc")]), untrained),
        [(1, "abc", "und", 0.0)],
    )


def reference_forward_pass(network: Network, text: str) -> np.ndarray:
    """Run the bidirectional GRU over the full text byte by byte and mean-pool the per-position probabilities."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + np.abs(values))

    data = text.encode().lower()
    logits = np.zeros((len(data), network.outputs.shape[1]))
    for direction, positions in enumerate(
        (range(len(data)), reversed(range(len(data))))
    ):
        state = np.zeros(network.outputs.shape[2])
        for position in positions:
            input_proj = network.inputs[direction, :, data[position]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("memory", ["learned", "endless"])
def test_scores_match_reference_forward_pass(spark, model, monkeypatch, memory):
    monkeypatch.setattr(gru, "SEGMENTS_PER_READER", 3)
    inputs = model.network.inputs.copy()
    inputs[:, 0] -= 2_000 * (memory == "endless")
    network = Network(inputs, model.network.recurrent, model.network.outputs)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([RISING * 9, FALLING * 9, "X", "é"], k=size))
        for size in (1, 2, 4, 30, 400)
    ]
    predictions = identify_languages(
        table(spark, enumerate(texts)).coalesce(1),
        LanguageModel(model.languages, network),
    )
    for row in predictions.collect():
        pooled = reference_forward_pass(network, row.text)
        assert (row.lang_pred, row.score) == (
            model.languages[pooled.argmax()],
            pytest.approx(pooled.max(), abs=1e-4),
        )


def test_tie_resolves_to_first_language_with_zero_margin(spark, model):
    uniform_network = Network(
        model.network.inputs, model.network.recurrent, 0 * model.network.outputs
    )
    predictions = identify_languages(
        table(spark, [(1, RISING)]),
        LanguageModel(model.languages, uniform_network),
        with_lead=True,
    )
    assert_rows(predictions, [(1, RISING, "falling", 0.5, 0.0)])


def test_training_covers_ends_of_long_texts_and_every_language_with_a_valid_row(spark):
    prefix = "0123456789" * 300
    rows = [(1, prefix + "up " * 600, "rising"), (2, prefix + "down " * 600, "falling")]
    for lang in string.ascii_lowercase[20:]:
        rows += [
            (3, lang * 80, lang),
            *((doc_id, "12 34", lang) for doc_id in range(200)),
        ]
    trained = train_language_model(
        table(spark, rows, LABELLED_SCHEMA), sample_size=4, steps=80
    )
    assert trained.languages == ("falling", "rising", *"uvwxyz")
    predictions = identify_languages(
        table(spark, [(1, "up " * 20), (2, "down " * 20)]), trained
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(1, "rising"), (2, "falling")]
    )
