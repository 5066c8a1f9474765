"""Test BPE encoding and decoding against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, generate_text, table
from touchledger.llm.queries import SENTENCEPIECE_MODEL, tokenizer_path
from touchledger.llm.sentence_pieces import (
    EncodingMismatchError,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    build_merge_table,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 30,
    "▁",
    "\n",
    "\r",
    ";",
    "-" * 25,
    "the",
    "ing",
    "aaaaaaa",
    "<s>",
    "<0x41>",
    "é",
    "𝔘",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(library):
    return PieceEncoder(library, build_merge_table(library))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts), add_end=False).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_wrong_merge_order_raises_mismatch_error(library):
    merges = build_merge_table(library)
    merges.priorities[:-1] = merges.priorities[:-1].max() - merges.priorities[:-1]
    with pytest.raises(EncodingMismatchError):
        PieceEncoder(library, merges).encode(
            pa.array(["internationalisation thereafter"]), add_end=False
        )


@pytest.mark.parametrize("name", ["unsound", "empty", "blank"])
def test_dataframe_encoding_and_decoding_match_library(spark, library, name):
    model_path, docs = tokenizer_path(SENTENCEPIECE_MODEL), CORPORA[name]
    docs = docs + [
        (9000, generate_text(random.Random(1), 40_000)),
        (9001, "the" * 20_000),
    ] * (name == "unsound")
    token_ids = [library.encode(text or "", add_eos=True) for _, text in docs]
    expected = [
        (*doc, ids, library.decode(ids))
        for doc, ids in zip(docs, token_ids, strict=True)
    ]
    assert_rows(
        decode_pieces(encode_pieces(table(spark, docs), model_path), model_path),
        expected,
    )


def test_null_ids_decode_to_empty_string(spark, library):
    rows = [(None,), ([],), ([None, *library.encode("a b")],)]
    decoded = decode_pieces(
        table(spark, rows, "token_ids array<int>"), tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert_rows(decoded.select("decoded"), [("",), ("",), ("a b",)])
