"""Test token alignment groups, links and counts against full-text encoding and brute-force token comparison."""

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table
from touchledger.llm import queries, word_cache
from touchledger.llm.queries import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, tokenizer_path
from touchledger.llm.token_alignment import (
    LINK_RULES,
    LinkCounts,
    align_tokens,
    coalesce,
)
from touchledger.llm.vocabularies import JointEncoder, TokenizerFile

TEXTS = (
    *EDGE_CASE_TEXTS,
    " ",
    "ends with a space ",
    "  it's   indented\n\n    def f():\r\n\t pass \n ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a lower▁block reads as a space",
    "unbelievable internationalization",
)


def get_tokenizer_paths() -> tuple[str, str]:
    return tokenizer_path(BYTE_TOKENIZER), tokenizer_path(SENTENCEPIECE_MODEL)


@cache
def load_reference_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


@cache
def load_joint_encoder() -> JointEncoder:
    return JointEncoder(
        *(TokenizerFile.read(path).load() for path in get_tokenizer_paths())
    )


def expected_tokens(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Encode the full text with each reference tokenizer and return its tokens as (id, start, end)."""
    if not text or "▁" in text:
        return [], []
    a, b = load_reference_tokenizers()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_ends = list(accumulate(len(a.id_to_token(id_)) for id_ in a_ids))
    pieces = (
        "." if b.is_byte(id_) else b.id_to_piece(id_).replace("▁", " ") for id_ in b_ids
    )
    b_ends = list(accumulate(len(piece.encode()) for piece in pieces))
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    return list(zip(a_ids, [0, *a_ends], a_ends)), list(
        zip(b_ids, [0, *b_ends], b_ends)
    )


def groups(text: str | None) -> list[str]:
    sides = expected_tokens(text)
    shared_ends = {end for _, _, end in sides[0]} & {end for _, _, end in sides[1]}
    a, b = (
        "".join(
            f"{id_}{' ' if end in shared_ends else ','}" for id_, _, end in side
        ).split()
        for side in sides
    )
    return [f"{a_group}|{b_group}" for a_group, b_group in zip(a, b, strict=True)]


def expected_summaries(docs: list[tuple]) -> list[tuple]:
    """Return the expected ``compute_token_alignments`` rows, linking tokens that share an end offset."""
    links = []
    for a, b in (expected_tokens(text) for _, text in docs):
        b_id_by_end = {end: id_ for id_, _, end in b}
        links.append(
            [(id_, b_id_by_end[end]) for id_, _, end in a if end in b_id_by_end]
        )
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *map(len, (*expected_tokens(text), groups(text), doc_links)),
            sum(counts[pair] == max_counts[pair[1]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            sha256(";".join(groups(text)).encode()).hexdigest() if doc_links else "",
        )
        for (doc_id, text), doc_links in zip(docs, links, strict=True)
    ]


@pytest.mark.parametrize("link", LINK_RULES)
def test_links_match_brute_force(spark, link):
    is_linked = {
        "overlap": lambda a, b: a[1] < b[2] and b[1] < a[2],
        "start": lambda a, b: a[1] == b[1],
        "end": lambda a, b: a[2] == b[2],
    }[link]
    expected = []
    for doc_id, text in enumerate(TEXTS):
        a, b = expected_tokens(text)
        links = [
            (i, j)
            for i, a_token in enumerate(a)
            for j, b_token in enumerate(b)
            if is_linked(a_token, b_token)
        ]
        pairs = sorted(Counter((a[i][0], b[j][0]) for i, j in links).items())
        expected.append(
            (
                doc_id,
                text,
                *([id_ for id_, _, _ in side] for side in (a, b)),
                len(groups(text)),
                ";".join(groups(text)),
                *([pair[side] for pair in links] for side in (0, 1)),
                [
                    {"a_id": a_id, "b_id": b_id, "links": count}
                    for (a_id, b_id), count in pairs
                ],
            )
        )
    assert_rows(
        align_tokens(
            table(spark, enumerate(TEXTS)).coalesce(2),
            *get_tokenizer_paths(),
            link=link,
        ),
        expected,
    )


@pytest.mark.parametrize("corpus", ["odd", "sample", "blank", "empty"])
def test_alignment_query_matches_brute_force(
    spark, sample_data, tmp_path, monkeypatch, corpus
):
    monkeypatch.setattr(word_cache, "CAPACITY", 100)
    long_texts = generate_text(random.Random(0), 40_000), "x" * 30_000
    docs = {
        "odd": lambda: [
            *enumerate((*TEXTS, *long_texts)),
            (3, "one"),
            (3, "another"),
            (None, "one"),
            (None, None),
        ],
        "sample": queries.read_table(spark, str(sample_data / "sf0.001"), "documents")
        .select("doc_id", "text")
        .collect,
        "blank": lambda: [(1, None), (2, "")],
        "empty": list,
    }[corpus]()
    table(spark, docs).coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.compute_token_alignments(spark, str(tmp_path)), expected_summaries(docs)
    )


def test_tied_pairs_are_all_marked_best(spark):
    def make_pairs(*entries: tuple) -> list[dict]:
        return [dict(zip(("a_id", "b_id", "links"), entry)) for entry in entries]

    rows = [
        ("x", make_pairs((1, 9, 2), (2, 9, 1))),
        ("y", make_pairs((2, 9, 1), (3, 9, 1))),
        ("z", None),
    ]
    counts = LinkCounts(
        table(
            spark,
            rows,
            "key string, id_pairs array<struct<a_id: int, b_id: int, links: int>>",
        )
    )
    assert_rows(counts.pairs, [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)])
    assert_rows(
        counts.documents().drop("id_pairs"), [("x", 3, 6), ("y", 1, 3), ("z", 0, 0)]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \n\t\r\x85\xa0 ▁'s1.é東😀ab"), min_size=1, max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = zip(
        *(
            side.to_pylist()
            for side in load_joint_encoder().encode(pa.array(texts, pa.string()))
        )
    )
    assert list(actual) == [
        tuple([id_ for id_, _, _ in side] for side in expected_tokens(text))
        for text in texts
    ]


def test_large_group_yields_fewer_pairs_than_tokens():
    alignment = coalesce(np.arange(0, 200_001, 2), np.r_[0, 1:200_000:2, 200_000])
    assert (len(alignment.a_firsts), len(alignment.a_overlaps)) == (1, 200_000)


def test_rejects_unknown_link_rules_and_tokenizer_formats(spark):
    with pytest.raises(ValueError, match="link rule"):
        align_tokens(table(spark, []), *get_tokenizer_paths(), link="middle")
    with pytest.raises(ValueError, match="neither"):
        align_tokens(table(spark, []), "ranks.tiktoken", get_tokenizer_paths()[1])
