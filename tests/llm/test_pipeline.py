"""Test that each corpus pipeline stage drops the bad records injected for it and keeps clean records."""

import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.made_up import table
from touchledger.llm.queries import SENTENCEPIECE_MODEL, read_table, tokenizer_path

# The trailing column names deliberately collide with the operators' output columns.
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, key long"


def generate_sentence(
    seed: int,
    num_words: int = 60,
    syllables: tuple = ("ka", "mo", "ri", "tu", "ne", "sa", "lo"),
) -> str:
    """Generate random words in the synthetic language defined by ``syllables``."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


def write_inputs(
    spark, folder, texts: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, lang, None, len(text or ""), "own", None, 7)
        for doc_id, text, lang in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_only_its_target_records(spark, tmp_path, monkeypatch):
    footer = generate_sentence(100, 12)
    benchmark_text = generate_sentence(101, 15)
    texts = [(doc_id, generate_sentence(doc_id), "ka") for doc_id in range(10)]
    texts += [
        (10, generate_sentence(10, syllables=("zß", "qx", "vé", "jy")), "zq"),
        (11, generate_sentence(11, 30_000), None),
    ]
    texts += [
        (12, f"{generate_sentence(12)}\n{footer}", "ka"),
        (13, f"{footer} ka\n{generate_sentence(13)}", "ka"),
    ]
    texts += [(None, generate_sentence(14), "ka"), texts[0]]
    bad_rows_by_stage = {
        "language_id": [(20, None, "ka"), (21, "", None), (22, "12 34 --", "ka")],
        "line_dedup": [(30, generate_sentence(1).upper(), "ka")],
        "jaccard_join": [
            (
                40,
                re.sub(r"((?:\S+ ){9}\S+) ", "\\1\n", generate_sentence(2)) + " more",
                "ka",
            )
        ],
        "decontamination": [
            (50, f"{generate_sentence(50)} {benchmark_text.title()}.", "ka")
        ],
    }
    texts += [row for rows in bad_rows_by_stage.values() for row in rows]
    stage_outputs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs: stage_outputs.append(original_stage(docs)) or stage_outputs[-1],
    )
    result = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, texts, [(1, benchmark_text), (2, None)])
    ).collect()

    remaining_ids = {doc_id for doc_id, _, _ in texts}
    for (name, _), docs in zip(corpus_pipeline.STAGES[:-1], stage_outputs):
        remaining_ids -= {doc_id for doc_id, _, _ in bad_rows_by_stage[name]}
        assert {row.doc_id for row in docs.collect()} == remaining_ids
        assert docs.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes

    processor = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))
    assert len(result) == len(remaining_ids) == 15
    assert [row.text for row in result if row.doc_id == 13] == [generate_sentence(13)]
    for row in result:
        assert row.token_ids == processor.encode(
            row.text, add_eos=True
        ) and row.n_tokens == len(row.token_ids)
        assert (row.n_chars, row.round_trip, row.score, row.kept, row.key) == (
            len(row.text),
            True,
            "own",
            None,
            7,
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, None, None]),
        ("line_dedup", [1, 2, 3, None, None]),
        ("jaccard_join", [1, 2, 3, None, None]),
        ("decontamination", [1, 1, 2, 3, None, None]),
        ("sentencepiece", [1, 1, 2, 3, None, None, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, name, kept
):
    duplicate = generate_sentence(1)
    contaminated = generate_sentence(2)
    texts = [
        (1, duplicate, "ka"),
        (1, duplicate, "ka"),
        (None, duplicate, None),
        (None, contaminated, "ka"),
    ]
    texts += [(2, None, "ka"), (3, "", None), (None, None, None)]
    folder = write_inputs(spark, tmp_path, texts, [(None, contaminated), (1, None)])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, folder, "documents"), folder
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    rows = [(1, generate_sentence(1), None), (2, "12 34", None), (3, None, None)]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    assert (
        corpus_pipeline.filter_by_language_confidence(spark, docs, "").collect()
        == rows[:1]
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
    assert result.isEmpty() and result.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trip",
    ]


def test_error_names_missing_column(spark):
    with pytest.raises(ValueError, match="n_chars"):
        corpus_pipeline.deduplicate_lines(spark, table(spark, []), "")


def test_line_dedup_drops_near_duplicates_entirely_but_keeps_documents_sharing_a_footer(
    spark,
):
    originals = [
        [generate_sentence(100 * doc_id + line, 8) for line in range(20)]
        for doc_id in range(5)
    ]
    footer = "\n".join(originals[0][:3])
    # Replace two of the eight words in every fifth line, which puts that line below the similarity threshold.
    near_duplicates = [
        [line if i % 5 else f"one two {line[18:]}" for i, line in enumerate(lines)]
        for lines in originals
    ]
    texts = ["\n".join(lines) for lines in (*originals, *near_duplicates)] + [
        f"{generate_sentence(7_000, 24)}\n{footer}"
    ]
    docs = table(
        spark,
        [(*row, 0) for row in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    deduplicated = {
        row.doc_id: row.text
        for row in corpus_pipeline.deduplicate_lines(spark, docs, "").collect()
    }
    assert deduplicated == dict(enumerate(texts[:5])) | {
        10: generate_sentence(7_000, 24)
    }


def test_language_filter_keeps_nearly_all_clean_documents_with_100_languages(spark):
    rng = random.Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    languages = [tuple(rng.sample(syllables, 12)) for _ in range(100)]
    rows = [
        (
            doc_id,
            generate_sentence(doc_id, 40, languages[doc_id % 100]),
            f"l{doc_id % 100}",
        )
        for doc_id in range(1_500)
    ]
    filtered = corpus_pipeline.filter_by_language_confidence(
        spark, table(spark, rows, "doc_id long, text string, lang string"), ""
    )
    assert filtered.count() > 0.99 * len(rows)


def test_encoding_stage_overwrites_existing_output_columns(spark):
    docs = table(
        spark,
        [("a b", 7, 7, "own")],
        "text string, TOKEN_IDS int, n_tokens int, decoded string",
    )
    encoded = corpus_pipeline.encode_documents(spark, docs, "")
    assert encoded.columns == ["text", "decoded", "token_ids", "n_tokens", "round_trip"]
    assert encoded.drop("token_ids").collect() == [("a b", "own", 3, True)]
