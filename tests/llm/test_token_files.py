"""Token files round-trip the tokenizers library's output for each text, in order, with a valid ORC layout."""

import random

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.brute_force import assert_rows
from tests.llm.made_up import CORPORA, sort_by_id_and_hash, generate_text, table
from touchledger.llm import frames, word_cache
from touchledger.llm.queries import WORD_TOKENIZER, tokenizer_path
from touchledger.llm.token_files import read_token_files, write_token_files


def round_trip(spark, output_dir, docs: list[tuple], tokenizer_name: str) -> None:
    write_token_files(
        table(spark, docs), str(output_dir), tokenizer_path(tokenizer_name), end_id=2
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    expected = []
    offset = 0
    for doc_id, text in sort_by_id_and_hash(table(spark, docs)):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    assert_rows(read_token_files(spark, str(output_dir)), expected)


@pytest.mark.parametrize("name", ["unsound", "empty", "blank"])
def test_round_trip_matches_full_text_tokenization(spark, tmp_path, name):
    round_trip(spark, tmp_path, CORPORA[name], WORD_TOKENIZER)


@pytest.mark.parametrize("tokenizer_name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_with_small_batches_full_cache_and_long_text(
    spark, tmp_path, monkeypatch, tokenizer_name
):
    monkeypatch.setattr(frames, "BATCH_BYTES", 2_000)
    monkeypatch.setattr(word_cache, "CAPACITY", 300)
    extra_docs = [
        (9000, generate_text(random.Random(1), 40_000)),
        (9001, "it's <|endoftext|> and a<|startoftext|>b, ΟΔΟΣ \x01 x"),
    ]
    round_trip(spark, tmp_path, [*CORPORA["sound"], *extra_docs], tokenizer_name)


def test_files_have_sorted_stripes_bloom_filters_and_predicate_pushdown(
    spark, tmp_path
):
    num_docs = 4_000 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_docs).selectExpr(
        f"{num_docs} - id AS doc_id", "repeat(string(id % 97), 3) AS text"
    )
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        stripe_bytes=1_000,
    )

    paths = sorted((tmp_path / "documents").glob("*.orc"))
    files = [pyarrow.orc.ORCFile(path) for path in paths]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(1, num_docs + 1))
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1_000
        and file.file_version == "0.12"
        for file in files
    )

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(paths[0])), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(kind in footer for kind in ("ROW_INDEX", "BLOOM_FILTER", "DIRECT_V2"))

    lookup_df = (
        read_token_files(spark, str(tmp_path)).filter("doc_id = 77").select("doc_id")
    )
    assert (
        "EqualTo(doc_id,77)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(lookup_df, [(77,)])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=2)
