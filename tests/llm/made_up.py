"""Small synthetic test corpora with exact duplicates, near-duplicates and edge-case rows."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One",
    "two words",
    "123 456 --- ...",
    "Straße ÀÉÎ İstanbul ΣΟΦΟΣ \u212a 東京都 😀😀 e\u0301 a\u00a0b\u2003c\x85d\x1ce",
    "nul\x00inside and a lone \u0301 mark",
    "x" * 300,
    "x" * 299 + "y",
    "again " * 200,
    "\n\nblank lines\n\n  around\r\n\r\n",
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def sort_by_id_and_hash(df: DataFrame) -> list[tuple]:
    """Collect (id, content) rows in the operators' sort order: by id with nulls last, then by row hash."""
    return [
        tuple(row)
        for row in df.orderBy(df[0].asc_nulls_last(), xxhash64(*df.columns)).collect()
    ]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a skewed word frequency distribution and about 20 words per line."""
    words = (
        f"w{int(vocab_size ** rng.random())}" + rng.choice(["", "", "é", "X"])
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 18 + ["\n", "\t "]) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate documents with unique ids: edge cases, chain and star clusters of near-duplicates, and shared passages."""
    rng = random.Random(seed)
    passages = [generate_text(rng, num_words) for num_words in (9, 34, 35, 36, 80)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6]]
    for _ in range(40):
        texts.append(
            f"{generate_text(rng, rng.randrange(60))} {rng.choice(passages)}\n{generate_text(rng, 20)}"
        )
    for num_words in (6, 12, 30, 70, 150, 400):
        base_text = chained_text = generate_text(rng, num_words)
        for _ in range(8):
            chained_text = apply_random_edits(rng, chained_text, 1 + num_words // 60)
            texts += [
                chained_text,
                apply_random_edits(rng, base_text, rng.randrange(2 + num_words // 30)),
            ]
    ids = rng.sample(range(-50, 5000), len(texts) - 2) + [2**62, -(2**62)]
    return list(zip(ids, texts, strict=True))


def with_duplicate_and_null_ids(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus exact duplicates, rows that share an id but differ in content, and rows with null ids."""
    tail = rows[-12:]
    same_id_rows = [(tail[0][0], *row[1:]) for row in rows[25:29]]
    return [
        *rows,
        *tail[:3],
        tail[0],
        *same_id_rows,
        *((None, *row[1:]) for row in (*tail[3:6], tail[3], rows[0])),
    ]


CORPORA = {
    "sound": generate_corpus(1),
    "unsound": with_duplicate_and_null_ids(generate_corpus(2)),
    "empty": [],
    "blank": [(1, None), (2, "")],
}
