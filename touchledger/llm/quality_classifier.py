"""Train a text quality classifier on labelled documents and score a corpus using its lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from touchledger.llm import additive_model
from touchledger.llm.additive_model import AdditiveModel
from touchledger.llm.arrays import list_array
from touchledger.llm.frames import AliasedFrame, with_arrow_columns
from touchledger.llm.text_statistics import STATISTICS, compute_text_statistics
from touchledger.sources.scratch import create_literal_df


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 50_000,
    pairs: int = 8,
    rounds: int = 100,
    rate: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit an additive model on the ``STATISTICS`` features of at most ``sample_size`` labelled documents.

    Sampling is hash-based, so it does not depend on row order or partitioning. Features are computed from the full
    texts on the executors, and the texts themselves are never collected to the driver.

    Ids may be of any type and serve only as the join key between labels and texts. Rows with a null id or a label
    other than 0 or 1 are ignored. Duplicate labels count once, an id with both labels counts for each class, and every
    document with that id is a training example. Unless both classes are present, all texts get the same score, which
    is 0.5 if there are no examples.

    Args:
        labels: A DataFrame with ``id_col`` and ``label_col``, where label 1 marks a high-quality document.
        pairs: Number of pairwise interaction terms, each with its own lookup table.
        rounds: Maximum number of boosting rounds. Training stops early once the fit no longer improves.
        rate: Learning rate applied to each tree.
    """
    texts = AliasedFrame(docs, id=id_col, text=text_col).rows.select("id", "text")
    numeric_labels = AliasedFrame(labels, id=id_col, label=label_col).rows.selectExpr(
        "id", "try_cast(label AS DOUBLE) AS label"
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .distinct()
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64(lit(seed), "id", "label"))
        .orderBy("draw")
        .limit(sample_size)
    )
    # The broadcast side has at most ``sample_size`` rows.
    featurized = with_arrow_columns(
        texts.join(broadcast(sampled_labels), "id"),
        "figures array<float>",
        lambda: _compute_statistics,
    )
    sample = (
        featurized.select("draw", "label", "figures")
        .orderBy("draw", "figures")
        .limit(sample_size)
        .toArrow()
    )
    features = (
        sample["figures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return additive_model.fit(
        features, sample["label"].to_numpy(), pairs=pairs, rounds=rounds, rate=rate
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score each document independently on its full text, without a shuffle. Model size depends only on its bins.

    Each input row produces one output row, and identical texts get identical scores. Null text is scored as an empty
    string. Texts are never chunked or truncated, and processing one takes about 30 times its size in memory.

    Returns:
        The input columns plus ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least
        ``threshold``, otherwise 0). These overwrite any input columns with the same names.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple:
        return (model.probabilities(compute_text_statistics(batch["text"])),)

    corpus = AliasedFrame(docs, text=text_col)
    scored = with_arrow_columns(corpus.rows, "score double", lambda: score_batch)
    return corpus.restore(
        scored, {"score": "score", "predicted": (col("score") >= threshold).cast("int")}
    )


def model_to_df(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table cell, with its logit contribution for texts whose features fall in that cell.

    A cell covers the interval (``above``, ``up_to``] for each of its ``statistics``. A null bound means unbounded.
    """
    cells = [{"statistics": [], "above": [], "up_to": [], "logit": model.intercept}]
    for term in model.terms:
        bounds = [[None, *edges.tolist(), None] for edges in term.edges]
        for bins, logit in np.ndenumerate(term.table):
            lower, upper = (
                [bin_edges[i + side] for bin_edges, i in zip(bounds, bins, strict=True)]
                for side in (0, 1)
            )
            names = [STATISTICS[feature] for feature in term.features]
            cells.append(
                {
                    "statistics": names,
                    "above": lower,
                    "up_to": upper,
                    "logit": float(logit),
                }
            )
    schema = "statistics array<string>, above array<double>, up_to array<double>, logit double"
    return create_literal_df(spark, cells, schema)


def _compute_statistics(batch: pa.RecordBatch) -> tuple:
    return (
        list_array(
            compute_text_statistics(batch["text"]).ravel(),
            np.full(len(batch), len(STATISTICS)),
        ),
    )
