"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps the minimum hash in each sliding
window as its fingerprint. Identical windows have identical fingerprints, so no shared span of at least one window
can be missed. Adjacent windows usually share a fingerprint, so only a fraction of all positions enters the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, regexp_count, regexp_extract_all

from touchledger.llm.frames import (
    KeyedFrame,
    AliasedFrame,
    ascii_lower,
    broadcast_if_small,
    stage,
)
from touchledger.operators.joins import lookup

# A run of ASCII letters, digits and non-ASCII characters. Java matches a character list faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag the words in each document that belong to ``window`` consecutive words shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A non-empty item
    shorter than the window is treated as a single window. Every fingerprint that a document shares with the
    benchmark is expanded into its candidate windows, which are compared word by word, so the result is exact
    and does not depend on ``gram``. Longer n-grams produce fewer false candidates but more fingerprints.

    Each input row produces one output row and is evaluated on its own text, without truncation, even if its id is
    null or duplicated. Document ids must be integers; item ids may be of any type.
    Null and empty texts have no words. Duplicate item ids are listed once, and an item with a null id
    still matches words but is not listed. An empty benchmark matches nothing.

    Returns:
        The input columns plus the following, which replace input columns of the same name: ``n_words``, ``n_hit``,
        ``hit_spans`` (maximal half-open intervals of zero-based word indices), the sorted ``item_ids`` of the
        matched items, and ``contaminated``.
    """
    if min(window, gram) < 1:
        raise ValueError("windows and grams need at least one word")
    corpus = KeyedFrame(docs, id=id_col, text=text_col)
    texts = corpus.rows.select("key", "text")
    windows = stage(
        _build_item_windows(
            AliasedFrame(benchmark, item=item_id_col, text=item_text_col).rows, window
        )
    )
    known = windows.selectExpr("array_join(words, ' ') AS passage", "item")
    findings = stage(
        _findings(
            _verify_candidates(texts, _match_fingerprints(texts, windows, gram), known),
            known,
        )
    )

    with_counts = corpus.rows.withColumn(
        "n_words", coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
    )
    joined = lookup(
        with_counts,
        broadcast_if_small(findings, "32 * size(spans) + 64 * size(items)"),
        ["key"],
    )
    return corpus.restore(
        joined,
        {
            "n_words": "bigint(n_words)",
            "n_hit": "coalesce(n_hit, 0L)",
            "hit_spans": "coalesce(spans, array())",
            "item_ids": "coalesce(items, array())",
            "contaminated": "n_hit IS NOT NULL",
        },
    )


def _words() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0).alias("words")


def _sliding_window_sql(array_col: str, length: int, func_name: str) -> str:
    """Build SQL that applies ``func_name`` to each window of ``length`` elements; null if the array is too short.

    Elements are indexed individually because, inside a loop, ``slice`` copies the whole array on every iteration.
    """
    starts = f"IF(size({array_col}) >= {length}, sequence(0, size({array_col}) - {length}), NULL)"
    elements = [
        f"{array_col}[first]",
        *(f"{array_col}[first + {offset}]" for offset in range(1, length)),
    ]
    return f"transform({starts}, first -> {func_name}({', '.join(elements if length > 1 else elements * 2)}))"


def _word_slice_sql(first: str, length: str) -> str:
    return f"transform(sequence({first}, {first} + {length} - 1), word -> words[word])"


def _winnow(df: DataFrame, reaches: list[int], gram: int) -> DataFrame:
    """Add ``minima_<reach>`` columns with the minimum n-gram hash in each sliding window of ``reach`` words."""
    gram_sizes = {reach: min(reach, gram) for reach in reaches}
    hashes = {
        f"grams_{n}": expr(_sliding_window_sql("words", n, "xxhash64"))
        for n in gram_sizes.values()
    }
    minima = {
        reach: _sliding_window_sql(f"grams_{n}", reach - n + 1, "least")
        for reach, n in gram_sizes.items()
    }
    return df.withColumns(hashes).withColumns(
        {f"minima_{reach}": expr(sql) for reach, sql in minima.items()}
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return one row per item window, with its ``words`` and ``reach``, the number of leading words to fingerprint.

    Documents are winnowed once per distinct reach, so short items round down to a power of two to limit the passes.
    """
    tokenized = items.select("item", _words()).withColumn(
        "length", expr(f"least(size(words), {window})")
    )
    windows = f"transform(sequence(0, size(words) - length), first -> {_word_slice_sql('first', 'length')})"
    reach = (
        f"IF(length = {window}, length, shiftleft(1, length(bin(length)) - 1)) AS reach"
    )
    exploded = tokenized.selectExpr(
        "item",
        "length",
        reach,
        f"explode_outer(IF(length > 0, {windows}, NULL)) AS words",
    )
    return exploded.filter("words IS NOT NULL")


def _match_fingerprints(texts: DataFrame, windows: DataFrame, gram: int) -> DataFrame:
    """Return each document's candidates (``leads``): runs of windows that share a fingerprint with an item window."""
    reaches = sorted(
        row.reach for row in windows.select("reach").distinct().collect()
    ) or [gram]
    run_starts, run_exprs = {}, []
    for reach in reaches:
        minima_col = f"minima_{reach}"
        starts_col = f"changes_{reach}"
        is_run_start = f"at = 0 OR {minima_col}[at] != {minima_col}[at - 1]"
        run_starts[starts_col] = expr(
            f"filter(sequence(0, array_size({minima_col}) - 1), at -> {is_run_start})"
        )
        run_end = f"coalesce(get({starts_col}, run + 1), size({minima_col})) - 1"
        fields = f"{reach} AS reach, first, {run_end} AS last, {minima_col}[first] AS fingerprint"
        run_exprs.append(
            f"coalesce(transform({starts_col}, (first, run) -> struct({fields})), array())"
        )
    winnowed = _winnow(texts.select("key", _words()), reaches, gram).withColumns(
        run_starts
    )
    # An inner explode lets Catalyst infer a filter, which would recompute the arrays in nested loops.
    fingerprints = winnowed.selectExpr(
        "key", f"inline_outer(concat({', '.join(run_exprs)}))"
    )

    when_clauses = " ".join(f"WHEN {reach} THEN minima_{reach}[0]" for reach in reaches)
    windows = _winnow(windows, reaches, gram).withColumn(
        "fingerprint", expr(f"CASE reach {when_clauses} END")
    )
    item_fingerprints = broadcast_if_small(
        stage(windows.select("reach", "fingerprint", "length").distinct())
    )
    matched = lookup(
        fingerprints, item_fingerprints, ["fingerprint", "reach"], how="inner"
    )
    return stage(
        matched.groupBy("key").agg(
            expr("collect_list(struct(first, last, length)) AS leads")
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, known: DataFrame
) -> DataFrame:
    """Return one row per document and candidate ``passage`` that matches an item, with its positions in ``places``."""
    docs = texts.join(broadcast_if_small(candidates, "40 * size(leads)"), "key").select(
        "key", "leads", _words()
    )
    window = f"struct(start, lead.length, array_join({_word_slice_sql('start', 'lead.length')}, ' ') AS passage)"
    expanded = f"flatten(transform(leads, lead -> transform(sequence(lead.first, lead.last), start -> {window})))"
    # If referenced only once, ``words`` would be inlined into the loop and the text re-tokenized for every window.
    passages = docs.selectExpr(
        "key", f"inline_outer(IF(size(words) > 0, {expanded}, NULL))"
    )
    item_passages = broadcast_if_small(
        known.select("passage").distinct(), "64 + octet_length(passage)"
    )
    occurrences = lookup(passages, item_passages, ["passage"], how="semi").groupBy(
        "key", "passage"
    )
    return occurrences.agg(expr("collect_list(struct(start, length)) AS places"))


def _findings(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Aggregate matches per contaminated document. Array sizes are bounded by document length and item count.

    Many items may share an instruction, and a document may repeat it. Each distinct passage in a document is joined
    to its item list once, so the cost is the sum of the item and occurrence counts rather than their product.
    """
    item_ids = known.groupBy("passage").agg(
        expr("sort_array(collect_set(item)) AS items")
    )
    with_items = lookup(
        matches,
        broadcast_if_small(item_ids, "octet_length(passage) + 64 * size(items)"),
        ["passage"],
    )
    aggregated = with_items.groupBy("key").agg(
        expr("flatten(collect_list(places)) AS places"),
        expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
    )
    positions = "flatten(transform(places, place -> sequence(bigint(place.start), place.start + place.length - 1)))"
    hits = aggregated.selectExpr(
        "key", "items", f"sort_array(array_distinct({positions})) AS hit"
    )
    span_starts = "filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1)"
    spans = f"zip_with({span_starts}, {span_ends}, (start, last) -> struct(start AS start, last + 1 AS stop))"
    return hits.selectExpr(
        "key", "items", "bigint(size(hit)) AS n_hit", f"{spans} AS spans"
    )
