"""Allow or block URLs by host and path rules, using hash-prefix lookups like those of browser blocklists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    expr,
    lit,
    regexp_extract,
    sha2,
    split,
    substring,
)

from touchledger.llm.frames import AliasedFrame, ascii_lower, broadcast_if_small, stage
from touchledger.operators.joins import lookup

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Assign each URL the verdict of its longest matching rule.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The path runs
    from there to ``?``, ``#`` or the end. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. Ties are broken by the longer host, and then in favour of 'block'.

    Each distinct host and path is expanded into lookup expressions: one host suffix plus path prefix for each label
    count and path length used by the rules. These are joined to the rules on the first ``prefix_bytes`` of their
    SHA-256 and verified against the full digest, so the cost per URL does not grow with the number of rules.

    Each input row produces one output row. A null URL, or one without ``://``, has an empty host and path and
    matches no rule. Long URLs are not truncated. Rules are deduplicated.

    Args:
        rules: Columns ``host``, ``path`` and ``verdict``. A null path matches every path. Rules without a host, or
            with a verdict other than 'allow' or 'block', are ignored.
        default: The verdict when no rule matches.

    Returns:
        The input columns plus the following, which overwrite input columns of the same name: ``host``, ``path``,
        ``rule`` (the matched rule's host and path, or null) and ``verdict``.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be one of {VERDICTS}, and a hash prefix must have 1 to 7 bytes"
        )
    frame = AliasedFrame(pages, url=url_col)
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = frame.rows.withColumns({"host": ascii_lower(host), "path": path})

    hashed_rules_df = stage(_hash_rules(rules, prefix_bytes))
    # Collects at most one row per (label count, path length) pair, regardless of the number of rules.
    rule_shapes = sorted(
        hashed_rules_df.select("labels", "path_length").distinct().collect()
    )
    expressions_df = _generate_lookup_expressions(
        parsed_df.select("host", "path").distinct(), rule_shapes
    )
    hashed_urls_df = expressions_df.withColumn("own_digest", sha2("expression", 256))
    hashed_urls_df = hashed_urls_df.select(
        "host",
        "path",
        "own_digest",
        _hash_prefix("own_digest", prefix_bytes).alias("prefix"),
    )
    rule_lookup_df = broadcast_if_small(
        hashed_rules_df.select("prefix", "digest", "precedence"),
        "128 + octet_length(precedence.rule)",
    )
    # Use startswith instead of equality to keep the full digest out of the join key.
    matches_df = lookup(
        hashed_urls_df,
        rule_lookup_df,
        ["prefix"],
        how="inner",
        where="startswith(own_digest, digest)",
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(
        F.max("precedence").alias("winner")
    )

    verdict = coalesce("winner.verdict", lit(default))
    classified_df = lookup(parsed_df, best_matches_df, ["host", "path"])
    return frame.restore(
        classified_df,
        {"host": "host", "path": "path", "rule": "winner.rule", "verdict": verdict},
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_df = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    valid_df = valid_df.select(
        ascii_lower("host").alias("host"), expr("coalesce(path, '') AS path"), "verdict"
    )
    hashed_df = valid_df.distinct().selectExpr(
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        "sha2(host || path, 256) AS digest",
        "struct(length(host || path) AS length, length(host) AS host, verdict, host || path AS rule) AS precedence",
    )
    return hashed_df.withColumn("prefix", _hash_prefix("digest", prefix_bytes))


def _generate_lookup_expressions(
    urls: DataFrame, rule_shapes: list[tuple[int, int]]
) -> DataFrame:
    """Build a host suffix plus path prefix for each URL and each (label count, path length) it is long enough for."""
    shapes_col = lit([list(shape) for shape in rule_shapes]).cast("array<array<int>>")
    exploded_df = urls.select(
        "*", split("host", "[.]").alias("labels"), explode(shapes_col).alias("shape")
    )
    return exploded_df.filter(
        "shape[0] <= size(labels) AND shape[1] <= length(path)"
    ).selectExpr(
        "host",
        "path",
        "array_join(slice(labels, -shape[0], shape[0]), '.') || left(path, shape[1]) AS expression",
    )


def _hash_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("long")
