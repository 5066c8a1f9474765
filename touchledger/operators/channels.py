"""Classify visits into marketing channels using a priority-ordered rule table.

Each visit has two touchpoints, selected by ``side``: ``last`` is the visit's own traffic source, and ``first``
is the user's first touch as recorded by the tracker. The same rules classify both.
"""

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    expr,
    from_json,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all

# Fields that a rule can match on, at touchpoint level and at visit level.
ARRIVAL_CONDITIONS = (
    "utm_source",
    "utm_medium",
    "utm_term",
    "platform_type",
    "ref_domain",
    "traffic_type",
)
VISIT_CONDITIONS = ("country", "browser_language")
CONDITIONS = ARRIVAL_CONDITIONS + VISIT_CONDITIONS

# Prefix of the ad platform's channels, the only ones with spend data.
PAID_PREFIX = "ad_platform"
# Channels that do not identify an acquisition source.
INSIGNIFICANT_CHANNELS = ("direct", "internal")


class _Shape(NamedTuple):
    """The set of conditions a rule uses. Rules with the same shape share a single exact-match lookup."""

    needs_referrer: bool
    conditions: tuple[str, ...]

    @classmethod
    def of(cls, rule: Row) -> "_Shape":
        return cls(
            bool(rule.needs_referrer),
            tuple(name for name in CONDITIONS if rule[name] is not None),
        )

    def fields(self, side: str) -> dict[str, str]:
        return {
            name: f"{side}_{name}" if name in ARRIVAL_CONDITIONS else name
            for name in self.conditions
        }


def is_paid(source_col: str) -> str:
    """Return a SQL predicate for whether ``source_col`` is an ad platform channel. It never evaluates to null."""
    return f"coalesce(startswith({source_col}, '{PAID_PREFIX}'), false)"


def label_referrals(visits: DataFrame, referrers: DataFrame) -> DataFrame:
    """Add ``last_ref_label``, the partner identified by the visit's own referral link.

    Few visits have a referral link, so the input is scanned twice and only those rows are shuffled.
    """
    labels = referrers.selectExpr("identifier", "ref_label AS last_ref_label")
    referral_visits = lookup(
        visits.filter("ref_from IS NOT NULL"), labels, {"identifier": "ref_from"}
    )
    return union_all([referral_visits, visits.filter("ref_from IS NULL")])


def flag_channels(visits: DataFrame) -> DataFrame:
    """Add the ``is_significant`` and ``is_paid`` flags, both derived from ``last_source``."""
    return visits.selectExpr(
        "*",
        f"coalesce(last_source NOT IN {INSIGNIFICANT_CHANNELS}, false) AS is_significant",
        f"{is_paid('last_source')} AS is_paid",
    )


class ChannelRules:
    """Rule-based channel classifier. A null condition is a wildcard; the lowest priority value wins.

    The rule table is maintained manually and does not grow with traffic, so it is inlined in the query plan.
    """

    def __init__(self, rules: DataFrame):
        self._table = rules
        self._rules = rules.collect()
        self._by_shape = defaultdict(list)
        for rule in self._rules:
            self._by_shape[_Shape.of(rule)].append(rule)

    @property
    def paid_channels(self) -> list[str]:
        """The ad platform channels defined by the rules, or ``[PAID_PREFIX]`` if there are none."""
        return sorted(
            {
                rule.channel
                for rule in self._rules
                if rule.channel.startswith(PAID_PREFIX)
            }
        ) or [PAID_PREFIX]

    def classify(self, visits: DataFrame, side: str) -> DataFrame:
        """Add ``<side>_source``, null where no rule matches. Requires the ``<side>_ref_label`` column."""
        matched = self._with_matches(visits, side)
        channels = map_from_arrays(
            _json_literal([rule.priority for rule in self._rules], "array<bigint>"),
            _json_literal([rule.channel for rule in self._rules], "array<string>"),
        )
        return matched.withColumn(
            f"{side}_source", try_element_at(channels, array_min("matches"))
        ).drop("matches")

    def audit(self, visits: DataFrame) -> DataFrame:
        """Count the visits each rule matches and wins on last touch, and flag shadowed rules."""
        pattern_counts = self._with_matches(visits, "last").groupBy("matches").count()
        match_counts = (
            pattern_counts.selectExpr(
                "explode(matches) AS leader", "array_min(matches) AS winner", "count"
            )
            .groupBy("leader")
            .agg(
                expr("sum(count) AS matched"),
                expr("sum(IF(leader = winner, count, 0)) AS won"),
            )
        )
        # Rules with identical conditions match the same visits; only the lowest priority value (`leader`) can win.
        conditions_window = Window.partitionBy(
            expr("coalesce(needs_referrer, false)"), *CONDITIONS
        )
        rules = self._table.withColumn(
            "leader", F.min("priority").over(conditions_window)
        )
        rule_stats = rules.join(match_counts, "leader", "left").selectExpr(
            "priority",
            "channel",
            "coalesce(matched, 0) AS matched_visits",
            "IF(priority = leader, coalesce(won, 0), 0) AS won_visits",
        )
        return rule_stats.selectExpr(
            "*", "matched_visits > 0 AND won_visits = 0 AS is_shadowed"
        )

    def compare(self, proposed: "ChannelRules", visits: DataFrame) -> DataFrame:
        """Count visits by last-touch channel under the current and ``proposed`` rules, to preview a rule change."""
        current = self.classify(visits, "last").withColumnRenamed(
            "last_source", "source"
        )
        comparison = proposed.classify(current, "last").withColumnRenamed(
            "last_source", "proposed_source"
        )
        return comparison.groupBy("source", "proposed_source").agg(
            expr("count(*) AS visits")
        )

    def _with_matches(self, visits: DataFrame, side: str) -> DataFrame:
        """Add the ``matches`` array: the lowest matching priority value for each shape, or null if none matches."""
        matches = []
        for shape, rules in self._by_shape.items():
            priority = _lookup_rule_priority(shape, rules, side)
            matches.append(
                when(isnotnull(f"{side}_ref_label"), priority)
                if shape.needs_referrer
                else priority
            )
        return visits.withColumn("matches", array(*matches).cast("array<bigint>"))


def _lookup_rule_priority(shape: _Shape, rules: list[Row], side: str) -> Column:
    """Look up the matching rule's priority in a nested map literal with one level per condition."""
    depth = len(shape.conditions)
    entry = _json_literal(
        _build_nested_lookup(rules, shape.conditions),
        "map<string," * depth + "bigint" + ">" * depth,
    )
    for field in shape.fields(side).values():
        entry = try_element_at(entry, field)
    return entry


def _build_nested_lookup(rules: list[Row], conditions: tuple[str, ...]) -> dict | int:
    if not conditions:
        return min(rule.priority for rule in rules)
    rules_by_value = defaultdict(list)
    for rule in rules:
        rules_by_value[rule[conditions[0]]].append(rule)
    return {
        value: _build_nested_lookup(group, conditions[1:])
        for value, group in rules_by_value.items()
    }


def _json_literal(value: dict | list | int, data_type: str) -> Column:
    if isinstance(value, int):
        return lit(value).cast(data_type)
    return from_json(lit(json.dumps(value)), data_type)
