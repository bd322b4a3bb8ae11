"""Matching baskets against ranked rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.session import broadcast_if_small


def matching_rules(baskets: DataFrame, rules: DataFrame, keep: list[str]) -> DataFrame:
    """Pairs of a basket and a rule whose antecedent it holds and consequent it lacks.

    ``baskets`` has ``codes``; ``rules`` has ``antecedent`` and ``consequent``
    in code space plus the columns in ``keep``.  The equi-key is the
    antecedent's rarest code, so each basket meets only rules anchored at one
    of its own items; the rule table is broadcast when a count shows it small
    and otherwise shuffled, where adaptive execution splits a hot anchor.
    """
    anchored = rules.select("antecedent", "consequent", *keep, F.element_at("antecedent", -1).alias("_anchor"))
    anchored, _ = broadcast_if_small(anchored, BROADCAST_MAX_ROWS)
    exploded = baskets.select("codes", F.explode("codes").alias("_anchor"))
    return (
        exploded.join(anchored, "_anchor")
        .filter(F.forall("antecedent", lambda c: F.array_contains(F.col("codes"), c)))
        .filter(~F.array_contains(F.col("codes"), F.col("consequent")))
        .drop("_anchor")
    )


def best_rule_per_basket(baskets: DataFrame, ranked_rules: DataFrame) -> DataFrame:
    """(codes, rule_no) of the best matching rule of each basket that has one.

    The best rule has the smallest ``rule_no``; one long minimum per basket
    keeps the aggregation hash-based with a map-side partial step.
    """
    return (
        matching_rules(baskets, ranked_rules, ["rule_no"])
        .groupBy("codes")
        .agg(F.min("rule_no").alias("rule_no"))
    )
