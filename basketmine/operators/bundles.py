"""Rules that suggest several items at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.session import broadcast_if_small, materialize


def bundle_rules(itemsets: DataFrame) -> DataFrame:
    """Every split of a set of ``itemsets`` (codes, freq) into an antecedent and
    a bundle of two or more items: (antecedent, bundle, confidence, freq).

    Bundles grow by one item at a time, always by one that comes later in the
    set, so each split appears once.  Every antecedent is itself a frequent
    set, so its count is looked up.
    """
    largest = itemsets.agg(F.max(F.size("codes"))).first()[0] or 0
    grown = itemsets.where("size(codes) > 2").select(F.col("codes").alias("antecedent"), F.expr("cast(array() as array<int>)").alias("bundle"), "freq")
    splits = grown.limit(0)
    for size in range(1, largest):
        later = F.filter("antecedent", lambda c: F.coalesce(c > F.try_element_at("bundle", F.lit(-1)), F.lit(True)))
        grown = grown.where("size(antecedent) > 1").select("antecedent", "bundle", "freq", F.explode(later).alias("moved")).select(
            F.array_remove("antecedent", F.col("moved")).alias("antecedent"),
            F.concat("bundle", F.array("moved")).alias("bundle"),
            "freq",
        )
        grown = materialize(grown)
        if size > 1:
            splits = splits.unionByName(grown)
    counts = itemsets.select(F.col("codes").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    confidence = F.col("freq").cast("double") / F.col("antecedent_freq").cast("double")
    return splits.join(counts, "antecedent").select("antecedent", "bundle", confidence.alias("confidence"), "freq")


def first_bundle_per_basket(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(codes, rule_no) of the first rule of each basket that holds the whole
    antecedent and nothing of the bundle.  A basket meets only rules whose
    rarest antecedent item it holds."""
    anchored = rules.select("antecedent", "bundle", "rule_no", F.element_at("antecedent", -1).alias("anchor"))
    anchored, _ = broadcast_if_small(anchored, BROADCAST_MAX_ROWS)
    met = baskets.select("codes", F.explode("codes").alias("anchor")).join(anchored, "anchor")
    fits = F.forall("antecedent", lambda c: F.array_contains("codes", c)) & ~F.arrays_overlap("codes", "bundle")
    return met.where(fits).groupBy("codes").agg(F.min("rule_no").alias("rule_no"))
