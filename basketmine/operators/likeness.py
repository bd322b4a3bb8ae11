"""Item-to-item likeness learned from baskets, for suggestions where no rule applies.

Two items are alike if they are bought together more than their own counts
explain.  Rare items count too.  A short basket says more about which items
belong together than a long one, so a pair weighs less the longer the basket is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.session import broadcast_if_small, materialize

# Most alike items that each item keeps.
NEAREST = 50
# Added to both items' counts, so that one shared basket of two rare items proves little.
DAMPING = 5
# Weights and likeness are whole multiples of these steps: sums do not depend on their order, so ties stay ties.
WEIGHT_STEPS = 1_000_000
LIKENESS_STEPS = 1_000


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Equal sets of tokens merged: (tokens, n_lines), tokens distinct and sorted."""
    tokens = F.array_sort(F.array_distinct("items")).alias("tokens")
    return baskets.select(tokens).groupBy("tokens").agg(F.count("*").alias("n_lines"))


def item_counts(merged: DataFrame) -> DataFrame:
    """(item, n_lines): lines holding each item, from :func:`distinct_baskets`."""
    return merged.select(F.explode("tokens").alias("item"), "n_lines").groupBy("item").agg(F.sum("n_lines").alias("n_lines"))


def nearest_items(merged: DataFrame, counts: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each item its ``nearest`` most alike items: (item, partner, likeness).

    Likeness is the weight of the shared baskets over the square root of both
    counts.  Pairs are added up before they are shuffled, and only a short list
    per item leaves the task that ranks it.
    """
    weight = F.floor(F.col("n_lines") * WEIGHT_STEPS / F.sqrt(F.size("tokens") - 1)).alias("weight")
    firsts = merged.where("size(tokens) > 1").select("tokens", weight, F.posexplode("tokens").alias("at", "item"))
    pairs = firsts.select("item", F.explode(F.expr("slice(tokens, at + 2, size(tokens))")).alias("partner"), "weight")
    pairs = pairs.groupBy("item", "partner").agg(F.sum("weight").alias("weight"))
    held, _ = broadcast_if_small(counts, BROADCAST_MAX_ROWS)
    for side in ("item", "partner"):
        pairs = pairs.join(held.select(F.col("item").alias(side), F.col("n_lines").alias(f"n_{side}")), side)
    both = (F.col("n_item") + DAMPING).cast("double") * (F.col("n_partner") + DAMPING)
    pairs = pairs.select("item", "partner", F.floor(F.col("weight") * LIKENESS_STEPS / F.sqrt(both)).alias("likeness"))
    pairs = pairs.select(F.explode(F.array(F.struct("item", "partner"), F.struct(F.col("partner").alias("item"), F.col("item").alias("partner")))).alias("p"), "likeness")
    best = Window.partitionBy("item").orderBy(F.desc("likeness"), "partner")
    ranked = pairs.select("p.*", "likeness").withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= nearest).drop("place")


def suggest(wanted: DataFrame, near: DataFrame, counts: DataFrame) -> DataFrame:
    """One item for each distinct set of tokens: (tokens, item).

    The item is the one most like the whole set together, or the item held by
    the most lines if no known item is like any of them; never one of the
    tokens.  Ties go by code point.  It is null only if the set holds every item.
    """
    wanted = materialize(wanted.select("tokens").distinct())
    near, _ = broadcast_if_small(materialize(near), BROADCAST_MAX_ROWS)
    votes = wanted.select("tokens", F.explode("tokens").alias("item")).join(near, "item")
    votes = votes.where(~F.array_contains("tokens", F.col("partner"))).groupBy("tokens", "partner").agg(F.sum("likeness").alias("likeness"))
    chosen = votes.groupBy("tokens").agg(F.min(F.struct((-F.col("likeness")).alias("rank"), "partner")).alias("best"))
    # A set of n tokens lacks one of the n + 1 commonest items, and a line's length is bounded.
    longest = wanted.agg(F.max(F.size("tokens"))).first()[0] or 0
    common = [r["item"] for r in counts.orderBy(F.desc("n_lines"), "item").limit(longest + 1).collect()]
    lacking = F.get(F.array_except(F.array(*map(F.lit, common)).cast("array<string>"), "tokens"), 0)
    return wanted.join(chosen, "tokens", "left").select("tokens", F.coalesce("best.partner", lacking).alias("item"))
