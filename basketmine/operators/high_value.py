"""Item sets by the money they bring in when bought together.

The value of a set does not fall as the set grows, so it cannot stop the
search by itself.  The worth of all baskets that hold a set can: it falls as
the set grows, and no set inside those baskets is worth more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.operators.dictionary import Thresholds, build_dictionary
from basketmine.operators.mining import candidates_from
from basketmine.session import broadcast_if_small, materialize

# Sums of doubles depend on their order in the last digits; the bound leaves room for that.
_ROUNDING = 1e-9


def _merged(rows: DataFrame) -> DataFrame:
    """Baskets with equal items added up: (codes, entries, weight, worth), where
    ``entries`` holds (code, value) by ascending code.  ``rows`` is (basket_id, code, value)."""
    entries = F.array_sort(F.collect_list(F.struct("code", "value")))
    baskets = rows.groupBy("basket_id").agg(entries.alias("entries"))
    each = baskets.select(F.col("entries.code").alias("codes"), F.explode("entries").alias("e"))
    sums = each.groupBy("codes", F.col("e.code").alias("code")).agg(F.sum("e.value").alias("value"), F.count("*").alias("weight"))
    return sums.groupBy("codes").agg(entries.alias("entries"), F.max("weight").alias("weight"), F.sum("value").alias("worth"))


def _pairs(merged: DataFrame) -> DataFrame:
    rest = lambda i: F.slice("entries", i + 2, F.size("entries"))
    pair = lambda x, y: F.struct(F.array(x["code"], y["code"]).alias("codes"), (x["value"] + y["value"]).alias("value"))
    pairs = F.flatten(F.transform("entries", lambda x, i: F.transform(rest(i), lambda y: pair(x, y))))
    return merged.select("weight", "worth", F.explode(pairs).alias("pair")).select("pair.*", "weight", "worth")


def _held(merged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate with each merged basket that holds it, met at its rarest item."""
    candidates = candidates.select("codes", F.element_at("codes", -1).alias("anchor"))
    candidates, _ = broadcast_if_small(candidates, BROADCAST_MAX_ROWS)
    baskets = merged.select("entries", "weight", "worth", F.explode("codes").alias("anchor"))
    bought = F.filter("entries", lambda e: F.array_contains("codes", e["code"]))
    met = baskets.join(candidates, "anchor").select("codes", "weight", "worth", bought.alias("bought"))
    value = F.aggregate("bought", F.lit(0.0), lambda total, e: total + e["value"])
    return met.where("size(bought) = size(codes)").select("codes", value.alias("value"), "weight", "worth")


def high_value_sets(values: DataFrame, min_count: int, min_value: float) -> DataFrame:
    """Sets held by at least ``min_count`` baskets whose own items are worth at
    least ``min_value`` there: (items, size, n_baskets, value).

    ``values`` has one row per basket and item: (basket_id, item, value >= 0).
    """
    worth = F.sum("value").over(Window.partitionBy("basket_id"))
    values = materialize(values.withColumn("worth", worth))
    enough = (F.col("freq") >= min_count) & (F.col("worth") > 0) & (F.col("worth") >= min_value * (1 - _ROUNDING))
    totals = [F.sum("value").alias("value"), F.sum("worth").alias("worth")]
    singles = materialize(values.groupBy("item").agg(F.count("*").alias("freq"), *totals).where(enough))
    dictionary = build_dictionary(singles.select("item", "freq"), Thresholds((), None, min_count=min_count))
    codes, _ = broadcast_if_small(dictionary.table.select("item", "code"), BROADCAST_MAX_ROWS)
    merged = materialize(_merged(values.join(codes, "item").select("basket_id", "code", "value")))
    level = singles.join(codes, "item").select(F.array("code").alias("codes"), "freq", "value", "worth")
    found, size = level, 1
    while level.count() > size:
        size += 1
        held = _pairs(merged) if size == 2 else _held(merged, materialize(candidates_from(level, size)))
        level = materialize(held.groupBy("codes").agg(F.sum("weight").alias("freq"), *totals).where(enough))
        found = found.unionByName(level)
    found = dictionary.decode(found.where((F.col("value") > 0) & (F.col("value") >= min_value)), "codes", "items")
    return found.select(F.array_sort("items").alias("items"), F.size("codes").alias("size"), F.col("freq").alias("n_baskets"), "value")
