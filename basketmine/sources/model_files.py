"""A mined model saved as three text datasets, and its reader.

* ``itemsets``: one itemset per line, items rarest first, then ``[count]``;
* ``frequent_items``: one frequent item per line, most frequent first;
* ``item_ranks``: ``item rank`` per line.

Keep each saved model in its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.operators.dictionary import Thresholds, build_dictionary
from basketmine.plans.model import BasketModel
from basketmine.session import broadcast_if_small, materialize
from basketmine.sources.writers import itemset_lines

ITEMSETS = "itemsets"
FREQUENT_ITEMS = "frequent_items"
ITEM_RANKS = "item_ranks"

# An itemset line: space-separated items, then the count in brackets.  An item
# may hold any other character, also those that end a line in a pattern.
ITEMSET_LINE = r"(?s)\A(.+)\[([0-9]+)\]\z"
RANK_LINE = r"(?s)\A(.*) ([0-9]+)\z"


def save_model(model: BasketModel, folder: str) -> DataFrame:
    """Write the three datasets of ``model`` under ``folder``; return the itemset lines."""
    folder = folder.rstrip("/")
    lines = itemset_lines(model, with_counts=True)
    lines.write.mode("errorifexists").text(f"{folder}/{ITEMSETS}")
    table = model.dictionary.table
    table.orderBy("item_rank").select("item").write.mode("errorifexists").text(f"{folder}/{FREQUENT_ITEMS}")
    table.orderBy("item_rank").select(
        F.concat_ws(" ", "item", F.col("item_rank").cast("string")).alias("line")
    ).write.mode("errorifexists").text(f"{folder}/{ITEM_RANKS}")
    return lines


@dataclass
class LoadedModel:
    """Itemsets rebuilt from saved text: ``itemsets`` (items, freq, rank_of_rarest),
    ``ranks`` (item, item_rank) and the ``rejected`` lines with a reason."""

    itemsets: DataFrame
    ranks: DataFrame
    rejected: DataFrame

    def basket_model(self) -> BasketModel:
        """The model to derive rules and score baskets with, as right after mining.

        The number of baskets it was mined from is not saved.  Itemsets with an
        item that has no count of its own are left out.
        """
        itemsets = materialize(self.itemsets)
        counts = itemsets.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("item"), "freq")
        thresholds = Thresholds((), None, min_count=1)
        dictionary = build_dictionary(counts, thresholds)
        codes = dictionary.encode(itemsets, "items", "codes").filter(F.size("codes") == F.size("items"))
        return BasketModel(dictionary, thresholds, materialize(codes.select("codes", "freq")), count_repeats=True)


def load_model(spark: SparkSession, folder: str) -> LoadedModel:
    """Parse a saved model.  Itemset lines without a count, or naming an item
    missing from the rank list, are rejected rather than loaded."""
    folder = folder.rstrip("/")
    raw = spark.read.schema("value string").text(f"{folder}/{ITEMSETS}").select(F.col("value").alias("line"))
    listed = spark.read.schema("value string").text(f"{folder}/{FREQUENT_ITEMS}").select(F.col("value").alias("item"))
    rank_lines = spark.read.schema("value string").text(f"{folder}/{ITEM_RANKS}")
    ranks = rank_lines.select(
        F.regexp_extract("value", RANK_LINE, 1).alias("item"),
        F.regexp_extract("value", RANK_LINE, 2).cast("int").alias("item_rank"),
    ).join(listed, "item", "left_semi")
    parsed = raw.select(
        "line",
        F.regexp_extract("line", ITEMSET_LINE, 1).alias("_items"),
        F.regexp_extract("line", ITEMSET_LINE, 2).alias("_count"),
    )
    no_count = parsed.filter(F.col("_count") == "").select("line", F.lit("no count").alias("reason"))
    counted = parsed.filter(F.col("_count") != "").select(
        "line", F.split("_items", " ").alias("items"), F.col("_count").cast("long").alias("freq")
    )
    ranks_b, _ = broadcast_if_small(ranks, BROADCAST_MAX_ROWS)
    resolved = (
        counted.select("line", "freq", F.explode("items").alias("item"))
        .join(ranks_b, "item", "left")
        .groupBy("line", "freq")
        .agg(
            F.array_sort(F.collect_list("item")).alias("items"),
            F.max("item_rank").alias("rank_of_rarest"),
            F.count(F.lit(1)).alias("_n"),
            F.count("item_rank").alias("_known"),
        )
    )
    unknown = resolved.filter(F.col("_n") != F.col("_known")).select(
        "line", F.lit("item missing from the rank list").alias("reason")
    )
    itemsets = resolved.filter(F.col("_n") == F.col("_known")).select("items", "freq", "rank_of_rarest")
    return LoadedModel(itemsets, ranks, no_count.unionByName(unknown))
