"""Suggestions for users whom no association rule matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, DEFAULT_SUPPORT
from basketmine.operators.likeness import distinct_baskets, item_counts, nearest_items, suggest
from basketmine.plans.basket_jobs import basket_tokens, user_tokens
from basketmine.plans.model import mine
from basketmine.session import broadcast_if_small, materialize, new_work_dir
from basketmine.sources.tables import read_table


def suggest_items(users: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add to ``users`` (items array) the column ``item``, learned from ``baskets``, and
    ``common_item``, the item held by the most baskets that the user lacks."""
    merged = materialize(distinct_baskets(baskets))
    counts = materialize(item_counts(merged))
    users = users.withColumn("tokens", F.array_sort(F.array_distinct("items")))
    sets = materialize(users.select("tokens").distinct())
    nothing = counts.sparkSession.createDataFrame([], "item string, partner string, likeness long")
    answers = suggest(sets, nearest_items(merged, counts), counts)
    common = suggest(sets, nothing, counts).withColumnRenamed("item", "common_item")
    answers, _ = broadcast_if_small(materialize(answers.join(common, "tokens")), BROADCAST_MAX_ROWS)
    return users.join(answers, "tokens", "left").drop("tokens")


def recommend_unmatched_users(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """An item for every user whom no rule matches: (user_id, item).

    Items come from what is bought together in the basket lines.  Held-out next
    purchases only judge them: ``<output>/hits`` gets one row with the labelled
    users, the hits, and the hits of always naming the commonest item.
    """
    output = output or new_work_dir(spark, "recommend_unmatched_users")
    baskets = basket_tokens(spark, tables)
    users = materialize(user_tokens(spark, tables))
    answered = mine(baskets, support).score(users, "user_id")
    unmatched = users.join(answered.where("item is null").select("user_id"), "user_id", "left_semi")
    suggested = materialize(suggest_items(unmatched, baskets))
    labels = read_table(spark, tables, "next_purchases").select(F.col("user_line_id").alias("line_id"), "next_item")
    hits = suggested.join(labels, "line_id").agg(
        F.count("*").alias("n_labelled"),
        F.count_if(F.col("item") == F.col("next_item")).alias("n_hits"),
        F.count_if(F.col("common_item") == F.col("next_item")).alias("n_common_item_hits"),
    )
    hits.coalesce(1).write.parquet(f"{output}/hits")
    return suggested.select("user_id", "item")
