"""The offer run: raw checkout lines in, one purchasable new item per loyalty account out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, DEFAULT_SUPPORT
from basketmine.operators.matching import best_rule_per_basket
from basketmine.operators.purchases import assemble_baskets
from basketmine.plans.checkout_jobs import checked_lines, write_quarantine
from basketmine.plans.model import mine
from basketmine.session import broadcast_if_small, materialize, new_work_dir
from basketmine.sources.tables import read_table


def publish_account_offers(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """One row per account: (user_id, item, item_name, list_price, confidence).

    The item is the consequent of the best kept rule that the account's whole
    history matches; it is active in the catalog and new to the account.  All
    four columns are null where no rule is left.  Under ``output``, lines
    without a catalog item are written to ``quarantine`` with their reason, and
    the offers to ``offers``.
    """
    output = output or new_work_dir(spark, "publish_account_offers")
    lines = checked_lines(spark, tables)
    write_quarantine(lines, f"{output}/quarantine")
    # Lines set aside still count as part of their basket, but bring no item.
    known = lines.withColumn("item", F.when(F.col("reason").isNull(), F.col("item")))
    baskets = materialize(assemble_baskets(known))
    model = mine(baskets, support, count_repeats=False)
    catalog = read_table(spark, tables, "item_catalog")
    active = catalog.where("active").select(F.col("item").alias("consequent_item"), "item_name", "list_price")
    rules = materialize(model.ranked_rule_codes().join(active, "consequent_item"))
    # An account's history holds each frequent item once, however many baskets it has.
    bought = model.encode(baskets.where("user_id is not null")).select("user_id", F.explode_outer("codes").alias("code"))
    histories = bought.groupBy("user_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    histories = materialize(histories)
    held = histories.where("size(codes) > 0")
    best = best_rule_per_basket(held.select("codes").distinct(), rules)
    offers = best.join(rules.select("rule_no", F.col("consequent_item").alias("item"), "item_name", "list_price", "confidence"), "rule_no")
    offers, _ = broadcast_if_small(materialize(offers), BROADCAST_MAX_ROWS)
    # Accounts without a frequent item match nothing and would all meet under one key.
    offered = held.join(offers, "codes", "left").unionByName(histories.where("size(codes) = 0"), allowMissingColumns=True)
    offered.select("user_id", "item", "item_name", "list_price", "confidence").write.parquet(f"{output}/offers")
    return spark.read.parquet(f"{output}/offers")
