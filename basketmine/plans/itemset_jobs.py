"""Jobs that ask more of item sets than how often they are bought: which sets
suffice to know all counts, which are worth most, which mix levels of the
catalog, which rules are no chance, and which items to offer together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, DEFAULT_SUPPORT
from basketmine.functions.ordering import item_order_key
from basketmine.operators import condensed
from basketmine.operators.bundles import bundle_rules, first_bundle_per_basket
from basketmine.operators.dictionary import ItemDictionary, min_count_for
from basketmine.operators.high_value import high_value_sets
from basketmine.operators.lookup import map_tokens
from basketmine.operators.mining import pair_codes
from basketmine.operators.numbering import SMALL_TABLE_ROWS, number_rows
from basketmine.operators.purchases import dedupe_lines, with_clean_item
from basketmine.operators.significance import discoveries, with_chance
from basketmine.plans.basket_jobs import basket_model, basket_tokens, user_tokens
from basketmine.plans.checkout_jobs import checkout_model
from basketmine.plans.model import BasketModel, mine
from basketmine.session import broadcast_if_small, materialize, new_work_dir
from basketmine.sources.tables import read_table

HIGH_VALUE_SHARE = 0.02
FALSE_RULE_SHARE = 0.05


def closed_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets without a larger one of the same count: (items, size,
    freq, is_maximal).  The count of any frequent itemset is the largest
    ``freq`` among the rows that contain it."""
    model = basket_model(spark, tables, support, count_repeats=False)
    closed = model.dictionary.decode(condensed.closed_itemsets(model.itemset_codes), "codes", "items")
    return closed.select(F.array_sort("items").alias("items"), F.size("codes").alias("size"), "freq", "is_maximal")


def significant_rules(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, false_share: float = FALSE_RULE_SHARE
) -> DataFrame:
    """Checkout rules in which every antecedent item matters beyond chance:
    (antecedent, consequent, confidence, freq, log10_p)."""
    model = checkout_model(spark, tables, support)
    tested = with_chance(model.rule_codes(), model.itemset_codes, model.thresholds.n_baskets)
    kept = model.decode_rules(discoveries(tested, false_share))
    return kept.select("antecedent", "consequent", "confidence", "freq", (F.col("log_p") / F.log(F.lit(10.0))).alias("log10_p"))


def high_value_itemsets(
    spark: SparkSession, tables: str, value_share: float = HIGH_VALUE_SHARE, support: float = HIGH_VALUE_SHARE
) -> DataFrame:
    """Item sets that bring in at least ``value_share`` of the revenue in the
    baskets that hold them whole, at least ``support`` of all baskets:
    (items, size, n_baskets, value, value_share).  Lines without a usable
    price, or with a negative amount, are worth nothing."""
    lines = with_clean_item(dedupe_lines(read_table(spark, tables, "purchase_lines")))
    amount = F.col("qty") * F.col("unit_price")
    worth = F.when((amount >= 0) & (amount < float("inf")), amount).otherwise(0.0)
    # One row per basket and item, the basket's lines without an item included: they count as a basket.
    values = lines.groupBy("basket_id", F.col("clean_item").alias("item")).agg(F.sum(worth).alias("value"))
    values = materialize(values)
    n_baskets = values.select("basket_id").distinct().count()
    values = values.where("item is not null")
    total = values.agg(F.sum("value")).first()[0] or 0.0
    found = high_value_sets(values, min_count_for(support, n_baskets), value_share * total)
    return found.withColumn("value_share", F.col("value") / F.lit(total))


def _catalog_elements(catalog: DataFrame) -> dict[str, F.Column]:
    """An item's own element and those of the levels above it, null where it has none."""
    return {level: F.concat(F.lit(f"{level}:"), F.col(level)) for level in ("item", "category", "department")}


def multilevel_model(baskets: DataFrame, catalog: DataFrame, support: float) -> BasketModel:
    """Mine ``baskets`` (basket_id, items) with each item's category and
    department beside it.  Pairs from one catalog row are dropped once pairs
    are counted, so no larger set can hold one."""
    levels = _catalog_elements(catalog)
    named = catalog.select(F.col("item").alias("code"), *[c.alias(name) for name, c in levels.items()])
    for name in levels:
        baskets = map_tokens(baskets, "items", named, "code", name, f"of_{name}")
    baskets = materialize(baskets.select("basket_id", F.concat(*[f"of_{name}" for name in levels]).alias("items")))
    rows = named.select(F.array_compact(F.array(*levels)).alias("items"))

    def without_own_levels(dictionary: ItemDictionary, level: DataFrame) -> DataFrame:
        related = dictionary.encode(rows, "items", "row").select(F.explode(pair_codes("row")).alias("codes")).distinct()
        return level.join(related, "codes", "left_anti")

    return mine(baskets, support, count_repeats=False, keep_pairs=without_own_levels)


def multilevel_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent sets of items, categories and departments, none beside its own
    category or department: (elements, size, freq)."""
    model = multilevel_model(basket_tokens(spark, tables), read_table(spark, tables, "item_catalog"), support)
    return model.itemsets().select(F.col("items").alias("elements"), "size", "freq")


def recommend_bundles(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """One row per user line: the two or more further items most likely to be
    bought together by holders of the user's basket: (user_id, items,
    confidence), nulls when no rule matches.  Equal confidence goes to the
    larger bundle, then to the one with the earlier items.  All bundle rules
    are written as a table under ``output``."""
    output = output or new_work_dir(spark, "recommend_bundles")
    model = basket_model(spark, tables, support)
    rules = model.dictionary.decode(bundle_rules(model.itemset_codes), "bundle", "items")
    rules = materialize(rules.withColumn("ordered", F.array_sort(F.transform("items", item_order_key))))
    small = rules.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    order = [F.col("confidence").desc(), F.size("bundle").desc(), F.col("ordered"), F.col("antecedent")]
    rules = number_rows(rules, order, "rule_no", small=small).withColumn("items", F.col("ordered.item")).drop("ordered")
    named = model.dictionary.decode(rules, "antecedent", "antecedent_items")
    named.select(F.array_sort("antecedent_items").alias("antecedent"), F.col("items").alias("bundle"), "confidence", "freq").write.parquet(
        f"{output}/bundle_rules"
    )
    users = materialize(model.encode(user_tokens(spark, tables)).select("user_id", "codes"))
    held = users.where("size(codes) > 0")
    best = first_bundle_per_basket(held.select("codes").distinct(), rules)
    answers = materialize(best.join(rules.select("rule_no", "items", "confidence"), "rule_no").drop("rule_no"))
    answers, _ = broadcast_if_small(answers, BROADCAST_MAX_ROWS)
    # Users without a frequent item match nothing and would all meet under one key.
    answered = held.join(answers, "codes", "left").unionByName(users.where("size(codes) = 0"), allowMissingColumns=True)
    return answered.select("user_id", "items", "confidence")
