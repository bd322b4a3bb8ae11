"""Jobs over checkout lines from store tills (the ``purchase_lines`` table).

Lines are first reduced to one per ``line_key`` (the earliest delivery), then
assembled into baskets, one per checkout.  Mining over baskets counts every
set, single items included, by the baskets that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, DEFAULT_SUPPORT
from basketmine.operators.dictionary import Thresholds, build_dictionary, min_count_for
from basketmine.operators.mining import compress_codes, count_candidates
from basketmine.operators.purchases import (
    assemble_baskets,
    dedupe_lines,
    latest_basket_per_user,
    with_calendar,
    with_clean_item,
)
from basketmine.operators.sequences import frequent_sequences
from basketmine.plans.model import BasketModel, mine
from basketmine.session import broadcast_if_small, materialize, new_work_dir
from basketmine.sources.tables import read_table


def _write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def checkout_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets assembled from the deduplicated checkout lines."""
    return materialize(assemble_baskets(dedupe_lines(read_table(spark, tables, "purchase_lines"))))


def dedupe_purchase_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write one row per checkout line (earliest delivery, with ``n_deliveries``)
    as a table and return it."""
    output = output or new_work_dir(spark, "dedupe_purchase_lines")
    return _write_table(dedupe_lines(read_table(spark, tables, "purchase_lines")), output)


def purchase_baskets(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write one row per checkout (user, store, first scan, distinct clean items,
    line count) as a table keyed by basket_id and return it."""
    output = output or new_work_dir(spark, "purchase_baskets")
    baskets = assemble_baskets(dedupe_lines(read_table(spark, tables, "purchase_lines")))
    return _write_table(baskets, output)


def checkout_model(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> BasketModel:
    return mine(checkout_baskets(spark, tables), support, count_repeats=False)


def purchase_frequent_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets over checkout baskets: (items, size, freq)."""
    return checkout_model(spark, tables, support).itemsets()


def purchase_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Kept rules over checkout baskets: (antecedent, consequent, confidence, freq)."""
    return checkout_model(spark, tables, support).kept_rules().select("antecedent", "consequent", "confidence", "freq")


def recommend_from_latest_basket(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """One suggestion per loyalty account from its latest checkout:
    (user_id, basket_id, item, confidence).  Writes the model's itemsets and
    kept rules and the suggestions as tables under ``output``."""
    output = output or new_work_dir(spark, "recommend_from_latest_basket")
    baskets = checkout_baskets(spark, tables)
    model = mine(baskets, support, count_repeats=False)
    model.itemsets().write.parquet(f"{output}/itemsets")
    model.kept_rules().write.parquet(f"{output}/kept_rules")
    latest = latest_basket_per_user(baskets)
    scored = model.score(latest.select("user_id", "basket_id", "items"), "user_id")
    result = scored.join(latest.select("user_id", "basket_id"), "user_id").select(
        "user_id", "basket_id", "item", "confidence"
    )
    return _write_table(result, f"{output}/recommendations")


def frequent_purchase_sequences(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """What accounts buy in which order: every sequence of item sets that a
    share of them, and at least two, follow across checkouts: (pattern, n_sets, freq)."""
    baskets = checkout_baskets(spark, tables).where("user_id is not null and size(items) > 0")
    n_accounts = baskets.select("user_id").distinct().count()
    return frequent_sequences(baskets, max(2, min_count_for(support, n_accounts)))


def store_frequent_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets of each store against its own basket count, never
    below two baskets: (store_id, items, size, freq)."""
    baskets = checkout_baskets(spark, tables)
    model = mine(baskets, support, count_repeats=False, group_cols=("store_id",), min_count_floor=2)
    return model.itemsets()


def calendar_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Checkout baskets with their ``day`` and ``month``."""
    return materialize(with_calendar(assemble_baskets(dedupe_lines(read_table(spark, tables, "purchase_lines")))))


def _monthly_model(spark: SparkSession, tables: str, support: float) -> tuple[DataFrame, BasketModel]:
    baskets = calendar_baskets(spark, tables)
    return baskets, mine(baskets, support, count_repeats=False, group_cols=("month",))


def monthly_frequent_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets of each calendar month: (month, items, size, freq)."""
    return _monthly_model(spark, tables, support)[1].itemsets()


def monthly_counts(baskets: DataFrame, model: BasketModel) -> DataFrame:
    """Baskets of every month that hold each itemset frequent in some month: (items, month, freq)."""
    itemsets = materialize(model.itemsets().select("items", "size", "freq"))
    tracked = itemsets.select("items").distinct()
    # Tracked items are coded once for all months, the commonest first, and
    # every tracked set is counted in every month with a containment join on its rarest item.
    items = itemsets.where("size = 1").groupBy(F.col("items")[0].alias("item")).agg(F.sum("freq").alias("freq"))
    dictionary = build_dictionary(items, Thresholds((), 0.0, min_count=0))
    months = [r["month"] for r in model.thresholds.table.select("month").collect()]
    coded = dictionary.encode(tracked, "items", "codes")
    candidates = coded.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")))
    encoded = dictionary.encode(baskets.select("month", "items"), "items", "codes")
    compressed = materialize(compress_codes(encoded, ("month",), min_size=1))
    counted = count_candidates(compressed, candidates.select("month", "codes"), ("month",))
    counted = candidates.join(counted, ["month", "codes"], "left")
    return counted.select(F.array_sort("items").alias("items"), "month", F.coalesce(F.col("freq"), F.lit(0)).cast("long").alias("freq"))


def itemset_support_drift(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """For every itemset frequent in some month, its support in every month:
    (items, month, freq, support, frequent)."""
    baskets, model = _monthly_model(spark, tables, support)
    table, _ = broadcast_if_small(model.thresholds.table, BROADCAST_MAX_ROWS)
    return monthly_counts(baskets, model).join(table, "month").select(
        "items",
        "month",
        "freq",
        (F.col("freq") / F.col("n_baskets")).alias("support"),
        (F.col("freq") >= F.col("min_count")).alias("frequent"),
    )


def monthly_rule_changes(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Kept rules that appeared or disappeared from one month to the next:
    (month, antecedent, consequent, change, confidence)."""
    _, model = _monthly_model(spark, tables, support)
    rules = materialize(model.rules().select("month", "antecedent", "consequent", "confidence"))
    kept = materialize(model.kept_rules().select("month", "antecedent", "consequent"))
    months = sorted(r["month"] for r in model.thresholds.table.select("month").collect())
    steps = spark.createDataFrame(list(zip(months[:-1], months[1:])), "previous date, month date")
    key = ["month", "antecedent", "consequent"]
    now = kept.join(F.broadcast(steps.select("month")), "month").withColumn("_now", F.lit(True))
    before = (
        kept.withColumnRenamed("month", "previous")
        .join(F.broadcast(steps), "previous")
        .select(*key)
        .withColumn("_before", F.lit(True))
    )
    changed = now.join(before, key, "full_outer").filter(F.col("_now").isNull() | F.col("_before").isNull())
    return (
        changed.withColumn("change", F.when(F.col("_now"), F.lit("new")).otherwise(F.lit("gone")))
        .join(rules, key, "left")
        .select(*key, "change", "confidence")
    )


def daily_top_items_per_store(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """For each store and day, the ``top`` items held by the most baskets:
    (store_id, day, item_rank, item, n_baskets).  A store-day window holds
    one row per distinct item sold that day, so it stays small."""
    baskets = with_calendar(checkout_baskets(spark, tables))
    counts = (
        baskets.select("store_id", "day", F.explode("items").alias("item"))
        .groupBy("store_id", "day", "item")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    window = Window.partitionBy("store_id", "day").orderBy(F.col("n_baskets").desc(), F.col("item"))
    return (
        counts.withColumn("item_rank", F.row_number().over(window).cast("int"))
        .filter(F.col("item_rank") <= top)
        .select("store_id", "day", "item_rank", "item", "n_baskets")
    )


def checked_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated checkout lines with ``clean_item`` and the ``reason`` why
    they name no catalog item, null where they do."""
    lines = with_clean_item(dedupe_lines(read_table(spark, tables, "purchase_lines")))
    catalog = read_table(spark, tables, "item_catalog").select(F.col("item").alias("clean_item")).distinct()
    catalog, _ = broadcast_if_small(catalog, BROADCAST_MAX_ROWS)
    checked = lines.join(catalog.withColumn("_known", F.lit(True)), "clean_item", "left").withColumn(
        "reason",
        F.when(F.col("clean_item").isNull(), F.lit("null_item"))
        .when(F.col("_known").isNull(), F.lit("unknown_item")),
    )
    return materialize(checked.drop("_known"))


def write_quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Write the lines that have a ``reason``: (line_key, basket_id, raw_item, reason)."""
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "line_key", "basket_id", F.col("item").alias("raw_item"), "reason"
    )
    return _write_table(quarantine, path)


def purchase_line_validation(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Check checkout lines against the catalog.  Valid lines go to a clean
    table, the others with their reason to a quarantine table; returns
    (line_key, basket_id, raw_item, reason) of the quarantined lines."""
    output = output or new_work_dir(spark, "purchase_line_validation")
    checked = checked_lines(spark, tables)
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{output}/clean")
    return write_quarantine(checked, f"{output}/quarantine")
