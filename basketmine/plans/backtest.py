"""How well rules mined from earlier checkouts predict later ones.

Every month is mined and counted once.  A set that is frequent over several
months together is frequent in at least one of them, so the sets frequent in
some month are all that any window can need; their counts in each month,
added up, give the model of every window of months from the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, DEFAULT_SUPPORT
from basketmine.operators.dictionary import Thresholds, build_dictionary, min_count_column
from basketmine.plans.checkout_jobs import calendar_baskets, monthly_counts
from basketmine.plans.model import BasketModel, mine
from basketmine.session import broadcast_if_small, materialize


RESULT_SCHEMA = "month date, n_accounts long, n_answered long, n_hits long, hit_rate double"


def _window_models(baskets: DataFrame, support: float) -> BasketModel:
    """One model per month but the first, each over the baskets of all earlier months."""
    # A hair below the support, so that rounding cannot lose a set that only just reaches it over several months.
    monthly = mine(baskets, support * (1 - 1e-12), count_repeats=False, group_cols=("month",))
    sizes = monthly.thresholds.table.select("month", "n_baskets")
    earlier = sizes.select(F.col("month").alias("counted"), F.col("n_baskets").alias("n"))
    windows = sizes.select("month").join(earlier, F.col("counted") < F.col("month"))
    table = windows.groupBy("month").agg(F.sum("n").alias("n_baskets"))
    thresholds = Thresholds(("month",), support, table=materialize(table.withColumn("min_count", min_count_column(support, F.col("n_baskets")))))
    counts = monthly_counts(baskets, monthly).withColumnRenamed("month", "counted")
    spans, _ = broadcast_if_small(materialize(windows.select("month", "counted")), BROADCAST_MAX_ROWS)
    itemsets = counts.join(spans, "counted").groupBy("month", "items").agg(F.sum("freq").alias("freq"))
    itemsets = materialize(thresholds.keep(itemsets))
    singles = itemsets.where("size(items) = 1").select("month", F.col("items")[0].alias("item"), "freq")
    dictionary = build_dictionary(singles, thresholds)
    codes = dictionary.encode(itemsets, "items", "codes").select("month", "codes", "freq")
    return BasketModel(dictionary, thresholds, materialize(codes), count_repeats=False)


def backtest(baskets: DataFrame, support: float) -> DataFrame:
    """Score the rules of all earlier months on each month of ``baskets``
    (basket_id, user_id, basket_ts, items, month)."""
    months = materialize(baskets.select("month").distinct())
    first = months.agg(F.min("month")).first()[0]
    if months.count() < 2:
        return baskets.sparkSession.createDataFrame([], RESULT_SCHEMA)
    known = baskets.where("user_id is not null")
    # An account has one row per month, however many baskets it has.
    active = known.groupBy("user_id", "month").agg(F.max(F.struct("basket_ts", "basket_id")).alias("latest"))
    before = F.lag("latest").over(Window.partitionBy("user_id").orderBy("month"))
    tests = active.select("user_id", "month", before.alias("before")).where("before is not null")
    tests = tests.select("user_id", "month", F.col("before.basket_id").alias("basket_id"))
    tests = materialize(tests.join(baskets.select("basket_id", "items"), "basket_id").withColumn("test", F.struct("month", "user_id")))
    scored = _window_models(baskets, support).score(tests, "test").select("test.*", "item")
    bought = known.select("user_id", "month", F.explode("items").alias("item")).distinct().withColumn("hit", F.lit(1))
    results = scored.join(bought, ["user_id", "month", "item"], "left").groupBy("month").agg(
        F.count("*").alias("n_accounts"), F.count("item").alias("n_answered"), F.count("hit").alias("n_hits")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accounts", "n_answered", "n_hits")]
    results = months.where(F.col("month") > F.lit(first)).join(results, "month", "left").select("month", *counts)
    return results.withColumn("hit_rate", F.when(F.col("n_answered") > 0, F.col("n_hits") / F.col("n_answered")))


def backtest_checkout_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Per month but the first: accounts that bought before and in it, how many get an
    item from the rules of all earlier months, and how many then bought it:
    (month, n_accounts, n_answered, n_hits, hit_rate)."""
    return backtest(calendar_baskets(spark, tables), support)
