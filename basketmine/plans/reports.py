"""Reports over recommendations: per-item summary, hit rate and support choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import DEFAULT_SUPPORT
from basketmine.operators.dictionary import min_count_for
from basketmine.operators.matching import matching_rules
from basketmine.plans.basket_jobs import basket_tokens, user_tokens
from basketmine.plans.model import BasketModel, mine
from basketmine.session import materialize
from basketmine.sources.tables import read_table

# Supports tried when choosing one: from a strict 20% down to 2%.
SUPPORT_GRID = (0.2, 0.15, 0.1, 0.092, 0.05, 0.03, 0.02)


def summarize_recommendations(answers: DataFrame) -> DataFrame:
    """(item, n_users): users per recommended item, item null for users without one."""
    return answers.groupBy("item").agg(F.count(F.lit(1)).alias("n_users"))


def hit_rate(answers: DataFrame, user_lines: DataFrame, next_purchases: DataFrame) -> DataFrame:
    """One row scoring ``answers`` (user_id, line_id, item) against held-out purchases.

    Labelled users are those whose line id has a next purchase; a hit is an
    exact, case-sensitive match of the recommended and the next item.
    """
    labelled = answers.join(
        next_purchases.select(F.col("user_line_id").alias("line_id"), "next_item"), "line_id"
    )
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count("item").alias("n_answered"),
        F.count(F.when(F.col("item") == F.col("next_item"), F.lit(1))).alias("n_hits"),
    )
    return counts.select(
        "n_labelled",
        "n_answered",
        "n_hits",
        F.when(F.col("n_answered") > 0, F.col("n_hits") / F.col("n_answered")).alias("hit_rate"),
        F.when(F.col("n_labelled") > 0, F.col("n_answered") / F.col("n_labelled")).alias("coverage"),
    )


def _scored(model: BasketModel, users: DataFrame) -> DataFrame:
    return model.score(users.select("user_id", "line_id", "items"), "user_id").join(
        users.select("user_id", "line_id"), "user_id"
    )


def recommendation_summary(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """How many users receive each recommended item, including none: (item, n_users)."""
    model = mine(basket_tokens(spark, tables), support)
    return summarize_recommendations(model.score(user_tokens(spark, tables), "user_id"))


def recommendation_hit_rate(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Recommendations scored against held-out next purchases (one row)."""
    model = mine(basket_tokens(spark, tables), support)
    users = user_tokens(spark, tables)
    return hit_rate(_scored(model, users), users, read_table(spark, tables, "next_purchases"))


def _answers_by_support(model: BasketModel, baskets: DataFrame, min_counts: list[int]) -> DataFrame:
    """(codes, step, item): the answer to each distinct basket at each minimum count, where there is one.

    Raising the support takes away rules but changes none, so the best rule at
    a support is the first one whose own count reaches it.
    """
    ranked = model.ranked_rule_codes()
    first = [F.min(F.when(F.col("freq") >= least, F.col("rule_no"))) for least in min_counts]
    best = matching_rules(baskets, ranked, ["rule_no", "freq"]).groupBy("codes").agg(F.array(*first).alias("rules"))
    steps = best.select("codes", F.posexplode("rules").alias("step", "rule_no")).filter(F.col("rule_no").isNotNull())
    return steps.join(ranked.select("rule_no", F.col("consequent_item").alias("item")), "rule_no").drop("rule_no")


def _answer_counts(model: BasketModel, users: DataFrame, min_counts: list[int]) -> list[tuple[int, int]]:
    """(answered, hits) at each minimum count; ``users`` has ``items`` and ``next_item``."""
    held = model.encode(users).filter(F.size("codes") > 0).groupBy("codes", "next_item").agg(F.count(F.lit(1)).alias("n"))
    held = materialize(held)
    answers = _answers_by_support(model, held.select("codes").distinct(), min_counts)
    hit = F.when(F.col("item") == F.col("next_item"), F.col("n")).otherwise(0)
    counts = held.join(answers, "codes").groupBy("step").agg(F.sum("n").alias("answered"), F.sum(hit).alias("hits"))
    found = {row["step"]: (row["answered"], row["hits"]) for row in counts.collect()}
    return [found.get(step, (0, 0)) for step in range(len(min_counts))]


def _model_for_all(spark: SparkSession, tables: str, supports) -> tuple[BasketModel, list[int]]:
    """The model of the lowest support, which holds all others, and each support's minimum count."""
    model = mine(basket_tokens(spark, tables), min(supports))
    return model, [min_count_for(support, model.thresholds.n_baskets) for support in supports]


def support_sweep(spark: SparkSession, tables: str, supports=SUPPORT_GRID) -> DataFrame:
    """Result sizes of mining and recommending at each support of a grid:
    (support, min_count, n_itemsets, max_size, n_rules, n_kept_rules, n_answered)."""
    model, min_counts = _model_for_all(spark, tables, supports)

    def at_each(table: DataFrame, value) -> list[int]:
        return list(table.agg(*[value(F.col("freq") >= least) for least in min_counts]).first())

    count = lambda reached: F.count(F.when(reached, F.lit(1)))
    largest = lambda reached: F.coalesce(F.max(F.when(reached, F.size("codes"))), F.lit(0))
    users = user_tokens(spark, tables).select("items", F.lit(None).cast("string").alias("next_item"))
    rows = zip(
        map(float, supports),
        min_counts,
        at_each(model.itemset_codes, count),
        at_each(model.itemset_codes, largest),
        at_each(model.rule_codes(), count),
        at_each(model.kept_rule_codes(), count),
        [answered for answered, _ in _answer_counts(model, users, min_counts)],
    )
    return spark.createDataFrame(
        list(rows),
        "support double, min_count bigint, n_itemsets bigint, max_size int, n_rules bigint, "
        "n_kept_rules bigint, n_answered bigint",
    )


def tune_support_by_hit_rate(spark: SparkSession, tables: str, supports=SUPPORT_GRID) -> DataFrame:
    """Hits at each support and the chosen one (most hits, ties to the larger support):
    (support, n_answered, n_hits, chosen)."""
    model, min_counts = _model_for_all(spark, tables, supports)
    labels = read_table(spark, tables, "next_purchases").select(F.col("user_line_id").alias("line_id"), "next_item")
    labelled = user_tokens(spark, tables).select("line_id", "items").join(labels, "line_id")
    rows = [(float(s), *counts) for s, counts in zip(supports, _answer_counts(model, labelled, min_counts))]
    best = max(rows, key=lambda r: (r[2], r[0]))
    return spark.createDataFrame(
        [(*row, row == best) for row in rows],
        "support double, n_answered bigint, n_hits bigint, chosen boolean",
    )
