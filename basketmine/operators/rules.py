"""Association rules with one consequent, their pruning and their ranking.

Rules live in code space: ``antecedent`` is a sorted code array and
``consequent`` a code, both from the model's dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.functions.ordering import item_order_columns
from basketmine.operators.numbering import SMALL_TABLE_ROWS, number_rows
from basketmine.session import materialize

RULE_KEY = ["antecedent", "consequent"]


def derive_rules(itemsets: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """For each itemset Z of size >= 2 and each c in Z, the rule Z - {c} -> c.

    ``itemsets`` is (group..., codes, freq) including single items.  Output:
    (group..., antecedent, consequent, confidence, freq, antecedent_freq) with
    confidence = freq / antecedent_freq as one unrounded double division.
    """
    larger = itemsets.filter(F.size("codes") >= 2).select(
        *group_cols, "codes", "freq", F.explode("codes").alias("consequent")
    )
    larger = larger.withColumn("antecedent", F.array_remove("codes", F.col("consequent")))
    antecedents = itemsets.select(F.col("codes").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    return larger.join(antecedents, "antecedent").select(
        *group_cols,
        "antecedent",
        "consequent",
        (F.col("freq").cast("double") / F.col("antecedent_freq").cast("double")).alias("confidence"),
        "freq",
        "antecedent_freq",
    )


def prune_rules(rules: DataFrame) -> DataFrame:
    """Keep a rule only if its confidence rises strictly over its parents, recursively.

    A parent of A -> c is (A minus one item) -> c.  One-item antecedents are
    always kept.  A longer rule is dropped when some parent has a confidence
    greater or equal to its own (a violator), or when some parent was itself
    dropped.  Every parent of a rule is itself a rule (its itemset is a subset
    of a frequent set), so each level is one equi-join on (parent, consequent);
    the loop runs once per antecedent size and never compares a rule with
    more than its direct parents.
    """
    sized = rules.select(*RULE_KEY, "confidence", F.size("antecedent").alias("_n"))
    parent_keys = sized.filter(F.col("_n") >= 2).select(
        *RULE_KEY, "confidence", "_n", F.explode("antecedent").alias("_drop")
    ).withColumn("parent", F.array_remove("antecedent", F.col("_drop")))
    parents = sized.select(
        F.col("antecedent").alias("parent"), "consequent", F.col("confidence").alias("parent_confidence")
    )
    links = materialize(parent_keys.join(parents, ["parent", "consequent"]).drop("_drop"))
    violators = (
        links.filter(F.col("parent_confidence") >= F.col("confidence")).select(*RULE_KEY, "_n").distinct()
    )
    largest = sized.agg(F.max("_n")).first()[0] or 0
    violators = materialize(violators)
    dropped_level = violators.filter(F.col("_n") == 2)
    dropped = [dropped_level]
    for size in range(3, largest + 1):
        inherited = (
            links.filter(F.col("_n") == size)
            .join(
                dropped_level.select(F.col("antecedent").alias("parent"), "consequent"),
                ["parent", "consequent"],
                "left_semi",
            )
            .select(*RULE_KEY, "_n")
        )
        dropped_level = violators.filter(F.col("_n") == size).unionByName(inherited).distinct()
        dropped.append(dropped_level)
    all_dropped = dropped[0]
    for level in dropped[1:]:
        all_dropped = all_dropped.unionByName(level)
    return rules.join(all_dropped.select(*RULE_KEY), RULE_KEY, "left_anti")


def rank_rules(rules: DataFrame, consequent_item: str = "consequent_item") -> DataFrame:
    """Add ``priority`` and ``rule_no`` to rules carrying their consequent item.

    ``rules`` is a materialized, model-sized table, so counting it is cheap.

    Order: confidence descending, then the consequent by
    :func:`~basketmine.functions.ordering.item_order_key`.  ``priority`` is 1 +
    the number of distinct (confidence, consequent) pairs strictly earlier, so
    equal rules share it; ``rule_no`` extends the order with the antecedent to
    a total order, so the smallest ``rule_no`` a basket matches is its answer.
    """
    order = [F.col("confidence").desc(), *item_order_columns(F.col(consequent_item))]
    small = rules.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    pairs = rules.select("confidence", consequent_item).distinct()
    priorities = number_rows(pairs, order, name="priority", small=small).withColumn(
        "priority", (F.col("priority") + 1).cast("int")
    )
    numbered = number_rows(rules, [*order, F.col("antecedent")], name="rule_no", small=small)
    return numbered.join(priorities, ["confidence", consequent_item])
