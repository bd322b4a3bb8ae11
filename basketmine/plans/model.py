"""The mined model: item dictionary, thresholds and frequent itemsets.

``mine`` turns baskets (one row per basket with an ``items`` token array) into
a :class:`BasketModel`; the model derives rules, prunes and ranks them, and
scores user baskets.  Everything stays in DataFrames; only scalars (the
basket count, the level sizes) and a bounded item dictionary reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.operators.dictionary import ItemDictionary, Thresholds, build_dictionary, count_items
from basketmine.operators.matching import best_rule_per_basket
from basketmine.operators.mining import compress_codes, mine_levels
from basketmine.operators.rules import derive_rules, prune_rules, rank_rules
from basketmine.session import broadcast_if_small, materialize


@dataclass
class BasketModel:
    """Frequent itemsets in code space plus what is needed to read them."""

    dictionary: ItemDictionary
    thresholds: Thresholds
    itemset_codes: DataFrame  # (group..., codes, freq)
    count_repeats: bool
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def group_cols(self) -> tuple[str, ...]:
        return self.thresholds.group_cols

    @property
    def min_count(self) -> int | None:
        return self.thresholds.min_count

    # -- itemsets -------------------------------------------------------------
    def itemsets(self) -> DataFrame:
        """(group..., items, size, freq): items ascending by code point."""
        decoded = self.dictionary.decode(self.itemset_codes, "codes", "_items")
        return decoded.select(
            *self.group_cols,
            F.array_sort("_items").alias("items"),
            F.size("codes").cast("int").alias("size"),
            "freq",
        )

    # -- rules ----------------------------------------------------------------
    def rule_codes(self) -> DataFrame:
        """All rules in code space (group..., antecedent, consequent, confidence, freq, antecedent_freq)."""
        if "rules" not in self._cache:
            self._cache["rules"] = materialize(derive_rules(self.itemset_codes, self.group_cols))
        return self._cache["rules"]

    def kept_rule_codes(self) -> DataFrame:
        if "kept" not in self._cache:
            self._cache["kept"] = materialize(prune_rules(self.rule_codes()))
        return self._cache["kept"]

    def ranked_rule_codes(self) -> DataFrame:
        """Kept rules with ``consequent_item``, ``priority`` and ``rule_no``."""
        if "ranked" not in self._cache:
            kept = self.dictionary.decode(
                self.kept_rule_codes().withColumn("_c", F.array("consequent")), "_c", "_ci"
            ).withColumn("consequent_item", F.element_at("_ci", 1)).drop("_c", "_ci")
            self._cache["ranked"] = materialize(rank_rules(kept))
        return self._cache["ranked"]

    def decode_rules(self, rules: DataFrame) -> DataFrame:
        """Replace code columns of rules by items: antecedent ascending by code point."""
        with_items = self.dictionary.decode(rules.withColumn("_c", F.array("consequent")), "_c", "_ci")
        with_items = self.dictionary.decode(with_items, "antecedent", "_ai")
        return (
            with_items.withColumn("antecedent", F.array_sort("_ai"))
            .withColumn("consequent", F.element_at("_ci", 1))
            .drop("_c", "_ci", "_ai")
        )

    def rules(self) -> DataFrame:
        cols = [*self.group_cols, "antecedent", "consequent", "confidence", "freq", "antecedent_freq"]
        return self.decode_rules(self.rule_codes()).select(*cols)

    def kept_rules(self) -> DataFrame:
        cols = [*self.group_cols, "antecedent", "consequent", "confidence", "freq", "antecedent_freq"]
        return self.decode_rules(self.kept_rule_codes()).select(*cols)

    # -- scoring --------------------------------------------------------------
    def encode(self, baskets: DataFrame, items: str = "items") -> DataFrame:
        """Add ``codes``: the distinct frequent items of each basket."""
        return self.dictionary.encode(baskets, items, "codes")

    def best_answers(self, distinct_baskets: DataFrame) -> DataFrame:
        """(codes, item, confidence, antecedent) for each distinct basket that matches a rule."""
        ranked = self.ranked_rule_codes()
        best = best_rule_per_basket(distinct_baskets, ranked)
        if "answers" not in self._cache:
            answers = self.decode_rules(ranked.select("rule_no", "antecedent", "consequent", "confidence"))
            self._cache["answers"] = broadcast_if_small(
                materialize(
                    answers.select(
                        "rule_no",
                        F.col("consequent").alias("item"),
                        "confidence",
                        F.col("antecedent").alias("rule_antecedent"),
                    )
                ),
                BROADCAST_MAX_ROWS,
            )[0]
        return best.join(self._cache["answers"], "rule_no").drop("rule_no")

    def score(self, baskets: DataFrame, key: str) -> DataFrame:
        """Score baskets (``key``, ``items``): one row per input row with
        ``item``, ``confidence`` and ``rule_antecedent`` of the best rule (nulls
        when none).  Equal encoded baskets are scored once and the answers are
        joined back, so a basket content held by many rows costs one match."""
        encoded = self.encode(baskets).select(key, "codes")
        held = encoded.filter(F.size("codes") > 0)
        answers = materialize(self.best_answers(held.select("codes").distinct()))
        answers, _ = broadcast_if_small(answers, BROADCAST_MAX_ROWS)
        # Baskets without a frequent item (possibly a large share of all rows)
        # cannot match a rule; they skip the join instead of meeting in one
        # shuffle partition under the empty key.
        empty = encoded.filter(F.size("codes") == 0)
        return held.join(answers, "codes", "left").unionByName(empty, allowMissingColumns=True)


def mine(
    baskets: DataFrame,
    support: float,
    count_repeats: bool = True,
    group_cols: tuple[str, ...] | list[str] = (),
    min_count_floor: int = 0,
    max_size: int | None = None,
    keep_pairs: Callable[[ItemDictionary, DataFrame], DataFrame] | None = None,
) -> BasketModel:
    """Mine every frequent itemset of ``baskets`` (…, ``items`` array<string>).

    N counts every row, empty baskets included.  With ``count_repeats`` a
    single item's count is its number of occurrences (a repeat within a basket
    counts twice); larger sets always count the baskets that hold them.
    With ``group_cols`` each group is mined against its own basket count.
    ``max_size`` bounds the itemsets: with 1 only the item dictionary is built.
    ``keep_pairs`` may drop pairs from the frequent ones, given the dictionary;
    no larger set then holds a dropped pair.
    """
    group_cols = tuple(group_cols)
    if group_cols:
        thresholds = Thresholds.per_group(baskets, support, list(group_cols), floor=min_count_floor)
    else:
        thresholds = Thresholds.overall(baskets, support)
        if min_count_floor:
            thresholds.min_count = max(thresholds.min_count, min_count_floor)
    counts = count_items(baskets, group_cols, distinct=not count_repeats)
    dictionary = build_dictionary(counts, thresholds)
    encoded = dictionary.encode(baskets.select(*group_cols, "items"), "items", "codes")
    compressed = compress_codes(encoded, group_cols)
    singles = dictionary.table.select(*group_cols, F.array("code").alias("codes"), "freq")

    def on_level(k: int, level: DataFrame, _: DataFrame | None) -> DataFrame:
        return materialize(keep_pairs(dictionary, level)) if keep_pairs and k == 2 else level

    itemsets = mine_levels(compressed, singles, thresholds, on_level, max_size=max_size)
    return BasketModel(dictionary, thresholds, itemsets, count_repeats)
