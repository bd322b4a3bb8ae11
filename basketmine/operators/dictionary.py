"""Support thresholds and the frequent-item dictionary.

Frequent items get integer codes: within a group (or overall, when there are
no groups) codes follow descending count, ties by item in code-point order, so
code order is rank order and the largest code of an itemset is its rarest
item.  Codes are unique across groups, so a code alone names (group, item).
Mining runs on sorted arrays of codes; results are decoded back to items.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS, LITERAL_DICTIONARY_MAX_ITEMS, check_support
from basketmine.operators.numbering import number_rows
from basketmine.session import broadcast_if_small, materialize


def min_count_for(support: float, n_baskets: int) -> int:
    """``ceil(support * n_baskets)`` in IEEE double arithmetic (0.07 x 100 -> 8)."""
    return int(math.ceil(float(support) * float(n_baskets)))


def min_count_column(support: float, n_baskets: Column) -> Column:
    """Column form of :func:`min_count_for`; the literal is a double, not a decimal."""
    return F.ceil(F.lit(float(support)).cast("double") * n_baskets.cast("double")).cast("long")


@dataclass
class Thresholds:
    """Minimum counts, one overall or one per group.

    ``table`` has the group columns plus ``n_baskets`` and ``min_count``; it
    has one row per group, so it is broadcast to the counting stages.
    """

    group_cols: tuple[str, ...]
    support: float | None
    n_baskets: int | None = None
    min_count: int | None = None
    table: DataFrame | None = None
    _shipped: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def overall(cls, baskets: DataFrame, support: float) -> "Thresholds":
        support = check_support(support)
        n = baskets.count()
        return cls((), support, n_baskets=n, min_count=min_count_for(support, n))

    @classmethod
    def per_group(
        cls, baskets: DataFrame, support: float, group_cols: list[str], floor: int = 0
    ) -> "Thresholds":
        """Thresholds per group: ``max(floor, ceil(support * N_group))``."""
        support = check_support(support)
        table = baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))
        table = table.withColumn(
            "min_count", F.greatest(min_count_column(support, F.col("n_baskets")), F.lit(floor).cast("long"))
        )
        return cls(tuple(group_cols), support, table=materialize(table))

    def keep(self, df: DataFrame, freq: str = "freq") -> DataFrame:
        """Rows of ``df`` whose ``freq`` reaches their minimum count."""
        if not self.group_cols:
            return df.filter(F.col(freq) >= F.lit(self.min_count))
        if self._shipped is None:
            self._shipped, _ = broadcast_if_small(
                self.table.select(*self.group_cols, "min_count"), BROADCAST_MAX_ROWS
            )
        return (
            df.join(self._shipped, list(self.group_cols))
            .filter(F.col(freq) >= F.col("min_count"))
            .drop("min_count")
        )


def count_items(baskets: DataFrame, group_cols: tuple[str, ...] = (), distinct: bool = False) -> DataFrame:
    """Item counts over baskets: token occurrences, or baskets holding the item.

    The aggregation is partial on the map side, so a very common item costs
    one row per input partition in the shuffle.
    """
    items = F.array_distinct("items") if distinct else F.col("items")
    # explode_outer keeps the optimizer from inferring a "non-empty" filter
    # that would evaluate the tokenizer a second time before the explode.
    return (
        baskets.select(*group_cols, F.explode_outer(items).alias("item"))
        .filter(F.col("item").isNotNull())
        .groupBy(*group_cols, "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


@dataclass
class ItemDictionary:
    """Frequent items with counts, rank and code.

    ``table`` columns: group columns, ``item``, ``freq``, ``item_rank`` (0-based
    within the group), ``code`` (unique overall).  ``items`` lists items by code
    when the dictionary is small enough to travel inside expressions.
    """

    table: DataFrame
    group_cols: tuple[str, ...]
    items: list[str] | None = None
    keys: list[tuple] | None = field(default=None, repr=False)

    @classmethod
    def from_table(cls, table: DataFrame, group_cols: tuple[str, ...] = ()) -> "ItemDictionary":
        """Reopen a saved dictionary table (group..., item, freq, item_rank, code)."""
        rows = table.limit(LITERAL_DICTIONARY_MAX_ITEMS + 1).collect()
        if len(rows) > LITERAL_DICTIONARY_MAX_ITEMS:
            return cls(table, tuple(group_cols))
        rows = sorted(rows, key=lambda r: r["code"])
        items = [r["item"] for r in rows]
        keys = [(*[r[g] for g in group_cols], r["item"]) for r in rows]
        return cls(table, tuple(group_cols), items=items, keys=keys)

    @property
    def literal(self) -> bool:
        return self.items is not None

    def size(self) -> int:
        return len(self.items) if self.literal else self.table.count()

    # -- encoding -----------------------------------------------------------
    def _code_map(self) -> Column:
        """The literal item -> code map (no groups)."""
        keys = [F.lit(item) for item in self.items]
        return F.map_from_arrays(F.array(*keys), F.array(*[F.lit(c) for c in range(len(self.items))]))

    def _group_maps(self) -> Column:
        """A literal map from group key to that group's item -> code map.

        Spark looks map keys up by scanning them, so the group's map is found
        once per row and each token then scans only its own group's items.
        """
        per_group: dict[tuple, list[tuple[str, int]]] = {}
        for code, key in enumerate(self.keys):
            per_group.setdefault(tuple(key[:-1]), []).append((key[-1], code))
        group_keys, inner = [], []
        for group, entries in per_group.items():
            group_keys.append(F.struct(*[F.lit(v).alias(f"g{i}") for i, v in enumerate(group)]))
            inner.append(
                F.map_from_arrays(
                    F.array(*[F.lit(item) for item, _ in entries]), F.array(*[F.lit(code) for _, code in entries])
                )
            )
        return F.map_from_arrays(F.array(*group_keys), F.array(*inner))

    def encode(self, df: DataFrame, items: str = "items", out: str = "codes") -> DataFrame:
        """Add ``out``: the distinct frequent items of ``items`` as sorted codes.

        Unknown and infrequent tokens are dropped; rows that lose every token
        keep an empty array.  With a literal dictionary this is a per-row
        expression and needs no shuffle.
        """
        if not self.literal:
            return self._encode_by_join(df, items, out)
        if not self.items:
            return df.withColumn(out, F.array().cast("array<int>"))
        if self.group_cols:
            key = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(self.group_cols)])
            df = df.withColumn("_codes_of_group", F.try_element_at(self._group_maps(), key))
            code_map = F.col("_codes_of_group")
        else:
            code_map = self._code_map()
        codes = F.array_sort(
            F.array_distinct(
                F.filter(F.transform(F.col(items), lambda t: F.try_element_at(code_map, t)), lambda c: c.isNotNull())
            )
        )
        return df.withColumn(out, F.coalesce(codes, F.array().cast("array<int>"))).drop("_codes_of_group")

    def _encode_by_join(self, df: DataFrame, items: str, out: str) -> DataFrame:
        keyed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        codes = (
            keyed.select("_row", *self.group_cols, F.explode(items).alias("item"))
            .join(self.table.select(*self.group_cols, "item", "code"), [*self.group_cols, "item"])
            .groupBy("_row")
            .agg(F.array_sort(F.collect_set("code")).alias(out))
        )
        return (
            keyed.join(codes, "_row", "left")
            .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<int>")))
            .drop("_row")
        )

    # -- decoding -----------------------------------------------------------
    def decode(self, df: DataFrame, codes: str = "codes", out: str = "items") -> DataFrame:
        """Add ``out``: the items of the code array ``codes``, in the same order."""
        if self.literal:
            names = F.array(*[F.lit(item) for item in self.items]).cast("array<string>")
            return df.withColumn(out, F.transform(F.col(codes), lambda c: F.element_at(names, c + 1)))
        exploded = df.select(codes, F.posexplode(codes).alias("_pos", "code")).distinct()
        names = (
            exploded.join(self.table.select("code", "item"), "code")
            .groupBy(codes)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "item"))).alias("_pairs"))
            .select(codes, F.transform("_pairs", lambda p: p["item"]).alias(out))
        )
        none = F.array().cast("array<string>")
        return df.join(names, codes, "left").withColumn(out, F.when(F.size(codes) == 0, none).otherwise(F.col(out)))


def build_dictionary(
    counts: DataFrame, thresholds: Thresholds
) -> ItemDictionary:
    """Keep the items of ``counts`` (group..., item, freq) that reach the
    threshold, rank them by count descending then item, and assign codes."""
    group_cols = thresholds.group_cols
    frequent = thresholds.keep(counts)
    order = [*[F.col(g) for g in group_cols], F.col("freq").desc(), F.col("item")]
    capped = frequent.limit(LITERAL_DICTIONARY_MAX_ITEMS + 1).collect()
    spark = counts.sparkSession
    if len(capped) <= LITERAL_DICTIONARY_MAX_ITEMS:
        return _literal_dictionary(spark, capped, group_cols, counts.schema)
    numbered = number_rows(materialize(frequent), order, name="code")
    if group_cols:
        first = numbered.groupBy(*group_cols).agg(F.min("code").alias("_first"))
        numbered = numbered.join(first, list(group_cols))
    else:
        numbered = numbered.withColumn("_first", F.lit(0).cast("long"))
    table = (
        numbered.withColumn("item_rank", (F.col("code") - F.col("_first")).cast("int"))
        .withColumn("code", F.col("code").cast("int"))
        .drop("_first")
    )
    return ItemDictionary(materialize(table), group_cols)


def _literal_dictionary(spark: SparkSession, rows, group_cols, schema) -> ItemDictionary:
    def sort_key(row):
        return (*[row[g] for g in group_cols], -row["freq"], _code_points(row["item"]))

    ordered = sorted(rows, key=sort_key)
    out, items, keys = [], [], []
    rank, previous = 0, None
    for code, row in enumerate(ordered):
        group = tuple(row[g] for g in group_cols)
        rank = rank + 1 if group == previous else 0
        previous = group
        out.append((*group, row["item"], int(row["freq"]), rank, code))
        items.append(row["item"])
        keys.append((*group, row["item"]))
    fields = [schema[g].simpleString() for g in group_cols]
    ddl = ", ".join([*fields, "item string", "freq bigint", "item_rank int", "code int"])
    table = spark.createDataFrame(out, ddl)
    return ItemDictionary(table, tuple(group_cols), items=items, keys=keys)


def _code_points(text: str) -> tuple[int, ...]:
    # Python compares str by code point already; the tuple makes it explicit
    # and keeps surrogate-free UTF-8 byte order.
    return tuple(ord(ch) for ch in text)
