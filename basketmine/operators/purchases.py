"""Checkout lines: redelivery removal, item cleaning and basket assembly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.functions.time import utc_day, utc_month
from basketmine.functions.tokens import clean_item

LINE_COLUMNS = ["line_key", "basket_id", "user_id", "store_id", "item", "qty", "unit_price", "event_ts", "ingest_ts"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_key``: the values of its earliest delivery, plus
    ``n_deliveries``.

    Redeliveries repeat a line with a later ``ingest_ts``; should two rows
    share a key yet differ elsewhere, the earliest delivery (then the smallest
    values) wins, so the result never depends on arrival order in the files.
    A key has only a handful of deliveries, so the shuffle on it is even, and
    there is little to combine before it: lines are sorted once, after it.
    """
    rest = [c for c in LINE_COLUMNS if c != "line_key"]
    first = F.min(F.struct(F.col("ingest_ts"), *[F.col(c) for c in rest if c != "ingest_ts"])).alias("_first")
    grouped = lines.repartition("line_key").groupBy("line_key").agg(first, F.count(F.lit(1)).cast("int").alias("n_deliveries"))
    return grouped.select("line_key", *[F.col(f"_first.{c}").alias(c) for c in rest], "n_deliveries")


def with_clean_item(lines: DataFrame) -> DataFrame:
    """Add ``clean_item``: the item with U+0000-U+0020 stripped from both ends,
    null when nothing usable is left."""
    return lines.withColumn("clean_item", clean_item(F.col("item")))


def assemble_baskets(lines: DataFrame, *more: Column) -> DataFrame:
    """One row per checkout from deduplicated lines:
    (basket_id, user_id, store_id, basket_ts, items, n_lines), and the aggregates ``more``.

    ``items`` are the distinct clean items in code-point order (possibly
    empty); ``basket_ts`` is the earliest scan.  A basket has at most a few
    hundred lines, so collecting its item set is bounded.  They are brought
    together first: sets of one or two lines each would only swell the shuffle.
    """
    cleaned = with_clean_item(lines).repartition("basket_id")
    return cleaned.groupBy("basket_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("store_id").alias("store_id"),
        F.min("event_ts").alias("basket_ts"),
        F.array_sort(F.collect_set("clean_item")).alias("items"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        *more,
    )


def with_calendar(baskets: DataFrame) -> DataFrame:
    """Add ``day`` and ``month`` (first day) of ``basket_ts`` in UTC."""
    return baskets.withColumn("day", utc_day(F.col("basket_ts"))).withColumn("month", utc_month(F.col("basket_ts")))


def latest_basket_per_user(baskets: DataFrame) -> DataFrame:
    """Each non-null user's latest basket: greatest ``basket_ts``, ties by the
    greatest ``basket_id``.  The maximum is combined on the map side, so a
    shared account with very many baskets sends one row per partition."""
    latest = (
        baskets.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("basket_ts", "basket_id")).alias("_latest"))
        .select("user_id", F.col("_latest.basket_id").alias("basket_id"))
    )
    return latest.join(baskets.drop("user_id"), "basket_id")
