"""Tables kept current by merging daily batches of arriving checkout lines.

Lines are merged by the UTC date of their arrival (``ingest_ts``), in order: one
date a day, or up to a week of dates at once where a backlog is waiting.  State
and result are keyed tables, so a batch reads and rewrites only the buckets its
keys fall into.  A committed batch is skipped when the job runs again, except
the last one, which may have received more lines and is merged anew from the
state before it; a stopped run resumes there.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.time import utc_day
from basketmine.operators.purchases import LINE_COLUMNS, assemble_baskets, dedupe_lines, with_clean_item
from basketmine.session import materialize, new_work_dir
from basketmine.sources.keyed_table import KeyedTable
from basketmine.sources.tables import read_table

# Dates of a backlog that are merged together.
DATES_AT_ONCE = 7

LINE_SCHEMA = (
    "line_key bigint, basket_id bigint, user_id bigint, store_id int, item string, qty int, "
    "unit_price double, event_ts timestamp, ingest_ts timestamp"
)
COUNTS_SCHEMA = "item string, n_lines bigint, units bigint, n_baskets bigint"
BASKET_SCHEMA = (
    "basket_id bigint, user_id bigint, basket_ts timestamp, items array<string>, "
    "old_user bigint, old_ts timestamp, is_new boolean"
)
LATEST_SCHEMA = "user_id bigint, basket_id bigint, basket_ts timestamp, items array<string>, is_new boolean, replaces boolean"


def _midnight(date: datetime.date) -> Column:
    return F.lit(datetime.datetime.combine(date, datetime.time(), datetime.timezone.utc))


def _by_batch(lines: DataFrame, starts: list[datetime.date]) -> DataFrame:
    """The lines that arrived since the first of ``starts``, in one folder per batch, so
    that a backlog of many batches is read once and not once for each."""
    batch = F.lit(str(starts[0]))
    for start in starts[1:]:
        batch = F.when(F.col("ingest_ts") >= _midnight(start), str(start)).otherwise(batch)
    path = new_work_dir(lines.sparkSession, "lines-by-batch")
    lines.where(F.col("ingest_ts") >= _midnight(starts[0])).select(*LINE_COLUMNS, batch.alias("batch")).write.partitionBy("batch").parquet(path)
    return lines.sparkSession.read.schema(f"{LINE_SCHEMA}, batch string").parquet(path)


def _merge_dates(lines: DataFrame, seen: KeyedTable, target: KeyedTable, apply: Callable[[DataFrame, str], None]) -> None:
    """Call ``apply`` with the newly delivered lines of each batch that is not final in
    ``target``.  A batch bears the name of its first date."""
    dates = sorted(r["d"] for r in lines.select(utc_day(F.col("ingest_ts")).alias("d")).distinct().collect())
    done = target.batches()
    waiting = [d for d in dates if not done or str(d) >= done[-1]]
    starts = waiting[::DATES_AT_ONCE]
    if len(starts) > 1:
        lines = _by_batch(lines, starts)
    for start, following in zip(starts, [*starts[1:], None]):
        # A plain range of ingest_ts reaches the scan, which skips the files and row groups of other days.
        arrived = lines.where(F.col("ingest_ts") >= _midnight(start))
        if following is not None:
            arrived = arrived.where(F.col("ingest_ts") < _midnight(following))
        if len(starts) > 1:
            arrived = arrived.where(F.col("batch") == str(start))
        apply(seen.insert(str(start), dedupe_lines(arrived)), str(start))


def incremental_item_counts_batches(lines: DataFrame, state: str) -> DataFrame:
    """Merge daily batches into running per-item counts:
    (item, n_lines, units, n_baskets).  A line counts once however often it is
    delivered, and a basket once per item however many of its lines hold it."""
    spark = lines.sparkSession
    seen = KeyedTable(spark, f"{state}/lines", "line_key", LINE_SCHEMA)
    pairs = KeyedTable(spark, f"{state}/pairs", ["item", "basket_id"], "item string, basket_id bigint")
    counts = KeyedTable(spark, f"{state}/counts", "item", COUNTS_SCHEMA)

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("item").agg(*(F.sum(c).cast("long").alias(c) for c in ("n_lines", "units", "n_baskets")))

    def apply(fresh: DataFrame, date: str) -> None:
        sold = with_clean_item(fresh).where("clean_item is not null").select(F.col("clean_item").alias("item"), "basket_id", "qty")
        new_pairs = pairs.insert(date, sold.select("item", "basket_id").distinct())
        by_line = sold.select("item", F.lit(1).alias("n_lines"), F.col("qty").alias("units"), F.lit(0).alias("n_baskets"))
        by_basket = new_pairs.select("item", F.lit(0).alias("n_lines"), F.lit(0).alias("units"), F.lit(1).alias("n_baskets"))
        counts.merge(date, add(by_line.unionByName(by_basket)), add)

    _merge_dates(lines, seen, counts, apply)
    return counts.read()


def _grow_baskets(rows: DataFrame) -> DataFrame:
    """Baskets with their new lines, and the account and time they had before."""
    before = ~F.col("is_new")
    return rows.groupBy("basket_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("basket_ts").alias("basket_ts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max(F.when(before, F.col("user_id"))).alias("old_user"),
        F.max(F.when(before, F.col("basket_ts"))).alias("old_ts"),
        F.lit(False).alias("is_new"),
    )


def _newest(rows: DataFrame) -> DataFrame:
    """Per account its latest basket among the row kept so far and new ones; a new
    row that replaces rules the kept one out."""
    basket = F.struct("basket_ts", "basket_id", "is_new", "items")
    best = rows.groupBy("user_id").agg(
        F.max(basket).alias("any"), F.max(F.when(F.col("is_new"), basket)).alias("new"), F.max(F.col("is_new") & F.col("replaces")).alias("replaces")
    )
    best = best.select("user_id", F.when(F.col("replaces"), F.col("new")).otherwise(F.col("any")).alias("b"))
    return best.select("user_id", "b.basket_id", "b.basket_ts", "b.items", F.lit(False).alias("is_new"), F.lit(False).alias("replaces"))


def _lost_latest(changed: DataFrame, latest: DataFrame) -> DataFrame:
    """Accounts whose latest basket moved to another account or turned out to have begun
    earlier, so that an older one may be the latest now: (user_id, since), where no
    basket before ``since`` can be."""
    moved = ~F.col("old_user").eqNullSafe(F.col("user_id"))
    changed = changed.where("old_user is not null").where(moved | (F.col("basket_ts") < F.col("old_ts")))
    since = F.when(~moved, F.col("basket_ts")).otherwise(F.timestamp_micros(F.lit(0)))
    changed = changed.select(F.col("old_user").alias("user_id"), "basket_id", since.alias("since"))
    return changed.join(latest.select("user_id", "basket_id"), ["user_id", "basket_id"]).select("user_id", "since")


def upsert_latest_baskets_batches(lines: DataFrame, state: str) -> DataFrame:
    """Merge daily batches of ``lines`` into a table of each account's latest
    basket: (user_id, basket_id, basket_ts, items).  Late lines update the
    basket they belong to."""
    spark = lines.sparkSession
    seen = KeyedTable(spark, f"{state}/lines", "line_key", LINE_SCHEMA)
    baskets = KeyedTable(spark, f"{state}/baskets", "basket_id", BASKET_SCHEMA)
    latest = KeyedTable(spark, f"{state}/latest", "user_id", LATEST_SCHEMA)
    unknown = [F.lit(None).cast("long").alias("old_user"), F.lit(None).cast("timestamp").alias("old_ts"), F.lit(True).alias("is_new")]

    def apply(fresh: DataFrame, date: str) -> None:
        changed = baskets.merge(date, assemble_baskets(fresh).select("basket_id", "user_id", "basket_ts", "items", *unknown), _grow_baskets)
        owned = ["user_id", "basket_id", "basket_ts", "items"]
        rows = changed.where("user_id is not null").select(*owned, F.lit(False).alias("replaces"))
        lost = materialize(_lost_latest(changed, latest.read(before=date)))
        since = lost.agg(F.min("since")).first()[0]
        if since is not None:
            others = baskets.read().where(F.col("basket_ts") >= F.lit(since)).select(*owned)
            # An account left without a basket gets a row without one, which readers skip.
            rows = rows.unionByName(lost.select("user_id").join(others, "user_id", "left").select(*owned, F.lit(True).alias("replaces")))
        # An account may have very many new baskets; only its latest is sent on.
        best = rows.groupBy("user_id").agg(F.max(F.struct("basket_ts", "basket_id", "items")).alias("b"), F.max("replaces").alias("replaces"))
        latest.merge(date, best.select("user_id", "b.*", F.lit(True).alias("is_new"), "replaces"), _newest)

    _merge_dates(lines, seen, latest, apply)
    return latest.read().where("basket_id is not null").select("user_id", "basket_id", "basket_ts", "items")


def upsert_latest_baskets(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Each account's latest basket, merged batch by batch from arrival dates."""
    state = state or new_work_dir(spark, "upsert_latest_baskets")
    return upsert_latest_baskets_batches(read_table(spark, tables, "purchase_lines"), state)


def incremental_item_counts(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Running per-item line, unit and basket counts, merged batch by batch."""
    state = state or new_work_dir(spark, "incremental_item_counts")
    return incremental_item_counts_batches(read_table(spark, tables, "purchase_lines"), state)
