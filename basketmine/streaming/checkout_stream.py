"""Streaming checkout lines: counts, late-line quarantine and daily counts.

Checkout lines land as Parquet files in arrival order and are read with
``readStream``.  A line may be delivered more than once; only its first
delivery counts.  A line is late when that first delivery arrived more than
``LATENESS_SECONDS`` after the scan.  Baskets, which later scans may correct,
are in ``basket_stream``.

A replay of a finite landing ends with an end-of-input row
(:func:`close_landing`): it has no ``line_key`` and a far-future time, so it
moves event time past everything.  A live stream never needs it.

Micro-batches merge their lines into keyed tables, and each starts from the
state before it: one that is run again after a stop gives the same result.
Lines seen so far lie in files, so their number is not bounded by memory.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.time import utc_day
from basketmine.operators.purchases import dedupe_lines, with_clean_item
from basketmine.sources.keyed_table import KeyedTable
from basketmine.sources.tables import PURCHASE_LINES_SCHEMA

LATENESS_SECONDS = 3600
HOUR = 3_600_000_000
DAY = 24 * HOUR

COUNTS_SCHEMA = "item string, n_lines bigint, units bigint, last_event_ts timestamp"
DAILY_SCHEMA = "day date, item string, n_lines bigint, n_baskets bigint, units bigint"
# What the jobs here need of a line once its first delivery is known.
LINE_SCHEMA = "line_key bigint, basket_id bigint, item string, qty int, event_ts timestamp, ingest_ts timestamp"
LATE_SCHEMA = "line_key bigint, basket_id bigint, item string, event_ts timestamp, ingest_ts timestamp, lag_seconds bigint"

# Far-future time carried by the end-of-input row.
END_OF_INPUT_TS = datetime.datetime(9999, 1, 1, tzinfo=datetime.timezone.utc)


def end_of_input_row(spark: SparkSession) -> DataFrame:
    """The one-row frame that closes a finite replay (see module docs)."""
    return spark.createDataFrame(
        [(None, None, None, None, None, None, None, END_OF_INPUT_TS, END_OF_INPUT_TS)], PURCHASE_LINES_SCHEMA
    )


def close_landing(spark: SparkSession, landing: str, name: str = "end-of-input") -> None:
    """Append the end-of-input row to a finite landing, as a file of its own."""
    end_of_input_row(spark).coalesce(1).write.parquet(f"{landing.rstrip('/')}/{name}")


def read_checkout_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files under ``landing`` (oldest first) with the fixed line schema."""
    return (
        spark.readStream.schema(PURCHASE_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def is_late(lines: DataFrame) -> F.Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) > F.lit(LATENESS_SECONDS * 1_000_000)


def run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def follow_first_deliveries(
    spark: SparkSession, landing: str, state: str, checkpoint: str, handle: Callable[[KeyedTable, DataFrame, int, str], None], files_per_batch: int = 1
) -> None:
    """Read all lines landed so far; after each micro-batch call ``handle`` with the
    table of all lines, those not delivered before, the latest scan read with
    the batch (microseconds) and the batch's name."""
    # Lines are only ever added, and all keys are read each time: buckets would not save any work.
    lines = KeyedTable(spark, state, "line_key", LINE_SCHEMA, n_buckets=1)

    def apply(frame: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        latest = frame.agg(F.max(F.unix_micros("event_ts"))).first()[0] or 0
        fresh = lines.insert(batch, dedupe_lines(frame.where("line_key is not null and event_ts is not null")))
        handle(lines, fresh, latest, batch)

    run_to_end(read_checkout_stream(spark, landing, files_per_batch).writeStream.foreachBatch(apply), checkpoint)


# -- running item counts ------------------------------------------------------------------
def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("units").cast("long").alias("units"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def run_item_counts(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep running per-item counts of first deliveries in the keyed table at
    ``output``: (item, n_lines, units, last_event_ts)."""
    counts = KeyedTable(spark, output, "item", COUNTS_SCHEMA)

    def handle(lines: KeyedTable, fresh: DataFrame, latest: int, batch: str) -> None:
        sold = with_clean_item(fresh).where("clean_item is not null")
        sold = sold.select(F.col("clean_item").alias("item"), F.lit(1).alias("n_lines"), F.col("qty").alias("units"), F.col("event_ts").alias("last_event_ts"))
        counts.merge(batch, _add_counts(sold), _add_counts)

    follow_first_deliveries(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return counts.read()


# -- late lines -------------------------------------------------------------------------------
def late_columns(firsts: DataFrame) -> DataFrame:
    """The late ones of lines that are first deliveries:
    (line_key, basket_id, item, event_ts, ingest_ts, lag_seconds)."""
    lag = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("long")
    return firsts.filter(is_late(firsts)).select(
        "line_key", "basket_id", "item", "event_ts", "ingest_ts", lag.alias("lag_seconds")
    )


def run_late_line_quarantine(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Add late lines to the keyed table at ``output`` as they arrive."""
    late = KeyedTable(spark, output, "line_key", LATE_SCHEMA)

    def handle(lines: KeyedTable, fresh: DataFrame, latest: int, batch: str) -> None:
        late.insert(batch, late_columns(fresh))

    follow_first_deliveries(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return late.read()


# -- daily counts ------------------------------------------------------------------------------
def daily_item_counts(firsts: DataFrame) -> DataFrame:
    """Per UTC day of scan and item, on-time lines, baskets and units:
    (day, item, n_lines, n_baskets, units).  A basket counts once per item.

    Lines of a basket are brought together first: few of them share an item, so
    there is little to add up before that, and much after it.
    """
    on_time = with_clean_item(firsts.where(~is_late(firsts))).where("clean_item is not null")
    on_time = on_time.select(utc_day(F.col("event_ts")).alias("day"), F.col("clean_item").alias("item"), "basket_id", "qty")
    per_basket = on_time.repartition("basket_id").groupBy("day", "item", "basket_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("units"))
    return per_basket.groupBy("day", "item").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_baskets"),
        F.sum("units").cast("long").alias("units"),
    )


def run_daily_item_counts(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Add the counts of each day to the keyed table at ``output`` once the day has closed.

    A day closes when event time is an hour past its end: lines arrive in
    order, so none that follows can belong to it and be on time.
    """
    counts = KeyedTable(spark, output, ["day", "item"], DAILY_SCHEMA)

    def handle(lines: KeyedTable, fresh: DataFrame, latest: int, batch: str) -> None:
        before = counts.version(before=batch)["note"] or 0
        now = max(before, latest)
        first_open = lambda clock: F.timestamp_micros(F.lit((clock - HOUR) // DAY * DAY))
        closed = lines.read().where(F.col("event_ts") < first_open(now))
        if before:
            closed = closed.where(F.col("event_ts") >= first_open(before))
        counts.merge(batch, daily_item_counts(closed), note=now)

    follow_first_deliveries(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return counts.read()


# -- pairs of a day's baskets -------------------------------------------------------------------
def frequent_pairs_per_day(baskets: DataFrame, support: float) -> DataFrame:
    """(day, item_a, item_b, freq): pairs held by at least ceil(support x N_day)
    of a day's baskets.  Only items frequent on that day can form such a pair,
    so baskets are reduced to those items before pairs are counted."""
    from basketmine.operators.dictionary import Thresholds, build_dictionary, count_items
    from basketmine.operators.mining import compress_codes, count_pairs

    thresholds = Thresholds.per_group(baskets, support, ["day"])
    dictionary = build_dictionary(count_items(baskets, ("day",), distinct=True), thresholds)
    compressed = compress_codes(dictionary.encode(baskets.select("day", "items")), ("day",))
    pairs = thresholds.keep(count_pairs(compressed, ("day",)))
    decoded = dictionary.decode(pairs, "codes", "_items").withColumn("_items", F.array_sort("_items"))
    return decoded.select(
        "day", F.element_at("_items", 1).alias("item_a"), F.element_at("_items", 2).alias("item_b"), "freq"
    )
