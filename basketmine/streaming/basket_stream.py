"""Baskets assembled from streamed checkout lines, and jobs over each basket as it closes.

Micro-batches merge their lines into keyed tables, so a basket may grow at any
time: once event time (the latest scan read) is an hour past its last scan it
is given out, and a scan that follows later gives it out again with the new
values.  The tables downstream are keyed as well, so a correction replaces a row.

Each micro-batch starts from the state before it.  One that is run again after
a stop therefore gives the same result, and state lives in files, not memory.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import DEFAULT_SUPPORT
from basketmine.functions.time import utc_day
from basketmine.operators.purchases import assemble_baskets, dedupe_lines
from basketmine.plans.model import BasketModel, mine
from basketmine.session import materialize
from basketmine.sources.keyed_table import KeyedTable
from basketmine.streaming.checkout_stream import DAY, HOUR, LATE_SCHEMA, frequent_pairs_per_day, is_late, late_columns, read_checkout_stream, run_to_end

BASKET_SCHEMA = "basket_id bigint, user_id bigint, store_id int, basket_ts timestamp, items array<string>, n_lines int"
BASKET_COLUMNS = ["basket_id", "user_id", "store_id", "basket_ts", "items", "n_lines"]
# What a basket needs of a line once its first delivery is known.
LINE_SCHEMA = "line_key bigint, basket_id bigint, user_id bigint, store_id int, item string, event_ts timestamp, ingest_ts timestamp"
SCORE_SCHEMA = "basket_id bigint, item string, confidence double"


def _join_halves(rows: DataFrame) -> DataFrame:
    """One row per basket from its earlier state and its new lines."""
    return rows.groupBy("basket_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("store_id").alias("store_id"),
        F.min("basket_ts").alias("basket_ts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sum("n_lines").cast("int").alias("n_lines"),
        F.max("last_us").alias("last_us"),
        F.max(F.when(~F.col("is_new"), F.col("basket_ts"))).alias("old_ts"),
        F.lit(False).alias("is_new"),
    )


class BasketState:
    """Lines and baskets seen so far, below one folder.

    Times of the clock are microseconds.  ``before`` and ``now`` are the latest
    scan read before the newest batch and with it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = KeyedTable(spark, f"{folder}/lines", "line_key", LINE_SCHEMA, n_buckets=1)
        schema = f"{BASKET_SCHEMA}, last_us bigint, old_ts timestamp, is_new boolean"
        self.baskets = KeyedTable(spark, f"{folder}/baskets", "basket_id", schema)
        self.before = self.now = 0

    def update(self, frame: DataFrame, batch: str) -> DataFrame:
        """Merge the lines of a batch; return those that were not delivered before."""
        self.before = self.baskets.version(before=batch)["note"] or 0
        latest = frame.agg(F.max(F.unix_micros("event_ts"))).first()[0] or 0
        self.now = max(self.before, latest)
        fresh = self.lines.insert(batch, dedupe_lines(frame.where("line_key is not null")))
        on_time = fresh.where(~is_late(fresh))
        new = assemble_baskets(on_time, F.max(F.unix_micros("event_ts")).alias("last_us"))
        new = new.withColumn("old_ts", F.lit(None).cast("timestamp")).withColumn("is_new", F.lit(True))
        self.baskets.merge(batch, new, _join_halves, note=self.now)
        return fresh

    def closed(self, batch: str) -> DataFrame:
        """Baskets that closed with this batch, and closed ones that it corrected."""
        last = F.col("last_us")
        closing = self.baskets.read().where((last > self.before - HOUR) & (last <= self.now - HOUR))
        corrected = self.baskets.added(batch).where(last <= min(self.before, self.now) - HOUR)
        return closing.unionByName(corrected).select(*BASKET_COLUMNS)


def follow_baskets(
    spark: SparkSession, landing: str, state: str, checkpoint: str, handle: Callable[[BasketState, DataFrame, str], None], files_per_batch: int = 1
) -> None:
    """Read all lines landed so far; after each micro-batch call ``handle`` with the
    state, the lines not delivered before and the batch's name."""
    baskets = BasketState(spark, state)

    def apply(frame: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        handle(baskets, baskets.update(frame, batch), batch)

    run_to_end(read_checkout_stream(spark, landing, files_per_batch).writeStream.foreachBatch(apply), checkpoint)


def run_basket_assembly(spark: SparkSession, landing: str, output: str, late_output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the closed baskets of on-time lines at ``output``, one row per basket, and
    late lines at ``late_output``: both keyed tables.  Returns the baskets."""
    closed = KeyedTable(spark, output, "basket_id", BASKET_SCHEMA)
    late = KeyedTable(spark, late_output, "line_key", LATE_SCHEMA)

    def handle(state: BasketState, fresh: DataFrame, batch: str) -> None:
        late.merge(batch, late_columns(fresh))
        closed.merge(batch, state.closed(batch))

    follow_baskets(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return closed.read()


def run_stream_recommend(spark: SparkSession, landing: str, model: BasketModel, output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Score each basket when it closes, and again when it is corrected, with a fixed
    ``model`` loaded once for the run: (basket_id, item, confidence)."""
    scores = KeyedTable(spark, output, "basket_id", SCORE_SCHEMA)

    def handle(state: BasketState, fresh: DataFrame, batch: str) -> None:
        scores.merge(batch, model.score(state.closed(batch).select("basket_id", "items"), "basket_id"))

    follow_baskets(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return scores.read()


def run_model_refresh(
    spark: SparkSession, landing: str, output: str, checkpoint: str, support: float = DEFAULT_SUPPORT, growth: float = 1.5, files_per_batch: int = 1
) -> DataFrame:
    """Score baskets with a rule model mined from the stream itself:
    (basket_id, item, confidence, model_version).

    The model is mined again over all closed baskets whenever they have grown
    ``growth`` times since the last mining, so mining costs no more than a
    fixed multiple of one pass.  Its kept rules are saved below
    ``<output>/models``, named by the number of baskets they come from.
    """
    closed = KeyedTable(spark, f"{output}/baskets", "basket_id", BASKET_SCHEMA)
    scores = KeyedTable(spark, f"{output}/scores", "basket_id", f"{SCORE_SCHEMA}, model_version bigint")
    current: dict = {"version": 0}

    def handle(state: BasketState, fresh: DataFrame, batch: str) -> None:
        new = closed.merge(batch, state.closed(batch))
        n_baskets = closed.read().count()
        if "model" not in current or n_baskets >= growth * current["version"]:
            model = mine(closed.read().select("items"), support, count_repeats=False)
            model.kept_rules().write.mode("ignore").parquet(f"{output}/models/v={n_baskets}")
            current.update(model=model, version=n_baskets)
        scored = current["model"].score(new.select("basket_id", "items"), "basket_id")
        scores.merge(batch, scored.withColumn("model_version", F.lit(current["version"])))

    follow_baskets(spark, landing, f"{output}/state", checkpoint, handle, files_per_batch)
    return scores.read()


def _days_to_mine(state: BasketState, batch: str) -> list[datetime.date]:
    """Days that closed with this batch, and closed ones of which it changed a basket."""
    # A day that begins at t ends at t + DAY, and closes a day later.
    start = (F.unix_micros("basket_ts") / DAY).cast("long") * DAY
    closing = state.baskets.read().where((start > state.before - 2 * DAY) & (start <= state.now - 2 * DAY)).select("basket_ts")
    changed = state.baskets.added(batch).select(F.explode(F.array("basket_ts", "old_ts")).alias("basket_ts"))
    changed = changed.where(start <= state.now - 2 * DAY)
    return [r["day"] for r in closing.union(changed).select(utc_day(F.col("basket_ts")).alias("day")).distinct().collect()]


def run_daily_frequent_pairs(
    spark: SparkSession, landing: str, output: str, checkpoint: str, support: float = DEFAULT_SUPPORT, files_per_batch: int = 1
) -> DataFrame:
    """Per UTC day of on-time baskets, the pairs held by a ``support`` share of them:
    (day, item_a, item_b, freq).

    A day is mined when event time is 24 hours past its end, and again when one
    of its baskets changes later; its pairs are one row of the table at
    ``output``, so new ones replace them.
    """
    pairs = KeyedTable(spark, output, "day", "day date, pairs array<struct<item_a:string,item_b:string,freq:bigint>>")

    def handle(state: BasketState, fresh: DataFrame, batch: str) -> None:
        days = _days_to_mine(state, batch)
        found = spark.createDataFrame([(d,) for d in days], "day date")
        if days:
            baskets = state.baskets.read().withColumn("day", utc_day(F.col("basket_ts"))).where(F.col("day").isin(days))
            frequent = frequent_pairs_per_day(materialize(baskets.select("day", "items")), support)
            found = found.join(frequent.groupBy("day").agg(F.collect_list(F.struct("item_a", "item_b", "freq")).alias("pairs")), "day", "left")
        else:
            found = found.withColumn("pairs", F.lit(None))
        pairs.merge(batch, found)

    follow_baskets(spark, landing, f"{output}-state", checkpoint, handle, files_per_batch)
    return pairs.read().select("day", F.explode("pairs").alias("p")).select("day", "p.*")
