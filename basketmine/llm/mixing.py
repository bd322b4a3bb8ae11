"""Interleaving sources by target weights, fairly at every point.

Time is counted in blocks of text.  With weight w, the k-th block of a source
(from 0) may not start before slot floor(k / w) and is due by slot
ceil((k + 1) / w).  Each slot takes the block that is due first among those
that may start.  So after any number of slots a source is less than one block
away from its share.  The slots repeat after one period, which is all that is
planned; documents find their slot with column arithmetic and a join.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of one source taken at a time.
BLOCK_CHARS = 100_000
# Slots after which the order of sources repeats; weights are rounded to 1 / PERIOD.
PERIOD = 1000
# Rows of one source are summed in groups of about this many.
GROUP_ROWS = 100_000


def slots_per_period(weights: dict, period: int) -> dict:
    """Whole slots for each source, at least one, adding up to ``period``."""
    total = sum(weights.values())
    exact = {s: w * period / total for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    by_need = sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))
    while (missing := period - sum(slots.values())) > 0:
        for s in by_need[:missing]:
            slots[s] += 1
    while sum(slots.values()) > period:
        slots[max(slots, key=lambda s: (slots[s] - exact[s], slots[s]))] -= 1
    return slots


def fair_slots(slots: dict) -> dict:
    """The slots each source gets within one period, earliest deadline first."""
    period = sum(slots.values())
    waiting = [(0, -(-period // n), str(s), s, 0) for s, n in slots.items()]
    heapq.heapify(waiting)
    ready, given = [], {s: [] for s in slots}
    for t in range(period):
        while waiting and waiting[0][0] <= t:
            release, due, name, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, k, s))
        due, name, k, s = heapq.heappop(ready)
        given[s].append(t)
        if k + 1 < slots[s]:
            heapq.heappush(waiting, ((k + 1) * period // slots[s], -(-(k + 2) * period // slots[s]), name, s, k + 1))
    return given


def tempered_weights(documents: DataFrame, exponent: float = 0.7) -> dict:
    """Weights from the text each source holds, raised to ``exponent`` so that small sources gain."""
    sizes = documents.groupBy("source").agg(F.sum(F.greatest(F.length("text"), F.lit(1))).alias("chars")).collect()
    return {row["source"]: float(row["chars"] or 1) ** exponent for row in sizes}


def mix(documents: DataFrame, weights: dict, block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Give every document its place in a mix of sources with the given ``weights``.

    ``documents`` needs doc_id, text and source (null is a source of its own).
    All rows and columns stay; added are mix_slot (which block of the mix) and
    mix_offset (characters of the block before the document), which order the
    mix, and on_target: false from the slot on where some source has run out,
    since the others then share its slots.  Sources without a positive weight
    follow after all others, with null mix_slot.  Within a source the order is
    random but fixed.  Added names replace columns of the same name.
    """
    weights = {s: w for s, w in weights.items() if w > 0}
    slots = slots_per_period(weights, max(period, 2 * len(weights))) if weights else {}
    plan = [(s, slots[s], given) for s, given in fair_slots(slots).items()]
    plan = F.broadcast(documents.sparkSession.createDataFrame(plan, "_source string, _share long, _slots array<long>"))

    documents = documents.drop("mix_slot", "mix_offset", "on_target")
    sized = documents.withColumn("_chars", F.coalesce(F.greatest(F.length("text"), F.lit(1)), F.lit(1)).cast("long"))
    n_groups = max(32, documents.count() // GROUP_ROWS)
    sized = sized.withColumn("_order", F.xxhash64("doc_id", "_chars")).withColumn("_group", F.pmod("_order", F.lit(n_groups)))
    earlier = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = sized.groupBy("source", "_group").agg(F.sum("_chars").alias("_sum"))
    groups = groups.select(F.col("source").alias("_of"), F.col("_group").alias("_in"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    running = Window.partitionBy("source", "_group").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("_chars").over(running), F.lit(0)))
    placed = placed.join(groups, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_group") == F.col("_in")))
    start = F.col("_before") + F.col("_within")
    block = F.floor(start / block_chars)

    length = sum(slots.values()) or 1
    slot = lambda k: F.floor(k / F.col("_share")) * length + F.element_at("_slots", (k % F.col("_share") + 1).cast("int"))
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.greatest(F.length("text"), F.lit(1)), F.lit(1))).alias("_all"))
    ends = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(slot(F.ceil(F.col("_all") / block_chars)).alias("end"))
    first_end = ends.agg(F.min("end")).first()[0] or 0
    mixed = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    mixed = mixed.withColumn("mix_slot", slot(block)).withColumn("mix_offset", start % block_chars)
    return mixed.select(*documents.columns, "mix_slot", "mix_offset", F.coalesce(F.col("mix_slot") < first_end, F.lit(False)).alias("on_target"))
