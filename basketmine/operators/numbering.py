"""Dense 0-based positions in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task.  Here
the rows are range-partitioned on the order (Spark samples the keys, so one
hot file or value cannot pile up in one task beyond its own rows), numbered
inside each partition, and shifted by the row counts of earlier partitions;
that offsets table has one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketmine.session import materialize


# A table proven to hold at most this many rows may be numbered by one
# ordinary window in a single task.
SMALL_TABLE_ROWS = 100_000


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    name: str = "row_no",
    num_partitions: int | None = None,
    small: bool = False,
) -> DataFrame:
    """Add column ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); the
    result then numbers rows 0..n-1 with no gaps or repeats.  Callers that
    have counted ``df`` at most ``SMALL_TABLE_ROWS`` rows pass ``small`` and
    get a plain ``row_number`` window instead of the distributed numbering.
    """
    if small:
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The partition ids and positions are fixed once written; recomputing the
    # range partitioning could sample different bounds.
    tagged = materialize(tagged)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
        .drop("_part", "_pos", "_first", "_offset")
    )
