"""Closed and maximal itemsets: the smallest set of rows that still tells every count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The closed sets of ``itemsets`` (codes, freq), with ``is_maximal``.

    A larger set with the same count lies above a set with one item more and
    the same count, since counts only fall as sets grow.  So each set is
    compared with the sets one item larger, found by dropping every item of
    every set once: one equi-join, however large the sets are.
    """
    larger = itemsets.where("size(codes) > 1").select("codes", "freq", F.explode("codes").alias("dropped"))
    above = larger.groupBy(F.array_remove("codes", F.col("dropped")).alias("codes")).agg(F.max("freq").alias("freq_above"))
    known = itemsets.join(above, "codes", "left").where("freq_above is null or freq_above < freq")
    return known.select("codes", "freq", F.isnull("freq_above").alias("is_maximal"))
