"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.storage import stored


def _point_to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``smaller_only`` a node hands over itself and its smaller neighbours,
    otherwise its larger ones.  Both keep the components as they are; in turn
    they make every component a star around its smallest node.
    """
    around = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
    moved = around.join(centre, "a")
    if smaller_only:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("centre").alias("b"))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("centre").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` holds two columns of node numbers, in either direction.  Self
    links, repeated links and nulls are ignored; no links give an empty table.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = stored(links.where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_point_to_smallest(_point_to_smallest(links, False), True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
