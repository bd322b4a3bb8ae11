"""Text outputs of the batch job: itemsets, itemsets with counts, recommendations.

Lines are sorted with a range-partitioned sort, so part files hold
consecutive runs of the order and reading them by name gives the whole order.
``single_file`` funnels the sorted lines into one part file; it is meant for
small outputs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.plans.model import BasketModel
from basketmine.sources.text import read_text_lines

ITEMSETS_NAME = "freqItemset"
ITEMSETS_WITH_COUNTS_NAME = "freqItems"
RECOMMENDATIONS_NAME = "recommends"
NO_RECOMMENDATION = "0"


def itemset_lines(model: BasketModel, with_counts: bool) -> DataFrame:
    """One line per frequent itemset: items rarest first, joined by one space,
    then ``[count]`` when ``with_counts``."""
    rarest_first = model.itemset_codes.withColumn("_desc", F.reverse("codes"))
    decoded = model.dictionary.decode(rarest_first, "_desc", "_items")
    line = F.array_join("_items", " ")
    if with_counts:
        line = F.concat(line, F.lit("["), F.col("freq").cast("string"), F.lit("]"))
    return decoded.select(line.alias("line"))


def _write_sorted(lines: DataFrame, path: str, order: list, single_file: bool) -> None:
    ordered = lines.orderBy(*order)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select("line").write.mode("errorifexists").text(path)


def _read_back(lines: DataFrame, path: str) -> DataFrame:
    back = read_text_lines(lines.sparkSession, f"{path}/part-*")
    return back.select(F.col("line_id").alias("line_no"), "line")


def write_itemsets(model: BasketModel, output: str, single_file: bool = False) -> DataFrame:
    """Write ``<output>/freqItemset`` sorted by line; return (line_no, line) as written."""
    path = f"{output.rstrip('/')}/{ITEMSETS_NAME}"
    lines = itemset_lines(model, with_counts=False)
    _write_sorted(lines, path, [F.col("line")], single_file)
    return _read_back(lines, path)


def write_itemsets_with_counts(model: BasketModel, output: str, single_file: bool = False) -> DataFrame:
    """Write ``<output>/freqItems`` ('a b[count]' lines, sorted); return (line_no, line)."""
    path = f"{output.rstrip('/')}/{ITEMSETS_WITH_COUNTS_NAME}"
    lines = itemset_lines(model, with_counts=True)
    _write_sorted(lines, path, [F.col("line")], single_file)
    return _read_back(lines, path)


def write_recommendations(answers: DataFrame, output: str, single_file: bool = False) -> DataFrame:
    """Write ``<output>/recommends``: one item per user in user order, '0' for none.

    ``answers`` has (user_id, item).  Returns (line_no = user_id, line).
    """
    path = f"{output.rstrip('/')}/{RECOMMENDATIONS_NAME}"
    lines = answers.select("user_id", F.coalesce(F.col("item"), F.lit(NO_RECOMMENDATION)).alias("line"))
    _write_sorted(lines, path, [F.col("user_id")], single_file)
    return _read_back(lines, path)
