"""Basket text files and the token arrays made from their lines.

A basket file holds one basket per line, items separated by whitespace.  Both
text files and tables of already landed lines (``line_id, src_file, line_no,
line``) are accepted; the scans below work on the table form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.tokens import split_tokens
from basketmine.operators.numbering import number_rows


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read whitespace-separated basket text files into the line-table form.

    Lines keep their file order: ``line_id`` numbers all lines by file path,
    then position in the file, across any number of files and input splits.
    ``src_file`` is the file name and ``line_no`` the 0-based line in it.
    """
    raw = (
        spark.read.format("text")
        .schema("value string")
        .load(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    # Within one input split the sequence follows line order, and splits of a
    # file are ordered by their start offset.  A file scan's splits are fixed,
    # so the sequence is the same whenever the scan is recomputed;
    # number_rows checkpoints its own tagged copy.
    numbered = number_rows(raw, ["_path", "_block", "_seq"], name="line_id")
    first = numbered.groupBy("_path").agg(F.min("line_id").alias("_first"))
    return (
        numbered.join(first, "_path")
        .select(
            "line_id",
            F.element_at(F.split("_path", "/"), -1).alias("src_file"),
            (F.col("line_id") - F.col("_first")).alias("line_no"),
            "line",
        )
    )


def scan_baskets(lines: DataFrame) -> DataFrame:
    """One row per line: ``basket_id`` (the line id) and its tokens.

    Tokens keep line order and repeats; null and blank lines give an empty
    array and still count as baskets.
    """
    return lines.select(
        F.col("line_id").alias("basket_id"), split_tokens(F.col("line")).alias("items")
    )


def scan_user_baskets(lines: DataFrame) -> DataFrame:
    """One row per user line: ``user_id``, ``line_id`` and tokens.

    ``user_id`` is the 0-based position of the line when lines are ordered by
    file name (code point) and line number; ``line_id`` breaks any tie.
    """
    tokens = lines.select(
        "line_id", "src_file", "line_no", split_tokens(F.col("line")).alias("items")
    )
    numbered = number_rows(tokens, ["src_file", "line_no", "line_id"], name="user_id")
    return numbered.select("user_id", "line_id", "items")
