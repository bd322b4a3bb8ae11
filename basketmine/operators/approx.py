"""Bounded-memory and sampled estimates over baskets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.dictionary import Thresholds, build_dictionary, count_items, min_count_for
from basketmine.operators.mining import compress_codes, count_candidates
from basketmine.session import materialize

SUMMARY_SCHEMA = "item string, est long, n_rows long"


def _misra_gries(batches, eps: float, chunk: int = 200_000):
    """Misra-Gries summary of the item tokens of one partition.

    Tokens are merged into the summary a chunk at a time: the chunk's exact
    counts are added, then every counter is lowered by a common amount and
    counters at or below zero are dropped.  An item's estimate falls short
    of its true count by at most the sum of those amounts, which is kept at
    or below eps x (rows read so far); within that allowance the amount is
    the (k+1)-th largest counter, with k from the partition's tokens per row,
    so about k counters are kept.  The partition's row count is emitted on a
    row with a null item.
    """
    counts = pd.Series(dtype="int64")
    rows = tokens = 0
    error = 0
    pending: list = []
    pending_size = 0

    def merge(summary, chunk_tokens):
        nonlocal error
        summary = summary.add(pd.Series(chunk_tokens).value_counts(), fill_value=0).astype("int64")
        budget = max(1, math.ceil(tokens / (eps * max(rows, 1))))
        if len(summary) > budget:
            values = summary.to_numpy()
            kth = int(np.partition(values, len(values) - budget - 1)[len(values) - budget - 1])
            cut = min(kth, int(math.floor(eps * rows - error)))
            if cut > 0:
                error += cut
                summary = summary - cut
                summary = summary[summary > 0]
        return summary

    for batch in batches:
        rows += len(batch)
        for items in batch["items"]:
            if items is not None and len(items):
                pending.append(items)
                pending_size += len(items)
        if pending_size >= chunk:
            tokens += pending_size
            counts = merge(counts, np.concatenate(pending))
            pending, pending_size = [], 0
    if pending:
        tokens += pending_size
        counts = merge(counts, np.concatenate(pending))
    out = pd.DataFrame({"item": counts.index.astype(str), "est": counts.to_numpy(dtype="int64"), "n_rows": 0})
    yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "n_rows": [rows]})], ignore_index=True)


def approx_frequent_items(baskets: DataFrame, support: float, eps: float = 0.001) -> DataFrame:
    """Frequent items from one pass of per-partition Misra-Gries summaries.

    Each partition undercounts an item by at most eps x its rows, so the
    summed estimate is within eps x N of the true occurrence count.  Reported
    are items with estimate >= min_count - eps x N: every truly frequent item
    is reported and none whose count is below min_count - eps x N.
    Returns (item, est_freq).
    """
    summaries = baskets.select("items").mapInPandas(lambda it: _misra_gries(it, eps), SUMMARY_SCHEMA)
    summaries = materialize(summaries)
    n = summaries.agg(F.sum("n_rows")).first()[0] or 0
    floor = min_count_for(support, n) - eps * n
    return (
        summaries.filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("est").alias("est_freq"))
        .filter(F.col("est_freq") >= F.lit(floor))
    )


def approx_distinct_contents(baskets: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n_baskets, est_distinct): rows and a HyperLogLog++ estimate of distinct
    basket contents (sets of distinct tokens).  With rsd 0.005 the estimate
    is within about 1.3% in 99 of 100 cases."""
    content = F.array_sort(F.array_distinct("items"))
    return baskets.agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.approx_count_distinct(content, rsd).cast("double").alias("est_distinct"),
    )


def approx_size_quantiles(baskets: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """(quantile, size) of basket token counts: approximate quantiles with a
    rank error of 1/accuracy, plus the exact maximum as quantile 1.0."""
    sizes = baskets.select(F.size("items").alias("size"))
    row = sizes.agg(
        F.percentile_approx("size", list(quantiles), accuracy).alias("q"), F.max("size").alias("top")
    ).first()
    values = list(row["q"] or [0] * len(quantiles)) + [row["top"] or 0]
    spark = baskets.sparkSession
    return spark.createDataFrame(
        [(float(q), int(v)) for q, v in zip([*quantiles, 1.0], values)], "quantile double, size int"
    )


def sampled_frequent_itemsets(
    baskets: DataFrame, support: float, fraction: float = 0.1, seed: int = 17, confidence_sigmas: float = 3.0
) -> DataFrame:
    """Frequent itemsets found on a random sample and confirmed on all baskets.

    The sample is mined at a support lowered by ``confidence_sigmas``
    standard errors of a sampled proportion, so a truly frequent set is
    missed only with small probability; its candidate sets are then counted
    exactly over every basket in one containment pass (Toivonen, 1996), so
    each reported support is exact.  Returns (items, size, est_support).
    """
    from basketmine.plans.model import mine

    # The error may take half of the support at most: small tables are sampled more, or mined whole.
    needed = (2 * confidence_sigmas) ** 2 * (1 - support) / max(support, 1e-9)
    fraction = max(fraction, needed / max(baskets.count(), 1))
    sample, lowered = baskets, support
    if fraction < 1:
        sample = materialize(baskets.sample(fraction=fraction, seed=seed))
        lowered -= confidence_sigmas * math.sqrt(support * (1 - support) / max(sample.count(), 1))
    candidates_model = mine(sample, lowered)
    thresholds = Thresholds.overall(baskets, support)
    n = thresholds.n_baskets
    candidate_items = candidates_model.itemsets().select("items")
    single_items = candidate_items.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("item"))
    singles = count_items(baskets).join(single_items, "item", "left_semi").select(
        F.array("item").alias("items"), "freq"
    )
    larger = materialize(candidate_items.filter(F.size("items") >= 2))
    vocab = larger.select(F.explode("items").alias("item")).distinct().withColumn("freq", F.lit(1).cast("long"))
    dictionary = build_dictionary(vocab, Thresholds((), 0.0, min_count=0))
    coded = dictionary.encode(larger, "items", "codes")
    compressed = compress_codes(dictionary.encode(baskets.select("items"), "items", "codes"))
    counted = count_candidates(compressed, coded.select("codes"))
    multi = dictionary.decode(counted, "codes", "_items").select(F.array_sort("_items").alias("items"), "freq")
    everything = singles.unionByName(multi)
    return thresholds.keep(everything).select(
        "items", F.size("items").cast("int").alias("size"), (F.col("freq") / F.lit(float(n))).alias("est_support")
    )
