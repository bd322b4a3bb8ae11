"""Which rules are more than chance: an exact test per antecedent item and a
bound on the share of false discoveries."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketmine.operators.numbering import SMALL_TABLE_ROWS, number_rows
from basketmine.session import materialize

_CHUNK = 4096


def _stirling_rest(n: int) -> float:
    """log n! less its Stirling approximation, for n >= 1."""
    if n < 20:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - 1 / (1260 * n * n)) / (n * n)) / n


def _deviance(x: float, mean: float) -> float:
    return x * math.log1p((x - mean) / mean) - (x - mean)


def _log_binomial(x: int, n: int, p: float, q: float) -> float:
    """Log probability of x successes in n draws.  Written with deviances from
    the mean, since factorials of large counts cancel and leave few digits."""
    if x == 0:
        return n * math.log(q)
    if x == n:
        return n * math.log(p)
    rest = _stirling_rest(n) - _stirling_rest(x) - _stirling_rest(n - x)
    return rest - _deviance(x, n * p) - _deviance(n - x, n * q) - 0.5 * math.log(2 * math.pi * x * ((n - x) / n))


def _sum_of_products(ratio, n_terms: int) -> float:
    """1 + r(0) + r(0) r(1) + ... for falling ratios, until terms no longer count."""
    total, term = 1.0, 1.0
    for start in range(0, n_terms, _CHUNK):
        terms = term * np.cumprod(ratio(np.arange(start, min(start + _CHUNK, n_terms), dtype="float64")))
        total += float(terms.sum())
        term = float(terms[-1])
        if term < 1e-18 * total:
            break
    return total


def log_chance(n: int, k: int, m: int, x: int) -> float:
    """Natural log of the chance that k of n baskets, drawn without replacement,
    include at least x of m marked ones.  Finite for every possible x."""
    k, m = sorted((k, m))
    least = max(0, k + m - n)
    if x <= least:
        return 0.0
    p, q = k / n, (n - k) / n

    def log_exactly(i: int) -> float:
        return _log_binomial(i, m, p, q) + _log_binomial(k - i, n - m, p, q) - _log_binomial(k, n, p, q)

    if x * n > k * m:
        upper = _sum_of_products(lambda j: (m - x - j) * (k - x - j) / ((x + j + 1) * (n - m - k + x + j + 1)), k - x)
        return min(0.0, log_exactly(x) + math.log(upper))
    y = x - 1
    lower = _sum_of_products(lambda j: (y - j) * (n - m - k + y - j) / ((m - y + j + 1) * (k - y + j + 1)), y - least)
    return math.log1p(-min(math.exp(log_exactly(y)) * lower, 1 - 1e-16))


@F.pandas_udf(DoubleType())
def _log_chances(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for columns in batches:
        yield pd.Series([log_chance(*counts) for counts in zip(*(c.tolist() for c in columns))], dtype="float64")


def with_chance(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``log_p`` to ``rules`` (antecedent, consequent, freq, antecedent_freq).

    For each item of an antecedent, only baskets with all its other items
    count: ``log_p`` is the log chance of seeing the item and the consequent
    together as often as they are, if they were unrelated there.  The item
    with the largest chance decides.  Every count needed belongs to a subset
    of a frequent set, so it is looked up in ``itemsets`` (codes, freq).
    """
    key = ["antecedent", "consequent"]
    others = F.array_remove("antecedent", F.col("tested"))
    tests = rules.select(*key, "freq", "antecedent_freq", F.explode("antecedent").alias("tested")).select(
        *key, "freq", "antecedent_freq", others.alias("others"),
        F.array_sort(F.concat(others, F.array("consequent"))).alias("marked"),
    )
    known = itemsets.select("codes", F.col("freq").alias("n"))
    marked = tests.join(known.toDF("marked", "m"), "marked")
    alone = marked.where("size(others) = 0").withColumn("n", F.lit(n_baskets).cast("long"))
    within = marked.where("size(others) > 0").join(known.toDF("others", "n"), "others")
    tests = within.unionByName(alone).withColumn("log_p", _log_chances("n", "antecedent_freq", "m", "freq"))
    return rules.join(tests.groupBy(*key).agg(F.max("log_p").alias("log_p")), key)


def discoveries(rules: DataFrame, false_share: float) -> DataFrame:
    """The rows of ``rules`` whose ``log_p`` is low enough that about
    ``false_share`` of them, at most, are there by chance: the limit is the
    largest p no larger than ``false_share`` times the share of rules up to it."""
    rules = materialize(rules)
    n_rules = rules.count()
    if n_rules == 0:
        return rules
    places = number_rows(rules, ["log_p", "antecedent", "consequent"], "place", small=n_rules <= SMALL_TABLE_ROWS)
    low_enough = F.col("log_p") <= F.log(F.lit(float(false_share)) * (F.col("place") + 1) / F.lit(n_rules))
    limit = places.where(low_enough).agg(F.max("log_p")).first()[0]
    return rules.where(F.col("log_p") <= F.lit(limit).cast("double"))
