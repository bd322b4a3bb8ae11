"""Level-wise frequent itemset mining over compressed, code-encoded baskets.

The baskets are first reduced to their frequent items and equal baskets are
merged into one weighted row, so every level works on at most
``min(N, 2^F)`` rows instead of N.  Level 2 counts item pairs inside each
weighted basket.  Level k >= 3 joins level k-1 with itself on the shared
(k-2)-prefix, keeps candidates whose every (k-1)-subset is frequent, and
counts them with an equi-join on the candidate's rarest item followed by a
containment test, so a basket meets only candidates whose rarest item it
holds.  Each finished level is checkpointed, so lineage never grows with the
number of levels.

Frames carry the optional group columns (per-store or per-month mining);
codes are unique across groups, so joins on codes never mix groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.config import BROADCAST_MAX_ROWS
from basketmine.operators.dictionary import Thresholds
from basketmine.session import broadcast_if_small, materialize


def compress_codes(encoded: DataFrame, group_cols: tuple[str, ...] = (), min_size: int = 2) -> DataFrame:
    """Merge equal encoded baskets: (group..., codes, weight).

    Baskets with fewer than ``min_size`` codes cannot hold a pair and are
    dropped here; they were already counted in N.  The grouping is partial on
    the map side, so even a basket content shared by a third of all rows
    sends one row per input partition through the shuffle.
    """
    return (
        encoded.filter(F.size("codes") >= min_size)
        .groupBy(*group_cols, "codes")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def pair_codes(codes: str = "codes") -> F.Column:
    """Every pair (a, b), a < b, of a sorted code array, as two-element arrays."""
    arr = F.col(codes)
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(1))),
                                     lambda y: F.array(x, y)),
        )
    )


def count_pairs(compressed: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Weighted basket count of every co-occurring code pair: (group..., codes, freq)."""
    return (
        compressed.select(*group_cols, "weight", F.explode(pair_codes()).alias("codes"))
        .groupBy(*group_cols, "codes")
        .agg(F.sum("weight").alias("freq"))
    )


def all_pairs(dictionary_table: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of distinct frequent codes in a group, whether or not they co-occur.

    These are the level-2 candidates.  Codes of one group are contiguous, so
    each code pairs with the codes after it up to the group's last code; no
    join of the dictionary with itself is needed.
    """
    last = dictionary_table.groupBy(*group_cols).agg(F.max("code").alias("_last"))
    table = dictionary_table.join(last, list(group_cols)) if group_cols else dictionary_table.withColumn(
        "_last", F.lit(None).cast("int")
    )
    if not group_cols:
        top = dictionary_table.agg(F.max("code")).first()[0]
        table = table.withColumn("_last", F.lit(top if top is not None else -1))
    return (
        table.filter(F.col("code") < F.col("_last"))
        .select(*group_cols, "code", F.explode(F.sequence(F.col("code") + 1, F.col("_last"))).alias("_b"))
        .select(*group_cols, F.array("code", "_b").alias("codes"))
    )


def candidates_from(level: DataFrame, k: int, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Candidates of size ``k`` >= 3 from the frequent sets of size k-1.

    Two (k-1)-sets sharing their first k-2 codes give the union as a
    candidate; it is kept only if all its other (k-1)-subsets are frequent.
    Each candidate is produced once, since the joined sets differ in their
    last code and the smaller comes first.
    """
    prefix = F.slice("codes", 1, k - 2)
    left = level.select(*group_cols, prefix.alias("prefix"), F.element_at("codes", -1).alias("a"))
    right = level.select(*group_cols, prefix.alias("prefix"), F.element_at("codes", -1).alias("b"))
    joined = (
        left.join(right, [*group_cols, "prefix"])
        .filter(F.col("a") < F.col("b"))
        .select(*group_cols, F.concat("prefix", F.array("a", "b")).alias("codes"))
    )
    # Subsets dropping one of the first k-2 codes; the two dropping a or b are
    # the joined sets themselves.
    subsets = joined.select(
        "codes",
        F.explode(F.sequence(F.lit(0), F.lit(k - 3))).alias("_drop"),
    ).select("codes", F.filter("codes", lambda c, i: i != F.col("_drop")).alias("subset"))
    known = level.select(F.col("codes").alias("subset"))
    missing = subsets.join(known, "subset", "left_anti").select("codes").distinct()
    return joined.join(missing, "codes", "left_anti")


def count_candidates(
    compressed: DataFrame, candidates: DataFrame, group_cols: tuple[str, ...] = (), small: bool | None = None
) -> DataFrame:
    """Weighted count of baskets containing each candidate: (group..., codes, freq).

    Candidates with no containing basket do not appear.  The join key is the
    candidate's rarest code (its last), so the most common items, which are
    never the rarest of a larger set, fan out to no candidate at all.
    """
    cands = candidates.select(*group_cols, "codes", F.try_element_at("codes", F.lit(-1)).alias("_anchor"))
    if small is None:
        cands, _ = broadcast_if_small(cands, BROADCAST_MAX_ROWS)
    elif small:
        cands = F.broadcast(cands)
    baskets = compressed.select(
        *group_cols, F.col("codes").alias("_basket"), "weight", F.explode("codes").alias("_anchor")
    )
    return (
        baskets.join(cands, [*group_cols, "_anchor"])
        .filter(F.forall("codes", lambda c: F.array_contains(F.col("_basket"), c)))
        .groupBy(*group_cols, "codes")
        .agg(F.sum("weight").alias("freq"))
    )


def mine_levels(
    compressed: DataFrame,
    singles: DataFrame,
    thresholds: Thresholds,
    on_level: Callable[[int, DataFrame, DataFrame | None], DataFrame] | None = None,
    start: dict[int, DataFrame] | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """All frequent itemsets: (group..., codes, freq) with codes sorted.

    ``singles`` is level 1 (group..., codes = [code], freq).  Mining stops when
    level k-1 holds fewer than k sets, because a frequent k-set needs k
    frequent subsets of size k-1.  ``on_level(k, level, candidates)`` may
    persist a finished level and returns the frame to continue from;
    ``start`` supplies levels finished by an earlier, stopped run.  With
    ``max_size`` no larger sets are counted.
    """
    if max_size == 1:
        return singles
    group_cols = thresholds.group_cols
    compressed = materialize(compressed)
    levels = [singles]
    previous = singles
    k = 2
    start = start or {}
    previous_count = previous.count()
    while previous_count >= k and (max_size is None or k <= max_size):
        if k in start:
            level = start[k]
        else:
            if k == 2:
                cands = None
                counted = count_pairs(compressed, group_cols)
            else:
                # Candidates derive from the checkpointed previous level in two
                # joins, so caching them is enough; they are released once
                # the level built from them is checkpointed.
                cands = candidates_from(previous, k, group_cols).persist()
                n_cands = cands.count()
                if n_cands == 0:
                    cands.unpersist()
                    break
                counted = count_candidates(compressed, cands, group_cols, small=n_cands <= BROADCAST_MAX_ROWS)
            level = materialize(thresholds.keep(counted))
            if on_level is not None:
                level = on_level(k, level, cands)
            if cands is not None:
                cands.unpersist()
        levels.append(level)
        previous = level
        previous_count = level.count()
        k += 1
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result
