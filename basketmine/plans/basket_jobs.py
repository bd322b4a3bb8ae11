"""Jobs over a folder of landed basket and user text lines.

Each function takes a Spark session and the folder holding the
``basket_lines`` / ``user_lines`` tables (and, where used, ``item_catalog``
and ``next_purchases``) and returns a DataFrame.  The mining steps follow the
batch job: tokens are split on whitespace, a single item counts its
occurrences, larger sets count the baskets holding them, and the threshold is
``ceil(support * N)`` over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.config import DEFAULT_SUPPORT, check_support
from basketmine.operators.dictionary import Thresholds, count_items
from basketmine.operators.matching import matching_rules
from basketmine.operators.mining import all_pairs, candidates_from, compress_codes, count_pairs
from basketmine.plans.model import BasketModel, mine
from basketmine.session import materialize
from basketmine.sources.tables import read_table
from basketmine.sources.text import scan_baskets, scan_user_baskets


# -- inputs ---------------------------------------------------------------------
def basket_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """(basket_id, items) for every basket line."""
    return scan_baskets(read_table(spark, tables, "basket_lines", ["line_id", "line"]))


def user_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """(user_id, line_id, items) for every user line, numbered in file order."""
    return scan_user_baskets(read_table(spark, tables, "user_lines"))


def basket_model(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, count_repeats: bool = True, max_size: int | None = None) -> BasketModel:
    """The model mined from the basket lines at ``support``."""
    return mine(basket_tokens(spark, tables), support, count_repeats=count_repeats, max_size=max_size)


# -- scans and the dictionary -------------------------------------------------------
def scan_baskets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Basket lines split into tokens: (basket_id, items)."""
    return basket_tokens(spark, tables)


def scan_user_baskets_job(spark: SparkSession, tables: str) -> DataFrame:
    """User lines numbered across files and split into tokens: (user_id, line_id, items)."""
    return user_tokens(spark, tables)


def support_threshold(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """One row: n_baskets, support, min_count = ceil(support * n_baskets) in doubles."""
    thresholds = Thresholds.overall(read_table(spark, tables, "basket_lines"), check_support(support))
    return spark.createDataFrame(
        [(thresholds.n_baskets, thresholds.support, thresholds.min_count)],
        "n_baskets bigint, support double, min_count bigint",
    )


def frequent_items(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Items whose occurrence count reaches the minimum count: (item, freq)."""
    baskets = basket_tokens(spark, tables)
    thresholds = Thresholds.overall(baskets, support)
    return thresholds.keep(count_items(baskets))


def rank_items(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """The item dictionary: (item, freq, item_rank), rank 0 the most frequent."""
    model = basket_model(spark, tables, support, max_size=1)
    return model.dictionary.table.select("item", "freq", "item_rank")


# -- encoded baskets -----------------------------------------------------------------
def encode_baskets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Each basket as its distinct frequent items, most frequent first: (basket_id, items)."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support, max_size=1)
    encoded = model.encode(baskets)
    return model.dictionary.decode(encoded, "codes", "_items").select("basket_id", F.col("_items").alias("items"))


def decode_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets as ranks and items, rarest first: (item_ranks, items, freq)."""
    model = basket_model(spark, tables, support)
    desc = model.itemset_codes.withColumn("_desc", F.reverse("codes"))
    decoded = model.dictionary.decode(desc, "_desc", "items")
    return decoded.select(F.col("_desc").cast("array<int>").alias("item_ranks"), "items", "freq")


def cold_users(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Users holding no frequent item: (user_id, n_tokens)."""
    model = basket_model(spark, tables, support, max_size=1)
    users = model.encode(user_tokens(spark, tables))
    return users.filter(F.size("codes") == 0).select("user_id", F.size("items").cast("int").alias("n_tokens"))


def compress_baskets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Distinct encoded baskets of two or more items with their multiplicity: (items, weight)."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support, max_size=1)
    compressed = compress_codes(model.encode(baskets).select("codes"))
    decoded = model.dictionary.decode(compressed, "codes", "_items")
    return decoded.select(F.array_sort("_items").alias("items"), "weight")


def item_postings(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Per frequent item, the compressed baskets holding it: (item, n_baskets, weight)."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support, max_size=1)
    compressed = compress_codes(model.encode(baskets).select("codes"))
    postings = (
        compressed.select(F.explode("codes").alias("code"), "weight")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_baskets"), F.sum("weight").alias("weight"))
    )
    return postings.join(model.dictionary.table.select("code", "item"), "code").select("item", "n_baskets", "weight")


def _user_groups(model: BasketModel, users: DataFrame) -> DataFrame:
    return (
        model.encode(users)
        .filter(F.size("codes") > 0)
        .groupBy("codes")
        .agg(F.count(F.lit(1)).alias("n_users"), F.min("user_id").alias("min_user_id"))
    )


def group_user_baskets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Users grouped by equal non-empty encoded basket: (items, n_users, min_user_id)."""
    model = basket_model(spark, tables, support, max_size=1)
    groups = _user_groups(model, user_tokens(spark, tables))
    decoded = model.dictionary.decode(groups, "codes", "_items")
    return decoded.select(F.array_sort("_items").alias("items"), "n_users", "min_user_id")


def basket_size_profile(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Histogram of basket sizes in tokens and after encoding: (kind, size, n_baskets)."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support, max_size=1)
    sized = model.encode(baskets).select(
        F.size("items").alias("tokens"), F.size("codes").alias("encoded")
    )
    both = sized.select(
        F.explode(
            F.array(
                F.struct(F.lit("tokens").alias("kind"), F.col("tokens").alias("size")),
                F.struct(F.lit("encoded").alias("kind"), F.col("encoded").alias("size")),
            )
        ).alias("s")
    ).select("s.kind", F.col("s.size").cast("int").alias("size"))
    return both.groupBy("kind", "size").agg(F.count(F.lit(1)).alias("n_baskets"))


# -- itemsets ---------------------------------------------------------------------------
def frequent_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Every frequent itemset of every size: (items, size, freq)."""
    return basket_model(spark, tables, support).itemsets()


def frequent_itemsets_dedupe(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets where a repeated item within a basket counts once: (items, size, freq)."""
    return basket_model(spark, tables, support, count_repeats=False).itemsets()


def frequent_pairs(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent pairs of items: (item_a, item_b, freq) with item_a < item_b."""
    items = basket_model(spark, tables, support, max_size=2).itemsets().filter(F.col("size") == 2)
    return items.select(
        F.element_at("items", 1).alias("item_a"), F.element_at("items", 2).alias("item_b"), "freq"
    )


def _larger_candidates(model: BasketModel) -> list[tuple[int, DataFrame]]:
    """Candidates of each size >= 3 in code space, until a size has none."""
    by_size = materialize(model.itemset_codes.withColumn("_k", F.size("codes")))
    levels = []
    k = 3
    while True:
        previous = by_size.filter(F.col("_k") == k - 1).select("codes")
        cands = materialize(candidates_from(previous, k))
        if cands.isEmpty():
            return levels
        levels.append((k, cands))
        k += 1


def candidate_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Candidate itemsets of every size >= 2: (items, size)."""
    model = basket_model(spark, tables, support)
    union = all_pairs(model.dictionary.table)
    for _, cands in _larger_candidates(model):
        union = union.unionByName(cands)
    decoded = model.dictionary.decode(union, "codes", "_items")
    return decoded.select(F.array_sort("_items").alias("items"), F.size("codes").cast("int").alias("size"))


def count_support(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Candidates counted over all baskets, kept at the minimum count: (items, size, freq)."""
    return basket_model(spark, tables, support).itemsets().filter(F.col("size") >= 2)


def item_cooccurrence_counts(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Baskets holding each co-occurring pair of frequent items: (item_a, item_b, n_baskets)."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support, max_size=1)
    pairs = count_pairs(compress_codes(model.encode(baskets).select("codes")))
    decoded = model.dictionary.decode(pairs, "codes", "_items").withColumn("_items", F.array_sort("_items"))
    return decoded.select(
        F.element_at("_items", 1).alias("item_a"),
        F.element_at("_items", 2).alias("item_b"),
        F.col("freq").alias("n_baskets"),
    )


def top_pairs_per_item(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, top: int = 5) -> DataFrame:
    """For each frequent item its ``top`` most co-purchased frequent items:
    (item, partner, n_baskets, pair_rank).  A partner list is at most the
    dictionary size, so the per-item window stays small."""
    pairs = item_cooccurrence_counts(spark, tables, support)
    both = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("partner"), "n_baskets").unionByName(
        pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("partner"), "n_baskets")
    )
    window = Window.partitionBy("item").orderBy(F.col("n_baskets").desc(), F.col("partner"))
    return (
        both.withColumn("pair_rank", F.row_number().over(window).cast("int"))
        .filter(F.col("pair_rank") <= top)
    )


# -- rules ----------------------------------------------------------------------------------
def association_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Every single-consequent rule: (antecedent, consequent, confidence, freq, antecedent_freq)."""
    return basket_model(spark, tables, support).rules()


def prune_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Rules whose confidence rises strictly over every shorter rule, recursively."""
    return basket_model(spark, tables, support).kept_rules()


def rank_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Kept rules in matching order: (antecedent, consequent, confidence, priority)."""
    model = basket_model(spark, tables, support)
    ranked = model.decode_rules(model.ranked_rule_codes())
    return ranked.select("antecedent", "consequent", "confidence", "priority")


def named_rules(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Kept rules with catalog names: (antecedent, consequent, confidence,
    antecedent_names, consequent_name, consequent_department)."""
    rules = basket_model(spark, tables, support).kept_rules().withColumn("_rule", F.monotonically_increasing_id())
    rules = materialize(rules)
    catalog = read_table(spark, tables, "item_catalog").select("item", "item_name", "department")
    names = (
        rules.select("_rule", F.posexplode("antecedent").alias("_pos", "item"))
        .join(catalog, "item", "left")
        .groupBy("_rule")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "item_name"))).alias("_names"))
        .select("_rule", F.transform("_names", lambda p: p["item_name"]).alias("antecedent_names"))
    )
    consequents = catalog.select(
        F.col("item").alias("consequent"),
        F.col("item_name").alias("consequent_name"),
        F.col("department").alias("consequent_department"),
    )
    return (
        rules.join(names, "_rule")
        .join(consequents, "consequent", "left")
        .select(
            "antecedent", "consequent", "confidence", "antecedent_names", "consequent_name", "consequent_department"
        )
    )


def level_summary(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Per itemset size: candidates, itemsets, rules and kept rules, plus a totals row."""
    baskets = basket_tokens(spark, tables)
    model = mine(baskets, support)
    size_one = baskets.select(F.explode("items").alias("item")).distinct().count()
    n_frequent = model.dictionary.size()
    counts = {1: size_one}
    if n_frequent >= 2:
        counts[2] = n_frequent * (n_frequent - 1) // 2
    for k, cands in _larger_candidates(model):
        counts[k] = cands.count()
    cand_rows = spark.createDataFrame(list(counts.items()), "size int, n_candidates bigint")
    itemsets = model.itemset_codes.groupBy(F.size("codes").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("n_itemsets")
    )
    rules = model.rule_codes().groupBy((F.size("antecedent") + 1).cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("n_rules")
    )
    kept = model.kept_rule_codes().groupBy((F.size("antecedent") + 1).cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("n_kept_rules")
    )
    table = (
        cand_rows.join(itemsets, "size", "left")
        .join(rules, "size", "left")
        .join(kept, "size", "left")
        .select(
            "size",
            "n_candidates",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_itemsets", "n_rules", "n_kept_rules")],
        )
    )
    table = materialize(table)
    totals = table.agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_candidates", "n_itemsets", "n_rules", "n_kept_rules")]
    ).select(F.lit(None).cast("int").alias("size"), "*")
    return table.unionByName(totals)


# -- recommendation ---------------------------------------------------------------------------
def _answers(spark: SparkSession, tables: str, support: float) -> DataFrame:
    model = basket_model(spark, tables, support)
    return model.score(user_tokens(spark, tables), "user_id")


def recommend(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Exactly one row per user line: (user_id, item, confidence), nulls when no rule matches."""
    return _answers(spark, tables, support).select("user_id", "item", "confidence")


def assign_recommendations(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Each distinct basket's answer copied to all its users: (user_id, item)."""
    return _answers(spark, tables, support).select("user_id", "item")


def recommendation_with_rule(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Each user's recommendation and the rule behind it: (user_id, item, antecedent, confidence)."""
    return _answers(spark, tables, support).select(
        "user_id", "item", F.col("rule_antecedent").alias("antecedent"), "confidence"
    )


def best_rule_match(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """The best kept rule of each distinct non-empty user basket: (items, item, confidence)."""
    model = basket_model(spark, tables, support)
    groups = materialize(_user_groups(model, user_tokens(spark, tables)).select("codes"))
    answers = groups.join(model.best_answers(groups), "codes", "left")
    decoded = model.dictionary.decode(answers, "codes", "_items")
    return decoded.select(F.array_sort("_items").alias("items"), "item", "confidence")


def rule_consequent_sets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Per user, every consequent of unpruned rules the basket matches: (user_id, items)."""
    model = basket_model(spark, tables, support)
    users = materialize(model.encode(user_tokens(spark, tables)).select("user_id", "codes"))
    held = users.filter(F.size("codes") > 0)
    groups = held.select("codes").distinct()
    matched = (
        matching_rules(groups, model.rule_codes(), [])
        .groupBy("codes")
        .agg(F.collect_set("consequent").alias("_cons"))
    )
    answers = model.dictionary.decode(matched, "_cons", "_items").select(
        "codes", F.array_sort("_items").alias("items")
    )
    # Users without a frequent item match nothing and skip the join, where
    # they would all meet under the empty key.
    empty = users.filter(F.size("codes") == 0)
    return held.join(answers, "codes", "left").unionByName(empty, allowMissingColumns=True).select(
        "user_id", F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items")
    )


# -- catalog checks ------------------------------------------------------------------------
def unknown_tokens(lines: DataFrame, catalog: DataFrame, source: str) -> DataFrame:
    """(source, token, line_id) for every token of ``lines`` that is no catalog code.

    Codes compare exactly: case and every character count.  The catalog is
    broadcast when a count shows it small; the explode and anti-join then run
    without a shuffle.
    """
    from basketmine.config import BROADCAST_MAX_ROWS
    from basketmine.session import broadcast_if_small

    codes, _ = broadcast_if_small(catalog.select(F.col("item").alias("token")).distinct(), BROADCAST_MAX_ROWS)
    tokens = scan_baskets(lines).select(F.col("basket_id").alias("line_id"), F.explode("items").alias("token"))
    return tokens.join(codes, "token", "left_anti").select(F.lit(source).alias("source"), "token", "line_id")


def unknown_item_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Tokens of basket and user lines that are not catalog codes:
    (source, token, n_occurrences, n_lines, first_line_id).  Lines holding
    one are written with their raw text to a quarantine table."""
    from basketmine.session import new_work_dir

    output = output or new_work_dir(spark, "unknown_item_quarantine")
    catalog = read_table(spark, tables, "item_catalog")
    sources = {"baskets": read_table(spark, tables, "basket_lines"), "users": read_table(spark, tables, "user_lines")}
    found = None
    for source, lines in sources.items():
        part = unknown_tokens(lines, catalog, source)
        found = part if found is None else found.unionByName(part)
    found = materialize(found)
    per_line = found.groupBy("source", "token", "line_id").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_line.groupBy("source", "token").agg(
        F.sum("_n").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
    )
    flagged = found.select("source", "line_id").distinct()
    quarantined = None
    for source, lines in sources.items():
        part = lines.join(flagged.filter(F.col("source") == source).select("line_id"), "line_id", "left_semi").select(
            F.lit(source).alias("source"), "line_id", "line"
        )
        quarantined = part if quarantined is None else quarantined.unionByName(part)
    quarantined.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return summary


def category_frequent_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent sets of departments, mapping basket tokens through the catalog:
    (departments, size, freq).  Tokens outside the catalog are dropped and a
    department counts once per basket."""
    from basketmine.operators.lookup import map_tokens

    catalog = read_table(spark, tables, "item_catalog")
    baskets = map_tokens(basket_tokens(spark, tables), "items", catalog, "item", "department", "departments")
    model = mine(baskets.select("basket_id", F.col("departments").alias("items")), support, count_repeats=False)
    return model.itemsets().select(F.col("items").alias("departments"), "size", "freq")


# -- estimates --------------------------------------------------------------------------------
def approx_frequent_items(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, eps: float = 0.001) -> DataFrame:
    """Frequent items and counts from one bounded-memory pass: (item, est_freq)."""
    from basketmine.operators.approx import approx_frequent_items as estimate

    return estimate(basket_tokens(spark, tables), support, eps)


def sampled_frequent_itemsets(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Frequent itemsets found on a sample of baskets: (items, size, est_support)."""
    from basketmine.operators.approx import sampled_frequent_itemsets as estimate

    return estimate(basket_tokens(spark, tables), support, fraction, seed)


def approx_distinct_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and estimated distinct basket contents: (n_baskets, est_distinct)."""
    from basketmine.operators.approx import approx_distinct_contents

    return approx_distinct_contents(basket_tokens(spark, tables))


def approx_basket_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate basket-size quantiles and the exact maximum: (quantile, size)."""
    from basketmine.operators.approx import approx_size_quantiles

    return approx_size_quantiles(basket_tokens(spark, tables))
