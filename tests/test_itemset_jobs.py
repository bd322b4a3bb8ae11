"""Value, level and chance of item sets against direct statements on small and made-up baskets."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from basketmine.operators import condensed
from basketmine.operators.bundles import bundle_rules
from basketmine.operators.high_value import high_value_sets
from basketmine.operators.significance import discoveries, log_chance, with_chance
from basketmine.plans import itemset_jobs
from basketmine.plans.checkout_jobs import checkout_baskets
from basketmine.plans.model import mine
from tests.bruteforce import tokens
from tests.conftest import duck


def sets_held(baskets, min_count, apart=lambda a, b: True):
    """Every set held by ``min_count`` baskets, with the baskets' ids, grown item by item."""
    held = defaultdict(set)
    for basket_id, items in baskets.items():
        for item in items:
            held[item].add(basket_id)
    order = sorted(i for i in held if len(held[i]) >= min_count)
    found, todo = {}, [((), None)]
    while todo:
        items, ids = todo.pop()
        for item in order:
            if items and (item <= items[-1] or not all(apart(item, i) for i in items)):
                continue
            both = held[item] if ids is None else ids & held[item]
            if len(both) >= min_count:
                found[(*items, item)] = both
                todo.append(((*items, item), both))
    return found


def chance(n, k, m, x):
    ways = sum(math.comb(m, i) * math.comb(n - m, k - i) for i in range(x, min(k, m) + 1))
    return Fraction(ways, math.comb(n, k))


def log_of(p):
    return math.log(p.numerator) - math.log(p.denominator)


def test_chance_is_exact():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.choice([1, 2, 5, 30, 400, 3000])
        k, m = rng.randint(1, n), rng.randint(1, n)
        x = rng.randint(max(0, k + m - n), min(k, m))
        assert log_chance(n, k, m, x) == pytest.approx(log_of(chance(n, k, m, x)), rel=1e-9, abs=1e-11)


def test_chance_of_huge_counts_stays_finite():
    assert log_chance(10**11, 10**10, 10**10, 10**10) < -(10**10)
    assert log_chance(10**11, 10**10, 10**10, 10**9) == pytest.approx(math.log(0.5), abs=1e-3)


def significant_by_hand(baskets, support):
    n = len(baskets)
    count = {frozenset(s): len(ids) for s, ids in sets_held(dict(enumerate(baskets)), math.ceil(support * n)).items()}
    count[frozenset()] = n
    p = {}
    for z in count:
        for c in z if len(z) > 1 else ():
            a = z - {c}
            p[(a, c)] = max(chance(count[a - {i}], count[a], count[z - {i}], count[z]) for i in a)
    ordered = sorted(p.values())
    limit = max((q for r, q in enumerate(ordered, 1) if q <= Fraction(5, 100) * r / len(p)), default=-1)
    return {rule: log_of(q) / math.log(10) for rule, q in p.items() if q <= limit}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_significant_rules_on_tables(spark, data_dir, folder):
    got = itemset_jobs.significant_rules(spark, f"{data_dir}/{folder}").collect()
    want = significant_by_hand([r["items"] for r in checkout_baskets(spark, f"{data_dir}/{folder}").collect()], 0.092)
    assert {(frozenset(r.antecedent), r.consequent): r.log10_p for r in got} == pytest.approx(want)


def test_unrelated_items_give_no_rules_and_related_ones_do(spark):
    rng = random.Random(3)
    made_up = [[i for i in "abcdefgh" if rng.random() < 0.4] for _ in range(1500)]
    for planted in (False, True):
        if planted:
            made_up = [b + ["z"] if "a" in b and "b" in b else b for b in made_up]
        model = mine(spark.createDataFrame([(b,) for b in made_up], "items array<string>"), 0.05, count_repeats=False)
        tested = with_chance(model.rule_codes(), model.itemset_codes, len(made_up))
        got = {(frozenset(r.antecedent), r.consequent) for r in model.decode_rules(discoveries(tested, 0.05)).collect()}
        assert got == set(significant_by_hand(made_up, 0.05))
        assert ((frozenset("ab"), "z") in got) == planted
        assert planted or len(got) <= 0.05 * tested.count()


def high_value_by_hand(values, min_count, min_value):
    """``values``: basket -> item -> value."""
    found = {s: (len(ids), sum(values[b][i] for b in ids for i in s)) for s, ids in sets_held(values, min_count).items()}
    return {s: v for s, v in found.items() if v[1] > 0 and v[1] >= min_value}


@pytest.mark.parametrize("seed, min_value", [(1, 300.5), (2, 900.5), (3, 0.0), (4, 1e9)])
def test_high_value_sets_match_brute_force(spark, seed, min_value):
    rng = random.Random(seed)
    # Made-up baskets; "free" never costs anything and one item is very dear.
    prices = {"a": 1, "b": 2, "c": 5, "dear": 90, "e": 3, "free": 0}
    values = {b: {i: float(rng.randint(1, 4) * prices[i]) for i in prices if rng.random() < 0.4} for b in range(300)}
    rows = [(b, i, v) for b, items in values.items() for i, v in items.items()]
    got = high_value_sets(spark.createDataFrame(rows, "basket_id long, item string, value double"), 5, min_value).collect()
    assert {tuple(r["items"]): (r.n_baskets, r.value) for r in got} == high_value_by_hand(values, 5, min_value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_high_value_itemsets_on_tables(spark, data_dir, folder):
    lines = duck(f"{data_dir}/{folder}", "SELECT line_key, basket_id, item, qty, unit_price FROM purchase_lines ORDER BY ingest_ts DESC")[1]
    values = defaultdict(Counter)
    for _, basket, item, qty, price in {line[0]: line for line in lines}.values():
        worth = qty * price if price is not None and math.isfinite(price) and qty * price > 0 else 0.0
        values[basket].update({tokens(item)[0]: worth} if item and len(tokens(item)) == 1 else {})
    total = sum(sum(items.values()) for items in values.values())
    want = high_value_by_hand(values, math.ceil(0.02 * len(values)), 0.02 * total)
    got = itemset_jobs.high_value_itemsets(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r["items"]): r.n_baskets for r in got} == {s: n for s, (n, _) in want.items()}
    assert {tuple(r["items"]): r.value_share for r in got} == pytest.approx({s: v / total for s, (_, v) in want.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_multilevel_itemsets_on_tables(spark, data_dir, folder):
    catalog = duck(f"{data_dir}/{folder}", "SELECT item, category, department FROM item_catalog")[1]
    of_item, related = {}, set()
    for item, category, department in catalog:
        of_item[item] = {f"item:{item}", f"department:{department}"} | ({f"category:{category}"} if category is not None else set())
        related.update(combinations(sorted(of_item[item]), 2))
    lines = duck(f"{data_dir}/{folder}", "SELECT line FROM basket_lines")[1]
    baskets = {n: set().union(*(of_item.get(t, set()) for t in tokens(line))) for n, (line,) in enumerate(lines)}
    want = sets_held(baskets, math.ceil(0.092 * len(lines)), lambda a, b: tuple(sorted((a, b))) not in related)
    got = itemset_jobs.multilevel_itemsets(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r.elements): r.freq for r in got} == {s: len(ids) for s, ids in want.items()}
    assert len(got) == len(want) and all(r.size == len(r.elements) for r in got)


def test_counts_come_back_from_closed_sets(spark):
    rng = random.Random(8)
    made_up = [[i for i in "abcdef" if rng.random() < 0.6] for _ in range(60)]
    made_up = [b + ["twin of a"] if "a" in b else b for b in made_up]
    model = mine(spark.createDataFrame([(b,) for b in made_up], "items array<string>"), 0.1, count_repeats=False)
    every = {frozenset(r.codes): r.freq for r in model.itemset_codes.collect()}
    closed = {frozenset(r.codes): r for r in condensed.closed_itemsets(model.itemset_codes).collect()}
    assert len(closed) < len(every)
    assert {s: max(r.freq for c, r in closed.items() if s <= c) for s in every} == every
    assert {s for s, r in closed.items() if r.is_maximal} == {s for s in every if not any(s < l for l in every)}


def test_every_split_is_one_bundle_rule(spark):
    names = [s for k in range(1, 6) for s in combinations(range(5), k)]
    itemsets = spark.createDataFrame([(list(s), 100 - 10 * len(s)) for s in names], "codes array<int>, freq long")
    got = [(tuple(r.antecedent), tuple(r.bundle), r.confidence) for r in bundle_rules(itemsets).collect()]
    want = [
        (a, tuple(i for i in z if i not in a), (100 - 10 * len(z)) / (100 - 10 * len(a)))
        for z in names for k in range(1, len(z) - 1) for a in combinations(z, k)
    ]
    assert sorted(got) == sorted(want)


def test_no_baskets(spark, scratch):
    for name, table in (("basket_lines", "line_id long, src_file string, line_no long, line string"),
                        ("user_lines", "line_id long, src_file string, line_no long, line string"),
                        ("item_catalog", "item string, item_name string, category string, department string, list_price double, active boolean"),
                        ("purchase_lines", "line_key long, basket_id long, user_id long, store_id int, item string, qty int, unit_price double, event_ts timestamp, ingest_ts timestamp")):
        spark.createDataFrame([], table).write.parquet(f"{scratch}/{name}.parquet")
    for job in (itemset_jobs.closed_itemsets, itemset_jobs.significant_rules, itemset_jobs.high_value_itemsets,
                itemset_jobs.multilevel_itemsets, itemset_jobs.recommend_bundles):
        assert job(spark, scratch).collect() == []
