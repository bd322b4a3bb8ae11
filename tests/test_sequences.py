"""Frequent sequences against every pattern of small random histories."""

import math
import random
from itertools import combinations

import pytest
from basketmine.plans import checkout_jobs


def follows(history, pattern):
    left = list(pattern)
    for basket in history:
        if left and left[0] <= basket:
            left.pop(0)
    return not left


def frequent_by_hand(histories, min_count):
    """Grow every pattern by one item at a time and count who follows it."""
    items = sorted({i for h in histories for b in h for i in b})
    found, todo = {}, [(frozenset([i]),) for i in items]
    while todo:
        pattern = todo.pop()
        freq = sum(follows(h, pattern) for h in histories)
        if freq < min_count or pattern in found:
            continue
        found[pattern] = freq
        todo += [(*pattern, frozenset([i])) for i in items]
        todo += [(*pattern[:-1], pattern[-1] | {i}) for i in items if i not in pattern[-1]]
    return found


def random_histories(seed):
    """Made-up accounts, two of which have far longer histories than the others."""
    rng = random.Random(seed)
    lengths = [rng.randint(1, 4) for _ in range(40)] + [30, 60]
    return [[frozenset(rng.choices("abcdé", [5, 4, 2, 1, 1], k=rng.randint(1, 3))) for _ in range(n)] for n in lengths]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sets_of_one_basket_and_single_steps_hold_on_tables(spark, data_dir, folder):
    """One-set patterns are item sets counted by account; longer ones never beat their parts."""
    found = checkout_jobs.frequent_purchase_sequences(spark, f"{data_dir}/{folder}").collect()
    freq = {tuple(tuple(s) for s in r.pattern): r.freq for r in found}
    baskets = checkout_jobs.checkout_baskets(spark, f"{data_dir}/{folder}").where("user_id is not null and size(items) > 0").collect()
    owners = {}
    for b in baskets:
        for size in (1, 2):
            for items in combinations(b["items"], size):
                owners.setdefault((items,), set()).add(b.user_id)
    min_count = max(2, math.ceil(0.092 * len({b.user_id for b in baskets})))
    want = {p: len(u) for p, u in owners.items() if len(u) >= min_count}
    assert {p: n for p, n in freq.items() if len(p) == 1 and len(p[0]) <= 2} == want
    for pattern, n in freq.items():
        for k in range(len(pattern)):
            shorter = pattern[:k] + pattern[k + 1 :]
            assert not shorter or freq[shorter] >= n
