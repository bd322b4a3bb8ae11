"""A direct, single-machine statement of mining, pruning and recommending.

Small inputs only: every subset of every basket is listed.
"""

import math
import re
from itertools import combinations

SEPARATORS = re.compile(r"[ \t\r\n\x0b\x0c]+")


def tokens(line):
    if line is None:
        return []
    stripped = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", line)
    return [] if stripped == "" else SEPARATORS.split(stripped)


def mine(baskets, support, repeats=True):
    n = len(baskets)
    min_count = math.ceil(float(support) * float(n))
    singles = {}
    for b in baskets:
        for item in (b if repeats else set(b)):
            singles[item] = singles.get(item, 0) + 1
    frequent = {i for i, c in singles.items() if c >= min_count}
    sets = {frozenset([i]): c for i, c in singles.items() if i in frequent}
    larger = {}
    for b in baskets:
        items = sorted(set(b) & frequent)
        for k in range(2, len(items) + 1):
            for combo in combinations(items, k):
                larger[frozenset(combo)] = larger.get(frozenset(combo), 0) + 1
    sets.update({s: c for s, c in larger.items() if c >= min_count})
    return sets, min_count


def rules(itemsets):
    out = {}
    for z, freq in itemsets.items():
        if len(z) < 2:
            continue
        for c in z:
            a = z - {c}
            out[(a, c)] = freq / itemsets[a]
    return out


def prune(all_rules):
    kept = {}
    for (a, c), conf in sorted(all_rules.items(), key=lambda kv: len(kv[0][0])):
        if len(a) == 1:
            kept[(a, c)] = conf
            continue
        ok = True
        for x in a:
            parent = (a - {x}, c)
            if parent not in kept or kept[parent] >= conf:
                ok = False
        if ok:
            kept[(a, c)] = conf
    return kept


def order_key(item):
    if re.fullmatch(r"[0-9]+", item):
        value = item.lstrip("0")
        return (0, len(value), value, item)
    return (1, 0, "", item)


def recommend(kept, frequent, user_tokens):
    basket = set(user_tokens) & frequent
    best = None
    for (a, c), conf in kept.items():
        if a <= basket and c not in basket:
            key = (-conf, order_key(c))
            if best is None or key < best[0]:
                best = (key, c, conf)
    return (best[1], best[2]) if best else (None, None)
