"""Estimates against exact results on the sf0.01 tables."""

import math

from basketmine.plans import basket_jobs, basket_sql
from tests.conftest import duck


def test_estimates_meet_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, occ_rows = duck(folder, basket_sql.model_ctes() + "\nSELECT item, freq FROM occ")
    occ = dict(occ_rows)
    _, thr = duck(folder, basket_sql.model_ctes() + "\nSELECT n_baskets, min_count FROM thr")
    n, min_count = thr[0]
    eps_n = 0.001 * n
    est = {r["item"]: r["est_freq"] for r in basket_jobs.approx_frequent_items(spark, folder).collect()}
    assert all(item in est for item, f in occ.items() if f >= min_count)
    assert all(occ.get(item, 0) >= min_count - eps_n for item in est)
    assert all(abs(v - occ.get(item, 0)) <= eps_n for item, v in est.items())

    _, low = duck(folder, basket_sql.model_ctes(0.05) + "\nSELECT items, freq FROM itemsets")
    true_support = {tuple(items): f / n for items, f in low}
    sampled = {tuple(r["items"]): r["est_support"] for r in basket_jobs.sampled_frequent_itemsets(spark, folder).collect()}
    assert all(s in sampled for s, v in true_support.items() if v >= 0.102)
    assert all(true_support.get(s, 0) >= 0.082 for s in sampled)
    assert all(abs(v - true_support.get(s, 0)) <= 0.01 for s, v in sampled.items())

    _, distinct = duck(
        folder, "WITH " + basket_sql._tokens("basket_lines", "btok")
        + " SELECT count(DISTINCT list_sort(list_distinct(items))) FROM btok"
    )
    row = basket_jobs.approx_distinct_baskets(spark, folder).first()
    assert row["n_baskets"] == n
    assert abs(row["est_distinct"] - distinct[0][0]) <= 0.02 * distinct[0][0]

    _, sizes = duck(folder, "WITH " + basket_sql._tokens("basket_lines", "btok") + " SELECT len(items) FROM btok")
    ordered = sorted(s for (s,) in sizes)
    got = {r["quantile"]: r["size"] for r in basket_jobs.approx_basket_size_quantiles(spark, folder).collect()}
    assert got[1.0] == ordered[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        lo = ordered[max(0, math.ceil((q - 0.005) * len(ordered)) - 1)]
        hi = ordered[min(len(ordered) - 1, math.ceil((q + 0.005) * len(ordered)) - 1)]
        assert lo <= got[q] <= hi
