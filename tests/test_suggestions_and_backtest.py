"""Suggestions beyond the rules, and rules tested on later months."""

import datetime

import pytest
from pyspark.sql import functions as F

from basketmine.plans import backtest, basket_jobs, checkout_jobs, suggestions
from tests import bruteforce
from tests.helpers import lines_frame, write_tables


def test_item_bought_together_wins_over_the_commonest(spark):
    baskets = [["tea", "lemon"], ["tea", "lemon", "milk"], ["bread"], ["bread", "milk"], ["bread", "milk"], ["bread", "cake"]]
    users = [(0, ["tea"]), (1, []), (2, ["new"]), (3, ["tea", "tea", "lemon"]), (4, ["bread"]), (5, ["bread", "milk", "tea", "lemon", "cake"])]
    found = suggestions.suggest_items(
        spark.createDataFrame(users, "user_id long, items array<string>"), spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    )
    got = {r.user_id: (r.item, r.common_item) for r in found.collect()}
    assert got == {
        0: ("lemon", "bread"),
        1: ("bread", "bread"),
        2: ("bread", "bread"),
        3: ("milk", "bread"),
        4: ("milk", "milk"),
        5: (None, None),
    }


def test_unmatched_users_of_the_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    found = suggestions.recommend_unmatched_users(spark, folder, output=scratch)
    rows = {r.user_id: r.item for r in found.collect()}
    unmatched = basket_jobs.recommend(spark, folder).where("item is null").select("user_id")
    assert set(rows) == {r.user_id for r in unmatched.collect()}
    by_tokens = {}
    for r in basket_jobs.user_tokens(spark, folder).join(unmatched, "user_id").collect():
        assert rows[r.user_id] not in r["items"] and rows[r.user_id] is not None
        by_tokens.setdefault(frozenset(r["items"]), set()).add(rows[r.user_id])
    assert all(len(items) == 1 for items in by_tokens.values())
    hits = spark.read.parquet(f"{scratch}/hits").first()
    assert hits.n_labelled > 900 and hits.n_hits >= 2 * hits.n_common_item_hits > 0


def test_next_purchases_change_no_suggestion(spark, scratch):
    lines = lines_frame(spark, ["a b", "a b c", "c d", None, "", "d e"] * 3)
    labels = spark.createDataFrame([(0, "d")], "user_line_id long, next_item string").withColumn("observed_ts", F.current_timestamp())
    write_tables(spark, f"{scratch}/1", basket_lines=lines, user_lines=lines, next_purchases=labels)
    write_tables(spark, f"{scratch}/2", basket_lines=lines, user_lines=lines, next_purchases=labels.limit(0))
    one, two = (sorted(suggestions.recommend_unmatched_users(spark, f"{scratch}/{k}", 0.9, f"{scratch}/out{k}").collect()) for k in (1, 2))
    assert one == two and len(one) == 18


def backtest_by_hand(baskets, support):
    """Mine all earlier months anew for each month."""
    months = sorted({b.month for b in baskets})
    for month in months[1:]:
        earlier = [b for b in baskets if b.month < month]
        sets, _ = bruteforce.mine([b["items"] for b in earlier], support, repeats=False)
        kept = bruteforce.prune(bruteforce.rules(sets))
        frequent = {i for s in sets if len(s) == 1 for i in s}
        bought = {}
        for b in baskets:
            if b.month == month and b.user_id is not None:
                bought.setdefault(b.user_id, set()).update(b["items"])
        latest = {b.user_id: b for b in sorted(earlier, key=lambda b: (b.basket_ts, b.basket_id))}
        tested = [u for u in bought if u in latest]
        answers = {u: bruteforce.recommend(kept, frequent, latest[u]["items"])[0] for u in tested}
        answered = [u for u in tested if answers[u] is not None]
        hits = sum(answers[u] in bought[u] for u in answered)
        yield month, len(tested), len(answered), hits, hits / len(answered) if answered else None


@pytest.mark.parametrize("folder, support", [("sf0.001", 0.092), ("sf0.001", 0.03), ("odd", 0.092)])
def test_backtest_matches_brute_force(spark, data_dir, folder, support):
    found = backtest.backtest_checkout_rules(spark, f"{data_dir}/{folder}", support)
    baskets = checkout_jobs.calendar_baskets(spark, f"{data_dir}/{folder}").collect()
    # Long baskets have too many subsets to list; the sets counted by hand need only frequent items.
    assert sorted(tuple(r) for r in found.collect()) == sorted(backtest_by_hand(baskets, support))


def test_months_without_returning_accounts(spark):
    day = lambda month: datetime.datetime(2026, month, 3, tzinfo=datetime.timezone.utc)
    rows = [(1, 7, day(1), ["a", "b"]), (2, None, day(2), ["a"]), (3, 7, day(4), ["b"]), (4, 8, day(4), ["a"])]
    baskets = checkout_jobs.with_calendar(spark.createDataFrame(rows, "basket_id long, user_id long, basket_ts timestamp, items array<string>"))
    found = [tuple(r) for r in backtest.backtest(baskets, 0.1).orderBy("month").collect()]
    # In April account 7 holds both items already, so no rule can answer.
    assert found == [(datetime.date(2026, 2, 1), 0, 0, 0, None), (datetime.date(2026, 4, 1), 1, 0, 0, None)]
    assert backtest.backtest(baskets.limit(0), 0.1).collect() == []
