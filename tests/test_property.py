"""Random small inputs against the brute-force statement in tests/bruteforce.py."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketmine.plans.model import mine
from basketmine.sources.text import scan_baskets, scan_user_baskets
from tests import bruteforce
from tests.helpers import lines_frame

ITEMS = ["1", "2", "3", "9", "10", "a", "B"]
line = st.lists(st.sampled_from(ITEMS), min_size=0, max_size=5).map(" ".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    baskets=st.lists(line, min_size=1, max_size=14),
    users=st.lists(line, min_size=1, max_size=6),
    support=st.sampled_from([0.1, 0.2, 0.3]),
    repeats=st.booleans(),
)
def test_matches_brute_force(spark, baskets, users, support, repeats):
    model = mine(scan_baskets(lines_frame(spark, baskets)), support, count_repeats=repeats)
    token_lists = [bruteforce.tokens(b) for b in baskets]
    want_sets, want_min = bruteforce.mine(token_lists, support, repeats)
    assert model.min_count == want_min
    got_sets = {frozenset(r["items"]): r["freq"] for r in model.itemsets().collect()}
    assert got_sets == want_sets

    want_rules = bruteforce.rules(want_sets)
    got_rules = {(frozenset(r["antecedent"]), r["consequent"]): r["confidence"] for r in model.rules().collect()}
    assert got_rules == want_rules
    want_kept = bruteforce.prune(want_rules)
    got_kept = {(frozenset(r["antecedent"]), r["consequent"]) for r in model.kept_rules().collect()}
    assert got_kept == set(want_kept)

    frequent = {next(iter(s)) for s in want_sets if len(s) == 1}
    scored = model.score(scan_user_baskets(lines_frame(spark, users, "U-0000-00.dat")), "user_id")
    got = [(r["item"], r["confidence"]) for r in scored.orderBy("user_id").collect()]
    want = [bruteforce.recommend(want_kept, frequent, bruteforce.tokens(u)) for u in users]
    assert got == want
    for (item, _), user in zip(got, users):
        assert item is None or item not in bruteforce.tokens(user)
