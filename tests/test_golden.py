"""Small hand-checked cases of mining, pruning and recommending."""

from pyspark.sql import functions as F

from basketmine.plans.model import mine
from basketmine.sources.text import scan_baskets, scan_user_baskets
from tests.helpers import lines_frame


def _model(spark, lines, support, repeats=True):
    return mine(scan_baskets(lines_frame(spark, lines)), support, count_repeats=repeats)


def _answers(spark, model, users):
    scored = model.score(scan_user_baskets(lines_frame(spark, users, "U-0000-00.dat")), "user_id")
    return [r["item"] for r in scored.orderBy("user_id").collect()]


F1_BASKETS = "2 10 77; 1 10; 1 9 10; 1 2 9 10; 1; 1 2 9; 2 9 10; 1 10; 2; 9 10; 1 2 10; 1; 10".split("; ")


def test_end_to_end_case(spark):
    model = _model(spark, F1_BASKETS, 0.15)
    assert model.min_count == 2
    ranks = {r["item"]: r["item_rank"] for r in model.dictionary.table.collect()}
    assert ranks == {"10": 0, "1": 1, "2": 2, "9": 3}
    itemsets = {tuple(r["items"]): r["freq"] for r in model.itemsets().collect()}
    assert itemsets[("1", "10")] == 5
    assert itemsets[("10",)] == 9
    assert ("1", "10", "2", "9") not in itemsets
    assert len(itemsets) == 14
    assert model.rule_codes().count() == 24
    assert model.kept_rule_codes().count() == 15
    users = ["9", "1 2", "77", "10", "2 1 1 77", "", "1 2 9 10"]
    assert _answers(spark, model, users) == ["10", "9", None, "1", "9", None, None]


def test_pruning_changes_the_answer(spark):
    model = _model(spark, ["1 3 9 10", "1 10", "1 9", "1 2 3", "3 10"], 0.1)
    assert model.itemset_codes.count() == 19
    assert model.rule_codes().count() == 35
    assert model.kept_rule_codes().count() == 20
    assert _answers(spark, model, ["1 3 10"]) == ["2"]


def test_repeated_items(spark):
    model = _model(spark, ["1 1 2", "1 2", "3 3", "2"], 0.5)
    got = {tuple(r["items"]): r["freq"] for r in model.itemsets().collect()}
    assert got == {("1",): 3, ("2",): 3, ("3",): 2, ("1", "2"): 2}
    confs = sorted(r["confidence"] for r in model.rule_codes().collect())
    assert confs == [2 / 3, 2 / 3]
    textbook = _model(spark, ["1 1 2", "1 2", "3 3", "2"], 0.5, repeats=False)
    got = {tuple(r["items"]): r["freq"] for r in textbook.itemsets().collect()}
    assert got == {("1",): 2, ("2",): 3, ("1", "2"): 2}
    assert [r["confidence"] for r in textbook.kept_rules().filter(F.col("consequent") == "2").collect()] == [1.0]


def test_numeric_tie_break(spark):
    model = _model(spark, ["1 9", "1 10"], 0.5)
    assert _answers(spark, model, ["1"]) == ["9"]


def test_no_rules_gives_no_answers(spark):
    model = _model(spark, ["1", "2", "3"], 0.3)
    assert model.itemset_codes.count() == 3
    assert model.rule_codes().count() == 0
    assert _answers(spark, model, ["1", "2 3"]) == [None, None]


def test_non_numeric_items_and_item_zero(spark):
    model = _model(spark, ["a b", "a c"], 0.5)
    assert _answers(spark, model, ["a"]) == ["b"]
    zero = _model(spark, ["1 0", "1 0"], 0.5)
    assert _answers(spark, zero, ["1"]) == ["0"]


def test_blank_lines_count_in_n(spark):
    model = _model(spark, ["1 2", "", "", "  \t"], 0.5)
    assert model.thresholds.n_baskets == 4 and model.min_count == 2
    assert model.itemset_codes.count() == 0


def test_threshold_in_doubles(spark):
    model = _model(spark, ["x"] * 100, 0.07)
    assert model.min_count == 8


def test_empty_input(spark):
    model = _model(spark, [], 0.5)
    assert model.itemsets().count() == 0
    assert model.itemsets().columns == ["items", "size", "freq"]
