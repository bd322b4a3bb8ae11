"""One mining serves every support of a grid; worked out by hand for 13 baskets."""

import pytest

from basketmine.plans import basket_jobs, reports
from basketmine.plans.model import mine
from basketmine.sources import model_files
from basketmine.sources.text import scan_baskets
from tests.helpers import lines_frame, write_tables
from tests.test_golden import F1_BASKETS, _answers

USERS = ["9", "1 2", "77", "10", "2 1 1 77", "", "1 2 9 10"]
# The next purchase of some user lines; made up for the test.
NEXT = [(0, "10"), (1, "10"), (3, "2"), (4, "10"), (5, "1")]


@pytest.fixture()
def tables(spark, scratch):
    write_tables(
        spark,
        scratch,
        basket_lines=lines_frame(spark, F1_BASKETS),
        user_lines=lines_frame(spark, USERS, "U-0000-00.dat"),
        next_purchases=spark.createDataFrame(NEXT, "user_line_id bigint, next_item string").selectExpr(
            "*", "timestamp'2024-01-01' AS observed_ts"
        ),
    )
    return scratch


def test_sizes_at_each_support(spark, tables):
    rows = [tuple(r) for r in reports.support_sweep(spark, tables, (0.8, 0.5, 0.3, 0.15)).collect()]
    assert rows == [(0.8, 11, 0, 0, 0, 0, 0), (0.5, 7, 2, 1, 0, 0, 0), (0.3, 4, 7, 2, 6, 6, 4), (0.15, 2, 14, 3, 24, 15, 4)]


def test_support_with_most_hits(spark, tables):
    rows = [tuple(r) for r in reports.tune_support_by_hit_rate(spark, tables, (0.5, 0.3, 0.15)).collect()]
    # Answers to the labelled lines: 10 10 1 10 at 0.3 and 10 9 1 9 at 0.15.
    assert rows == [(0.5, 0, 0, False), (0.3, 4, 3, True), (0.15, 4, 1, False)]


def test_ties_go_to_the_larger_support(spark, tables):
    rows = reports.tune_support_by_hit_rate(spark, tables, (0.5, 0.8)).collect()
    assert [(r["support"], r["chosen"]) for r in rows] == [(0.5, False), (0.8, True)]


def test_saved_model_scores_like_the_mined_one(spark, scratch):
    model_files.save_model(mine(scan_baskets(lines_frame(spark, F1_BASKETS)), 0.15), f"{scratch}/model")
    loaded = model_files.load_model(spark, f"{scratch}/model").basket_model()
    assert loaded.kept_rule_codes().count() == 15
    assert _answers(spark, loaded, USERS) == ["10", "9", None, "1", "9", None, None]


def test_empty_saved_model_answers_nobody(spark, scratch):
    model_files.save_model(mine(scan_baskets(lines_frame(spark, ["1", "2", "3"])), 1.0), f"{scratch}/model")
    loaded = model_files.load_model(spark, f"{scratch}/model").basket_model()
    assert _answers(spark, loaded, ["1", ""]) == [None, None]


def test_no_frequent_items(spark, scratch):
    write_tables(spark, scratch, basket_lines=lines_frame(spark, ["1", "2", "3"]))
    for job in (basket_jobs.candidate_itemsets, basket_jobs.count_support):
        result = job(spark, scratch, 1.0)
        assert result.count() == 0 and result.schema["items"].dataType.simpleString() == "array<string>"
    assert [tuple(r) for r in basket_jobs.level_summary(spark, scratch, 1.0).collect()] == [(1, 3, 0, 0, 0), (None, 3, 0, 0, 0)]
