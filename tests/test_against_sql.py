"""Every job against its SQL statement, on the smallest tables and on the odd ones."""

import os

import pytest

from basketmine.plans import basket_jobs, basket_sql, batch_job, checkout_jobs, checkout_sql, itemset_jobs, offers, reports
from tests.conftest import duck
from tests.helpers import bag

JOBS = {
    "scan_baskets": (basket_jobs.scan_baskets_job, basket_sql.SCAN_BASKETS_SQL),
    "scan_user_baskets": (basket_jobs.scan_user_baskets_job, basket_sql.SCAN_USER_BASKETS_SQL),
    "support_threshold": (basket_jobs.support_threshold, basket_sql.SUPPORT_THRESHOLD_SQL),
    "frequent_items": (basket_jobs.frequent_items, basket_sql.FREQUENT_ITEMS_SQL),
    "rank_items": (basket_jobs.rank_items, basket_sql.RANK_ITEMS_SQL),
    "encode_baskets": (basket_jobs.encode_baskets, basket_sql.ENCODE_BASKETS_SQL),
    "decode_itemsets": (basket_jobs.decode_itemsets, basket_sql.DECODE_ITEMSETS_SQL),
    "cold_users": (basket_jobs.cold_users, basket_sql.COLD_USERS_SQL),
    "compress_baskets": (basket_jobs.compress_baskets, basket_sql.COMPRESS_BASKETS_SQL),
    "item_postings": (basket_jobs.item_postings, basket_sql.ITEM_POSTINGS_SQL),
    "group_user_baskets": (basket_jobs.group_user_baskets, basket_sql.GROUP_USER_BASKETS_SQL),
    "basket_size_profile": (basket_jobs.basket_size_profile, basket_sql.BASKET_SIZE_PROFILE_SQL),
    "frequent_itemsets": (basket_jobs.frequent_itemsets, basket_sql.FREQUENT_ITEMSETS_SQL),
    "frequent_itemsets_dedupe": (basket_jobs.frequent_itemsets_dedupe, basket_sql.FREQUENT_ITEMSETS_DEDUPE_SQL),
    "frequent_pairs": (basket_jobs.frequent_pairs, basket_sql.FREQUENT_PAIRS_SQL),
    "candidate_itemsets": (basket_jobs.candidate_itemsets, basket_sql.CANDIDATE_ITEMSETS_SQL),
    "count_support": (basket_jobs.count_support, basket_sql.COUNT_SUPPORT_SQL),
    "item_cooccurrence_counts": (basket_jobs.item_cooccurrence_counts, basket_sql.ITEM_COOCCURRENCE_COUNTS_SQL),
    "top_pairs_per_item": (basket_jobs.top_pairs_per_item, basket_sql.TOP_PAIRS_PER_ITEM_SQL),
    "association_rules": (basket_jobs.association_rules, basket_sql.ASSOCIATION_RULES_SQL),
    "prune_rules": (basket_jobs.prune_rules, basket_sql.PRUNE_RULES_SQL),
    "rank_rules": (basket_jobs.rank_rules, basket_sql.RANK_RULES_SQL),
    "named_rules": (basket_jobs.named_rules, basket_sql.NAMED_RULES_SQL),
    "level_summary": (basket_jobs.level_summary, basket_sql.LEVEL_SUMMARY_SQL),
    "recommend": (basket_jobs.recommend, basket_sql.RECOMMEND_SQL),
    "assign_recommendations": (basket_jobs.assign_recommendations, basket_sql.ASSIGN_RECOMMENDATIONS_SQL),
    "recommendation_with_rule": (basket_jobs.recommendation_with_rule, basket_sql.RECOMMENDATION_WITH_RULE_SQL),
    "best_rule_match": (basket_jobs.best_rule_match, basket_sql.BEST_RULE_MATCH_SQL),
    "rule_consequent_sets": (basket_jobs.rule_consequent_sets, basket_sql.RULE_CONSEQUENT_SETS_SQL),
    "recommendation_summary": (reports.recommendation_summary, basket_sql.RECOMMENDATION_SUMMARY_SQL),
    "recommendation_hit_rate": (reports.recommendation_hit_rate, basket_sql.RECOMMENDATION_HIT_RATE_SQL),
    "unknown_item_quarantine": (basket_jobs.unknown_item_quarantine, basket_sql.UNKNOWN_ITEM_QUARANTINE_SQL),
    "category_frequent_itemsets": (basket_jobs.category_frequent_itemsets, basket_sql.CATEGORY_FREQUENT_ITEMSETS_SQL),
    "write_itemsets": (batch_job.write_itemsets, basket_sql.WRITE_ITEMSETS_SQL),
    "write_itemsets_with_counts": (batch_job.write_itemsets_with_counts, basket_sql.WRITE_ITEMSETS_WITH_COUNTS_SQL),
    "write_recommendations": (batch_job.write_recommendations, basket_sql.WRITE_RECOMMENDATIONS_SQL),
    "mine_and_recommend": (batch_job.mine_and_recommend, basket_sql.MINE_AND_RECOMMEND_SQL),
    "save_model": (batch_job.save_model, basket_sql.SAVE_MODEL_SQL),
    "load_model": (batch_job.load_model, basket_sql.LOAD_MODEL_SQL),
    "recommend_from_saved_model": (batch_job.recommend_from_saved_model, basket_sql.RECOMMEND_SQL),
    "levelwise_frequent_itemsets": (batch_job.levelwise_frequent_itemsets, basket_sql.LEVELWISE_FREQUENT_ITEMSETS_SQL),
    "dedupe_purchase_lines": (checkout_jobs.dedupe_purchase_lines, checkout_sql.DEDUPE_PURCHASE_LINES_SQL),
    "purchase_baskets": (checkout_jobs.purchase_baskets, checkout_sql.PURCHASE_BASKETS_SQL),
    "purchase_frequent_itemsets": (checkout_jobs.purchase_frequent_itemsets, checkout_sql.PURCHASE_FREQUENT_ITEMSETS_SQL),
    "purchase_rules": (checkout_jobs.purchase_rules, checkout_sql.PURCHASE_RULES_SQL),
    "recommend_from_latest_basket": (
        checkout_jobs.recommend_from_latest_basket,
        checkout_sql.RECOMMEND_FROM_LATEST_BASKET_SQL,
    ),
    "store_frequent_itemsets": (checkout_jobs.store_frequent_itemsets, checkout_sql.STORE_FREQUENT_ITEMSETS_SQL),
    "monthly_frequent_itemsets": (checkout_jobs.monthly_frequent_itemsets, checkout_sql.MONTHLY_FREQUENT_ITEMSETS_SQL),
    "itemset_support_drift": (checkout_jobs.itemset_support_drift, checkout_sql.ITEMSET_SUPPORT_DRIFT_SQL),
    "monthly_rule_changes": (checkout_jobs.monthly_rule_changes, checkout_sql.MONTHLY_RULE_CHANGES_SQL),
    "daily_top_items_per_store": (checkout_jobs.daily_top_items_per_store, checkout_sql.DAILY_TOP_ITEMS_PER_STORE_SQL),
    "purchase_line_validation": (checkout_jobs.purchase_line_validation, checkout_sql.PURCHASE_LINE_VALIDATION_SQL),
    "closed_itemsets": (itemset_jobs.closed_itemsets, basket_sql.CLOSED_ITEMSETS_SQL),
    "recommend_bundles": (itemset_jobs.recommend_bundles, basket_sql.RECOMMEND_BUNDLES_SQL),
    "publish_account_offers": (offers.publish_account_offers, checkout_sql.PUBLISH_ACCOUNT_OFFERS_SQL),
}

# The odd tables hold nulls, repeated rows and repeated keys; these jobs
# exercise all of them without repeating every mining variant.
ODD = [
    "scan_user_baskets",
    "encode_baskets",
    "cold_users",
    "frequent_itemsets",
    "prune_rules",
    "recommendation_with_rule",
    "rule_consequent_sets",
    "unknown_item_quarantine",
    "dedupe_purchase_lines",
    "purchase_baskets",
    "store_frequent_itemsets",
    "monthly_rule_changes",
    "recommend_from_latest_basket",
    "purchase_line_validation",
    "closed_itemsets",
    "recommend_bundles",
    "publish_account_offers",
]


def _check(spark, folder, name):
    job, sql = JOBS[name]
    df = job(spark, folder)
    got_cols, got = df.columns, df.collect()
    want_cols, want = duck(folder, sql)
    assert got_cols == want_cols
    assert bag(got) == bag(want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_smallest_tables(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    _check(spark, folder, name)
