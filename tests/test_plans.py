"""Physical plans: built-in expressions only, and scans that read what they need."""

from basketmine.operators.dictionary import count_items
from basketmine.plans import basket_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mining_and_recommending_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (basket_jobs.frequent_itemsets(spark, folder), basket_jobs.recommend(spark, folder)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_item_counting_prunes_columns_and_aggregates_partially(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/basket_lines.parquet")
    lines.repartition(16).write.parquet(f"{scratch}/basket_lines.parquet")
    counts = count_items(basket_jobs.basket_tokens(spark, scratch))
    plan = _plan(counts)
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
