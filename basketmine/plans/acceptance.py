"""How likely is a recommendation to be bought?  A model learnt from held-out purchases.

Each user line with a recommendation gets features of the rule that produced
it (confidence, antecedent size), of the item (its share of basket lines)
and of the user's basket (frequent items held, tokens).  Labelled lines, those
with a held-out next purchase, are split by a hash of the line id into
training (80%) and test (20%) parts; a logistic regression (Spark MLlib) is
fitted on the training part, and every answered user is scored with the
probability that the suggested item is the next one bought.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import DEFAULT_SUPPORT
from basketmine.plans.basket_jobs import basket_tokens, user_tokens
from basketmine.plans.model import mine
from basketmine.session import materialize
from basketmine.sources.tables import read_table

FEATURES = ["confidence", "antecedent_size", "item_share", "basket_items", "tokens"]


def acceptance_features(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """One row per user line with a recommendation: ids, the item, features,
    ``label`` (1 bought next, 0 not, null unlabelled) and ``part``."""
    model = mine(basket_tokens(spark, tables), support)
    users = user_tokens(spark, tables)
    scored = model.score(users.select("user_id", "items"), "user_id").filter(F.col("item").isNotNull())
    shares = model.dictionary.table.select(
        F.col("item"), (F.col("freq") / F.lit(float(model.thresholds.n_baskets))).alias("item_share")
    )
    labels = read_table(spark, tables, "next_purchases").select(F.col("user_line_id").alias("line_id"), "next_item")
    rows = (
        scored.join(users.select("user_id", "line_id", F.size("items").alias("tokens")), "user_id")
        .join(shares, "item")
        .join(labels, "line_id", "left")
        .select(
            "user_id",
            "line_id",
            "item",
            "confidence",
            F.size("rule_antecedent").cast("double").alias("antecedent_size"),
            "item_share",
            F.size("codes").cast("double").alias("basket_items"),
            F.col("tokens").cast("double").alias("tokens"),
            F.when(F.col("next_item").isNull(), F.lit(None))
            .otherwise((F.col("next_item") == F.col("item")).cast("double"))
            .alias("label"),
        )
    )
    part = F.when(F.col("label").isNull(), F.lit("unlabelled")).when(
        F.pmod(F.xxhash64("line_id"), F.lit(5)) == 0, F.lit("test")
    ).otherwise(F.lit("train"))
    return rows.withColumn("part", part)


def recommendation_acceptance_model(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Score every answered user: (user_id, line_id, item, confidence, part,
    label, p_accept).  With no positive and negative training example the
    score falls back to the training hit rate."""
    data = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        acceptance_features(spark, tables, support)
    ))
    train = data.filter(F.col("part") == "train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).first()
    n, hits = stats["n"] or 0, stats["hits"] or 0.0
    cols = ["user_id", "line_id", "item", "confidence", "part", "label"]
    if n == 0 or hits in (0, n):
        rate = (hits / n) if n else 0.0
        return data.select(*cols, F.lit(rate).alias("p_accept"))
    fitted = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = fitted.transform(data)
    return scored.select(*cols, vector_to_array("probability").getItem(1).alias("p_accept"))
