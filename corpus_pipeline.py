"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder of tables) and returns a table; the next
one starts from what the last has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import jaccard_join, mixing, packing, quality, secrets
from basketmine.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules and classifier keep."""
    model = quality.train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return quality.judge(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and n_chars counted anew."""
    masked = secrets.mask(docs, secrets.scan(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their place (mix_slot, mix_offset) in a mix where small sources weigh more than their size."""
    mixed = mixing.mix(docs, mixing.tempered_weights(docs))
    return mixed.orderBy("mix_slot", "mix_offset").drop("on_target")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents and their places in sequences of at most 2048, which follow the mix."""
    place = F.col("mix_slot") * mixing.BLOCK_CHARS + F.col("mix_offset")
    return packing.pack(docs.withColumn("mix_place", place), keep_ids=True, order="mix_place")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
