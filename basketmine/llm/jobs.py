"""The corpus operators applied to a folder of tables, each over all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm import embedding_duplicates, fingerprints, html_text, mixing, packing, pseudo_likelihood, quality, repeats, secrets, vector_codes, warc
from basketmine.llm.jaccard_join import near_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: (doc_id, n_shingles, component_id) of its group of near duplicates."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, folder, "labels"))
    return quality.judge(documents, model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' place in a sequence of at most 2048."""
    return packing.pack(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place in a mix where small sources weigh more than their size."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix(documents, mixing.tempered_weights(documents))
    return mixed.select("doc_id", "source", "mix_slot", "mix_offset", "on_target")


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like string of the documents and whether it is a secret."""
    return secrets.scan(_table(spark, folder, "documents")).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text a reader sees, with its layout."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "html")).select("page_id", "text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record as read back from the web archives written for all pages."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in repeated passages, and a digest of the others."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its words are, each given its neighbours."""
    return pseudo_likelihood.score_documents(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others are nearly parallel to it, its group, and whether it stays."""
    return embedding_duplicates.near_duplicates(_table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its short code, what the code loses, and a digest of the codebooks."""
    coded = vector_codes.encode(_table(spark, folder, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.sha2("codebooks", 256)).drop("codebooks")
