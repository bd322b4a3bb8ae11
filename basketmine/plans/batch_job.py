"""The whole batch job and the jobs that write or read text.

``run_batch_job`` is the entry point for text input: it reads the basket
and user files, mines frequent itemsets, writes them, recommends one item per
user and writes the recommendations.  ``mine_and_recommend`` does the same for
already landed line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.config import DEFAULT_SUPPORT
from basketmine.operators.dictionary import ItemDictionary, Thresholds, build_dictionary, count_items
from basketmine.operators.mining import compress_codes, mine_levels
from basketmine.plans.basket_jobs import basket_model, basket_tokens, user_tokens
from basketmine.plans.model import BasketModel, mine
from basketmine.session import materialize, new_work_dir
from basketmine.sources import model_files, writers
from basketmine.sources.files import committed_attempt, new_attempt
from basketmine.sources.tables import read_table
from basketmine.sources.text import read_text_lines, scan_baskets, scan_user_baskets


def mine_and_recommend_lines(
    basket_lines: DataFrame,
    user_lines: DataFrame,
    output: str,
    support: float = DEFAULT_SUPPORT,
    single_file: bool = True,
) -> DataFrame:
    """Mine ``basket_lines``, write ``freqItemset`` and ``recommends`` under
    ``output``, and return (user_id, item) for every user line."""
    model = mine(scan_baskets(basket_lines), support)
    writers.write_itemsets(model, output, single_file=single_file)
    users = materialize(scan_user_baskets(user_lines))
    answers = materialize(model.score(users, "user_id").select("user_id", "item"))
    # One line per user: always as ordered part files, never through one task.
    writers.write_recommendations(answers, output, single_file=False)
    return answers


def run_batch_job(
    spark: SparkSession,
    basket_files: str | list[str],
    user_files: str | list[str],
    output: str,
    support: float = DEFAULT_SUPPORT,
) -> DataFrame:
    """Text in, text out: the batch job over basket and user text files."""
    return mine_and_recommend_lines(
        read_text_lines(spark, basket_files), read_text_lines(spark, user_files), output, support
    )


def mine_and_recommend(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None) -> DataFrame:
    """The batch job over the landed line tables; outputs go to ``output``."""
    output = output or new_work_dir(spark, "mine_and_recommend")
    return mine_and_recommend_lines(
        read_table(spark, tables, "basket_lines"), read_table(spark, tables, "user_lines"), output, support
    )


def write_itemsets(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None) -> DataFrame:
    """Write the sorted itemset lines (``freqItemset``); return (line_no, line)."""
    output = output or new_work_dir(spark, "write_itemsets")
    return writers.write_itemsets(basket_model(spark, tables, support), output)


def write_itemsets_with_counts(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """Write the sorted 'a b[count]' lines (``freqItems``); return (line_no, line)."""
    output = output or new_work_dir(spark, "write_itemsets_with_counts")
    return writers.write_itemsets_with_counts(basket_model(spark, tables, support), output)


def write_recommendations(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None
) -> DataFrame:
    """Write one line per user (``recommends``); return (line_no, line)."""
    output = output or new_work_dir(spark, "write_recommendations")
    model = basket_model(spark, tables, support)
    answers = model.score(user_tokens(spark, tables), "user_id").select("user_id", "item")
    return writers.write_recommendations(answers, output)


def save_model(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, output: str | None = None) -> DataFrame:
    """Mine and save the model as three text datasets; return its itemset lines."""
    output = output or new_work_dir(spark, "save_model")
    model_files.save_model(basket_model(spark, tables, support), output)
    return spark.read.schema("value string").text(f"{output}/{model_files.ITEMSETS}").select(
        F.col("value").alias("line")
    )


def load_model(spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, folder: str | None = None) -> DataFrame:
    """Rebuild itemsets from a saved model: (items, freq, rank_of_rarest).

    Without ``folder`` the model is first mined from the tables and saved.
    """
    if folder is None:
        folder = new_work_dir(spark, "load_model")
        model_files.save_model(basket_model(spark, tables, support), folder)
    return model_files.load_model(spark, folder).itemsets


def recommend_from_saved_model(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, folder: str | None = None
) -> DataFrame:
    """Recommend from a saved model, without mining again: (user_id, item, confidence).

    Without ``folder`` the model is first mined from the tables and saved.
    """
    if folder is None:
        folder = new_work_dir(spark, "recommend_from_saved_model")
        model_files.save_model(basket_model(spark, tables, support), folder)
    model = model_files.load_model(spark, folder).basket_model()
    return model.score(user_tokens(spark, tables), "user_id").select("user_id", "item", "confidence")


# -- resumable level-wise mining ---------------------------------------------------
def mine_levelwise(baskets: DataFrame, support: float, state: str) -> DataFrame:
    """Mine level by level, committing each finished level under ``state``.

    A run that stops part way resumes from the last committed level: the
    thresholds, the dictionary (hence the item codes) and finished levels are
    read back, never recomputed, so no level is counted twice.  Returns
    (items, level, freq).
    """
    spark = baskets.sparkSession
    state = state.rstrip("/")
    meta_path, dict_path = f"{state}/thresholds", f"{state}/dictionary"
    if not committed_attempt(spark, meta_path):
        t = Thresholds.overall(baskets, support)
        spark.createDataFrame(
            [(t.n_baskets, t.support, t.min_count)], "n_baskets bigint, support double, min_count bigint"
        ).coalesce(1).write.parquet(new_attempt(meta_path))
    meta = spark.read.parquet(committed_attempt(spark, meta_path)).first()
    thresholds = Thresholds((), meta["support"], n_baskets=meta["n_baskets"], min_count=meta["min_count"])
    if not committed_attempt(spark, dict_path):
        built = build_dictionary(count_items(baskets), thresholds)
        built.table.write.parquet(new_attempt(dict_path))
    dictionary = ItemDictionary.from_table(spark.read.parquet(committed_attempt(spark, dict_path)))

    def level_path(k: int) -> str:
        return f"{state}/level={k}"

    done: dict[int, DataFrame] = {}
    k = 2
    while finished := committed_attempt(spark, level_path(k)):
        done[k] = spark.read.parquet(finished)
        k += 1

    def commit(k: int, level: DataFrame, _candidates) -> DataFrame:
        path = new_attempt(level_path(k))
        level.write.parquet(path)
        return spark.read.parquet(path)

    compressed = compress_codes(dictionary.encode(baskets.select("items")))
    singles = dictionary.table.select(F.array("code").alias("codes"), "freq")
    codes = mine_levels(compressed, singles, thresholds, on_level=commit, start=done)
    model = BasketModel(dictionary, thresholds, codes, count_repeats=True)
    return model.itemsets().select("items", F.col("size").alias("level"), "freq")


def levelwise_frequent_itemsets(
    spark: SparkSession, tables: str, support: float = DEFAULT_SUPPORT, state: str | None = None
) -> DataFrame:
    """Level-by-level mining with a committed state folder: (items, level, freq)."""
    state = state or new_work_dir(spark, "levelwise_frequent_itemsets")
    return mine_levelwise(basket_tokens(spark, tables), support, state)
