"""Finding credentials in texts and leaving out the false alarms.

Any long run of letters and digits is a candidate, and so is whatever a
password, token or the like is set to.  A random forest then decides by how the candidate looks (length, kinds of characters, how usual its
character pairs are, how much of it is common words) and where it stands (the
source, the words next to it).  It learns from labelled findings; where no
reviewer has labelled any, those whose form or setting leaves no doubt serve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.llm.storage import stored

CONTEXT_CHARS = 40
# Fits into CONTEXT_CHARS, as what stands before a finding is searched for it too.
_SETTING = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,13}[=:]{1,3}>?\s{0,13}"
# What a secret setting is set to: up to the closing quote if there is one, else up to white space.
_SET_VALUE = (
    r"(?<=[=:>\s\"'])(?<=[=:>]\s{0,13}[\"']?)(?:"
    rf"(?<={_SETTING}\")(?!\")[^\n]+?(?=(?<!\\)\")|(?<={_SETTING}')(?!')[^\n]+?(?=(?<!\\)')"
    rf"|(?<={_SETTING}[\"']?)[^\s\"'=:>]\S*?(?=,[\"']|\s|\z))"
)
# The password of a user named in an address.
_LOGIN = r"://[^\s:/@]{1,30}:"
# Such values, or a run of 16 or more of these characters.
CANDIDATE = rf"{_SET_VALUE}|(?<=:)(?<={_LOGIN})[^\s/@]+(?=@)|(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.@-]{{16,}}+"
MASK = "[secret]"
IS_SECRET = 0.5

# Common words of the corpus that count as dictionary words.
DICTIONARY_WORDS = 2000
# Labelled findings used for training, at most.
MAX_LABELLED = 20_000

_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"

# Forms and settings that settle what a finding is.
SURE_SECRET = r"^(?:AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]+$|^[sr]k_live_[A-Za-z0-9]+$"
SECRET_SETTING = rf"(?:{_SETTING}[\"']?|{_LOGIN})$"
SURE_HARMLESS = r"@|^[0-9+/_.-]+$|^[A-Za-z]+[0-9]*(?:[._/-][A-Za-z]*[0-9]{0,4})+$|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-"
# A long word that can be pronounced.
PLAIN_WORD = r"^[A-Z]?[a-z]+$"
UNPRONOUNCEABLE = r"(?i)[^aeiouy]{6}"


@dataclass
class Language:
    """What the corpus's own words look like."""

    dictionary: list[str]
    pair_scores: list[float]  # log frequency of each pair of characters


@dataclass
class SecretModel:
    language: Language
    forest: PipelineModel | None


def learn_language(documents: DataFrame) -> Language:
    """Common words and character pairs, counted over all ``documents``."""
    words = F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word")
    counts = stored(documents.select(words).where("length(word) between 2 and 30").groupBy("word").count(), "word-counts")
    common = counts.where("length(word) > 2").orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair")
    pairs = {row["pair"]: row["n"] for row in counts.select("count", pair).groupBy("pair").agg(F.log(F.sum("count")).alias("n")).collect()}
    return Language([row["word"] for row in common], [float(pairs.get(a + b, 0.0)) for a in _LETTERS for b in _LETTERS])


def candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, text_key, path, number (from 0), start, value, before, after.

    text_key is ``xxhash64`` of the text and path its source; start counts
    characters from 0.  Rows that repeat doc_id, text and source give one set of findings.
    """
    hit = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
    hit = hit.withColumn("values", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).withColumn("gaps", F.split("text", CANDIDATE, -1))
    found = F.transform("values", lambda v, i: F.struct(
        v.alias("value"),
        F.length(F.get("gaps", i)).alias("gap"),
        F.right(F.concat(F.coalesce(F.get("values", i - 1), F.lit("")), F.get("gaps", i)), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
    ))
    rows = hit.select("doc_id", "text_key", "path", F.posexplode(found).alias("number", "c")).select("doc_id", "text_key", "path", "number", "c.*").distinct()
    until = Window.partitionBy("doc_id", "text_key", "path").orderBy("number")
    start = F.sum(F.col("gap") + F.length("value")).over(until) - F.length("value")
    return rows.withColumn("start", start).drop("gap")


def label_by_form(found: DataFrame) -> DataFrame:
    """Findings whose form or setting settles whether they are secret, with ``is_secret`` 1 or 0."""
    value, is_set = F.col("value"), F.col("before").rlike(SECRET_SETTING)
    # "Secret: none" may be prose, so a setting alone settles nothing for values without a digit.
    secret = value.rlike(SURE_SECRET) | (is_set & value.rlike("[0-9]"))
    plain = value.rlike(PLAIN_WORD) & ~value.rlike(UNPRONOUNCEABLE)
    label = F.when(secret, 1).when(~is_set & (value.rlike(SURE_HARMLESS) | plain), 0)
    return found.withColumn("is_secret", label).where("is_secret is not null")


def _features(found: DataFrame, language: Language) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count("value", F.lit(pattern))
    lower = F.lower("value")
    code = lambda i: F.instr(F.lit(_LETTERS), F.substring(lower, i, F.lit(1)))
    scores = F.from_json(F.lit(str(language.pair_scores)), "array<double>")
    pair = lambda i: F.when((code(i) > 0) & (code(i + 1) > 0), F.get(scores, (code(i) - 1) * len(_LETTERS) + code(i + 1) - 1)).otherwise(0.0)
    pairs = F.aggregate(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), F.lit(0.0), lambda total, i: total + pair(i))
    dictionary = F.split(F.lit(" ".join(language.dictionary)), " ")
    known = F.filter(F.regexp_extract_all(lower, F.lit("[a-z]{3,}"), F.lit(0)), lambda w: F.array_contains(dictionary, w))
    near = lambda side, pattern: F.lower(F.regexp_extract(side, pattern, 1))
    return found.withColumns({
        "f_length": size.cast("double"),
        "f_digits": count("[0-9]") / size,
        "f_capitals": count("[A-Z]") / size,
        "f_marks": count("[^A-Za-z0-9]") / size,
        "f_changes": count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])") / size,
        "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "f_pairs": pairs / size,
        "f_dictionary": F.length(F.array_join(known, "")) / size,
        "f_assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "f_before": near("before", "([A-Za-z_]+)[^A-Za-z_]*$"),
        "f_after": near("after", "^[^A-Za-z_]*([A-Za-z_]+)"),
        "f_path": F.coalesce("path", F.lit("")),
    })


def train(labelled: DataFrame, language: Language, max_labelled: int = MAX_LABELLED) -> SecretModel:
    """Fit the forest on at most ``max_labelled`` findings with ``is_secret`` (1 or 0).

    They are those with the lowest hash of their value, up to half of them of
    each kind, as secrets are rare.  Without examples of both kinds there is no
    forest, and every candidate counts as a secret.
    """
    secret, harmless = (labelled.where(F.col("is_secret") == kind).orderBy(F.xxhash64("value"), "value", "before").limit(max_labelled // 2) for kind in (1, 0))
    chosen = secret.unionByName(harmless)
    rows = stored(_features(chosen, language).withColumn("label", F.col("is_secret").cast("double")), "labelled-findings")
    if rows.select("label").distinct().count() < 2:
        return SecretModel(language, None)
    hasher = FeatureHasher(inputCols=[c for c in rows.columns if c.startswith("f_")], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="0.3")
    return SecretModel(language, Pipeline(stages=[hasher, forest]).fit(rows))


def judge(found: DataFrame, model: SecretModel) -> DataFrame:
    """Add p_secret and is_secret to each finding."""
    if model.forest is None:
        return found.withColumns({"p_secret": F.lit(1.0), "is_secret": F.lit(True)})
    scored = model.forest.transform(_features(found, model.language))
    scored = scored.withColumn("p_secret", vector_to_array("probability")[1])
    return scored.select(*found.columns, "p_secret", (F.col("p_secret") >= IS_SECRET).alias("is_secret"))


def scan(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``documents`` (doc_id, text, source) with their verdict.

    Columns: doc_id, text_key, path, number, value, before, after, start,
    p_secret, is_secret.  Null and empty texts have none.  ``labelled`` holds
    reviewed findings: value, before, after, path and is_secret (1 or 0).
    """
    found = stored(candidates(documents), "findings")
    return judge(found, train(label_by_form(found) if labelled is None else labelled, learn_language(documents)))


def mask(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """``documents`` with every secret of ``findings`` replaced by ``MASK``; all rows and columns stay."""
    numbers = findings.where("is_secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("number").alias("_secret"))
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    keyed = keyed.join(numbers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(values, lambda v, i: F.when(F.array_contains("_secret", i), F.lit(MASK)).otherwise(v))
    parts = F.zip_with(F.split("text", CANDIDATE, -1), shown, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return keyed.withColumn("text", F.when(F.col("_secret").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))).select(*documents.columns)
