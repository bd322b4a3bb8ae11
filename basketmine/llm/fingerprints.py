"""Merkle fingerprints of documents.

The leaves of a document's tree are its paragraphs; long ones are cut after
sentences, and long sentences after words chosen by their hash, so an edit
changes only the leaves near it, in any script.  A section ends after a paragraph whose digest begins with a zero,
so an insertion moves no later border.  A section's digest covers those of its
paragraphs and the root covers the sections.  Equal roots mean equal texts;
otherwise the branches that differ show where the texts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cuts after a line break, after the space that follows a sentence, or after the full stops of other scripts; no character is lost.
PARAGRAPH_END = r"(?<=\n)|(?<=[.!?] )|(?<=[。！？｡।॥۔؟።])"
DIGEST_CHARS = 16
# Leaves of more characters than this are cut further.
LONG_LEAF = 200
# Their words; characters of scripts without small letters stand alone.
LEAF_WORD = r"(?s)\p{Ll}{1,32} ?|."
# One word in so many ends a part.  The mark behind it stays in the part, so different texts stay different.
WORDS_PER_PART = 16
PART_END = "\x1e"
# Text that repeats itself may never reach such a word: its parts end after LONG_LEAF characters.
LEAF_PART = f"[^{PART_END}]{{0,{LONG_LEAF}}}{PART_END}|[^{PART_END}]{{1,{LONG_LEAF}}}"
# Text of one group of neighbouring documents.
GROUP_BYTES = 32_000_000


def _digest(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, DIGEST_CHARS)


def _cut_leaf(leaf: Column) -> Column:
    """Digests of the parts of a long leaf."""
    ends = lambda word: F.pmod(F.xxhash64(word), F.lit(WORDS_PER_PART)) == 0
    marked = F.transform(F.regexp_extract_all(leaf, F.lit(LEAF_WORD), F.lit(0)), lambda w: F.when(ends(w), F.concat(w, F.lit(PART_END))).otherwise(w))
    return F.transform(F.regexp_extract_all(F.array_join(marked, ""), F.lit(LEAF_PART), F.lit(0)), _digest)


def fingerprint(text: Column) -> Column:
    """``root:section/section..``, each section being the digests of its paragraphs joined by ``-``.

    A null text counts as empty.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    leaves = F.flatten(F.transform(paragraphs, lambda p: F.when(F.length(p) > LONG_LEAF, _cut_leaf(p)).otherwise(F.array(_digest(p)))))
    marked = F.transform(leaves, lambda d: F.when(d.startswith("0"), F.concat(d, F.lit("/"))).otherwise(F.concat(d, F.lit("-"))))
    tree = F.rtrim(F.array_join(marked, ""), F.lit("-/"))
    sections = F.transform(F.split(tree, "/"), _digest)
    return F.concat(_digest(F.array_join(sections, "")), F.lit(":"), tree)


def _paragraphs(print_: Column) -> Column:
    return F.split(F.substring_index(print_, ":", -1), "[-/]")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct paragraphs that two fingerprints have in common: 1 for equal roots, 0 for nothing."""
    shared = F.size(F.array_intersect(_paragraphs(a), _paragraphs(b)))
    union = F.size(F.array_union(_paragraphs(a), _paragraphs(b)))
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(same, F.lit(1.0)).otherwise(shared / union)


def changed_sections(a: Column, b: Column) -> Column:
    """Positions (from 0) of the sections of ``a`` that ``b`` does not have."""
    ours, theirs = (F.split(F.substring_index(x, ":", -1), "/") for x in (a, b))
    places = F.transform(ours, lambda s, i: F.when(F.array_contains(theirs, s), F.lit(None)).otherwise(i))
    return F.filter(places, lambda i: i.isNotNull())


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the following document in descending doc_id; the first follows the last.

    Rows are dealt into ranges of doc_id, and the first row of a range also
    goes to the range before it in this order.  Ties go by text; null ids come last.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    size = documents.agg(F.sum(F.octet_length("text")).alias("b")).first()["b"] or 0
    n = max(12, -(-size // GROUP_BYTES))
    bounds = documents.agg(F.percentile_approx(key, [k / n for k in range(1, n + 1)], 20 * n).alias("q"), F.max(key).alias("top")).first()
    if bounds["top"] is None:
        return documents.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = sorted({*bounds["q"], bounds["top"]})
    known = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    # Binary search: how many bounds lie below the key.
    lower = F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= len(bounds)) & (F.get(known, at + step - 1) < F.col("_key")), at + step).otherwise(at))
    dealt = documents.withColumn("_key", key).withColumn("_range", lower)
    also = F.when(F.get(known, F.col("_range")) == F.col("_key"), (F.col("_range") + 1) % len(bounds))
    dealt = dealt.withColumn("_copy", F.explode(F.when(also.isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    dealt = dealt.withColumn("_range", F.when(F.col("_copy"), also).otherwise(F.col("_range")))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_key"), "text")
    dealt = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return dealt.where(~F.col("_copy")).drop("_key", "_range", "_copy")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy and to the next
    document).  Null texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    texts = texts.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    texts = texts.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return texts.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
