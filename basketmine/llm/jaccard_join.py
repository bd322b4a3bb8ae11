"""Groups of documents whose word n-grams largely agree (Jaccard similarity join).

The n-grams of the corpus are put in one global order and the order is cut
into fragments.  Each fragment is counted on its own: which n-grams several
texts share, and how much two texts overlap there.  Sums over the fragments
give the numbers for a document or a pair.

1. A text that shares less than the threshold with *all* others together can
   have no partner.  Fragments report only n-grams that several texts share,
   which are few, so a text that shares little leaves here at little cost.
2. The rest is ordered by rarity.  Two similar texts share one of their first
   (rarest) n-grams, early enough to leave room for the overlap they need.
3. Candidates are compared fragment by fragment and linked when the sum of
   the overlaps reaches the threshold.  A first pass compares each text with
   one common neighbour per n-gram, which joins large groups of near copies
   by as many pairs as they have texts; the second pass compares every pair
   of candidates that is not yet in one group.  No possible link is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketmine.llm.components import components
from basketmine.llm.storage import short_batches, stored
from basketmine.llm.words import mix, slices, span_hashes, split_words

# Text bytes behind one fragment of the first pass (about 1.5 million n-grams).
FRAGMENT_BYTES = 20_000_000
# Text bytes hashed at once: hashing takes some forty times their memory.
HASHED_BYTES = 1 << 18
# Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 8

_CUT = "fragment int, doc_id long, text_key long, n long, n_sent long, content long, texts binary, owner binary, ngrams binary"
_SHARED = "doc_id long, text_key long, n long, n_sent long, content long"


def _ngram_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text of ``batch`` as (row, hash), ordered by row.

    A text with fewer words than ``size`` has its whole word sequence as one.
    """
    rows, ngrams, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in slices([batch], limit=HASHED_BYTES):
        row, hashes = _hashed_ngrams(part.column("text"), size)
        rows.append(row + before)
        ngrams.append(hashes)
        before += len(part)
    return np.concatenate(rows), np.concatenate(ngrams)


def _hashed_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    at, ngrams = words.windows(size, hashes)
    row = words.row()[at]
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    row = np.concatenate([row, short])
    ngrams = np.concatenate([ngrams, span_hashes(hashes, words.first[short], words.first[short + 1])])
    order = np.argsort((row.astype(np.uint64) << np.uint64(44)) | (ngrams >> np.uint64(20)))
    row, ngrams = row[order], ngrams[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (ngrams[1:] != ngrams[:-1])
    return row[fresh], ngrams[fresh]


def _contents(row: np.ndarray, ngrams: np.ndarray, n_rows: int) -> np.ndarray:
    """A number for the n-gram set of each row; equal sets share it."""
    total = np.zeros(len(ngrams) + 1, np.uint64)
    np.cumsum(mix(ngrams), out=total[1:])
    first = np.searchsorted(row, np.arange(n_rows + 1))
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _cut_into_fragments(size: int, fragments: int):
    """Documents as rows (doc_id, n, content) and their n-grams by fragment of the order.

    ``n_sent`` counts the n-grams sent in the document's name.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in _CUT.split(", ")]
        width = np.uint64(2**63 // fragments + 1)
        for batch in slices(batches):
            row, ngrams = _ngram_sets(batch, size)
            content = _contents(row, ngrams, len(batch))
            count = np.bincount(row, minlength=len(batch))
            # Half of the order is enough to rule texts out.
            half = np.flatnonzero(ngrams < np.uint64(2**63))
            half = half[np.argsort(ngrams[half])]
            ngrams, owner = ngrams[half], content[row[half]]
            # What several texts of this slice share is sent once, marked by owner 0.
            first = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]])[: len(ngrams)])
            shared = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first) if len(first) else np.zeros(0, bool)
            ngrams, owner = ngrams[first], np.where(shared, 0, owner[first])
            sent = np.sort(owner)
            n_sent = np.searchsorted(sent, content, "right") - np.searchsorted(sent, content)
            spread = (content.view(np.uint64) % np.uint64(fragments)).astype(np.int32)
            none = pa.nulls(len(batch), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), batch.column("doc_id"), batch.column("text_key"), *map(pa.array, (count, n_sent, content)), none, none, none], names
            )
            part = (ngrams // width).astype(np.int32)
            found, start = np.unique(part, return_index=True)
            packed = []
            for a, b in zip(start, [*start[1:], len(part)]):
                texts, which = np.unique(owner[a:b], return_inverse=True)
                packed.append((texts.tobytes(), which.astype(np.uint32).tobytes(), ngrams[a:b].tobytes()))
            if packed:
                none = pa.nulls(len(packed), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found), none, none, none, none, none, *(pa.array(x, pa.binary()) for x in zip(*packed))], names)

    return cut


def _find_shared(table: pa.Table) -> pa.Table:
    """The texts of one fragment, and a row (content) for each n-gram that a text shares with others."""
    is_text = table.column("content").is_valid()
    texts = table.filter(is_text).select(["doc_id", "text_key", "n", "n_sent", "content"])
    packed = table.filter(pc.invert(is_text))
    owners, ngrams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for names, which, values in zip(*(packed.column(c) for c in ("texts", "owner", "ngrams"))):
        owners.append(np.frombuffer(names.as_py(), np.int64)[np.frombuffer(which.as_py(), np.uint32)])
        ngrams.append(np.frombuffer(values.as_py(), np.uint64))
    owner, ngram = np.concatenate(owners), np.concatenate(ngrams)
    order = np.argsort(ngram)
    owner, ngram = owner[order], ngram[order]
    first = np.flatnonzero(np.concatenate([[True], ngram[1:] != ngram[:-1]])[: len(ngram)])
    if len(first):
        low, high = np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
        shared = np.repeat(low != high, np.diff([*first, len(ngram)]))
        owner, ngram = owner[shared], ngram[shared]
    # Copies of a text send its n-grams again; each counts once.
    order = np.lexsort((ngram, owner))
    owner, ngram = owner[order], ngram[order]
    fresh = owner != 0
    fresh[1:] &= (owner[1:] != owner[:-1]) | (ngram[1:] != ngram[:-1])
    owner = pa.array(owner[fresh])
    none = pa.nulls(len(owner), pa.int64())
    return pa.concat_tables([texts, pa.table([none, none, none, none, owner], texts.column_names)])


def _pack_sets(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, ngrams = _ngram_sets(batch, size)
            content = _contents(row, ngrams, len(batch))
            first = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(first), pa.array(ngrams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(np.diff(first).astype(np.int64)), sets], ["content", "n", "ngrams"])

    return pack


def _can_reach(overlap, n_a, n_b, percent: int):
    """Whether an overlap gives the asked similarity: overlap / union >= percent / 100."""
    return (100 + percent) * overlap >= percent * (n_a + n_b)


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, n_a, n_b) whose overlaps, summed over the fragments, reach the threshold."""
    side = lambda x: segments.select(F.col("content").alias(x), "fragment", F.col("ngrams").alias(f"ngrams_{x}"))
    partial = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
    partial = partial.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("ngrams_a", "ngrams_b")).alias("overlap"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    return total.where(_can_reach(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _link_contents(sets: DataFrame, percent: int) -> DataFrame:
    """Links between distinct n-gram sets (content, n, ngrams)."""
    grams = sets.select("content", "n", F.explode("ngrams").alias("ngram"))
    counts = grams.groupBy("ngram").agg(F.count("*").alias("df")).where("df > 1")
    by_rarity = Window.partitionBy("content").orderBy("df", "ngram")
    shared = grams.join(counts, "ngram").withColumn("rank", F.row_number().over(by_rarity)).withColumn("n_shared", F.count("*").over(Window.partitionBy("content")))
    # N-grams of one text only are the rarest: they stand before all others.
    place = shared.withColumn("before", F.col("rank") - 1 + F.col("n") - F.col("n_shared"))
    early = stored(place.where(100 * (F.col("n") - F.col("before")) >= percent * F.col("n")).select("ngram", "content", "n", (F.col("n") - F.col("before")).alias("rest")), "rare-ngrams")
    fragments = F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1))
    in_fragment = F.filter("ngrams", lambda g: F.pmod(g, F.lit(OVERLAP_FRAGMENTS)) == F.col("fragment"))
    segments = sets.withColumn("fragment", F.explode(fragments)).select("content", "fragment", in_fragment.alias("ngrams"))
    segments = stored(segments.where(F.size("ngrams") > 0), "segments")
    fits = _can_reach(F.least("rest_a", "rest_b"), F.col("n_a"), F.col("n_b"), percent)
    side = lambda t, x: t.select("ngram", *(F.col(c).alias(f"{c}_{x}") for c in t.columns if c != "ngram"))
    pair = lambda t: t.select(F.least("content_a", "content_b").alias("a"), F.greatest("content_a", "content_b").alias("b"), F.when(F.col("content_a") < F.col("content_b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"), F.when(F.col("content_a") < F.col("content_b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct()

    # The text with the fewest rare n-grams before this one is the likeliest original of the others.
    typical = F.min(F.struct((F.col("n") - F.col("rest")).alias("before"), "content", "n", "rest"))
    centre = early.groupBy("ngram").agg(typical.alias("c")).select("ngram", "c.content", "c.n", "c.rest")
    near = side(early, "a").join(side(centre, "b"), "ngram").where("content_a != content_b")
    near = near.where(_can_reach(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent))
    links = stored(_linked(pair(near), segments, percent), "links")

    groups = components(links)
    early = early.join(groups, early.content == groups.node, "left").select(*early.columns, F.coalesce("component", "content").alias("group"))
    early = stored(early, "grouped-ngrams")
    # Only n-grams that still join different groups matter, and one side of
    # such a pair is always outside the n-gram's first group.
    split = early.groupBy("ngram").agg(F.min("group").alias("lowest"), F.max("group").alias("highest")).where("lowest < highest")
    outside = early.join(split, "ngram").where("group != lowest").select(*early.columns)
    left = side(outside, "a").join(side(early, "b"), "ngram").where("group_a != group_b")
    return links.union(_linked(pair(left.where(fits)), segments, percent))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` needs columns doc_id (long) and text; others are ignored.
    Returns one row per input row: doc_id, text_key (``xxhash64`` of the
    text), n_shingles (distinct n-grams of ``size`` lower-cased words; a
    shorter text counts as one) and component_id, the smallest doc_id
    reachable by links.  Null and wordless texts have no n-grams and stand
    alone.  Rows with a null doc_id take part and come back with it.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, -(-total // FRAGMENT_BYTES))
    cut = documents.mapInArrow(_cut_into_fragments(size, fragments), _CUT)
    with short_batches(spark):
        counted = stored(cut.repartition(fragments, "fragment").groupBy("fragment").applyInArrow(_find_shared, _SHARED), "shared-ngrams")
    texts = counted.where("n is not null")

    shared = counted.where("n is null").groupBy("content").agg(F.count("*").alias("n_shared"))
    example = F.min(F.struct("doc_id", "text_key")).alias("example")
    classes = texts.where("n > 0").groupBy("content", "n").agg(F.min("doc_id").alias("first_id"), F.max("n_sent").alias("n_sent"), example)
    # At least so many n-grams occur in this text only.
    n_single = F.col("n_sent") - F.coalesce("n_shared", F.lit(0))
    hopeful = classes.join(shared, "content", "left").where(100 * n_single <= (100 - percent) * F.col("n"))
    example = hopeful.select(F.col("example.doc_id").alias("example_id"), F.col("example.text_key").alias("example_key"))
    chosen = documents.join(example, documents.doc_id.eqNullSafe(example.example_id) & (documents.text_key == example.example_key), "left_semi")
    with short_batches(spark):
        sets = stored(chosen.select("text").mapInArrow(_pack_sets(size), "content long, n long, ngrams array<long>").dropDuplicates(["content"]), "ngram-sets")

    groups = components(_link_contents(sets, percent))
    grouped = classes.join(groups, classes.content == groups.node, "left").withColumn("group", F.coalesce("component", "content"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "group").select("content", "component_id")
    return texts.join(named, "content", "left").select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_per_group(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each group stays.

    Rows that repeat one doc_id and text count as one; texts without words all stay.
    """
    groups = near_duplicates(documents, size, percent)
    best = groups.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select("k.*")
    kept = best.union(groups.where("n_shingles = 0").select("doc_id", "text_key")).distinct().select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    keyed = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return keyed.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
