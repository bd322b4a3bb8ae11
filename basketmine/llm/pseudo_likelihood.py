"""Scoring documents by masked pseudo-likelihood.

A small network sees the two words on either side of a gap and predicts the
word in it.  The sum of the log-probabilities of a document's own words tells
how ordinary its text is in this corpus.

Words are predicted in two steps: the network gives the class of the word, and
counts over the whole corpus give the word within its class.  The commonest
words are classes of their own; the next ones share classes of similar
frequency.  All rarer words are dealt by hash into further classes and rows of
the network's input; their counts stay in a table that grows with the corpus
and is joined to the texts' words.

The network is trained in rounds.  In each, every task improves a copy on the
gaps of its own part of the texts; the weighted mean of the copies starts the
next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.storage import stored
from basketmine.llm.words import running, slices, split_words

SIDES = (-2, -1, 1, 2)
VOCABULARY = 4096
OWN_CLASSES = 96
SHARED_CLASSES = 32
# Rarer words are dealt by hash into so many input rows and classes, both powers of two.
RARE_ROWS = 4096
RARE_CLASSES = 32
CLASSES = OWN_CLASSES + SHARED_CLASSES + RARE_CLASSES
# The id that stands for no word.
NO_WORD = VOCABULARY + RARE_ROWS
HIDDEN = 16
ROUNDS = 2
BATCH = 4096
RATE = np.float32(0.2)


@dataclass
class Vocabulary:
    """The commonest words by hash, and the counts of all words.

    Ids below VOCABULARY are common words; those from there to NO_WORD are the rows of rarer ones.
    """

    hashes: np.ndarray  # sorted
    word_class: np.ndarray  # by id
    within: np.ndarray  # log-probability of a word within its class, by id; for rarer words without the log of their count
    counts: DataFrame  # word, n

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        rare = VOCABULARY + (hashes & np.uint64(RARE_ROWS - 1)).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, rare)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        word, count = np.unique(split_words(batch.column("text")).hashes(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "n"])


def learn_vocabulary(documents: DataFrame) -> Vocabulary:
    """Count every word of ``documents`` and gather the commonest."""
    counts = stored(documents.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    rare_class = F.col("word").bitwiseAND(F.lit(RARE_CLASSES - 1)).alias("k")
    sums = {row["k"]: row["n"] for row in counts.groupBy(rare_class).agg(F.sum("n").alias("n")).collect()}
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    n = np.array([row["n"] for row in top], np.float64)
    hashes = np.array([row["word"] for row in top], np.int64).view(np.uint64)
    word_class = np.arange(len(n))
    shared = word_class >= OWN_CLASSES
    if shared.any():
        # Classes of equal mass, by falling frequency.
        mass = np.cumsum(n[shared]) - n[shared]
        word_class[shared] = OWN_CLASSES + mass * SHARED_CLASSES // n[shared].sum()
    within = np.log(n / np.bincount(word_class, n, CLASSES)[word_class]) if len(n) else n
    order = np.argsort(hashes)
    # What each class of rarer words holds: all words of that hash but the common ones.
    rare = np.array([sums.get(k, 0) for k in range(RARE_CLASSES)], np.float64)
    rare -= np.bincount((hashes & np.uint64(RARE_CLASSES - 1)).astype(np.int64), n, RARE_CLASSES)
    row_class = np.arange(RARE_ROWS) % RARE_CLASSES
    unused = [0] * (VOCABULARY - len(n))
    return Vocabulary(
        hashes[order],
        np.concatenate([word_class[order], unused, OWN_CLASSES + SHARED_CLASSES + row_class]).astype(np.int64),
        np.concatenate([within[order], unused, -np.log(np.maximum(rare, 1))[row_class]]),
        counts,
    )


def _contexts(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Ids of the words around each word; none beyond the ends of its text."""
    far = max(SIDES)
    padded = np.full(len(ids) + 2 * far, NO_WORD, np.int32)
    padded[far : far + len(ids)] = ids
    place = np.arange(len(ids))
    start, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    around = np.empty((len(ids), len(SIDES)), np.int32)
    for k, side in enumerate(SIDES):
        inside = place + side >= start if side < 0 else place + side < end
        around[:, k] = np.where(inside, padded[far + side : far + side + len(ids)], NO_WORD)
    return around


_SHAPES = {"words": (NO_WORD + 1, HIDDEN), "sides": (len(SIDES), HIDDEN), "out": (HIDDEN, CLASSES), "bias": (CLASSES,)}


def _split(flat: np.ndarray) -> dict[str, np.ndarray]:
    bounds = np.cumsum([np.prod(s) for s in _SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), np.split(flat, bounds))}


def _start() -> np.ndarray:
    random = np.random.default_rng(1)
    flat = random.normal(0, 0.3, sum(np.prod(s) for s in _SHAPES.values())).astype(np.float32)
    parts = _split(flat)
    parts["sides"][:] = 1
    parts["bias"][:] = 0
    return flat


def _hidden(words: np.ndarray, net: dict[str, np.ndarray]) -> np.ndarray:
    """The hidden layer, from the input rows of the words around each gap."""
    return np.tanh(np.einsum("gkh,kh->gh", words, net["sides"]))


def _scores(hidden: np.ndarray, net: dict[str, np.ndarray]) -> np.ndarray:
    """Log-probabilities of the classes, but for a constant in each row; small enough for exp."""
    scores = hidden @ net["out"]
    # Hidden values lie between -1 and 1, which bounds all scores: mostly closely enough to spare each row's maximum.
    reach = np.abs(net["out"]).sum(0)
    highest, lowest = (net["bias"] + reach).max(), (net["bias"] - reach).max()
    if highest - lowest < 60:
        scores += net["bias"] - highest
    else:
        scores += net["bias"]
        scores -= scores.max(1, keepdims=True)
    return scores


def _improve(net: dict[str, np.ndarray], past: dict[str, np.ndarray], context: np.ndarray, target: np.ndarray) -> None:
    """One step of AdaGrad on a batch of gaps, in place."""
    words = net["words"].take(context, 0)
    hidden = _hidden(words, net)
    error = _scores(hidden, net)
    np.exp(error, out=error)
    error *= (1 / (len(target) * (error @ np.ones(CLASSES, np.float32))))[:, None]
    error[np.arange(len(target)), target] -= np.float32(1 / len(target))
    back = (error @ net["out"].T) * (1 - hidden**2)
    # Each input row gathers the slopes of all places where its word stands.
    slopes = (back.T[:, :, None] * net["sides"].T[:, None, :]).reshape(HIDDEN, -1)
    places = context.ravel().astype(np.intp)
    steps = {
        "out": hidden.T @ error,
        "bias": error.sum(0),
        "sides": np.einsum("gh,gkh->kh", back, words),
        "words": np.stack([np.bincount(places, slope, NO_WORD + 1) for slope in slopes], 1).astype(np.float32),
    }
    for name, slope in steps.items():
        past[name] += slope**2
        net[name] -= RATE * slope / np.sqrt(past[name] + np.float32(1e-8))


def _train_copy(start: np.ndarray, hashes: np.ndarray, word_class: np.ndarray):
    vocabulary = Vocabulary(hashes, word_class, None, None)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, seen = start.copy(), 0
        net, past = _split(flat), _split(np.zeros_like(start))
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            ids = vocabulary.ids(words.hashes())
            gaps = np.random.default_rng(len(ids)).permutation(len(ids))
            context, target = _contexts(ids, words.first)[gaps], word_class[ids[gaps]]
            for k in range(0, len(gaps), BATCH):
                _improve(net, past, context[k : k + BATCH], target[k : k + BATCH])
            seen += len(gaps)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat.astype(np.float64) * seen), pa.array(np.full(len(flat), seen))], ["place", "total", "seen"])

    return train


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The network's weights after ``rounds`` over every word; those it starts with if there are no words."""
    flat = _start()
    for _ in range(rounds):
        copies = documents.select("text").mapInArrow(_train_copy(flat, vocabulary.hashes, vocabulary.word_class), "place long, total double, seen long")
        mean = copies.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("weight")).toArrow()
        flat = flat.copy()
        flat[np.asarray(mean.column("place"))] = np.asarray(mean.column("weight"))
    return flat


def _score_texts(hashes: np.ndarray, word_class: np.ndarray, within: np.ndarray, weights: np.ndarray):
    """Scores without the counts of rarer words, which are listed."""
    vocabulary = Vocabulary(hashes, word_class, within, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = _split(weights)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            ids = vocabulary.ids(hashes)
            likelihood = within[ids]
            context, target = _contexts(ids, words.first), word_class[ids]
            for k in range(0, len(ids), BATCH):
                scores = _scores(_hidden(net["words"].take(context[k : k + BATCH], 0), net), net)
                likelihood[k : k + BATCH] += scores[np.arange(len(scores)), target[k : k + BATCH]]
                likelihood[k : k + BATCH] -= np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
            n, total = np.diff(words.first), np.diff(running(likelihood, np.float64)[words.first])
            rare = ids >= VOCABULARY
            listed = pa.ListArray.from_arrays(pa.array(running(rare)[words.first].astype(np.int32)), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(total), listed], ["doc_id", "n_words", "known", "rare"])

    return run


def score(documents: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words, log_likelihood (summed over its words) and mean_log_likelihood.

    Texts without words, null ones too, have a sum of 0 and no mean.
    """

    run = _score_texts(vocabulary.hashes, vocabulary.word_class, vocabulary.within, weights)
    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, known double, rare array<long>")
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("_row", F.explode("rare").alias("word")).join(vocabulary.counts, "word")
    rare = rare.groupBy("_row").agg(F.sum(F.log("n")).alias("_counts"))
    total = F.col("known") + F.coalesce("_counts", F.lit(0.0))
    scored = scored.drop("rare").join(rare, "_row", "left").withColumn("log_likelihood", total)
    return scored.select("doc_id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Learn words and network from ``documents`` (doc_id, text) and score each of them."""
    vocabulary = learn_vocabulary(documents)
    return score(documents, vocabulary, train(documents, vocabulary))
