"""Quality verdicts: plain counts and a classifier learned from labelled rows.

The classifier is a logistic regression on hashed word and character n-gram
frequencies.  A text's score is then the mean weight of its words, word pairs
and character n-grams, so scoring reads each text once, in Arrow batches.  A
second, one-dimensional fit on labelled rows held back from training turns
scores into probabilities, which are compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.words import SPACE, Words, keyed, running, slices, split_words

# Labelled rows used for fitting, at most; their features take 24 KB each.
MAX_LABELLED = 4000
# With fewer labelled rows than this, none are held back.
FEW_LABELLED = 50
# A text is kept when it is good with at least this probability.
KEEP_PROBABILITY = 0.5
# Weights for each of: words, word pairs, character n-grams.
BUCKETS = 2048
CHARS = 4

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


@dataclass
class QualityModel:
    """Weights of the three kinds of n-grams, and the fit of probabilities to scores."""

    weights: np.ndarray  # 3 x BUCKETS
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket of each n-gram and the bounds of each row, for every kind."""
    hashes = words.hashes()
    at, pairs = words.windows(2, hashes)
    data = words.data.astype(np.uint32)
    grams = data.copy()
    for k in range(1, CHARS):
        grams[:-k] = grams[:-k] * np.uint32(0x01000193) + data[k:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    bucket = lambda h: (h % np.uint64(BUCKETS)).astype(np.int64)
    return [(bucket(hashes), words.first), (bucket(pairs), np.searchsorted(at, words.first)), (grams, words.offsets)]


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    score = np.zeros(len(words.first) - 1)
    for w, (bucket, first) in zip(weights, _features(words)):
        score += np.diff(running(w[bucket], np.float64)[first]) / np.maximum(np.diff(first), 1)
    return score


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequencies above zero, as float32 bytes, and their buckets, as uint16 bytes."""
    for batch in slices(batches):
        found = _features(split_words(batch.column("text")))
        rows = []
        for r in range(len(batch)):
            counts = [np.bincount(b[f[r] : f[r + 1]], minlength=BUCKETS) for b, f in found]
            share = np.concatenate([c / max(c.sum(), 1) for c in counts]).astype(np.float32)
            used = np.flatnonzero(share)
            rows.append((share[used].tobytes(), used.astype(np.uint16).tobytes()))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.binary()) for c in zip(*rows)), batch.column("quality")], ["share", "bucket", "quality"])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent."""
    rate = 4 / (np.einsum("ij,ij->i", x, x).max() + 4 * ridge)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        new = ahead - rate * (error @ x + ridge * ahead)
        w, ahead = new, new + x.dtype.type(k / (k + 3)) * (new - w)
    return w


def _fit_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights, slope and shift from the features of all labelled rows; nothing without examples of both kinds."""
    held_rows = list(batches)
    rows = pa.Table.from_batches(held_rows) if held_rows else pa.table({"quality": []})
    y = np.asarray(rows.column("quality"), np.float32)
    if len(y) == 0 or y.min() == y.max():
        return
    # Sorted by label and content, every fifth row goes to the end and is held back.
    share, bucket = rows.column("share").to_pylist(), rows.column("bucket").to_pylist()
    order = np.array(sorted(range(len(y)), key=lambda i: (y[i], share[i])))
    held = np.arange(len(y)) % 5 == 4
    order = np.concatenate([order[~held], order[held]])
    x, y = np.zeros((len(y), 3 * BUCKETS), np.float32), y[order]
    for row, i in zip(x, order):
        row[np.frombuffer(bucket[i], np.uint16)] = np.frombuffer(share[i], np.float32)
    n_fit = int((~held).sum())
    scale = 1 / np.sqrt(x.mean(0) + np.float32(1e-4))
    x *= scale
    w = _fit(x[:n_fit], y[:n_fit], 1e-4)
    test = slice(n_fit, None) if len(y) >= FEW_LABELLED else slice(None)
    score = (x[test] @ w).astype(np.float64)[:, None]
    slope, shift = _fit(np.hstack([score, np.ones_like(score)]), y[test], 1e-4, 2000)
    yield pa.RecordBatch.from_pydict({"weights": [(w * scale).astype(np.float64).tobytes()], "slope": [float(slope)], "shift": [float(shift)]})


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Fit on at most ``max_labelled`` rows of ``labels`` (doc_id, quality 0 or 1).

    The rows are those with the lowest hash of their doc_id.  Every fifth is
    held back for the probabilities, unless there are fewer than
    ``FEW_LABELLED``: then all rows serve for both.  Without examples of both
    kinds there is no model (None).  One task fits the model, so only its
    weights reach the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")
    rows = rows.mapInArrow(_vectors, "share binary, bucket binary, quality int").limit(max_labelled).coalesce(1)
    for fitted in rows.mapInArrow(_fit_model, "weights binary, slope double, shift double").collect():
        return QualityModel(np.frombuffer(fitted["weights"]).reshape(3, BUCKETS), fitted["slope"], fitted["shift"])
    return None


def _repeated_words(words: Words) -> np.ndarray:
    """Words per row that lie in a 5-word window found twice or more in the row."""
    at, window = words.windows(5)
    window = keyed(words.row()[at], window)
    order = np.argsort(window)
    a, b = order[:-1], order[1:]
    same = window[a] == window[b]
    change = np.zeros(len(words.start) + 6, np.int64)
    twice = at[np.unique(np.concatenate([a[same], b[same]]))]
    np.add.at(change, twice, 1)
    np.add.at(change, twice + 5, -1)
    return np.diff(running(np.cumsum(change)[: len(words.start)] > 0)[words.first])


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    full = np.diff(running(~SPACE[words.data])[np.stack([start, end], 1)], axis=1)[:, 0] > 0
    start, end = start[full], end[full]
    row = np.searchsorted(words.offsets, start, "right") - 1
    _, first = np.unique(keyed(row, words.spans(start, end)), return_index=True)
    n = len(words.offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)


def judge(documents: DataFrame, model: QualityModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Add the verdict to each document; all columns of ``documents`` stay.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or more than a fifth of them in repeated
    5-word windows), p_good and kept.  They replace columns of these names.
    Null texts count as empty and fail.  Without a model, p_good is null and
    kept follows base_failed alone.
    """
    added = _FACTS + ", p_good double, kept boolean"
    names = [field.split(" ")[0] for field in added.split(", ")]
    documents = documents.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            n_words = np.diff(words.first)
            character = (words.data & 0xC0) != 0x80
            repeated = _repeated_words(words)
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            good = None if model is None else model.probability(_scores(words, model.weights))
            facts = [n_words, words.per_row(character & ~SPACE[words.data]), words.per_row(SYMBOLS[words.data]), _repeated_lines(words), repeated, failed]
            facts += [pa.nulls(len(batch), pa.float64()) if good is None else good, ~failed if good is None else ~failed & (good >= keep_probability)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, facts)], [*batch.schema.names, *names])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{kinds}, {added}")
