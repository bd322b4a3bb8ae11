"""Removing passages that a corpus repeats, found in partitioned suffix trees.

A suffix starts at every word; two suffixes that share their first 35 words
mark a repeated passage.  Instead of one tree over the corpus there are many:
suffixes are dealt out by their first words, with longer prefixes where a
short one is too common, so that each subtree fits a task.  A subtree is kept
as its sorted suffixes; neighbours that agree to the depth of the window lie
below one deep inner node, and the words they cover are repeats.

Most suffixes have no twin and stay out of the trees.  Every window is known
by the rarest-looking (lowest-hashed) 12 words in it, which equal windows have
in common; windows whose mark occurs once in the corpus are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.storage import stored
from basketmine.llm.words import Words, mix, running, slices, split_words

WINDOW = 35
MARK_WORDS = 12
# Words per edge of a tree: a path to depth 35 has five.
EDGE_WORDS = 7
# Text behind one fragment of marks, and suffixes that one subtree may hold.
MARK_FRAGMENT_BYTES = 60_000_000
TREE_SUFFIXES = 500_000
# An edge label is counted where 2 MB of text hold it this often.
COMMON_IN_SLICE = 16

_MARKS = "part int, doc_id long, text_key long, known binary, rows binary, row binary, marks binary"
_TREES = "tree int, slice long, owners binary, row binary, place binary, path binary"
_NONE = np.uint64(2**64 - 1)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over values[i:i + width]; shorter runs at the end."""
    reach, done = 1, values
    while reach < width:
        step = min(reach, width - reach)
        moved = done.copy()
        moved[:-step] = pick(done[:-step], done[step:])
        done, reach = moved, reach + step
    return done


def _window_marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and mark of every window, and the hash of each word."""
    hashes = words.hashes()
    at, grams = words.windows(MARK_WORDS, hashes)
    every = np.full(len(hashes), _NONE)
    every[at] = grams
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= last)
    if not len(start):
        return start, start.astype(np.uint64), hashes
    return start, _slide(every, WINDOW - MARK_WORDS + 1, np.minimum)[start], hashes


def _occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every place whose 12 words are the mark of some window."""
    start, marks, hashes = _window_marks(words)
    at, grams = words.windows(MARK_WORDS, hashes)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    around = np.zeros(len(hashes), np.uint64)
    around[start] = marks
    # The highest mark among the windows that hold a place is its own hash if it marks one.
    around = _slide(around[::-1], WINDOW - MARK_WORDS + 1, np.maximum)[::-1]
    chosen = around[at] == grams
    return words.row()[at[chosen]], grams[chosen]


def _edges(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A 32-bit label for the 7 words from each word on (0 near the end of a text)."""
    at, edge = words.windows(EDGE_WORDS, hashes)
    every = np.zeros(len(hashes), np.uint32)
    every[at] = (edge >> np.uint64(32)).astype(np.uint32)
    return every


def _collect_marks(fragments: int):
    names = [field.split(" ")[0] for field in _MARKS.split(", ")]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            row, marks = _occurrences(words)
            order = np.argsort(marks)
            row, marks = row[order], marks[order]
            value, first, count = np.unique(marks, return_index=True, return_counts=True)
            twice = np.repeat(count > 1, count)
            ids = [np.asarray(batch.column(c).fill_null(-(2**63))) for c in ("doc_id", "text_key")]
            edge, times = np.unique(_edges(words, words.hashes()), return_counts=True)
            often = times >= COMMON_IN_SLICE
            rows = [(int(e) % fragments, int(e), int(n), None, None, None, None) for e, n in zip(edge[often], times[often])]
            # Marks shared within these rows need no answer; others are told of them once.
            own = row[twice]
            by_row = np.argsort(own, kind="stable")
            found, start = np.unique(own[by_row], return_index=True)
            for r, part in zip(found, np.split(marks[twice][by_row], start[1:])):
                rows.append((int(r) % fragments, ids[0][r], ids[1][r], part.tobytes(), None, None, None))
            asking = np.where(count > 1, -1, row[first]).astype(np.int32)
            part = (value % np.uint64(fragments)).astype(np.int32)
            for p in np.unique(part):
                here = part == p
                asked, which = np.unique(asking[here], return_inverse=True)
                keys = np.stack([np.where(asked < 0, 0, i[asked]) for i in ids])
                which = np.where(asking[here] < 0, -1, which).astype(np.int32)
                rows.append((int(p), None, None, None, keys.tobytes(), which.tobytes(), value[here].tobytes()))
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

    return collect


def _answer(table: pa.Table) -> pa.Table:
    """For each document, its marks that also occur elsewhere; counts of edges pass through."""
    packed = table.column("marks").is_valid()
    known = table.filter(pc.invert(packed)).select(["doc_id", "text_key", "known"])
    packed = table.filter(packed)
    keys, owner, marks, n = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for names, row, values in zip(*(packed.column(c) for c in ("rows", "row", "marks"))):
        ids = np.frombuffer(names.as_py(), np.int64).reshape(2, -1)
        row = np.frombuffer(row.as_py(), np.int32).astype(np.int64)
        keys.append(ids)
        owner.append(np.where(row < 0, -1, row + n))
        marks.append(np.frombuffer(values.as_py(), np.uint64))
        n += ids.shape[1]
    keys, owner, marks = np.concatenate(keys, 1), np.concatenate(owner), np.concatenate(marks)
    _, which, count = np.unique(marks, return_inverse=True, return_counts=True)
    told = np.zeros(len(count), bool)
    told[which[owner < 0]] = True
    shared = (owner >= 0) & ((count > 1) | told)[which]
    owner, marks = owner[shared], marks[shared]
    order = np.argsort(owner, kind="stable")
    found, start = np.unique(owner[order], return_index=True)
    parts = [m.tobytes() for m in np.split(marks[order], start[1:])] if len(found) else []
    answers = pa.table([pa.array(keys[0][found]), pa.array(keys[1][found]), pa.array(parts, pa.binary())], ["doc_id", "text_key", "known"])
    return pa.concat_tables([known, answers.cast(known.schema)])


def _live_suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and path of the suffixes that may have a twin."""
    words = split_words(batch.column("text"))
    start, marks, hashes = _window_marks(words)
    row = words.row()[start]
    live = np.zeros(len(start), bool)
    bounds = np.searchsorted(row, np.arange(len(batch) + 1))
    for r, known in enumerate(batch.column("known").to_pylist()):
        mine = slice(bounds[r], bounds[r + 1])
        live[mine] = np.isin(marks[mine], np.frombuffer(b"".join(known), np.uint64))
    start, row = start[live], row[live]
    edges = _edges(words, hashes)
    return row, start - words.first[row], np.stack([edges[start + k] for k in range(0, WINDOW, EDGE_WORDS)], 1)


def _deal_suffixes(trees: int, common: np.ndarray):
    """Send each suffix to the tree of its prefix, which grows by an edge while the last one is common.

    Suffixes with a twin among the same rows are repeats already.  They go as
    such, without a path, and one of them stands for all in the tree: a passage
    that a large part of the corpus holds adds one leaf per slice of text.
    """
    names = [field.split(" ")[0] for field in _TREES.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, path = _live_suffixes(batch)
            if not len(row):
                continue
            ids = np.stack([np.asarray(batch.column(c).fill_null(-(2**63))) for c in ("doc_id", "text_key")])
            prefix, growing = np.zeros(len(row), np.uint64), np.ones(len(row), bool)
            whole = np.zeros(len(row), np.uint64)
            for edge in path.T:
                whole = mix(whole + edge + np.uint64(1))
                prefix[growing] = whole[growing]
                growing &= np.isin(edge, common)
            _, first, twins, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            repeated = count[twins] > 1
            owner, which = np.unique(row[repeated], return_inverse=True)
            # Answers of all trees for these rows meet under one number.
            this = int(mix(whole[:1] + mix(ids.view(np.uint64)).sum()).view(np.int64)[0])
            known = (int(whole[0] % np.uint64(trees)), this, ids[:, owner].tobytes(), which.astype(np.uint32).tobytes(), place[repeated].astype(np.uint32).tobytes(), None)
            row, place, path = row[first], place[first], path[first]
            tree = (prefix[first] % np.uint64(trees)).astype(np.int32)
            order = np.argsort(tree, kind="stable")
            found, start = np.unique(tree[order], return_index=True)
            rows = [known]
            for t, here in zip(found, np.split(order, start[1:])):
                owner, which = np.unique(row[here], return_inverse=True)
                rows.append((t, this, ids[:, owner].tobytes(), which.astype(np.uint32).tobytes(), place[here].astype(np.uint32).tobytes(), path[here].tobytes()))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return deal


def _deep_nodes(table: pa.Table) -> pa.Table:
    """By slice, the suffixes of one subtree below an inner node as deep as the window, and those known as repeats."""
    places = [np.frombuffer(at.as_py(), np.uint32) for at in table.column("place")]
    edges = table.column("path")
    repeat = np.repeat([not e.is_valid for e in edges], [len(at) for at in places])
    path = np.concatenate([np.frombuffer(e.as_py() or b"", np.uint32) for e in edges]).reshape(-1, WINDOW // EDGE_WORDS)
    order = np.lexsort(path.T[::-1])
    path, order = path[order], np.flatnonzero(~repeat)[order]
    # Depth of the lowest common node of each suffix and the next, in edges.
    depth = np.cumprod(path[1:] == path[:-1], axis=1).sum(1)
    deep = np.zeros(len(path) + 1, bool)
    deep[1:-1] = depth == path.shape[1]
    repeat[order[deep[1:] | deep[:-1]]] = True
    rows, n = [], 0
    for number, ids, which, at in zip(*(table.column(c) for c in ("slice", "owners", "row")), places):
        chosen = repeat[n : n + len(at)]
        n += len(at)
        if chosen.any():
            owner, which = np.unique(np.frombuffer(which.as_py(), np.uint32)[chosen], return_inverse=True)
            ids = np.frombuffer(ids.as_py(), np.int64).reshape(2, -1)[:, owner]
            rows.append((number.as_py(), ids.tobytes(), which.astype(np.uint32).tobytes(), at[chosen].tobytes()))
    kinds = [pa.int64(), *[pa.binary()] * 3]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["slice", "owners", "row", "place"])


def _by_document(table: pa.Table) -> pa.Table:
    """The repeats that all trees found in one slice of text, a row for each document."""
    keys, places = [], []
    for ids, which, at in zip(*(table.column(c) for c in ("owners", "row", "place"))):
        keys.append(np.frombuffer(ids.as_py(), np.int64).reshape(2, -1)[:, np.frombuffer(which.as_py(), np.uint32)])
        places.append(np.frombuffer(at.as_py(), np.uint32))
    keys, places = np.concatenate(keys, 1), np.concatenate(places)
    order = np.lexsort((places, *keys))
    keys, places = keys[:, order], places[order]
    start = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
    parts = [part.tobytes() for part in np.split(places, start[1:])]
    return pa.table([*map(pa.array, keys[:, start]), pa.array(parts, pa.binary())], ["doc_id", "text_key", "places"])


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        change = np.zeros(len(words.start) + WINDOW + 1, np.int64)
        for first, places in zip(words.first, batch.column("places").to_pylist()):
            if places:
                start = first + np.frombuffer(b"".join(places), np.uint32).astype(np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + WINDOW, -1)
        removed = np.cumsum(change)[: len(words.start)] > 0
        n_removed = np.diff(running(removed)[words.first])
        # Kept words with one byte after each, which becomes the space between them.
        size = np.where(removed, 0, words.end - words.start + 1)
        place = running(size)
        source = np.repeat(words.start - place[:-1], size) + np.arange(place[-1])
        kept = np.append(words.data, np.uint8(32))[source]
        kept[place[1:][~removed] - 1] = 32
        ends = place[words.first]
        texts = [kept[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends, ends[1:])]
        arrays = [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_removed), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word of a 35-word passage that also starts anywhere else.

    ``documents`` needs doc_id and text.  Returns per row: doc_id, n_words,
    n_removed and text, the words that are left joined by single spaces.  All
    occurrences go, also within one document.  Null texts count as empty;
    rows that repeat a document repeat all its passages.
    """
    low = F.lit(-(2**63))
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, -(-size // MARK_FRAGMENT_BYTES))
    marks = documents.mapInArrow(_collect_marks(fragments), _MARKS).repartition(fragments, "part")
    marks = marks.groupBy("part").applyInArrow(_answer, "doc_id long, text_key long, known binary")
    marks = stored(marks, "marks")
    edges = marks.where("known is null").groupBy("doc_id").agg(F.sum("text_key").alias("n")).where(F.col("n") > TREE_SUFFIXES)
    common = np.array([row["doc_id"] for row in edges.collect()], np.uint32)
    marks = marks.where("known is not null").groupBy("doc_id", "text_key").agg(F.collect_list("known").alias("known"))

    key = lambda t: (F.coalesce(documents.doc_id, low) == t.doc_id) & (documents.text_key == t.text_key)
    live = documents.join(marks, key(marks)).select(documents.doc_id, documents.text_key, "text", "known")
    trees = max(1, -(-size // (TREE_SUFFIXES * 13)))
    suffixes = live.mapInArrow(_deal_suffixes(trees, common), _TREES).repartition(trees, "tree")
    found = suffixes.groupBy("tree").applyInArrow(_deep_nodes, "slice long, owners binary, row binary, place binary")
    places = stored(found.groupBy("slice").applyInArrow(_by_document, "doc_id long, text_key long, places binary"), "repeats")
    places = places.groupBy("doc_id", "text_key").agg(F.collect_list("places").alias("places"))
    marked = documents.join(places, key(places), "left").select(documents.doc_id, "text", "places")
    return marked.mapInArrow(_cut_words, "doc_id long, n_words long, n_removed long, text string")
