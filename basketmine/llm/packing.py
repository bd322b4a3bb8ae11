"""Packing tokenized documents into sequences of a fixed length.

A sequence is filled greedily with the longest documents that fit.  Then its
smallest document gives way to two unpacked ones if those fill the gap more
tightly.  Both choices depend on lengths alone, so the plan is made on the
number of documents of each length - at most as many numbers as a sequence has
tokens, whatever the size of the corpus - and each pattern of lengths is used
as often as the counts allow.  Documents then take the places planned for
their length, in a given order if there is one; the sequences are then numbered
by the place of their first document.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmine.llm.storage import stored
from basketmine.llm.words import slices
from basketmine.operators.numbering import number_rows

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Documents of one length are numbered in so many groups, for lengths shared by many.
NUMBERING_GROUPS = 64

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after white space that no other character follows belongs to a longer run.
_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\pZ] (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


@dataclass(frozen=True)
class Vocabulary:
    """The files of a tokenizer: its tokens by rank, and all its settings."""

    ranks: bytes
    settings: str

    @classmethod
    def read(cls, folder: str) -> Vocabulary:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as settings:
            return cls(ranks.read(), settings.read())


@lru_cache(maxsize=2)
def _added_tokens(settings: str) -> str | None:
    """A pattern for the tokens that stand for themselves wherever a text holds them."""
    return "|".join(re.escape(token["content"]) for token in json.loads(settings)["added_tokens"]) or None


@lru_cache(maxsize=2)
def _full_encoder(settings: str) -> Tokenizer:
    return Tokenizer.from_str(settings)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def _flat(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each part begins."""
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return np.fromiter((i for p in parts for i in p), np.uint32, first[-1]), first


def token_ids(texts: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each text (null: none).

    No token spans a single space between words, so each distinct word of the
    column is encoded once.  Texts with longer runs of white space or with added
    tokens are encoded whole.
    """
    encode = _encoder(vocabulary.ranks).encode_ordinary
    texts = texts.cast(pa.large_string()).fill_null("")
    whole = np.asarray(pc.match_substring_regex(texts, _SPACE_RUN))
    added = np.zeros(len(texts), bool)
    if pattern := _added_tokens(vocabulary.settings):
        added = np.asarray(pc.match_substring_regex(texts, pattern))
        whole = whole | added
    pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    first = np.asarray(pieces.offsets)
    words = pieces.flatten().dictionary_encode()
    ids, start = _flat([encode(" " + w) for w in words.dictionary.to_pylist()])
    code = np.asarray(words.indices)
    heads = [encode(t) for t in pieces.flatten().take(pa.array(first[:-1])).to_pylist()]
    size = np.diff(start)[code]
    size[first[:-1]] = 0
    place = np.concatenate([[0], np.cumsum(size)])
    taken = ids[np.repeat(start[code] - place[:-1], size) + np.arange(place[-1])]
    rows = []
    for r, head in enumerate(heads):
        if added[r]:
            rows.append(np.array(_full_encoder(vocabulary.settings).encode(texts[r].as_py(), add_special_tokens=False).ids, np.uint32))
        elif whole[r]:
            rows.append(np.array(encode(texts[r].as_py()), np.uint32))
        else:
            rows.append(np.concatenate([np.array(head, np.uint32), taken[place[first[r]] : place[first[r + 1]]]]))
    return rows


def _cut(vocabulary: Vocabulary, capacity: int, keep_ids: bool):
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "_order"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, place, ids in zip(batch.column("doc_id").to_pylist(), batch.column("_order").to_pylist(), token_ids(batch.column("text"), vocabulary)):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
                # Only the first piece may be short: the others fill a sequence each.
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), *[part] * keep_ids, place))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.uint32())] * keep_ids, pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if keep_ids:
                arrays[-2] = arrays[-2].cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(arrays, names)

    return cut


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used; together they use up ``counts``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free = left.copy()
        # For each gap the longest length at hand that fits it, 0 if none does.
        at_most = lambda: np.maximum.accumulate(np.where(free > 0, np.arange(capacity + 1), 0))
        chosen, gap = [], capacity
        while longest := int(at_most()[gap]):
            n = min(int(free[longest]), gap // longest)
            chosen += [longest] * n
            free[longest] -= n
            gap -= n * longest
        room = gap + chosen[-1]
        best = at_most()
        one = np.flatnonzero(free[: room + 1])
        two = best[room - one]
        # The same length twice needs two such documents; else the next shorter one.
        alone = (two == one) & (free[one] < 2)
        two = np.where(alone, best[np.maximum(one - 1, 0)], two)
        total = np.where(two > 0, one + two, 0)
        if len(total) and total.max() > chosen[-1]:
            k = int(total.argmax())
            chosen[-1:] = [int(one[k]), int(two[k])]
        lengths, used = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // used).min())
        left[lengths] -= used * times
        plan.append((chosen, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each place in a pattern: the documents that take it, by length and number, and where it is."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            number = taken.get(length, 0)
            rows.append(((length << 44) + number, sequence, offset))
            taken[length] = number + times
            offset += length
        sequence += times
    key, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": first, "offset": offset}


def _assign(places: dict[str, np.ndarray]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (np.asarray(batch.column("length")) << 44) + np.asarray(batch.column("number"))
            at = np.searchsorted(places["key"], key, "right") - 1
            found = [places["sequence"][at] + key - places["key"][at], places["offset"][at]]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, found)], [*kept.schema.names, "sequence_id", "offset"])

    return assign


def _pack_in_order(pieces: DataFrame, capacity: int) -> DataFrame:
    """Places for ``pieces``, which have their order in _order and a unique _row."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.drop("_order", "_row").selectExpr("*", "0L as sequence_id", "0L as offset")
    shorter, total = [], 0
    for length in sorted(counts):
        shorter.append((length, total))
        total += counts[length]
    shorter = F.broadcast(pieces.sparkSession.createDataFrame(shorter, "length long, _shorter long"))
    # Without the ids, which are joined to their places at the end.
    ranked = number_rows(pieces.select("length", "_order", "doc_id", "piece", "ids_crc32", "_row"), ["length", "_order", "doc_id", "piece", "ids_crc32", "_row"], "_rank")
    numbered = ranked.join(shorter, "length").select("_row", "_order", "length", (F.col("_rank") - F.col("_shorter")).alias("number"))
    placed = numbered.mapInArrow(_assign(_places(plan_sequences(counts, capacity))), "_row long, _order long, length long, sequence_id long, offset long")
    placed = stored(placed.withColumnRenamed("sequence_id", "_planned"), "places")
    sequences = number_rows(placed.where("offset = 0").select("_planned", "_order"), ["_order", "_planned"], "sequence_id")
    places = placed.join(sequences.drop("_order"), "_planned").select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row", "_order")


def pack(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False, order: str | None = None) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Each document is its token ids and an end token (a null text is the end
    token alone); only those longer than a sequence are cut.  Returns one row
    per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and
    offset (its place there), with the ids themselves if ``keep_ids``.
    ``order`` names a column of whole numbers: documents of equal length are
    taken in that order (nulls last) and sequences are numbered by it.
    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken and byte_bpe_50k.json; it
    defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    place = F.coalesce(F.col(order).cast("long"), F.lit(2**63 - 1)) if order else F.lit(0).cast("long")
    pieces = documents.select(F.col("doc_id").cast("long"), "text", place.alias("_order")).mapInArrow(_cut(vocabulary, capacity, keep_ids), kinds + ", _order long")
    if order:
        return _pack_in_order(stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces"), capacity)
    pieces = stored(pieces.drop("_order"), "pieces").withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)))
    groups = pieces.groupBy("length", "_group").count()
    counts = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return pieces.drop("_group").selectExpr("*", "0L as sequence_id", "0L as offset")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    # At most capacity * NUMBERING_GROUPS rows.
    numbered = pieces.withColumn("_within", within).join(F.broadcast(groups), ["length", "_group"])
    columns = [field.split(" ")[0] for field in kinds.split(", ")]
    numbered = numbered.select(*columns, (F.col("_before") + F.col("_within") - 1).alias("number"))
    return numbered.mapInArrow(_assign(_places(plan_sequences(counts, capacity))), kinds + ", sequence_id long, offset long")
