"""Embedding operators and the dataset manifest against brute force, on small tables with odd rows."""

import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketmine.llm import embedding_duplicates, manifest, vector_codes

VECTORS = "embedding array<float>, label int, vec_id long, code string"


def vectors(spark, dims=16, copies=40):
    """Made-up vectors: random ones, a large group of near copies, chains at the threshold, and unusable rows."""
    rng = np.random.default_rng(3)
    rows = list(rng.normal(size=(60, dims)))
    centre = rng.normal(size=dims)
    rows += [centre] * 7 + [centre * rng.uniform(0.5, 3) + rng.normal(size=dims) * 0.05 for _ in range(copies)]
    # Each is 25.5 degrees from the one before: neighbours are linked, others are not.
    rows += [np.eye(dims)[0] * math.cos(k * 0.445) + np.eye(dims)[1] * math.sin(k * 0.445) for k in range(6)]
    rows = [[float(x) for x in r] for r in rows]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [1.0, math.inf] + [0.0] * (dims - 2), [None] + [1.0] * (dims - 1), [1.0] * (dims // 2)]
    table = [(v, i % 3 or None, 1000 - 3 * i, "x") for i, v in enumerate(odd + rows)]
    return spark.createDataFrame(table, VECTORS).repartition(5)


def usable(row):
    return row.embedding and all(x is not None and math.isfinite(x) for x in row.embedding)


@pytest.mark.parametrize("block_rows", [65_536, 20])
def test_embedding_groups_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block_rows)
    rows = vectors(spark).collect()
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicates(vectors(spark)).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if usable(r) and any(r.embedding)]
    links = {r.vec_id: set() for r in rows}
    for a, b in itertools.combinations(good, 2):
        if len(a.embedding) == len(b.embedding):
            x, y = np.array(a.embedding), np.array(b.embedding)
            if x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.9:
                links[a.vec_id].add(b.vec_id)
                links[b.vec_id].add(a.vec_id)
    for start in links:
        group, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        assert tuple(found[start]) == (start, len(links[start]), min(group), min(group) == start)
    assert max(map(len, links.values())) >= 46


def test_embedding_groups_of_no_rows(spark):
    assert embedding_duplicates.near_duplicates(vectors(spark).limit(0)).collect() == []


def codes_by_hand(rows):
    """The same codes from plain Python integers and every distance."""
    kept = sorted((r for r in rows if usable(r) and len(r.embedding) == 16), key=lambda r: r.vec_id)
    points = {r.vec_id: [math.floor(4096 * x) for x in r.embedding] for r in kept}
    parts = {i: [p[k : k + 2] for k in range(0, 16, 2)] for i, p in points.items()}
    books = [[parts[r.vec_id][p] for r in kept[:16]] for p in range(8)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = {}
            for x in parts.values():
                members.setdefault(nearest(book, x[p])[1], []).append(x[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    result = {}
    for r in kept:
        pairs = [nearest(book, x) for book, x in zip(books, parts[r.vec_id])]
        result[r.vec_id] = ("".join(f"{k:02x}" for _, k in pairs), sum(d for d, _ in pairs))
    by_label = {label: sum(result[r.vec_id][1] for r in kept if r.label == label) for label in {r.label for r in kept}}
    text = ",".join(str(x) for book in books for e in book for x in e)
    longest = 2**63 - 1
    return sorted((r.vec_id, result[r.vec_id][0], min(result[r.vec_id][1], longest), min(by_label[r.label], longest), text) for r in kept)


@pytest.mark.parametrize("factor", [1.0, 0.001, 1e7])
def test_vector_codes_match_brute_force(spark, factor):
    scaled = vectors(spark).withColumn("embedding", F.transform("embedding", lambda x: (x * factor).cast("float")))
    found = sorted(tuple(r) for r in vector_codes.encode(scaled).collect())
    assert found == codes_by_hand(scaled.collect())


def test_vector_codes_of_few_rows_and_none(spark):
    few = vectors(spark).where("vec_id < 845")
    assert sorted(tuple(r) for r in vector_codes.encode(few).collect()) == codes_by_hand(few.collect())
    assert vector_codes.encode(few.limit(0)).collect() == []


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def manifest_by_hand(rows):
    """Roots and proofs from whole levels held in memory."""

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
        return levels

    def path(levels, i):
        steps = []
        for level in levels[:-1]:
            start = i // 16 * 16
            steps.append(("".join(level[start:i]), "".join(level[i + 1 : start + 16])))
            i //= 16
        return steps

    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r.source == s), key=lambda r: r.doc_id) for s in sources}
    trees = {s: tree([r.leaf for r in members[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for k, s in enumerate(sources):
        for i, r in enumerate(members[s]):
            steps = path(trees[s], i) + path(top, k)
            folded = r.found
            for before, after in steps:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in steps))
            yield r.doc_id, s, r.leaf, trees[s][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


@pytest.mark.parametrize("part_levels, n_sources", [(3, 5), (1, 5), (1, 40)])
def test_manifest_matches_brute_force(spark, part_levels, n_sources):
    # Half of the rows come from one source; the others have sizes from one row up.
    source = F.expr(f"case when id % 2 = 0 then 'hot' when id % 7 = 0 then null else concat('é', floor(sqrt(id)) % {n_sources}) end")
    rows = spark.range(1400).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("x").alias("part"))
    leaf = manifest.row_digest(F.col("doc_id"), F.col("source"))
    rows = rows.withColumn("leaf", leaf).withColumn("found", F.when(F.col("doc_id") % 9 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = sorted((tuple(r) for r in manifest.prove(rows.repartition(7), part_levels).collect()), key=lambda r: r[0])
    want = sorted(manifest_by_hand(rows.collect()), key=lambda r: r[0])
    assert found == want
    assert sum(not r[-1] for r in found) == len(range(0, 1400, 9))


def test_manifest_of_one_row_and_none(spark):
    leaf = manifest.row_digest(F.lit(None), F.lit("é"), F.lit(12))
    one = spark.range(1).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"), leaf.alias("leaf"), leaf.alias("found"))
    top = digest("-2:é2:12")
    assert [tuple(r) for r in manifest.prove(one).collect()] == [(0, None, top, top, top, digest(""), top, True)]
    assert manifest.prove(one.limit(0)).collect() == []
