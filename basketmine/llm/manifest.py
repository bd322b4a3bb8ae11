"""Merkle manifest of a dataset: one root for all rows, and a proof for each row.

The leaves of a source are its rows' digests in order of their id.  Every
``FANOUT`` consecutive digests become the digest of their concatenation, until
one is left, the source's subroot; the subroots, in order of the source, give
the root in the same way.  A row's proof lists the digests beside its path, so
anyone can recompute the root from the row alone.

A part holds ``FANOUT ** PART_LEVELS`` consecutive leaves of one source and is
hashed by one task.  The levels above are built by a butterfly exchange: in
round r, parts that differ only in digit r of their number (base ``FANOUT``)
swap the digests they have reached and each hashes their common parent.  So
after the last round every part knows its whole path to the subroot, and no
pass has to carry proofs back down.  No task or message grows with the data.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.llm.storage import stored
from basketmine.operators.numbering import SMALL_TABLE_ROWS, number_rows
from basketmine.session import broadcast_if_small

FANOUT = 16
PART_LEVELS = 3

PATH = "array<struct<before:string,after:string>>"
PROOF_SCHEMA = (
    "doc_id long, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(part: pa.Table) -> list[list[str]]:
    """The nodes of a part, from its leaves (in order) up to its single top."""
    levels = [part["leaf"].to_pylist()]
    for _ in range(part["height"][0].as_py()):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _part_top(part: pa.Table) -> pa.Table:
    top = _levels(part.sort_by("place"))[-1][0]
    return part.select(["tree", "part", "n_parts"])[:1].append_column("digest", pa.array([top]))


def exchange(parts: DataFrame) -> DataFrame:
    """Roots and paths of trees whose parts know only their own digest.

    ``parts`` is (tree, part, n_parts, digest) with parts numbered from 0.
    Afterwards ``digest`` is the tree's root and ``path`` the digests before
    and after the part's own node on each level.

    A node at the end of a tree may stand above fewer parts than its
    neighbours; its parts then also answer for the missing numbers, so each
    exchange sees every node exactly once.
    """
    largest = parts.agg(F.max("n_parts")).first()[0] or 0
    state = parts.withColumn("path", F.array().cast(PATH))
    span = 1
    while span < largest:
        node = F.expr(f"part div {span}")
        parent = F.expr(f"part div {span * FANOUT}")
        own = F.col("part") % span
        here = F.least(F.lit(span), F.col("n_parts") - node * span)
        widest = F.least(F.lit(span), F.col("n_parts") - parent * (span * FANOUT))
        sent = state.withColumn("slot", F.explode(F.sequence(own, widest - 1, here)))
        message = F.struct(node.alias("node"), "digest", (F.col("slot") == own).alias("stays"), "part", "n_parts", "path")
        met = sent.groupBy("tree", parent.alias("parent"), "slot").agg(F.array_sort(F.collect_list(message)).alias("nodes"))
        met = met.withColumn("above", F.sha2(F.array_join(F.transform("nodes", lambda n: n["digest"]), ""), 256))
        met = met.select("tree", "nodes", "above", F.explode(F.filter("nodes", lambda n: n["stays"])).alias("me"))
        beside = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["digest"]), "")
        step = F.struct(
            beside(lambda n: n["node"] < F.col("me.node")).alias("before"), beside(lambda n: n["node"] > F.col("me.node")).alias("after")
        )
        # A tree that has reached its root keeps it through later rounds.
        grows = F.col("me.n_parts") > span
        state = met.select(
            "tree",
            "me.part",
            "me.n_parts",
            F.when(grows, F.col("above")).otherwise(F.col("me.digest")).alias("digest"),
            F.when(grows, F.concat("me.path", F.array(step))).otherwise(F.col("me.path")).alias("path"),
        )
        span *= FANOUT
    return state


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    levels = _levels(leaves)
    above = above.to_pylist()[0]
    root = above["root"]
    # Per node, from the top down: the digests before and after it on its own and each higher level.
    steps = [[(s["before"], s["after"]) for s in above["path"]]]
    for level in reversed(levels[:-1]):
        runs = ["".join(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
        width = len(root)
        steps = [
            [(runs[i // FANOUT][: i % FANOUT * width], runs[i // FANOUT][(i % FANOUT + 1) * width :]), *steps[i // FANOUT]]
            for i in range(len(level))
        ]
    proofs, folded = [], []
    for path, found in zip(steps, leaves["found"].to_pylist()):
        proofs.append(_digest("".join(before + after for before, after in path)))
        for before, after in path:
            found = _digest(before + found + after)
        folded.append(found)
    n = len(leaves)
    return pa.table(
        {
            "doc_id": leaves["doc_id"],
            "source": leaves["source"],
            "leaf": leaves["leaf"],
            "subroot": pa.array([above["subroot"]] * n),
            "root": pa.array([root] * n),
            "proof_sha256": pa.array(proofs),
            "folded_root": pa.array(folded),
            "verified": pa.array([f == root for f in folded]),
        }
    )


def prove(rows: DataFrame, part_levels: int = PART_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row as it is found now against it.

    ``rows`` is (doc_id, source, leaf, found): the digest of each row when the
    manifest is made, and the digest of the row to check (equal if nothing
    changed).  Returns per row its leaf, the subroot, the root, a digest of its
    proof, the root that its proof gives for ``found``, and whether that is the
    root.  Rows that share an id are ordered by leaf; null ids and sources
    come first.  Other columns are ignored; an empty table gives an empty one.
    """
    # Written first, as numbering reads the rows twice and digests cost a pass over all texts.
    rows = stored(rows.select("doc_id", "source", "leaf", "found"), "leaves")
    rows = number_rows(rows, [F.col("source"), F.col("doc_id"), F.col("leaf"), F.col("found")], name="row_no")
    sources = rows.groupBy("source").agg(F.min("row_no").alias("first"), F.count("*").alias("n_leaves"))
    few = sources.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    sources = number_rows(sources, [F.col("source")], name="tree", small=few)
    known = broadcast_if_small(sources.withColumnRenamed("source", "of"), SMALL_TABLE_ROWS)[0]
    leaves = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", F.col("row_no") - F.col("first"))
    size = FANOUT**part_levels
    # Levels that the part's own task hashes: fewer where the whole source is smaller than a part.
    height = sum((F.col("n_leaves") > FANOUT**k).cast("int") for k in range(part_levels))
    leaves = leaves.select(
        "tree",
        F.expr(f"place div {size}").alias("part"),
        F.expr(f"(n_leaves + {size - 1}) div {size}").alias("n_parts"),
        height.alias("height"),
        "place",
        "doc_id",
        "source",
        "leaf",
        "found",
    )
    tops = leaves.groupBy("tree", "part").applyInArrow(_part_top, "tree long, part long, n_parts long, digest string")
    parts = exchange(tops)
    # The sources are the parts of one more tree.
    n_sources = F.lit(sources.count()).cast("long").alias("n_parts")
    subroots = parts.where("part = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("part"), n_sources, "digest")
    upper = exchange(subroots).select(F.col("part").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("upper"))
    above = parts.join(upper, "tree").select("tree", "part", F.col("digest").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
    return leaves.groupBy("tree", "part").cogroup(above.groupBy("tree", "part")).applyInArrow(_prove, PROOF_SCHEMA)
