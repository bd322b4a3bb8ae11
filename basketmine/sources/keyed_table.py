"""A table of rows by key in shared storage that batches insert into, merge into or replace.

Rows are hashed by key into buckets.  A merge reads and rewrites only the
buckets its keys fall into; an insertion reads all keys and only adds files.  Every batch writes new files and then commits a
small version file that names the files of each bucket.  Nothing is
overwritten: readers follow the newest version, a batch that is run again
starts from the version before it, and one that stopped part way leaves no
trace.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of a new table unless the session sets BUCKETS_SETTING; aim at a few hundred MB each.
N_BUCKETS = 8
BUCKETS_SETTING = "basketmine.table.buckets"
# Files added to a bucket before they are written together as one.
MAX_FILES = 8


class KeyedTable:
    """The table at ``path``; ``batch`` names sort in the order in which batches are applied."""

    def __init__(self, spark: SparkSession, path: str, key: str | list[str], schema: str, n_buckets: int | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key = [key] if isinstance(key, str) else key
        self.columns = spark.createDataFrame([], schema).columns
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        wanted = n_buckets or int(spark.conf.get(BUCKETS_SETTING, str(N_BUCKETS)))
        # A table keeps the number it was made with.
        self.n_buckets = self.version().get("n_buckets", wanted)

    # -- versions ---------------------------------------------------------------------
    def _names(self, folder: str) -> list[str]:
        path = self._hadoop.Path(f"{self.path}/{folder}")
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    def batches(self) -> list[str]:
        """Names of the committed batches, in order."""
        return sorted({name.split("@")[0] for name in self._names("versions") if "@" in name})

    def version(self, batch: str | None = None, before: str | None = None) -> dict:
        """The newest version, that of ``batch``, or the newest of the batches before ``before``."""
        names = [n for n in self._names("versions") if "@" in n]
        if batch is not None:
            names = [n for n in names if n.split("@")[0] == batch]
        if before is not None:
            names = [n for n in names if n.split("@")[0] < before]
        if not names:
            return {"buckets": {}, "added": {}, "note": None}
        stream = self._files.open(self._hadoop.Path(f"{self.path}/versions/{names[-1]}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, batch: str, version: dict) -> None:
        version = version | {"n_buckets": self.n_buckets}
        attempt = sum(n.split("@")[0] == batch for n in self._names("versions"))
        draft = self._hadoop.Path(f"{self.path}/drafts/{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(version), "utf-8"))
        stream.close()
        self._files.mkdirs(self._hadoop.Path(f"{self.path}/versions"))
        self._files.rename(draft, self._hadoop.Path(f"{self.path}/versions/{batch}@{attempt:04d}"))

    # -- rows -------------------------------------------------------------------------
    def _read(self, buckets: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folders in buckets.values() for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets))
        return rows.select(*self.columns, bucket.alias("bucket"))

    def _write(self, rows: DataFrame) -> dict[str, dict[str, list[str]]]:
        """Write ``rows`` into new files by bucket and value of the column ``rows``; their folders by both.

        A large bucket is written by several tasks, so no task grows with the table.
        A single bucket is written as its rows lie: there is nothing to bring together.
        """
        folder = uuid.uuid4().hex
        if self.n_buckets > 1:
            rows = rows.hint("rebalance", F.col("bucket"))
        rows.write.partitionBy("rows", "bucket").parquet(f"{self.path}/data/{folder}")
        written = {}
        for value in self._names(f"data/{folder}"):
            for name in self._names(f"data/{folder}/{value}") if "=" in value else []:
                written.setdefault(value.split("=")[1], {})[name.split("=")[1]] = [f"{folder}/{value}/{name}"]
        return written

    def read(self, before: str | None = None) -> DataFrame:
        """All rows, as of now or as of the batches before ``before``."""
        return self._read(self.version(before=before)["buckets"])

    def added(self, batch: str) -> DataFrame:
        """The rows that ``batch`` wrote: those it inserted, or the merged rows of its keys."""
        return self._read(self.version(batch)["added"])

    def _touched(self, rows: DataFrame) -> list[str]:
        return [str(r["bucket"]) for r in rows.select("bucket").distinct().collect()]

    def insert(self, batch: str, rows: DataFrame) -> DataFrame:
        """Add the rows whose key the table does not hold yet, and return them.  Keys of ``rows`` are unique."""
        old = self.version(before=batch)["buckets"]
        rows = self._in_buckets(rows)
        if old:
            rows = rows.join(self._read(old).select(*self.key), self.key, "left_anti")
        added = self._write(rows.withColumn("rows", F.lit("new"))).get("new", {})
        buckets = old | {b: old.get(b, []) + folders for b, folders in added.items()}
        full = {b: folders for b, folders in buckets.items() if len(folders) > MAX_FILES}
        if full:
            buckets |= self._write(self._in_buckets(self._read(full)).withColumn("rows", F.lit("all")))["all"]
        self._commit(batch, {"buckets": buckets, "added": added, "note": None})
        return self._read(added)

    def merge(self, batch: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None, note: object = None) -> DataFrame:
        """Merge ``rows`` into the rows with the same key, and return the result for those keys.

        ``combine`` turns the old and new rows of some keys, one above the
        other, into one row per key; without it new rows replace old ones.
        ``note`` is kept with the version.
        """
        old = self.version(before=batch)["buckets"]
        changes = self._in_buckets(rows).persist()
        touched = self._touched(changes)
        keys = changes.select(*self.key).distinct()
        current = self._in_buckets(self._read({b: old[b] for b in touched if b in old}))
        merged = changes
        if combine is not None:
            merged = self._in_buckets(combine(current.join(keys, self.key, "left_semi").unionByName(changes)))
        kept = current.join(keys, self.key, "left_anti").withColumn("rows", F.lit("kept"))
        written = self._write(merged.withColumn("rows", F.lit("merged")).unionByName(kept)) if touched else {}
        changes.unpersist()
        added, kept = written.get("merged", {}), written.get("kept", {})
        self._commit(batch, {"buckets": old | {b: kept.get(b, []) + added.get(b, []) for b in touched}, "added": added, "note": note})
        return self._read(added)
