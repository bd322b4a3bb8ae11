"""Web archives: writing pages as WARC records, and reading archives in parallel.

Each record is a gzip member of its own, so an archive can be read from any
point.  A task gets a range of bytes, looks for the start of a gzip member,
makes sure that it decodes to a WARC header, and reads the records that begin
in its range; the last may end beyond it.  A payload that several pages share
is stored once, and the other pages revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.storage import stored
from basketmine.session import new_work_dir

# Bytes of an archive that one task reads.
SPLIT_BYTES = 16 << 20
_BUFFER = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        header.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    header += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark reads a bare path from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), base64.b32encode(bytes.fromhex(row["digest"])).decode(), row["size"], row["refers_to"], date)
                    packer = zlib.compressobj(4, wbits=31)
                    n += out.write(packer.compress(record) + packer.flush())
        yield pa.RecordBatch.from_pylist([{"file": path.rsplit("/", 1)[1], "bytes": n}])

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of rows with equal html of at least ``min_revisit_bytes``, that with the
    largest page_id is a response and the others revisit it.  A null html is
    an empty payload.  Returns the archives that count: file, bytes.  Tasks
    that ran twice leave others, which nothing refers to.
    """
    folder = _qualified(pages.sparkSession, folder)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    ids = pages.select("page_id", "digest", "size")
    shared = ids.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    # Decided on the ids alone, so that a payload with many copies moves no html to one task.
    revisits = ids.join(shared, "digest").where("page_id < refers_to").select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct()
    records = pages.join(revisits, (pages.page_id == revisits._id) & (pages.digest == revisits._digest), "left").drop("_id", "_digest")
    return stored(records.mapInArrow(_write(folder, date), "file string, bytes long"), "archives").where("bytes > 0")


def _members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members of an archive that begin in [start, end)."""
    size, at, buffer = file.size(), start, b""  # buffer holds the bytes from ``at`` on
    aligned = False
    while at < min(end, size):
        if len(buffer) < _BUFFER and at + len(buffer) < size:
            buffer += file.read_at(min(_BUFFER, size - at - len(buffer)), at + len(buffer))
        if not aligned:
            found = buffer.find(_MAGIC)
            if found < 0:  # the last two bytes may begin one
                step = max(1, len(buffer) - 2)
                at, buffer = at + step, buffer[step:]
                continue
            at, buffer = at + found, buffer[found:]
            if at >= end:
                return
            if len(buffer) < _BUFFER and at + len(buffer) < size:
                buffer += file.read_at(min(_BUFFER, size - at - len(buffer)), at + len(buffer))
            try:
                aligned = zlib.decompressobj(31).decompress(buffer, 5) == b"WARC/"
            except zlib.error:
                aligned = False
            if not aligned:
                at, buffer = at + 1, buffer[1:]
                continue
        unpacker, parts, read = zlib.decompressobj(31), [], at
        while True:
            parts.append(unpacker.decompress(buffer))
            read += len(buffer)
            if unpacker.eof or read >= size:
                break
            buffer = file.read_at(min(_BUFFER, size - read), read)
        buffer = unpacker.unused_data
        at = read - len(buffer)
        if not unpacker.eof:
            raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    """Header fields below the first line, with small letters in their names; lines without a colon are left out."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        size, intact = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    else:
        length = _headers(http).get("content-length", "")
        size, intact, payload = int(length) if length.isdigit() else 0, True, None
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": size,
        "intact": intact,
        "payload": payload,
    }


_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, intact boolean"


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (file, bytes) below ``folder``, read by ranges of ``split_bytes``.

    ``intact`` tells whether a response's payload has the digest its header
    names.  Without ``with_payload`` the payloads stay with the readers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for split in batch.to_pylist():
                with store.open_input_file(f"{root}/{split['file']}") as file:
                    rows, held = [], 0
                    for member in _members(file, split["start"], split["start"] + split_bytes):
                        rows.append(_parse(member))
                        held += len(member) if with_payload else 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, arrow)

    text = pa.string()
    arrow = pa.schema([("record_id", text), ("record_type", text), ("url", text), ("refers_to", text), ("payload_digest", text), ("payload_bytes", pa.int64()), ("intact", pa.bool_()), *[("payload", pa.binary())] * with_payload])
    folder = _qualified(archives.sparkSession, folder)
    splits = archives.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    # With their number given, splits stay tasks of their own however small their descriptions are.
    n_splits = max(1, splits.count())
    return splits.repartition(n_splits).mapInArrow(read, _SCHEMA + ", payload binary" * with_payload)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives below the checkpoint folder and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page_id of the response that a revisit stands for).
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    records = read_archives(write_archives(pages, folder), folder, with_payload=False)
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
