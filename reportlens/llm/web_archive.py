"""Web pages as WARC archives with an index of records, and selective reads through that index.

Every record is a gzip member of its own, so it can be read without the rest
of its file. Tasks write their archive straight to the shared folder and
return one index row per record; an archive counts only through its index
rows, so the leftovers of a lost task are never read. Selected records are
sorted by file and offset, and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
# Records this close in a file are fetched together, up to so many bytes.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
NO_ID = 1 << 64


def record_id(page_id: int | None) -> str:
    """The record's URI, from which ``page_of`` gets the page_id back."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(uri: str) -> int | None:
    number = uuid.UUID(uri.strip("<>")).int
    return None if number == NO_ID else number - (number >> 63 << 64)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record, compressed: an HTTP response, or a revisit that names the record with the payload."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Payload-Length", str(len(payload)))]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", record_id(refers_to))]
        payload = b""
    block = head + payload
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parsed(raw: bytes) -> dict:
    """A record's fields; the digest of a response is taken from its payload anew and must agree."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"])
    kind = fields["WARC-Type"]
    if kind == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers_to = fields.get("WARC-Refers-To")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": refers_to and page_of(refers_to), "html": payload.decode() if kind == "response" else None}


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        files, path = FileSystem.from_uri(file)
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                page_id, url, digest, refers_to = page_id.as_py(), url.as_py(), digest.as_py(), refers_to.as_py()
                data = record(page_id, url, (html.as_py() or "").encode(), digest, refers_to, date)
                out = out or files.open_output_stream(path, compression=None)
                out.write(data)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", file, offset, len(data)))
                offset += len(data)
            if rows:
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) below the new ``folder``; returns the index.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` bytes or more, the one
    with the largest page_id holds the payload as a response and the others
    revisit it. A null html is an empty payload. Rows without page_id are
    responses. Rows that repeat the largest page_id are all responses. Other
    columns are left out. The index lies in ``folder``/index as Parquet.
    """
    spark = pages.sparkSession
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    rows = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_write(folder, date), INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``payload_digest``, ``record_type``, ``file``, ``offset``, ``length``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _read(with_html: bool):
    names = [*(f.split()[0] for f in RECORD.split(", ")), *["html"] * with_html]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        """Records of one file that one read should fetch."""
        now: list[tuple[str, int, int]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file, offset, length = row
                if now and (file != now[0][0] or offset - sum(now[-1][1:]) > GAP_BYTES or offset + length - now[0][1] > READ_BYTES):
                    yield now
                    now = []
                now.append(row)
        if now:
            yield now

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for wanted in ranges(batches):
            files, path = FileSystem.from_uri(wanted[0][0])
            first = wanted[0][1]
            with files.open_input_file(path) as source:
                data = source.read_at(sum(wanted[-1][1:]) - first, first)
            yield pa.RecordBatch.from_pylist([parsed(zlib.decompress(data[at - first : at - first + size], 31)) for _, at, size in wanted], schema)

    return run


def read_records(index: DataFrame, with_html: bool = False) -> DataFrame:
    """The records that the rows of ``index`` point to, read from the archives.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1,
    both of the full payload, also for revisits), ``record_type`` and
    ``refers_to`` (the page_id that a revisit points to), and on request
    ``html``, which is null for revisits.
    """
    ordered = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_read(with_html), RECORD + ", html string" * with_html)
