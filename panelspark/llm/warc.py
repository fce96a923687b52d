"""Writes web pages to WARC archives and reads chosen records back through an index.

Every record is a gzip member of its own. While archives are written, each
record's file, offset, length, URL and payload digest go to an index. A read
starts from index rows: they are sorted by position, neighbouring records are
fetched with one request, and nothing else of the archives is touched. A page
whose payload was stored before becomes a short revisit record.

The folder must be one that all executors reach, in any file system that
``pyarrow.fs`` opens by its URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import output_path
from panelspark.sources.sinks import write_parquet

INDEX_TYPE = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD_TYPE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
# Records at most this far apart are fetched together, in requests of at most this size (or one record).
GAP_BYTES = 64_000
REQUEST_BYTES = 8_000_000
# Packed bytes that one task reads back, on average.
TASK_BYTES = 8_000_000
# Payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 0
PAGE_URN = "urn:page:"


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, now: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": now,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URN}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record. The payload's size and digest are measured for a response and as stated for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields.get(name, "").strip("<>").removeprefix(PAGE_URN)
    number = lambda name: int(page(name)) if page(name) else None
    record = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "revisit":
        stated = int(http.decode().rpartition("Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return record | {"refers_to": number("WARC-Refers-To"), "payload_bytes": stated, "payload_digest": digest, "payload": None}
    digest = base32_sha1(hashlib.sha1(payload).digest())
    return record | {"refers_to": None, "payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def with_first_copies(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``payload``, its ``digest`` and, for a page whose payload a smaller ``page_id`` has, that page as ``refers_to``.

    Only ids and digests are grouped; the pages themselves are dealt out by
    ``page_id``, so a payload that a third of them share does not meet in one task.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    keys = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    copies = keys.join(first, "digest").where("page_id > refers_to").distinct()
    # One id may stand on several payloads, so copies are told by both.
    return pages.join(copies, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes one archive per partition into ``folder/archives`` and returns the index, stored in ``folder/index``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null ``html`` counts as
    empty, other columns are ignored and every row gets a record, also if ids are
    repeated. Only files of
    finished tasks get into the index. What a lost task has written stays
    unused.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/archives")
        name, offset, now = f"{uuid.uuid4().hex}.warc.gz", 0, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        first = next(batches, None)
        if first is None:
            return
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while first is not None:
                index = []
                for row in first.to_pylist():
                    digest = base32_sha1(row["digest"])
                    record = build_record(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], now)
                    packed = gzip.compress(record, 3, mtime=0)
                    out.write(packed)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    index.append((name, offset, len(packed), row["url"], digest, row["page_id"], kind))
                    offset += len(packed)
                columns = zip(*index, strict=True)
                names = [part.split()[0] for part in INDEX_TYPE.split(", ")]
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, index_types(), strict=True)], names)
                first = next(batches, None)

    return write_parquet(with_first_copies(pages, min_revisit_bytes).mapInArrow(write, INDEX_TYPE), f"{folder}/index")


def index_types() -> list[pa.DataType]:
    return [pa.string() if part.endswith("string") else pa.int64() for part in INDEX_TYPE.split(", ")]


def read_ranges(rows: Iterator[dict], folder: str) -> Iterator[bytes]:
    """The packed records of index rows sorted by file and offset; neighbours are fetched with one request."""
    store, path = fs.FileSystem.from_uri(f"{folder}/archives")

    def fetch(group: list[dict]) -> Iterator[bytes]:
        start = group[0]["offset"]
        with store.open_input_file(f"{path}/{group[0]['file']}") as file:
            data = file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
        return (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in group)

    group: list[dict] = []
    for row in rows:
        if group:
            end = group[-1]["offset"] + group[-1]["length"]
            near = row["file"] == group[0]["file"] and row["offset"] - end <= GAP_BYTES
            if not near or row["offset"] + row["length"] - group[0]["offset"] > REQUEST_BYTES:
                yield from fetch(group)
                group = []
        group.append(row)
    if group:
        yield from fetch(group)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that ``index``, any selection of index rows, points to. No rows give no records."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORD_TYPE.split(", "))])
        records, size = [], 0
        for packed in read_ranges((row for batch in batches for row in batch.to_pylist()), folder):
            records.append(parse_record(gzip.decompress(packed)))
            size += len(records[-1]["payload"] or b"") + 100
            if size > REQUEST_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, schema)

    places = index.select("file", "offset", "length")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    places = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD_TYPE)


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what each record holds."""
    folder = output_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
