"""WARC archives with a two-level capture index.

Captures are written in the order of their index keys: the host name reversed,
then the path. Each task writes compressed records to archive files, and next
to them the index in compressed blocks of a few thousand sorted lines. The
directory keeps only the first key of each block and where block and records
lie. A lookup finds the block by binary search in the directory and reads two
byte ranges; reading everything back takes two ranges for each block as well,
because the records of a block lie side by side.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches, materialise, shared_folder

REVISIT_BYTES = 100  # smaller payloads are always stored
BLOCK_LINES = 2000
BLOCK_BYTES = 8 << 20
FILE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DIRECTORY = "first_key string, last_key string, archive string, start bigint, length bigint, index_start bigint, index_length bigint"
_DIRECTORY_NAMES = ["first_key", "last_key", "archive", "start", "length", "index_start", "index_length"]
CAPTURE = ("page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
           "payload_digest string, refers_to bigint")
_CAPTURE_NAMES = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]


def url_key(url: Column) -> Column:
    """Sort key of an address: host labels from the top domain down, then path and query."""
    parts = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(F.lower(parts), r"\.")), ","), F.lit(")"), rest), F.lit(""))


def plan_records(pages: DataFrame) -> DataFrame:
    """Type of each page's record: of equal payloads, the smallest page id is stored and the others refer to it."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("html"), url_key(F.col("url")).alias("key"),
                        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
                        F.sha2(payload, 256).alias("payload_digest"))
    groups = (rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    groups = materialise(groups, "equal-payloads")  # its size is known now: if small, the pages stay where they are
    original = F.when(F.col("original") != F.coalesce("page_id", F.col("original") + 1), F.col("original"))
    return (rows.join(groups, "payload_digest", "left").withColumn("refers_to", original)
            .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("original", "copies"))


def _record(row: dict) -> bytes:
    """One compressed record; revisits have headers only."""
    stored = row["refers_to"] is None
    page = "" if row["page_id"] is None else row["page_id"]
    url = "" if row["url"] is None else "".join(row["url"].split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if stored else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"WARC-Payload-Length: {row['payload_bytes']}"]
    if not stored:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (row["html"] or "").encode()
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> dict:
    """Headers, and the payload of a stored page, of one decompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    fields["payload"] = body.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return fields


def _page(value: str | None) -> int | None:
    number = value.removeprefix("<urn:page:").removesuffix(">") if value else ""
    return int(number) if number else None


class _ArchiveWriter:
    """Writes one archive file, and its index beside it, block by block."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        self.archive, self.index = system.open_output_stream(path, compression=None), system.open_output_stream(path + ".cdx")
        self.size = self.start = self.index_size = 0
        self.lines: list[str] = []

    def add(self, row: dict) -> tuple | None:
        data = _record(row)
        self.archive.write(data)
        self.lines.append(json.dumps([row["key"], row["page_id"], self.size - self.start, len(data)], ensure_ascii=False))
        self.size += len(data)
        return self.close_block() if len(self.lines) >= BLOCK_LINES or self.size - self.start >= BLOCK_BYTES else None

    def close_block(self) -> tuple | None:
        if not self.lines:
            return None
        block = zlib.compress("\n".join(self.lines).encode())
        self.index.write(block)
        entry = (json.loads(self.lines[0])[0], json.loads(self.lines[-1])[0], self.path, self.start,
                 self.size - self.start, self.index_size, len(block))
        self.index_size, self.start, self.lines = self.index_size + len(block), self.size, []
        return entry

    def close(self) -> None:
        self.archive.close()
        self.index.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; returns the directory.

    ``folder`` must be an address that all executors reach, such as
    ``hdfs://``, ``s3://`` or a shared ``file://``. A null page is stored as
    an empty one. Rows that repeat the id of a stored page are stored too. An
    empty table gives an empty directory. Other columns are not read.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, entries = None, []
        for batch in batches:
            for row in batch.to_pylist():
                writer = writer or _ArchiveWriter(folder)
                entries.append(writer.add(row))
                if writer.size >= FILE_BYTES:
                    entries.append(writer.close_block())
                    writer = writer.close()
        if writer:
            entries.append(writer.close_block())
            writer.close()
        if entries := [e for e in entries if e]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], names=_DIRECTORY_NAMES)

    records = plan_records(pages)
    order = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialise(map_batches(order, task, DIRECTORY), "capture-directory")


def _read(address: str, start: int, length: int) -> bytes:
    system, path = fs.FileSystem.from_uri(address)
    with system.open_input_file(path) as file:
        return file.read_at(length, start)


def _captures(block: dict, key: str | None = None) -> Iterator[tuple]:
    """Captures of one index block, all of them or those with ``key``."""
    data = zlib.decompress(_read(block["archive"] + ".cdx", block["index_start"], block["index_length"]))
    lines = [json.loads(line) for line in data.decode().split("\n")]
    if key is not None:
        lines = lines[bisect_left(lines, key, key=lambda x: x[0]):bisect_right(lines, key, key=lambda x: x[0])]
    if not lines:
        return
    first = lines[0][2]
    records = _read(block["archive"], block["start"] + first, lines[-1][2] + lines[-1][3] - first)
    for _, _, start, length in lines:
        fields = parse_record(zlib.decompress(records[start - first:start - first + length], 31))
        yield (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], fields["payload"],
               int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
               _page(fields.get("WARC-Refers-To")))


def _capture_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_CAPTURE_NAMES)


def read_archives(directory: DataFrame) -> DataFrame:
    """Every capture that the directory leads to; revisits have no payload, only its length and digest."""
    def task(batches):
        for batch in batches:
            for block in batch.to_pylist():
                rows = []
                for capture in _captures(block):
                    rows.append(capture)
                    if len(rows) == 200:
                        yield _capture_batch(rows)
                        rows = []
                if rows:
                    yield _capture_batch(rows)

    return map_batches(directory, task, CAPTURE)


def look_up(directory: DataFrame, urls: list[str]) -> DataFrame:
    """Captures of the given addresses, all captures of each.

    The directory stays distributed: each task searches its own entries for
    the blocks that can hold an address, reads the index of these blocks and
    then only the wanted part of their records.
    """
    spark = directory.sparkSession
    asked = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = sorted({row[0] for row in asked.select(url_key(F.col("url"))).collect()})

    def task(batches):
        for batch in batches:
            blocks = sorted(batch.to_pylist(), key=lambda b: (b["first_key"], b["last_key"]))
            firsts, lasts = [b["first_key"] for b in blocks], [b["last_key"] for b in blocks]
            for key in keys:
                for block in blocks[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    if found := list(_captures(block, key)):
                        yield _capture_batch(found)

    return map_batches(directory, task, CAPTURE)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in shared storage and read them all back."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "archives")))
