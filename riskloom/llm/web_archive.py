"""Web archives packed in ZIP files: writing, and reading records by range.

An archive holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj``, both stored without further compression, so a reader
needs only the ZIP directory, the index and the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of neighbouring records that are read at once, and that one task reads in all.
RANGE_BYTES = TASK_BYTES = 4 << 20


class Member(NamedTuple):
    name: str
    header_offset: int
    size: int
    stored: bool


def members(file: BinaryIO, size: int) -> list[Member]:
    """The ZIP or ZIP64 central directory of a file of ``size`` bytes."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size: at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, own = struct.unpack_from("<HH", extra)
            if tag == 1:  # holds only the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
            extra = extra[4 + own:]
        found.append(Member(name, offset, packed, method == 0))
        at += 46 + name_size + extra_size + note_size
    return found


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed, so its parts cannot be read by range")
    file.seek(member.header_offset + 26)
    return member.header_offset + 30 + sum(struct.unpack("<HH", file.read(4)))


class _Sink:
    """A file that only takes bytes, as remote stores offer."""

    def __init__(self, file):
        self.write, self.flush = file.write, file.flush


def _record(row: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    name = lambda key: f"<urn:page:{'' if key is None else quote(key, safe='')}>"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(row["id"]), "WARC-Date": date,
              "WARC-Target-URI": quote(row["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": name(row["refers_to"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, key: str, url: str, payload: str, target: str, least_bytes: int = 0) -> DataFrame:
    """Write one archive per task below ``target``, a folder that all executors share, and list them.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest key holds the payload and the others refer to it; rows
    that share that smallest key all hold it. A null payload is empty, and a
    row without a key refers to one that has a key. The list (``path``,
    ``records``, ``bytes``) names the files of finished tasks only: what a lost
    or repeated task leaves behind is never read.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("sha1", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    shared = F.col("payload_bytes") >= least_bytes
    first = rows.where(shared).groupBy("sha1").agg(F.min("key").alias("first"))
    records = rows.join(first, "sha1", "left").select(
        F.col("key").cast("string").alias("id"), "url", "payload", "sha1", "payload_bytes",
        F.when(shared & ~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to")) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        if (batch := next(batches, None)) is None:
            return
        store, folder = fs.FileSystem.from_uri(target)
        name, date = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz", f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        store.create_dir(folder)
        index, offset = [], 0
        with store.open_output_stream(f"{folder}/{name}") as file, zipfile.ZipFile(_Sink(file), "w") as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    for row in batch.to_pylist():
                        member = _record(row, date)
                        data.write(member)
                        index.append((row["url"] or "", offset, len(member)))
                        offset += len(member)
                    batch = next(batches, None)
            with archive.open(INDEX, "w", force_zip64=True) as lines:
                for address, at, length in sorted(index):
                    entry = {"url": address, "filename": DATA.rpartition("/")[2], "offset": at, "length": length}
                    lines.write(f"{quote(address)} {date.translate({45: '', 58: '', 84: '', 90: ''})} {json.dumps(entry)}\n".encode())
        yield pa.RecordBatch.from_arrays([pa.array([f"{target}/{name}"]), pa.array([len(index)], pa.int64()), pa.array([offset], pa.int64())],
                                         names=["path", "records", "bytes"])

    listed = scratch_path(pages.sparkSession, "archive-list")
    records.mapInArrow(write, "path string, records long, bytes long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives (``path``, ``bytes``), read by range and without unpacking the ZIP files.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``
    and ``payload_digest`` of the full payload, and ``payload`` (null for
    revisits). A payload that does not match its digest is an error.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                known = {member.name: member for member in members(file, file.size())}
                file.seek(data_offset(file, known[INDEX]))
                entries = [json.loads(line.split(b" ", 2)[2]) for line in file.read(known[INDEX].size).splitlines()]
                begin = data_offset(file, known[DATA])
            start, lengths = begin, []
            for length in (e["length"] for e in sorted(entries, key=lambda e: e["offset"])):
                if lengths and sum(lengths) + length > RANGE_BYTES or len(lengths) == 4096:
                    yield _range(path, start, lengths)
                    start, lengths = start + sum(lengths), []
                lengths.append(length)
            yield _range(path, start, lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["start"])
                data = file.read(sum(row["lengths"]))
            records, at = [], 0
            for length in row["lengths"]:
                records.append(_parse(gzip.decompress(data[at:at + length])))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema=_RECORD)

    ranges = archives.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")
    # A range is a short row but long work, so tasks are counted by the bytes to read.
    tasks = -(-(archives.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES) or 1
    return ranges.repartition(tasks).mapInArrow(read, "id string, url string, record_type string, refers_to string, "
                                                     "payload_bytes long, payload_digest string, payload binary")


_RECORD = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _range(path: str, start: int, lengths: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start], pa.int64()), pa.array([lengths], pa.list_(pa.int64()))],
                                      names=["path", "start", "lengths"])


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    key = lambda name: unquote(fields[name][len("<urn:page:"):-1]) or None if name in fields else None
    digest, revisit = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"id": key("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]), "record_type": fields["WARC-Type"],
            "refers_to": key("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "payload": None if revisit else payload}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, read these back and list their records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(pages, "page_id", "url", "html", scratch_path(spark, "web-archives"))
    key = pages.schema["page_id"].dataType
    return read_archives(archives).select(F.col("id").cast(key).alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", F.col("refers_to").cast(key).alias("refers_to"))
