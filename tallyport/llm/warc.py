"""Web archives (WARC 1.1) as a Spark data source, ``format("warc")``.

Writing gives one gzip member per record. Each notes its own compressed length in the gzip header,
an extra field that other readers pass over. Reading parses a record's headers first; if no filter
on them rejects the record and the payload is asked for, the rest is decompressed, else the reader
jumps to the next member. Archives without that field, and uncompressed ones, are read as well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyport.llm.scratch import scratch_path

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
#: Columns that a record's headers give, and the header of each.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
MEMBER = struct.Struct("<4sIBBH2sHQ")  # gzip header with one extra field: id, its size, compressed length
FIELD = b"SL"
BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves out the payload."""
    payload = row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = row["refers_to"] is not None
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response")]
    uri = "".join((row["target_uri"] or "").split())
    head += [f"WARC-Record-ID: <{row['record_id']}>".encode(), f"WARC-Target-URI: {uri}".encode(),
             f"WARC-Date: {date}".encode(), f"WARC-Payload-Digest: sha1:{payload_digest(payload)}".encode()]
    if revisit:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{row['refers_to']}>".encode()]
    else:
        block += payload
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    record = b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    return (MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, FIELD, 8, len(body)) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


class Member:
    """The bytes of one record, decompressed as far as they are asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.end, self.data, self.unpacker = file, None, b"", None
        start = file.tell()
        magic = file.peek(MEMBER.size)[:MEMBER.size]
        if magic[:2] == b"\x1f\x8b":
            self.unpacker = zlib.decompressobj(31)
            if len(magic) == MEMBER.size and magic[3] == 4 and (known := MEMBER.unpack(magic))[5] == FIELD:
                self.end = start + MEMBER.size + known[7] + 8

    def more(self, size: int = 1 << 14) -> bool:
        if self.unpacker is None:
            piece = self.file.read(size)
        elif self.unpacker.eof:
            return False
        else:
            packed = self.file.read(size)
            if not packed:
                raise ValueError("archive ends within a record")
            piece = self.unpacker.decompress(packed)
            if self.unpacker.eof and self.unpacker.unused_data:
                self.file.seek(-len(self.unpacker.unused_data), 1)
        self.data += piece
        return bool(piece) or self.unpacker is not None

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where the text after ``mark`` begins."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                raise ValueError("archive record without end of headers")
        return at + len(mark)

    def take(self, start: int, size: int) -> bytes:
        parts, have = [self.data], len(self.data)
        while have < start + size:
            self.data = b""
            if not self.more(max(1 << 14, min(start + size - have, 1 << 20))):
                raise ValueError("archive ends within a record")
            parts.append(self.data)
            have += len(self.data)
        self.data = b"".join(parts)
        return self.data[start:start + size]

    def skip(self, size: int) -> None:
        """Move the file to the next record; this one is ``size`` bytes long before compression."""
        if self.end is not None:
            self.file.seek(self.end)
        elif self.unpacker is None:
            self.file.seek(size - len(self.data), 1)
        else:
            while self.more(1 << 16):
                self.data = b""


def headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in text.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, value in pairs}


def read_records(file: io.BufferedReader, wanted: dict[str, set[str]], columns: set[str], verify: bool) -> Iterator[dict]:
    """Records whose header columns have one of the ``wanted`` values, with what ``columns`` names."""
    while file.peek(1):
        member = Member(file)
        body = member.until(b"\r\n\r\n")
        found = headers(member.data[:body])
        row = {column: found.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        length = int(found.get("content-length", 0))
        if all(row[column] in values for column, values in wanted.items()):
            row["payload"], row["payload_length"] = None, None
            start = body
            sized = verify or columns & {"payload", "payload_length"}
            if sized and found.get("content-type", "").startswith("application/http"):
                start = member.until(b"\r\n\r\n", body)
                http = headers(member.data[body:start])
                row["payload_length"] = int(http.get("content-length", length - (start - body)))
            if row["record_type"] != "revisit" and ("payload" in columns or verify):
                row["payload"] = member.take(start, length - (start - body))
                row["payload_length"] = len(row["payload"])
                if verify and row["payload_digest"] not in (None, payload_digest(row["payload"])):
                    raise ValueError(f"payload of {row['record_id']} does not match its digest")
            yield row
        member.skip(body + length + 4)


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, options: dict[str, str]):
        self.path, self.schema = path, schema
        self.verify = options.get("verify", "false").lower() == "true"
        self.size = int(options.get("partitionbytes", 64 << 20))
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality and membership on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values - {None}
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        """Whole files, small ones together up to the partition size."""
        store, path = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True))
                 if f.is_file and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz"))]
        plan, filled = [], self.size
        for file in sorted(files, key=lambda f: f.path):
            if filled + file.size > self.size:
                plan.append(ArchiveFiles([]))
                filled = 0
            plan[-1].paths.append(file.path)
            filled += file.size
        return plan or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema, columns = to_arrow_schema(self.schema), set(self.schema.names)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 18) as file:
                for row in read_records(file, self.wanted, columns, self.verify):
                    rows.append({c: row[c] for c in self.schema.names})
                    size += 200 + len(row["payload"] or b"") * ("payload" in columns)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task attempt writes a hidden file of its own; a successful job makes its files visible."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = fs.FileSystem.from_uri(self.path)
        path = f"{folder}/.{uuid.uuid4().hex}.warc.gz"
        store.create_dir(folder)
        with store.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    for row in batch.slice(start, 256).to_pylist():
                        out.write(record_bytes(row, self.date))
        return WrittenFile(path)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for number, message in enumerate(filter(None, messages)):
            folder, _, name = message.path.rpartition("/")
            store.move(message.path, f"{folder}/part-{number:05}-{name[1:]}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.delete_file(message.path)


class WarcDataSource(DataSource):
    """Options: ``path`` (a local path or a URI that pyarrow knows), ``verify`` to compare payloads
    with their digests, ``partitionBytes`` of archives per task, ``date`` of written records. Give
    ``schema`` a part of SCHEMA to read only that; without ``payload`` none is decompressed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def location(self) -> str:
        path = self.options["path"]
        return path if ":" in path else f"file://{path}"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.location(), schema, {k.lower(): v for k, v in self.options.items()})

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode append")
        return WarcWriter(self.location(), self.options.get("date", "2025-01-01T00:00:00Z"))


def register_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (id, target_uri, payload) as records, ready to be written as an archive.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the smallest id is a
    response and the others refer to it. A null payload is empty. Only ids and digests are compared,
    and payloads are not moved unless Spark finds the list of revisits too large to send around.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    digests = pages.select("id", F.sha1(payload).alias("digest"), F.length(payload).alias("length")).where(
        F.col("length") >= least_bytes)
    firsts = digests.groupBy("digest", "length").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, ["digest", "length"]).where("id != first").select("id", "first")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return pages.join(revisits, "id", "left").select(name("id").alias("record_id"), "target_uri",
                                                     name("first").alias("refers_to"), payload.alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a new archive and read back, every payload checked against its digest."""
    register_warc(spark)
    path = scratch_path(spark, "archive")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    with_revisits(pages).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").option("verify", "true").schema(
        "record_type string, record_id string, refers_to string, payload_digest string, payload_length long").load(path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                          "payload_digest", "record_type", page("refers_to").alias("refers_to"))
