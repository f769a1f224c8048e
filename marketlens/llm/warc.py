"""A Spark data source for WARC web archives: ``spark.read.format("warc")`` and back.

Reading plans one partition per archive file. Filters on the record type and on the header
columns are pushed into the reader, which parses a record's headers first and decodes the
payload only of records that pass. Files written here also carry each compressed record's
length, so that the reader jumps over an unwanted payload instead of inflating it.

Writing makes one gzip member per record. Tasks write under hidden names; the commit moves
their files into place, so a lost or repeated task leaves nothing behind in the result.

Paths are opened through Arrow's file systems (local or mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
    WriterCommitMessage,
)

READ_SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary")
# Columns that are known once a record's headers are parsed, and the headers they come from.
HEADER_OF = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
             "refers_to": "warc-refers-to"}
BATCH_BYTES = 16 << 20
HEAD_BYTES = 4096


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to ``spark`` and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    """Options: ``path``; for reading ``payload`` (``false`` leaves every payload null and undecoded);
    for writing ``max_file_bytes`` (a task starts a new file beyond it, 512 MB by default).

    Rows to write have record_id, record_type, target_uri, refers_to (strings) and payload (binary).
    A ``revisit`` row brings its payload for the digest and the length; only its headers are stored.
    A null payload counts as empty. Line breaks in header values are percent-encoded.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"], int(self.options.get("max_file_bytes", 512 << 20)))


# Reading

@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset | None, bool]] = []  # header, allowed values, must be null

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            header = HEADER_OF.get(f.attribute[0]) if len(getattr(f, "attribute", ())) == 1 else None
            if header and isinstance(f, EqualTo):
                self.wanted.append((header, frozenset([f.value]), False))
            elif header and isinstance(f, In):
                self.wanted.append((header, frozenset(f.value), False))
            elif header and isinstance(f, (IsNotNull, IsNull)):
                self.wanted.append((header, None, isinstance(f, IsNull)))
            else:
                yield f  # Spark applies it

    def partitions(self) -> list[ArchiveFile]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True)) if fs.get_file_info(root).type == pafs.FileType.Directory else [fs.get_file_info(root)]
        hidden = lambda p: any(x[:1] in "_." for x in p[len(root):].split("/") if x)
        return [ArchiveFile(f.path) for f in found if f.type == pafs.FileType.File
                and f.path.endswith((".warc", ".warc.gz")) and not hidden(f.path)]

    def _passes(self, headers: dict[str, str]) -> bool:
        for header, allowed, null in self.wanted:
            value = headers.get(header)
            if null != (value is None) or (allowed is not None and value not in allowed):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string())
                            for c in (x.split()[0] for x in READ_SCHEMA.split(", "))])
        rows, held = [], 0
        with io.BufferedReader(fs.open_input_file(partition.path), 1 << 20) as f:
            for row in _records(f, partition.path.endswith(".gz"), self._passes, self.payload):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _records(f: io.BufferedReader, zipped: bool, passes, payload: bool) -> Iterator[dict]:
    while True:
        record = _Member(f) if zipped else _Plain(f)
        head = record.start()
        if not head:
            return
        while b"\r\n\r\n" not in head and record.more():
            head = record.data
        top, _, rest = head.partition(b"\r\n\r\n")
        headers = _headers(top)
        length = int(headers.get("content-length", 0))
        record.ends(len(top) + 4 + length)
        if passes(headers):
            yield _row(headers, record, len(top) + 4, length, payload)
        record.skip()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _row(headers: dict, record, start: int, length: int, payload: bool) -> dict:
    kind, http, offset = headers.get("warc-type"), {}, start
    if headers.get("content-type", "").startswith("application/http"):
        while (end := record.data.find(b"\r\n\r\n", start)) < 0 and record.more():
            pass
        http, offset = _headers(record.data[start:end]), end + 4
    size = int(http.get("content-length", 0)) if kind == "revisit" else start + length - offset
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    body = None
    if payload and kind != "revisit":
        while len(record.data) < start + length and record.more():
            pass
        body = bytes(record.data[offset:start + length])
        if digest not in (None, found := sha1_base32(body)):
            raise ValueError(f"the payload of record {headers.get('warc-record-id')} does not match its digest")
        digest = found
    return {"record_type": kind, "payload_digest": digest, "payload_bytes": size, "payload": body,
            **{c: headers.get(h) for c, h in HEADER_OF.items()}}


class _Plain:
    """A record in an uncompressed archive; ``data`` is what has been read of it so far."""

    def __init__(self, f: io.BufferedReader):
        self.f, self.at, self.data, self.end = f, f.tell(), bytearray(), None

    def start(self) -> bytes:
        while (blank := self.f.read(1)) in (b"\r", b"\n"):
            self.at += 1
        self.data = bytearray(blank + self.f.read(HEAD_BYTES - 1) if blank else b"")
        return self.data

    def more(self) -> bool:
        step = self.f.read(max(HEAD_BYTES, (self.end or 0) - len(self.data)))
        self.data += step
        return bool(step)

    def ends(self, length: int) -> None:
        self.end = length

    def skip(self) -> None:
        self.f.seek(self.at + self.end)


class _Member:
    """A record in its own gzip member."""

    def __init__(self, f: io.BufferedReader):
        self.f, self.at, self.data, self.end = f, f.tell(), bytearray(), None
        self.zip, self.size = zlib.decompressobj(31), None

    def start(self) -> bytes:
        head = self.f.read(20)
        if len(head) == 20 and head[3] == 4 and head[12:14] == b"WL":
            self.size = struct.unpack("<I", head[16:20])[0]
        self.data += self.zip.decompress(head, HEAD_BYTES)
        self.more()
        return self.data

    def more(self) -> bool:
        before = len(self.data)
        want = max(HEAD_BYTES, (self.end or 0) - before)
        while len(self.data) == before and not self.zip.eof:
            step = self.zip.unconsumed_tail or self.f.read(HEAD_BYTES if want <= HEAD_BYTES else 1 << 16)
            if not step:
                return False
            self.data += self.zip.decompress(step, want)
        return len(self.data) > before

    def ends(self, length: int) -> None:
        self.end = length

    def skip(self) -> None:
        if self.size:
            self.f.seek(self.at + self.size)
            return
        while not self.zip.eof:  # a foreign file: only inflating shows where the member ends
            step = self.zip.unconsumed_tail or self.f.read(1 << 16)
            if not step:
                return
            self.zip.decompress(step, 1 << 20)
        self.f.seek(-len(self.zip.unused_data), io.SEEK_CUR)


# Writing

@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, max_file_bytes: int):
        self.path, self.max_file_bytes = path, max_file_bytes
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        done, out = WrittenFiles(), None
        try:
            for batch in iterator:
                columns = [batch.column(c) for c in ("record_id", "record_type", "target_uri", "refers_to", "payload")]
                for row in zip(*columns):
                    if out is None or out.tell() > self.max_file_bytes:
                        if out is not None:
                            out.close()
                        done.names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = fs.open_output_stream(f"{root}/_{done.names[-1]}", compression=None)
                    out.write(member(self.record(*[x.as_py() for x in row])))
        finally:
            if out is not None:
                out.close()
        return done

    def record(self, record_id: str, kind: str, uri: str | None, refers_to: str | None, payload: bytes | None) -> bytes:
        payload = payload or b""
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        block = http if kind == "revisit" else http + payload
        headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": self.date, "WARC-Target-URI": uri,
                   "WARC-Refers-To": refers_to, "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
        if kind == "revisit":
            headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
        lines = [f"{k}: {v.replace('\r', '%0D').replace('\n', '%0A')}" for k, v in headers.items() if v is not None]
        return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            fs.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            fs.delete_file(f"{root}/_{name}")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes) -> bytes:
    """``record`` as a gzip member whose extra field ``WL`` holds the member's length."""
    z = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = z.compress(record) + z.flush()
    head = struct.pack("<4sIBBH2sHI", b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"WL", 4, 20 + len(packed) + 8)
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
