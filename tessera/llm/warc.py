"""Web archives: writing pages as WARC records and reading them in splits.

Every record is a gzip member of its own. A reader may therefore start at any
byte: it looks for the first bytes of a gzip member, decodes the beginning, and
takes it for a record if that starts like a WARC header. A split owns the
records that begin inside it.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.storage import spread, stored
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

REVISIT_FROM_BYTES = 1000
FILE_BYTES = 256 << 20
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 16
MEMBER = b"\x1f\x8b\x08"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def record(page_id: int | None, url: str | None, html: bytes, digest: str, response: int | None,
           date: str) -> bytes:
    """One page as a compressed record; a revisit names the response it repeats."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = HTTP.format(len(html)).encode()
    block = head if response is not None else head + html
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if response is not None:
        fields |= {"WARC-Refers-To": name(response),
                   "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    tool = zlib.compressobj(6, zlib.DEFLATED, 31)
    return tool.compress(b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + tool.flush()


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` as archives below the shared folder.

    Of pages with equal content of at least 1000 bytes, that with the largest
    page_id is stored as a response; the others become revisits of it. Null
    content counts as empty. Returns ``path, size`` of every file. A repeated
    task writes to new names, and only files of finished tasks are listed.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         content.alias("html"), F.sha1(content).alias("digest"))
    repeated = (pages.where(F.length("html") >= REVISIT_FROM_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    marked = pages.join(repeated, "digest", "left").withColumn(
        "response", F.when(F.col("response") != F.col("page_id"), F.col("response")))
    schema = pa.schema([("path", pa.string()), ("size", pa.int64())])

    def files(batches) -> Iterator[tuple]:
        store, root = FileSystem.from_uri(folder)
        out, size, path = None, 0, ""
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "response"))):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{root}/{path}", compression=None), 0
                data = record(*(value.as_py() for value in row), date)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    yield f"{folder}/{path}", size
                    out = None
        if out is not None:
            out.close()
            yield f"{folder}/{path}", size

    return stored(marked.mapInArrow(lambda batches: batches_of(files(batches), schema),
                                    "path string, size bigint"), "archive-list")


class SplitReader:
    """The records that begin within a range of bytes of one archive."""

    def __init__(self, path: str, start: int, end: int):
        store, name = FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        self._at, self._end = start, end
        self._held, self._offset = b"", start

    def _bytes(self, at: int) -> bytes:
        """What is held from a place on; reads more if that is little."""
        left = self._held[at - self._offset:]
        if len(left) < READ_BYTES // 4:
            left += self._file.read_at(READ_BYTES, at + len(left))
        self._held, self._offset = left, at
        return left

    def __iter__(self) -> Iterator[bytes]:
        with self._file:
            while self._at < self._end:
                data = self._bytes(self._at)
                found = data.find(MEMBER)
                if found:
                    if len(data) < len(MEMBER):
                        return
                    self._at += found if found > 0 else len(data) - len(MEMBER) + 1
                    continue
                member = self._member(data)
                if member is None:
                    self._at += 1
                else:
                    yield member

    def _member(self, data: bytes) -> bytes | None:
        """Decode a member if it is a record, and step behind it."""
        tool, at = zlib.decompressobj(31), self._at
        try:
            parts = [tool.decompress(data, 1024)]
            if not parts[0].startswith(b"WARC/1."):
                return None
            parts.append(tool.decompress(tool.unconsumed_tail))
            at += len(data)
            while not tool.eof:
                data = self._file.read_at(READ_BYTES, at)
                if not data:
                    return None
                parts.append(tool.decompress(data))
                at += len(data)
        except zlib.error:
            return None
        self._at = at - len(tool.unused_data)
        if self._at < at:
            self._held, self._offset = tool.unused_data, self._at
        else:
            self._held, self._offset = b"", at
        return b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """Page, kind, response referred to, digest, length and content of a record.

    The digest of a response is that of the content read; a revisit states the
    digest and length of the content it leaves out.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(i) if (i := fields.get(name, "")[len("<urn:page:"):-1]) else None
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "revisit":
        length = int(http.decode().rpartition("Content-Length: ")[2])
        return number("WARC-Record-ID"), "revisit", number("WARC-Refers-To"), stated, length, None
    digest = sha1(payload).hexdigest()
    if digest != stated:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return number("WARC-Record-ID"), "response", None, digest, len(payload), payload


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives listed as ``path, size``, read in splits."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint")))
    splits = spread(files.where("size > 0").select("path", starts.alias("start")), "path", "start")

    def run(batches):
        rows = (parse_record(data) for batch in batches
                for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist())
                for data in SplitReader(path, start, start + split_bytes))
        yield from batches_of(rows, schema, weight=lambda row: len(row[5] or b""))

    return splits.mapInArrow(run, "page_id bigint, record_type string, refers_to bigint, "
                                  "payload_digest string, payload_bytes bigint, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records found in the archives."""
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
