"""Token ids of a corpus in compressed files that can be searched as they are.

A file holds a wavelet matrix: one row of bits for each binary digit of the ids,
highest first. After each row, ids with a 0 move in front of those with a 1 and
keep their order. With the number of ones before every block of bits at hand,
a token, the count of a token in a range, and its k-th occurrence are each found
in one step per row.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.bpe import vocabulary_path
from tessera.llm.column_ids import encoder
from tessera.llm.storage import spread, stored
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

FILE_TOKENS = 2_000_000
BLOCK_BYTES = 64
END_ID = 0
MAGIC = b"WAVELET1"


class WaveletMatrix:
    """Access to the ids of one file without unpacking them."""

    def __init__(self, size: int, rows: np.ndarray, zeros: list[int]):
        self.size, self.zeros, self._rows = size, zeros, rows
        ones = np.bitwise_count(rows).reshape(len(zeros), -1, BLOCK_BYTES).sum(axis=2, dtype=np.int64)
        self._before = np.concatenate((np.zeros((len(zeros), 1), np.int64), ones.cumsum(axis=1)), axis=1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        width = -(-len(ids) // (8 * BLOCK_BYTES)) * BLOCK_BYTES
        rows, zeros = np.zeros((digits, width), dtype=np.uint8), []
        for row, digit in enumerate(reversed(range(digits))):
            ones = ids & ids.dtype.type(1 << digit) != 0
            packed = np.packbits(ones)
            rows[row, :len(packed)] = packed
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[ones]))
        return cls(len(ids), rows, zeros)

    def to_bytes(self) -> bytes:
        head = json.dumps({"size": self.size, "zeros": self.zeros}).encode()
        return MAGIC + len(head).to_bytes(4, "little") + head + self._rows.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:8] != MAGIC:
            raise ValueError("this is no file of token ids")
        start = 12 + int.from_bytes(data[8:12], "little")
        head = json.loads(data[12:start])
        rows = np.frombuffer(data, dtype=np.uint8, offset=start).reshape(len(head["zeros"]), -1)
        return cls(head["size"], rows, head["zeros"])

    def _ones(self, row: int, at: int) -> int:
        """Ones among the first ``at`` bits of a row."""
        block, rest = divmod(at, 8 * BLOCK_BYTES)
        bits = self._rows[row, block * BLOCK_BYTES:block * BLOCK_BYTES + (rest + 7) // 8]
        return int(self._before[row, block]) + int(np.unpackbits(bits)[:rest].sum())

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for row, zeros in enumerate(self.zeros):
            bit = int(self._rows[row, at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(row, at)
            at = zeros + ones if bit else at - ones
            token = 2 * token + bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last order keeps the occurrences of a token in a range."""
        if token >> len(self.zeros):
            return 0, 0
        for row, zeros in enumerate(self.zeros):
            ones = self._ones(row, start), self._ones(row, end)
            if token >> (len(self.zeros) - 1 - row) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token from ``start`` up to ``end``."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, k: int) -> int:
        """Place of the k-th occurrence of a token, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for row in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - row) & 1
            at = self._select(row, at - self.zeros[row] if one else at, one)
        return at

    def _select(self, row: int, k: int, one: int) -> int:
        """Place of the k-th bit of a kind in a row."""
        before = self._before[row]
        counts = before if one else np.arange(len(before)) * 8 * BLOCK_BYTES - before
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self._rows[row, block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES])
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(bits == one)[k - int(counts[block])])

    def tokens(self) -> np.ndarray:
        """All ids in their first order, by undoing the moves from the last row up."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for row in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self._rows[row], count=self.size).view(bool)
            zeros, moved = self.zeros[row], np.empty_like(ids)
            moved[~ones] = ids[:zeros]
            moved[ones] = ids[zeros:] | ids.dtype.type(1 << (len(self.zeros) - 1 - row))
            ids = moved
        return ids


def write_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all texts, each followed by id 0, in ascending doc_id.

    Returns ``doc_id, path, first, n_tokens, start``: the file, the place in it where
    each document's ids start, and how many ids all documents before it have. Null
    texts count as empty, and rows with the same doc_id follow each other in any
    order. Files hold whole documents. A repeated task writes to new names, and only
    files of finished tasks are listed.
    """
    path = vocabulary or vocabulary_path()
    folder = new_work_dir(docs.sparkSession, "tokens")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    schema = pa.schema([("doc_id", pa.int64()), ("path", pa.string()), ("first", pa.int64()),
                        ("n_tokens", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def write(held: list[tuple[int, bytes]], before: int) -> Iterator[tuple]:
        store, root = FileSystem.from_uri(folder)
        name, first = f"{uuid.uuid4().hex}.tokens", 0
        ids = np.frombuffer(b"".join(ids for _, ids in held), dtype="<u4")
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(WaveletMatrix.build(ids).to_bytes())
        for doc, ids in held:
            yield doc, f"{folder}/{name}", first, len(ids) // 4, TaskContext.get().partitionId(), before + first
            first += len(ids) // 4

    def rows(batches) -> Iterator[tuple]:
        encode, held, size, before = encoder(path), [], 0, 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id"), encode(batch.column("text"))):
                held.append((doc.as_py(), ids + end))
                size += len(held[-1][1]) // 4
                if size >= FILE_TOKENS:
                    yield from write(held, before)
                    held, size, before = [], 0, before + size
        if held:
            yield from write(held, before)

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    places = stored(ordered.mapInArrow(lambda batches: batches_of(rows(batches), schema),
                                       "doc_id bigint, path string, first bigint, n_tokens bigint, "
                                       "part int, place bigint"), "token-places")
    # Parts are in the order of doc_id, and there are only as many as tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = places.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return places.join(F.broadcast(before), "part").select(
        "doc_id", "path", "first", "n_tokens", (F.col("before") + F.col("place")).alias("start"))


def read_tokens(places: DataFrame) -> DataFrame:
    """``doc_id, path, start, ids`` of all documents listed; ids are packed as
    little-endian unsigned 32-bit integers. Each file is read once."""
    schema = pa.schema([("doc_id", pa.int64()), ("path", pa.string()), ("start", pa.int64()),
                        ("ids", pa.binary())])

    def rows(batches) -> Iterator[tuple]:
        for batch in batches:
            for path, docs in zip(batch.column("path").to_pylist(), batch.column("docs")):
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = WaveletMatrix.from_bytes(file.read()).tokens()
                for doc in docs.as_py():
                    own = ids[doc["first"]:doc["first"] + doc["n_tokens"]]
                    yield doc["doc_id"], path, doc["start"], own.astype("<u4").tobytes()

    return (spread(places, "path").groupBy("path")
            .agg(F.collect_list(F.struct("doc_id", "first", "n_tokens", "start")).alias("docs"))
            .mapInArrow(lambda batches: batches_of(rows(batches), schema, weight=lambda row: len(row[3])),
                        "doc_id bigint, path string, start bigint, ids binary"))


def token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and check each one's place and content."""
    return read_tokens(write_tokens(read_table(spark, tables_dir, "documents"))).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
