"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.chunks import ChunkCache
from tessera.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# English endings, letters, digits, other visible characters (each with the
# blank before it), then white space that no word follows.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SHOWN = [range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)]


def shown_bytes() -> dict[str, int]:
    """The characters that vocabulary files write for bytes.

    Visible Latin-1 characters stand for themselves, all other bytes in
    ascending order for the characters from code point 256 on.
    """
    visible = {b for span in SHOWN for b in span}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary file of a byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of, model = shown_bytes(), spec["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if len(self.special) != 1:
            raise ValueError("a vocabulary with one special token is expected")
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()
                        if token not in self.special}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self._of_byte = [ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._cache = ChunkCache(self._pack, *next(iter(self.special.items())))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self._cache(text)

    def encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed token ids of many texts, in order."""
        return self._cache.each(texts)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.strings.__getitem__, numbers)).decode("utf-8", "replace")

    def _pack(self, chunks: list[str]):
        for chunk in chunks:
            ids = [i for part in SPLIT.findall(chunk) for i in self.merge(part.encode())]
            yield np.array(ids, dtype="<u4").tobytes()

    def merge(self, part: bytes) -> list[int]:
        """Join the symbols of one word, lowest merge rank first, then leftmost."""
        symbols: list[int | None] = [self._of_byte[b] for b in part]
        size, merges = len(symbols), self._merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if pair in merges]
        heapify(queue)
        while queue:
            _, joined, at, pair = heappop(queue)
            right = after[at]
            if right >= size or (symbols[at], symbols[right]) != pair:
                continue  # one of the two has been joined to something else
            symbols[at], symbols[right] = joined, None
            after[at] = follower = after[right]
            if follower < size:
                before[follower] = at
            for left, other in ((before[at], at), (at, follower)):
                if left >= 0 and other < size:
                    pair = symbols[left], symbols[other]
                    if pair in merges:
                        heappush(queue, (*merges[pair], left, pair))
        return [s for s in symbols if s is not None]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id, ids, decoded``: the ids packed as little-endian unsigned
    32-bit integers. A null text counts as empty and has no ids. The vocabulary
    file must lie under the same path on every executor.
    """
    path = vocabulary or vocabulary_path()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def run(batches):
        tool = codec(path)
        rows = ((doc.as_py(), ids, tool.decode(ids)) for batch in batches for doc, ids in
                zip(batch.column("doc_id"), tool.encode_each(text.as_py() or "" for text in batch.column("text"))))
        yield from batches_of(rows, schema, weight=lambda row: 2 * len(row[1]))

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, ids binary, decoded string"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the decoded text."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
