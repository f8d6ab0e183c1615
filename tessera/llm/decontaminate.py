"""Find benchmark passages in training documents with spaced seeds.

A seed compares some words of a short span and ignores the others, so a
replaced word between them does not hide the passage. The seeds of documents and
benchmark are joined by hash, and every hit is verified word by word around it:

1. hash the seeds of all benchmark items and mark them in a filter of fixed size;
2. in one pass over the documents, cut out the pieces whose seeds the filter lets by;
3. join the seeds of these pieces with those of the items;
4. lay piece and item side by side at each hit and count the words alike.

The filter saves the join most seeds of clean text. It decides nothing: with a larger
benchmark it lets more by, and the join sorts them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of, utf8
from tessera.llm.storage import passing, stored
from tessera.llm.words import mixed, powers, word_hashes
from tessera.sources.tables import read_table

MASKS = ("11101011", "110100111", "1011001101")
WINDOW_WORDS = 13
LEAST_ALIKE = 0.8
# Size of the filter, of which every task holds a copy (8 MiB). It is half full at some
# eight million benchmark words.
FILTER_BITS = 26
# Long stretches of hits are cut into pieces that begin within so many words.
PIECE_WORDS = 4096
# Letters and digits stay, A-Z in lower case; other ASCII characters part words.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each position where the mask fits into the text."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factors = powers(len(mask) + 1)
    total = np.full(count, int(mask, 2) * 2 + 1, dtype=np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1":
            total += words[i:i + count] * factors[i + 1]
    return mixed(total)


@cache
def masks_for(count: int) -> tuple[str, ...]:
    """The masks that find an item of so many words.

    An item shorter than the window is compared as a whole. Its words are dealt
    into two groups more than words may be replaced, and each mask ignores as
    many groups as that, so one of them ignores every replaced word.
    """
    if count >= WINDOW_WORDS:
        return MASKS
    replaced = sum(count - n >= LEAST_ALIKE * count for n in range(1, count))
    return tuple("".join("0" if i % (replaced + 2) in ignored else "1" for i in range(count))
                 for ignored in combinations(range(replaced + 2), replaced) if count)


def _words(column: pa.Array) -> Iterator[np.ndarray]:
    return (word_hashes(text.translate(FOLD))[2] for text in utf8(column))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("item_id", pa.int64()), ("length", pa.int32()), ("item_words", pa.binary())])
    yield from batches_of(((item.as_py(), len(words), words.tobytes()) for batch in batches
                           for item, words in zip(batch.column("item_id"), _words(batch.column("text")))),
                          schema, lambda row: len(row[2]))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of each seed of the items."""
    for batch in batches:
        for item, data in zip(batch.column("item"), batch.column("item_words")):
            words = np.frombuffer(data.as_py(), np.uint64)
            for mask in masks_for(len(words)):
                hashes = seed_hashes(words, mask)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), item.as_py(), np.int64)),
                     pa.array(np.arange(len(hashes), dtype=np.int32))], ["hash", "item", "item_place"])


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Two marked bits for each seed hash, in words of 64 bits."""
    bits = seeds.select(F.explode(F.array(F.shiftrightunsigned("hash", 64 - FILTER_BITS),
                                          F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1))).alias("bit"))
    rows = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("marks")).toArrow()
    marks = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    marks[rows["at"].to_numpy()] = rows["marks"].to_numpy().view(np.uint64)
    return marks


def _passing(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where the filter holds both bits of a hash."""
    def marked(bits):
        return (marks[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
    at = np.flatnonzero(marked(hashes >> np.uint64(64 - FILTER_BITS)))
    return at[marked(hashes[at] & np.uint64((1 << FILTER_BITS) - 1))]


def pieces_of(words: np.ndarray, masks: list[str], marks: np.ndarray) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The parts of a text around seeds that pass the filter, with the seeds' hashes and places.

    Each part holds all windows around its seeds, so it can be judged by itself.
    """
    found = []
    for mask in masks:
        hashes = seed_hashes(words, mask)
        at = _passing(hashes, marks)
        found.append((at, hashes[at], np.maximum(at + len(mask) - WINDOW_WORDS, 0)))
    at, hashes, starts = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(starts, kind="stable")
    at, hashes, starts = at[order], hashes[order], starts[order]
    ends = np.maximum.accumulate(np.minimum(at + WINDOW_WORDS, len(words)))
    apart = (starts[1:] > ends[:-1]) | (starts[1:] // PIECE_WORDS != starts[:-1] // PIECE_WORDS)
    cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(at)] if len(at) else []
    for low, high in zip(cuts, cuts[1:]):
        first = int(starts[low])
        yield words[first:int(ends[high - 1])].tobytes(), hashes[low:high].view(np.int64), at[low:high] - first


def most_alike(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """The most words alike in one window, and the window's length.

    The item begins at word ``shift`` of the text. A window has ``WINDOW_WORDS``
    neighbouring words, or the whole item if that is shorter.
    """
    span = min(WINDOW_WORDS, len(item))
    start, end = max(0, -shift), min(len(item), len(words) - shift)
    if end - start < span:
        return 0, span
    same = np.cumsum(np.concatenate(([0], item[start:end] == words[start + shift:end + shift])))
    return int((same[span:] - same[:-span]).max()), span


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that agree in at least ``LEAST_ALIKE`` of the places of one window."""
    def rows():
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("doc_id", "item_id", "words", "item_words", "shift"))):
                doc, item, words, item_words, shift = (value.as_py() for value in row)
                alike, span = most_alike(np.frombuffer(words, np.uint64), np.frombuffer(item_words, np.uint64), shift)
                if alike >= LEAST_ALIKE * span:
                    yield doc, item, alike
    yield from batches_of(rows(), pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("words_alike", pa.int64())]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds a passage of.

    Returns ``doc_id, item_id, words_alike`` (the most in one window), one row for each
    pair of ids: rows that repeat an id count together, as do those without one. Words
    are compared without case and punctuation. Null and empty texts, and items without
    words, match nothing.
    """
    with passing(docs.sparkSession) as keep:
        items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            _items, "item_id bigint, length int, item_words binary")
        items = keep(items.where("length > 0").withColumn("item", F.xxhash64("item_id", "item_words")), "benchmark-items")
        seeds = keep(items.select("item", "item_words").mapInArrow(_seeds, "hash bigint, item bigint, item_place int"),
                     "benchmark-seeds")
        lengths = items.select(F.least("length", F.lit(WINDOW_WORDS)).alias("n")).distinct().collect()
        masks = sorted({mask for row in lengths for mask in masks_for(row.n)})
        marks = docs.sparkSession.sparkContext.broadcast(seed_filter(seeds))

        def cut(batches):
            schema = pa.schema([("doc_id", pa.int64()), ("words", pa.binary()), ("hashes", pa.list_(pa.int64())),
                                ("places", pa.list_(pa.int32()))])
            yield from batches_of(((doc.as_py(), *piece) for batch in batches if masks
                                   for doc, words in zip(batch.column("doc_id"), _words(batch.column("text")))
                                   for piece in pieces_of(words, masks, marks.value)), schema, lambda row: len(row[1]))

        pieces = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            cut, "doc_id bigint, words binary, hashes array<bigint>, places array<int>")
        # Equal pieces of one document need one look. Should two keys collide, both pairs are compared.
        pieces = keep(pieces.withColumn("piece", F.xxhash64("doc_id", "words")), "document-pieces")
        hits = pieces.select("piece", F.inline(F.arrays_zip(F.col("hashes").alias("hash"), F.col("places").alias("place"))))
        hits = hits.join(seeds, "hash").select("piece", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
        found = (hits.join(pieces.select("piece", "doc_id", "words"), "piece").join(items, "item")
                 .select("doc_id", "item_id", "words", "item_words", "shift")
                 .mapInArrow(_verified, "doc_id bigint, item_id bigint, words_alike bigint"))
        return stored(found.groupBy("doc_id", "item_id").agg(F.max("words_alike").alias("words_alike")), "benchmark-leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows without a doc_id stay, as a finding cannot name them.
    """
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it is from."""
    return contaminated(read_table(spark, tables_dir, "documents"),
                        read_table(spark, tables_dir, "benchmark"))
