"""Remove byte strings that occur more than once in a corpus.

Texts that may share a long string meet in a shard (see ``windows``). There the
suffixes that begin at their common anchor are sorted. Prefix sums of a
polynomial hash tell in constant time whether two stretches are equal, so a
binary search finds how far two suffixes agree, and a merge sort needs only
logarithmic time for each comparison. The extension to the left is found in the
same way. Every match that a hash reports in a shard is checked byte by byte.
Whole pieces of text with equal 64-bit hashes count as copies and are not
compared.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of, utf8
from tessera.llm.windows import Piece, Search, Units, covered, marked_starts, shared_windows
from tessera.llm.words import BASE, mixed, powers
from tessera.sources.tables import read_table

REPEAT_BYTES = 200
GRAM_BYTES = 32


def byte_units(text: bytes) -> Units:
    """Hashes of all grams of ``GRAM_BYTES`` bytes, by doubling their length."""
    grams = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    width, factor = 1, BASE
    while width < GRAM_BYTES and len(grams) > width:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    return Units(text, mixed(grams) if width == GRAM_BYTES else grams[:0], GRAM_BYTES)


class HashedText:
    """Several texts in one buffer, with constant-time comparison of stretches."""

    def __init__(self, texts: list[bytes]):
        self.bytes = b"".join(texts)
        self.data = np.frombuffer(self.bytes, dtype=np.uint8)
        self._powers = powers(len(self.data) + 1)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * self._powers[:-1]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))

    def equal(self, x: np.ndarray, y: np.ndarray, size: np.ndarray) -> np.ndarray:
        sums, factors = self._sums, self._powers
        return (sums[x + size] - sums[x]) * factors[y] == (sums[y + size] - sums[y]) * factors[x]

    def agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, left: bool = False) -> np.ndarray:
        """How many bytes, up to ``most``, are the same after (or before) x and y."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(x - middle, y - middle, middle) if left else self.equal(x, y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def not_after(self, x, x_end, y, y_end, or_equal) -> np.ndarray:
        """Whether the suffix at x sorts before the one at y (or equals it)."""
        most = np.minimum(x_end - x, y_end - y)
        same = self.agree(x, y, most)
        whole, last = same == most, len(self.data) - 1
        longer = (x_end - x) - (y_end - y)
        differ = self.data[np.minimum(x + same, last)] < self.data[np.minimum(y + same, last)]
        return np.where(whole, (longer < 0) | ((longer == 0) & or_equal), differ)


def sort_suffixes(text: HashedText, start: np.ndarray, end: np.ndarray, first: np.ndarray,
                  size: np.ndarray) -> np.ndarray:
    """Merge sort of the suffixes of each group, all groups at once.

    ``first`` and ``size`` give each suffix the place and length of its group.
    Two sorted runs are merged by finding each suffix's rank in the other run.
    """
    order, width = np.arange(len(start)), 1
    place = np.arange(len(start)) - first
    while width < size.max(initial=0):
        pair, own = place // (2 * width) * (2 * width), place % width
        in_left = place // width % 2 == 0
        other = np.minimum(pair + np.where(in_left, width, 0), size)
        low, high = first + other, first + np.minimum(other + width, size)
        base = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            x, y = order[middle], order[open_]
            before = text.not_after(start[x], end[x], start[y], end[y], ~in_left[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(order)
        merged[first + pair + own + (low - base)] = order
        order, width = merged, 2 * width
    return order


def repeated_windows(pieces: list[Piece], window: int = REPEAT_BYTES) -> list[np.ndarray]:
    """For each piece the windows that another piece with its anchor holds too."""
    text = HashedText([p.text for p in pieces])
    length = np.array([len(p.text) for p in pieces])
    begin = np.cumsum(length) - length
    end, anchor = begin + length, begin + np.array([p.at for p in pieces])
    _, group, size = np.unique([p.anchor for p in pieces], return_inverse=True, return_counts=True)
    new = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    first, size = np.repeat(new, np.diff(new, append=len(group))), size[group]
    order = sort_suffixes(text, anchor, end, first, size)
    begin, end, anchor, group = begin[order], end[order], anchor[order], group[order]

    steps = np.zeros(len(text.data) + 1, dtype=np.int32)
    near = text.agree(anchor[:-1], anchor[1:], np.minimum(end - anchor, np.roll(end - anchor, -1))[:-1])
    right, known, reach = near.copy(), set(), int(length.max()) + 1
    for apart in range(1, int(size.max())):
        if apart > 1:
            right = np.minimum(right[:-1], near[apart - 1:])
        x, y = np.arange(len(order) - apart), np.arange(apart, len(order))
        most = np.minimum(anchor[x] - begin[x], anchor[y] - begin[y])
        may = np.flatnonzero((group[x] == group[y]) & (right + most >= window))
        x, y, after = x[may], y[may], right[may]
        before = text.agree(anchor[x], anchor[y], most[may], left=True)
        long = before + after >= window
        x, y, before, after = x[long], y[long], before[long], after[long]
        for one, other in ((x, y), (y, x)):
            codes = (one * reach + before) * reach + after
            for code, i, j, l, r in zip(*(v.tolist() for v in (codes, one, other, before, after))):
                if code in known:
                    continue  # another partner has shown the same stretch
                a, b = anchor[i], anchor[j]
                if text.bytes[a - l:a + r] == text.bytes[b - l:b + r]:
                    known.add(code)
                else:
                    l = len(os.path.commonprefix([text.bytes[a - l:a][::-1], text.bytes[b - l:b][::-1]]))
                    r = len(os.path.commonprefix([text.bytes[a:a + r], text.bytes[b:b + r]]))
                if l + r >= window:
                    steps[a - l] += 1
                    steps[a + r - window + 1] -= 1
    found = np.cumsum(steps) > 0
    return [np.flatnonzero(found[b:b + n - window + 1]).astype(np.int32)
            for b, n in zip(np.cumsum(length) - length, length)]


SEARCH = Search(REPEAT_BYTES, byte_units, repeated_windows, earlier_only=False, together=1024)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of 200 bytes found elsewhere too.

    Elsewhere is any other place of any document, the same one included; all
    copies are cut. Returns ``doc_id, n_bytes, spans, kept``: the removed runs as
    ``start`` and ``length`` in bytes, and what remains (bytes, as a cut may
    split a character). Null texts count as empty. Rows without a doc_id take
    no part and keep their text; rows that share one are copies like others.
    """
    marks = shared_windows(docs, SEARCH)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("kept", pa.binary())])

    def cut(doc, text, marks):
        if not marks.is_valid:
            return doc, len(text), [], [], text
        gone = covered(marked_starts(SEARCH, byte_units(text), marks), REPEAT_BYTES, len(text))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        return doc, len(text), edges[0::2], edges[1::2] - edges[0::2], kept

    def run(batches):
        rows = (cut(doc.as_py(), text, marks) for batch in batches
                for doc, text, marks in zip(batch.column("doc_id"), utf8(batch.column("text")),
                                            batch.column("marks")))
        yield from batches_of(rows, schema, weight=lambda row: len(row[4]))

    return (texts.join(marks, "doc_id", "left")
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, starts array<bigint>, "
                             "lengths array<bigint>, kept binary")
            .select("doc_id", "n_bytes", F.arrays_zip(F.col("starts").alias("start"),
                                                      F.col("lengths").alias("length")).alias("spans"),
                    "kept"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes does to every document."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
