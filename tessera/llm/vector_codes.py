"""Compress vectors to a few bytes: product quantisation with trees on both sides.

Vectors become whole numbers and are cut into parts; each part is replaced by the
number of the nearest entry of a small codebook. Codebooks are found by Lloyd's
method: assign every part to its nearest entry, then move each entry to the mean of
its parts.

Parts lie in a tree of boxes, and so do the entries. For a box of parts and a box of
entries, the least and greatest possible distances show which entries cannot be the
nearest to any part in the box. Where one entry remains, the whole box goes to it by
its stored sum. Only parts in the last boxes are compared one by one, in whole numbers,
so the result equals that of comparing every part with every entry.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Parts in the smallest boxes, at least.
LEAF = 16


@dataclass
class PartTree:
    """The parts of some vectors at one position, in boxes that halve from level to level.

    Box b has the boxes 2b and 2b + 1 below it; the first is number 1. ``order`` has
    each part's vector; ``low``, ``high``, ``total`` and ``size`` are by box.
    """
    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    size: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> PartTree:
        """Halve the parts along their widest side until boxes hold few."""
        order, n = np.arange(len(points), dtype=np.int32), len(points)
        depth = max(0, (n // LEAF).bit_length() - 1)
        for level in range(depth):
            for a, middle, b in zip(*(edges(n, level + 1)[i:][::2] for i in range(3))):
                own = points[order[a:b]]
                side = own[:, np.argmax(own.max(0) - own.min(0))]
                order[a:b] = order[a:b][np.argpartition(side, middle - a)]
        points = points[order]
        low, high, total, size = ([None] for _ in range(4))
        for level in range(depth + 1):
            starts = edges(n, level)[:-1]
            low.extend(np.minimum.reduceat(points, starts))
            high.extend(np.maximum.reduceat(points, starts))
            total.extend(np.add.reduceat(points, starts, dtype=np.int64))
            size.extend(np.diff(edges(n, level)))
        low[0], high[0], total[0], size[0] = low[1], high[1], total[1], 0
        return cls(order, points, *(np.array(x) for x in (low, high, total, size)))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PartTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def range_of(self, box: int) -> slice:
        """The places of a box's parts in ``points``."""
        level = int(box).bit_length() - 1
        first, n = int(box) - (1 << level), len(self.points)
        return slice(n * first >> level, n * (first + 1) >> level)


def edges(n: int, level: int) -> np.ndarray:
    """Where the boxes of a level begin, and the end of the last."""
    return np.arange((1 << level) + 1, dtype=np.int64) * n >> level


@dataclass
class EntryTree:
    """Codebook entries in boxes; a box holds one ``entry``, or two boxes (``below``)."""
    low: np.ndarray
    high: np.ndarray
    entry: np.ndarray
    below: np.ndarray

    @classmethod
    def build(cls, entries: np.ndarray) -> EntryTree:
        boxes: list = []

        def add(own: np.ndarray) -> int:
            number, values = len(boxes), entries[own]
            boxes.append([values.min(0), values.max(0), own[0] if len(own) == 1 else -1, (number, number)])
            if len(own) > 1:
                own = own[np.argsort(values[:, np.argmax(np.ptp(values, axis=0))], kind="stable")]
                boxes[number][3] = add(own[:len(own) // 2]), add(own[len(own) // 2:])
            return number

        add(np.arange(len(entries)))
        return cls(*(np.array(column) for column in zip(*boxes)))


def assign(tree: PartTree, entries: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Find the nearest entry of every part; ties go to the first entry.

    Returns (box, entry) for boxes assigned as a whole, and places in ``points`` with
    the entries of the parts compared one by one.
    """
    books, last = EntryTree.build(entries), len(tree.low) // 2
    whole, maybe = [], np.zeros((len(tree.low), len(entries)), dtype=bool)
    box, other = np.ones(1, np.int64), np.zeros(1, np.int64)
    while len(box):
        low, high, own_low, own_high = books.low[other], books.high[other], tree.low[box], tree.high[box]
        apart = np.maximum(np.maximum(low - own_high, own_low - high), 0).astype(np.int64)
        across = np.maximum(high - own_low, own_high - low).astype(np.int64)
        reach = np.full(len(tree.low), np.iinfo(np.int64).max)
        np.minimum.at(reach, box, (across * across).sum(1))
        near = (apart * apart).sum(1) <= reach[box]
        box, other = box[near], other[near]
        single = books.entry[other] >= 0
        sole = single & (np.bincount(box)[box] == 1)
        whole.extend(zip(box[sole], books.entry[other[sole]]))
        open_ = np.bincount(box, weights=~single, minlength=len(tree.low))[box] > 0
        done = ~sole & ~open_ & (box >= last)
        maybe[box[done], books.entry[other[done]]] = True
        box, other = box[~sole & ~done], other[~sole & ~done]
        # Open both boxes of a pair; a last box stays, and so does a single entry.
        box, other = (np.concatenate(x) for x in ((box, box), books.below[other].T))
        split = box < last
        box, other = (np.concatenate(x) for x in ((box[~split], box[split] * 2, box[split] * 2 + 1),
                                                  (other[~split], other[split], other[split])))
        pairs = np.unique(box * len(books.entry) + other)
        box, other = np.divmod(pairs, len(books.entry))
    return whole, *_one_by_one(tree, entries, maybe, last)


def _one_by_one(tree: PartTree, entries: np.ndarray, maybe: np.ndarray, last: int):
    boxes = np.arange(last, len(tree.low))
    uncertain = np.repeat(maybe[boxes], tree.size[boxes], axis=0)
    places = np.flatnonzero(uncertain.any(1))
    uncertain, points = uncertain[places], tree.points[places].astype(np.int64)
    best, nearest = np.full(len(places), np.iinfo(np.int64).max), np.zeros(len(places), np.int64)
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(uncertain[:, number])
        distance = ((points[rows] - entry) ** 2).sum(1)
        closer = distance < best[rows]
        best[rows[closer]], nearest[rows[closer]] = distance[closer], number
    return places, nearest


def whole_numbers(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as whole numbers: each component times 4096, rounded down."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    width = len(values) // max(1, len(column))
    if (np.diff(column.offsets.to_numpy()) != width).any() or width % parts or not width:
        raise ValueError(f"vectors need one common length that {parts} parts divide")
    # Squared distances between two parts then fit into 64 bits.
    if np.abs(values).max(initial=0) ** 2 * 4 * width >= 2 ** 62:
        raise ValueError("components are too large for exact distances")
    return values.astype(np.int32).reshape(len(column), width)


def _blocks(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Trees over the parts of some thousand vectors each, with the vectors' other columns."""
    def build(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = whole_numbers(batch.column(1), parts)
                trees = [PartTree.build(part).to_bytes() for part in np.split(values, parts, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    rows = vectors.select(F.struct(*[F.col(c) for c in vectors.columns if c != vector]).alias("rows"), vector)
    kind = rows.schema["rows"].dataType.simpleString()
    return stored(rows.mapInArrow(build, f"rows array<{kind}>, trees array<binary>"), "vector_trees")


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: entries at the means of the parts nearest to them; unused ones stay."""
    parts, entries, width = books.shape

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        # The last component counts the parts.
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for own, book, data in zip(sums, books, trees):
                    tree = PartTree.from_bytes(data.as_py())
                    whole, places, nearest = assign(tree, book)
                    for box, entry in whole:
                        own[entry, :width] += tree.total[box]
                        own[entry, width] += tree.size[box]
                    np.add.at(own[:, :width], nearest, tree.points[places])
                    own[:, width] += np.bincount(nearest, minlength=entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    # As many numbers as the codebooks have, whatever the number of vectors.
    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for place, total in (blocks.select("trees").mapInArrow(add_up, "place bigint, total bigint")
                         .groupBy("place").agg(F.sum("total")).collect()):
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks that they refer to.

    Returns the columns of ``vectors`` but the vector itself, with ``code`` (two hex
    digits for each part) and ``error`` (squared distance to the entries, in whole
    numbers), and the entries by part. Codebooks begin as the parts of the vectors with
    the smallest keys; of fewer vectors they have fewer entries. Vectors that are null or
    hold a component that is null or not finite are left out. Columns named ``code`` or
    ``error`` are replaced. Vectors of different lengths are an error.
    """
    kept = vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))) \
        .select(*[c for c in vectors.columns if c not in ("code", "error")])
    first = kept.orderBy(F.asc_nulls_last(key), vector).limit(entries).select(vector).toArrow().column(0)
    start = whole_numbers(first.combine_chunks(), parts) if len(first) else np.zeros((0, parts), np.int32)
    books = np.stack(np.split(start, parts, axis=1)).astype(np.int64)
    blocks = _blocks(kept, vector, parts)
    for _ in range(rounds if len(first) else 0):
        books = _moved(blocks, books)

    def encode(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), batch.column(1)):
                codes = np.zeros((len(rows.values), parts), dtype=np.uint8)
                errors = np.zeros(len(rows.values), dtype=np.int64)
                for part, (book, data) in enumerate(zip(books, trees)):
                    tree = PartTree.from_bytes(data.as_py())
                    whole, places, nearest = assign(tree, book)
                    chosen = np.zeros(len(tree.points), dtype=np.int64)
                    chosen[places] = nearest
                    for box, entry in whole:
                        chosen[tree.range_of(box)] = entry
                    codes[tree.order, part] = chosen
                    errors[tree.order] += ((tree.points - book[chosen]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)],
                    ["row", "code", "error"])

    kind = blocks.schema["rows"].dataType.elementType.simpleString()
    coded = blocks.mapInArrow(encode, f"row {kind}, code string, error bigint")
    return coded.select("row.*", "code", "error"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all with its label.

    Null labels are one label. Repeated rows get equal codes. Every row has the digest
    of the codebooks. An empty table gives no rows.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress(vectors)
    coded = stored(coded, "vector_codes")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, coded.label.eqNullSafe(labels["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
