"""Find the windows of fixed length that documents share.

Comparing every window would move the text many times over. Instead, each
window is assigned to its anchor, the short gram in it with the least hash.
Equal windows have equal anchors, so only anchors that occur more than once
need a closer look, and neighbouring windows with one anchor travel as one
piece of text:

1. count the anchors of all documents and keep the repeated ones;
2. cut the pieces around these and count equal pieces by their hashes;
3. where one anchor has several different pieces, compare one copy of each
   within the anchor's shard;
4. carry the outcome back to every document that holds the piece.

Copies are counted, never gathered, so a text that a third of all documents
repeat is one row per task in step 2. An anchor with very many different pieces
is not compared in one shard: its windows are compared by their own hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import FLUSH_BYTES, batches_of, utf8
from tessera.llm.storage import passing, stored
from tessera.llm.words import UNBASE, mixed, powers

STARTS_AT_ONCE = 1 << 20
SHARD_BYTES = 4 << 20
ANCHORS_AT_ONCE = 1 << 20
LOW = np.uint64((1 << 32) - 1)
# One window of a piece; ``window`` is the hash of its text.
WINDOW = np.dtype([("anchor", "<i8"), ("window", "<i8"), ("home", "<i8"), ("content", "<i8"), ("place", "<i4")])


@dataclass
class Units:
    """A text as a row of units (bytes, or a list of words) and the hashes of its grams."""

    text: bytes | list[bytes]
    grams: np.ndarray
    gram_units: int

    def cut(self, first: int, units: int) -> bytes:
        part = self.text[first:first + units]
        return part if isinstance(part, bytes) else b" ".join(part)


@dataclass
class Piece:
    """Neighbouring windows with one anchor, ``at`` units after the first start."""

    anchor: int
    content: int
    home: int
    at: int
    text: bytes


@dataclass
class Search:
    """What to look for.

    ``read`` turns a text into units. ``compare`` gets the different pieces of
    some anchors, neighbours sharing an anchor, and yields for each piece the
    windows that other pieces repeat. With ``earlier_only``, a window counts as
    repeated only if it occurs in a document with a smaller doc_id. ``together``
    is the most pieces with one anchor that ``compare`` gets.
    """

    window: int
    read: Callable[[bytes], Units]
    compare: Callable[[list[Piece]], Iterable[np.ndarray]]
    earlier_only: bool
    together: int

    def segments(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, first window, number of windows and anchor place of each piece."""
        span = self.window - units.gram_units + 1
        found = []
        for at in range(0, len(units.grams) - span + 1, STARTS_AT_ONCE):
            grams = units.grams[at:at + STARTS_AT_ONCE + span - 1]
            least = _sliding_least((grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), span)
            first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            place = (least[first] & LOW).astype(np.int64)
            found.append((grams[place].view(np.int64), first + at,
                          np.diff(first, append=len(least)), place - first))
        if not found:
            return (np.zeros(0, np.int64),) * 4
        return tuple(np.concatenate(part) for part in zip(*found))

    def contents(self, units: Units, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Hashes of whole pieces, made of the hashes of their grams."""
        size = len(units.grams)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(units.grams * powers(size), out=sums[1:])
        end = first + count + self.window - units.gram_units
        return mixed((sums[end] - sums[first]) * powers(size, UNBASE)[first]).view(np.int64)


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - span + width], values[span - width:]) if width < span else values


def shared_windows(docs: DataFrame, search: Search) -> DataFrame:
    """``doc_id, marks`` for every document with repeated windows.

    ``marks`` lists pieces by ``anchor`` and ``content`` hash with the places of
    their repeated windows, or null where all are; ``marked_starts`` reads it.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .where("doc_id is not null")
    with passing(docs.sparkSession) as keep:
        pieces, kinds, apart = _rivals(texts, search, keep)
        compared = _compared(apart.where(F.col("rivals") <= search.together), search) \
            .unionByName(_counted(apart.where(F.col("rivals") > search.together), search))
        outcome = kinds.join(compared, ["anchor", "content"], "left") \
            .where(F.col("places").isNotNull() | (F.col("n") > 1))
        every = F.col("doc_id") > F.col("home") if search.earlier_only else F.col("n") > 1
        held = pieces.join(outcome, ["anchor", "content"]).where(every | F.col("places").isNotNull())
        mark = F.struct("anchor", "content", F.when(~every, F.col("places")).alias("places"))
        return stored(held.groupBy("doc_id").agg(F.collect_set(mark).alias("marks")), "marks")


def _rivals(texts: DataFrame, search: Search,
            keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Who holds which piece around a repeated anchor; how often each piece
    occurs; and one copy of each piece whose anchor has others too (more only
    where rows share a doc_id, which changes no outcome)."""
    wanted = _repeated_anchors(texts, search).groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors"))
    cut = keep(_pieces(texts.join(wanted, "doc_id"), search), "pieces")
    kinds = keep(cut.groupBy("anchor", "content")
                 .agg(F.sum("n").alias("n"), F.min("doc_id").alias("home")), "kinds")
    rivals = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals")).where("rivals > 1")
    apart = cut.join(kinds.drop("n").join(rivals, "anchor"), ["anchor", "content"]) \
        .where("doc_id = home").select("anchor", "content", "home", "at", "text", "rivals")
    return cut.select("doc_id", "anchor", "content"), kinds, keep(apart, "rivals")


def _repeated_anchors(texts: DataFrame, search: Search) -> DataFrame:
    """``doc_id, anchors``: the anchors of each document that others have too,
    packed as 64-bit integers, in any number of rows.

    Tasks send packed anchors to the shuffle partition that counts them. Of the
    documents that one task holds at a time, the first two with an anchor ask
    whether it is repeated; the others know. So an anchor that a third of all
    documents share reaches its partition in few copies.
    """
    slices = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("slice", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()),
                        ("anchors", pa.binary())])
    answers = pa.schema([("doc_id", pa.int64()), ("anchors", pa.binary())])

    def own_anchors(text: bytes) -> np.ndarray:
        anchors, count = np.unique(search.segments(search.read(text))[0], return_counts=True)
        return anchors if search.earlier_only else np.repeat(anchors, np.minimum(count, 2))

    def questions(docs: np.ndarray, anchors: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(anchors, kind="stable")
        ask = np.zeros(len(anchors), dtype=bool)
        ask[order] = np.concatenate(([True, True], anchors[order][2:] != anchors[order][:-2]))[:len(order)]
        for doc, own in _by_key(docs[~ask], anchors[~ask]):
            yield doc % slices, True, np.int64(doc).tobytes(), own.tobytes()
        docs, anchors = docs[ask], anchors[ask]
        # Anchors are low in their upper bits, which choose them; the lower are even.
        part = (anchors.view(np.uint64) & LOW).astype(np.int64) % slices
        for (at, own), (_, holders) in zip(_by_key(part, anchors), _by_key(part, docs)):
            yield at, False, holders.tobytes(), own.tobytes()

    def asked(batches):
        def rows():
            docs, held, size = [], [], 0
            for batch in batches:
                for doc, text in zip(batch.column("doc_id"), utf8(batch.column("text"))):
                    held.append(own_anchors(text))
                    docs.append(np.full(len(held[-1]), doc.as_py()))
                    size += len(held[-1])
                    if size >= ANCHORS_AT_ONCE:
                        yield from questions(np.concatenate(docs), np.concatenate(held))
                        docs, held, size = [], [], 0
            if size:
                yield from questions(np.concatenate(docs), np.concatenate(held))
        yield from batches_of(rows(), schema, weight=lambda row: len(row[2]) + len(row[3]))

    def answered(batches):
        def rows():
            docs, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for batch in batches:
                for known, doc, own in zip(*(batch.column(c).to_pylist() for c in ("known", "docs", "anchors"))):
                    if known:
                        yield int(np.frombuffer(doc, np.int64)[0]), own
                    else:
                        docs.append(np.frombuffer(doc, np.int64))
                        held.append(np.frombuffer(own, np.int64))
            docs, anchors = np.concatenate(docs), np.concatenate(held)
            order = np.argsort(anchors)
            docs, anchors = docs[order], anchors[order]
            same = np.concatenate(([False], anchors[1:] == anchors[:-1], [False]))
            repeated = same[1:len(anchors) + 1] | same[:len(anchors)]
            for doc, own in _by_key(docs[repeated], anchors[repeated]):
                yield doc, own.tobytes()
        yield from batches_of(rows(), answers, weight=lambda row: len(row[1]))

    return (texts.mapInArrow(asked, "slice int, known boolean, docs binary, anchors binary")
            .repartitionById(slices, "slice")
            .mapInArrow(answered, "doc_id bigint, anchors binary"))


def _by_key(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each key, in their order."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    edges = np.flatnonzero(np.diff(keys)) + 1
    if len(keys):
        yield from zip(keys[np.concatenate(([0], edges))].tolist(), np.split(values, edges))


def _pieces(texts: DataFrame, search: Search) -> DataFrame:
    """The different pieces of each document around the anchors wanted of it."""
    schema = pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("content", pa.int64()),
                        ("n", pa.int32()), ("at", pa.int32()), ("text", pa.binary())])

    def cut(doc: int, text: bytes, wanted: np.ndarray) -> tuple:
        units = search.read(text)
        segments = search.segments(units)
        near = np.isin(segments[0], wanted)
        anchor, first, count, at = (part[near] for part in segments)
        content = search.contents(units, first, count)
        _, own, number = np.unique(anchor ^ content, return_index=True, return_counts=True)
        size = count[own] + search.window - 1
        return (np.full(len(own), doc), anchor[own], content[own], number.astype(np.int32),
                at[own].astype(np.int32), list(map(units.cut, first[own].tolist(), size.tolist())))

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        *numbers, texts = zip(*held)
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, map(np.concatenate, numbers)), pa.array(chain.from_iterable(texts), pa.binary())],
            schema=schema)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for doc, text, wanted in zip(batch.column("doc_id"), utf8(batch.column("text")),
                                         batch.column("anchors")):
                held.append(cut(doc.as_py(), text, np.frombuffer(b"".join(wanted.as_py()), np.int64)))
                size += sum(map(len, held[-1][-1]))
                if size >= FLUSH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        if held:
            yield batch_of(held)

    return texts.mapInArrow(
        run, "doc_id bigint, anchor bigint, content bigint, n int, at int, text binary")


def _compared(apart: DataFrame, search: Search) -> DataFrame:
    """Compare the different pieces of each anchor, in shards of whole anchors."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()),
                        ("places", pa.list_(pa.int32()))])

    def pieces(batches):
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in
                             ("anchor", "content", "home", "at", "text"))):
                yield Piece(*row)

    def run(batches):
        def rows():
            for shard in _shards(pieces(batches)):
                for piece, places in zip(shard, search.compare(shard), strict=True):
                    if len(places):
                        yield piece.anchor, piece.content, places
        yield from batches_of(rows(), schema)

    return (apart.select("anchor", "content", "home", "at", "text").repartition("anchor")
            .sortWithinPartitions("anchor", "home", "content")
            .mapInArrow(run, "anchor bigint, content bigint, places array<int>"))


def _shards(pieces: Iterator[Piece]) -> Iterator[list[Piece]]:
    held, size = [], 0
    for _, group in groupby(pieces, key=lambda p: p.anchor):
        group = list(group)
        held += group
        size += sum(len(p.text) for p in group)
        if size >= SHARD_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _counted(apart: DataFrame, search: Search) -> DataFrame:
    """Compare the windows of anchors with very many different pieces by hash.

    Windows travel packed to the shuffle partition that compares them, as anchors
    do in ``_repeated_anchors``: of equal windows that a task holds at a time, it
    sends on only those that may decide about others or are still undecided.
    """
    slices = int(apart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("slice", pa.int32()), ("known", pa.bool_()), ("windows", pa.binary())])
    answers = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("places", pa.list_(pa.int32()))])

    def windows(anchor: int, content: int, home: int, text: bytes) -> np.ndarray:
        units = search.read(text)
        places = np.arange(len(units.grams) + units.gram_units - search.window)
        found = np.empty(len(places), dtype=WINDOW)
        found["anchor"], found["content"], found["home"], found["place"] = anchor, content, home, places
        found["window"] = search.contents(units, places, np.ones_like(places))
        return found

    def asked(batches):
        def rows():
            held, size = [], 0
            for batch in batches:
                for piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "home", "text"))):
                    held.append(windows(*piece))
                    size += len(held[-1])
                    if size >= ANCHORS_AT_ONCE:
                        yield from questions(np.concatenate(held))
                        held, size = [], 0
            if size:
                yield from questions(np.concatenate(held))
        yield from batches_of(rows(), schema, weight=lambda row: len(row[2]))

    def questions(found: np.ndarray) -> Iterator[tuple]:
        found, _, decided = _equal_windows(found, search.earlier_only)
        for known, field in ((True, "content"), (False, "window")):
            part = found[decided == known]
            for at, own in _by_key((part[field].view(np.uint64) % np.uint64(slices)).astype(np.int64), part):
                yield at, known, own.tobytes()

    def answered(batches):
        def rows():
            held = [np.zeros(0, WINDOW)]
            for batch in batches:
                for known, packed in zip(*(batch.column(c).to_pylist() for c in ("known", "windows"))):
                    own = np.frombuffer(packed, WINDOW)
                    if known:
                        yield from by_piece(own)
                    else:
                        held.append(own)
            found, repeated, _ = _equal_windows(np.concatenate(held), search.earlier_only)
            yield from by_piece(found[repeated])
        yield from batches_of(rows(), answers, weight=lambda row: 4 * len(row[2]))

    def by_piece(found: np.ndarray) -> Iterator[tuple]:
        for _, own in _by_key(found["anchor"] ^ found["content"], found):
            yield int(own["anchor"][0]), int(own["content"][0]), own["place"]

    return (apart.select("anchor", "content", "home", "text")
            .mapInArrow(asked, "slice int, known boolean, windows binary")
            .repartitionById(slices, "slice")
            .mapInArrow(answered, "anchor bigint, content bigint, places array<int>")
            .groupBy("anchor", "content").agg(F.flatten(F.collect_list("places")).alias("places")))


def _equal_windows(found: np.ndarray, earlier_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows sorted, which of them others repeat, and which of those
    no other window needs to hear of."""
    found = found[np.lexsort((found["home"], found["window"], found["anchor"]))]
    same = (found["anchor"][1:] == found["anchor"][:-1]) & (found["window"][1:] == found["window"][:-1])
    new = np.concatenate(([True], ~same))[:len(found)]
    rank = np.arange(len(found))
    first = np.maximum.accumulate(np.where(new, rank, 0))
    if earlier_only:
        later = found["home"] > found["home"][first]
        return found, later, later
    return found, ~new | np.concatenate((same, [False]))[:len(found)], rank - first >= 2


def marked_starts(search: Search, units: Units, marks: pa.ListScalar) -> np.ndarray:
    """The starts, in units, of a document's repeated windows."""
    anchor, first, count, _ = search.segments(units)
    marked, places = marks.values, marks.values.field("places")
    keys = marked.field("anchor").to_numpy() ^ marked.field("content").to_numpy()
    order = np.argsort(keys)
    own = anchor ^ search.contents(units, first, count)
    mark = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)]
    hit = keys[mark] == own
    whole = hit & places.is_null().to_numpy(zero_copy_only=False)[mark]
    found = [np.flatnonzero(np.repeat(whole, count))]  # the pieces' windows are all the text's
    for i in np.flatnonzero(hit & ~whole).tolist():
        found.append(first[i] + places[int(mark[i])].values.to_numpy())
    return np.concatenate(found)


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window with one of the starts."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0
