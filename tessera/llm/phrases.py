"""Remove passages that an earlier document already holds.

Texts that may share a passage meet in a shard (see ``windows``). A shard first
confirms which windows of 13 words recur, compiles these into an Aho-Corasick
automaton over words, and runs all its texts through the automaton to find
every occurrence.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of, utf8
from tessera.llm.windows import Piece, Search, Units, covered, marked_starts, shared_windows
from tessera.llm.words import mixed, powers
from tessera.sources.tables import read_table

PASSAGE_WORDS = 13
GRAM_WORDS = 3


def word_units(text: bytes) -> Units:
    """Words parted by ASCII white space, and hashes of ``GRAM_WORDS`` neighbours."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    factors = powers(GRAM_WORDS + 1)
    count = max(0, len(words) - GRAM_WORDS + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM_WORDS):
        grams += hashes[i:i + count] * factors[i + 1]
    return Units(words, mixed(grams), GRAM_WORDS)


def earlier_passages(pieces: list[Piece]) -> list[np.ndarray]:
    """For each piece the windows that a piece of an earlier document holds too."""
    number: dict[bytes, int] = {}
    texts = [tuple(number.setdefault(w, len(number)) for w in p.text.split()) for p in pieces]
    first: dict[tuple, int] = {}
    recurring = set()
    for piece, words in zip(pieces, texts):
        for i in range(len(words) - PASSAGE_WORDS + 1):
            passage = words[i:i + PASSAGE_WORDS]
            home = first.setdefault(passage, piece.home)
            if home != piece.home:
                recurring.add(passage)
                first[passage] = min(home, piece.home)
    if not recurring:
        return [np.zeros(0, np.int32)] * len(pieces)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for passage in recurring:
        automaton.add_word(passage, first[passage])
    automaton.make_automaton()
    return [np.array([end - PASSAGE_WORDS + 1 for end, home in automaton.iter(words)
                      if home < piece.home], dtype=np.int32)
            for piece, words in zip(pieces, texts)]


SEARCH = Search(PASSAGE_WORDS, word_units, earlier_passages, earlier_only=True, together=20_000)


def _cut(text: bytes, marks: pa.ListScalar) -> tuple[int, int, str]:
    """Number of words, how many of them go, and those that remain, joined by blanks."""
    if not marks.is_valid:
        words = text.split()
        return len(words), 0, b" ".join(words).decode()
    units = word_units(text)
    words = units.text
    gone = covered(marked_starts(SEARCH, units, marks), PASSAGE_WORDS, len(words))
    return len(words), int(gone.sum()), b" ".join(compress(words, (~gone).tolist())).decode()


def without_known_passages(docs: DataFrame) -> DataFrame:
    """Cut every word in a window of 13 words that a smaller doc_id also holds.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` holds the
    remaining words joined by blanks. Null texts have no words. Rows without a
    doc_id take no part and keep their words; rows that share one count as one
    document.
    """
    marks = shared_windows(docs, SEARCH)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept", pa.string())])

    def run(batches):
        rows = ((doc.as_py(), *_cut(text, marks)) for batch in batches
                for doc, text, marks in zip(batch.column("doc_id"), utf8(batch.column("text")),
                                            batch.column("marks")))
        yield from batches_of(rows, schema, weight=lambda row: len(row[3]))

    return (texts.join(marks, "doc_id", "left")
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def cut_known_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with known passages cut from ``text``, and ``n_chars`` to match.

    Documents that are cut to nothing go; all others keep their other columns.
    Rows without a doc_id stay as they are.
    """
    marks = shared_windows(docs, SEARCH).select(F.col("doc_id").alias("_doc"), F.col("marks").alias("_marks"))
    names = docs.columns

    def run(batches):
        for batch in batches:
            cuts = [_cut(text, marks) for text, marks in zip(utf8(batch.column("text")), batch.column("_marks"))]
            columns = {n: batch.column(n) for n in names}
            changed = pa.array([removed > 0 for _, removed, _ in cuts], pa.bool_())
            kept = pa.array([text for _, _, text in cuts], pa.string())
            columns["text"] = pc.if_else(changed, kept, columns["text"].cast(pa.string()))
            if "n_chars" in columns:
                own = columns["n_chars"]
                columns["n_chars"] = pc.if_else(changed, pc.utf8_length(kept).cast(own.type), own)
            emptied = pc.and_(changed, pc.equal(kept, ""))
            yield pa.RecordBatch.from_pydict(columns).filter(pc.invert(emptied))

    return docs.join(marks, docs["doc_id"] == marks["_doc"], "left").drop("_doc").mapInArrow(run, docs.schema)


def known_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of earlier documents does to every document."""
    cut = without_known_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))
