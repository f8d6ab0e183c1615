"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints that differ in at most three of 64 bits are linked. A key is one
exact 16-bit block of the fingerprint and the index of a Golay codeword near
23 of the other bits. Three differing bits leave one of the four blocks
untouched, and of the two halves of the remaining 48 bits one has at most one
of them. The (23, 12) Golay code is perfect: each word has one nearest codeword,
and the codewords nearest to a word and to its one-bit neighbours number six
at most. So one side of the join has one key for each block and half, the other
side up to six, and every pair within three bits meets.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import utf8
from tessera.llm.components import components
from tessera.sources.tables import read_table

SEED = 42
MAX_BITS = 3
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENT = (1 << 23) - 1
BLOCKS, HALVES = 4, 2
HASHED_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Shingles count as often as they occur; a text of fewer words is one
    shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([tuple(words)])
    else:
        shingles = zip(*(islice(words, i, None) for i in range(shingle_words)))
    ones, total = np.zeros(64, dtype=np.int64), 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    while hashes := [digest(join(s), SEED) for s in islice(shingles, HASHED_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row; ``fp`` holds the 64 bits as a signed long."""
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column("text"))],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values)], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, fp bigint"))


@lru_cache(maxsize=1)
def nearest_codewords() -> np.ndarray:
    """For each 23-bit word the 12-bit index of its nearest Golay codeword."""
    words = np.arange(1 << 23, dtype=np.uint32)
    syndromes = _syndromes(words)
    errors = np.zeros(1 << 11, dtype=np.uint32)
    bits = [1 << i for i in range(23)]
    patterns = np.array([0] + bits + [a | b for a in bits for b in bits if a < b]
                        + [a | b | c for a in bits for b in bits for c in bits if a < b < c],
                        dtype=np.uint32)
    errors[syndromes[patterns]] = patterns
    return ((words ^ errors[syndromes]) >> 11).astype(np.uint16)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders by the generator polynomial over GF(2)."""
    rest = words.copy()
    for degree in range(22, 10, -1):
        rest ^= ((rest >> degree) & 1) * np.uint32(GOLAY_POLYNOMIAL << (degree - 11))
    return rest


def _others(fp, block: int):
    """The 48 bits of a fingerprint outside one 16-bit block, in two halves."""
    low = (1 << 16 * block) - 1
    rest = (fp & np.uint64(low)) | ((fp >> np.uint64(16)) & np.uint64(~low & (1 << 48) - 1))
    return [(rest >> np.uint64(24 * half)) & np.uint64(SEGMENT) for half in range(HALVES)]


def golay_keys(fps: np.ndarray, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints as (row, key): one for each block and half, or
    with ``near`` also those of all words one bit away from the half."""
    table = nearest_codewords()
    flips = np.array([0] + [1 << i for i in range(23)] if near else [0], dtype=np.uint64)
    rows, keys = [], []
    for block in range(BLOCKS):
        exact = (fps >> np.uint64(16 * block)) & np.uint64(0xFFFF)
        for half, segment in enumerate(_others(fps, block)):
            found = np.sort(table[segment[:, None] ^ flips], axis=1)
            first = np.ones(found.shape, dtype=bool)
            first[:, 1:] = found[:, 1:] != found[:, :-1]
            row, column = np.nonzero(first)
            rows.append(row)
            keys.append((np.uint64(block * HALVES + half) << np.uint64(28))
                        | (exact[row] << np.uint64(12)) | found[row, column].astype(np.uint64))
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def _keyed(classes: DataFrame, near: bool, names: tuple[str, str]) -> DataFrame:
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                part = batch.slice(start, 8192)
                fps = part.column("fp").to_numpy(zero_copy_only=False)
                row, key = golay_keys(fps.view(np.uint64), near)
                home = part.column("home").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(fps[row]), pa.array(home[row])],
                    names=["key", names[0], names[1]])

    return classes.mapInArrow(run, f"key bigint, {names[0]} bigint, {names[1]} bigint")


def _first_meeting() -> Column:
    """The one block and half under which a pair of fingerprints is reported."""
    diff = F.col("x").bitwiseXOR(F.col("y"))
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")
    at = None
    for block in reversed(range(BLOCKS)):
        places = [i for i in range(64) if i // 16 != block][:23]
        lower = sum(1 << i for i in places)
        half = F.when(F.bit_count(diff.bitwiseAND(signed(lower))) <= 1, 0).otherwise(1)
        here = F.lit(block * HALVES) + half
        free = diff.bitwiseAND(signed(0xFFFF << 16 * block)) == 0
        at = F.when(free, here) if at is None else F.when(free, here).otherwise(at)
    return at


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of ``home`` ids whose distinct fingerprints ``fp`` differ
    in at most ``max_bits`` bits; each pair comes once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys cover up to {MAX_BITS} differing bits")
    many, one = _keyed(classes, True, ("x", "a")), _keyed(classes, False, ("y", "b"))
    distance = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    return (many.join(one, (many["key"] == one["key"]) & (F.col("x") < F.col("y"))
                      & (distance <= max_bits)
                      & (F.shiftright(many["key"], 28) == _first_meeting()))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints chain together within ``max_bits`` bits.

    Returns ``doc_id, fp, component_id`` for every row of ``docs``; the last is
    the smallest doc_id that can be reached, itself included. Null texts count
    as empty and link like any other; a null doc_id gets the class of its
    fingerprint but names none. Copies are grouped before any pair is made.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("home")).checkpoint()
    roots = components(near_links(classes.where("home is not null"), max_bits))
    named = (classes.join(roots, classes["home"] == roots["node"], "left")
             .select("fp", F.coalesce("root", "home").alias("component_id")))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_first_of_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                                  max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the rows whose group has a smaller doc_id.

    Rows without a doc_id stay; rows that share one stay or go together.
    """
    gone = (near_duplicates(docs, shingle_words, max_bits)
            .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")
