"""Document fingerprints that stay comparable between unequal lengths.

A fingerprint keeps every hash of a document's word shingles that lies below a
fixed share of the hash range, and always the least one. A long document thus
keeps more hashes than a short one, the union of two fingerprints is the
fingerprint of both texts together, and the share of one fingerprint found in
another estimates how much of a text the other contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Half of the hashes: a text of twenty words has 16 shingles, and with much fewer
# kept, none may be common to two texts that are alike.
KEPT_SHARE = 1 / 2
LEAST_HASH = -(1 << 63)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as a sorted array of hashes.

    Null counts as empty. A text of fewer than five words is one shingle, and
    texts without words share one fingerprint.
    """
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    parts = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "[ \\t\\n\\x0B\\f\\r]+")
    shingle = lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)))
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    below = LEAST_HASH + int(KEPT_SHARE * (1 << 64))
    kept = F.array_union(F.filter(hashes, lambda h: h < below), F.array(F.array_min(hashes)))
    return (df.withColumn(words, F.array_remove(parts, ""))
            .withColumn(hashes, F.transform(F.sequence(F.lit(0), last), shingle))
            .withColumn(name, F.array_sort(kept)).drop(words, hashes))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, of all in either."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together, but for its least hash,
    which is kept for both."""
    return F.array_sort(F.array_union(a, b))


def as_text(fingerprint: Column) -> Column:
    """The hashes as hexadecimal digits, 16 for each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
