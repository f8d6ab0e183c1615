import random

import numpy as np
import xxhash

from tessera.llm import simhash
from tessera.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None, "other") for i, t in texts], DOCS)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] \
        + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(7, 7)]
    got = {r.node: r.root for r in
           components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = roots_of({n for pair in links for n in pair}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def test_all_pairs_within_three_bits_are_linked_once(spark):
    rng = random.Random(1)
    fps = [rng.getrandbits(64) for _ in range(40)]
    for fp in list(fps):
        for bits in range(1, 6):
            fps.append(fp ^ sum(1 << b for b in rng.sample(range(64), bits)))
    fps = list(dict.fromkeys(fps))
    signed = np.array(fps, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(zip(signed, range(len(fps)))), "fp bigint, home bigint")
    got = sorted(tuple(sorted(r)) for r in simhash.near_links(table).collect())
    want = sorted((i, j) for i in range(len(fps)) for j in range(i + 1, len(fps))
                  if (fps[i] ^ fps[j]).bit_count() <= 3)
    assert got == want and len(want) > 100


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices("ash birch Cedar doum elm fir".split(), k=90)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "One", "one two", "café Été x y z"]
    for t in base:
        words = t.split()
        words[10] = "oak"
        texts += [t, t, " ".join(words), t + " end", "long " * 3000 + t]
    rows = list(zip(range(10, 10 + len(texts)), texts))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_of(spark, rows)).collect()}
    fps = {i: plain_fingerprint(t) for i, t in rows}
    want = roots_of(fps, [(i, j) for i in fps for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3])
    assert {i: r.fp % (1 << 64) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_first_of_near_duplicates(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(docs_of(spark, [])).count() == 0
    got = simhash.near_duplicates(docs_of(spark, [(None, "a b c"), (4, "a b c"), (None, "q")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4)]
