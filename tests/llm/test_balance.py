"""Balanced shards against the same schedule in one heap."""

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import balance


def one_heap(sizes: dict, shards: int) -> dict:
    heap, where = [(0, s) for s in range(shards)], {}
    for group, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        where[group] = shard
    return where


def test_passing_over_equal_groups_equals_dealing_them_out():
    rng = random.Random(1)
    for _ in range(500):
        loads = [rng.randint(0, 200) for _ in range(rng.randint(1, 6))]
        size, count = rng.randint(1, 30), rng.randint(0, 80)
        dealt, passed = list(loads), list(loads)
        for _ in balance.schedule(dealt, [size] * count):
            pass
        balance.pass_over(passed, size, count)
        assert passed == dealt


def test_groups_go_where_one_heap_would_put_them(spark):
    rng = random.Random(2)
    rows = [(i, f"g{rng.randint(0, 150)}".encode(), rng.randint(1, 9), "extra", 7) for i in range(600)]
    rows += [(i, b"hot", 5, "extra", 7) for i in range(600, 900)] + [(900, None, 3, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, digest binary, bytes int, part string, shard int")
    got = balance.assign_shards(docs, F.col("bytes"), F.col("digest"), 4).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for _, group, size, *_ in rows:
        sizes[group or b""] += size
    where = one_heap(sizes, 4)
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        assert r.shard == where[bytes(r.digest or b"")]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_documents(spark, tmp_path):
    texts = ["a" * 90, "é", "é", "", None, "b" * 60, "c" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in balance.document_shards(spark, str(tmp_path)).collect()}
    assert [got[i]["size"] for i in range(7)] == [91, 3, 3, 1, 1, 61, 41]
    assert got[1].shard == got[2].shard and got[3].shard == got[4].shard
    assert len({got[i].shard for i in (0, 1, 3, 5, 6)}) == 5
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert balance.document_shards(spark, f"{tmp_path}/none").count() == 0
