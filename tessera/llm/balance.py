"""Deal documents into shards of nearly equal size, keeping equal texts together.

Longest-processing-time scheduling: groups are taken from the largest to the
smallest, and each goes to the shard that holds the least so far. A heap gives
that shard. The groups are too many for one heap, so they are sorted over many
tasks, and each task continues the schedule from the loads at which its first
group finds the shards. These loads follow from the number of groups of each size:
a run of equal groups raises the least-loaded shards to a common level.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heapreplace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

SHARDS = 16


def schedule(loads: list[int], sizes) -> Iterator[int]:
    """The shard of each group in turn; ``loads`` follows. Ties go to the first shard."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapify(heap)
    for size in sizes:
        load, shard = heap[0]
        heapreplace(heap, (load + size, shard))
        loads[shard] = load + size
        yield shard


def pass_over(loads: list[int], size: int, count: int) -> None:
    """Raise ``loads`` as ``schedule`` does for ``count`` groups of one size.

    Groups dealt out evenly would fill the least-loaded shards to a common level.
    Whatever ends a whole group below that level is certain; only the rest, at
    most two groups a shard, goes through the heap.
    """
    level, filled = 0, 0
    for number, load in enumerate(sorted(loads), start=1):
        if number > 1 and load >= level:
            break
        filled += load
        level = (filled + size * count) // number
    for shard, load in enumerate(loads):
        sure = max(0, -((load - level + size) // size))
        loads[shard] += sure * size
        count -= sure
    for _ in schedule(loads, [size] * count):
        pass


def assign_shards(docs: DataFrame, size: Column, group: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to the rows; rows with equal ``group`` share a shard.

    ``size`` is a positive whole number for each row. Slots number the rows of a
    shard from 0 without gaps. Columns of these two names are replaced. A group
    larger than an even share makes its shard larger than the others, as it is
    never split. Null groups are one group.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       F.coalesce(group, F.lit(b"")).alias("group"), size.cast("bigint").alias("size"))
    groups = (rows.groupBy("group").agg(F.sum("size").alias("size"))
              .repartitionByRange(F.desc("size"), F.asc("group"))
              .sortWithinPartitions(F.desc("size"), F.asc("group"))
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row for each task, whatever the number of documents.
    dealt = _dealt(groups.join(F.broadcast(_loads_by_part(groups, shards)), "part"))
    placed = (rows.join(dealt, "group").select("row", "shard")
              .sortWithinPartitions("shard").withColumn("part", F.spark_partition_id())
              .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).checkpoint())
    counts = placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "shard", (F.coalesce(F.sum("rows").over(earlier), F.lit(0))
                                              - F.col("first")).alias("offset"))
    return (placed.join(F.broadcast(offsets), ["part", "shard"])
            .select("row.*", "shard", (F.col("place") + F.col("offset")).alias("slot")))


def _loads_by_part(groups: DataFrame, shards: int) -> DataFrame:
    """What each shard holds before the first group of each task.

    One task reads one row for each size and task; sizes that differ are few,
    as their number grows at most with the root of all bytes.
    """
    schema = pa.schema([("part", pa.int32()), ("loads", pa.list_(pa.int64()))])

    def starts(batches) -> Iterator[tuple]:
        loads, last = [0] * shards, None
        for batch in batches:
            for part, size, count in zip(*(column.to_pylist() for column in batch.columns)):
                if part != last:
                    yield part, list(loads)
                    last = part
                pass_over(loads, size, count)

    return (groups.groupBy("part", "size").agg(F.count(F.lit(1)).alias("groups"))
            .select("part", "size", "groups").repartition(1).sortWithinPartitions("part", F.desc("size"))
            .mapInArrow(lambda batches: batches_of(starts(batches), schema), "part int, loads array<bigint>"))


def _dealt(groups: DataFrame) -> DataFrame:
    """The shard of each group."""
    schema = pa.schema([("group", pa.binary()), ("shard", pa.int32())])

    def run(batches):
        loads, last = [], None
        for batch in batches:
            keys, sizes, parts = (batch.column(c).to_pylist() for c in ("group", "size", "part"))
            if last is None:
                loads, last = batch.column("loads")[0].as_py(), parts[0]
            if parts[-1] != last:
                raise ValueError("a task holds the groups of several parts")
            shards = pa.array(schedule(loads, sizes), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), shards], schema=schema)

    return groups.mapInArrow(run, "group binary, shard int")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard.

    A document counts the bytes of its text plus one, and a null text has no bytes.
    Null and empty texts are equal. Repeated rows are placed each on their own, in
    one shard. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sums = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "document_sizes")
    return assign_shards(sums, F.col("size"), F.col("digest")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
