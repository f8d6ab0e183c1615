"""Identity keys for inserted rows without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_ids(rows: DataFrame, order_cols: list[str], base: Column | int,
               id_col: str, partitions: int | None = None) -> DataFrame:
    """Give each row a unique id above ``base``, consecutive in ``order_cols`` order.

    Rows are range-partitioned and sorted on the (unique) ordering columns,
    and the result is checkpointed so partition contents are fixed; each
    partition's row count (one small row per partition) yields its offset,
    and a row's id is ``base + offset + position in partition + 1``.  No step
    moves all rows through one task.
    """
    spark = rows.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (rows.repartitionByRange(n, *order_cols)
                  .sortWithinPartitions(*order_cols)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_local", F.monotonically_increasing_id()))
    placed = placed.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    placed = placed.checkpoint(eager=True)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["_n"]
    if offsets:
        lookup = F.create_map(*[x for k, v in offsets.items()
                                for x in (F.lit(k), F.lit(v).cast("bigint"))])
        offset = F.element_at(lookup, F.col("_pid"))
    else:
        offset = F.lit(0).cast("bigint")
    start = base if isinstance(base, Column) else F.lit(base)
    return placed.withColumn(id_col, start.cast("bigint") + offset + F.col("_local") + 1) \
        .drop("_pid", "_local")
