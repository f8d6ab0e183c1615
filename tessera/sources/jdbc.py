"""JDBC extract and load.

``read_jdbc`` splits the read on a numeric column into parallel ranges whose
bounds come from the table itself (one min/max query), not from fixed
constants, so every partition carries a share of the rows.  Filters added to
the returned DataFrame (such as a cursor predicate) are pushed into the
database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def partition_bounds(lo, hi, n: int) -> tuple[int, int, int]:
    """(lower, upper, partitions) for a range split; one partition when empty."""
    if lo is None or hi is None:
        return 0, 0, 1
    lo, hi = int(lo), int(hi)
    return lo, max(hi, lo), max(1, min(n, hi - lo + 1))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
              n: int = 4, properties: dict | None = None) -> DataFrame:
    """Read a table, optionally split into ``n`` ranges of ``partition_col``."""
    props = dict(properties or {})
    if not partition_col:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM {table}) b",
        properties=props).first()
    lower, upper, parts = partition_bounds(bounds[0], bounds[1], n)
    return spark.read.jdbc(url, table, column=partition_col, lowerBound=lower,
                           upperBound=upper + 1, numPartitions=parts, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10000) -> None:
    """Bulk-load a DataFrame into a database table, one connection per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
