"""Reading the landed tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a directory of part files).  Reads are lazy; Catalyst pushes
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared raw change-event table."""
    return read_table(spark, tables_dir, "cdc_raw")


def read_layer(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Parquet scan of one table folder, or of a whole tree of folders."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def write_layer(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None,
                compression: str = "snappy") -> None:
    """Write a layer table as Parquet (overwrite, or append to a landing area)."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
