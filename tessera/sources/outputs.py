"""The tables that a run of a job writes.

Each run writes into a folder of its own below the shared folder, unless its
caller names one.  No table is replaced: readers keep the version they have
opened, and a run that fails harms none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """The folder for one run's tables: ``out``, or a new one."""
    return out.rstrip("/") if out else new_work_dir(spark, job)


def saved(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a new table and read it back, so that what follows starts from its files.

    Where an earlier run has written one, the new one gets the next number: ``name-2``.
    """
    path, number = f"{folder}/{name}", 1
    while exists(df.sparkSession, path):
        number += 1
        path = f"{folder}/{name}-{number}"
    by_folder(df, partition_by).write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that may not have been written yet, or without a row in any of its folders."""
    try:
        return spark.read.parquet(path) if exists(spark, path) else None
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    files, place = store(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()] if files.exists(place) else []


def exists(spark: SparkSession, path: str) -> bool:
    files, place = store(spark, path)
    return files.exists(place)


def store(spark: SparkSession, path: str):
    """The store that holds a path, local or named by a URI, and the path in it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def appended(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add rows to a table that may exist already."""
    by_folder(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(f"{folder}/{name}")


def by_folder(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Gather the rows of a folder in few files; Spark splits those of large folders."""
    return df.hint("rebalance", *partition_by) if partition_by else df
