"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so a lost executor costs no more than
    its own tasks, and columns that are not needed are not read.
    """
    return _written(df, new_work_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    # Spark deletes the shuffle files of a finished job once the JVM has
    # collected its plan, which could otherwise take until long after.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` for tables that only the ``with`` block reads.

    What the block returns must be stored itself. The tables' folders, which have
    been made here under new names, are deleted at the end.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(new_work_dir(spark, name))
        return _written(df, made[-1])

    yield keep
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal small rows that stand for much work over as many tasks as a shuffle has.

    The number is given so that Spark doesn't join the tasks for having few rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
