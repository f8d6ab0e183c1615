"""Rows that a stream keeps between its batches, in buckets of a key.

The rows of a batch lie in ``bucket=<hash of the key>/batch=<id>`` folders. A batch
lists and reads only the buckets of its own keys, so its cost follows the batch and not
all that was ever consumed. A retried batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import outputs

BUCKETS = 64


class KeyedState:
    """The rows kept in ``folder``, found by the value of ``key``.

    ``writer`` names the stream that writes, as batch numbers are its own. The number of
    buckets is stored with the rows: the one given counts for a new folder alone.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, writer: str = "main", buckets: int = BUCKETS):
        self.folder, self._rows = folder, f"{folder}/rows"
        self._spark, self._key, self._writer = spark, key, writer
        layout = outputs.existing(spark, f"{folder}/layout")
        if layout is None:
            layout = outputs.saved(spark.range(1).select(F.lit(buckets).alias("buckets")), folder, "layout")
        self.buckets = layout.first()[0]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self.buckets)).cast("int").alias("bucket")

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """What other batches kept in the buckets that the keys of a batch fall into."""
        touched = {f"bucket={r.bucket}" for r in batch.select(self._bucket()).distinct().collect()}
        folders = [f"{self._rows}/{name}" for name in outputs.folders_in(self._spark, self._rows) if name in touched]
        if not folders:
            return None
        kept = self._spark.read.option("basePath", self._rows).parquet(*folders)
        own = (F.col("writer") == self._writer) & (F.col("batch") == batch_id)
        return kept.where(~own).drop("bucket", "writer", "batch")

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, in place of those of an earlier try."""
        placed = rows.select("*", self._bucket(), F.lit(self._writer).alias("writer"), F.lit(batch_id).alias("batch"))
        (placed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("bucket", "writer", "batch").parquet(self._rows))
