"""Operational logs of the load: per-file ingestion log and per-run metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.routing import source_table_expr
from tessera.sources import outputs
from tessera.sources.tables import read_raw


def ingestion_entries(raw: DataFrame) -> DataFrame:
    """One entry per landed file: source, target table, load type, row count."""
    routed = raw.distinct().withColumn("source_table", source_table_expr())
    per_file = routed.groupBy("_file").agg(
        F.max("_source_db").alias("source_db"),
        F.count_distinct("source_table").alias("_tables"),
        F.count_if(F.col("source_table").isNull()).alias("_unrouted"),
        F.max("source_table").alias("_table_name"),
        F.count_if(F.col("_op").isNotNull()).alias("_with_op"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("_loaded_at").alias("first_loaded_at"))
    single = (F.col("_tables") == 1) & (F.col("_unrouted") == 0)
    return per_file.select(
        F.col("_file").alias("file"), "source_db",
        F.when(single, F.col("_table_name")).alias("source_table"),
        F.when(F.col("_with_op") == 0, F.lit("FULL")).otherwise(F.lit("CDC")).alias("load_type"),
        "row_count", "first_loaded_at", F.lit("LOADED").alias("status"))


def ingestion_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per landed file: source, target table, load type, row count.

    The entries are added to the table ``ingestion_log`` in the folder ``out``,
    by the date of their first load.
    """
    entries = ingestion_entries(read_raw(spark, tables_dir))
    outputs.appended(entries.withColumn("event_date", F.to_date("first_loaded_at")),
                     outputs.run_folder(spark, "ingestion_log", out), "ingestion_log", ("event_date",))
    return entries


def run_entries(raw: DataFrame) -> DataFrame:
    """Rows landed per hourly run and source database, for the raw stage."""
    rows = raw.distinct().withColumn(
        "run_id", F.date_format("_loaded_at", "yyyy-MM-dd'T'HH"))
    return (rows.groupBy("run_id", F.col("_source_db").alias("source_db"))
                .agg(F.count(F.lit(1)).alias("rows_loaded"),
                     F.max("_loaded_at").alias("loaded_at"))
                .select("run_id", "source_db", F.lit("raw").alias("stage"),
                        "rows_loaded", "loaded_at", F.lit("SUCCESS").alias("status")))


def run_metadata(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rows loaded per hourly run and source database, also added to ``run_log``."""
    entries = run_entries(read_raw(spark, tables_dir))
    outputs.appended(entries, outputs.run_folder(spark, "run_metadata", out), "run_log")
    return entries


# DuckDB statement of the hourly run log.
RUN_METADATA_SQL = """
SELECT strftime(_loaded_at, '%Y-%m-%dT%H') AS run_id, _source_db AS source_db, 'raw' AS stage,
       count(*) AS rows_loaded, max(_loaded_at) AS loaded_at, 'SUCCESS' AS status
FROM (SELECT DISTINCT * FROM cdc_raw)
GROUP BY 1, 2
"""
