"""Append-only, date-partitioned time-series logs.

Logs (ingestion log, ERP field-change log, CRM activity log) are appended in
folders partitioned by a date column, so a read for a date range touches only
the folders of that range (partition pruning) and a time limit is a plain
filter on the record time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.outputs import existing, run_folder
from tessera.sources.tables import read_table


def append_log(df: DataFrame, path: str, date_col: str) -> None:
    """Append rows to a log partitioned by ``date_col``."""
    df.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)


def log_range(log: DataFrame, date_col: str, start, end, ts_col: str | None = None,
              as_of=None, id_col: str | None = None) -> DataFrame:
    """Rows with ``start <= date <= end`` known at ``as_of``, once per id.

    The date bounds are plain predicates on the partition column, so on a
    partitioned log they prune folders before any file is opened.
    """
    rows = log.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) <= F.lit(end)))
    if as_of is not None and ts_col:
        rows = rows.where(F.col(ts_col) <= F.lit(as_of).cast("timestamp_ntz"))
    if id_col:
        rows = rows.dropDuplicates([id_col])
    return rows


def read_log(spark: SparkSession, path: str, date_col: str, start, end,
             ts_col: str | None = None, as_of=None, id_col: str | None = None) -> DataFrame:
    """Read a date range of a partitioned log."""
    return log_range(spark.read.parquet(path), date_col, start, end, ts_col, as_of, id_col)


ACTIVITY_COLUMNS = ["activity_id", "activity_ts", "activity_date", "entity_type",
                    "entity_id", "activity_type", "performed_by", "description",
                    "old_stage", "new_stage", "amount_changed", "source_db",
                    "pipeline_run_id"]


def activity_log_range(spark: SparkSession, tables_dir: str,
                       start: _dt.date = _dt.date(2025, 6, 1),
                       end: _dt.date = _dt.date(2025, 6, 30),
                       as_of: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """CRM activities of a date range as known at a time, once per activity.

    Only the date folders of the range are read. Where ``out`` has no
    ``activity_log`` yet, the landed log is first put there by date.
    """
    path = f"{run_folder(spark, 'activity_log', out)}/activity_log"
    if existing(spark, path) is None:
        append_log(read_table(spark, tables_dir, "crm_activity_log"), path, "activity_date")
    return read_log(spark, path, "activity_date", start, end, "activity_ts", as_of,
                    "activity_id").select(*ACTIVITY_COLUMNS)


# DuckDB statement of the activity range read (copies are identical).
ACTIVITY_LOG_RANGE_SQL = """
SELECT DISTINCT * FROM crm_activity_log
WHERE activity_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""
