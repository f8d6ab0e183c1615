"""Landing: extracts, connector syncs, landing-area promotion, change-file loads.

* :func:`extract_incremental` / :func:`write_extract` -- cursor-based extract
  into ``ingest_date`` folders; the new cursor is read from what was written.
* :func:`sync_dedup` -- a connector's append-dedup destination.
* :func:`promote_landing` -- copy allow-listed tables from the landing area.
* :func:`land_change_files` -- load each landed change row exactly once with
  a checkpointed file stream.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import latest_per_key_desc
from tessera.sources import outputs
from tessera.sources.tables import read_table, write_layer


# ------------------------------------------------------------ cursor extract

def extract_incremental(df: DataFrame, cursor_col: str, last_max) -> DataFrame:
    """Rows whose cursor is strictly above the saved mark (nulls never qualify).

    A first run has no mark yet and takes all rows.
    """
    if last_max is None:
        return df
    return df.where(F.col(cursor_col) > F.lit(last_max))


def stamp_ingest_date(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    return df.withColumn("ingest_date", F.lit(run_ts.strftime("%Y-%m-%d")))


def write_extract(df: DataFrame, path: str, run_ts: _dt.datetime, cursor_col: str,
                  last_max, incremental: bool = True):
    """Write an extract into ``ingest_date`` folders and return the new cursor.

    Incremental runs append; a full run makes a new table.  The cursor is taken from
    the rows actually written (read back from this run's folder), so a
    failure between write and read can never advance it past unwritten rows;
    with nothing written it stays at ``last_max``.
    """
    stamped = stamp_ingest_date(df, run_ts)
    stamped.write.mode("append" if incremental else "errorifexists") \
        .partitionBy("ingest_date").parquet(path)
    spark = df.sparkSession
    written = spark.read.parquet(path).where(
        F.col("ingest_date") == run_ts.strftime("%Y-%m-%d"))
    new_max = written.agg(F.max(cursor_col)).first()[0]
    if new_max is None or (last_max is not None and new_max <= last_max):
        return last_max
    return new_max


def incremental_extract(spark: SparkSession, tables_dir: str,
                        last_max: _dt.datetime = _dt.datetime(2025, 7, 1),
                        run_ts: _dt.datetime = _dt.datetime(2026, 1, 1),
                        out: str | None = None) -> DataFrame:
    """Orders changed after the saved cursor, stamped with the ingest date.

    They are added to the table ``orders`` in the folder ``out``; the cursor for
    the next run is added to ``cursors``.
    """
    from tessera.sources.tables import read_table
    src = read_table(spark, tables_dir, "lake_orders")
    rows = extract_incremental(src, "updated_at", last_max)
    folder = outputs.run_folder(spark, "incremental_extract", out)
    mark = write_extract(rows, f"{folder}/orders", run_ts, "updated_at", last_max)
    outputs.appended(spark.createDataFrame([(run_ts, mark)], "run_ts timestamp_ntz, last_max timestamp_ntz"),
                     folder, "cursors")
    return stamp_ingest_date(rows, run_ts)


# ------------------------------------------------------------ connector sync

def sync_dedup(df: DataFrame, key: str, cursor: str, tie_break: list[str]) -> DataFrame:
    """Newest row per key by cursor then tie-breakers (nulls lowest)."""
    return latest_per_key_desc(df, key, [cursor] + list(tie_break))


def write_sync(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Destination write: Parquet with Snappy, or CSV / JSON lines by name."""
    if fmt == "parquet":
        write_layer(df, path, mode="errorifexists", compression="snappy")
    elif fmt == "csv":
        df.write.option("header", True).csv(path)
    elif fmt == "jsonl":
        df.write.json(path)
    else:
        raise ValueError(f"unknown destination format {fmt!r}")


def sync_customers_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append-dedup sync of customers: newest row per customer by cursor."""
    from tessera.sources.tables import read_table
    rows = sync_dedup(read_table(spark, tables_dir, "lake_customers"), "customer_id",
                      "updated_at", ["dms_commit_ts"])
    path = f"{outputs.run_folder(spark, 'sync_customers', out)}/customers"
    write_sync(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


# ------------------------------------------------------ landing promotion

DEFAULT_PROMOTED = ("Orders", "OrderItems", "Customers", "Products")


def promote_rows(raw: DataFrame, tables=DEFAULT_PROMOTED,
                 prefix: str = "landing/") -> DataFrame:
    """Rows whose file sits under ``landing/<T>/`` for an allowed T.

    Control folders and any table not on the list are skipped.  Raises when
    nothing matches, so a misconfigured run fails loudly.
    """
    folder = F.regexp_extract(F.col("_file"), r"^landing/([^/]+)/", 1)
    rows = (raw.where(F.col("_file").startswith(prefix))
               .where(folder.isin(list(tables)))
               .withColumn("dest_path", F.expr(f"substring(_file, {len(prefix) + 1})")))
    if rows.isEmpty():
        raise ValueError(f"no landed file matched the allowed tables {list(tables)}")
    return rows


def promote_landing(spark: SparkSession, tables_dir: str,
                    tables=DEFAULT_PROMOTED) -> DataFrame:
    """Allow-listed landed rows with their destination path."""
    from tessera.sources.tables import read_raw
    return promote_rows(read_raw(spark, tables_dir), tables)


def write_promoted(rows: DataFrame, raw_root: str) -> None:
    """Write promoted rows to the raw area, keeping their file lineage."""
    rows.write.mode("append").partitionBy("_table").parquet(raw_root)


# DuckDB statement of the cursor extract.
INCREMENTAL_EXTRACT_SQL = """
SELECT *, '2026-01-01' AS ingest_date FROM lake_orders
WHERE updated_at > TIMESTAMP '2025-07-01 00:00:00'
"""


# ------------------------------------------------------- typed rows to the raw log

EXPORT_TABLES = ["lake_customers", "lake_products", "lake_orders", "lake_order_items"]


def to_envelope(rows: DataFrame, table: str, run_ts: _dt.datetime, op: str = "dms_op",
                commit_ts: str = "dms_commit_ts") -> DataFrame:
    """Pack typed rows of any schema into the raw log's columns, without loss.

    All columns but operation and commit time go into the JSON object ``v`` under their
    own names, so reading it with the table's schema gives the row back.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in (op, commit_ts)])
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return rows.select(F.to_json(payload, options).alias("v"), F.col(op).alias("_op"), F.col(commit_ts).alias("_commit_ts"),
                       F.lit(run_ts).cast("timestamp_ntz").alias("_loaded_at"), F.lit(table).alias("_table"))


def load_export_to_raw(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime = _dt.datetime(2026, 1, 1),
                       out: str | None = None) -> DataFrame:
    """Append the tables of the file-only export to the raw log; returns the rows added."""
    parts = [to_envelope(read_table(spark, tables_dir, t), t, run_ts) for t in EXPORT_TABLES]
    rows = reduce(DataFrame.unionByName, parts)
    outputs.appended(rows, outputs.run_folder(spark, "load_export_to_raw", out), "raw")
    return rows
