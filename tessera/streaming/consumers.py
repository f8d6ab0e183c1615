"""Structured Streaming consumers over the landed change files.

:func:`consume` reads the raw change table as a file stream and runs a
consumer on each micro-batch with ``foreachBatch``.  The consumer keeps the
events it has consumed as state between batches, in buckets of the key, so a
batch reads only the buckets of its own keys.  Output and newly consumed
events are written to folders named by batch id, so a retried batch
overwrites its own (idempotent) and a restarted query resumes
from its checkpoint with the state of the committed batches.  ``availableNow`` runs only when
there is unread data; ``processingTime`` gives the periodic schedule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir
from tessera.sources import outputs
from tessera.sources.tables import read_raw, table_path
from tessera.specs import spec
from tessera.streaming import changes as ch
from tessera.streaming.state import KeyedState


def raw_stream(spark: SparkSession, tables_dir: str, name: str = "cdc_raw",
               max_files: int | None = None) -> DataFrame:
    """The raw change table as a file stream (one landed file per micro-batch slice)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files, place = outputs.store(spark, path)
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def consume(stream: DataFrame, table: str, rows: Callable[[DataFrame], DataFrame],
            work_dir: str, trigger: dict | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Run a change-stream consumer until the available input is processed.

    State is the log of consumed events, kept by key.  A batch drops
    events already consumed, orders its new events together
    with the consumed events of the same keys, and emits output for the new
    events only; output and new events are written under the batch id, so a
    retried batch overwrites its own folders.  ``partition_by`` deals a batch's
    output into folders.  Returns the output folder.
    """
    key = spec(table).key
    out_root = f"{work_dir}/out"
    consumed = KeyedState(stream.sparkSession, f"{work_dir}/consumed", key)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = ch.distinct_events(batch, table).persist()
        prior = consumed.of(arrived, batch_id)
        if prior is not None:
            # Only the consumed events of keys in this batch matter to it.
            prior = prior.join(arrived.select(key).distinct(), key, "left_semi")
        events = ch.unseen(arrived, table, prior).persist()
        (outputs.by_folder(rows(ch.change_stream(events, table, prior)), partition_by)
            .write.mode("overwrite").partitionBy(*partition_by).parquet(f"{out_root}/batch={batch_id}"))
        consumed.keep(events, batch_id)
        events.unpersist()
        arrived.unpersist()

    query = (stream.writeStream.foreachBatch(run_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    query.awaitTermination()
    return out_root


def read_output(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).drop("batch")


def _run(spark, tables_dir, job, table, rows, trigger=None):
    work = new_work_dir(spark, job)
    out = consume(raw_stream(spark, tables_dir), table, rows, work, trigger)
    return read_output(spark, out)


def audit_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log of order inserts and updates with before/after JSON images."""
    out = _run(spark, tables_dir, "audit_orders", "orders", ch.audit_order_rows)
    return out.select("order_id", "dml_action", "old_payload", "new_payload", "changed_at",
                      "_seq")


def audit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history rows for real list-price changes."""
    return _run(spark, tables_dir, "audit_prices", "products", ch.price_change_rows)


def audit_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee inserts and updates with code, salary and department."""
    return _run(spark, tables_dir, "audit_employees", "employees", ch.employee_audit_rows)


def audit_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM account inserts and updates keyed by account code."""
    return _run(spark, tables_dir, "audit_accounts", "accounts", ch.account_audit_rows)


def audit_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every opportunity insert or update with stage and amount."""
    return _run(spark, tables_dir, "audit_opportunities", "opportunities",
                ch.opportunity_audit_rows)


def flag_negative_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU inserts or updates with a negative cost, flagged without blocking."""
    return _run(spark, tables_dir, "flag_negative_costs", "sku", ch.negative_cost_rows)


def audit_stock_movements(spark: SparkSession, tables_dir: str,
                          trigger: dict | None = None) -> DataFrame:
    """Each newly appended stock movement (a five-minute schedule in production)."""
    return _run(spark, tables_dir, "audit_stock_movements", "stock_movements",
                ch.new_movement_rows, trigger)


def erp_field_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Field-level employee change log: changed fields as old/new text.

    The log lies in folders by audit date. Run again in the same folder, the job goes on
    from its checkpoint and adds the changes that have arrived since.
    """
    folder = outputs.run_folder(spark, "erp_field_changes", out)
    log = consume(raw_stream(spark, tables_dir), "employees", ch.field_change_rows, folder, partition_by=("audit_date",))
    schema = audit_changes_batch(read_raw(spark, tables_dir), "employees", ch.field_change_rows).schema
    return spark.read.schema(schema).parquet(log).select(*schema.names)


def audit_changes_batch(raw: DataFrame, table: str,
                        rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The same consumer over a static batch of raw rows (no stream, no state)."""
    return rows(ch.change_stream(ch.distinct_events(raw, table), table))
