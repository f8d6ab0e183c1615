"""All routine calls on orders, each on the state that the earlier ones left.

What a call finds depends on few things: the status set last, whether the order has been
deleted, and the lines added so far. Windows over the calls of each order give these.
Calls that set the totals of all orders at once part the log into segments; an order's
total is stale if its own last change lies in an earlier segment than its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ids import assign_ids
from tessera.operators.requests import CALL_ORDER, before, running
from tessera.plans.bronze import bronze_set
from tessera.plans.mutations import LINE_FIELDS, NOTE_TAGS
from tessera.plans.staging import stage_order_items
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table

ROUTINES = ["add_order_lines", "append_notes", "update_order", "soft_delete_order", "refresh_order_totals"]
ARGUMENTS = f"OrderId string, Status string, Notes string, TotalAmount string, Reason string, Lines {LINE_FIELDS}"
EXACT = "decimal(28,4)"


def order_calls(calls: DataFrame) -> DataFrame:
    """The calls with typed arguments and their ``segment``: how many calls for all orders
    came before. The log is dealt out by time, so no task reads all of it."""
    a = calls.where(F.col("routine").isin(ROUTINES)).withColumn("_a", F.from_json("args", ARGUMENTS))
    line = F.transform(F.coalesce("_a.Lines", F.array()), lambda e: F.struct(
        e.getField("ProductId").try_cast("bigint").alias("product_id"), e.getField("Quantity").try_cast("bigint").alias("quantity"),
        e.getField("UnitPrice").try_cast("decimal(18,4)").alias("unit_price")))
    rows = a.select(
        *CALL_ORDER, "called_by", "routine", F.col("_a.OrderId").try_cast("bigint").alias("order_id"),
        F.col("_a.Reason").alias("reason"), F.when(F.col("routine") == "add_order_lines", line).alias("lines"),
        *[F.when(F.col("routine") == "update_order", value).alias(name) for name, value in (
            ("new_status", F.col("_a.Status")), ("new_notes", F.col("_a.Notes")),
            ("new_total", F.col("_a.TotalAmount").try_cast("decimal(18,4)")))],
        ((F.col("routine") == "refresh_order_totals") & F.col("_a.OrderId").isNull()).alias("for_all"))
    rows = (rows.repartitionByRange(*CALL_ORDER).withColumn("_part", F.spark_partition_id()).checkpoint())
    parts = rows.groupBy("_part").agg(F.count_if("for_all").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*CALL_ORDER)
    # One row for each task of the sort.
    return rows.join(F.broadcast(offsets), "_part").withColumn(
        "segment", F.col("_offset") + F.count_if("for_all").over(within)).drop("_part", "_offset")


def line_total(line) -> F.Column:
    return (line.getField("quantity") * line.getField("unit_price")).try_cast("decimal(18,4)")


def decide(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``outcome`` to the calls on single orders: Applied, Not found or Rejected."""
    known = orders.select("order_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    c = calls.where("not for_all").join(known, "order_id", "left")
    status = F.coalesce(F.last("new_status", ignorenulls=True).over(before("order_id")), F.col("_status"))
    c = c.withColumn("_closed", status.eqNullSafe(F.lit("Closed")))
    c = c.withColumn("deletes", F.col("_known").isNotNull() & (F.col("routine") == "soft_delete_order") & ~F.col("_closed"))
    gone = F.coalesce(F.max("deletes").over(before("order_id")), F.lit(False))
    refused = F.coalesce(F.exists("lines", lambda e: e.getField("quantity") <= 0), F.lit(False)) \
        | ((F.col("routine") == "soft_delete_order") & F.col("_closed"))
    return c.withColumn("outcome", F.when(F.col("_known").isNull() | gone, "Not found").when(refused, "Rejected")
                        .otherwise("Applied")).drop("_known", "_status", "_closed")


def apply_calls(orders: DataFrame, lines: DataFrame, calls: DataFrame, decided: DataFrame) -> DataFrame:
    """Every order after its last call, with ``deleted_at`` and ``archive_reason`` if one deleted it."""
    done = decided.where("outcome = 'Applied'")
    set_notes = F.col("new_notes").isNotNull()
    sets_total = F.col("new_total").isNotNull() | F.col("routine").isin("add_order_lines", "refresh_order_totals")
    added = F.aggregate(F.coalesce("lines", F.array()), F.lit(0).cast(EXACT),
                        lambda acc, e: (acc + F.coalesce(line_total(e), F.lit(0))).cast(EXACT))
    # Tags appended before a new note are lost with the old one.
    by_note = done.withColumn("_note", F.count_if(set_notes).over(running("order_id"))).groupBy("order_id", "_note").agg(
        F.max("new_notes").alias("_text"), F.count_if(F.col("routine") == "append_notes").alias("_tags"),
        F.max(F.when(F.col("new_status").isNotNull(), F.struct(*CALL_ORDER, "new_status"))).alias("_s"),
        F.max(F.when(sets_total, F.struct(*CALL_ORDER, "segment", "new_total"))).alias("_t"),
        F.max(F.when(F.col("deletes"), F.struct("called_at", "segment", "reason"))).alias("_d"),
        F.sum(added).alias("_added"))
    after = by_note.groupBy("order_id").agg(
        F.max(F.struct("_note", "_text", "_tags")).alias("_n"), *[F.max(c).alias(c) for c in ("_s", "_t", "_d")],
        F.sum("_added").alias("_added"))
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("_sum"))
    o = orders.join(after, "order_id", "left").join(sums, "order_id", "left")
    for_all = calls.where("for_all").count()
    end = F.coalesce(F.col("_d.segment"), F.lit(for_all))
    from_lines = (end > F.coalesce(F.col("_t.segment"), F.lit(0))) | (F.col("_t").isNotNull() & F.col("_t.new_total").isNull())
    summed = F.coalesce(F.col("_sum"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))
    note = F.coalesce(F.col("_n._text"), F.col("notes"))
    tags = F.coalesce(F.col("_n._tags"), F.lit(0)).cast("int")
    return o.select(
        "order_id", "customer_id", "order_date", F.coalesce(F.col("_s.new_status"), F.col("status")).alias("status"),
        F.when(from_lines, summed).otherwise(F.coalesce("_t.new_total", "total_amount")).cast(EXACT).alias("total_amount"),
        F.when(tags > 0, F.concat(F.coalesce(note, F.lit("")), F.repeat(F.lit(NOTE_TAGS), tags))).otherwise(note).alias("notes"),
        F.col("_d.called_at").alias("deleted_at"), F.col("_d.reason").alias("archive_reason"))


def apply_order_calls(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The orders table after all order calls.

    Also writes the archive of deleted orders, the added lines and the calls that were turned down.
    """
    folder = outputs.run_folder(spark, "apply_order_calls", out)
    bronze = bronze_set(read_raw(spark, tables_dir), "orders", "order_items")
    orders = outputs.saved(bronze["orders"].where("order_id is not null"), folder, "before/orders")
    lines = outputs.saved(stage_order_items(bronze["order_items"]), folder, "before/order_items")
    calls = order_calls(read_table(spark, tables_dir, "proc_calls"))
    decided = outputs.saved(decide(calls, orders), folder, "decided_calls")
    after = apply_calls(orders, lines, calls, decided)
    outputs.appended(after.where("deleted_at is not null"), folder, "order_archive")
    turned_down = decided.where("outcome != 'Applied'").where(
        F.col("routine").isin("add_order_lines", "update_order", "soft_delete_order"))
    outputs.appended(turned_down.select("call_id", "called_at", "called_by", "routine", "order_id", "outcome"),
                     folder, "rejected_calls")
    new = decided.where("outcome = 'Applied'").select(*CALL_ORDER, "order_id", F.posexplode("lines").alias("pos", "_l"))
    new = new.select(*CALL_ORDER, "pos", "order_id", "_l.*", line_total(F.col("_l")).alias("line_total"))
    last = lines.agg(F.max("order_item_id")).first()[0] or 0
    outputs.appended(assign_ids(new, [*CALL_ORDER, "pos"], last, "order_item_id").drop(*CALL_ORDER, "pos"),
                     folder, "added_lines")
    return outputs.saved(after.where("deleted_at is null").drop("deleted_at", "archive_reason"), folder, "orders")
