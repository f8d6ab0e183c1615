"""Incremental maintenance of the order fact over successive runs.

Run k sees the data landed before its run time.  It rebuilds only the fact
rows of orders whose history version opened at that run or whose lines were
gained, lost or changed since the previous run, and merges them into the
stored fact on ``order_id``.  State (the fact and the previous run's lines)
is written after every run, which also cuts the plan's lineage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import history, routing
from tessera.plans.models import order_fact
from tessera.plans.snapshots import dim_customers_from, history_from_raw
from tessera.session import new_work_dir
from tessera.sources.tables import read_raw
from tessera.specs import spec

LINE_COMPARED = ["order_id", "quantity", "line_total"]


def changed_line_orders(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Orders that gained, lost or changed a line between two line states."""
    if before is None:
        return after.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    b = before.select("order_item_id", *[F.col(c).alias(f"_b_{c}") for c in LINE_COMPARED])
    a = after.select("order_item_id", *[F.col(c).alias(f"_a_{c}") for c in LINE_COMPARED])
    j = b.join(a, "order_item_id", "full_outer")
    differs = F.lit(False)
    for c in LINE_COMPARED:
        differs = differs | ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    ids = j.where(differs).select(F.explode(F.array_compact(
        F.array("_b_order_id", "_a_order_id"))).alias("order_id"))
    return ids.distinct()


def merge_on_key(state: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """Upsert ``rows`` into ``state`` on ``key``."""
    if state is None:
        return rows
    return state.join(rows.select(key), key, "left_anti").unionByName(rows)


def line_states(raw: DataFrame, runs: list[_dt.datetime]) -> DataFrame:
    """Every order line's staged state at each run where it changed.

    One pass over the change log (see :func:`history.states_by_run`), with
    the previous state of the line and the run at which the state ends.
    """
    s = spec("order_items")
    cols = s.columns + ["_source_db"]
    states = history.states_by_run(routing.typed_events(raw, s), s.key, cols, runs)
    staged = states.withColumn(
        "line_total", F.coalesce(F.col("line_total"),
                                 (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,4)")))
    w = Window.partitionBy(s.key).orderBy("_run")
    return staged.select(
        "*", F.lead("_run").over(w).alias("_until"),
        F.coalesce(F.lag("_present").over(w), F.lit(False)).alias("_prev_present"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in LINE_COMPARED])


def lines_at(states: DataFrame, k: int) -> DataFrame:
    """Staged lines as run ``k`` sees them."""
    return states.where((F.col("_run") <= k)
                        & (F.col("_until").isNull() | (F.col("_until") > k))
                        & F.col("_present"))


def orders_with_changed_lines(states: DataFrame, k: int) -> DataFrame:
    """Orders that gained, lost or changed a line at run ``k``."""
    at = states.where(F.col("_run") == k)
    differs = ~F.col("_present").eqNullSafe(F.col("_prev_present"))
    for c in LINE_COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    ids = F.array(F.when(F.col("_present"), F.col("order_id")),
                  F.when(F.col("_prev_present"), F.col("_prev_order_id")))
    return (at.where(differs).select(F.explode(F.array_compact(ids)).alias("order_id"))
              .distinct())


def maintain_order_fact(raw: DataFrame, runs: list[_dt.datetime], work_dir: str) -> DataFrame:
    spark = raw.sparkSession

    def saved(df, name):
        df.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    orders_hist = saved(history_from_raw(raw, "orders", runs), "orders_history")
    customers_hist = saved(history_from_raw(raw, "customers", runs), "customers_history")
    states = saved(line_states(raw, runs), "line_states")
    state = None
    for k, run_ts in enumerate(runs, start=1):
        at = F.lit(run_ts).cast("timestamp_ntz")
        orders_k = history.as_of(orders_hist, run_ts)
        customers_k = dim_customers_from(history.as_of(customers_hist, run_ts)
                                         .withColumn("valid_to", F.lit(None)
                                                     .cast("timestamp_ntz")))
        touched = (orders_k.where(F.col("valid_from") == at).select("order_id")
                   .unionByName(orders_with_changed_lines(states, k)).distinct())
        rows = order_fact(orders_k.join(touched, "order_id", "left_semi"), customers_k,
                          lines_at(states, k).join(touched, "order_id", "left_semi"),
                          all_orders=orders_k)
        state = saved(merge_on_key(state, rows, "order_id"), f"fact/run={k}")
    return state


def fct_orders_incremental(spark: SparkSession, tables_dir: str,
                           runs: list[_dt.datetime] | None = None) -> DataFrame:
    """The order fact after twelve monthly incremental runs."""
    work = new_work_dir(spark, "fct_orders_incremental")
    fact = maintain_order_fact(read_raw(spark, tables_dir), runs or history.monthly_runs(), work)
    return fact.select("order_id", "status", "total_amount", "line_count", "total_quantity",
                       "gross_revenue", "_updated_at")
