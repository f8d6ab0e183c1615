"""One hourly refresh of the orders domain as a single job.

Merge the domain's bronze tables (incrementally above the stored high-water
mark when a previous run exists), take a snapshot into the Type 2 histories,
rebuild the models, run the data tests and the row-count gate.  Each run
writes into its own folder and returns a summary; the next run is pointed at
the previous run's folder, so a path being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history, merge, routing
from tessera.operators.quality import duplicates, null_counts, orphans, union_all
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.checks import below_minimum, enforce_min_rows, row_counts, run_summary
from tessera.plans.models import category_closure, order_fact, order_item_fact
from tessera.plans.snapshots import HISTORIES, dim_customers_from, dim_products_from
from tessera.plans.staging import stage_order_items
from tessera.session import new_work_dir
from tessera.sources.tables import read_raw, read_table
from tessera.specs import BRONZE_META, spec

DOMAIN_TABLES = ["categories", "customers", "products", "orders", "order_items"]
DOMAIN_HISTORIES = ["customers", "products", "orders"]


def merge_table(raw: DataFrame, table: str, previous: DataFrame | None) -> DataFrame:
    """Bronze state: a full merge, or the previous state plus rows landed since."""
    if previous is None:
        return bronze_from_raw(raw, table)
    s = spec(table)
    mark = merge.high_water(previous)
    events = merge.after_high_water(routing.typed_events(raw, s), mark)
    payload = [c for c in s.columns if c != s.key] + ["_op", "_source_db"]
    latest = merge.latest_per_key(events, s.key, ["_commit_ts", "_seq", "_loaded_at"], payload)
    return merge.apply_cdc(previous.select(*s.columns, *BRONZE_META),
                           latest.select(*s.columns, *BRONZE_META), s.key)


def refresh_orders_domain(spark: SparkSession, raw: DataFrame, links: DataFrame,
                          run_dir: str, run_ts: _dt.datetime,
                          previous_dir: str | None = None,
                          previous_run_ts: _dt.datetime | None = None,
                          fail_on_tests: bool = False) -> DataFrame:
    """Run one refresh into ``run_dir``; returns (layer, table_name, row_count, status).

    A later run continues from ``previous_dir`` with the rows that landed since
    ``previous_run_ts``; older full-load rows must not replace newer state.
    """
    if previous_dir:
        if previous_run_ts is None:
            raise ValueError("the time of the previous run is needed to continue from it")
        raw = raw.where(F.col("_loaded_at") >= F.lit(previous_run_ts))

    def prev(path):
        return spark.read.parquet(f"{previous_dir}/{path}") if previous_dir else None

    def save(df, path):
        df.write.mode("overwrite").parquet(f"{run_dir}/{path}")
        return spark.read.parquet(f"{run_dir}/{path}")

    bronze = {t: save(merge_table(raw, t, prev(f"bronze/{t}")), f"bronze/{t}")
              for t in DOMAIN_TABLES}
    silver = {}
    for t in DOMAIN_HISTORIES:
        h = HISTORIES[t]
        cols = spec(t).columns + ["_source_db"]
        silver[t] = save(history.snapshot(prev(f"silver/{t}"), bronze[t], spec(t).key, cols,
                                          list(h.tracked), run_ts, h.close_on_delete),
                         f"silver/{t}")
    lines = stage_order_items(bronze["order_items"])
    orders = history.current(silver["orders"])
    gold = {
        "dim_customers": dim_customers_from(silver["customers"]),
        "dim_products": dim_products_from(silver["products"], bronze["categories"]),
        "fct_orders": order_fact(orders, dim_customers_from(silver["customers"]), lines),
        "fct_order_items": order_item_fact(lines, orders, history.current(silver["products"]),
                                           bronze["categories"]),
        "rpt_category_closure": category_closure(bronze["categories"], links),
    }
    gold = {name: save(df, f"gold/{name}") for name, df in gold.items()}
    not_null = union_all([null_counts(bronze[t], t,
                                      [c for c in spec(t).columns if c not in spec(t).optional])
                          for t in DOMAIN_TABLES])
    unique = union_all([duplicates(bronze["customers"], "customers", "customer_code"),
                        duplicates(bronze["products"], "products", "sku")])
    rel = union_all([orphans(bronze[c], c, col, bronze[p], p, spec(p).key)
                     for c, col, p in [("products", "category_id", "categories"),
                                       ("orders", "customer_id", "customers"),
                                       ("order_items", "order_id", "orders"),
                                       ("order_items", "product_id", "products")]])
    tests = save(run_summary(not_null, unique, rel), "tests")
    counts = row_counts(bronze)
    enforce_min_rows(below_minimum(counts))
    if fail_on_tests:
        from tessera.plans.checks import enforce_checks
        enforce_checks(tests)
    test_status = tests.where(F.col("check_type") == "summary").select("status").first()[0]
    layers = ([("bronze", t, df) for t, df in bronze.items()]
              + [("silver", t, df) for t, df in silver.items()]
              + [("gold", t, df) for t, df in gold.items()])
    summary = union_all([df.agg(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"),
                                F.count(F.lit(1)).alias("row_count"))
                         for layer, t, df in layers])
    return summary.withColumn("status", F.lit(test_status)).withColumn(
        "run_ts", F.lit(run_ts).cast("timestamp_ntz"))


def refresh_domain_orders(spark: SparkSession, tables_dir: str,
                          run_ts: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """One end-to-end refresh of the orders domain over the whole change log."""
    run_dir = new_work_dir(spark, "refresh_domain_orders")
    return refresh_orders_domain(spark, read_raw(spark, tables_dir),
                                 read_table(spark, tables_dir, "category_links"),
                                 run_dir, run_ts)
