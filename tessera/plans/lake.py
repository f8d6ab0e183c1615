"""File-only path: silver and gold built from the typed replication export.

The export carries one row per captured version (``dms_op``,
``dms_commit_ts``, ``updated_at``); silver keeps the latest version per key
and drops keys whose latest version is a delete.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import latest_per_key_desc, not_delete
from tessera.sources import outputs
from tessera.sources.tables import read_table

DEFAULT_RUN_DATE = _dt.date(2026, 1, 1)

# Per table: key and the version order (greatest wins, nulls lowest).
SILVER_ORDER = {
    "customers": ("customer_id", ["dms_commit_ts", "updated_at", "created_at"]),
    "products": ("product_id", ["dms_commit_ts", "updated_at", "created_at"]),
    "orders": ("order_id", ["dms_commit_ts", "updated_at", "order_date"]),
    "order_items": ("order_item_id", ["dms_commit_ts", "updated_at", "created_at"]),
}


def silver(export: DataFrame, table: str,
           run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Latest live version per key, stamped with the load date (yyyyMMdd)."""
    key, order = SILVER_ORDER[table]
    latest = latest_per_key_desc(export, key, order)
    out = latest.where(not_delete("dms_op"))
    if table == "order_items":
        out = out.withColumn("line_total",
                             (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)"))
    return out.withColumn("load_dt", F.lit(run_date.strftime("%Y%m%d")))


def gold_orders(silver_orders: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Each silver order with its item quantity and gross revenue."""
    per_order = silver_items.groupBy("order_id").agg(
        F.sum("quantity").alias("_qty"), F.sum("line_total").alias("_rev"))
    return (silver_orders.join(per_order, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "order_date",
                    F.col("updated_at").alias("order_updated_at"),
                    F.coalesce("_qty", F.lit(0)).cast("bigint").alias("total_items"),
                    F.coalesce("_rev", F.lit(0)).cast("decimal(38,4)").alias("gross_revenue")))


def gold_dimensions(silver_customers: DataFrame, silver_products: DataFrame):
    """Customer and product dimensions projected from silver."""
    customers = silver_customers.select("customer_id", "first_name", "last_name", "email",
                                        "created_at", "updated_at")
    products = silver_products.select("product_id", "sku", "product_name", "category",
                                      "price", "created_at", "updated_at")
    return customers, products


def promote(spark: SparkSession, silver_folder: str, gold_folder: str,
            tables=("customers", "orders", "products")) -> None:
    """Unchanged silver-to-gold copy of the listed tables."""
    for t in tables:
        outputs.saved(spark.read.parquet(f"{silver_folder}/{t}"), gold_folder, t)


def _silver(spark: SparkSession, tables_dir: str, table: str, run_date: _dt.date, out: str | None) -> DataFrame:
    """Build one silver table in the folder ``out`` (a new one by default)."""
    rows = silver(read_table(spark, tables_dir, f"lake_{table}"), table, run_date)
    return outputs.saved(rows, outputs.run_folder(spark, "lake_silver", out), table)


def lake_silver_customers(spark: SparkSession, tables_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                          out: str | None = None) -> DataFrame:
    """Silver customers from the export."""
    return _silver(spark, tables_dir, "customers", run_date, out)


def lake_silver_products(spark: SparkSession, tables_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                         out: str | None = None) -> DataFrame:
    """Silver products from the export."""
    return _silver(spark, tables_dir, "products", run_date, out)


def lake_silver_orders(spark: SparkSession, tables_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                       out: str | None = None) -> DataFrame:
    """Silver orders from the export."""
    return _silver(spark, tables_dir, "orders", run_date, out)


def lake_silver_order_items(spark: SparkSession, tables_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                            out: str | None = None) -> DataFrame:
    """Silver order lines with the line total computed."""
    return _silver(spark, tables_dir, "order_items", run_date, out)


def lake_gold_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gold order fact from silver orders and lines, written with its two dimensions."""
    folder = outputs.run_folder(spark, "lake_gold", out)
    rows = {t: silver(read_table(spark, tables_dir, f"lake_{t}"), t) for t in SILVER_ORDER}
    customers, products = gold_dimensions(rows["customers"], rows["products"])
    outputs.saved(customers, folder, "customers")
    outputs.saved(products, folder, "products")
    return outputs.saved(gold_orders(rows["orders"], rows["order_items"]), folder, "orders")


def dedupe_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One arbitrary row per key (a grouped first(), combined map-side)."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def dedupe_lake_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id from the export."""
    return dedupe_keys(read_table(spark, tables_dir, "lake_orders"), "order_id")


# DuckDB statement of the file-only gold order fact.
LAKE_GOLD_ORDERS_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dms_commit_ts DESC NULLS LAST,
           updated_at DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM lake_orders) WHERE rn = 1 AND (dms_op IS NULL OR dms_op <> 'D')
),
i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY dms_commit_ts DESC NULLS LAST,
           updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM lake_order_items) WHERE rn = 1 AND (dms_op IS NULL OR dms_op <> 'D')
),
agg AS (SELECT order_id, sum(quantity) AS q, sum(quantity * unit_price) AS r FROM i GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.updated_at AS order_updated_at,
       coalesce(agg.q, 0) AS total_items, coalesce(agg.r, 0) AS gross_revenue
FROM o LEFT JOIN agg USING (order_id)
"""


def _gold_dimension(spark: SparkSession, tables_dir: str, name: str, out: str | None) -> DataFrame:
    rows = gold_dimensions(*(silver(read_table(spark, tables_dir, f"lake_{t}"), t)
                             for t in ("customers", "products")))[name == "products"]
    return outputs.saved(rows, outputs.run_folder(spark, "lake_gold", out), name)


def lake_gold_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gold customer dimension projected from silver customers."""
    return _gold_dimension(spark, tables_dir, "customers", out)


def lake_gold_products(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gold product dimension projected from silver products."""
    return _gold_dimension(spark, tables_dir, "products", out)


# DuckDB statements of the file-only silver tables: the latest
# version per key (nulls lowest, remaining columns as tie-break), deletes dropped.
LAKE_SILVER_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, created_at, dms_op, dms_commit_ts,
       updated_at, '20260101' AS load_dt
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        dms_commit_ts DESC NULLS LAST, updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        dms_op DESC NULLS LAST) AS rn
      FROM lake_customers)
WHERE rn = 1 AND (dms_op IS NULL OR dms_op <> 'D')
"""

LAKE_SILVER_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_date, dms_op, dms_commit_ts, updated_at,
       '20260101' AS load_dt
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        dms_commit_ts DESC NULLS LAST, updated_at DESC NULLS LAST, order_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST, dms_op DESC NULLS LAST) AS rn
      FROM lake_orders)
WHERE rn = 1 AND (dms_op IS NULL OR dms_op <> 'D')
"""

LAKE_SILVER_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, created_at, dms_op,
       dms_commit_ts, updated_at, quantity * unit_price AS line_total, '20260101' AS load_dt
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY
        dms_commit_ts DESC NULLS LAST, updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
        unit_price DESC NULLS LAST, dms_op DESC NULLS LAST) AS rn
      FROM lake_order_items)
WHERE rn = 1 AND (dms_op IS NULL OR dms_op <> 'D')
"""
