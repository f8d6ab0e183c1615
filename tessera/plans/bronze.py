"""Bronze layer: typed current-state tables merged from the raw change log.

Each bronze table is built in one run from every raw change row of its source
table: route, type, drop events whose fields fail to cast, take the latest
event per key (commit time, then sequence, then landing time, nulls first)
and drop keys whose latest event is a delete.  One shuffle on the key; the
merge aggregate is combined map-side so repeated deliveries cost nothing
downstream.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import merge, routing
from tessera.sources import outputs
from tessera.sources.tables import read_raw
from tessera.specs import BRONZE_META, EVENT_ORDER, TableSpec, spec


def bronze_from_raw(raw: DataFrame, table: str | TableSpec) -> DataFrame:
    """Current state of one source table from a raw change log."""
    s = table if isinstance(table, TableSpec) else spec(table)
    events = routing.typed_events(raw, s)
    state = merge.current_state(events, s.key, s.columns)
    return state.select(*s.columns, *BRONZE_META)


class BronzeSet:
    """Several bronze tables built from one scan and one shuffle of the raw log.

    Valid events of all the tables are reduced to the latest event per
    (table, key) in a single aggregate, keeping the raw payload text; each
    table then parses only its winning payloads.  Every table read from the
    set shares that aggregate, so Spark reuses its exchange instead of
    scanning and shuffling the raw log once per table.
    """

    def __init__(self, raw: DataFrame, names: list[str]):
        self.specs = tuple(spec(n) for n in names)
        packed = F.struct(*[F.col(c) for c in EVENT_ORDER + ["v", "_op", "_source_db"]])
        # The table name is also kept as an aggregate output (``_t``): a filter
        # on it stays above the aggregate, so every table read from the set
        # shares one exchange instead of each pushing its own filter below.
        self.winners = (routing.routed_valid(raw, self.specs)
                        .groupBy("source_table", "key_id")
                        .agg(F.max(packed).alias("_w"), F.max("source_table").alias("_t")))

    def __getitem__(self, name: str) -> DataFrame:
        s = spec(name)
        rows = self.winners.where((F.col("_t") == F.lit(s.source_table))
                                  & merge.not_delete("_w._op"))
        parsed = rows.select(F.col("_w").alias("_w"),
                             routing.payload_struct(s, "_w.v").alias("_p"))
        meta = [F.col("_w").getField(c).alias(c) for c in BRONZE_META]
        return parsed.select(*routing.typed_columns(s), *meta)


def bronze_set(raw: DataFrame, *names: str) -> BronzeSet:
    return BronzeSet(raw, list(names))


def bronze_events(raw: DataFrame, table: str | TableSpec) -> DataFrame:
    """Valid typed events of one table (the bronze merge's input)."""
    s = table if isinstance(table, TableSpec) else spec(table)
    return routing.typed_events(raw, s)


def write_bronze(state: DataFrame, folder: str, name: str, run_ts: _dt.datetime) -> DataFrame:
    """Write a bronze table, stamping ``_loaded_at`` with the run time."""
    return outputs.saved(state.withColumn("_loaded_at", F.lit(run_ts).cast("timestamp_ntz")), folder, name)


def load_bronze(spark: SparkSession, tables_dir: str, table: str, out: str | None = None) -> DataFrame:
    """Merge one table, write it into the folder ``out`` (a new one by default)
    and return its rows."""
    state = bronze_from_raw(read_raw(spark, tables_dir), table)
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return write_bronze(state, outputs.run_folder(spark, f"bronze_{table}", out), table, run_ts) \
        .select(*state.columns)


def bronze_categories(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current categories."""
    return load_bronze(spark, tables_dir, "categories", out)


def bronze_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current customers (absent country stays null; no default here)."""
    return load_bronze(spark, tables_dir, "customers", out)


def bronze_products(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current products."""
    return load_bronze(spark, tables_dir, "products", out)


def bronze_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current order headers; events that fail to cast are kept beside them."""
    out = outputs.run_folder(spark, "bronze_orders", out)
    unfit = routing.rejects(read_raw(spark, tables_dir)).where(
        F.col("source_table") == spec("orders").source_table)
    outputs.saved(unfit, out, "orders_rejects")
    return load_bronze(spark, tables_dir, "orders", out)


def bronze_order_items(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current order lines, line total as sent."""
    return load_bronze(spark, tables_dir, "order_items", out)


def bronze_departments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current departments."""
    return load_bronze(spark, tables_dir, "departments", out)


def bronze_employees(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current employees; the source row version is not loaded."""
    return load_bronze(spark, tables_dir, "employees", out)


def bronze_payroll_runs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current payroll runs."""
    return load_bronze(spark, tables_dir, "payroll_runs", out)


def bronze_payroll_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current payroll lines, net pay as sent."""
    return load_bronze(spark, tables_dir, "payroll_lines", out)


def bronze_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current CRM accounts."""
    return load_bronze(spark, tables_dir, "accounts", out)


def bronze_contacts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current CRM contacts."""
    return load_bronze(spark, tables_dir, "contacts", out)


def bronze_opportunities(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current CRM opportunities."""
    return load_bronze(spark, tables_dir, "opportunities", out)


def bronze_warehouses(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current warehouses."""
    return load_bronze(spark, tables_dir, "warehouses", out)


def bronze_sku(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Current SKUs; negative costs are kept (they are flagged elsewhere)."""
    return load_bronze(spark, tables_dir, "sku", out)


def bronze_stock_movements(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The stock movement journal."""
    return load_bronze(spark, tables_dir, "stock_movements", out)


def route_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw row with its source table and key."""
    raw = read_raw(spark, tables_dir)
    return routing.route(raw.distinct())


def bronze_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantined raw rows: unroutable, or with fields that fail to cast."""
    return outputs.saved(routing.rejects(read_raw(spark, tables_dir)),
                         outputs.run_folder(spark, "bronze_rejects", out), "rejects")


def schema_drift(raw: DataFrame) -> DataFrame:
    """Per source table and payload field: presence, JSON nulls, absence, time span."""
    routed = (raw.distinct()
                 .withColumn("source_table", routing.source_table_expr())
                 .where(F.col("source_table").isNotNull()))
    fields = routed.select(
        "source_table", "_loaded_at",
        F.explode(F.from_json("v", "map<string,string>")).alias("field", "value"))
    per_field = fields.groupBy("source_table", "field").agg(
        F.count(F.lit(1)).alias("rows_present"),
        F.count_if(F.col("value").isNull()).alias("rows_null"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"))
    # One row per source table: small and bounded by the number of tables.
    totals = routed.groupBy("source_table").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_field.join(F.broadcast(totals), "source_table")
                     .select("source_table", "field", "rows_present", "rows_null",
                             (F.col("_rows") - F.col("rows_present")).alias("rows_absent"),
                             "first_loaded_at", "last_loaded_at"))


def raw_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payload fields each source table's landed rows carry, and when."""
    return schema_drift(read_raw(spark, tables_dir))


# DuckDB statement of the orders merge over the same tables:
# exact repeats count once, invalid casts are ignored, the latest event per
# key wins (commit time, sequence, landing time, nulls first), deletes remove.
BRONZE_ORDERS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM cdc_raw),
ev AS (
  SELECT *,
    json_extract_string(v, '$.OrderId') AS f_id,
    json_extract_string(v, '$.CustomerId') AS f_cust,
    json_extract_string(v, '$.OrderDate') AS f_date,
    json_extract_string(v, '$.Status') AS f_status,
    json_extract_string(v, '$.TotalAmount') AS f_total,
    json_extract_string(v, '$.Notes') AS f_notes
  FROM raw
  WHERE _table = 'Orders'
     OR (_table IS NULL AND json_extract_string(v, '$.OrderId') IS NOT NULL
         AND json_extract_string(v, '$.TotalAmount') IS NOT NULL)
),
valid AS (
  SELECT TRY_CAST(f_id AS BIGINT) AS order_id, TRY_CAST(f_cust AS BIGINT) AS customer_id,
         TRY_CAST(f_date AS DATE) AS order_date, f_status AS status,
         TRY_CAST(f_total AS DECIMAL(18,4)) AS total_amount, f_notes AS notes,
         _op, _commit_ts, _seq, _loaded_at, _source_db
  FROM ev
  WHERE NOT (f_id IS NOT NULL AND TRY_CAST(f_id AS BIGINT) IS NULL)
    AND NOT (f_cust IS NOT NULL AND TRY_CAST(f_cust AS BIGINT) IS NULL)
    AND NOT (f_date IS NOT NULL AND TRY_CAST(f_date AS DATE) IS NULL)
    AND NOT (f_total IS NOT NULL AND TRY_CAST(f_total AS DECIMAL(18,4)) IS NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _commit_ts DESC NULLS LAST,
         _seq DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST,
         order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
         notes DESC NULLS LAST, _op DESC NULLS LAST) AS rn
  FROM valid
)
SELECT order_id, customer_id, order_date, status, total_amount, notes,
       _op, _commit_ts, _seq, _source_db
FROM ranked WHERE rn = 1 AND (_op IS NULL OR _op <> 'D')
"""


# DuckDB statement of the order-lines merge, with the same tie-break order.
BRONZE_ORDER_ITEMS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM cdc_raw),
ev AS (
  SELECT *,
    json_extract_string(v, '$.OrderItemId') AS f_id,
    json_extract_string(v, '$.OrderId') AS f_order,
    json_extract_string(v, '$.ProductId') AS f_product,
    json_extract_string(v, '$.Quantity') AS f_qty,
    json_extract_string(v, '$.UnitPrice') AS f_price,
    json_extract_string(v, '$.LineTotal') AS f_total
  FROM raw
  WHERE _table = 'OrderItems'
     OR (_table IS NULL AND json_extract_string(v, '$.OrderItemId') IS NOT NULL)
),
valid AS (
  SELECT TRY_CAST(f_id AS BIGINT) AS order_item_id, TRY_CAST(f_order AS BIGINT) AS order_id,
         TRY_CAST(f_product AS BIGINT) AS product_id, TRY_CAST(f_qty AS BIGINT) AS quantity,
         TRY_CAST(f_price AS DECIMAL(18,4)) AS unit_price,
         TRY_CAST(f_total AS DECIMAL(18,4)) AS line_total,
         _op, _commit_ts, _seq, _loaded_at, _source_db
  FROM ev
  WHERE NOT (f_id IS NOT NULL AND TRY_CAST(f_id AS BIGINT) IS NULL)
    AND NOT (f_order IS NOT NULL AND TRY_CAST(f_order AS BIGINT) IS NULL)
    AND NOT (f_product IS NOT NULL AND TRY_CAST(f_product AS BIGINT) IS NULL)
    AND NOT (f_qty IS NOT NULL AND TRY_CAST(f_qty AS BIGINT) IS NULL)
    AND NOT (f_price IS NOT NULL AND TRY_CAST(f_price AS DECIMAL(18,4)) IS NULL)
    AND NOT (f_total IS NOT NULL AND TRY_CAST(f_total AS DECIMAL(18,4)) IS NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _commit_ts DESC NULLS LAST,
         _seq DESC NULLS LAST, _loaded_at DESC NULLS LAST, order_id DESC NULLS LAST,
         product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
         line_total DESC NULLS LAST, _op DESC NULLS LAST) AS rn
  FROM valid
)
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_total,
       _op, _commit_ts, _seq, _source_db
FROM ranked WHERE rn = 1 AND (_op IS NULL OR _op <> 'D')
"""
