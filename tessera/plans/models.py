"""Gold layer: facts, reports and audits over bronze, staging and histories.

Aggregations run before joins wherever the result allows it, so the hot
customer (a fifth of all orders) and the hot warehouse (a third of all stock
movements) are combined map-side instead of being shuffled row by row.
Joins to dimensions are left to the planner: it broadcasts a side only when
its measured size is under the broadcast threshold and otherwise sort-merges
with adaptive skew splitting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import format_money
from tessera.operators import history
from tessera.plans.bronze import bronze_from_raw, bronze_set
from tessera.plans.snapshots import dim_customers_from, history_from_raw
from tessera.plans.staging import stage_order_items, stage_payroll_lines
from tessera.sources.tables import read_raw, read_table

DEFAULT_TIERS = (100, 500)
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
DEFAULT_RUN_TS = _dt.datetime(2026, 1, 1)


# ---------------------------------------------------------------- order fact

def line_aggregates(lines: DataFrame) -> DataFrame:
    """Per order: line count, total quantity and gross revenue."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("gross_revenue"))


def first_orders(orders: DataFrame) -> DataFrame:
    """The earliest order of each customer by (order_date, order_id).

    A grouped minimum, combined map-side, so the hot customer costs one
    partial row per mapper; the result is keyed by order id, which joins
    back without skew.
    """
    firsts = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.min(F.struct("order_date", "order_id")).alias("_f")))
    return firsts.select(F.col("_f.order_id").alias("order_id"),
                         F.lit(True).alias("_is_first"))


def order_fact(current_orders: DataFrame, customers: DataFrame, lines: DataFrame,
               tiers: tuple = DEFAULT_TIERS, all_orders: DataFrame | None = None) -> DataFrame:
    """One row per current order with customer, tier, repeat flag and line totals.

    ``all_orders`` (default: ``current_orders``) are the orders the repeat
    flag looks at, so a subset of orders can be rebuilt on its own.
    """
    lo, hi = tiers
    cust = customers.select("customer_id",
                            F.col("full_name").alias("customer_name"),
                            F.col("email").alias("customer_email"),
                            F.col("country").alias("customer_country"))
    aggs = line_aggregates(lines)
    total = F.col("total_amount")
    tier = (F.when(total < F.lit(lo), "LOW")
             .when(total < F.lit(hi), "MEDIUM")
             .otherwise("HIGH"))
    ship = F.when(F.col("status") == "Closed",
                  F.datediff(F.to_date("updated_at"), F.col("order_date")))
    return (current_orders
            .join(cust, "customer_id", "left")
            .join(first_orders(current_orders if all_orders is None else all_orders),
                  "order_id", "left")
            .join(aggs, "order_id", "left")
            .select("order_id", "customer_id", "customer_name", "customer_email",
                    "customer_country",
                    F.date_format("order_date", "yyyy-MM").alias("order_month"),
                    "order_date", "status", "total_amount",
                    tier.alias("order_value_tier"),
                    (F.col("customer_id").isNotNull()
                     & F.col("_is_first").isNull()).alias("is_repeat_customer"),
                    ship.cast("int").alias("days_to_ship"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
                    F.coalesce("gross_revenue", F.lit(0)).cast("decimal(28,4)")
                     .alias("gross_revenue"),
                    F.col("valid_from").alias("_valid_from"),
                    F.col("updated_at").alias("_updated_at")))


def fct_orders(spark: SparkSession, tables_dir: str,
               tiers: tuple = DEFAULT_TIERS) -> DataFrame:
    """Order fact over current orders, customers and staged lines."""
    raw = read_raw(spark, tables_dir)
    orders = history.current(history_from_raw(raw, "orders"))
    customers = dim_customers_from(history_from_raw(raw, "customers"))
    lines = stage_order_items(bronze_from_raw(raw, "order_items"))
    return order_fact(orders, customers, lines, tiers)


# ----------------------------------------------------------- order line fact

def order_item_fact(lines: DataFrame, current_orders: DataFrame,
                    current_products: DataFrame, categories: DataFrame) -> DataFrame:
    o = current_orders.select("order_id", "customer_id",
                              F.date_format("order_date", "yyyy-MM").alias("order_month"))
    p = current_products.select("product_id", "sku", "product_name", "category_id")
    c = categories.select("category_id", "category_name")
    return (lines.join(o, "order_id", "left")
                 .join(p, "product_id", "left")
                 .join(c, "category_id", "left")
                 .select("order_item_id", "order_id", "customer_id", "order_month",
                         "product_id", "sku", "product_name", "category_id",
                         "category_name", "quantity", "unit_price", "line_total"))


def fct_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line fact with order customer and month and product category."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "order_items", "categories")
    return order_item_fact(stage_order_items(bronze["order_items"]),
                           history.current(history_from_raw(raw, "orders")),
                           history.current(history_from_raw(raw, "products")),
                           bronze["categories"])


# ----------------------------------------------------------- payroll summary

def payroll_summary(lines: DataFrame, current_employees: DataFrame,
                    departments: DataFrame) -> DataFrame:
    e = current_employees.select("employee_id", "dept_id")
    d = departments.select("dept_id", "dept_code", "dept_name")
    enriched = lines.join(e, "employee_id", "left").join(d, "dept_id", "left")
    return enriched.groupBy("run_month", "dept_code").agg(
        F.max(F.struct("_commit_ts", "dept_name")).getField("dept_name").alias("dept_name"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.sum("gross_pay").cast("decimal(28,4)").alias("total_gross_pay"),
        F.sum("net_pay").cast("decimal(28,4)").alias("total_net_pay"))


def fct_payroll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll per month and department: distinct employees, gross and net totals."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "payroll_lines", "payroll_runs", "departments")
    lines = stage_payroll_lines(bronze["payroll_lines"],
                                bronze["payroll_runs"])
    return payroll_summary(lines, history.current(history_from_raw(raw, "employees")),
                           bronze["departments"])


# ------------------------------------------------------------ sales pipeline

def stage_summary(current_opps: DataFrame, current_accounts: DataFrame) -> DataFrame:
    a = current_accounts.select("account_id", "region")
    grouped = current_opps.join(a, "account_id", "left").groupBy("region", "stage").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("total_amount"))
    return grouped.select("region", "stage", "opportunity_count", "total_amount",
                          (F.col("total_amount").cast("double")
                           / F.col("opportunity_count")).alias("avg_amount"))


def fct_crm_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities per region and stage: count, total and average amount."""
    raw = read_raw(spark, tables_dir)
    return stage_summary(history.current(history_from_raw(raw, "opportunities")),
                         history.current(history_from_raw(raw, "accounts")))


# --------------------------------------------------------------- inventory

def inventory_position(movements: DataFrame, warehouses: DataFrame,
                       current_sku: DataFrame) -> DataFrame:
    net = movements.groupBy("wh_id", "sku_id").agg(
        F.sum("qty_change").alias("net_quantity"))
    w = warehouses.select("wh_id", "wh_code")
    s = current_sku.select("sku_id", "sku_code", "unit_cost")
    return (net.join(w, "wh_id", "left").join(s, "sku_id", "left")
               .select("wh_id", "sku_id", "wh_code", "sku_code", "net_quantity",
                       "unit_cost",
                       (F.col("net_quantity") * F.col("unit_cost"))
                       .cast("decimal(38,4)").alias("position_value")))


def fct_inventory_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net signed quantity per warehouse and SKU, valued at the current cost."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "stock_movements", "warehouses")
    return inventory_position(bronze["stock_movements"],
                              bronze["warehouses"],
                              history.current(history_from_raw(raw, "sku")))


def int_stock_movements(spark: SparkSession, tables_dir: str,
                        runs: list[_dt.datetime] | None = None) -> DataFrame:
    """Movements valued at the SKU cost current when each was first appended.

    A movement is appended by the first run after its winning event landed;
    its cost is that of the SKU version in force right after that run.  One
    that landed after the last run keeps its row, without a cost.  The
    version lookup is an equi-join on sku id (at most one version per run)
    plus a range filter.
    """
    from tessera.operators import merge, routing
    from tessera.specs import spec
    runs = runs or history.monthly_runs()
    raw = read_raw(spark, tables_dir)
    s = spec("stock_movements")
    latest = merge.latest_per_key(routing.typed_events(raw, s), s.key,
                                  ["_commit_ts", "_seq", "_loaded_at"],
                                  [c for c in s.columns if c != s.key] + ["_op"])
    moves = (latest.where(merge.not_delete())
                   .withColumn("_append", history.run_time(
                       history.run_index(F.col("_loaded_at"), runs), runs)))
    versions = history_from_raw(raw, "sku", runs).select(
        "sku_id", F.col("sku_code").alias("_v_code"), "unit_cost", "valid_from", "valid_to")
    m = moves.alias("m")
    v = versions.alias("v")
    cond = ((F.col("m.sku_id") == F.col("v.sku_id"))
            & (F.col("v.valid_from") <= F.col("m._append"))
            & (F.col("v.valid_to").isNull() | (F.col("m._append") < F.col("v.valid_to"))))
    valued = m.join(v, cond, "left").select("m.*", "v._v_code", "v.unit_cost")
    w = bronze_from_raw(raw, "warehouses").select("wh_id", "wh_code")
    return (valued.join(w, "wh_id", "left")
                  .select("mov_id", "wh_id", "wh_code", "sku_id",
                          F.col("_v_code").alias("sku_code"), "qty_change", "reason",
                          "mov_date", F.col("unit_cost").alias("cost_at_append"),
                          (F.col("qty_change") * F.col("unit_cost")).cast("decimal(38,4)")
                          .alias("movement_value")))


# ------------------------------------------------------------------ reports

def order_line_detail(lines, current_orders, customers, current_products, categories):
    o = current_orders.select("order_id", "order_date", "status", "customer_id")
    c = customers.select("customer_id", "customer_code", "full_name")
    p = current_products.select("product_id", "sku", "product_name", "category_id")
    k = categories.select("category_id", "category_name")
    return (lines.join(o, "order_id").join(c, "customer_id").join(p, "product_id")
                 .join(k, "category_id")
                 .select("order_id", "order_date", "status", "customer_code", "full_name",
                         "order_item_id", "sku", "product_name", "category_name",
                         "quantity", "unit_price", "line_total",
                         format_money("line_total").alias("line_total_fmt")))


def rpt_order_line_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its current order, customer, product and category."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "order_items", "categories")
    return order_line_detail(
        stage_order_items(bronze["order_items"]),
        history.current(history_from_raw(raw, "orders")),
        dim_customers_from(history_from_raw(raw, "customers")),
        history.current(history_from_raw(raw, "products")),
        bronze["categories"])


def open_orders(current_orders: DataFrame, customers: DataFrame,
                as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    c = customers.select("customer_id", "customer_code", "full_name")
    return (current_orders.where(F.col("status") == "Open")
            .join(c, "customer_id")
            .select("order_id", "order_date", "customer_code", "full_name",
                    "total_amount", format_money("total_amount").alias("total_fmt"),
                    F.datediff(F.lit(as_of), F.col("order_date")).alias("days_open")))


def rpt_open_orders(spark: SparkSession, tables_dir: str,
                    as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open orders with customer, formatted total and days open."""
    raw = read_raw(spark, tables_dir)
    return open_orders(history.current(history_from_raw(raw, "orders")),
                       dim_customers_from(history_from_raw(raw, "customers")), as_of)


def customer_order_totals(customers: DataFrame, current_orders: DataFrame) -> DataFrame:
    per_customer = current_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_amount").alias("_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(28,4)")
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_code", "full_name",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    spend.alias("total_spend"), "first_order_date", "last_order_date",
                    format_money(spend).alias("total_spend_fmt")))


def rpt_customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, spend, first and last order dates, formatted spend."""
    raw = read_raw(spark, tables_dir)
    return customer_order_totals(dim_customers_from(history_from_raw(raw, "customers")),
                                 history.current(history_from_raw(raw, "orders")))


def stock_orders(movements: DataFrame, warehouses: DataFrame,
                 current_sku: DataFrame) -> DataFrame:
    w = warehouses.select("wh_id", "wh_code")
    s = current_sku.select("sku_id", "sku_code", "unit_cost")
    return (movements.join(w, "wh_id").join(s, "sku_id")
            .select("mov_id", "wh_code", "sku_code", "qty_change", "reason", "mov_date",
                    "unit_cost",
                    (F.col("qty_change") * F.col("unit_cost")).cast("decimal(38,4)")
                    .alias("movement_value")))


def rpt_stock_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements valued at each SKU's current cost."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "stock_movements", "warehouses")
    return stock_orders(bronze["stock_movements"],
                        bronze["warehouses"],
                        history.current(history_from_raw(raw, "sku")))


AUDITED_TABLES = [("customers", "customers"), ("products", "products"),
                  ("orders", "orders"), ("order_items", "order_items"),
                  ("employees", "erp_employees"), ("opportunities", "crm_opportunities"),
                  ("stock_movements", "inv_stock_movements")]


def ingestion_audit(tables: dict[str, DataFrame],
                    run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    parts = [df.agg(F.lit(label).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.max("_commit_ts").alias("max_commit_ts"))
             for label, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz"))


def audit_ingestion(spark: SparkSession, tables_dir: str,
                    run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Row count and newest commit time of seven bronze tables."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, *[t for t, _ in AUDITED_TABLES])
    return ingestion_audit({label: bronze[t] for t, label in AUDITED_TABLES}, run_ts)


def line_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (orders.select("order_id").join(per_order, "order_id", "left")
                  .select("order_id", F.coalesce("_n", F.lit(0)).cast("bigint")
                          .alias("line_count")))


def order_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order, zero for orders without lines."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "orders", "order_items")
    return line_counts(bronze["orders"], bronze["order_items"])


# ------------------------------------------------------------ category graph

def category_closure(categories: DataFrame, links: DataFrame,
                     max_depth: int = 5) -> DataFrame:
    """Ancestor/descendant pairs reachable by walks of 1..max_depth edges.

    Each level joins the previous level's distinct (ancestor, descendant)
    pairs to the edge list, so a level never holds more than one row per
    pair however many walks reach it.  Self rows at depth 0 for every node.
    """
    edges = links.select(F.col("parent_category_id").alias("a"),
                         F.col("child_category_id").alias("d")).distinct()
    level = edges
    levels = [edges.withColumn("depth", F.lit(1))]
    for depth in range(2, max_depth + 1):
        level = (level.alias("l").join(edges.alias("e"), F.col("l.d") == F.col("e.a"))
                      .select(F.col("l.a").alias("a"), F.col("e.d").alias("d"))
                      .distinct())
        levels.append(level.withColumn("depth", F.lit(depth)))
    paths = levels[0]
    for lv in levels[1:]:
        paths = paths.unionByName(lv)
    names = categories.select(F.col("category_id").alias("id"),
                              F.col("category_name").alias("name"))
    selfs = names.select(F.col("id").alias("a"), F.col("id").alias("d"),
                         F.lit(0).alias("depth"))
    allp = paths.unionByName(selfs)
    na = names.select(F.col("id").alias("a"), F.col("name").alias("ancestor_name"))
    nd = names.select(F.col("id").alias("d"), F.col("name").alias("descendant_name"))
    return (allp.join(na, "a").join(nd, "d")
                .select(F.col("a").alias("ancestor_id"), F.col("d").alias("descendant_id"),
                        F.col("depth").cast("int").alias("depth"),
                        "ancestor_name", "descendant_name"))


def rpt_category_closure(spark: SparkSession, tables_dir: str,
                         max_depth: int = 5) -> DataFrame:
    """Category closure table within five hops, with both names."""
    raw = read_raw(spark, tables_dir)
    return category_closure(bronze_from_raw(raw, "categories"),
                            read_table(spark, tables_dir, "category_links"), max_depth)


# ------------------------------------------------------- intermediate models

def int_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with the customer's name, email and country."""
    raw = read_raw(spark, tables_dir)
    orders = history.current(history_from_raw(raw, "orders"))
    cust = dim_customers_from(history_from_raw(raw, "customers")).select(
        "customer_id", F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"), F.col("country").alias("customer_country"))
    return orders.join(cust, "customer_id", "left").select(
        "order_id", "customer_id", "customer_name", "customer_email", "customer_country",
        "order_date", "status", "total_amount", "notes",
        F.col("valid_from").alias("_valid_from"), F.col("updated_at").alias("_last_changed_at"))


def int_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines with the current product's SKU, name and category."""
    raw = read_raw(spark, tables_dir)
    products = history.current(history_from_raw(raw, "products")).select(
        "product_id", "sku", "product_name", "category_id")
    return (stage_order_items(bronze_from_raw(raw, "order_items"))
            .join(products, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "sku", "product_name",
                    "category_id", "quantity", "unit_price", "line_total", "_commit_ts"))


def int_payroll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payroll lines with the current employee and their department."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "payroll_lines", "payroll_runs", "departments")
    lines = stage_payroll_lines(bronze["payroll_lines"],
                                bronze["payroll_runs"])
    emps = history.current(history_from_raw(raw, "employees")).select(
        "employee_id", "emp_code", F.col("full_name").alias("employee_name"), "dept_id")
    depts = bronze["departments"].select("dept_id", "dept_code", "dept_name",
                                                       "budget_usd")
    return (lines.join(emps, "employee_id", "left").join(depts, "dept_id", "left")
                 .select("line_id", "run_id", "run_month", "run_status", "employee_id",
                         "emp_code", "employee_name", "dept_id", "dept_code", "dept_name",
                         "budget_usd", "gross_pay", "net_pay", "_commit_ts"))


def int_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current opportunities with the current account's name and region."""
    raw = read_raw(spark, tables_dir)
    accounts = history.current(history_from_raw(raw, "accounts")).select(
        "account_id", F.col("name").alias("account_name"), "region")
    return (history.current(history_from_raw(raw, "opportunities"))
            .join(accounts, "account_id", "left")
            .select("opp_id", "account_id", "account_name", "region", "title", "stage",
                    "amount_usd", "close_date", F.col("valid_from").alias("_valid_from")))


def _line_count_sql() -> str:
    from tessera.plans.bronze import BRONZE_ORDER_ITEMS_SQL, BRONZE_ORDERS_SQL
    return ("WITH orders AS (" + BRONZE_ORDERS_SQL + "),\n"
            "items AS (" + BRONZE_ORDER_ITEMS_SQL + ")\n"
            "SELECT o.order_id, count(i.order_item_id) AS line_count\n"
            "FROM orders o LEFT JOIN items i ON i.order_id = o.order_id GROUP BY o.order_id")


# DuckDB statement of the line counts, over the two merges.
ORDER_LINE_COUNT_SQL = _line_count_sql()
