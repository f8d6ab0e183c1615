"""Staging models: current bronze rows with source gaps filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import bronze_from_raw, bronze_set
from tessera.sources.tables import read_raw

# Net pay is 92% of gross pay when the source did not send it.
NET_PAY_RATE = "0.92"


def filled_line_total() -> Column:
    """The line total, where missing quantity x unit price."""
    return F.coalesce(F.col("line_total"), (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,4)"))


def filled_net_pay() -> Column:
    """Net pay, where missing a fixed share of gross pay."""
    computed = F.round(F.col("gross_pay") * F.lit(NET_PAY_RATE).cast("decimal(3,2)"), 4)
    return F.coalesce(F.col("net_pay"), computed.try_cast("decimal(18,4)"))


def stage_order_items(items: DataFrame) -> DataFrame:
    """Order lines with a missing line total filled from quantity x unit price."""
    return items.select("order_item_id", "order_id", "product_id", "quantity",
                        "unit_price",
                        filled_line_total().alias("line_total"),
                        "_commit_ts", "_source_db")


def stage_payroll_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Payroll lines with net pay filled, plus their run's month and status."""
    run_info = runs.select("run_id", "run_month", F.col("status").alias("run_status"))
    return (lines.join(run_info, "run_id", "left")
                 .select("line_id", "run_id", "employee_id", "gross_pay",
                         filled_net_pay().alias("net_pay"),
                         "run_month", "run_status", "_commit_ts"))


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines."""
    return stage_order_items(bronze_from_raw(read_raw(spark, tables_dir), "order_items"))


def stg_payroll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payroll lines."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "payroll_lines", "payroll_runs")
    return stage_payroll_lines(bronze["payroll_lines"],
                               bronze["payroll_runs"])


def _staged_lines_sql() -> str:
    from tessera.plans.bronze import BRONZE_ORDER_ITEMS_SQL
    return ("WITH items AS (" + BRONZE_ORDER_ITEMS_SQL + ")\n"
            "SELECT order_item_id, order_id, product_id, quantity, unit_price,\n"
            "       coalesce(line_total, CAST(quantity * unit_price AS DECIMAL(18,4))) AS line_total,\n"
            "       _commit_ts, _source_db FROM items")


# DuckDB statement of the staged order lines, over the order-lines merge.
STG_ORDER_ITEMS_SQL = _staged_lines_sql()
