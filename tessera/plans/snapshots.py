"""Silver layer: Type 2 histories of seven source tables over monthly runs.

Each history is built from the raw change log in one pass (see
:func:`tessera.operators.history.history_over_runs`): the source of run k is
the bronze table built from raw rows landed before run k.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history, routing
from tessera.sources import outputs
from tessera.sources.tables import read_raw
from tessera.specs import spec


@dataclass(frozen=True)
class HistorySpec:
    table: str
    tracked: tuple[str, ...]
    close_on_delete: bool  # False: a hard-deleted key keeps its open version


HISTORIES = {
    "customers": HistorySpec("customers", ("full_name", "email", "country"), True),
    "products": HistorySpec("products", ("product_name", "list_price", "is_active",
                                         "category_id"), True),
    "orders": HistorySpec("orders", ("status", "total_amount", "notes"), False),
    "employees": HistorySpec("employees", ("full_name", "salary", "dept_id",
                                           "hire_date"), True),
    "accounts": HistorySpec("accounts", ("name", "region"), True),
    "opportunities": HistorySpec("opportunities", ("stage", "amount_usd",
                                                   "close_date"), False),
    "sku": HistorySpec("sku", ("descr", "unit_cost"), True),
}


def version_columns(table: str) -> list[str]:
    return spec(table).columns + ["_source_db"]


def history_from_raw(raw: DataFrame, table: str,
                     runs: list[_dt.datetime] | None = None) -> DataFrame:
    """Type 2 history of one table after the given snapshot runs."""
    runs = runs or history.monthly_runs()
    h = HISTORIES[table]
    s = spec(table)
    events = routing.typed_events(raw, s)
    cols = version_columns(table)
    states = history.states_by_run(events, s.key, cols, runs)
    return history.history_over_runs(states, s.key, cols, list(h.tracked), runs,
                                     close_on_delete=h.close_on_delete)


def current_versions(raw: DataFrame, table: str,
                     runs: list[_dt.datetime] | None = None) -> DataFrame:
    return history.current(history_from_raw(raw, table, runs))


def _history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return history_from_raw(read_raw(spark, tables_dir), table)


def scd2_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history: versions on name, email or country change."""
    return _history(spark, tables_dir, "customers")


def scd2_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product history: versions on name, price, active flag or category change."""
    return _history(spark, tables_dir, "products")


def scd2_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history: versions on status, total or notes change; deletes stay open."""
    return _history(spark, tables_dir, "orders")


def scd2_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee history: versions on name, salary, department or hire date change."""
    return _history(spark, tables_dir, "employees")


def scd2_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM account history: versions on name or region change."""
    return _history(spark, tables_dir, "accounts")


def scd2_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunity history: versions on stage, amount or close date; deletes stay open."""
    return _history(spark, tables_dir, "opportunities")


def scd2_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU cost history: versions on description or unit cost change."""
    return _history(spark, tables_dir, "sku")


def dim_customers_from(customers_history: DataFrame) -> DataFrame:
    cur = history.current(customers_history)
    return cur.select("customer_id", "customer_code", "full_name", "email", "country",
                      "created_at", F.col("valid_from").alias("_valid_from"),
                      F.col("updated_at").alias("_last_changed_at"))


def dim_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Customer dimension: the current version of every customer."""
    return outputs.saved(dim_customers_from(_history(spark, tables_dir, "customers")),
                         outputs.run_folder(spark, "dim_customers", out), "dim_customers")


def dim_products_from(products_history: DataFrame, categories: DataFrame) -> DataFrame:
    cur = history.current(products_history)
    cats = categories.select("category_id", "category_name",
                             F.col("description").alias("category_description"))
    return (cur.join(cats, "category_id", "left")
               .select("product_id", "sku", "product_name", "list_price", "is_active",
                       "category_id", "category_name", "category_description",
                       F.col("valid_from").alias("_valid_from")))


def dim_products(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Product dimension with the name and description of each product's category."""
    from tessera.plans.bronze import bronze_from_raw
    raw = read_raw(spark, tables_dir)
    rows = dim_products_from(history_from_raw(raw, "products"), bronze_from_raw(raw, "categories"))
    return outputs.saved(rows, outputs.run_folder(spark, "dim_products", out), "dim_products")


def sku_cost_as_of(spark: SparkSession, tables_dir: str,
                   as_of: _dt.datetime = _dt.datetime(2025, 7, 15)) -> DataFrame:
    """SKU costs in force at a given time, read from the cost history."""
    h = _history(spark, tables_dir, "sku")
    return history.as_of(h, as_of).select("sku_id", "sku_code", "descr", "unit_cost",
                                          "valid_from", "valid_to")
