"""Parameterised reports over the bronze tables.

Routines that answered for one set of arguments produce the whole report;
optional arguments are Column predicates (a null argument drops its filter),
never SQL text.  Ranked reports number rows with :func:`number_rows`, which
sorts by range partitions and offsets each partition by the sizes of the
ones before it, so no single task holds the whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ids import assign_ids
from tessera.plans.bronze import bronze_from_raw, bronze_set
from tessera.sources.tables import read_raw, read_table


def number_rows(df: DataFrame, order: list[Column], col: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    return assign_ids(df, order, 0, col)


def open_order_list(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("status") == "Open")
                  .select("order_id", "customer_id", "order_date", "status", "total_amount")
                  .orderBy("order_date", "order_id"))


def list_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders by ascending order date."""
    return open_order_list(bronze_from_raw(read_raw(spark, tables_dir), "orders"))


SORT_COLUMNS = {"orderdate": "order_date", "totalamount": "total_amount",
                "orderid": "order_id", "status": "status"}


def sort_column(name: str | None) -> str:
    """Map a requested sort column (any case, underscores ignored) to a column."""
    key = (name or "").replace("_", "").lower()
    return SORT_COLUMNS.get(key, "order_date")


def order_search(orders: DataFrame, customers: DataFrame, status: str | None = "Open",
                 country: str | None = None, min_total=100,
                 sort_col: str | None = "TotalAmount",
                 sort_dir: str | None = "DESC") -> DataFrame:
    c = customers.select("customer_id", "customer_code", "country")
    rows = orders.join(c, "customer_id")
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    if country is not None:
        rows = rows.where(F.col("country") == F.lit(country))
    if min_total is not None:
        rows = rows.where(F.col("total_amount") >= F.lit(min_total).cast("decimal(18,4)"))
    col = F.col(sort_column(sort_col))
    ascending = (sort_dir or "").upper() == "ASC"
    key = col.asc_nulls_first() if ascending else col.desc_nulls_last()
    ranked = number_rows(rows.select("order_id", "order_date", "status", "total_amount",
                                     "customer_code", "country"),
                         [key, F.col("order_id").asc()])
    return ranked.select("pos", "order_id", "order_date", "status", "total_amount",
                         "customer_code", "country")


def search_orders(spark: SparkSession, tables_dir: str, status: str | None = "Open",
                  country: str | None = None, min_total=100,
                  sort_col: str | None = "TotalAmount",
                  sort_dir: str | None = "DESC") -> DataFrame:
    """Orders filtered by optional status, country and minimum total, ranked."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "orders", "customers")
    return order_search(bronze["orders"], bronze["customers"],
                        status, country, min_total, sort_col, sort_dir)


DEPT_ORDER = {"salary": "salary", "hire_date": "hire_date", "code": "emp_code"}


def department_report(employees: DataFrame, departments: DataFrame, min_salary=None,
                      order_by: str = "salary") -> DataFrame:
    d = departments.select("dept_id", "dept_code", "dept_name")
    rows = employees.join(d, "dept_id")
    if min_salary is not None:
        rows = rows.where(F.col("salary") >= F.lit(min_salary).cast("decimal(18,4)"))
    col = F.col(DEPT_ORDER.get(order_by, "salary"))
    ranked = number_rows(rows.select("employee_id", "emp_code", "full_name", "hire_date",
                                     "salary", "dept_code", "dept_name"),
                         [col.asc_nulls_first(), F.col("employee_id").asc()])
    return ranked.select("pos", "employee_id", "emp_code", "full_name", "hire_date",
                         "salary", "dept_code", "dept_name")


def dept_report(spark: SparkSession, tables_dir: str, min_salary=None,
                order_by: str = "salary") -> DataFrame:
    """Employees with their department, optionally above a salary floor."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "employees", "departments")
    return department_report(bronze["employees"],
                             bronze["departments"], min_salary, order_by)


def deal_list(opportunities: DataFrame, accounts: DataFrame,
              region: str | None = None) -> DataFrame:
    a = accounts.select("account_id", "account_code", "region")
    rows = opportunities.join(a, "account_id")
    if region is not None:
        rows = rows.where(F.col("region") == F.lit(region))
    ranked = number_rows(rows.select("opp_id", "account_code", "title", "stage", "amount_usd"),
                         [F.col("amount_usd").desc_nulls_last(), F.col("opp_id").asc()])
    return ranked.select("pos", "opp_id", "account_code", "title", "stage", "amount_usd")


def list_open_deals(spark: SparkSession, tables_dir: str,
                    region: str | None = None) -> DataFrame:
    """Opportunities with account code, largest amount first."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "opportunities", "accounts")
    return deal_list(bronze["opportunities"], bronze["accounts"],
                     region)


def movements_report(movements: DataFrame, warehouses: DataFrame, skus: DataFrame,
                     wh_code: str | None = None) -> DataFrame:
    w = warehouses.select("wh_id", "wh_code")
    if wh_code is not None:
        w = w.where(F.col("wh_code") == F.lit(wh_code))
    s = skus.select("sku_id", "sku_code")
    return (movements.join(w, "wh_id").join(s, "sku_id")
                     .select("mov_id", "wh_code", "sku_code", "qty_change", "reason",
                             "mov_date"))


def warehouse_movements(spark: SparkSession, tables_dir: str,
                        wh_code: str | None = None) -> DataFrame:
    """Stock movements with warehouse and SKU codes, optionally for one warehouse."""
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "stock_movements", "warehouses", "sku")
    return movements_report(bronze["stock_movements"],
                            bronze["warehouses"],
                            bronze["sku"], wh_code)


def order_totals_pivot(orders: DataFrame, by: str = "customer_id") -> DataFrame:
    """One summed order-total column per distinct status (sorted), per ``by``.

    The distinct statuses are a handful of values that become the schema, so
    they are read first; with none, there is one 'Open' column.  Orders without
    a status are summed in ``no_status``.  Where names would differ only in
    case, which tables do not allow, the later ones get a number.
    """
    statuses = sorted((r[0] for r in orders.select("status").distinct().collect()),
                      key=lambda v: (v is None, v)) or ["Open"]
    taken, sums = {by.lower()}, []
    for status in statuses:
        name = base = "no_status" if status is None else status
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        own = F.col("status").eqNullSafe(F.lit(status))
        sums.append(F.sum(F.when(own, F.col("total_amount"))).alias(name))
    return orders.groupBy(by).agg(*sums)


def pivot_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, one summed order-total column per order status."""
    return order_totals_pivot(bronze_from_raw(read_raw(spark, tables_dir), "orders"))


# The source caps a number series at 5000 and defaults it to 1000.
SERIES_CAP = 5000
SERIES_DEFAULT = 1000


def series_summary(requests: DataFrame) -> DataFrame:
    """Count and sum of 1..min(N, cap) per request, in closed form."""
    n = F.least(F.coalesce(F.col("N"), F.lit(SERIES_DEFAULT)), F.lit(SERIES_CAP))
    rc = F.greatest(n, F.lit(0)).cast("bigint")
    return requests.select("call_id", F.col("N").alias("n_requested"),
                           rc.alias("row_count"),
                           (rc * (rc + 1) / 2).cast("bigint").alias("sum_n"))


def number_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of the capped number series of every request."""
    from tessera.operators.requests import object_requests
    calls = read_table(spark, tables_dir, "proc_calls")
    return series_summary(object_requests(calls, "number_series", {"N": "bigint"}))


def _open_orders_sql() -> str:
    from tessera.plans.bronze import BRONZE_ORDERS_SQL
    return ("WITH bronze AS (" + BRONZE_ORDERS_SQL + ")\n"
            "SELECT order_id, customer_id, order_date, status, total_amount FROM bronze "
            "WHERE status = 'Open'")


# DuckDB statement of the open-orders list, over the orders merge.
LIST_OPEN_ORDERS_SQL = _open_orders_sql()
