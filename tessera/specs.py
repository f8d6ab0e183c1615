"""Table specifications of the fifteen operational source tables.

One spec per source table drives routing (which payload fields identify the
table when the envelope carries no table name), typing (payload field ->
column -> Spark type), the bronze merge key, history tracking and checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

BIGINT = "bigint"
STRING = "string"
MONEY = "decimal(18,4)"
MONEY2 = "decimal(18,2)"
DATE = "date"
TS = "timestamp_ntz"
BOOL = "boolean"


@dataclass(frozen=True)
class Field:
    source: str      # payload field name (PascalCase, case-sensitive)
    column: str      # warehouse column name (lower_snake)
    dtype: str       # Spark SQL type name


@dataclass(frozen=True)
class TableSpec:
    source_table: str          # name in the envelope's _table column
    name: str                  # short warehouse name, e.g. "orders"
    source_db: str
    fields: tuple[Field, ...]  # key first
    routing: tuple[str, ...]   # payload fields that identify the table
    unloaded: tuple[str, ...] = ()          # payload fields never loaded
    optional: tuple[str, ...] = ()          # columns allowed to be null
    codes: tuple[str, ...] = ()             # business codes expected unique
    parents: tuple[tuple[str, str], ...] = field(default=())  # (column, parent table)

    @property
    def key(self) -> str:
        return self.fields[0].column

    @property
    def key_source(self) -> str:
        return self.fields[0].source

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    def dtype(self, column: str) -> str:
        for f in self.fields:
            if f.column == column:
                return f.dtype
        raise KeyError(column)


def _f(source: str, column: str, dtype: str) -> Field:
    return Field(source, column, dtype)


SPECS: tuple[TableSpec, ...] = (
    TableSpec("Categories", "categories", "sales_db",
              (_f("CategoryId", "category_id", BIGINT),
               _f("CategoryName", "category_name", STRING),
               _f("Description", "description", STRING)),
              routing=("CategoryId", "CategoryName"),
              optional=("description",)),
    TableSpec("Customers", "customers", "sales_db",
              (_f("CustomerId", "customer_id", BIGINT),
               _f("CustomerCode", "customer_code", STRING),
               _f("FullName", "full_name", STRING),
               _f("Email", "email", STRING),
               _f("Country", "country", STRING),
               _f("CreatedAt", "created_at", TS)),
              routing=("CustomerId", "Email"),
              optional=("email",), codes=("customer_code",)),
    TableSpec("Products", "products", "sales_db",
              (_f("ProductId", "product_id", BIGINT),
               _f("CategoryId", "category_id", BIGINT),
               _f("SKU", "sku", STRING),
               _f("ProductName", "product_name", STRING),
               _f("ListPrice", "list_price", MONEY),
               _f("IsActive", "is_active", BOOL)),
              routing=("ProductId", "SKU"),
              codes=("sku",), parents=(("category_id", "categories"),)),
    TableSpec("Orders", "orders", "sales_db",
              (_f("OrderId", "order_id", BIGINT),
               _f("CustomerId", "customer_id", BIGINT),
               _f("OrderDate", "order_date", DATE),
               _f("Status", "status", STRING),
               _f("TotalAmount", "total_amount", MONEY),
               _f("Notes", "notes", STRING)),
              routing=("OrderId", "TotalAmount"),
              optional=("notes",), parents=(("customer_id", "customers"),)),
    TableSpec("OrderItems", "order_items", "sales_db",
              (_f("OrderItemId", "order_item_id", BIGINT),
               _f("OrderId", "order_id", BIGINT),
               _f("ProductId", "product_id", BIGINT),
               _f("Quantity", "quantity", BIGINT),
               _f("UnitPrice", "unit_price", MONEY),
               _f("LineTotal", "line_total", MONEY)),
              routing=("OrderItemId",),
              optional=("line_total",),
              parents=(("order_id", "orders"), ("product_id", "products"))),
    TableSpec("Departments", "departments", "erp_db",
              (_f("DeptId", "dept_id", BIGINT),
               _f("DeptCode", "dept_code", STRING),
               _f("DeptName", "dept_name", STRING),
               _f("BudgetUsd", "budget_usd", MONEY2)),
              routing=("DeptId", "DeptCode"), codes=("dept_code",)),
    TableSpec("Employees", "employees", "erp_db",
              (_f("EmployeeId", "employee_id", BIGINT),
               _f("DeptId", "dept_id", BIGINT),
               _f("EmpCode", "emp_code", STRING),
               _f("FullName", "full_name", STRING),
               _f("HireDate", "hire_date", DATE),
               _f("Salary", "salary", MONEY)),
              routing=("EmployeeId", "EmpCode"), unloaded=("RowVer",),
              codes=("emp_code",), parents=(("dept_id", "departments"),)),
    TableSpec("PayrollRuns", "payroll_runs", "erp_db",
              (_f("RunId", "run_id", BIGINT),
               _f("RunMonth", "run_month", STRING),
               _f("Status", "status", STRING),
               _f("CreatedAt", "created_at", TS)),
              routing=("RunId", "RunMonth")),
    TableSpec("PayrollLines", "payroll_lines", "erp_db",
              (_f("LineId", "line_id", BIGINT),
               _f("RunId", "run_id", BIGINT),
               _f("EmployeeId", "employee_id", BIGINT),
               _f("GrossPay", "gross_pay", MONEY),
               _f("NetPay", "net_pay", MONEY)),
              routing=("LineId", "RunId"), optional=("net_pay",),
              parents=(("run_id", "payroll_runs"), ("employee_id", "employees"))),
    TableSpec("Accounts", "accounts", "crm_db",
              (_f("AccountId", "account_id", BIGINT),
               _f("AccountCode", "account_code", STRING),
               _f("Name", "name", STRING),
               _f("Region", "region", STRING),
               _f("CreatedAt", "created_at", TS)),
              routing=("AccountId", "AccountCode"), codes=("account_code",)),
    TableSpec("Contacts", "contacts", "crm_db",
              (_f("ContactId", "contact_id", BIGINT),
               _f("AccountId", "account_id", BIGINT),
               _f("Email", "email", STRING),
               _f("FullName", "full_name", STRING),
               _f("IsPrimary", "is_primary", BOOL)),
              routing=("ContactId", "Email", "AccountId"),
              parents=(("account_id", "accounts"),)),
    TableSpec("Opportunities", "opportunities", "crm_db",
              (_f("OppId", "opp_id", BIGINT),
               _f("AccountId", "account_id", BIGINT),
               _f("Title", "title", STRING),
               _f("Stage", "stage", STRING),
               _f("AmountUsd", "amount_usd", MONEY2),
               _f("CloseDate", "close_date", DATE)),
              routing=("OppId", "AccountId"), optional=("close_date",),
              parents=(("account_id", "accounts"),)),
    TableSpec("Warehouses", "warehouses", "inventory_db",
              (_f("WhId", "wh_id", BIGINT),
               _f("WhCode", "wh_code", STRING),
               _f("Location", "location", STRING)),
              routing=("WhId", "WhCode"), codes=("wh_code",)),
    TableSpec("Sku", "sku", "inventory_db",
              (_f("SkuId", "sku_id", BIGINT),
               _f("SkuCode", "sku_code", STRING),
               _f("Descr", "descr", STRING),
               _f("UnitCost", "unit_cost", MONEY)),
              routing=("SkuId", "SkuCode"), codes=("sku_code",)),
    TableSpec("StockMovements", "stock_movements", "inventory_db",
              (_f("MovId", "mov_id", BIGINT),
               _f("WhId", "wh_id", BIGINT),
               _f("SkuId", "sku_id", BIGINT),
               _f("QtyChange", "qty_change", BIGINT),
               _f("Reason", "reason", STRING),
               _f("MovDate", "mov_date", TS)),
              routing=("MovId", "WhId"), optional=("reason",),
              parents=(("wh_id", "warehouses"), ("sku_id", "sku"))),
)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in SPECS}
BY_SOURCE: dict[str, TableSpec] = {s.source_table: s for s in SPECS}

# Envelope columns carried by every raw change row.
RAW_COLUMNS = ["v", "_op", "_commit_ts", "_seq", "_loaded_at", "_table",
               "_source_db", "_file"]
# Bookkeeping columns kept on bronze rows.
BRONZE_META = ["_op", "_commit_ts", "_seq", "_source_db"]
# Event order within a key: commit time, then sequence, then landing time,
# nulls first; the greatest event is the latest.
EVENT_ORDER = ["_commit_ts", "_seq", "_loaded_at"]


def spec(name: str) -> TableSpec:
    """Look a spec up by warehouse name or by source table name."""
    if name in BY_NAME:
        return BY_NAME[name]
    return BY_SOURCE[name]
