"""Data tests of a run over the bronze tables, and the row-count gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history
from tessera.operators.merge import not_delete
from tessera.operators.quality import not_accepted, status_expr, union_all
from tessera.operators.routing import parse_once
from tessera.plans.bronze import BronzeSet, bronze_set
from tessera.plans.lake import silver
from tessera.plans.models import open_orders
from tessera.plans.snapshots import dim_customers_from, history_from_raw
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table
from tessera.specs import SPECS, spec

BRONZE_TABLES = [s.name for s in SPECS]

UNIQUE_RULES = [("customers", "customer_code"), ("products", "sku"),
                ("departments", "dept_code"), ("employees", "emp_code"),
                ("accounts", "account_code"), ("warehouses", "wh_code"),
                ("sku", "sku_code")]

RELATIONSHIP_RULES = [("products", "category_id", "categories"),
                      ("orders", "customer_id", "customers"),
                      ("order_items", "order_id", "orders"),
                      ("order_items", "product_id", "products"),
                      ("employees", "dept_id", "departments"),
                      ("payroll_lines", "run_id", "payroll_runs"),
                      ("payroll_lines", "employee_id", "employees"),
                      ("contacts", "account_id", "accounts"),
                      ("opportunities", "account_id", "accounts"),
                      ("stock_movements", "wh_id", "warehouses"),
                      ("stock_movements", "sku_id", "sku")]

# Email may be missing at the source; its not-null rule only warns.
WARN_ONLY = {"customers": {"email": "warn"}}


def bronze_tables(raw: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Bronze tables by name, all built from one shared scan and shuffle of the raw log."""
    names = names or BRONZE_TABLES
    shared = BronzeSet(raw, names)
    return {n: shared[n] for n in names}


# ------------------------------------------------- single-pass table checks
#
# All bronze tables come from one shared aggregate of the raw log
# (:class:`BronzeSet`); each current row's payload is parsed once, and the
# checks read facts exploded from it: per-column null flags, business codes,
# and (table, key) pairs as parent and as child.  Each check is then one small
# aggregation, and hot keys collapse to one count row per key.

def current_rows(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Every current bronze row of the tables: table name, key and parsed payload."""
    names = names or BRONZE_TABLES
    b = BronzeSet(raw, names)
    live = b.winners.where(not_delete("_w._op")).select(
        F.col("_t").alias("source_table"), "key_id", F.col("_w.v").alias("v"))
    return parse_once(live)


def _by_table(names: list[str], build) -> F.Column:
    expr = None
    for n in names:
        s = spec(n)
        value = build(s)
        cond = F.col("source_table") == F.lit(s.source_table)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _field_text(s, column: str) -> F.Column:
    f = next(f for f in s.fields if f.column == column)
    return F.col("_m").getItem(f.source)


def _rules_frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def not_null_rules(names: list[str]) -> list[tuple[str, str, str]]:
    rules = []
    for n in names:
        s = spec(n)
        sev = WARN_ONLY.get(n, {})
        for c in s.columns:
            if c not in s.optional:
                rules.append((n, c, "error"))
        for c, level in sev.items():
            rules.append((n, c, level))
    return rules


def not_null_report(rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    names = names or BRONZE_TABLES
    rules = not_null_rules(names)

    def flags(s):
        cols = [c for t, c, _ in rules if t == s.name]
        return F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  (F.col("key_id").isNull() if c == s.key
                                   else _field_text(s, c).isNull()).alias("is_null"))
                         for c in cols])
    facts = rows.select(F.col("source_table"), F.explode(_by_table(names, flags)).alias("_f"))
    counts = (facts.groupBy("source_table", F.col("_f.column_name").alias("column_name"))
                   .agg(F.count_if(F.col("_f.is_null")).alias("failures")))
    spark = rows.sparkSession
    rule_df = _rules_frame(spark, [(t, spec(t).source_table, c, sev) for t, c, sev in rules],
                           "table_name string, source_table string, column_name string, "
                           "severity string")
    out = rule_df.join(counts, ["source_table", "column_name"], "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return out.select("table_name", "column_name", failures.alias("failures"), "severity",
                      status_expr(failures, F.col("severity")).alias("status"))


def unique_report(rows: DataFrame) -> DataFrame:
    names = sorted({t for t, _ in UNIQUE_RULES})

    def codes(s):
        cols = [c for t, c in UNIQUE_RULES if t == s.name]
        return F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  _field_text(s, c).alias("value")) for c in cols])
    facts = (rows.where(F.col("source_table").isin([spec(n).source_table for n in names]))
                 .select("source_table", F.explode(_by_table(names, codes)).alias("_c"))
                 .where(F.col("_c.value").isNotNull()))
    repeated = (facts.groupBy("source_table", F.col("_c.column_name").alias("column_name"),
                              F.col("_c.value").alias("value"))
                     .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    per_rule = repeated.groupBy("source_table", "column_name").agg(
        F.count(F.lit(1)).alias("duplicate_values"), F.sum("_n").alias("rows_involved"))
    rule_df = _rules_frame(rows.sparkSession,
                           [(t, spec(t).source_table, c) for t, c in UNIQUE_RULES],
                           "table_name string, source_table string, column_name string")
    out = rule_df.join(per_rule, ["source_table", "column_name"], "left")
    dup = F.coalesce(F.col("duplicate_values"), F.lit(0)).cast("bigint")
    return out.select("table_name", "column_name", dup.alias("duplicate_values"),
                      F.coalesce(F.col("rows_involved"), F.lit(0)).cast("bigint")
                      .alias("rows_involved"),
                      F.when(dup == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def relationship_report(rows: DataFrame) -> DataFrame:
    names = sorted({c for c, _, _ in RELATIONSHIP_RULES} | {p for _, _, p in RELATIONSHIP_RULES})

    def refs(s):
        entries = [F.struct(F.lit(s.name).alias("parent"), F.col("key_id").alias("key"),
                            F.lit(None).cast("int").alias("rule"))]
        for i, (c, col, p) in enumerate(RELATIONSHIP_RULES):
            if c == s.name:
                entries.append(F.struct(F.lit(p).alias("parent"),
                                        _field_text(s, col).try_cast("bigint").alias("key"),
                                        F.lit(i).alias("rule")))
        return F.array(*entries)
    facts = (rows.select(F.explode(_by_table(names, refs)).alias("_r"))
                 .select("_r.*").where(F.col("key").isNotNull()))
    per_key = facts.groupBy("parent", "key", "rule").agg(F.count(F.lit(1)).alias("_n"))
    parents = per_key.where(F.col("rule").isNull()).select("parent", "key")
    orphan_counts = (per_key.where(F.col("rule").isNotNull())
                     .join(parents, ["parent", "key"], "left_anti")
                     .groupBy("rule").agg(F.sum("_n").alias("orphans")))
    rule_df = _rules_frame(rows.sparkSession,
                           [(i, c, col, p) for i, (c, col, p) in enumerate(RELATIONSHIP_RULES)],
                           "rule int, child_table string, child_column string, "
                           "parent_table string")
    out = rule_df.join(orphan_counts, "rule", "left")
    n = F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint")
    return out.select("child_table", "child_column", "parent_table", n.alias("orphans"),
                      F.when(n == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required bronze column; email only warns."""
    return not_null_report(current_rows(read_raw(spark, tables_dir)))


def unique_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated business codes across the bronze tables."""
    names = sorted({t for t, _ in UNIQUE_RULES})
    return unique_report(current_rows(read_raw(spark, tables_dir), names))


def relationship_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan child rows for every foreign key of the bronze tables."""
    names = sorted({c for c, _, _ in RELATIONSHIP_RULES} | {p for _, _, p in RELATIONSHIP_RULES})
    return relationship_report(current_rows(read_raw(spark, tables_dir), names))


def accepted_values_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses other than 'Open' found in the open-orders report."""
    raw = read_raw(spark, tables_dir)
    orders = history.current(history_from_raw(raw, "orders"))
    report = open_orders(orders, dim_customers_from(history_from_raw(raw, "customers")))
    with_status = report.select("order_id").join(orders.select("order_id", "status"),
                                                 "order_id")
    return not_accepted(with_status, "status", ["Open"])


# ----------------------------------------------------------- constraints

CONSTRAINT_RULES = ["qty_positive", "order_exists", "product_exists", "price_present",
                    "total_matches"]


def constraint_failures(items: DataFrame, orders: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Each order line with the array of source constraints it breaks."""
    o = orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    p = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    joined = items.join(o, "order_id", "left").join(p, "product_id", "left")
    ok = {
        "qty_positive": F.col("quantity") > 0,
        "order_exists": F.col("_order_ok").isNotNull(),
        "product_exists": F.col("_product_ok").isNotNull(),
        "price_present": F.col("unit_price").isNotNull(),
        "total_matches": F.col("line_total").isNull()
        | (F.col("line_total") == F.col("quantity") * F.col("unit_price")),
    }
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in ok.items()]))
    return joined.withColumn("_failed", failed).drop("_order_ok", "_product_ok")


def split_constraints(items: DataFrame, orders: DataFrame, products: DataFrame):
    """(valid lines, rejected (order_item_id, rule) rows)."""
    checked = constraint_failures(items, orders, products)
    valid = checked.where(F.size("_failed") == 0).drop("_failed")
    rejected = checked.select("order_item_id", F.explode("_failed").alias("rule"))
    return valid, rejected


def check_constraints(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Order lines breaking the source's constraints, one row per broken rule.

    Writes ``valid_lines`` and ``rejected_lines`` into the folder ``out``.
    """
    folder = outputs.run_folder(spark, "check_constraints", out)
    raw = read_raw(spark, tables_dir)
    bronze = bronze_set(raw, "order_items", "orders", "products")
    valid, rejected = split_constraints(bronze["order_items"],
                                        bronze["orders"],
                                        bronze["products"])
    outputs.saved(valid, folder, "valid_lines")
    return outputs.saved(rejected, folder, "rejected_lines")


# ----------------------------------------------------------- run summary

def run_summary(not_null: DataFrame, unique: DataFrame, relationships: DataFrame) -> DataFrame:
    rules = union_all([
        not_null.select(F.lit("not_null").alias("check_type"), "table_name", "column_name",
                        "failures", "status"),
        unique.select(F.lit("unique").alias("check_type"), "table_name", "column_name",
                      F.col("duplicate_values").alias("failures"), "status"),
        relationships.select(F.lit("relationship").alias("check_type"),
                             F.col("child_table").alias("table_name"),
                             F.col("child_column").alias("column_name"),
                             F.col("orphans").alias("failures"), "status"),
    ])
    summary = rules.agg(F.count_if(F.col("status") == "fail").alias("failures")).select(
        F.lit("summary").alias("check_type"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("failures").cast("bigint"),
        F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"))
    return rules.unionByName(summary)


def enforce_checks(summary: DataFrame) -> None:
    """Stop the run when the summary row says 'fail'."""
    row = summary.where(F.col("check_type") == "summary").first()
    if row is not None and row.status == "fail":
        raise RuntimeError(f"data tests failed: {row.failures} rule(s) failing")


def run_checks(spark: SparkSession, tables_dir: str, stop: bool = False) -> DataFrame:
    """Every data test of the run, with a pass/fail summary row.

    With ``stop``, a failing test raises an error.
    """
    # The three reports read the same current rows; checkpointing them to the
    # shared folder computes the merge once instead of once per report.
    rows = current_rows(read_raw(spark, tables_dir)).checkpoint()
    summary = run_summary(not_null_report(rows), unique_report(rows), relationship_report(rows))
    if stop:
        enforce_checks(summary)
    return summary


# -------------------------------------------------------------- row counts

def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    return _count_status(union_all(parts))


def table_row_counts(rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Row count per bronze table from the shared current rows (zero when empty)."""
    names = names or BRONZE_TABLES
    counts = rows.groupBy("source_table").agg(F.count(F.lit(1)).alias("row_count"))
    all_tables = _rules_frame(rows.sparkSession, [(n, spec(n).source_table) for n in names],
                              "table_name string, source_table string")
    report = all_tables.join(counts, "source_table", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    return _count_status(report)


def _count_status(report: DataFrame) -> DataFrame:
    return report.select("table_name", "row_count",
                         F.when(F.col("row_count") > 0, F.lit("PASS"))
                          .otherwise(F.lit("WARN: empty")).alias("status")) \
        .orderBy("table_name")


def row_count_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Row count of every bronze table, sorted by name; also written as CSV."""
    # One row per bronze table: small enough for one file.
    report = table_row_counts(current_rows(read_raw(spark, tables_dir))).coalesce(1)
    path = f"{outputs.run_folder(spark, 'row_count_report', out)}/row_counts"
    report.write.option("header", True).csv(path)
    return spark.read.schema(report.schema).option("header", True).csv(path).orderBy("table_name")


def below_minimum(report: DataFrame, minimums: dict[str, int] | None = None,
                  default: int = 1) -> DataFrame:
    """Tables whose row count is under their minimum (default 1)."""
    minimum = F.lit(default).cast("bigint")
    if minimums:
        lookup = F.create_map(*[x for k, v in minimums.items()
                                for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
        minimum = F.coalesce(F.element_at(lookup, F.col("table_name")), minimum)
    return (report.withColumn("minimum", minimum)
                  .where(F.col("row_count") < F.col("minimum"))
                  .select("table_name", "row_count", "minimum"))


def enforce_min_rows(failing: DataFrame) -> None:
    """Raise, naming every table under its minimum."""
    rows = failing.collect()
    if rows:
        detail = ", ".join(f"{r.table_name} ({r.row_count} < {r.minimum})" for r in rows)
        raise RuntimeError(f"row-count gate failed: {detail}")


def assert_min_rows(spark: SparkSession, tables_dir: str,
                    minimums: dict[str, int] | None = None, stop: bool = False) -> DataFrame:
    """Bronze tables below their minimum row count (empty when the gate passes).

    With ``stop``, any such table raises an error that names them all.
    """
    failing = below_minimum(table_row_counts(current_rows(read_raw(spark, tables_dir))), minimums)
    if stop:
        enforce_min_rows(failing)
    return failing


def _counts(tables: dict[str, DataFrame | None], alias: str) -> DataFrame | None:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(alias))
             for name, df in tables.items() if df is not None]
    return union_all(parts) if parts else None


def reconcile(first: dict[str, DataFrame | None],
              second: dict[str, DataFrame | None]) -> DataFrame:
    """Row counts of the same tables by two paths, with OK/UNDER/MISSING and a total.

    A table absent from one path (``None`` or not listed) gets a null count
    and status MISSING.
    """
    a = _counts(first, "first_count")
    b = _counts(second, "second_count")
    if a is None or b is None:
        raise ValueError("both paths need at least one table")
    rows = a.join(b, "table_name", "full_outer")
    status = (F.when(F.col("first_count").isNull() | F.col("second_count").isNull(),
                     F.lit("MISSING"))
               .when(F.col("second_count") >= F.col("first_count"), F.lit("OK"))
               .otherwise(F.lit("UNDER")))
    rows = rows.select("table_name", "first_count", "second_count", status.alias("status"))
    total = rows.agg(F.lit("TOTAL").alias("table_name"),
                     F.sum("first_count").alias("first_count"),
                     F.sum("second_count").alias("second_count"),
                     F.when(F.count_if(F.col("status") != "OK") == 0, F.lit("OK"))
                      .otherwise(F.lit("UNDER")).alias("status"))
    return rows.unionByName(total)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-merge bronze counts against the file-only export's silver counts."""
    raw = read_raw(spark, tables_dir)
    pairs = ["customers", "products", "orders", "order_items"]
    bronze = bronze_set(raw, *pairs)
    first = {t: bronze[t] for t in pairs}
    second = {t: silver(read_table(spark, tables_dir, f"lake_{t}"), t) for t in pairs}
    return reconcile(first, second)
