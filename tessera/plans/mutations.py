"""Guarded bulk mutations: the source's routines as set-based jobs.

Every routine takes the current table and the DataFrame of its requests and
returns the rewritten table, any side table (archive, price history, new
lines) and one outcome row per request.  Requests for one key apply in call
order; each sees the effect of the earlier accepted ones, computed with a
per-key window instead of a loop.  Requests are joined to tables on the
table key, so the work is spread over keys.

The jobs at the end of each section read the current tables from the raw log,
write the rewritten and side tables into the folder ``out`` (a new one by
default) and return the outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ids import assign_ids
from tessera.operators.requests import (array_requests, before, last_value,
                                        object_requests, running)
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.staging import stage_order_items
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table


@dataclass
class Mutation:
    table: DataFrame | None          # the rewritten table
    outcomes: DataFrame              # one row per request (or element)
    side: DataFrame | None = None    # archive, history or appended rows


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proc_calls")


# Arguments of the routines that may reject a request.
GUARDED = {
    "soft_delete_order": {"OrderId": "bigint", "Reason": "string"},
    "update_order": {"OrderId": "bigint", "Status": "string", "Notes": "string",
                     "TotalAmount": "decimal(18,4)"},
    "close_payroll_run": {"RunId": "bigint"},
    "update_stage": {"OppId": "bigint", "NewStage": "string"},
    "update_sku_cost": {"SkuId": "bigint", "NewCost": "decimal(18,4)"},
}


def _guarded(calls: DataFrame, routine: str) -> DataFrame:
    return object_requests(calls, routine, GUARDED[routine])


def _current(spark: SparkSession, tables_dir: str, folder: str, name: str) -> DataFrame:
    """A table as the requests find it, stored so that the raw log is merged once."""
    return outputs.saved(bronze_from_raw(read_raw(spark, tables_dir), name), folder, f"before/{name}")


# ------------------------------------------------------- refresh totals

def refresh_totals(orders: DataFrame, lines: DataFrame, requests: DataFrame) -> Mutation:
    """Set requested (or, with an id-less request, all) order totals to their line sum."""
    everything = requests.where(F.col("OrderId").isNull()).limit(1).count() > 0
    # An id that is no number names no order; only an absent one means all.
    wanted = requests.select(F.col("OrderId").try_cast("bigint").alias("order_id")).distinct()
    targets = orders if everything else orders.join(wanted, "order_id", "left_semi")
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("_sum"))
    new_total = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(18,4)")
    result = (targets.join(sums, "order_id", "left")
                     .select("order_id", F.col("total_amount").alias("old_total"),
                             new_total.alias("new_total")))
    updated = (orders.join(result.select("order_id", "new_total"), "order_id", "left")
                     .withColumn("total_amount",
                                 F.coalesce(F.col("new_total"), F.col("total_amount")))
                     .select(*orders.columns))
    return Mutation(updated, result)


def refresh_order_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Order totals recomputed from their lines for the requested orders."""
    folder = outputs.run_folder(spark, "refresh_order_totals", out)
    reqs = object_requests(_calls(spark, tables_dir), "refresh_order_totals",
                           {"OrderId": "string"})
    m = refresh_totals(_current(spark, tables_dir, folder, "orders"),
                       stage_order_items(_current(spark, tables_dir, folder, "order_items")), reqs)
    outputs.saved(m.table, folder, "orders")
    return m.outcomes


# ------------------------------------------------------------- reprice

def reprice(products: DataFrame, requests: DataFrame) -> Mutation:
    """Raise active products of each requested category by a fraction.

    A category requested more than once is rejected for all its requests.
    """
    counted = requests.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("CategoryId")))
    outcomes = counted.select("call_id", F.col("CategoryId").alias("category_id"),
                              F.when(F.col("_n") > 1, F.lit("Rejected: repeated"))
                               .otherwise(F.lit("Applied")).alias("outcome"))
    accepted = counted.where(F.col("_n") == 1).select(
        "call_id", F.col("CategoryId").alias("category_id"),
        F.col("PctIncrease").alias("_pct"))
    factor = F.lit(1).cast("decimal(1,0)") + F.col("_pct")
    repriced = (products.where(F.col("is_active") == F.lit(True))
                .join(accepted, "category_id")
                .select("product_id", "call_id", "category_id",
                        F.col("list_price").alias("old_price"),
                        F.round(F.col("list_price") * factor, 4).cast("decimal(18,4)")
                        .alias("new_price")))
    table = (products.join(repriced.select("product_id", "new_price"), "product_id", "left")
             .withColumn("list_price", F.coalesce("new_price", "list_price"))
             .select(*products.columns))
    return Mutation(table, outcomes, repriced)


def reprice_by_category(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Repriced active products of accepted category requests."""
    folder = outputs.run_folder(spark, "reprice_by_category", out)
    reqs = object_requests(_calls(spark, tables_dir), "reprice_category",
                           {"CategoryId": "bigint", "PctIncrease": "decimal(20,10)"})
    m = reprice(_current(spark, tables_dir, folder, "products"), reqs)
    outputs.saved(m.table, folder, "products")
    outputs.appended(m.outcomes, folder, "reprice_outcomes")
    return m.side


# ------------------------------------------------------------- upserts

def upsert_by_code(table: DataFrame, elements: DataFrame, code_col: str, src_code: str,
                   values: dict[str, str], key: str,
                   insert_defaults: dict[str, str] | None = None,
                   rewrite: bool = True) -> Mutation:
    """Merge array elements on a business code, in call then array order.

    ``values`` maps element fields to table columns.  The first element of a
    code unknown to the table inserts it (with ``insert_defaults`` for null
    values); every other element updates.  New rows get fresh unique ids.
    """
    insert_defaults = insert_defaults or {}
    known = table.select(F.col(code_col).alias(src_code)).distinct() \
        .withColumn("_known", F.lit(True))
    el = elements.join(known, src_code, "left")
    first = F.row_number().over(running(src_code, ["pos"])) == 1
    insert = F.col("_known").isNull() & first
    cols = []
    for field, column in values.items():
        v = F.col(field)
        if column in insert_defaults:
            v = F.when(insert, F.coalesce(v, F.lit(insert_defaults[column]))).otherwise(v)
        cols.append(v.alias(column))
    outcomes = el.select("call_id", "pos", "called_at",
                         F.col(src_code).alias(code_col),
                         F.when(insert, F.lit("INSERT")).otherwise(F.lit("UPDATE"))
                          .alias("action"), *cols)
    if not rewrite:
        return Mutation(None, outcomes.drop("called_at"))
    # Final values per code: those left by its last element.
    last = (outcomes.groupBy(code_col)
            .agg(F.max(F.struct("called_at", "call_id", "pos", *values.values()))
                 .alias("_l"),
                 F.max(F.when(F.col("action") == "INSERT", F.lit(True))).alias("_new")))
    finals = last.select(code_col, "_new", *[F.col("_l").getField(c).alias(c)
                                             for c in values.values()])
    matched = table.join(finals.drop("_new"), code_col, "left_semi")
    unmatched = table.join(finals.drop("_new"), code_col, "left_anti")
    refreshed = matched.drop(*values.values()).join(finals.drop("_new"), code_col)
    new_rows = finals.where(F.col("_new") == F.lit(True)).drop("_new")
    base = table.agg(F.max(key)).first()[0] or 0
    new_rows = assign_ids(new_rows, [code_col], base, key)
    for c in table.columns:
        if c not in new_rows.columns:
            new_rows = new_rows.withColumn(c, F.lit(None).cast(table.schema[c].dataType))
    rewritten = (unmatched.unionByName(refreshed.select(*table.columns))
                          .unionByName(new_rows.select(*table.columns)))
    return Mutation(rewritten, outcomes.drop("called_at"))


def upsert_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Customer upserts on customer code, one outcome per array element."""
    folder = outputs.run_folder(spark, "upsert_customers", out)
    elements = array_requests(_calls(spark, tables_dir), "upsert_customers",
                              {"CustomerCode": "string", "FullName": "string",
                               "Email": "string", "Country": "string"})
    m = upsert_by_code(_current(spark, tables_dir, folder, "customers"), elements, "customer_code",
                       "CustomerCode", {"FullName": "full_name", "Email": "email",
                                        "Country": "country"},
                       "customer_id", insert_defaults={"country": "US"})
    outputs.saved(m.table, folder, "customers")
    return m.outcomes.select("call_id", "pos", "customer_code", "action", "full_name",
                             "email", "country")


def upsert_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Account upserts on account code, one outcome per array element."""
    folder = outputs.run_folder(spark, "upsert_accounts", out)
    elements = array_requests(_calls(spark, tables_dir), "upsert_accounts",
                              {"AccountCode": "string", "Name": "string",
                               "Region": "string"})
    m = upsert_by_code(_current(spark, tables_dir, folder, "accounts"), elements, "account_code",
                       "AccountCode", {"Name": "name", "Region": "region"}, "account_id")
    outputs.saved(m.table, folder, "accounts")
    return m.outcomes.select("call_id", "pos", "account_code", "action", "name", "region")


# ------------------------------------------------------------- patches

def patch(products: DataFrame, elements: DataFrame) -> Mutation:
    """Set price and active flag where given; unknown ids are ignored."""
    order = ["called_at", "call_id", "pos"]
    latest = elements.groupBy(F.col("ProductId").alias("product_id")).agg(
        F.max(F.when(F.col("NewPrice").isNotNull(),
                     F.struct(*order, F.col("NewPrice").alias("v")))).alias("_p"),
        F.max(F.when(F.col("IsActive").isNotNull(),
                     F.struct(*order, F.col("IsActive").alias("v")))).alias("_a"))
    joined = products.join(latest, "product_id", "left")
    price = F.coalesce(F.col("_p.v"), F.col("list_price"))
    active = F.coalesce(F.col("_a.v"), F.col("is_active"))
    table = joined.withColumn("list_price", price).withColumn("is_active", active) \
        .select(*products.columns)
    touched = table.join(latest.select("product_id"), "product_id", "left_semi") \
        .select("product_id", "list_price", "is_active")
    return Mutation(table, touched)


def patch_products(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Products after all JSON patches, for every existing product named."""
    folder = outputs.run_folder(spark, "patch_products", out)
    elements = array_requests(_calls(spark, tables_dir), "patch_products",
                              {"ProductId": "bigint", "NewPrice": "decimal(18,4)",
                               "IsActive": "boolean"})
    m = patch(_current(spark, tables_dir, folder, "products"), elements)
    outputs.saved(m.table, folder, "products")
    return m.outcomes


def set_prices(products: DataFrame, requests: DataFrame) -> Mutation:
    """Sequential price updates with an old/new history row per accepted request."""
    r = requests.withColumnRenamed("ProductId", "product_id").join(
        products.select("product_id", F.col("list_price").alias("_orig")), "product_id")
    in_order = Window.partitionBy("product_id").orderBy("called_at", "call_id")
    prev = F.lag("NewPrice").over(in_order)
    first = F.row_number().over(in_order) == 1
    hist = r.select("call_id", "product_id",
                    F.when(first, F.col("_orig")).otherwise(prev).alias("old_price"),
                    F.col("NewPrice").alias("new_price"),
                    F.col("called_at").alias("changed_at"),
                    F.col("ChangedBy").alias("changed_by"))
    final = hist.groupBy("product_id").agg(
        F.max(F.struct("changed_at", "call_id", "new_price")).alias("_l"))
    table = (products.join(final, "product_id", "left")
             .withColumn("list_price", F.when(F.col("_l").isNotNull(), F.col("_l.new_price"))
                         .otherwise(F.col("list_price")))
             .select(*products.columns))
    return Mutation(table, hist, hist)


def update_prices(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Price history of sequential price updates, equal prices included."""
    folder = outputs.run_folder(spark, "update_prices", out)
    reqs = object_requests(_calls(spark, tables_dir), "update_price",
                           {"ProductId": "bigint", "NewPrice": "decimal(18,4)",
                            "ChangedBy": "string"})
    m = set_prices(_current(spark, tables_dir, folder, "products"), reqs)
    outputs.saved(m.table, folder, "products")
    outputs.appended(m.side, folder, "price_history")
    return m.side


# --------------------------------------------------------- order lines

LINE_FIELDS = "array<struct<ProductId:string,Quantity:string,UnitPrice:string>>"


def order_line_requests(calls: DataFrame) -> DataFrame:
    parsed = (calls.where(F.col("routine") == "add_order_lines")
                   .withColumn("_a", F.from_json("args", f"struct<OrderId:string,Lines:{LINE_FIELDS}>")))
    lines = F.transform(F.coalesce(F.col("_a.Lines"), F.array()), lambda e: F.struct(
        e.getField("ProductId").try_cast("bigint").alias("product_id"),
        e.getField("Quantity").try_cast("bigint").alias("quantity"),
        e.getField("UnitPrice").try_cast("decimal(18,4)").alias("unit_price")))
    return parsed.select("call_id", "called_at", "called_by",
                         F.col("_a.OrderId").try_cast("bigint").alias("order_id"),
                         lines.alias("lines"))


def add_lines(orders: DataFrame, lines: DataFrame, requests: DataFrame,
              with_side: bool = False) -> Mutation:
    """Append requested lines; reject unknown orders and non-positive quantities.

    An accepted request's lines get ``line_total = quantity x unit_price``;
    the order's total becomes the sum of all its lines so far (existing lines
    plus accepted requests up to this one, a running sum per order).
    """
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    existing = lines.groupBy("order_id").agg(F.sum("line_total").alias("_existing"))
    def line_total(e):
        return (e.getField("quantity") * e.getField("unit_price")).try_cast("decimal(18,4)")

    bad_qty = F.exists("lines", lambda e: e.getField("quantity") <= 0)
    r = (requests.join(known, "order_id", "left").join(existing, "order_id", "left")
         .withColumn("_accepted", F.col("_known").isNotNull() & ~F.coalesce(bad_qty, F.lit(False)))
         .withColumn("_sum", F.aggregate(F.transform("lines", line_total),
                                         F.lit(0).cast("decimal(28,4)"),
                                         lambda acc, x: (acc + F.coalesce(x, F.lit(0)))
                                         .cast("decimal(28,4)"))))
    run = F.sum(F.when(F.col("_accepted"), F.col("_sum"))).over(running("order_id"))
    total = (F.coalesce(F.col("_existing"), F.lit(0)) + F.coalesce(run, F.lit(0))) \
        .cast("decimal(28,4)")
    r = r.withColumn("_total", total)
    outcomes = r.select("call_id", "order_id",
                        F.when(F.col("_accepted"), F.lit("Added")).otherwise(F.lit("Rejected"))
                         .alias("outcome"),
                        F.when(F.col("_accepted"), F.size("lines")).otherwise(F.lit(0))
                         .cast("int").alias("lines_added"),
                        F.when(F.col("_accepted"), F.col("_total")).alias("total_after"))
    if not with_side:
        return Mutation(None, outcomes)
    new_lines = (r.where(F.col("_accepted"))
                  .select("call_id", "called_at", "order_id",
                          F.posexplode("lines").alias("pos", "_l"))
                  .select("call_id", "called_at", "pos", "order_id", "_l.product_id",
                          "_l.quantity", "_l.unit_price",
                          line_total(F.col("_l")).alias("line_total")))
    base = lines.agg(F.max("order_item_id")).first()[0] or 0
    new_lines = assign_ids(new_lines, ["called_at", "call_id", "pos"], base, "order_item_id")
    finals = r.where(F.col("_accepted")).groupBy("order_id").agg(
        F.max(F.struct("called_at", "call_id", "_total")).alias("_t"))
    table = (orders.join(finals, "order_id", "left")
             .withColumn("total_amount",
                         F.coalesce(F.col("_t._total").cast("decimal(18,4)"),
                                    F.col("total_amount")))
             .select(*orders.columns))
    return Mutation(table, outcomes, new_lines)


def append_order_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome of each add-lines request with the order total after it."""
    folder = outputs.run_folder(spark, "append_order_lines", out)
    m = add_lines(_current(spark, tables_dir, folder, "orders"),
                  stage_order_items(_current(spark, tables_dir, folder, "order_items")),
                  order_line_requests(_calls(spark, tables_dir)), with_side=True)
    outputs.saved(m.table, folder, "orders")
    outputs.appended(m.side.drop("call_id", "called_at", "pos"), folder, "order_items")
    return m.outcomes


# ------------------------------------------------------------- notes

# Text the three nested note routines append, innermost first.
NOTE_TAGS = " [C] [B] [A]"


def add_notes(orders: DataFrame, requests: DataFrame) -> Mutation:
    """Append the tags once per request to existing orders' notes."""
    counts = requests.groupBy(F.col("OrderId").alias("order_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    touched = orders.join(counts, "order_id")
    notes = F.concat(F.coalesce(F.col("notes"), F.lit("")),
                     F.repeat(F.lit(NOTE_TAGS), F.col("_n").cast("int")))
    result = touched.select("order_id", notes.alias("notes"))
    table = (orders.join(result.withColumnRenamed("notes", "_new"), "order_id", "left")
             .withColumn("notes", F.coalesce("_new", "notes")).select(*orders.columns))
    return Mutation(table, result)


def append_notes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Notes of every requested order after the tags were appended."""
    folder = outputs.run_folder(spark, "append_notes", out)
    reqs = object_requests(_calls(spark, tables_dir), "append_notes", {"OrderId": "bigint"})
    m = add_notes(_current(spark, tables_dir, folder, "orders"), reqs)
    outputs.saved(m.table, folder, "orders")
    return m.outcomes


# --------------------------------------------------------- soft delete

def soft_delete(orders: DataFrame, requests: DataFrame) -> Mutation:
    """Archive and delete requested orders; reject closed ones, report unknown ones."""
    o = orders.select("order_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    r = requests.withColumnRenamed("OrderId", "order_id").join(o, "order_id", "left")
    first = F.row_number().over(running("order_id")) == 1
    outcome = (F.when(F.col("_known").isNull(), F.lit("Not found"))
                .when(F.col("_status") == "Closed", F.lit("Rejected"))
                .when(first, F.lit("Deleted"))
                .otherwise(F.lit("Not found")))
    decided = r.withColumn("outcome", outcome)
    outcomes = decided.select("call_id", "order_id", "outcome")
    deleted = decided.where(F.col("outcome") == "Deleted").select(
        "order_id", F.col("called_at").alias("archived_at"),
        F.col("Reason").alias("archive_reason"))
    archive = orders.join(deleted, "order_id")
    table = orders.join(deleted.select("order_id"), "order_id", "left_anti")
    return Mutation(table, outcomes, archive)


def soft_delete_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome of each soft-delete request."""
    folder = outputs.run_folder(spark, "soft_delete_orders", out)
    reqs = _guarded(_calls(spark, tables_dir), "soft_delete_order")
    m = soft_delete(_current(spark, tables_dir, folder, "orders"), reqs)
    outputs.saved(m.table, folder, "orders")
    outputs.saved(m.side, folder, "order_archive")
    return m.outcomes


# ------------------------------------------------------- order updates

def patch_orders(orders: DataFrame, requests: DataFrame) -> Mutation:
    """Patch status, notes and total; null keeps the old value; the key never changes."""
    o = orders.select("order_id", "status", "notes", "total_amount", F.lit(True).alias("_known"))
    req = requests.select("call_id", "called_at", F.col("OrderId").alias("order_id"),
                          F.col("Status").alias("_new_status"),
                          F.col("Notes").alias("_new_notes"),
                          F.col("TotalAmount").alias("_new_total"))
    r = req.join(o, "order_id", "left")
    w = running("order_id")
    after = {c: F.coalesce(F.last(F.col(src), ignorenulls=True).over(w), F.col(c))
             for src, c in [("_new_status", "status"), ("_new_notes", "notes"),
                            ("_new_total", "total_amount")]}
    known = F.col("_known").isNotNull()
    outcomes = r.select("call_id", "order_id",
                        F.when(known, F.lit("Updated")).otherwise(F.lit("Not found"))
                         .alias("outcome"),
                        *[F.when(known, v).alias(c) for c, v in after.items()],
                        "called_at")
    finals = outcomes.where(F.col("outcome") == "Updated").groupBy("order_id").agg(
        F.max(F.struct("called_at", "call_id", "status", "notes", "total_amount")).alias("_l"))
    table = (orders.join(finals, "order_id", "left")
             .select(*[F.when(F.col("_l").isNotNull(), F.col(f"_l.{c}")).otherwise(F.col(c))
                        .alias(c) if c in after else F.col(c) for c in orders.columns]))
    return Mutation(table, outcomes.drop("called_at"))


def update_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome and resulting values of each order update request."""
    folder = outputs.run_folder(spark, "update_orders", out)
    reqs = _guarded(_calls(spark, tables_dir), "update_order")
    m = patch_orders(_current(spark, tables_dir, folder, "orders"), reqs)
    outputs.saved(m.table, folder, "orders")
    return m.outcomes


# ------------------------------------------------------- payroll runs

def close_runs(runs: DataFrame, requests: DataFrame) -> Mutation:
    known = runs.select("run_id").distinct().withColumn("_known", F.lit(True))
    r = requests.withColumnRenamed("RunId", "run_id").join(known, "run_id", "left")
    outcomes = r.select("call_id", "run_id",
                        F.when(F.col("_known").isNotNull(), F.lit("Closed"))
                         .otherwise(F.lit("Not found")).alias("outcome"))
    closing = requests.select(F.col("RunId").alias("run_id")).distinct() \
        .withColumn("_close", F.lit(True))
    table = (runs.join(closing, "run_id", "left")
             .withColumn("status", F.when(F.col("_close").isNotNull(), F.lit("Closed"))
                         .otherwise(F.col("status")))
             .select(*runs.columns))
    return Mutation(table, outcomes)


def close_payroll_runs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """'Closed' or 'Not found' for each close request."""
    folder = outputs.run_folder(spark, "close_payroll_runs", out)
    reqs = _guarded(_calls(spark, tables_dir), "close_payroll_run")
    m = close_runs(_current(spark, tables_dir, folder, "payroll_runs"), reqs)
    outputs.saved(m.table, folder, "payroll_runs")
    return m.outcomes


# ------------------------------------------------------------- stages

def move_stages(opportunities: DataFrame, requests: DataFrame) -> Mutation:
    """Stage moves; once an opportunity is 'Won' only a move to 'Won' is accepted."""
    o = opportunities.select("opp_id", F.col("stage").alias("_stage"),
                             F.lit(True).alias("_known"))
    r = requests.withColumnRenamed("OppId", "opp_id").join(o, "opp_id", "left")
    to_won = F.coalesce(F.col("NewStage") == "Won", F.lit(False))
    won_earlier = F.coalesce(
        F.max(to_won.cast("int")).over(before("opp_id")), F.lit(0)) > 0
    won = F.coalesce(F.col("_stage") == "Won", F.lit(False)) | won_earlier
    known = F.col("_known").isNotNull()
    outcome = (F.when(~known, F.lit("Not found"))
                .when(won & ~to_won, F.lit("Rejected"))
                .otherwise(F.lit("Updated")))
    stage = (F.when(~known, F.lit(None).cast("string"))
              .when(won & ~to_won, F.lit("Won"))
              .otherwise(F.col("NewStage")))
    outcomes = r.select("call_id", "opp_id", outcome.alias("outcome"), stage.alias("stage"),
                        "called_at")
    finals = outcomes.where(F.col("outcome") != "Not found").groupBy("opp_id").agg(
        F.max(F.struct("called_at", "call_id", "stage")).alias("_l"))
    table = (opportunities.join(finals, "opp_id", "left")
             .withColumn("stage", F.when(F.col("_l").isNotNull(), F.col("_l.stage"))
                         .otherwise(F.col("stage")))
             .select(*opportunities.columns))
    return Mutation(table, outcomes.drop("called_at"))


def update_stages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome and resulting stage of each stage move."""
    folder = outputs.run_folder(spark, "update_stages", out)
    reqs = _guarded(_calls(spark, tables_dir), "update_stage")
    m = move_stages(_current(spark, tables_dir, folder, "opportunities"), reqs)
    outputs.saved(m.table, folder, "opportunities")
    return m.outcomes


# ------------------------------------------------------ stock movements

DEFAULT_REASON = "via view"


def new_movements(requests: DataFrame, base) -> DataFrame:
    """One movement per request with a fresh id above ``base``."""
    rows = requests.select("call_id", "called_at",
                           F.col("WhId").alias("wh_id"), F.col("SkuId").alias("sku_id"),
                           F.col("QtyChange").alias("qty_change"),
                           F.coalesce(F.col("Reason"), F.lit(DEFAULT_REASON)).alias("reason"),
                           F.col("called_at").alias("mov_date"))
    return assign_ids(rows, ["called_at", "call_id"], base, "mov_id").drop("called_at")


def insert_stock_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Movements appended by stock-order requests, with their new ids."""
    folder = outputs.run_folder(spark, "insert_stock_orders", out)
    reqs = object_requests(_calls(spark, tables_dir), "insert_stock_order",
                           {"WhId": "bigint", "SkuId": "bigint", "QtyChange": "bigint",
                            "Reason": "string"})
    journal = _current(spark, tables_dir, folder, "stock_movements")
    base = journal.agg(F.max("mov_id")).first()[0] or 0
    rows = new_movements(reqs, base).select("call_id", "wh_id", "sku_id", "qty_change",
                                            "reason", "mov_date", "mov_id")
    outputs.appended(rows.drop("call_id"), folder, "stock_movements")
    return rows


# ------------------------------------------------------------ SKU costs

def set_costs(skus: DataFrame, requests: DataFrame) -> Mutation:
    """Cost updates: negative costs are rejected before the id is looked up."""
    s = skus.select("sku_id", F.col("unit_cost").alias("_cost"), F.lit(True).alias("_known"))
    r = requests.withColumnRenamed("SkuId", "sku_id").join(s, "sku_id", "left")
    negative = F.coalesce(F.col("NewCost") < 0, F.lit(False))
    known = F.col("_known").isNotNull()
    accepted = ~negative & known
    latest = last_value(F.col("NewCost"), accepted, "sku_id")
    cost = F.when(known, F.when(latest.isNotNull(), latest.getField("v"))
                        .otherwise(F.col("_cost")))
    outcome = (F.when(negative, F.lit("Rejected"))
                .when(~known, F.lit("Not found"))
                .otherwise(F.lit("Updated")))
    outcomes = r.select("call_id", "sku_id", outcome.alias("outcome"),
                        cost.cast("decimal(18,4)").alias("unit_cost"), "called_at")
    finals = outcomes.where(F.col("outcome") == "Updated").groupBy("sku_id").agg(
        F.max(F.struct("called_at", "call_id", "unit_cost")).alias("_l"))
    table = (skus.join(finals, "sku_id", "left")
             .withColumn("unit_cost", F.when(F.col("_l").isNotNull(), F.col("_l.unit_cost"))
                         .otherwise(F.col("unit_cost")))
             .select(*skus.columns))
    return Mutation(table, outcomes.drop("called_at"))


def update_sku_costs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome and resulting cost of each SKU cost update."""
    folder = outputs.run_folder(spark, "update_sku_costs", out)
    reqs = _guarded(_calls(spark, tables_dir), "update_sku_cost")
    m = set_costs(_current(spark, tables_dir, folder, "sku"), reqs)
    outputs.saved(m.table, folder, "sku")
    return m.outcomes


# -------------------------------------------------------- rejections

def rejection_rows(outcomes: dict[str, tuple[DataFrame, str]], calls: DataFrame) -> DataFrame:
    """Error audit rows for rejected or not-found requests of several routines.

    ``outcomes`` maps a routine name to (its outcome rows, the id column).
    """
    parts = []
    for routine, (df, id_col) in outcomes.items():
        parts.append(df.where(F.col("outcome").isin("Not found", "Rejected"))
                       .select("call_id", F.lit(routine).alias("routine"),
                               F.col(id_col).cast("string").alias("row_pk"),
                               F.col("outcome").alias("message")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    meta = calls.select("call_id", F.col("called_at").alias("changed_at"),
                        F.col("called_by").alias("changed_by"))
    return (rows.join(meta, "call_id")
                .select("call_id", "routine", F.lit("_ERROR_").alias("table_name"),
                        F.lit("CATCH").alias("dml_action"), "row_pk", "message",
                        "changed_at", "changed_by"))


def raise_on_rejections(rows: DataFrame, fail: bool) -> None:
    """After logging, fail the run when asked to and any rejection exists."""
    if fail and not rows.isEmpty():
        raise RuntimeError("mutation requests were rejected; see the audit log")


def log_rejections(spark: SparkSession, tables_dir: str, out: str | None = None,
                   fail: bool = False) -> DataFrame:
    """Audit rows for every rejected or unknown mutation request.

    They are added to the table ``audit_log``; with ``fail``, any rejection then
    stops the run.
    """
    folder = outputs.run_folder(spark, "log_rejections", out)
    calls = _calls(spark, tables_dir)
    now = {name: _current(spark, tables_dir, folder, name)
           for name in ("orders", "order_items", "payroll_runs", "opportunities", "sku")}
    judged = {
        "soft_delete_order": (soft_delete(now["orders"], _guarded(calls, "soft_delete_order")), "order_id"),
        "update_order": (patch_orders(now["orders"], _guarded(calls, "update_order")), "order_id"),
        "close_payroll_run": (close_runs(now["payroll_runs"], _guarded(calls, "close_payroll_run")), "run_id"),
        "update_stage": (move_stages(now["opportunities"], _guarded(calls, "update_stage")), "opp_id"),
        "update_sku_cost": (set_costs(now["sku"], _guarded(calls, "update_sku_cost")), "sku_id"),
        "add_order_lines": (add_lines(now["orders"], stage_order_items(now["order_items"]),
                                      order_line_requests(calls)), "order_id"),
    }
    rows = rejection_rows({routine: (m.outcomes, key) for routine, (m, key) in judged.items()}, calls)
    outputs.appended(rows, folder, "audit_log")
    raise_on_rejections(rows, fail)
    return rows
