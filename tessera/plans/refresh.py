"""Jobs that build up their tables run by run.

A run sees the change rows landed before it. The jobs make all runs that are due, one or
many, in a single pass: only rows landed since the last refresh are read, merged into the
stored tables by event order, and carried into histories, journals and summaries. Making
a run again changes nothing, and what a run has posted stays as it was.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import history, merge, routing
from tessera.operators.quality import duplicates, null_counts, orphans, union_all
from tessera.operators.rollup import changes_of_spans, totals_by_run
from tessera.plans.checks import below_minimum, enforce_checks, enforce_min_rows, row_counts, run_summary
from tessera.plans.snapshots import HISTORIES, version_columns
from tessera.plans.staging import filled_line_total, filled_net_pay
from tessera.sources import outputs
from tessera.sources.ledger import Ledger, new_runs
from tessera.sources.tables import read_raw
from tessera.specs import BRONZE_META, EVENT_ORDER, spec


class Refresh:
    """The runs that are due in a folder, and the tables that they carry on."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, out: str | None):
        raw = read_raw(spark, tables_dir)
        self.ledger = Ledger(spark, outputs.run_folder(spark, job, out))
        self.runs, self.raw = new_runs(self.ledger, raw, history.landing_runs(raw))
        self._states: dict[str, DataFrame] = {}
        self.bronze: dict[str, DataFrame] = {}

    def states(self, table: str) -> DataFrame:
        """Merge the new rows of a table; returns its rows at each run that changed them."""
        if table not in self._states:
            s = spec(table)
            events = routing.typed_events(self.raw, s).where(F.col(s.key).isNotNull())
            before = self.ledger.before(f"bronze/{table}")
            self._states[table] = self.ledger.save(
                history.states_by_run(events, s.key, version_columns(table), self.runs, latest=before), f"states/{table}")
            rows = events if before is None else events.unionByName(before)
            # Deleted keys stay in the table, marked by their operation, for events that land late.
            latest = self.ledger.save(merge.latest_per_key(rows, s.key, EVENT_ORDER), f"bronze/{table}")
            self.bronze[table] = latest.where(merge.not_delete()).select(*s.columns, *BRONZE_META)
        return self._states[table]

    def history(self, table: str, every_change: bool = False) -> DataFrame:
        """Carry on the history of a table; with ``every_change`` a version for each new row,
        which gives the table as it stood at any run."""
        key, columns = spec(table).key, version_columns(table)
        tracked, closes = ([c for c in spec(table).columns if c != key], True) if every_change else \
            (list(HISTORIES[table].tracked), HISTORIES[table].close_on_delete)
        name = f"{'changes' if every_change else 'history'}/{table}"
        return self.ledger.save(history.extend_history(self.ledger.before(name), self.states(table), key, columns,
                                                       tracked, self.runs, closes), name)

    def first_seen(self, table: str, journal: str) -> DataFrame:
        """Rows that no run has posted to a journal yet, as the first run to see them found them."""
        key, columns = spec(table).key, version_columns(table)
        first = self.states(table).where("_present").groupBy(key).agg(
            F.min(F.struct("_run", *[c for c in columns if c != key])).alias("_row"))
        rows = first.select(key, "_row.*").withColumn("posted_at", history.run_time(F.col("_run"), self.runs))
        posted = self.ledger.all_before(journal)
        return rows if posted is None else rows.join(posted.select(key), key, "left_anti")

    def run_number(self, ts: str) -> Column:
        """How many of the present runs are not after a time; 0 for what stood before them."""
        times = ", ".join(f"timestamp_ntz'{r}'" for r in self.runs)
        return F.expr(f"if({ts} is null, null, size(filter(array({times}), r -> r <= {ts})))")

    def summary_before(self, name: str) -> DataFrame | None:
        """The last run's rows of a summary, as what stood before the present runs."""
        rows = self.ledger.before(name)
        return rows and rows.where(F.col("run_ts") == F.lit(self.ledger.runs[-1])).withColumn("_run", F.lit(0))

    def save_summary(self, rows: DataFrame, name: str) -> None:
        self.ledger.save(rows.withColumn("run_ts", history.run_time(F.col("_run"), self.runs)).drop("_run"), name)

    def finish(self, stop: bool) -> None:
        """Test the merged tables, count their rows and list the runs as made.

        With ``stop``, a failing test or an empty table raises an error instead.
        """
        tables = self.bronze
        required = [null_counts(t, n, [c for c in spec(n).columns if c not in spec(n).optional]) for n, t in tables.items()]
        codes = [duplicates(t, n, c) for n, t in tables.items() for c in spec(n).codes]
        parents = [orphans(t, n, column, tables[parent], parent, spec(parent).key)
                   for n, t in tables.items() for column, parent in spec(n).parents if parent in tables]
        tests = self.ledger.save(run_summary(union_all(required), union_all(codes), union_all(parents)), "tests")
        empty = self.ledger.save(below_minimum(row_counts(tables)), "empty_tables")
        if stop:
            enforce_min_rows(empty)
            enforce_checks(tests)
        self.ledger.close(self.runs)


def order_lines_as_sold(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Journal of order lines with the details that held when each was first posted.

    Later changes of the line, its order, product or category leave it alone.
    """
    job = Refresh(spark, tables_dir, "order_lines_as_sold", out)
    if job.runs:
        lines = job.first_seen("order_items", "journal").withColumn("line_total", filled_line_total())
        lines = history.join_as_of(lines, "posted_at", job.history("orders"), "order_id",
                                   {"customer_id": "customer_id", "order_date": "order_date"})
        lines = history.join_as_of(lines, "posted_at", job.history("products"), "product_id",
                                   {"sku": "sku", "product_name": "product_name", "category_id": "category_id"})
        lines = history.join_as_of(lines, "posted_at", job.history("categories", every_change=True), "category_id",
                                   {"category_name": "category_name"})
        job.ledger.save(lines.select(
            "order_item_id", "posted_at", "order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("order_month"),
            "product_id", "sku", "product_name", "category_id", "category_name", "quantity", "unit_price", "line_total"),
            "journal")
        job.ledger.close(job.runs)
    return job.ledger.all_rows("journal")


def region_spans(job: Refresh, accounts: DataFrame) -> DataFrame:
    """The region of every account over all present runs, null where the account is not open."""
    v = accounts.select("account_id", "region", job.run_number("valid_from").alias("_from"),
                        F.when(F.col("valid_to").isNull(), len(job.runs) + 1).otherwise(job.run_number("valid_to")).alias("_to"))
    v = v.where(F.col("_to") > 0)
    nothing = F.lit(None).cast("string").alias("region")
    marks = union_all([v.select("account_id", "_from", "region", F.lit(1).alias("_open")),
                       v.select("account_id", F.col("_to").alias("_from"), nothing, F.lit(0).alias("_open")),
                       v.select("account_id", F.lit(0).alias("_from"), nothing, F.lit(0).alias("_open"))])
    marks = marks.groupBy("account_id", "_from").agg(F.max(F.struct("_open", "region")).alias("_r"))
    until = F.lead("_from", 1, len(job.runs) + 1).over(Window.partitionBy("account_id").orderBy("_from"))
    return marks.select("account_id", F.col("_r.region").alias("region"), "_from", until.alias("_to"))


def refresh_domain_crm(spark: SparkSession, tables_dir: str, out: str | None = None, stop: bool = False) -> DataFrame:
    """Opportunities by region and stage as they stand after every run.

    When an account moves to another region, all its opportunities move with it.
    """
    job = Refresh(spark, tables_dir, "refresh_domain_crm", out)
    groups, last = ["region", "stage"], len(job.runs) + 1
    if job.runs:
        job.states("contacts")
        regions = region_spans(job, job.history("accounts")).select(
            F.col("account_id").alias("_account"), "region", F.col("_from").alias("_start"), F.col("_to").alias("_end"))
        deals = job.history("opportunities").select(
            "account_id", "stage", F.col("amount_usd").alias("total_amount"), job.run_number("valid_from").alias("_from"),
            F.when(F.col("valid_to").isNull(), last).otherwise(job.run_number("valid_to")).alias("_to"))
        # An opportunity counts for a group while both it and its account's region last.
        both = (F.col("account_id") == F.col("_account")) & (F.col("_from") < F.col("_end")) & (F.col("_start") < F.col("_to"))
        spans = deals.where(F.col("_to") > 0).join(regions, both, "left").select(
            *groups, "total_amount", F.greatest("_from", "_start").alias("_from"), F.least("_to", "_end").alias("_to"))
        job.save_summary(totals_by_run(changes_of_spans(spans, [*groups, "total_amount"], len(job.runs)), groups,
                                       {"total_amount": "decimal(28,2)"}, len(job.runs), job.summary_before("summary")),
                         "summary")
        job.finish(stop)
    return job.ledger.all_rows("summary").select(
        "run_ts", *groups, F.col("rows").alias("opportunity_count"), "total_amount",
        (F.col("total_amount").cast("double") / F.col("rows")).alias("avg_amount"))


def refresh_domain_erp(spark: SparkSession, tables_dir: str, out: str | None = None, stop: bool = False) -> DataFrame:
    """Payroll by month and department as posted up to every run.

    A posted line keeps its pay, month and department, whatever changes later.
    """
    job = Refresh(spark, tables_dir, "refresh_domain_erp", out)
    groups, measures = ["run_month", "dept_code"], ["total_gross_pay", "total_net_pay"]
    if job.runs:
        lines = job.first_seen("payroll_lines", "journal").withColumn("net_pay", filled_net_pay())
        lines = history.join_as_of(lines, "posted_at", job.history("payroll_runs", every_change=True), "run_id",
                                   {"run_month": "run_month"})
        lines = history.join_as_of(lines, "posted_at", job.history("employees"), "employee_id", {"dept_id": "dept_id"})
        lines = history.join_as_of(lines, "posted_at", job.history("departments", every_change=True), "dept_id",
                                   {"dept_code": "dept_code", "dept_name": "dept_name"})
        fresh = job.ledger.save(lines.select("line_id", "posted_at", "run_id", "employee_id", "gross_pay", "net_pay",
                                             "run_month", "dept_id", "dept_code", "dept_name"), "journal")
        run = job.run_number("posted_at").alias("_run")
        paid = fresh.select(*groups, run, F.lit(1).alias("_sign"), F.col("gross_pay").alias(measures[0]),
                            F.col("net_pay").alias(measures[1]))
        totals = totals_by_run(paid, groups, dict.fromkeys(measures, "decimal(28,4)"), len(job.runs),
                               job.summary_before("summary"))
        # Each employee of a group counts from the run of their first line in it.
        people = job.ledger.all_rows("journal").where("employee_id is not null").groupBy(*groups, "employee_id") \
            .agg(F.min(run).alias("_run")).groupBy(*groups, "_run").agg(F.count(F.lit(1)).alias("people"))
        names = job.ledger.all_rows("journal").where("dept_name is not null").groupBy(*groups, run) \
            .agg(F.min("dept_name").alias("name"))
        job.save_summary(_with_people(totals, people, names, groups), "summary")
        job.finish(stop)
    return job.ledger.all_rows("summary").select("run_ts", *groups, "dept_name", "employee_count", *measures)


def _with_people(totals: DataFrame, people: DataFrame, names: DataFrame, groups: list[str]) -> DataFrame:
    """Add the employees counted so far, and a department name posted so far, to each run's rows."""
    nothing = totals.select(*groups, "_run", F.struct(*[c for c in totals.columns if c not in (*groups, "_run")]).alias("row"),
                            F.lit(0).alias("people"), F.lit(None).cast("string").alias("name"))
    events = nothing.unionByName(people, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)
    so_far = Window.partitionBy(*groups).orderBy("_run")
    return (events.select(*groups, "_run", "row", F.sum("people").over(so_far).alias("employee_count"),
                          F.min("name").over(so_far).alias("dept_name"))
            .where("row is not null").select(*groups, "_run", "row.*", F.coalesce("employee_count", F.lit(0))
                                             .alias("employee_count"), "dept_name"))


def refresh_domain_inventory(spark: SparkSession, tables_dir: str, out: str | None = None,
                             stop: bool = False) -> DataFrame:
    """Stock by warehouse and SKU after every run, valued at the SKU's cost at that run."""
    job = Refresh(spark, tables_dir, "refresh_domain_inventory", out)
    groups = ["wh_id", "sku_id"]
    if job.runs:
        costs, places = job.history("sku"), job.history("warehouses", every_change=True)
        fresh = job.ledger.save(history.join_as_of(
            job.first_seen("stock_movements", "journal"), "posted_at", costs, "sku_id", {"unit_cost": "cost_at_append"})
            .select("mov_id", "posted_at", *groups, "qty_change", "cost_at_append"), "journal")
        moved = fresh.select(*groups, job.run_number("posted_at").alias("_run"), F.lit(1).alias("_sign"),
                             F.col("qty_change").alias("net_quantity"))
        stock = totals_by_run(moved, groups, {"net_quantity": "bigint"}, len(job.runs), job.summary_before("summary")) \
            .withColumn("_at", history.run_time(F.col("_run"), job.runs))
        stock = history.join_as_of(stock, "_at", places, "wh_id", {"wh_code": "wh_code"})
        stock = history.join_as_of(stock, "_at", costs, "sku_id", {"sku_code": "sku_code", "unit_cost": "unit_cost"})
        job.save_summary(stock.drop("_at"), "summary")
        job.finish(stop)
    return job.ledger.all_rows("summary").select(
        "run_ts", *groups, "wh_code", "sku_code", "net_quantity", "unit_cost",
        (F.col("net_quantity") * F.col("unit_cost")).cast("decimal(38,4)").alias("position_value"))


SALES_TABLES = ["categories", "customers", "products", "orders", "order_items"]


def exported_changes(job: Refresh, table: str) -> DataFrame:
    """New, changed and gone rows of a table at each run, with the row as JSON.

    A version that begins where another ends is a change; one that ends without a
    successor was deleted, and is exported as it was last.
    """
    s = spec(table)
    by_key = Window.partitionBy(s.key).orderBy("valid_from")
    rows = job.history(table, every_change=True).select(
        "*", F.lag("valid_to").over(by_key).alias("_ended"), F.lead("valid_from").over(by_key).alias("_next"))
    fields = F.struct(*[F.col(f.column).alias(f.source) for f in s.fields])
    kept = [F.lit(s.source_table).alias("_table"), F.col(s.key).alias("key_id")]
    v = F.to_json(fields, {"ignoreNullFields": "false"}).alias("v")
    came = rows.where(job.run_number("valid_from") > 0).select(
        F.col("valid_from").alias("run_ts"), *kept,
        F.when(F.col("_ended") == F.col("valid_from"), "U").otherwise("I").alias("_op"), v)
    gone = rows.where((job.run_number("valid_to") > 0) & ~F.col("_next").eqNullSafe(F.col("valid_to"))).select(
        F.col("valid_to").alias("run_ts"), *kept, F.lit("D").alias("_op"), v)
    return came.unionByName(gone)


def export_sales_changes(spark: SparkSession, tables_dir: str, out: str | None = None, tables: str = "*") -> DataFrame:
    """All rows of the sales tables at the first run, then the net changes of each run.

    Applying the exports in order rebuilds the tables. ``tables`` is a pattern for the
    names of the source tables. Files lie in folders by table and date.
    """
    job = Refresh(spark, tables_dir, "export_sales_changes", out)
    if job.runs:
        chosen = [t for t in SALES_TABLES if fnmatchcase(spec(t).source_table, tables)]
        changes = union_all([exported_changes(job, t) for t in chosen])
        job.ledger.save(changes.withColumn("run_date", F.to_date("run_ts")), "exports", ("_table", "run_date"))
        job.ledger.close(job.runs)
    return job.ledger.all_rows("exports").select("run_ts", "_table", "key_id", "_op", "v")


def sync_products_full(spark: SparkSession, tables_dir: str, out: str | None = None, also: str | None = None) -> DataFrame:
    """A complete copy of the products for every sync, changed or not.

    ``also`` names a further format to write the new copies in: csv or json.
    """
    job = Refresh(spark, tables_dir, "sync_products_full", out)
    if job.runs:
        last = F.coalesce(job.run_number("valid_to"), F.lit(len(job.runs) + 1))
        first = F.greatest(job.run_number("valid_from"), F.lit(1))
        # A version is part of every copy made while it held.
        copies = (job.history("products", every_change=True).where(first < last)
                  .withColumn("_run", F.explode(F.sequence(first, last - 1))))
        fresh = job.ledger.save(copies.select(history.run_time(F.col("_run"), job.runs).alias("synced_at"),
                                              *spec("products").columns), "copies")
        if also:
            fresh.write.format(also).mode("append").save(f"{job.ledger.folder}/copies_{also}")
        job.ledger.close(job.runs)
    return job.ledger.all_rows("copies")
