"""Jobs that need a row as it was at another row's time.

They go by the time of commit, not of landing, so late events change nothing but what
they truly preceded. Rows of a full load have no time of commit and count as the earliest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import history, merge, routing
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.staging import filled_net_pay
from tessera.sources import outputs
from tessera.sources.tables import read_raw, read_table
from tessera.specs import EVENT_ORDER, spec

EARLIEST = _dt.datetime(1, 1, 1)


def or_earliest(ts: str) -> Column:
    return F.coalesce(F.col(ts), F.lit(EARLIEST).cast("timestamp_ntz"))


def event_payload(table: str) -> list[str]:
    """The columns that decide between events of equal order, as in the merged tables."""
    s = spec(table)
    return [c for c in s.columns if c != s.key] + ["_op", "_source_db"]


def in_event_order(table: str) -> Window:
    order = EVENT_ORDER + event_payload(table)
    return Window.partitionBy(spec(table).key).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def event_spans(raw: DataFrame, table: str) -> DataFrame:
    """The valid events of a table, each with the time in which it is its key's last.

    The span from ``valid_from`` up to before ``valid_to`` is empty if another event
    follows with the same time of commit.
    """
    s = spec(table)
    events = routing.typed_events(raw, s).where(F.col(s.key).isNotNull()).withColumn("valid_from", or_earliest("_commit_ts"))
    return events.withColumn("valid_to", F.lead("valid_from").over(in_event_order(table)))


# ------------------------------------------------------------- stock

def running_balance(movements: DataFrame) -> DataFrame:
    """Add ``balance``, the stock of a movement's warehouse and SKU after it.

    Sums run within a month and start from the months before, so that a busy pair is
    not summed up in one task.
    """
    pair, quantity = ["wh_id", "sku_id"], F.coalesce("qty_change", F.lit(0))
    m = movements.withColumn("_month", F.trunc("mov_date", "month"))
    months = m.groupBy(*pair, "_month").agg(F.sum(quantity).alias("_sum"))
    earlier = Window.partitionBy(*pair).orderBy(F.col("_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = months.select(*[F.col(c).alias(f"_{c}") for c in pair], F.col("_month").alias("_of"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_opening"))
    within = Window.partitionBy(*pair, "_month").orderBy(F.col("mov_date").asc_nulls_first(), "mov_id")
    m = m.withColumn("balance", F.sum(quantity).over(within))
    same = F.col("wh_id").eqNullSafe(F.col("_wh_id")) & F.col("sku_id").eqNullSafe(F.col("_sku_id")) \
        & F.col("_month").eqNullSafe(F.col("_of"))
    return m.join(opening, same).withColumn("balance", F.col("balance") + F.col("_opening")).select(*movements.columns, "balance")


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock movement with the balance after it and its value at the cost of its time.

    Costs that change later leave the value alone; a deleted SKU has no cost.
    """
    raw = read_raw(spark, tables_dir)
    movements = bronze_from_raw(raw, "stock_movements").where("mov_id is not null").select(
        "mov_id", "wh_id", "sku_id", "mov_date", "qty_change")
    costs = event_spans(raw, "sku").withColumn("unit_cost", F.when(merge.not_delete(), F.col("unit_cost")))
    valued = history.join_as_of(running_balance(movements).withColumn("_at", or_earliest("mov_date")), "_at", costs,
                                "sku_id", {"unit_cost": "period_cost"})
    return valued.drop("_at").withColumn("movement_value", (F.col("qty_change") * F.col("period_cost")).cast("decimal(38,4)"))


# ------------------------------------------------------------- payroll

def lines_at_close(events: DataFrame, closed: DataFrame) -> DataFrame:
    """The lines of each closed run as they stood when it was closed.

    A line is looked at once for every run that it has ever belonged to.
    """
    in_run = events.select("line_id", F.col("run_id").alias("_run")).distinct()
    in_run = in_run.join(closed.select(F.col("run_id").alias("_run"), "closed_at"), "_run")
    known = events.join(in_run, "line_id").where(F.col("_commit_ts").isNull() | (F.col("_commit_ts") <= F.col("closed_at")))
    last = merge.latest_per_key(known, ["line_id", "_run"], EVENT_ORDER, event_payload("payroll_lines"))
    return last.where(merge.not_delete() & (F.col("run_id") == F.col("_run")))


def payroll_adjustments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pay that was added, corrected or withdrawn after a payroll run was closed.

    One row for each run and employee whose gross or net pay is no longer what it was.
    """
    raw = read_raw(spark, tables_dir)
    events = outputs.saved(routing.typed_events(raw, spec("payroll_lines")).where("line_id is not null"),
                           outputs.run_folder(spark, "payroll_adjustments", out), "line_events")
    closed = bronze_from_raw(raw, "payroll_runs").where("run_id is not null and status = 'Closed'").select(
        "run_id", "run_month", F.col("_commit_ts").alias("closed_at"))
    now = merge.latest_per_key(events, "line_id", EVENT_ORDER, event_payload("payroll_lines")).where(merge.not_delete())
    states = [rows.select("run_id", "employee_id", F.col("gross_pay").alias("gross"), filled_net_pay().alias("net"),
                          F.lit(state).alias("_state")) for rows, state in ((lines_at_close(events, closed), "at_close"), (now, "now"))]
    sums = states[0].unionByName(states[1]).groupBy("run_id", "employee_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("_state") == state, F.col(pay))), F.lit(0)).cast("decimal(28,4)").alias(f"{pay}_{state}")
        for pay in ("gross", "net") for state in ("at_close", "now")])
    for pay in ("gross", "net"):
        sums = sums.withColumn(f"{pay}_adjustment", (F.col(f"{pay}_now") - F.col(f"{pay}_at_close")).cast("decimal(28,4)"))
    return (sums.where("gross_adjustment != 0 or net_adjustment != 0").join(closed, "run_id")
            .select("run_id", "employee_id", "run_month", "closed_at",
                    *[f"{pay}_{part}" for pay in ("gross", "net") for part in ("at_close", "now", "adjustment")]))


# ------------------------------------------------------------- sales

def stage_stays(events: DataFrame) -> DataFrame:
    """The stays of opportunities in one stage, from their events with spans."""
    order, live = in_event_order("opportunities"), merge.not_delete()
    follows = F.lag(live).over(order) & F.lag("stage").over(order).eqNullSafe(F.col("stage"))
    e = events.select("*", F.row_number().over(order).alias("_n"), (live & ~F.coalesce(follows, F.lit(False))).alias("_enters"),
                      F.struct(F.lead("_commit_ts").over(order).alias("left_at"),
                               F.lead(F.when(live, F.col("stage"))).over(order).alias("next_stage")).alias("_next"))
    e = e.withColumn("stay_no", F.count_if("_enters").over(order).cast("int")).where(live)
    return e.groupBy("opp_id", "stay_no").agg(
        F.min(F.struct("_n", "stage", F.col("_commit_ts").alias("entered_at"), "valid_from")).alias("_first"),
        F.max(F.struct("_n", "_next", "valid_to")).alias("_last")).select(
        "opp_id", "stay_no", "_first.stage", "_first.entered_at", "_last._next.left_at", "_last._next.next_stage",
        "_first.valid_from", "_last.valid_to")


def opportunity_stage_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay of an opportunity in a stage, with the activities during it."""
    stays = stage_stays(event_spans(read_raw(spark, tables_dir), "opportunities"))
    log = read_table(spark, tables_dir, "crm_activity_log").where("entity_type = 'OPPORTUNITY'")
    activities = log.dropDuplicates(["activity_id"]).select(F.col("entity_id").alias("opp_id"), or_earliest("activity_ts").alias("_at"))
    counts = (history.join_as_of(activities, "_at", stays, "opp_id", {"stay_no": "stay_no"}).where("stay_no is not null")
              .groupBy("opp_id", "stay_no").agg(F.count(F.lit(1)).alias("_count")))
    return (stays.drop("valid_from", "valid_to").join(counts, ["opp_id", "stay_no"], "left")
            .withColumn("activity_count", F.coalesce("_count", F.lit(0))).drop("_count"))
