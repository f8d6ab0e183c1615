"""Jobs that build up their tables run by run: catching up at once, in two steps, or anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import history
from tessera.plans import models, refresh
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.snapshots import history_from_raw
from tessera.plans.staging import stage_order_items
from tessera.sources.tables import read_raw
from tests.oracle import normalise

JOBS = [refresh.order_lines_as_sold, refresh.refresh_domain_crm, refresh.refresh_domain_erp,
        refresh.refresh_domain_inventory]
RAW = ("v string, _op string, _commit_ts timestamp_ntz, _seq string, _loaded_at timestamp_ntz, "
       "_table string, _source_db string, _file string")


@pytest.mark.parametrize("job", JOBS)
def test_two_refreshes_equal_one_and_a_third_changes_nothing(spark, sf001, tmp_path, job):
    raw = read_raw(spark, sf001)
    # Rows that landed up to a day within a month; late ones among the rest belong to earlier commits.
    raw.where(F.col("_loaded_at") < F.lit(dt.datetime(2025, 6, 1))).write.parquet(f"{tmp_path}/half/cdc_raw.parquet")
    whole = normalise(job(spark, sf001, out=f"{tmp_path}/once").collect())
    first = normalise(job(spark, f"{tmp_path}/half", out=f"{tmp_path}/steps").collect())
    assert 0 < len(first) < len(whole)
    for _ in range(2):
        assert normalise(job(spark, sf001, out=f"{tmp_path}/steps").collect()) == whole


def seen_at(spark, tables, run):
    """The raw log as it stood at a run, and all runs up to it."""
    raw = read_raw(spark, tables)
    return raw.where(F.col("_loaded_at") < F.lit(run)), [r for r in history.landing_runs(raw) if r <= run]


def test_sales_summary_equals_a_full_rebuild(spark, sf01):
    got = refresh.refresh_domain_crm(spark, sf01).cache()
    runs = history.landing_runs(read_raw(spark, sf01))
    for run in (runs[0], runs[6], runs[-1]):
        raw, until = seen_at(spark, sf01, run)
        deals, accounts = (history.current(history_from_raw(raw, t, until)) for t in ("opportunities", "accounts"))
        want = models.stage_summary(deals.where("opp_id is not null"), accounts)
        assert normalise(got.where(F.col("run_ts") == F.lit(run)).drop("run_ts").collect()) == normalise(want.collect())


def test_stock_follows_journal_and_cost(spark, sf01, tmp_path):
    got = refresh.refresh_domain_inventory(spark, sf01, out=str(tmp_path)).cache()
    runs, posted, keys = history.landing_runs(read_raw(spark, sf01)), {}, set()
    for run in runs:
        raw, until = seen_at(spark, sf01, run)
        for m in bronze_from_raw(raw, "stock_movements").where("mov_id is not null").collect():
            if m.mov_id not in keys:
                keys.add(m.mov_id)
                posted[m.wh_id, m.sku_id] = posted.get((m.wh_id, m.sku_id), 0) + (m.qty_change or 0)
        if run not in (runs[2], runs[-1]):
            continue
        costs = {r.sku_id: r.unit_cost for r in history.current(history_from_raw(raw, "sku", until)).collect()}
        rows = got.where(F.col("run_ts") == F.lit(run)).collect()
        assert {(r.wh_id, r.sku_id): r.net_quantity for r in rows} == posted
        assert all(r.unit_cost == costs.get(r.sku_id) for r in rows)


def test_posted_lines_are_those_of_their_first_run(spark, sf001):
    got = {r.order_item_id: r for r in refresh.order_lines_as_sold(spark, sf001).collect()}
    seen = set()
    for run in history.landing_runs(read_raw(spark, sf001)):
        raw, _ = seen_at(spark, sf001, run)
        for line in stage_order_items(bronze_from_raw(raw, "order_items")).where("order_item_id is not null").collect():
            if line.order_item_id not in seen:
                seen.add(line.order_item_id)
                r = got[line.order_item_id]
                assert (r.posted_at, r.order_id, r.product_id, r.quantity, r.line_total) == \
                    (run, line.order_id, line.product_id, line.quantity, line.line_total)
    assert seen == got.keys()


def test_posted_line_ignores_later_changes(spark, tmp_path):
    def event(table, payload, op, month):
        ts = dt.datetime(2025, month, 5)
        return payload, op, ts, f"{month:05d}", ts, table, "sales_db", "made up"

    rows = [event("Categories", '{"CategoryId":1,"CategoryName":"Old"}', "I", 1),
            event("Products", '{"ProductId":1,"CategoryId":1,"SKU":"a","ProductName":"Old"}', "I", 1),
            event("Orders", '{"OrderId":1,"CustomerId":7,"OrderDate":"2025-01-04","Status":"Open"}', "I", 1),
            event("OrderItems", '{"OrderItemId":1,"OrderId":1,"ProductId":1,"Quantity":2,"UnitPrice":3}', "I", 1)]
    later = [event("Products", '{"ProductId":1,"CategoryId":1,"SKU":"a","ProductName":"New"}', "U", 2),
             event("Categories", '{"CategoryId":1,"CategoryName":"New"}', "U", 2),
             event("OrderItems", '{"OrderItemId":1}', "D", 2),
             event("OrderItems", '{"OrderItemId":2,"OrderId":1,"ProductId":1,"Quantity":1,"UnitPrice":3}', "I", 2)]
    for n, own in enumerate((rows, rows + later)):
        spark.createDataFrame(own, RAW).write.parquet(f"{tmp_path}/{n}/cdc_raw.parquet")
        lines = refresh.order_lines_as_sold(spark, f"{tmp_path}/{n}", out=f"{tmp_path}/journal")
    got = {r.order_item_id: (r.posted_at.month, r.product_name, r.category_name, r.customer_id, r.order_month, r.line_total)
           for r in lines.collect()}
    assert got == {1: (2, "Old", "Old", 7, "2025-01", 6), 2: (3, "New", "New", 7, "2025-01", 3)}


def test_payroll_summary_sums_the_journal(spark, sf01, tmp_path):
    got = refresh.refresh_domain_erp(spark, sf01, out=str(tmp_path)).collect()
    refreshes = [p for p in tmp_path.iterdir() if (p / "journal").exists()]
    journal = spark.read.parquet(f"{refreshes[0]}/journal").collect()
    for r in got:
        own = [x for x in journal if x.posted_at <= r.run_ts and (x.run_month, x.dept_code) == (r.run_month, r.dept_code)]
        assert r.employee_count == len({x.employee_id for x in own} - {None}) and own
        assert r.total_net_pay == sum(x.net_pay for x in own if x.net_pay is not None)
        assert r.dept_name in {x.dept_name for x in own}
    assert {(r.run_month, r.dept_code) for r in got} == {(x.run_month, x.dept_code) for x in journal}
