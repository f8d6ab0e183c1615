"""Hand-made cases for rows that must not get lost."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import history
from tessera.plans import domain, models, mutations, reports
from tessera.plans.bronze import bronze_stock_movements
from tessera.sources import landing

RAW = ("v string, _op string, _commit_ts timestamp_ntz, _seq string, _loaded_at timestamp_ntz, "
       "_table string, _source_db string, _file string")
DAY = dt.datetime(2025, 3, 1)


def order(key, status, op, hours, landed):
    return (f'{{"OrderId":{key},"CustomerId":1,"Status":"{status}","TotalAmount":1}}', op,
            None if op is None else DAY + dt.timedelta(hours=hours), None if op is None else f"{hours:05d}",
            DAY + dt.timedelta(hours=landed), "Orders", "sales_db", "a")


def test_second_merge_keeps_updates_and_deletes(spark):
    first = [order(1, "old", None, 0, 0), order(2, "old", None, 0, 0), order(3, "old", None, 0, 0),
             order(1, "new", "U", 1, 1), order(2, "gone", "D", 1, 1)]
    state = domain.merge_table(spark.createDataFrame(first, RAW), "orders", None)
    later = spark.createDataFrame(first + [order(3, "newer", "U", 30, 30)], RAW) \
        .where(F.col("_loaded_at") >= F.lit(DAY + dt.timedelta(hours=24)))
    merged = domain.merge_table(later, "orders", state)
    assert {r.order_id: r.status for r in merged.collect()} == {1: "new", 3: "newer"}


def test_continuing_without_the_last_run_time_is_refused(spark):
    with pytest.raises(ValueError):
        domain.refresh_orders_domain(spark, None, None, "run", DAY, previous_dir="earlier")


def test_every_stock_movement_keeps_its_row(spark, sf01):
    movements = models.int_stock_movements(spark, sf01)
    assert movements.count() == bronze_stock_movements(spark, sf01).count()


def test_pivot_can_be_written_and_loses_no_order(spark, tmp_path):
    rows = [(1, "Closed", 1), (1, "closed", 2), (1, None, 4), (2, "customer_id", 8), (2, "Closed", 16)]
    orders = spark.createDataFrame(rows, "customer_id bigint, status string, total_amount int")
    reports.order_totals_pivot(orders).write.parquet(f"{tmp_path}/pivot")
    got = {r.customer_id: r.asDict() for r in spark.read.parquet(f"{tmp_path}/pivot").collect()}
    assert got[1] == {"customer_id": 1, "Closed": 1, "closed_2": 2, "customer_id_2": None, "no_status": 4}
    assert got[2] == {"customer_id": 2, "Closed": 16, "closed_2": None, "customer_id_2": 8, "no_status": None}


def test_order_total_follows_the_last_call_in_time(spark):
    orders = spark.createDataFrame([(1, Decimal(0))], "order_id bigint, total_amount decimal(18,4)")
    lines = spark.createDataFrame([(1, 1, Decimal(1))], "order_item_id bigint, order_id bigint, line_total decimal(18,4)")
    calls = [(9, DAY, "a", 1, [(1, 1, Decimal(10))]), (2, DAY + dt.timedelta(hours=1), "a", 1, [(1, 1, Decimal(5))])]
    requests = spark.createDataFrame(calls, "call_id bigint, called_at timestamp_ntz, called_by string, order_id bigint, "
                                            "lines array<struct<product_id: bigint, quantity: bigint, unit_price: decimal(18,4)>>")
    done = mutations.add_lines(orders, lines, requests, with_side=True)
    assert done.table.first().total_amount == 16


def test_malformed_order_id_refreshes_nothing(spark):
    orders = spark.createDataFrame([(1, Decimal(3))], "order_id bigint, total_amount decimal(18,4)")
    lines = spark.createDataFrame([(1, Decimal(9))], "order_id bigint, line_total decimal(18,4)")
    for given, count in (("x1", 0), ("1", 1), (None, 1)):
        requests = spark.createDataFrame([(given,)], "OrderId string")
        assert mutations.refresh_totals(orders, lines, requests).outcomes.count() == count


def test_first_extract_has_no_cursor(spark, tmp_path):
    rows = spark.createDataFrame([(1, DAY), (2, None)], "id int, updated_at timestamp_ntz")
    assert landing.extract_incremental(rows, "updated_at", None).count() == 2
    assert landing.write_extract(rows, f"{tmp_path}/out", DAY, "updated_at", None) == DAY
    assert landing.write_extract(rows.where("id = 2"), f"{tmp_path}/none", DAY, "updated_at", None) is None


def test_snapshot_times_must_increase(spark):
    source = spark.createDataFrame([(1, "a")], "id bigint, name string")
    first = history.snapshot(None, source, "id", ["id", "name"], ["name"], DAY)
    with pytest.raises(ValueError):
        history.snapshot(first, source, "id", ["id", "name"], ["name"], DAY)
