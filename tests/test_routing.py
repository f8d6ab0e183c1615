import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import routing
from tessera.plans.bronze import BronzeSet, bronze_from_raw
from tessera.specs import SPECS

RAW = ("v string, _op string, _commit_ts timestamp_ntz, _seq string, "
       "_loaded_at timestamp_ntz, _table string, _source_db string, _file string")
T0 = dt.datetime(2025, 3, 1, 10, 0)


def raw_rows(spark, rows):
    full = [(v, op, ts, seq, T0, table, "sales_db", "landing/x/f.parquet")
            for v, op, ts, seq, table in rows]
    return spark.createDataFrame(full, RAW)


def test_routes_by_name_then_by_shape(spark):
    # Made-up payloads for the test.
    raw = raw_rows(spark, [
        ('{"OrderId":1,"TotalAmount":5.5}', "I", T0, "1", None),
        ('{"OrderId":2,"TotalAmount":null}', "I", T0, "2", None),        # JSON null: no shape
        ('{"orderid":3,"totalamount":1}', "I", T0, "3", None),            # wrong case
        ('{"OrderItemId":4,"OrderId":1}', "I", T0, "4", None),
        ('{"CustomerId":5}', "D", T0, "5", "Customers"),                  # key-only delete
    ])
    got = {r.v: (r.source_table, r.key_id) for r in routing.route(raw).collect()}
    assert got['{"OrderId":1,"TotalAmount":5.5}'] == ("Orders", 1)
    assert got['{"OrderId":2,"TotalAmount":null}'] == (None, None)
    assert got['{"orderid":3,"totalamount":1}'] == (None, None)
    assert got['{"OrderItemId":4,"OrderId":1}'] == ("OrderItems", 4)
    assert got['{"CustomerId":5}'] == ("Customers", 5)


def test_uncastable_field_is_rejected_and_ignored(spark):
    raw = raw_rows(spark, [
        ('{"OrderId":7,"TotalAmount":10.0,"Status":"Open"}', "I", T0, "1", "Orders"),
        ('{"OrderId":7,"TotalAmount":"n/a","Status":"Closed"}', "U",
         T0 + dt.timedelta(minutes=1), "2", "Orders"),
        ('{"Nothing":1}', "I", T0, "3", None),
    ])
    state = bronze_from_raw(raw, "orders").collect()
    assert [(r.order_id, r.status) for r in state] == [(7, "Open")]
    rej = {(r.reason, r.field) for r in routing.rejects(raw).collect()}
    assert rej == {("cast", "TotalAmount"), ("unroutable", None)}


def test_latest_event_wins_nulls_first_and_deletes_remove(spark):
    raw = raw_rows(spark, [
        ('{"OrderId":1,"TotalAmount":1,"Status":"Full"}', None, None, None, "Orders"),
        ('{"OrderId":1,"TotalAmount":2,"Status":"A"}', "U", T0, "00002", "Orders"),
        ('{"OrderId":1,"TotalAmount":3,"Status":"B"}', "U", T0, "00003", "Orders"),  # tie on time
        ('{"OrderId":2,"TotalAmount":1}', "I", T0, "00004", "Orders"),
        ('{"OrderId":2}', "D", T0 + dt.timedelta(seconds=1), "00005", "Orders"),
        ('{"OrderId":3}', "D", T0, "00006", "Orders"),                       # never inserted
        ('{"OrderId":4,"TotalAmount":9,"Status":"Back"}', "I",
         T0 + dt.timedelta(seconds=2), "00007", "Orders"),                  # re-insert after delete
        ('{"OrderId":4}', "D", T0 + dt.timedelta(seconds=1), "00006", "Orders"),
    ])
    got = sorted((r.order_id, r.status) for r in bronze_from_raw(raw, "orders").collect())
    assert got == [(1, "B"), (4, "Back")]


def test_shared_build_equals_per_table_build(spark, odd):
    from tessera.sources.tables import read_raw
    raw = read_raw(spark, odd)
    shared = BronzeSet(raw, [s.name for s in SPECS[:5]])
    for s in SPECS[:5]:
        cols = s.columns + ["_op", "_commit_ts", "_seq", "_source_db"]
        a = shared[s.name].select(cols)
        b = bronze_from_raw(raw, s.name).select(cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, s.name


def test_schema_drift_counts(spark):
    from tessera.plans.bronze import schema_drift
    raw = raw_rows(spark, [
        ('{"CustomerId":1,"Email":"a@x","Country":"US"}', "I", T0, "1", None),
        ('{"CustomerId":2,"Email":null}', "I", T0, "2", "Customers"),
        ('{"CustomerId":2,"Email":null}', "I", T0, "2", "Customers"),      # exact repeat
    ])
    got = {r.field: (r.rows_present, r.rows_null, r.rows_absent)
           for r in schema_drift(raw).where(F.col("source_table") == "Customers").collect()}
    assert got == {"CustomerId": (2, 0, 0), "Email": (2, 1, 0), "Country": (1, 0, 1)}
