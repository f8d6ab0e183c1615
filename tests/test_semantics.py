"""Hand-made cases for request ordering, change images and recalculation rules."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.requests import array_requests, object_requests
from tessera.plans import mutations as M

CALLS = "call_id long, routine string, args string, called_at timestamp_ntz, called_by string"
RAW = ("v string, _op string, _commit_ts timestamp_ntz, _seq string, "
       "_loaded_at timestamp_ntz, _table string, _source_db string, _file string")
T0 = dt.datetime(2025, 4, 1, 9, 0)


def calls(spark, rows):
    # Invented calls for the test, one minute apart.
    data = [(i, r, a, T0 + dt.timedelta(minutes=i), "tester")
            for i, (r, a) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, CALLS)


def raw(spark, rows, table):
    # Invented change events: (payload, op, minutes after T0, landing hour offset).
    data = [(v, op, T0 + dt.timedelta(minutes=m), f"{i:05d}",
             T0 + dt.timedelta(hours=h, minutes=30), table, "db", f"landing/{table}/f{i}.parquet")
            for i, (v, op, m, h) in enumerate(rows)]
    return spark.createDataFrame(data, RAW)


def products(spark):
    return spark.createDataFrame(
        [(1, 10, "S1", "P1", "10.0000", True), (2, 10, "S2", "P2", "20.0000", False),
         (3, 11, "S3", "P3", "30.0000", True)],
        "product_id long, category_id long, sku string, product_name string, "
        "list_price string, is_active boolean"
    ).withColumn("list_price", F.col("list_price").cast("decimal(18,4)"))


def test_reprice_rejects_repeated_categories(spark):
    c = calls(spark, [("reprice_category", '{"CategoryId": 10, "PctIncrease": 0.125}'),
                      ("reprice_category", '{"CategoryId": 11, "PctIncrease": 0.1}'),
                      ("reprice_category", '{"CategoryId": 11, "PctIncrease": 0.2}')])
    reqs = object_requests(c, "reprice_category",
                           {"CategoryId": "bigint", "PctIncrease": "decimal(20,10)"})
    m = M.reprice(products(spark), reqs)
    assert [(r.product_id, float(r.new_price)) for r in m.side.collect()] == [(1, 11.25)]
    assert sorted(r.outcome for r in m.outcomes.collect()) == \
        ["Applied", "Rejected: repeated", "Rejected: repeated"]


def test_price_history_chains_old_prices(spark):
    c = calls(spark, [("update_price", '{"ProductId": 1, "NewPrice": 12, "ChangedBy": "a"}'),
                      ("update_price", '{"ProductId": 1, "NewPrice": 12, "ChangedBy": "b"}'),
                      ("update_price", '{"ProductId": 9, "NewPrice": 1, "ChangedBy": "c"}'),
                      ("update_price", '{"ProductId": 1, "NewPrice": 15.5, "ChangedBy": "d"}')])
    reqs = object_requests(c, "update_price", {"ProductId": "bigint",
                                               "NewPrice": "decimal(18,4)",
                                               "ChangedBy": "string"})
    m = M.set_prices(products(spark), reqs)
    hist = sorted((r.call_id, float(r.old_price), float(r.new_price), r.changed_by)
                  for r in m.side.collect())
    assert hist == [(1, 10.0, 12.0, "a"), (2, 12.0, 12.0, "b"), (4, 12.0, 15.5, "d")]
    assert {r.product_id: float(r.list_price) for r in m.table.collect()}[1] == 15.5


def test_patches_keep_values_not_given(spark):
    c = calls(spark, [("patch_products", '[{"ProductId": 1, "NewPrice": 11, "IsActive": false},'
                                         ' {"ProductId": 1, "NewPrice": null}]'),
                      ("patch_products", '[{"ProductId": 2, "IsActive": true}, {"ProductId": 8}]')])
    el = array_requests(c, "patch_products", {"ProductId": "bigint", "NewPrice": "decimal(18,4)",
                                              "IsActive": "boolean"})
    got = {r.product_id: (float(r.list_price), r.is_active)
           for r in M.patch(products(spark), el).outcomes.collect()}
    assert got == {1: (11.0, False), 2: (20.0, True)}
