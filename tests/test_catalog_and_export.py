"""Exports, full copies, the raw envelope, the file catalogue and activities by account."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.operators import history
from tessera.plans import activities, catalog, refresh
from tessera.plans.bronze import bronze_from_raw
from tessera.sources import landing
from tessera.sources.tables import read_raw, read_table
from tessera.specs import spec
from tests.oracle import normalise
from tests.test_refresh import RAW

DAY = dt.datetime(2025, 3, 1)


def test_applying_all_exports_rebuilds_the_tables(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001)
    raw.where(F.col("_loaded_at") < F.lit(dt.datetime(2025, 6, 1))).write.parquet(f"{tmp_path}/half/cdc_raw.parquet")
    refresh.export_sales_changes(spark, f"{tmp_path}/half", out=f"{tmp_path}/out", tables="Cust*")
    exports = refresh.export_sales_changes(spark, sf001, out=f"{tmp_path}/out", tables="Cust*").collect()
    assert {r._table for r in exports} == {"Customers"}
    assert len({(r.run_ts, r.key_id) for r in exports}) == len(exports)
    table, runs = {}, history.landing_runs(raw)
    for r in sorted(exports, key=lambda r: r.run_ts):
        assert (r.key_id in table) == (r._op != "I") and (r.run_ts > runs[0] or r._op == "I")
        assert r._op != "D" or table[r.key_id] == r.v
        assert r._op != "U" or table[r.key_id] != r.v
        table[r.key_id] = r.v
        if r._op == "D":
            del table[r.key_id]
    fields = {f.column: f.source for f in spec("customers").fields}
    want = bronze_from_raw(raw.where(F.col("_loaded_at") < F.lit(runs[-1])), "customers").where("customer_id is not null")
    got = spark.createDataFrame([(v,) for v in table.values()], "v string").select(F.from_json(
        "v", ", ".join(f"`{s}` {spec('customers').dtype(c)}" for c, s in fields.items())).alias("r")).select("r.*")
    assert normalise(got.collect()) == normalise(want.select(*fields).collect())


def test_every_copy_of_the_products_is_complete(spark, sf001, tmp_path):
    copies = refresh.sync_products_full(spark, sf001, out=str(tmp_path), also="json").cache()
    raw = read_raw(spark, sf001)
    for run in history.landing_runs(raw)[::6]:
        want = bronze_from_raw(raw.where(F.col("_loaded_at") < F.lit(run)), "products").where("product_id is not null")
        got = copies.where(F.col("synced_at") == F.lit(run)).drop("synced_at")
        assert normalise(got.collect()) == normalise(want.select(*got.columns).collect())
    assert spark.read.json(f"{tmp_path}/copies_json").count() == copies.count()


def test_rows_come_back_from_the_envelope(spark, odd, tmp_path):
    log = landing.load_export_to_raw(spark, odd, out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/raw").count() == log.count()
    for table in landing.EXPORT_TABLES:
        rows = read_table(spark, odd, table)
        own = rows.drop("dms_op", "dms_commit_ts")
        back = log.where(F.col("_table") == table).select(
            F.from_json("v", own.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r"), "_op", "_commit_ts")
        assert normalise(back.select("r.*", "_op", "_commit_ts").collect()) == \
            normalise(rows.select(*own.columns, "dms_op", "dms_commit_ts").collect())
    wide = spark.createDataFrame([(2 ** 63 - 1, "é \t\"", None, None, None)],
                                 "id bigint, `a.b` string, none double, dms_op string, dms_commit_ts timestamp_ntz")
    assert json.loads(landing.to_envelope(wide, "t", DAY).first().v) == {"id": 2 ** 63 - 1, "a.b": "é \t\"", "none": None}


def test_catalogue_combines_all_files_in_any_order(spark, tmp_path):
    # Payloads made up for the test.
    payloads = [('{"OrderId":1,"TotalAmount":5.0,"Flag":true,"Old":1e3}', "a", 1),
                ('{"OrderId":2,"TotalAmount":7,"Flag":null,"Old":9223372036854775807}', "a", 1),
                ('{"OrderId":3,"TotalAmount":2,"Flag":false,"Big":9223372036854775808,"Mix":1}', "b", 2),
                ('{"OrderId":"4","TotalAmount":null,"Flag":true,"Mix":"x","Half":0.5,"List":[1],"Void":null}', "c", 3)]
    rows = [(v, None, None, None, DAY + dt.timedelta(days=d), "Orders", "sales_db", f) for v, f, d in payloads]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows * 2 + [('{"x":1}', None, None, None, DAY, None, "sales_db", "d")], RAW) \
        .write.parquet(f"{tmp_path}/cdc_raw.parquet")
    got = {r.field: (r.data_type, r.nullable, r.file_count)
           for r in catalog.catalog_landed_files(spark, str(tmp_path), out=f"{tmp_path}/out").collect()}
    assert got == {"OrderId": ("string", False, 3), "TotalAmount": ("bigint", True, 3), "Flag": ("boolean", True, 3),
                   "Old": ("bigint", True, 1), "Big": ("decimal", True, 1), "Mix": ("string", True, 2),
                   "Half": ("decimal", True, 1), "List": ("string", True, 1), "Void": (None, True, 1)}
    assert {r.field for r in spark.read.parquet(f"{tmp_path}/out/lapsed_fields").collect()} == {"Old", "Big"}
    back = catalog.read_combined(read_raw(spark, str(tmp_path)), spark.read.parquet(f"{tmp_path}/out/catalog"), "Orders")
    first = back.where("OrderId = '1'").first()
    assert (first.TotalAmount, first.Old, first.Flag, first.Mix) == (5, 1000, True, None) and back.count() == 8


def test_activities_add_up_to_the_log(spark, odd):
    got = activities.account_activity_summary(spark, odd).collect()
    raw = read_raw(spark, odd)
    owner = {("CONTACT", r.contact_id): r.account_id for r in bronze_from_raw(raw, "contacts").collect()}
    owner |= {("OPPORTUNITY", r.opp_id): r.account_id for r in bronze_from_raw(raw, "opportunities").collect()}
    accounts = {r.account_id for r in bronze_from_raw(raw, "accounts").collect()} - {None}
    want, seen = defaultdict(list), set()
    for r in read_table(spark, odd, "crm_activity_log").collect():
        if r.activity_id not in seen:
            seen.add(r.activity_id)
            account = r.entity_id if r.entity_type == "ACCOUNT" else owner.get((r.entity_type, r.entity_id))
            want[account if account in accounts else None].append(r)
    assert {r.account_id for r in got} == accounts | want.keys() and len(got) == len(accounts | want.keys())
    for r in got:
        own = want[r.account_id]
        assert (r.activity_count, r.performer_count) == (len(own), len({x.performed_by for x in own} - {None}))
        assert r.calls == sum(x.activity_type == "CALL" for x in own)
        assert r.last_activity_ts == max((x.activity_ts for x in own), default=None)
