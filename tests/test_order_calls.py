"""Order calls against a plain replay, one by one. All calls are made up for the test."""

import datetime as dt
import json
import random
from decimal import Decimal

from tessera.plans import order_calls
from tessera.plans.mutations import NOTE_TAGS

DAY = dt.datetime(2025, 3, 1)


def replay(orders, sums, calls):
    table, sums, archive = {k: dict(v) for k, v in orders.items()}, dict(sums), {}
    for _, _, routine, args in sorted(calls):
        key = args.get("OrderId")
        if routine == "refresh_order_totals":
            for k in table if key is None else [key] if key in table else []:
                table[k]["total"] = sums.get(k, Decimal(0))
        if key not in table:
            continue
        o = table[key]
        if routine == "append_notes":
            o["notes"] = (o["notes"] or "") + NOTE_TAGS
        if routine == "update_order":
            for column, name in (("status", "Status"), ("notes", "Notes"), ("total", "TotalAmount")):
                o[column] = o[column] if args.get(name) is None else args[name]
        if routine == "soft_delete_order" and o["status"] != "Closed":
            archive[key] = table.pop(key)
        if routine == "add_order_lines" and all(x["Quantity"] > 0 for x in args["Lines"]):
            sums[key] = sums.get(key, Decimal(0)) + sum(x["Quantity"] * x["UnitPrice"] for x in args["Lines"])
            o["total"] = sums[key]
    return table, archive


def test_all_calls_equal_a_replay(spark):
    rng = random.Random(5)
    orders = {k: {"status": rng.choice(["Open", "Closed", None]), "notes": rng.choice([None, "n"]), "total": Decimal(k)}
              for k in range(60)}
    sums = {k: Decimal(100 + k) for k in range(0, 60, 2)}
    calls = []
    for i in range(700):
        routine, key = rng.choice(order_calls.ROUTINES), rng.randrange(64)
        args = {"OrderId": key}
        if routine == "soft_delete_order" and rng.random() < .6:
            routine = "update_order"
        if routine == "refresh_order_totals" and rng.random() < .05:
            args = rng.choice([{}, {"OrderId": None}])
        if routine == "update_order":
            args |= {"Status": rng.choice([None, "Open", "Closed"]), "Notes": rng.choice([None, None, "new"]),
                     "TotalAmount": rng.choice([None, 7])}
        if routine == "add_order_lines":
            args["Lines"] = [{"ProductId": 1, "Quantity": rng.choice([0, 1, 2, 3, 4]), "UnitPrice": 2}
                             for _ in range(rng.randrange(3))]
        calls.append((DAY + dt.timedelta(hours=rng.randrange(300)), i, routine, args))
    o = spark.createDataFrame([(k, 1, DAY.date(), v["status"], v["total"], v["notes"]) for k, v in orders.items()],
                              "order_id bigint, customer_id bigint, order_date date, status string, "
                              "total_amount decimal(18,4), notes string")
    lines = spark.createDataFrame(list(sums.items()), "order_id bigint, line_total decimal(18,4)")
    log = order_calls.order_calls(spark.createDataFrame(
        [(i, at, "me", routine, json.dumps(args)) for at, i, routine, args in calls],
        "call_id bigint, called_at timestamp_ntz, called_by string, routine string, args string"))
    got = order_calls.apply_calls(o, lines, log, order_calls.decide(log, o)).collect()
    table, archive = replay(orders, sums, calls)
    assert table and archive
    for wanted, rows in ((table, [r for r in got if r.deleted_at is None]), (archive, [r for r in got if r.deleted_at])):
        assert {r.order_id: (r.status, r.notes, r.total_amount) for r in rows} == \
            {k: (v["status"], v["notes"], v["total"]) for k, v in wanted.items()}


def test_job_writes_its_tables_each_time(spark, sf001, tmp_path):
    for run in (1, 2):
        orders = order_calls.apply_order_calls(spark, sf001, out=str(tmp_path))
        archive = spark.read.parquet(f"{tmp_path}/order_archive")
        assert orders.count() + archive.count() / run == spark.read.parquet(f"{tmp_path}/before/orders").count()
    rejected = spark.read.parquet(f"{tmp_path}/rejected_calls")
    assert rejected.count() == 2 * rejected.distinct().count() > 0
