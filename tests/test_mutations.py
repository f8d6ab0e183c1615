import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.requests import array_requests, object_requests
from tessera.plans import mutations as M
from tessera.plans import reports

CALLS = "call_id long, routine string, args string, called_at timestamp_ntz, called_by string"


def calls(spark, rows):
    # Invented calls to the source's routines, in call order.
    t0 = dt.datetime(2025, 5, 1)
    data = [(i, routine, args, t0 + dt.timedelta(minutes=i), "tester")
            for i, (routine, args) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, CALLS)


def test_stage_moves_cannot_leave_won(spark):
    opps = spark.createDataFrame([(1, 10, "t", "Prospect", None, None), (2, 10, "t", "Won", None, None)],
                                 "opp_id long, account_id long, title string, stage string, "
                                 "amount_usd decimal(18,2), close_date date")
    c = calls(spark, [("update_stage", '{"OppId": 1, "NewStage": "Won"}'),
                      ("update_stage", '{"OppId": 1, "NewStage": "Lost"}'),
                      ("update_stage", '{"OppId": 1, "NewStage": "Won"}'),
                      ("update_stage", '{"OppId": 2, "NewStage": "Lost"}'),
                      ("update_stage", '{"OppId": -1, "NewStage": "Won"}')])
    reqs = object_requests(c, "update_stage", {"OppId": "bigint", "NewStage": "string"})
    m = M.move_stages(opps, reqs)
    got = sorted((r.call_id, r.outcome, r.stage) for r in m.outcomes.collect())
    assert got == [(1, "Updated", "Won"), (2, "Rejected", "Won"), (3, "Updated", "Won"),
                   (4, "Rejected", "Won"), (5, "Not found", None)]
    assert {r.opp_id: r.stage for r in m.table.collect()} == {1: "Won", 2: "Won"}


def test_soft_delete_rejects_closed_and_unknown(spark):
    orders = spark.createDataFrame(
        [(1, 5, dt.date(2025, 1, 1), "Open", 10.0, None), (2, 5, dt.date(2025, 1, 2), "Closed", 5.0, "x")],
        "order_id long, customer_id long, order_date date, status string, total_amount double, notes string"
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(18,4)"))
    c = calls(spark, [("soft_delete_order", '{"OrderId": 1, "Reason": "dup <a> & b"}'),
                      ("soft_delete_order", '{"OrderId": 1}'),
                      ("soft_delete_order", '{"OrderId": 2}'),
                      ("soft_delete_order", '{"OrderId": -1}')])
    reqs = object_requests(c, "soft_delete_order", {"OrderId": "bigint", "Reason": "string"})
    m = M.soft_delete(orders, reqs)
    assert sorted((r.call_id, r.outcome) for r in m.outcomes.collect()) == \
        [(1, "Deleted"), (2, "Not found"), (3, "Rejected"), (4, "Not found")]
    assert [r.order_id for r in m.table.collect()] == [2]
    arch = m.side.collect()
    assert len(arch) == 1 and arch[0].archive_reason == "dup <a> & b"


def test_sku_costs_reject_negative_before_lookup(spark):
    skus = spark.createDataFrame([(1, "S1", "d", 5.0)],
                                 "sku_id long, sku_code string, descr string, unit_cost double") \
        .withColumn("unit_cost", F.col("unit_cost").cast("decimal(18,4)"))
    c = calls(spark, [("update_sku_cost", '{"SkuId": 1, "NewCost": 7.25}'),
                      ("update_sku_cost", '{"SkuId": 1, "NewCost": -1}'),
                      ("update_sku_cost", '{"SkuId": -1, "NewCost": -1}'),
                      ("update_sku_cost", '{"SkuId": -1, "NewCost": 3}')])
    reqs = object_requests(c, "update_sku_cost", {"SkuId": "bigint", "NewCost": "decimal(18,4)"})
    got = sorted((r.call_id, r.outcome, float(r.unit_cost) if r.unit_cost is not None else None)
                 for r in M.set_costs(skus, reqs).outcomes.collect())
    assert got == [(1, "Updated", 7.25), (2, "Rejected", 7.25), (3, "Rejected", None),
                   (4, "Not found", None)]


def test_upserts_insert_once_then_update(spark):
    customers = spark.createDataFrame(
        [(1, "C1", "Ann", "a@x", "FR", dt.datetime(2024, 1, 1))],
        "customer_id long, customer_code string, full_name string, email string, "
        "country string, created_at timestamp_ntz")
    c = calls(spark, [
        ("upsert_customers", '[{"CustomerCode": "C1", "FullName": "Ann B", "Email": "b@x"}, '
                             '{"CustomerCode": "C9", "FullName": "New", "Email": "n@x"}]'),
        ("upsert_customers", '[{"CustomerCode": "C9", "FullName": "New 2", "Country": "JP"}]')])
    el = array_requests(c, "upsert_customers", {"CustomerCode": "string", "FullName": "string",
                                                "Email": "string", "Country": "string"})
    m = M.upsert_by_code(customers, el, "customer_code", "CustomerCode",
                         {"FullName": "full_name", "Email": "email", "Country": "country"},
                         "customer_id", insert_defaults={"country": "US"})
    got = sorted((r.call_id, r.pos, r.customer_code, r.action, r.country)
                 for r in m.outcomes.collect())
    assert got == [(1, 1, "C1", "UPDATE", None), (1, 2, "C9", "INSERT", "US"),
                   (2, 1, "C9", "UPDATE", "JP")]
    table = {r.customer_code: r for r in m.table.collect()}
    assert table["C9"].full_name == "New 2" and table["C9"].customer_id > 1
    assert table["C1"].full_name == "Ann B" and table["C1"].country is None


def test_order_lines_reject_whole_request(spark):
    orders = spark.createDataFrame([(1, 10.0)], "order_id long, total_amount double") \
        .withColumn("total_amount", F.col("total_amount").cast("decimal(18,4)"))
    lines = spark.createDataFrame([(100, 1, 2.5)], "order_item_id long, order_id long, line_total double") \
        .withColumn("line_total", F.col("line_total").cast("decimal(18,4)"))
    c = calls(spark, [
        ("add_order_lines", '{"OrderId": 1, "Lines": [{"ProductId": 7, "Quantity": 2, "UnitPrice": 1.25}]}'),
        ("add_order_lines", '{"OrderId": 1, "Lines": [{"ProductId": 7, "Quantity": 0, "UnitPrice": 1}]}'),
        ("add_order_lines", '{"OrderId": 1, "Lines": [{"ProductId": 8, "Quantity": 1, "UnitPrice": 4}]}'),
        ("add_order_lines", '{"OrderId": -1, "Lines": [{"ProductId": 8, "Quantity": 1, "UnitPrice": 4}]}')])
    got = sorted((r.call_id, r.outcome, r.lines_added,
                  float(r.total_after) if r.total_after is not None else None)
                 for r in M.add_lines(orders, lines, M.order_line_requests(c)).outcomes.collect())
    assert got == [(1, "Added", 1, 5.0), (2, "Rejected", 0, None), (3, "Added", 1, 9.0),
                   (4, "Rejected", 0, None)]


def test_notes_tags_repeat_per_request(spark):
    orders = spark.createDataFrame([(1, None), (2, "Web order")], "order_id long, notes string")
    c = calls(spark, [("append_notes", '{"OrderId": 2}'), ("append_notes", '{"OrderId": 2}'),
                      ("append_notes", '{"OrderId": 1}'), ("append_notes", '{"OrderId": -1}')])
    reqs = object_requests(c, "append_notes", {"OrderId": "bigint"})
    got = {r.order_id: r.notes for r in M.add_notes(orders, reqs).outcomes.collect()}
    assert got == {1: " [C] [B] [A]", 2: "Web order [C] [B] [A] [C] [B] [A]"}


def test_number_series_equals_brute_force(spark):
    c = calls(spark, [("number_series", '{"N": 10}'), ("number_series", '{"N": 8537}'),
                      ("number_series", "{}"), ("number_series", '{"N": -3}')])
    got = reports.series_summary(object_requests(c, "number_series", {"N": "bigint"})).collect()
    for r in got:
        n = max(min(1000 if r.n_requested is None else r.n_requested, 5000), 0)
        brute = spark.range(1, n + 1).agg(F.count("*"), F.sum("id")).first()
        assert (r.row_count, r.sum_n) == (brute[0], brute[1] or 0)


def test_real_calls_outcomes_cover_every_request(spark, sf01):
    from tessera.sources.tables import read_table
    calls_df = read_table(spark, sf01, "proc_calls")
    for job, routine in [(M.update_orders, "update_order"), (M.update_stages, "update_stage"),
                         (M.soft_delete_orders, "soft_delete_order"),
                         (M.update_sku_costs, "update_sku_cost")]:
        out = job(spark, sf01)
        assert out.count() == calls_df.where(F.col("routine") == routine).count()
        assert out.select("call_id").distinct().count() == out.count()
