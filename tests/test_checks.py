import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from tessera.plans import checks, documents, lake
from tests.oracle import assert_same, duck


def test_run_summary_fails_only_on_error_rules(spark, sf01):
    summary = checks.run_checks(spark, sf01)
    s = summary.where(F.col("check_type") == "summary").first()
    fails = summary.where((F.col("check_type") != "summary") & (F.col("status") == "fail")).count()
    assert s.failures == fails
    assert s.status == ("fail" if fails else "pass")
    assert summary.where(F.col("status") == "warn").where(F.col("column_name") != "email").count() == 0


def test_row_counts_and_gate(spark, sf01):
    report = checks.row_count_report(spark, sf01)
    assert [r.table_name for r in report.collect()] == sorted(r.table_name for r in report.collect())
    failing = checks.below_minimum(report, {"warehouses": 10**9})
    assert [r.table_name for r in failing.collect()] == ["warehouses"]
    try:
        checks.enforce_min_rows(failing)
        raise AssertionError("gate did not fail")
    except RuntimeError as exc:
        assert "warehouses" in str(exc)


def test_constraints_split_lines(spark, sf01):
    rejected = checks.check_constraints(spark, sf01)
    assert {r.rule for r in rejected.select("rule").distinct().collect()} <= set(checks.CONSTRAINT_RULES)
    assert rejected.where(F.col("rule") == "qty_positive").count() > 0


def test_lake_gold_matches_duckdb_sql(spark, sf01):
    assert_same(lake.lake_gold_orders(spark, sf01), duck(sf01, lake.LAKE_GOLD_ORDERS_SQL))


def test_documents_parse(spark, sf01):
    lines = documents.order_lines_json(spark, sf01).limit(50).collect()
    for r in lines:
        arr = json.loads(r.lines_json)
        ids = [e["OrderItemId"] for e in arr]
        assert ids == sorted(ids)
        assert all(set(e) == {"OrderItemId", "ProductId", "Quantity", "UnitPrice", "LineTotal", "SKU"}
                   for e in arr)
    for r in documents.order_xml(spark, sf01).limit(50).collect():
        root = ET.fromstring(r.xml)
        assert root.tag == "OrderBundle" and root.find("Order/OrderId").text == str(r.order_id)
        ids = [int(e.find("OrderItemId").text) for e in root.findall("Order/Line")]
        assert ids == sorted(ids)
    stock = documents.stock_xml(spark, sf01).collect()
    moves = sum(len(ET.fromstring(r.xml).findall("Move")) for r in stock)
    from tessera.plans import reports
    assert moves == reports.warehouse_movements(spark, sf01).count()


def test_bundle_orders_newest_first(spark, sf01):
    for r in documents.customer_bundle(spark, sf01).limit(40).collect():
        doc = json.loads(r.bundle_json)
        keys = [(o["OrderDate"] or "", o["OrderId"]) for o in doc["Orders"]]
        assert keys == sorted(keys, reverse=True)
        assert doc["Customer"]["CustomerId"] == r.customer_id
