"""The tables that jobs leave behind, read back from their folders."""

import pytest

from tessera.plans import bronze, checks, lake, mutations
from tessera.sources import landing, logs


def keys(df, column):
    return sorted((r[0] for r in df.select(column).collect()), key=lambda v: (v is not None, v))


def test_bronze_table_carries_the_run_time(spark, odd, tmp_path):
    rows = bronze.bronze_orders(spark, odd, out=str(tmp_path))
    table = spark.read.parquet(f"{tmp_path}/orders")
    assert keys(table, "order_id") == keys(rows, "order_id") != []
    assert table.where("_loaded_at is null").count() == 0 and "_loaded_at" not in rows.columns
    assert {r.reason for r in spark.read.parquet(f"{tmp_path}/orders_rejects").collect()} <= {"cast"}


def test_deleted_orders_move_to_the_archive(spark, sf01, tmp_path):
    outcomes = mutations.soft_delete_orders(spark, sf01, out=str(tmp_path))
    before, after, archive = (keys(spark.read.parquet(f"{tmp_path}/{t}"), "order_id")
                              for t in ("before/orders", "orders", "order_archive"))
    assert archive == keys(outcomes.where("outcome = 'Deleted'"), "order_id") != []
    assert sorted(after + archive) == before


def test_inserted_customers_get_new_ids(spark, sf01, tmp_path):
    outcomes = mutations.upsert_customers(spark, sf01, out=str(tmp_path))
    before, after = (keys(spark.read.parquet(f"{tmp_path}/{t}"), "customer_id")
                     for t in ("before/customers", "customers"))
    assert len(after) == len(set(after)) == len(before) + outcomes.where("action = 'INSERT'").count()
    assert set(before) < set(after)


def test_rejections_are_logged_before_the_run_fails(spark, sf01, tmp_path):
    with pytest.raises(RuntimeError):
        mutations.log_rejections(spark, sf01, out=str(tmp_path), fail=True)
    assert spark.read.parquet(f"{tmp_path}/audit_log").count() > 0


def test_lines_are_either_valid_or_rejected(spark, sf01, tmp_path):
    checks.check_constraints(spark, sf01, out=str(tmp_path))
    valid = keys(spark.read.parquet(f"{tmp_path}/valid_lines"), "order_item_id")
    rejected = set(keys(spark.read.parquet(f"{tmp_path}/rejected_lines"), "order_item_id"))
    assert rejected and sorted(valid + list(rejected)) == keys(bronze.bronze_order_items(spark, sf01), "order_item_id")


def test_silver_tables_are_promoted_unchanged(spark, odd, tmp_path):
    for job in (lake.lake_silver_customers, lake.lake_silver_orders, lake.lake_silver_products):
        job(spark, odd, out=f"{tmp_path}/silver")
    lake.promote(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")
    for name in ("customers", "orders", "products"):
        silver, gold = (spark.read.parquet(f"{tmp_path}/{layer}/{name}") for layer in ("silver", "gold"))
        assert gold.exceptAll(silver).count() == 0 and gold.count() == silver.count() > 0


def test_an_extract_saves_the_cursor_of_the_next(spark, sf01, tmp_path):
    rows = landing.incremental_extract(spark, sf01, out=str(tmp_path))
    cursor = spark.read.parquet(f"{tmp_path}/cursors").first().last_max
    assert cursor == rows.agg({"updated_at": "max"}).first()[0]
    assert spark.read.parquet(f"{tmp_path}/orders").count() == rows.count()
    again = landing.incremental_extract(spark, sf01, last_max=cursor, out=str(tmp_path))
    assert again.count() == 0


@pytest.mark.parametrize("job, journal", [
    (mutations.append_order_lines, "order_items"), (mutations.insert_stock_orders, "stock_movements"),
    (mutations.update_prices, "price_history"), (mutations.log_rejections, "audit_log"),
    (mutations.reprice_by_category, "reprice_outcomes")])
def test_jobs_run_again_in_the_same_folder(spark, sf01, tmp_path, job, journal):
    journals = []
    for _ in range(2):
        job(spark, sf01, out=str(tmp_path))
        journals.append(spark.read.parquet(f"{tmp_path}/{journal}").count())
    assert journals[1] == 2 * journals[0] > 0


def test_reading_the_activity_log_adds_nothing(spark, sf001, tmp_path):
    counts = {logs.activity_log_range(spark, sf001, out=str(tmp_path)).count() for _ in range(3)}
    assert len(counts) == 1
    assert spark.read.parquet(f"{tmp_path}/activity_log").count() == spark.read.parquet(f"{sf001}/crm_activity_log.parquet").count()
