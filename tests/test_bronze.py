from pyspark.sql import functions as F

from tessera.plans import bronze
from tests.oracle import assert_same, duck


def test_bronze_orders_matches_duckdb_sql(spark, sf01):
    got = bronze.bronze_orders(spark, sf01)
    assert_same(got, duck(sf01, bronze.BRONZE_ORDERS_SQL))


def test_bronze_orders_on_odd_rows(spark, odd):
    got = bronze.bronze_orders(spark, odd)
    assert_same(got, duck(odd, bronze.BRONZE_ORDERS_SQL))


def test_bronze_keys_unique_and_no_deletes(spark, sf01):
    for name in ["categories", "customers", "products", "orders", "order_items",
                 "departments", "employees", "payroll_runs", "payroll_lines",
                 "accounts", "contacts", "opportunities", "warehouses", "sku",
                 "stock_movements"]:
        df = getattr(bronze, f"bronze_{name}")(spark, sf01)
        key = df.columns[0]
        stats = df.agg(F.count("*").alias("n"), F.countDistinct(key).alias("k"),
                       F.count_if(F.col("_op") == "D").alias("d")).first()
        assert stats.n == stats.k and stats.d == 0 and stats.n > 0, name


def test_order_lines_staging_and_counts_match_duckdb_sql(spark, odd):
    from tessera.plans import models, staging
    assert_same(bronze.bronze_order_items(spark, odd), duck(odd, bronze.BRONZE_ORDER_ITEMS_SQL))
    assert_same(staging.stg_order_items(spark, odd), duck(odd, staging.STG_ORDER_ITEMS_SQL))
    assert_same(models.order_line_count(spark, odd), duck(odd, models.ORDER_LINE_COUNT_SQL))


def test_lake_and_log_jobs_match_duckdb_sql(spark, sf01):
    from tessera.plans import lake, reports, runlog
    from tessera.sources import landing, logs
    for job, sql in [(lake.lake_silver_customers, lake.LAKE_SILVER_CUSTOMERS_SQL),
                     (lake.lake_silver_orders, lake.LAKE_SILVER_ORDERS_SQL),
                     (lake.lake_silver_order_items, lake.LAKE_SILVER_ORDER_ITEMS_SQL),
                     (landing.incremental_extract, landing.INCREMENTAL_EXTRACT_SQL),
                     (logs.activity_log_range, logs.ACTIVITY_LOG_RANGE_SQL),
                     (runlog.run_metadata, runlog.RUN_METADATA_SQL),
                     (reports.list_open_orders, reports.LIST_OPEN_ORDERS_SQL)]:
        assert_same(job(spark, sf01), duck(sf01, sql))
