import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tessera.operators import history, routing
from tessera.operators.merge import EPOCH
from tessera.plans import domain
from tessera.plans.replay import merge_batch
from tessera.plans.snapshots import HISTORIES, version_columns
from tessera.sources.tables import read_raw, read_table
from tessera.specs import spec


def test_two_run_refresh_chains_state(spark, sf001):
    raw = read_raw(spark, sf001)
    links = read_table(spark, sf001, "category_links")
    r1, r2 = dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)
    first = raw.where(F.col("_loaded_at") < F.lit(r1))
    run1, run2 = tempfile.mkdtemp(prefix="dom1-"), tempfile.mkdtemp(prefix="dom2-")
    s1 = domain.refresh_orders_domain(spark, first, links, run1, r1)
    s2 = domain.refresh_orders_domain(spark, raw, links, run2, r2, previous_dir=run1,
                                      previous_run_ts=r1)
    assert s1.count() == s2.count() == 13
    assert s2.where(F.col("row_count") == 0).where(F.col("layer") == "bronze").count() == 0

    # bronze orders after run 2 = run 1's merge followed by one high-water batch
    s = spec("orders")
    ev = routing.typed_events(raw, s)
    state1, mark1 = merge_batch(None, ev.where(F.col("_loaded_at") < F.lit(r1)), s, EPOCH)
    state2, _ = merge_batch(state1, ev.where(F.col("_loaded_at") >= F.lit(r1)), s, mark1)
    got = spark.read.parquet(f"{run2}/bronze/orders")
    cols = s.columns + ["_op", "_commit_ts", "_seq", "_source_db"]
    assert got.select(cols).exceptAll(state2.select(cols)).count() == 0
    assert state2.select(cols).exceptAll(got.select(cols)).count() == 0

    # the orders history holds both snapshot runs, built from the stored bronze states
    h = HISTORIES["orders"]
    cols_h = version_columns("orders")
    b1 = spark.read.parquet(f"{run1}/bronze/orders")
    want = history.snapshot(history.snapshot(None, b1, s.key, cols_h, list(h.tracked), r1,
                                             h.close_on_delete),
                            got, s.key, cols_h, list(h.tracked), r2, h.close_on_delete)
    hist = spark.read.parquet(f"{run2}/silver/orders")
    keep = cols_h + ["valid_from", "valid_to"]
    assert hist.select(keep).exceptAll(want.select(keep)).count() == 0
    assert {r[0] for r in hist.select("valid_from").distinct().collect()} == {r1, r2}
