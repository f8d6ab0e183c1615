import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import history
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.snapshots import HISTORIES, history_from_raw, version_columns
from tessera.sources.tables import read_raw
from tessera.specs import spec

COLS = ["k", "name", "other", "_op"]


def _runs():
    return [dt.datetime(2025, m, 1) for m in (2, 3, 4, 5, 6)]


def _events(spark, rows):
    # Made-up events for the test: (key, name, other, op, loaded_at); commit
    # order follows landing order here.
    data = [(k, n, o, op, ts, ts, f"{i:05d}") for i, (k, n, o, op, ts) in enumerate(rows)]
    return spark.createDataFrame(
        data, "k long, name string, other string, _op string, _loaded_at timestamp_ntz, "
              "_commit_ts timestamp_ntz, _seq string")


def _versions(h):
    return {(r.k, r.name, r.valid_from.month, r.valid_to.month if r.valid_to else None)
            for r in h.collect()}


def test_history_rules(spark):
    jan = dt.datetime(2025, 1, 15)
    feb = dt.datetime(2025, 2, 15)
    mar = dt.datetime(2025, 3, 15)
    apr = dt.datetime(2025, 4, 15)
    ev = _events(spark, [
        (1, "a", "x", "I", jan), (1, "a", "y", "U", feb),          # untracked change only
        (2, "b", "x", "I", jan), (2, None, "x", "U", feb),          # value to NULL
        (2, "b", "x", "U", mar),                                    # and back
        (3, "c", "x", "I", jan), (3, "c", "x", "D", feb),          # hard delete
        (3, "c", "x", "I", apr),                                    # key returns
    ])
    runs = _runs()
    states = history.states_by_run(ev, "k", ["k", "name", "other"], runs)
    closing = _versions(history.history_over_runs(states, "k", ["k", "name", "other"],
                                                  ["name"], runs, close_on_delete=True))
    assert closing == {(1, "a", 2, None), (2, None, 3, 4), (2, "b", 2, 3), (2, "b", 4, None),
                       (3, "c", 2, 3), (3, "c", 5, None)}
    keeping = _versions(history.history_over_runs(states, "k", ["k", "name", "other"],
                                                  ["name"], runs, close_on_delete=False))
    assert (3, "c", 2, None) in keeping and len([v for v in keeping if v[0] == 3]) == 1


def test_one_pass_history_equals_run_by_run_snapshots(spark, sf001):
    raw = read_raw(spark, sf001)
    runs = [dt.datetime(2025, 3, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 10, 1),
            dt.datetime(2026, 1, 1)]
    for table in ["customers", "orders"]:
        h = HISTORIES[table]
        s = spec(table)
        cols = version_columns(table)
        stored = None
        for r in runs:
            source = bronze_from_raw(raw.where(F.col("_loaded_at") < F.lit(r)), table)
            stored = history.snapshot(stored, source, s.key, cols, list(h.tracked), r,
                                      h.close_on_delete).checkpoint()
        one_pass = history_from_raw(raw, table, runs)
        keep = cols + ["scd_id", "valid_from", "valid_to", "updated_at"]
        a, b = one_pass.select(keep), stored.select(keep)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_versions_never_overlap(spark, sf01):
    h = history_from_raw(read_raw(spark, sf01), "products")
    w = Window.partitionBy("product_id").orderBy("valid_from")
    bad = (h.withColumn("_next", F.lead("valid_from").over(w))
            .where(F.col("_next").isNotNull()
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")))))
    assert bad.count() == 0
    assert h.groupBy("product_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")) \
        .where(F.col("n") > 1).count() == 0


def test_as_of_picks_one_version(spark, sf01):
    h = history_from_raw(read_raw(spark, sf01), "sku")
    got = history.as_of(h, dt.datetime(2025, 7, 15))
    assert got.count() == got.select("sku_id").distinct().count() > 0
