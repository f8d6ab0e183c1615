"""Hourly bronze merge with a table-wide high-water mark, and its replay.

The hourly job (:func:`merge_batch`) keeps only events newer than the
greatest commit time in the target (or without a commit time), takes the
latest event per key and applies it: delete, replace or insert.  Late and
equal-time events are dropped -- that is the behaviour being reproduced.

Replaying a year of hourly batches one job at a time costs thousands of
sequential jobs.  :func:`replay` computes the same result in a few passes:

* Per (key, batch) keep two candidates: the batch's latest event for the key
  and its latest event without a commit time.  The winner of a key in batch
  b is the first if its commit time beats the mark in force, else the second.
* The mark only rises to the commit time of an accepted non-delete winner,
  so the mark after batch b is a running maximum of ``A_b`` -- the greatest
  commit time of a non-delete per-key candidate in batch b -- over a small
  table with one row per batch.
* It falls only when the rows holding it are deleted.  Such a fall is found
  by checking that, while the mark stays at h, some row with commit time h is
  alive; at the first batch where none is, the mark restarts from the true
  maximum of the live rows, and the check repeats from there.

Each batch's mark is written as a log next to the result; the sequential
:func:`replay_sequential` persists state after every batch, resumes from the
last committed batch, and is the baseline the closed form is tested against.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import merge, routing
from tessera.operators.merge import EPOCH
from tessera.session import new_work_dir
from tessera.sources import outputs
from tessera.sources.tables import read_raw
from tessera.specs import BRONZE_META, TableSpec, spec

ORDER = ["_commit_ts", "_seq", "_loaded_at"]


def hourly_events(raw: DataFrame, table: str | TableSpec) -> DataFrame:
    """Valid typed events with their load batch (landing hour)."""
    s = table if isinstance(table, TableSpec) else spec(table)
    return routing.typed_events(raw, s).withColumn(
        "_batch", F.date_trunc("hour", "_loaded_at"))


# ---------------------------------------------------------------- one batch

def merge_batch(state: DataFrame | None, batch: DataFrame, s: TableSpec, mark):
    """Apply one batch to the state; returns (new state, new mark)."""
    payload = [c for c in s.columns if c != s.key] + ["_op", "_source_db"]
    fresh = merge.after_high_water(batch, mark)
    latest = merge.latest_per_key(fresh, s.key, ORDER, payload)
    cols = s.columns + BRONZE_META
    changes = latest.select(*cols)
    if state is None:
        new_state = changes.where(merge.not_delete())
    else:
        new_state = merge.apply_cdc(state.select(*cols), changes, s.key)
    return new_state, merge.high_water(new_state)


def replay_sequential(spark: SparkSession, events: DataFrame, s: TableSpec,
                      work_dir: str) -> DataFrame:
    """Apply batches one at a time, persisting state and mark after each.

    A manifest row per committed batch records its mark and state folder
    (written after the state itself); a restarted run skips committed
    batches and continues from the last one, so replaying a committed batch
    changes nothing.
    """
    manifest = f"{work_dir}/manifest"
    done = {}
    if outputs.exists(spark, manifest):
        done = {r["batch"]: r for r in spark.read.parquet(manifest).collect()}
    batches = [r[0] for r in events.select("_batch").distinct().orderBy("_batch").collect()]
    state, mark = None, EPOCH
    for b in batches:
        if b in done:
            state = spark.read.parquet(done[b]["state"])
            mark = done[b]["mark"]
            continue
        batch = events.where(F.col("_batch") == F.lit(b))
        state, mark = merge_batch(state, batch, s, mark)
        path = f"{work_dir}/state/batch={b.strftime('%Y%m%dT%H')}"
        state.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        spark.createDataFrame([(b, mark, path)],
                              "batch timestamp_ntz, mark timestamp_ntz, state string") \
            .write.mode("append").parquet(manifest)
    return state


# -------------------------------------------------------------- closed form

def _candidates(events: DataFrame, s: TableSpec) -> DataFrame:
    body = [c for c in s.columns if c != s.key] + ["_op", "_source_db"]
    packed = F.struct(*[F.col(c) for c in ORDER + body])
    return events.repartition(s.key).groupBy(s.key, "_batch").agg(
        F.max(packed).alias("_emax"),
        F.max(F.when(F.col("_commit_ts").isNull(), packed)).alias("_enull"))


def _marks(batches, rises, start: int, base) -> dict:
    """Mark after each batch from index ``start`` on, rising from ``base``."""
    out, cur = {}, base
    for b in batches[start:]:
        a = rises.get(b)
        if a is not None and a > cur:
            cur = a
        out[b] = cur
    return out


def _thresholds(batches, marks) -> list[tuple]:
    rows, prev = [], EPOCH
    for b in batches:
        rows.append((b, prev))
        prev = marks[b]
    return rows


def _winners(cands: DataFrame, thresholds: DataFrame, key: str) -> DataFrame:
    joined = cands.join(thresholds, "_batch")
    beats = F.col("_emax._commit_ts").isNotNull() & (F.col("_emax._commit_ts") > F.col("_t"))
    w = joined.select(key, "_batch", F.when(beats, F.col("_emax"))
                      .otherwise(F.col("_enull")).alias("_w")).where(F.col("_w").isNotNull())
    nxt = F.lead("_batch").over(Window.partitionBy(key).orderBy("_batch"))
    return w.withColumn("_end", nxt)


def replay(events: DataFrame, s: TableSpec, work_dir: str | None = None) -> DataFrame:
    """Final state after applying every hourly batch in order (closed form)."""
    spark = events.sparkSession
    cands = _candidates(events, s)
    if work_dir:
        cands.write.mode("overwrite").parquet(f"{work_dir}/candidates")
        cands = spark.read.parquet(f"{work_dir}/candidates")
    else:
        cands = cands.checkpoint()
    live_max = cands.where(merge.not_delete("_emax._op") & F.col("_emax._commit_ts").isNotNull())
    rises = {r[0]: r[1] for r in live_max.groupBy("_batch")
             .agg(F.max("_emax._commit_ts")).collect()}
    batches = sorted(r[0] for r in cands.select("_batch").distinct().collect())
    index = {b: i for i, b in enumerate(batches)}
    marks = _marks(batches, rises, 0, EPOCH)
    while True:
        thresholds = spark.createDataFrame(_thresholds(batches, marks),
                                           "_batch timestamp_ntz, _t timestamp_ntz")
        winners = _winners(cands, thresholds, s.key).persist()
        live = winners.where(merge.not_delete("_w._op") & F.col("_w._commit_ts").isNotNull())
        # Levels of the mark: (h, first batch, first batch after) for h above the epoch.
        levels, i = [], 0
        while i < len(batches):
            h, j = marks[batches[i]], i
            while j + 1 < len(batches) and marks[batches[j + 1]] == h:
                j += 1
            if h > EPOCH:
                levels.append((h, batches[i], batches[j + 1] if j + 1 < len(batches) else None))
            i = j + 1
        lv = spark.createDataFrame(levels, "_h timestamp_ntz, _s timestamp_ntz, _u timestamp_ntz")
        holders = (live.join(lv, F.col("_w._commit_ts") == F.col("_h"))
                       .where((F.col("_batch") <= F.col("_s"))
                              & (F.col("_end").isNull() | (F.col("_end") > F.col("_s"))))
                       .groupBy("_h", "_s", "_u")
                       .agg(F.max(F.coalesce(F.col("_end"), F.lit(_dt.datetime.max)))
                            .alias("_dies")))
        checked = lv.join(holders, ["_h", "_s", "_u"], "left")
        broken = (checked.where(F.col("_u").isNotNull()
                                & (F.col("_dies").isNull() | (F.col("_dies") < F.col("_u"))))
                         .orderBy("_s").first())
        if broken is None:
            break
        fall = broken["_dies"] if broken["_dies"] is not None else broken["_s"]
        true_mark = (live.where((F.col("_batch") <= F.lit(fall))
                                & (F.col("_end").isNull() | (F.col("_end") > F.lit(fall))))
                         .agg(F.max("_w._commit_ts")).first()[0]) or EPOCH
        marks = {**{b: marks[b] for b in batches[:index[fall]]},
                 fall: true_mark,
                 **_marks(batches, rises, index[fall] + 1, true_mark)}
        winners.unpersist()
    if work_dir:
        spark.createDataFrame([(b, marks[b]) for b in batches],
                              "batch timestamp_ntz, high_water timestamp_ntz") \
            .write.mode("overwrite").parquet(f"{work_dir}/high_water")
    last = winners.where(F.col("_end").isNull()).where(merge.not_delete("_w._op"))
    return last.select(s.key, *[F.col("_w").getField(c).alias(c)
                                for c in s.columns if c != s.key],
                       *[F.col("_w").getField(c).alias(c) for c in BRONZE_META])


def bronze_orders_hourly_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final orders state after replaying every hourly load batch in order."""
    s = spec("orders")
    work = new_work_dir(spark, "bronze_orders_hourly_replay")
    state = replay(hourly_events(read_raw(spark, tables_dir), s), s, work)
    state.write.mode("overwrite").parquet(f"{work}/state")
    return spark.read.parquet(f"{work}/state")
