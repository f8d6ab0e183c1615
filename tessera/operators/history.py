"""Type 2 history (slowly changing dimensions) from periodic snapshot runs.

A snapshot run compares the source table with the open versions of the
history: a new key opens a version; a change in a tracked column closes the
open version at the run time and opens a new one; a key missing from the
source is closed only when hard deletes close versions.  A version keeps the
source row as it was at its opening run.

Two entry points:

* :func:`snapshot` -- one run against a stored history (the hourly job).
* :func:`history_over_runs` -- a whole sequence of runs in one pass over the
  change log.  Each event is assigned to the first run that can see it, the
  events are reduced to one winner per (key, run), and a running maximum per
  key gives the source row every run saw.  The per-key windows then hold at
  most one row per run, so no key -- however hot -- produces a large group.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.merge import not_delete

HISTORY_COLUMNS = ["scd_id", "valid_from", "valid_to", "updated_at"]


def monthly_runs(year: int = 2025) -> list[_dt.datetime]:
    """Run times at the first instant of months 2..12 and of the next year."""
    runs = [_dt.datetime(year, m, 1) for m in range(2, 13)]
    return runs + [_dt.datetime(year + 1, 1, 1)]


def landing_runs(raw: DataFrame) -> list[_dt.datetime]:
    """One run for each month in which rows landed, at the first instant of the next."""
    month = F.add_months(F.trunc("_loaded_at", "month"), 1).cast("timestamp_ntz").alias("run_ts")
    return sorted(r.run_ts for r in raw.select(month).distinct().collect() if r.run_ts)


def run_index(ts: Column, runs: list[_dt.datetime]) -> Column:
    """1-based index of the first run strictly later than ``ts``; null if none."""
    expr = None
    for i, r in enumerate(runs, start=1):
        cond = ts < F.lit(r).cast("timestamp_ntz")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def run_time(idx: Column, runs: list[_dt.datetime]) -> Column:
    """The run time of a 1-based run index; null for 0, what stood before the runs."""
    arr = F.array(*[F.lit(r).cast("timestamp_ntz") for r in runs])
    return F.when(idx > 0, F.element_at(arr, idx.cast("int")))


def scd_id(key: str, valid_from: str = "valid_from") -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"),
                             F.col(valid_from).cast("string")))


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def states_by_run(events: DataFrame, key: str, payload: list[str],
                  runs: list[_dt.datetime],
                  order_cols: list[str] | None = None,
                  latest: DataFrame | None = None) -> DataFrame:
    """The latest event per key as seen by each run at which it changed.

    ``events`` are valid typed events with ``_loaded_at``; run k sees events
    landed before its run time.  Output: key, ``_run``, ``_present`` (the
    latest event is not a delete) and the payload columns of that event.
    Only runs at which a key received events produce a row: at other runs
    its source row is unchanged, so a snapshot does nothing to it.

    ``latest`` holds the latest event per key before these runs, deletes
    included; only keys with new events are compared with it, so an event that
    lands late finds the newer one it must not replace.
    """
    order_cols = order_cols or ["_commit_ts", "_seq", "_loaded_at"]
    body = [c for c in payload if c != key and c not in order_cols]
    if "_op" not in body:
        body = body + ["_op"]
    packed = F.struct(*[F.col(c) for c in order_cols + body])
    # Partitioning by key once serves both the per-(key, run) aggregate and
    # the per-key window, so the history costs a single shuffle.
    per_run = (events.withColumn("_run", run_index(F.col("_loaded_at"), runs))
                     .where(F.col("_run").isNotNull())
                     .repartition(key)
                     .groupBy(key, "_run").agg(F.max(packed).alias("_w")))
    if latest is not None:
        touched = latest.join(per_run.select(key).distinct(), key, "left_semi")
        per_run = per_run.unionByName(touched.select(key, F.lit(0).alias("_run"), packed.alias("_w")))
    upto = Window.partitionBy(key).orderBy("_run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = per_run.withColumn("_s", F.max("_w").over(upto))
    return seen.where(F.col("_run") > 0).select(
        key, "_run", not_delete("_s._op").alias("_present"),
        *[F.col("_s").getField(c).alias(c) for c in body if c != "_op"])


def extend_history(history: DataFrame | None, states: DataFrame, key: str, columns: list[str],
                   tracked: list[str], runs: list[_dt.datetime], close_on_delete: bool = True) -> DataFrame:
    """A stored history carried on with further runs.

    ``states`` comes from :func:`states_by_run`. Open versions take part as what
    stood before the runs; of the stored rows only their ``valid_to`` can change.
    """
    if history is None:
        return history_over_runs(states, key, columns, tracked, runs, close_on_delete)
    touched = current(history).join(states.select(key).distinct(), key, "left_semi")
    before = touched.select(*columns, F.lit(0).alias("_run"), F.lit(True).alias("_present"))
    versions = history_over_runs(before.unionByName(states), key, columns, tracked, runs, close_on_delete)
    ended = versions.where(F.col("valid_from").isNull()).select(key, F.col("valid_to").alias("_end"))
    kept = (history.join(ended, key, "left").withColumn("valid_to", F.coalesce("valid_to", "_end"))
                   .select(*columns, *HISTORY_COLUMNS))
    return kept.unionByName(versions.where(F.col("valid_from").isNotNull()))


def history_over_runs(states: DataFrame, key: str, columns: list[str],
                      tracked: list[str], runs: list[_dt.datetime],
                      close_on_delete: bool = True) -> DataFrame:
    """Type 2 history after a sequence of snapshot runs.

    ``states`` comes from :func:`states_by_run`.  ``columns`` are the version
    columns (key first).  Output: ``columns`` + scd_id, valid_from, valid_to,
    updated_at, one row per version.
    """
    w = Window.partitionBy(key).orderBy("_run")
    cur = [F.col(c) for c in tracked]
    if close_on_delete:
        prev = [F.lag(c).over(w) for c in tracked]
        prev_present = F.coalesce(F.lag("_present").over(w), F.lit(False))
        marked = states.select(
            "*",
            (F.col("_present") & (~prev_present | ~_same(cur, prev))).alias("_opens"),
            (~F.col("_present") & prev_present).alias("_closes"))
        bounds = marked.where(F.col("_opens") | F.col("_closes"))
    else:
        present = states.where(F.col("_present"))
        prev = [F.lag(c).over(w) for c in tracked]
        first = F.lag("_run").over(w).isNull()
        bounds = (present.select("*", (first | ~_same(cur, prev)).alias("_opens"))
                         .where(F.col("_opens")))
    nxt = F.lead("_run").over(Window.partitionBy(key).orderBy("_run"))
    versions = (bounds.withColumn("_next", nxt)
                      .where(F.col("_opens"))
                      .withColumn("valid_from", run_time(F.col("_run"), runs))
                      .withColumn("valid_to", run_time(F.col("_next"), runs)))
    return versions.select(*columns, scd_id(key).alias("scd_id"), "valid_from",
                           "valid_to", F.col("valid_from").alias("updated_at"))


def snapshot(history: DataFrame | None, source: DataFrame, key: str,
             columns: list[str], tracked: list[str], run_ts: _dt.datetime,
             close_on_delete: bool = True) -> DataFrame:
    """One snapshot run against a stored history; returns the new history.

    Run times must increase from run to run.  Closed versions pass through
    untouched; only open versions are joined to the source.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    src = source.select(*columns)
    latest = history and history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and run_ts <= latest:
        raise ValueError(f"a run at {run_ts} cannot follow one at {latest}")
    if history is None:
        return src.select(*columns, scd_id_for(key, ts).alias("scd_id"),
                          ts.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                          ts.alias("updated_at"))
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.alias("o")
    s = src.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    in_open = F.col(f"o.{key}").isNotNull()
    in_src = F.col(f"s.{key}").isNotNull()
    changed = in_open & in_src & ~_same([F.col(f"o.{c}") for c in tracked],
                                        [F.col(f"s.{c}") for c in tracked])
    close_now = changed | (in_open & ~in_src & F.lit(close_on_delete))
    kept_open = joined.where(in_open).select(
        *[F.col(f"o.{c}").alias(c) for c in columns + HISTORY_COLUMNS[:2]],
        F.when(close_now, ts).otherwise(F.col("o.valid_to")).alias("valid_to"),
        F.col("o.updated_at").alias("updated_at"))
    opened = joined.where(in_src & (~in_open | changed)).select(
        *[F.col(f"s.{c}").alias(c) for c in columns])
    opened = opened.select(*columns, scd_id_for(key, ts).alias("scd_id"),
                           ts.alias("valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                           ts.alias("updated_at"))
    return closed.select(*columns, *HISTORY_COLUMNS).unionByName(kept_open).unionByName(opened)


def scd_id_for(key: str, ts: Column) -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), ts.cast("string")))


def join_as_of(rows: DataFrame, ts: str, versions: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns (version column -> new name) of the version in force at ``ts``, else null.

    A key has at most one version per run, so the join on the key stays small.
    """
    v = versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                        *[F.col(c).alias(name) for c, name in columns.items()])
    in_force = (F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(ts)) \
        & (F.col("_to").isNull() | (F.col(ts) < F.col("_to")))
    return rows.join(v, in_force, "left").drop("_key", "_from", "_to")


def current(history: DataFrame) -> DataFrame:
    """Open versions."""
    return history.where(F.col("valid_to").isNull())


def as_of(history: DataFrame, ts) -> DataFrame:
    """Versions in force at ``ts``: opened at or before it, not yet closed."""
    t = F.lit(ts).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
