import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tessera.plans import replay as R
from tessera.sources.tables import read_raw
from tessera.specs import spec

S = spec("orders")


def _made_up(spark, rows):
    # (order_id, status, op, commit, seq, loaded) -- invented events for the test.
    df = spark.createDataFrame(rows, "order_id long, status string, _op string, "
                                     "_commit_ts timestamp_ntz, _seq string, "
                                     "_loaded_at timestamp_ntz")
    for c in S.columns:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(S.dtype(c)))
    return (df.withColumn("_source_db", F.lit("sales_db"))
              .withColumn("_batch", F.date_trunc("hour", "_loaded_at")))


def _state(df):
    return sorted((r.order_id, r.status) for r in df.collect())


def test_mark_falls_when_its_row_is_deleted(spark):
    def t(h, m=0):
        return dt.datetime(2025, 3, 1, h, m)

    ev = _made_up(spark, [
        (1, "Open", "I", t(1), "01", t(1, 5)),
        (2, "Open", "I", t(2), "02", t(2, 5)),
        (2, None, "D", t(3), "03", t(3, 5)),         # removes the row holding the mark
        (3, "Late", "I", t(2, 30), "04", t(4, 5)),   # passes only because the mark fell
        (1, "Stale", "U", t(0, 30), "05", t(5, 5)),  # below the mark: dropped
        (4, "Full", None, None, None, t(5, 10)),     # no commit time: always applied
        (3, "Same", "U", t(2, 30), "06", t(6, 5)),   # equal to the mark: dropped
    ])
    closed = _state(R.replay(ev, S, tempfile.mkdtemp(prefix="replay-")))
    sequential = _state(R.replay_sequential(spark, ev, S, tempfile.mkdtemp(prefix="replay-")))
    assert closed == sequential == [(1, "Open"), (3, "Late"), (4, "Full")]


def test_closed_form_equals_batch_by_batch_on_real_batches(spark, sf001):
    ev = R.hourly_events(read_raw(spark, sf001), S)
    first = [r[0] for r in ev.select("_batch").distinct().orderBy("_batch").limit(16).collect()]
    sub = ev.where(F.col("_batch").isin(first)).checkpoint()
    a = R.replay(sub, S, tempfile.mkdtemp(prefix="replay-"))
    b = R.replay_sequential(spark, sub, S, tempfile.mkdtemp(prefix="replay-"))
    cols = a.columns
    assert a.count() > 0
    assert a.exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a).count() == 0


def test_resume_after_stop_gives_same_state(spark, sf001):
    ev = R.hourly_events(read_raw(spark, sf001), S)
    first = [r[0] for r in ev.select("_batch").distinct().orderBy("_batch").limit(8).collect()]
    work = tempfile.mkdtemp(prefix="replay-")
    R.replay_sequential(spark, ev.where(F.col("_batch").isin(first[:4])), S, work)  # stop
    resumed = R.replay_sequential(spark, ev.where(F.col("_batch").isin(first)), S, work)
    again = R.replay_sequential(spark, ev.where(F.col("_batch").isin(first)), S, work)
    fresh = R.replay_sequential(spark, ev.where(F.col("_batch").isin(first)), S,
                                tempfile.mkdtemp(prefix="replay-"))
    assert _state(resumed) == _state(fresh) == _state(again)
