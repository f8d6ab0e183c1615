"""Summaries that follow their sources from run to run.

A summary is not built anew: rows that enter a group count for it, rows that leave it
count against it, and the sums before the runs are carried over. Only groups that were
touched get new values; a group without rows has no summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_by_run(changes: DataFrame, groups: list[str], measures: dict[str, str], runs: int,
                  before: DataFrame | None = None) -> DataFrame:
    """Row count and sums of every group as they stand after each of ``runs`` runs.

    ``changes`` has the groups, ``_run`` (from 1), ``_sign`` (1 for a row that enters, -1
    for one that leaves) and the measures, whose sums get the given types. ``before`` is
    the result of an earlier call, with ``_run`` 0 in place of its last run. Output: the
    groups, ``_run``, ``rows``, the sums (null without a value) and, for the next call,
    the number of values in each (``known_...``).
    """
    kept = ["rows", *measures, *[f"known_{m}" for m in measures]]
    sums = [F.sum("_sign").alias("rows"), *[F.sum(F.col(m) * F.col("_sign")).alias(m) for m in measures],
            *[F.sum(F.when(F.col(m).isNotNull(), F.col("_sign")).otherwise(0)).alias(f"known_{m}") for m in measures]]
    steps = changes.groupBy(*groups, "_run").agg(*sums)
    if before is not None:
        steps = before.select(*groups, "_run", *kept).unionByName(steps)
    order = Window.partitionBy(*groups).orderBy("_run")
    standing = steps.select(*groups, "_run", *[F.sum(c).over(order).alias(c) for c in kept],
                            F.lead("_run", 1, runs + 1).over(order).alias("_next"))
    # Between two changes a group stays as it is.
    first = F.greatest(F.col("_run"), F.lit(1))
    return (standing.where((F.col("rows") > 0) & (first < F.col("_next")))
            .withColumn("_run", F.explode(F.sequence(first, F.col("_next") - 1)))
            .select(*groups, "_run", "rows",
                    *[F.when(F.col(f"known_{m}") > 0, F.col(m)).cast(t).alias(m) for m, t in measures.items()],
                    *[f"known_{m}" for m in measures]))


def changes_of_spans(spans: DataFrame, columns: list[str], runs: int) -> DataFrame:
    """Entering and leaving rows from spans of runs, ``_from`` up to before ``_to``.

    What stood before the runs (``_from`` 0) does not enter, and what stands after them
    does not leave, so rows that did not change take no part.
    """
    enter = spans.where(F.col("_from") > 0).select(*columns, F.col("_from").alias("_run"), F.lit(1).alias("_sign"))
    leave = spans.where(F.col("_to") <= runs).select(*columns, F.col("_to").alias("_run"), F.lit(-1).alias("_sign"))
    return enter.unionByName(leave)
