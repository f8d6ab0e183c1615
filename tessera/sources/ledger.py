"""Tables that a job builds up over its runs, in one folder.

Every refresh writes its tables into a folder of its own and is listed in ``runs``
only when all of them are complete. A table that grows is the sum of what the listed
refreshes wrote, a table that is rewritten is the one of the last. So nothing that was
written changes later, and a refresh that fails leaves no trace in the results.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import outputs


class Ledger:
    """The refreshes kept in ``folder``, and the tables of the one now being made."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        self._now, self._fresh = uuid.uuid4().hex[:12], {}
        listed = outputs.existing(spark, f"{folder}/runs")
        rows = [] if listed is None else listed.collect()
        self.runs: list[_dt.datetime] = sorted(r.run_ts for r in rows)
        newest = {r.refresh: r.run_ts for r in sorted(rows, key=lambda r: r.run_ts)}
        self._refreshes = sorted(newest, key=newest.get)

    def save(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of this refresh and read it back."""
        self._fresh[name] = outputs.saved(df, f"{self.folder}/{self._now}", name, partition_by)
        return self._fresh[name]

    def before(self, name: str) -> DataFrame | None:
        """A rewritten table as the last refresh left it."""
        return self._read(name, self._refreshes[-1:])

    def all_before(self, name: str) -> DataFrame | None:
        """The rows that all refreshes so far have added to a table."""
        return self._read(name, self._refreshes)

    def all_rows(self, name: str) -> DataFrame:
        """A growing table with the rows of this refresh."""
        earlier, fresh = self.all_before(name), self._fresh.get(name)
        if earlier is None or fresh is None:
            return earlier if fresh is None else fresh
        return earlier.select(*fresh.columns).unionByName(fresh)

    def close(self, runs: list[_dt.datetime]) -> None:
        """List the runs of this refresh, which makes its tables count."""
        rows = self._spark.createDataFrame([(r, self._now) for r in runs], "run_ts timestamp_ntz, refresh string")
        outputs.appended(rows.coalesce(1), self.folder, "runs")

    def _read(self, name: str, refreshes: list[str]) -> DataFrame | None:
        paths = [f"{self.folder}/{r}/{name}" for r in refreshes]
        tables = [t for t in (outputs.existing(self._spark, p) for p in paths) if t is not None]
        out = tables[0] if tables else None
        for t in tables[1:]:
            out = out.unionByName(t)
        return out


def new_runs(ledger: Ledger, raw: DataFrame, runs: list[_dt.datetime]) -> tuple[list[_dt.datetime], DataFrame]:
    """The runs that are still to be made, and the rows that landed for them."""
    last = ledger.runs[-1] if ledger.runs else None
    todo = [r for r in runs if last is None or r > last]
    landed = raw.where(F.col("_loaded_at") < F.lit(todo[-1])) if todo else raw.limit(0)
    return todo, landed if last is None else landed.where(F.col("_loaded_at") >= F.lit(last))
