"""Requests to the source's routines, read from the call log as DataFrames.

A routine called once per row at the source becomes one set-based job over
all its calls.  Calls apply in (called_at, call_id) order, and elements of an
array argument in array order; per-key windows over that order give each
request the state left by the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALL_ORDER = ["called_at", "call_id"]


def _schema(fields: dict[str, str]) -> str:
    return ",".join(f"`{name}`:string" for name in fields)


def _typed(parsed: str, fields: dict[str, str]):
    out = []
    for name, dtype in fields.items():
        text = F.col(parsed).getField(name)
        out.append((text if dtype == "string" else text.try_cast(dtype)).alias(name))
    return out


def object_requests(calls: DataFrame, routine: str, fields: dict[str, str]) -> DataFrame:
    """Calls of one routine whose argument is a JSON object.

    Output: call_id, called_at, called_by and one typed column per field
    (null when the field is absent, JSON null or not castable).
    """
    parsed = (calls.where(F.col("routine") == routine)
                   .withColumn("_a", F.from_json("args", f"struct<{_schema(fields)}>")))
    return parsed.select("call_id", "called_at", "called_by", *_typed("_a", fields))


def array_requests(calls: DataFrame, routine: str, fields: dict[str, str]) -> DataFrame:
    """Calls whose argument is a JSON array: one row per element with 1-based ``pos``."""
    parsed = (calls.where(F.col("routine") == routine)
                   .withColumn("_a", F.from_json("args", f"array<struct<{_schema(fields)}>>")))
    exploded = parsed.select("call_id", "called_at", "called_by",
                             F.posexplode("_a").alias("_pos", "_e"))
    return exploded.select("call_id", "called_at", "called_by",
                           (F.col("_pos") + 1).cast("int").alias("pos"),
                           *_typed("_e", fields))


def ordered(key: str, extra: list[str] | None = None) -> Window:
    """Per-key window in call order."""
    return Window.partitionBy(key).orderBy(*(CALL_ORDER + (extra or [])))


def running(key: str, extra: list[str] | None = None) -> Window:
    return ordered(key, extra).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(key: str, extra: list[str] | None = None) -> Window:
    return ordered(key, extra).rowsBetween(Window.unboundedPreceding, -1)


def last_value(value, accepted=None, key: str = "", extra: list[str] | None = None):
    """Value set by the latest accepted request so far (null values included).

    Returns a struct column ``{v}``; null when no accepted request yet.
    """
    cond = F.lit(True) if accepted is None else accepted
    return F.last(F.when(cond, F.struct(value.alias("v"))), ignorenulls=True) \
        .over(running(key, extra))
