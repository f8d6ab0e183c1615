"""Change-data merge operators: latest event per key, CDC apply, high-water mark.

The latest event per key is a ``max`` over a struct whose leading fields are
the ordering columns.  Struct comparison orders nulls first, so the maximum
is the last event in "nulls first" order, and because ``max`` is an ordinary
aggregate Spark combines it map-side before the shuffle: repeated deliveries
and hot keys collapse on the mappers instead of piling up in one reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1)


def not_delete(op: str = "_op") -> Column:
    """True for inserts, updates and full-load rows (null operation)."""
    return ~F.col(op).eqNullSafe(F.lit("D"))


def latest_per_key(df: DataFrame, key: str | list[str], order_cols: list[str],
                   payload_cols: list[str] | None = None) -> DataFrame:
    """The greatest row per key by ``order_cols`` (ascending, nulls lowest).

    Ties on every ordering column are broken by the payload itself, so the
    choice is deterministic.  Output: key columns, ordering columns, payload.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = payload_cols if payload_cols is not None else \
        [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + payload]).alias("_w")
    winners = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return winners.select(*keys, *[F.col("_w").getField(c).alias(c)
                                   for c in order_cols + payload])


def latest_per_key_desc(df: DataFrame, key: str | list[str],
                        order_cols: list[str]) -> DataFrame:
    """Newest row per key by several descending columns, nulls last.

    Same as :func:`latest_per_key`, keeping the input's column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    out = latest_per_key(df, keys, order_cols, rest)
    return out.select(*df.columns)


def current_state(events: DataFrame, key: str, columns: list[str],
                  order_cols: list[str] | None = None,
                  meta: list[str] | None = None) -> DataFrame:
    """One-shot merge of a change log into current state.

    The latest event per key wins; a winning delete removes the key and a
    key that was only ever deleted never appears.
    """
    order_cols = order_cols or ["_commit_ts", "_seq", "_loaded_at"]
    meta = meta if meta is not None else ["_op", "_source_db"]
    payload = [c for c in columns if c != key] + [m for m in meta if m not in order_cols]
    latest = latest_per_key(events, key, order_cols, payload)
    return latest.where(not_delete())


def after_high_water(df: DataFrame, high_water, ts_col: str = "_commit_ts") -> DataFrame:
    """Rows newer than the mark, plus rows without a time (full load)."""
    return df.where(F.col(ts_col).isNull() | (F.col(ts_col) > F.lit(high_water)))


def high_water(state: DataFrame, ts_col: str = "_commit_ts"):
    """Greatest time in the target, 1970-01-01 when it has none."""
    value = state.agg(F.max(ts_col)).first()[0]
    return value if value is not None else EPOCH


def apply_cdc(state: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the latest change per key to a state table.

    Matched + delete removes the row; matched otherwise replaces it;
    unmatched and not a delete inserts; unmatched delete is ignored.
    ``changes`` must already hold one row per key with the state's columns.
    """
    kept = state.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where(not_delete()).select(*state.columns))
