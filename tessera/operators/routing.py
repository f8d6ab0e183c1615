"""Routing and typing of raw change events.

Every source table lands in one shared raw table whose payload ``v`` is the
whole source row as JSON text.  A row belongs to the table named in
``_table``; when that is null, to the table whose routing fields are all
present and not JSON null in the payload (field names are case-sensitive).
Typing casts each payload field to its warehouse type with ``try_cast`` so a
field that fails to cast marks the event invalid instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.specs import SPECS, TableSpec, BY_SOURCE

_ROUTING_FIELDS = sorted({f for s in SPECS for f in s.routing})
_ROUTING_SCHEMA = "struct<" + ",".join(f"`{f}`:string" for f in _ROUTING_FIELDS) + ">"


def _all_present(shape: Column, fields: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [shape.getField(f).isNotNull() for f in fields])


def shape_matches(spec: TableSpec, v: str | Column = "v") -> Column:
    """True when the payload carries every routing field of ``spec``."""
    shape = F.from_json(v if isinstance(v, Column) else F.col(v), _ROUTING_SCHEMA)
    return _all_present(shape, spec.routing)


def source_table_expr(v: str = "v", table: str = "_table") -> Column:
    """The source table of a raw row: its table name, else its payload shape."""
    shape = F.from_json(F.col(v), _ROUTING_SCHEMA)
    by_shape = None
    for s in SPECS:
        cond = _all_present(shape, s.routing)
        by_shape = F.when(cond, F.lit(s.source_table)) if by_shape is None \
            else by_shape.when(cond, F.lit(s.source_table))
    return F.when(F.col(table).isNotNull(), F.col(table)).otherwise(by_shape)


def key_id_expr(source_table: str = "source_table", v: str = "v") -> Column:
    """The routed table's key field from the payload, as bigint."""
    expr = None
    for s in SPECS:
        value = F.get_json_object(F.col(v), f"$.{s.key_source}").try_cast("bigint")
        cond = F.col(source_table) == F.lit(s.source_table)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def route(raw: DataFrame) -> DataFrame:
    """Add ``source_table`` (null when unroutable) and ``key_id``."""
    return (raw.withColumn("source_table", source_table_expr())
               .withColumn("key_id", key_id_expr()))


def select_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows of one source table.

    The ``_table = T OR _table IS NULL`` part is a plain column predicate, so
    it reaches the Parquet scan; only rows without a table name pay for the
    payload-shape test.
    """
    named = F.col("_table") == F.lit(spec.source_table)
    return (raw.where(named | F.col("_table").isNull())
               .where(named | shape_matches(spec)))


def payload_struct(spec: TableSpec, v: str = "v") -> Column:
    """Parse the payload into a struct of the table's fields, all as text."""
    schema = "struct<" + ",".join(f"`{f.source}`:string" for f in spec.fields) + ">"
    return F.from_json(F.col(v), schema)


def typed_columns(spec: TableSpec, parsed: str = "_p") -> list[Column]:
    """Typed warehouse columns from the parsed payload struct."""
    out = []
    for f in spec.fields:
        text = F.col(parsed).getField(f.source)
        value = text if f.dtype == "string" else text.try_cast(f.dtype)
        out.append(value.alias(f.column))
    return out


def cast_failures(spec: TableSpec, parsed: str = "_p") -> Column:
    """Array of payload fields that are present, not null, and fail to cast."""
    checks = []
    for f in spec.fields:
        if f.dtype == "string":
            continue
        text = F.col(parsed).getField(f.source)
        checks.append(F.when(text.isNotNull() & text.try_cast(f.dtype).isNull(),
                             F.lit(f.source)))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def typed_events(raw: DataFrame, spec: TableSpec, keep: list[str] | None = None,
                 valid_only: bool = True) -> DataFrame:
    """Events of one table with typed payload columns.

    Output: the table's columns, the envelope columns in ``keep`` (default
    ``_op, _commit_ts, _seq, _loaded_at, _source_db``) and, unless
    ``valid_only``, an array ``_bad`` of fields that failed to cast.  The
    table-name predicate reaches the scan; each remaining payload is parsed
    once and routing by shape, casts and checks read the parsed map.
    """
    keep = keep or ["_op", "_commit_ts", "_seq", "_loaded_at", "_source_db"]
    named = F.col("_table") == F.lit(spec.source_table)
    parsed = parse_once(raw.where(named | F.col("_table").isNull()))
    m = F.col("_m")
    shape = reduce(lambda a, b: a & b, [m.getItem(f).isNotNull() for f in spec.routing])
    events = parsed.where(named | (F.col("_table").isNull() & shape))
    cols = []
    checks = []
    for f in spec.fields:
        text = m.getItem(f.source)
        if f.dtype == "string":
            cols.append(text.alias(f.column))
            continue
        cols.append(text.try_cast(f.dtype).alias(f.column))
        checks.append(F.when(text.isNotNull() & text.try_cast(f.dtype).isNull(),
                             F.lit(f.source)))
    bad = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    cols += [F.col(c) for c in keep]
    if valid_only:
        return events.where(F.size(bad) == 0).select(*cols)
    return events.select(*cols, bad.alias("_bad"))


def cast_failure_fields(specs: tuple[TableSpec, ...] = SPECS, parsed: str = "_m",
                        source_table: str = "source_table") -> Column:
    """Array of the row's declared payload fields that are present and fail to cast."""
    owners: dict[tuple[str, str], list[str]] = {}
    for s in specs:
        for f in s.fields:
            if f.dtype != "string":
                owners.setdefault((f.source, f.dtype), []).append(s.source_table)
    hits = []
    for (name, dtype), tables in owners.items():
        text = F.col(parsed).getItem(name)
        hits.append(F.when(F.col(source_table).isin(tables) & text.isNotNull()
                           & text.try_cast(dtype).isNull(), F.lit(name)))
    return F.array_compact(F.array(*hits))


def rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter bronze, with the reason per row and field.

    Unroutable rows (and rows naming an unknown table) get reason
    ``unroutable``; for routed rows, each present non-null payload field that
    fails to cast to its column type gives one ``cast`` row.  Every row is
    parsed once and checked on its own; only the (rare) rejected rows are then
    de-duplicated, so repeated deliveries are reported once without shuffling
    the whole log.
    """
    m = F.col("_m")
    by_shape = None
    for s in SPECS:
        cond = reduce(lambda a, b: a & b, [m.getItem(f).isNotNull() for f in s.routing])
        by_shape = F.when(cond, F.lit(s.source_table)) if by_shape is None \
            else by_shape.when(cond, F.lit(s.source_table))
    table = F.when(F.col("_table").isNotNull(), F.col("_table")).otherwise(by_shape)
    known = F.col("source_table").isin(list(BY_SOURCE))
    checked = (parse_once(raw).withColumn("source_table", table)
              .withColumn("_fields", F.when(known, cast_failure_fields())
                          .otherwise(F.array(F.lit(None).cast("string")))))
    flagged = (checked.where(F.size("_fields") > 0)
                     .select(*raw.columns, "source_table", "_fields")
                     .distinct())
    out = (flagged.select("*", F.explode("_fields").alias("field"))
                  .withColumn("reason", F.when(F.col("source_table").isin(list(BY_SOURCE)),
                                               F.lit("cast")).otherwise(F.lit("unroutable"))))
    return out.select("v", "_op", "_commit_ts", "_seq", "_loaded_at", "_file",
                      "source_table", "reason", "field")


def parse_once(rows: DataFrame, v: str = "v") -> DataFrame:
    """Add ``_m``, the payload parsed into a map of field text, exactly once.

    The parse is produced by a generator (``inline`` of a one-element array),
    which predicates cannot be pushed through; otherwise the optimizer would
    substitute the parse into every later filter expression that reads it.
    """
    cols = [F.col(c) for c in rows.columns]
    one = F.array(F.struct(F.from_json(F.col(v), "map<string,string>").alias("_m")))
    return rows.select(*cols, F.inline(one))


def fails_to_cast(specs: tuple[TableSpec, ...], parsed: str = "_m",
                  source_table: str = "source_table") -> Column:
    """True when some present, non-null payload field fails to cast to its type.

    One test per (field name, type), limited to the tables that declare the
    field, so a field shared by several tables is cast once and fields a
    table does not declare are ignored.
    """
    owners: dict[tuple[str, str], list[str]] = {}
    for s in specs:
        for f in s.fields:
            if f.dtype != "string":
                owners.setdefault((f.source, f.dtype), []).append(s.source_table)
    # A CASE chain rather than one long OR: Spark splits a large CASE into
    # separate generated methods, which keeps each one small enough to be
    # compiled by the JIT.
    expr = None
    for (name, dtype), tables in owners.items():
        text = F.col(parsed).getItem(name)
        test = (F.col(source_table).isin(tables) & text.isNotNull()
                & text.try_cast(dtype).isNull())
        expr = F.when(test, F.lit(True)) if expr is None else expr.when(test, F.lit(True))
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def routed_valid(raw: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Raw rows of the given tables that route and cast, with source_table and key_id.

    The table-name predicate reaches the Parquet scan.  Each remaining row's
    payload is parsed once, into a map of field text; routing by shape, the
    key and the cast checks all read that map.
    """
    names = [s.source_table for s in specs]
    rows = raw.where(F.col("_table").isin(names) | F.col("_table").isNull())
    m = F.col("_m")
    by_shape = None
    for s in SPECS:
        cond = reduce(lambda a, b: a & b, [m.getItem(f).isNotNull() for f in s.routing])
        by_shape = F.when(cond, F.lit(s.source_table)) if by_shape is None \
            else by_shape.when(cond, F.lit(s.source_table))
    table = F.when(F.col("_table").isNotNull(), F.col("_table")).otherwise(by_shape)
    key = None
    for s in specs:
        cond = F.col("source_table") == F.lit(s.source_table)
        k = m.getItem(s.key_source).try_cast("bigint")
        key = F.when(cond, k) if key is None else key.when(cond, k)
    valid = ~fails_to_cast(specs)
    parsed = parse_once(rows)
    routed = parsed.withColumn("source_table", table).where(F.col("source_table").isin(names))
    return (routed.withColumn("key_id", key)
                  .where(valid)
                  .drop("_m"))
