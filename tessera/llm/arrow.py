"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# Rows of a result batch; batches also end at FLUSH_BYTES of payload.
FLUSH_ROWS = 4096
FLUSH_BYTES = 16 << 20


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def batches_of(rows: Iterable[tuple], schema: pa.Schema,
               weight: Callable[[tuple], int] = lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Pack rows into record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if len(held) >= FLUSH_ROWS or size >= FLUSH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type)
               for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
