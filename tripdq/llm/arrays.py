"""Small helpers between Arrow columns and numpy arrays, and for tables staged between steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.session import fresh_folder


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column laid end to end, and where each row starts (one more at the end).

    NULL counts as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def texts(data: np.ndarray, starts: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """An Arrow column over bytes laid end to end; the inverse of ``utf8``."""
    return pa.Array.from_buffers(
        kind, len(starts) - 1, [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


#: Ids that may be sent to every task instead of shuffling texts to them; about 16 bytes each.
MOST_SENT = 2_000_000


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str, keep: bool = True) -> DataFrame:
    """The rows whose ``id_col`` is in the one column of ``ids``, or the other rows if not ``keep``.

    Up to MOST_SENT ids go to the rows, so that the texts stay where they are; more are joined by
    a shuffle.
    """
    wanted = ids.toDF(id_col).dropna().distinct()
    return rows.join(F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted, id_col, "left_semi" if keep else "left_anti")


#: How to write Parquet rows of several megabytes. A task holds a whole row group in memory, which
#: would otherwise have a hundred of them.
LARGE_ROWS = {"parquet.block.row.count.limit": "1"}


def staged(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
