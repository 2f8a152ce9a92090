"""Work on groups of rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 2000


def by_group(df: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(table, keys)`` to Arrow tables that each hold whole groups, sorted by the integer ``key``.

    Many small groups share one call.  Groups must be bounded, as each is held in memory.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield from work(table.slice(0, cut).combine_chunks(), keys[:cut])
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield from work(rest.combine_chunks(), rest[key].to_numpy())
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(frugal(whole), schema)


def frugal(work: Callable) -> Callable:
    """``work`` for ``mapInArrow`` on few rows at a time, after which the worker gives its free memory back.

    Spark keeps Python workers for later tasks, and without this they keep the most
    memory that any task took.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batch.slice(first, ROWS_AT_ONCE) for batch in batches for first in range(0, len(batch), ROWS_AT_ONCE))
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)
    return run
