"""Helpers for operators that run NumPy over Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

CHUNK_ROWS = 1 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need this package installed."""
    for name in (module_name, __name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def rebatch(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Combine or split a partition's batches to roughly ``size`` rows each, to bound task memory usage."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= size:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
