"""Batches that stay small while rows are large."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hands at most ``rows`` rows at once to Python in the jobs started inside the block.

    Spark bounds a batch by its rows, not its bytes: ten thousand whole texts or
    sets fill hundreds of megabytes on both sides.
    """
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)


def return_memory() -> None:
    """Returns memory that this process has freed to the machine.

    Spark keeps Python workers for later tasks.  What Arrow and NumPy freed there
    stays with the process otherwise, on top of what the next step needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def short(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, in a worker that has returned what earlier tasks freed."""
    return_memory()
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)
