"""Helpers for operators that work on Arrow batches inside Spark tasks."""

import ctypes

import pyarrow as pa
from pyspark.sql import functions as F


BATCH_BYTES = 4_000_000


def read_table(spark, root: str, name: str):
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def in_small_batches(df):
    """``df``, after telling its session to hand rows to Python in batches of at most ``BATCH_BYTES``.

    The default counts rows, so long texts fill much memory on both sides. The setting stays with the session;
    it changes no result.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def release_memory() -> None:
    """Gives memory that earlier tasks of this Python worker freed back to the system.

    Spark keeps workers for later stages, and allocators keep what they once took. C libraries other than glibc
    have no ``malloc_trim``; there only Arrow's memory is released.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def sized(df, most: int = 1_000_000):
    """``df``, a stored table of a few numbers a row, marked for broadcast if it has at most ``most`` rows.

    Beyond that Spark joins it by shuffling, with the same result.
    """
    return F.broadcast(df) if df.count() <= most else df


def spans_by_size(sizes, most: int):
    """Consecutive ``(start, end)`` row ranges whose sizes add up to at most ``most``.

    Keeps the working memory of vectorised code bounded whatever the batch holds;
    a row larger than ``most`` forms a range of its own.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``schema`` from lists or arrays by column name."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], type=f.type) if not isinstance(columns[f.name], pa.Array)
         else columns[f.name].cast(f.type) for f in schema], schema=schema)
