"""Surrogate keys for new rows, assigned in parallel and reproducibly.

``monotonically_increasing_id`` is (partition index << 33) + position within the
partition.  Once rows are partitioned by a function of their natural key and
sorted by it, both parts depend only on the data, so a retried task gives every
row the same key again.  No step numbers rows in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _parts(mid: Column):
    return F.shiftright(mid, _LOCAL_BITS), mid.bitwiseAND(F.lit(_LOCAL_MASK))


def assign_ids(df: DataFrame, key_cols, start: int, id_col: str, partitions: int | None = None) -> DataFrame:
    """Give each row a unique id greater than ``start``; values are compact, not dense.

    Rows are hash-partitioned by ``key_cols`` into a fixed number of partitions and
    sorted within them, then id = start + 1 + position * partitions + partition.
    One shuffle of the new rows, no counting pass; the ids grow by about the
    number of new rows because hashing balances the partitions.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ordered = df.repartition(n, *key_cols).sortWithinPartitions(*key_cols)
    part, local = _parts(F.monotonically_increasing_id())
    return ordered.withColumn(id_col, F.lit(int(start)) + 1 + local * F.lit(n) + part)


def dense_keys(df: DataFrame, order_cols, start: int, key_col: str) -> DataFrame:
    """Number rows 1..n after ``start`` in ``order_cols`` order, like a global row_number.

    The rows are range-partitioned and sorted, so partition i holds only keys below
    those of partition i+1.  The numbered rows are checkpointed to the shared
    checkpoint folder, which fixes the partitioning for the counting pass; each
    partition then adds the row count of the partitions before it (one row per
    partition, so that table is small by construction and is broadcast).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    return running_ids(ranged.checkpoint(eager=True), start, key_col)


def running_ids(stored: DataFrame, start: int, id_col: str, new=None) -> DataFrame:
    """Number rows from ``start`` + 1 on without gaps, by running totals over the partitions they were stored from.

    ``_mid`` holds ``monotonically_increasing_id`` from when the rows were stored.  With ``new``, only rows where it
    holds are numbered; they must come first in each partition.  The others keep their id.
    """
    part, local = _parts(F.col("_mid"))
    stored = stored.withColumn("_part", part)
    counts = (stored if new is None else stored.filter(new)).groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    number = F.lit(int(start)) + F.col("_base") + local + 1
    return (stored.join(F.broadcast(offsets), "_part", "left")
            .withColumn(id_col, number if new is None else F.when(new, number).otherwise(F.col(id_col)))
            .drop("_mid", "_part", "_base"))


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df`` (0 when empty); a single scalar reaches the driver."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
