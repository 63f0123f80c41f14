"""Keyed upsert of a batch into a table, for Parquet tables that have no MERGE.

The merge is one full outer equi-join with a presence flag on each side and one
``when`` per column, so the choice between the old and new value never depends
on whether a value is NULL (``coalesce`` would block an update to NULL).  Target
rows missing from the batch are kept.  New rows are numbered in the same pass,
after the target's largest id; these ids are unique and have gaps.  The result carries an ``_action`` column:

    insert     the key is new
    update     a matched row whose values or load time change
    same       a matched row left as it was
    kept       a target row the batch does not mention
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.dates import timestamp_literal
from atelier.operators.keys import max_id

TOUCH_MODES = ("on_change", "always", "never")


def _changed(cols):
    same = [F.col(f"_t.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in cols]
    return ~reduce(lambda a, b: a & b, same) if same else F.lit(False)


def upsert(target: DataFrame, batch: DataFrame, keys, update_cols, run_ts, *, id_col: str,
           touch: str = "on_change", ts_col: str = "load_dttm", key_map=None,
           start: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``target``; both must be unique on ``keys``.

    ``key_map`` renames batch columns to target names (e.g. staged ``customer_id``
    to ``customer_ext_id``).  ``update_cols`` take the batch's value on a match;
    other columns keep the target's.  ``touch`` says when a match restamps
    ``ts_col`` with ``run_ts``: 'on_change' (some update column differs, NULLs
    equal), 'always' or 'never'.  New rows get ids above ``start`` (default: the
    target's largest id).  Returns target columns plus ``_action``.
    """
    if touch not in TOUCH_MODES:
        raise ValueError(f"touch must be one of {TOUCH_MODES}")
    cols = target.columns
    key_map = key_map or {}
    b = batch.select(*[F.col(src).alias(dst) for src, dst in key_map.items()],
                     *[c for c in batch.columns if c not in key_map])
    carried = [c for c in cols if c in b.columns]
    t = target.withColumn("_in_t", F.lit(True)).alias("_t")
    b = b.select(*carried).withColumn("_in_b", F.lit(True)).alias("_b")
    cond = reduce(lambda x, y: x & y, [F.col(f"_t.{k}") == F.col(f"_b.{k}") for k in keys])
    j = t.join(b, cond, "full_outer")
    in_t = F.coalesce(F.col("_t._in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_b._in_b"), F.lit(False))
    changed = _changed([c for c in update_cols])
    ts = timestamp_literal(run_ts)
    restamp = {"on_change": changed, "always": F.lit(True), "never": F.lit(False)}[touch]
    out = []
    for c in cols:
        if c == ts_col:
            expr = (F.when(in_t & in_b, F.when(restamp, ts).otherwise(F.col(f"_t.{c}")))
                    .when(in_b, ts).otherwise(F.col(f"_t.{c}")))
        elif c in update_cols or c in keys:
            expr = F.when(in_b, F.col(f"_b.{c}")).otherwise(F.col(f"_t.{c}"))
        elif c in carried:
            expr = F.when(in_t, F.col(f"_t.{c}")).otherwise(F.col(f"_b.{c}"))
        else:
            expr = F.col(f"_t.{c}")
        out.append(expr.alias(c))
    action = (F.when(in_t & in_b, F.when(changed | restamp, "update").otherwise("same"))
              .when(in_b, "insert").otherwise("kept"))
    start = max_id(target, id_col) if start is None else start
    new_id = F.lit(int(start)) + 1 + F.monotonically_increasing_id()
    out[cols.index(id_col)] = F.when(in_t, F.col(f"_t.{id_col}")).otherwise(new_id).alias(id_col)
    return j.select(*out, action.alias("_action"))
