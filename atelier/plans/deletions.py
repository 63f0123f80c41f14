"""Loads of complete deliveries, in which a missing order means that its source deleted it.

An order that is delivered but finds no customer or craftsman is not deleted: what counts is the order
table itself, not the staged feed.  Removed orders are kept in ``f_order_removed`` with the time of their
removal, committed together with the fact, so that the next refresh finds the report groups they leave
behind even if the job stops in between.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.dates import timestamp_literal
from atelier.plans import refresh as refreshing
from atelier.plans.pipeline import load
from atelier.plans.warehouse import FACT_KEY, Warehouse, changed_rows
from atelier.schemas import F_ORDER, ORDER_TABLES, SOURCE_SYSTEM
from atelier.sources.tables import SourceTables


def missing_orders(wh: Warehouse, sources: SourceTables, complete=tuple(ORDER_TABLES)) -> DataFrame:
    """Loaded orders that the order tables named in ``complete`` no longer hold; other systems' orders are left alone."""
    tables = dict(sources.items())
    delivered = reduce(DataFrame.union, [tables[t].select(F.lit(SOURCE_SYSTEM[t]).alias("source_id"), "order_id") for t in complete])
    loaded = wh.table("f_order").filter(F.col("source_id").isin([SOURCE_SYSTEM[t] for t in complete]))
    return loaded.join(delivered, FACT_KEY, "left_anti").select(*F_ORDER.fieldNames())


def remove_missing_orders(wh: Warehouse, sources: SourceTables, run_ts, complete=tuple(ORDER_TABLES)) -> dict:
    """Take deleted orders out of the fact; only months that lose orders are written.  Returns the parts written.

    Run again, it finds nothing left to remove and writes nothing.
    """
    base = wh.store.snapshot()["seq"]
    gone = changed_rows(missing_orders(wh, sources, complete).withColumn("_action", F.lit("delete")))
    if gone.isEmpty():
        return {}
    version, written = wh.write_changes("f_order", gone, "id")
    removed = wh.store.write("f_order_removed", gone.withColumn("load_dttm", timestamp_literal(run_ts)).select(*F_ORDER.fieldNames()))
    wh.store.commit({"f_order": version, "f_order_removed": wh.store.with_folder("f_order_removed", removed)},
                    {"step": "deletions", "run_ts": str(run_ts)}, base=base)
    return written


def run_complete_batch(wh: Warehouse, sources: SourceTables, run_ts, as_of, complete=tuple(ORDER_TABLES)) -> dict:
    """Load a complete delivery, remove the orders it no longer holds and refresh the mart."""
    refreshing.require_after(refreshing.current_mark(wh), run_ts)
    written = load(wh, sources, run_ts)
    remove_missing_orders(wh, sources, run_ts, complete)
    return {"loaded": written, **refreshing.refresh(wh, run_ts, as_of)}
