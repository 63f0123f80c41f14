"""Sources to mart as one batch job, and replays of several batches in order."""

from pyspark.sql import DataFrame, SparkSession

from atelier.plans import refresh as refreshing
from atelier.operators.checks import raise_if_any_of
from atelier.plans.warehouse import Warehouse, batch_checks, batch_of, load_dimensions, load_fact
from atelier.session import stored
from atelier.sources.conform import stage
from atelier.sources.tables import SourceTables


def stage_once(sources: SourceTables) -> DataFrame:
    """The staged feed, written to the shared scratch space so that all loads share one staging pass."""
    return stored(stage(sources), "staged")


def load(wh: Warehouse, sources: SourceTables, run_ts, profile: str = "documented") -> dict:
    """Stage each table's rows of the sources once and load dimensions, then the fact, from them.

    The four key checks run together, in one job, before anything is written.
    """
    batch = batch_of(sources)
    raise_if_any_of(batch_checks(batch))
    written = load_dimensions(wh, batch, run_ts, profile, checked=True)
    written.update(load_fact(wh, batch, run_ts, checked=True))
    return written


def run_batch(wh: Warehouse, sources: SourceTables, run_ts, as_of) -> dict:
    """Load one snapshot of the sources and refresh the mart; returns what was written.

    A ``run_ts`` not after the mart's mark is rejected first: its rows could never be refreshed.
    """
    refreshing.require_after(refreshing.current_mark(wh), run_ts)
    written = load(wh, sources, run_ts)
    result = refreshing.refresh(wh, run_ts, as_of)
    return {"loaded": written, **result}


def run_batches(spark: SparkSession, root: str, batches, as_of) -> Warehouse:
    """Run ``batches`` ((SourceTables, run_ts) pairs) in order against the store at ``root``."""
    wh = Warehouse(spark, root)
    for sources, run_ts in batches:
        run_batch(wh, sources, run_ts, as_of)
    return wh


def replay(spark: SparkSession, root: str, plan, as_of):
    """Backfill: load and refresh each (label date, SourceTables, run_ts) of ``plan`` in order.

    Warehouse, mart and mark carry over between batches.  Returns one row per
    batch: cutoff, orders_loaded, rows_inserted, rows_updated, mark.
    """
    from pyspark.sql import functions as F

    wh = Warehouse(spark, root)
    rows = []
    for cutoff, sources, run_ts in plan:
        result = run_batch(wh, sources, run_ts, as_of)
        orders = wh.table("f_order").count()
        counts = {"insert": 0, "update": 0}
        if result["changes"] is not None:
            for r in (wh.written(result["changes"], "customer_report_datamart")
                      .groupBy("_action").count().collect()):
                counts[r["_action"]] = r["count"]
        rows.append((cutoff, orders, counts.get("insert", 0), counts.get("update", 0), refreshing.current_mark(wh)))
    schema = "cutoff date, orders_loaded long, rows_inserted long, rows_updated long, mark timestamp_ntz"
    return spark.createDataFrame(rows, schema).withColumn("mark", F.col("mark"))
