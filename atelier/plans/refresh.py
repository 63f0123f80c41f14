"""Incremental refresh of the monthly customer report mart.

A refresh reads the high-water mark (the newest entry of the load log), finds
the orders whose fact row or any of whose three dimension rows was loaded after
it, and recomputes every report group those orders touch from the group's full
history, because a median or a favourite cannot be merged from earlier results.
New groups are inserted with fresh ids, known groups overwritten in place, and
groups lacking a required customer column are held back in a quarantine table.
Groups of orders removed since the mark are recomputed as well; one without any order left leaves the mart.
The mark is appended last, in its own commit, so a refresh that stops before it
simply runs again and converges to the same mart.  Mart and quarantine are kept by
month, and only months with touched groups are written.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import report_period
from atelier.functions.dates import timestamp_literal
from atelier.operators import report
from atelier.operators.upsert import upsert
from atelier.plans.storage import UNDATED
from atelier.plans.warehouse import Warehouse, changed_rows, matching
from atelier.schemas import REPORT_COLS, REPORT_KEY
from atelier.session import stored

DEFAULT_MARK = dt.datetime(1900, 1, 1)
MART = "customer_report_datamart"
LOG = "load_dates_craftsman_report_datamart"
QUARANTINE = "report_quarantine"


def current_mark(wh: Warehouse) -> dt.datetime:
    """The largest load time in the load log, or 1900-01-01 for an empty log."""
    row = wh.table(LOG).agg(F.max("load_dttm").alias("m")).first()
    return row["m"] if row and row["m"] is not None else DEFAULT_MARK


def require_after(mark: dt.datetime, run_ts) -> dt.datetime:
    """``run_ts`` as a timestamp; raises ``ValueError`` unless it is later than ``mark``."""
    run_ts = dt.datetime.fromisoformat(str(run_ts))
    if run_ts <= mark:
        raise ValueError(f"run_ts {run_ts} is not after the current mark {mark}")
    return run_ts


def warehouse_star(wh: Warehouse, as_of, customer_attrs: bool = False, fact: DataFrame | None = None) -> DataFrame:
    """The star of the warehouse; ``fact`` replaces the fact table, e.g. by a subset of it."""
    return report.star(wh.table("f_order") if fact is None else fact, wh.table("d_customer"),
                       wh.table("d_craftsman"), wh.table("d_product"), as_of, customer_attrs=customer_attrs)


def facts_of(wh: Warehouse, orders: DataFrame | None) -> DataFrame:
    """The fact rows of ``orders`` ((source_id, order_id) pairs), or all of them for None.

    The subset is taken before the star's joins, so only those facts are joined.
    """
    fact = wh.table("f_order")
    return fact if orders is None else fact.join(orders, ["source_id", "order_id"], "left_semi")


def facts_of_groups(wh: Warehouse, groups: DataFrame) -> DataFrame:
    """The fact rows of the given dated report groups, taken before the star's joins; only their months are read."""
    keys = groups.filter(F.col("report_period").isNotNull()).select(*REPORT_KEY)
    fact = wh.rows_of("f_order", _months(keys))
    with_period = fact.withColumn("report_period", report_period("order_created_date"))
    return with_period.join(keys, REPORT_KEY, "left_semi").select(*fact.columns)


def _months(groups: DataFrame) -> list[str]:
    return [r[0] or UNDATED for r in groups.select("report_period").distinct().collect()]


def delta(star: DataFrame, mark) -> DataFrame:
    """Star rows with any of their four load times strictly after ``mark``."""
    return star.filter(F.col("max_load_dttm") > timestamp_literal(mark))


def mart_customers(wh: Warehouse) -> DataFrame:
    return wh.table("d_customer").select("source_id", F.col("customer_ext_id").alias("customer_id"),
                                         *report.CUSTOMER_ATTRS)


def changed_orders(wh: Warehouse, mark) -> DataFrame | None:
    """(source_id, order_id) of orders that may have changed since ``mark``; None means all.

    An order changed when its fact row or one of its members was loaded after the
    mark.  Instead of joining the whole fact to all three dimensions to find out,
    only the changed members are taken (usually few, so adaptive execution can
    broadcast them) and semi-joined to a narrow scan of the fact; facts loaded
    after the mark come from a filtered scan.  On the first refresh everything is
    new and no narrowing is attempted.
    """
    if mark == DEFAULT_MARK:
        return None
    after = F.col("load_dttm") > timestamp_literal(mark)
    fact = wh.table("f_order").select("source_id", "order_id", "customer_id", "craftsman_id", "product_id",
                                      "load_dttm")
    parts = [fact.filter(after).select("source_id", "order_id")]
    for table, ext, col in (("d_customer", "customer_ext_id", "customer_id"),
                            ("d_craftsman", "craftsman_ext_id", "craftsman_id"),
                            ("d_product", "product_ext_id", "product_id")):
        changed = wh.table(table).filter(after).select("source_id", F.col(ext).alias(col))
        parts.append(fact.join(changed, ["source_id", col], "left_semi").select("source_id", "order_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()


def changed_groups(star: DataFrame, mark) -> DataFrame:
    """Report groups touched since ``mark`` with their newest load time (NULL month for undated orders).

    Only ids and load times are read here, so the scans behind it stay narrow.
    """
    rows = star.select("source_id", "customer_id", "report_period", "max_load_dttm")
    return (delta(rows, mark).groupBy("source_id", "customer_id", "report_period")
            .agg(F.max("max_load_dttm").alias("max_load_dttm")))


def removed_groups(wh: Warehouse, mark) -> DataFrame:
    """Report groups that lost orders since ``mark``, in the shape of :func:`changed_groups`."""
    return (wh.table("f_order_removed").filter(F.col("load_dttm") > timestamp_literal(mark))
            .groupBy("source_id", "customer_id", report_period("order_created_date").alias("report_period"))
            .agg(F.max("load_dttm").alias("max_load_dttm")))


def recompute(wh: Warehouse, groups: DataFrame | None, as_of, newest: str | None = None) -> DataFrame:
    """Report rows of ``groups`` (dated ones) from their full history; all groups when None."""
    fact = None if groups is None else facts_of_groups(wh, groups)
    return report.customer_report(warehouse_star(wh, as_of, fact=fact), customers=mart_customers(wh), newest=newest)


def refresh(wh: Warehouse, run_ts, as_of) -> dict:
    """One incremental refresh.  Returns {'mark', 'new_mark', 'changes' (the parts written or None)}.

    Rejects a ``run_ts`` not later than the current mark before writing anything.
    An empty delta writes nothing and appends no mark.
    """
    result = refresh_mart(wh, run_ts, as_of)
    if result["new_mark"] is not None:
        append_mark(wh, result["new_mark"])
    return result


def refresh_mart(wh: Warehouse, run_ts, as_of) -> dict:
    """The mart and quarantine part of :func:`refresh`, committed together; the mark is not appended."""
    mark = current_mark(wh)
    run_ts = require_after(mark, run_ts)
    base = wh.store.snapshot()["seq"]
    groups = None
    removed = removed_groups(wh, mark)
    if mark != DEFAULT_MARK:
        touched = changed_groups(warehouse_star(wh, as_of), mark).unionByName(removed).groupBy(*REPORT_KEY).agg(F.max("max_load_dttm").alias("max_load_dttm"))
        groups = stored(touched, "changed-groups")
        if groups.isEmpty():
            return {"mark": mark, "new_mark": None, "changes": None}
    # With an empty log every order is in the delta, so all groups are computed without looking for changed ones.
    # The recomputed rows feed the mart, the quarantine and the new mark; they are written (one row
    # for each touched group), so the star is joined and aggregated once.
    fresh = stored(recompute(wh, groups, as_of, newest="max_load_dttm"), "recomputed")
    undated = stored(undated_orders(wh, groups, as_of), "undated")
    loaded = fresh.select("max_load_dttm").union(removed.select("max_load_dttm")) if groups is None else groups.select("max_load_dttm")
    new_mark = loaded.union(undated.select("max_load_dttm")).agg(F.max("max_load_dttm")).first()[0]
    if new_mark is None:
        return {"mark": mark, "new_mark": None, "changes": None}
    fresh = fresh.drop("max_load_dttm")
    with ThreadPoolExecutor(1) as pool:          # the quarantine is written while the mart is merged
        quarantine = pool.submit(_quarantine, wh, groups, fresh, undated)
        version, written = wh.write_changes(MART, _mart_changes(wh, groups, fresh, run_ts), "id")
        quarantine = quarantine.result()
    wh.store.commit({MART: version, QUARANTINE: quarantine}, {"step": "refresh", "run_ts": str(run_ts)}, base=base)
    return {"mark": mark, "new_mark": new_mark, "changes": written}


def _mart_changes(wh: Warehouse, groups: DataFrame | None, fresh: DataFrame, run_ts) -> DataFrame:
    """What the recomputed rows change in the mart.

    Rows of recomputed groups that have no orders any more, or now lack a required customer column, leave it.
    Of the rows there are only ids and keys are read, since a recomputed row replaces all other values.
    """
    writable, _ = report.quarantine_split(fresh)

    def keyed(rows):
        return rows.select(*[F.col(f.name) if f.name in ("id", *REPORT_KEY) else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])

    known = keyed(wh.table(MART))
    if groups is not None:
        dated = groups.filter(F.col("report_period").isNotNull())
        known = matching(keyed(wh.rows_of(MART, _months(dated))), dated, {k: k for k in REPORT_KEY})
    merged = upsert(known, writable, REPORT_KEY, [c for c in REPORT_COLS if c not in REPORT_KEY], run_ts, id_col="id", touch="always", start=0)
    return changed_rows(merged.withColumn("_action", F.when(F.col("_action") == "kept", "delete").otherwise(F.col("_action"))))


def undated_orders(wh: Warehouse, groups: DataFrame | None, as_of) -> DataFrame:
    """Orders without a creation date of the touched customers (of all for None), counted by customer."""
    fact = wh.rows_of("f_order", [UNDATED])
    if groups is not None:
        customers = groups.filter(F.col("report_period").isNull()).select("source_id", "customer_id")
        fact = fact.join(customers, ["source_id", "customer_id"], "left_semi")
    return (warehouse_star(wh, as_of, fact=fact).groupBy("source_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.max("max_load_dttm").alias("max_load_dttm")))


def _quarantine(wh: Warehouse, groups: DataFrame | None, fresh: DataFrame, undated: DataFrame) -> dict:
    """The quarantine's next version: in touched months, entries of untouched groups and the held-back rows of touched ones."""
    new = report.held_groups(fresh).unionByName(report.held_undated(undated))
    months = None if groups is None else _months(groups)
    if months is not None:
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in REPORT_KEY]
        new = wh.rows_of(QUARANTINE, months).alias("old").join(groups.alias("touched"), same, "left_anti").unionByName(new)
    written = wh.store.write_parts(QUARANTINE, new, wh.part(QUARANTINE))
    return written if months is None else wh.store.with_parts(QUARANTINE, months, written)


def append_mark(wh: Warehouse, mark) -> None:
    """Add one entry to the load log; earlier entries are not rewritten."""
    next_id = wh.max_id(LOG, "id") + 1
    row = wh.spark.createDataFrame([(next_id, mark)], "id long, load_dttm timestamp_ntz").coalesce(1)
    wh.store.append(LOG, row, {"step": "mark", "mark": str(mark)})


def changes(wh: Warehouse, written: dict | None) -> DataFrame:
    """Rows a refresh inserted or updated, without id, with action 'insert' or 'update'."""
    return (wh.written(written or {}, MART).filter(F.col("_action").isin("insert", "update"))
            .select(*REPORT_COLS, F.col("_action").alias("action")))


def full_rebuild(wh: Warehouse, as_of) -> DataFrame:
    """The report of every group over the whole warehouse, quarantined groups left out."""
    star = warehouse_star(wh, as_of)
    writable, _ = report.quarantine_split(report.customer_report(star, customers=mart_customers(wh)))
    return writable


def reconcile(wh: Warehouse, as_of) -> DataFrame:
    """Per source: the star's money and orders against the mart plus what is held back.

    star_money and star_orders cover dated star orders; held_* cover report groups
    held back for NULL customer columns; bad_status_rows counts mart rows whose
    done and not-done counts do not add up to count_order.
    """
    star = warehouse_star(wh, as_of)
    dated = report.dated(star)
    s = dated.groupBy("source_id").agg(F.sum("product_price").cast("decimal(25,2)").alias("star_money"),
                                       F.count(F.lit(1)).alias("star_orders"))
    mart = wh.table(MART).groupBy("source_id").agg(
        F.sum("customer_money").cast("decimal(25,2)").alias("mart_money"),
        F.sum("count_order").alias("mart_orders"),
        F.count_if(F.col("count_order_done") + F.col("count_order_not_done") != F.col("count_order"))
        .alias("bad_status_rows"))
    held_groups = wh.table(QUARANTINE).filter(F.col("report_period").isNotNull()).select(*REPORT_KEY).distinct()
    held = (dated.join(held_groups, REPORT_KEY, "left_semi").groupBy("source_id")
            .agg(F.sum("product_price").cast("decimal(25,2)").alias("held_money"),
                 F.count(F.lit(1)).alias("held_orders")))
    zero = F.lit(0)
    return (s.join(mart, "source_id", "left").join(held, "source_id", "left")
            .select("source_id", "star_money",
                    F.coalesce("mart_money", zero.cast("decimal(25,2)")).alias("mart_money"),
                    F.coalesce("held_money", zero.cast("decimal(25,2)")).alias("held_money"),
                    "star_orders", F.coalesce("mart_orders", zero.cast("long")).alias("mart_orders"),
                    F.coalesce("held_orders", zero.cast("long")).alias("held_orders"),
                    F.coalesce("bad_status_rows", zero.cast("long")).alias("bad_status_rows")))


def required_column_violations(wh: Warehouse, as_of) -> DataFrame:
    """NULLs in required columns of the four warehouse tables and of the report rows.

    One row per NULL: table_name, source_id, ext_id, report_period (report rows
    only), column_name.  Report groups come from dated orders only.
    """
    from functools import reduce

    from atelier.operators.checks import null_violations
    from atelier.schemas import REQUIRED
    none = F.lit(None).cast("string")
    parts = []
    for table, ext in [("d_craftsman", "craftsman_ext_id"), ("d_customer", "customer_ext_id"),
                       ("d_product", "product_ext_id"), ("f_order", "order_id")]:
        df = wh.table(table).withColumn("_ext", F.col(ext))
        parts.append(null_violations(df, table, REQUIRED[table], ["source_id", "_ext"])
                     .select("table_name", "source_id", F.col("_ext").alias("ext_id"),
                             none.alias("report_period"), "column_name"))
    rep = report.customer_report(warehouse_star(wh, as_of), customers=mart_customers(wh))
    required = [c for c in REQUIRED[MART] if c != "id"]
    parts.append(null_violations(rep.withColumn("_ext", F.col("customer_id")), MART, required,
                                 ["source_id", "_ext", "report_period"])
                 .select("table_name", "source_id", F.col("_ext").alias("ext_id"), "report_period", "column_name"))
    return reduce(DataFrame.unionByName, parts)


def delta_orders(wh: Warehouse, as_of) -> DataFrame:
    """The orders the next refresh selects, with their group's presence in the mart.

    One row per star row whose greatest load time is after the current mark:
    source_id, order_id, customer_id, report_period, max_load_dttm, in_mart.
    """
    mark = current_mark(wh)
    d = delta(warehouse_star(wh, as_of), mark)
    known = wh.table(MART).select(*REPORT_KEY).distinct().withColumn("in_mart", F.lit(True))
    return (d.join(known, REPORT_KEY, "left")
            .select("source_id", "order_id", "customer_id", "report_period", "max_load_dttm",
                    F.coalesce(F.col("in_mart"), F.lit(False)).alias("in_mart")))


def delta_groups(wh: Warehouse, as_of, in_mart: bool) -> DataFrame:
    """Dated report groups of the delta that are (``in_mart``) or are not yet in the mart."""
    d = delta_orders(wh, as_of).filter(F.col("report_period").isNotNull() & (F.col("in_mart") == F.lit(in_mart)))
    return d.select(*REPORT_KEY).distinct()


def update_candidates(wh: Warehouse, as_of) -> DataFrame:
    """Recomputed report rows, from full history, of touched groups the mart already holds."""
    return recompute(wh, delta_groups(wh, as_of, True), as_of)


def written_rows(wh: Warehouse, path: dict, action: str) -> DataFrame:
    """Mart rows a refresh wrote with the given action ('insert' or 'update'), ids included."""
    return wh.written(path, MART).filter(F.col("_action") == action).drop("_action")
