"""Streamed orders that may arrive before the customer, craftsman or product listing they refer to.

All eight source tables are one stream.  An order goes to ``f_order`` once every row it is joined to has arrived; until then
it stays in ``waiting_orders``, where it is found again however often the stream stops.  Of member rows only
the ids are kept, because the order fact holds nothing else of them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.storage import retried
from atelier.plans.warehouse import FACT_KEY, Warehouse, load_fact
from atelier.schemas import FACT_STAGING_COLS, ORDER_TABLES, SOURCE_SCHEMAS, SOURCE_SYSTEM, STAGED
from atelier.session import stored
from atelier.streaming import feeds

WAITING = "waiting_orders"
ARRIVED = "arrived_members"

# The member tables that orders of a table are joined to, and by which columns.
PARTNERS = {
    "craft_market_orders_customers": {"craft_market_masters_products": ["product_id", "craftsman_id"]},
    "craft_market_orders": {"craft_market_craftsmans": ["craftsman_id"], "craft_market_customers": ["customer_id"]},
    "craft_products_orders": {"ext_customers": ["customer_id"]},
}
_IDS = ["product_id", "craftsman_id", "customer_id"]
_TYPES = {f.name: f.dataType.simpleString() for f in STAGED}
_ORDER_SCHEMA = ", ".join(f"{c} {_TYPES[c]}" for c in FACT_STAGING_COLS) + ", table_name string"
_MEMBER_SCHEMA = ", ".join(f"{c} long" for c in _IDS) + ", table_name string"


def delivered_rows(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The eight source tables below ``root`` as one stream of ids, order columns and the table's name."""
    def narrowed(name):
        rows = feeds.order_stream(spark, root, name, files_per_trigger).withColumn("source_id", F.lit(SOURCE_SYSTEM[name]))
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in FACT_STAGING_COLS],
                           F.lit(name).alias("table_name"))
    return reduce(DataFrame.unionByName, [narrowed(name) for name in SOURCE_SCHEMAS])


def with_partners(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders with ``ready``: whether all member rows they are joined to are among ``members``.  A NULL id never is."""
    ready = F.lit(True)
    for table, partners in PARTNERS.items():
        for partner, ids in partners.items():
            known = members.filter(F.col("table_name") == partner).select(*[F.col(c).alias(f"_{c}") for c in ids]).distinct().withColumn(f"_{partner}", F.lit(True))
            same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in ids], F.col("table_name") == table)
            orders = orders.join(known, same, "left").drop(*[f"_{c}" for c in ids])
            ready = ready & ((F.col("table_name") != table) | F.col(f"_{partner}").isNotNull())
    return orders.select(*FACT_STAGING_COLS, "table_name", ready.alias("ready"))


def waiting_orders(wh: Warehouse) -> DataFrame:
    """Orders that still lack a member row."""
    return wh.store.read(WAITING, _ORDER_SCHEMA)


def load_when_complete(wh: Warehouse):
    """foreachBatch sink: load new and waiting orders whose members have arrived, and keep the others waiting.

    Waiting orders are only looked at again when a micro-batch brings members.  What waits is committed with the stream's
    progress after the orders are loaded, so a batch that stopped in between runs again and changes nothing twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        progress = feeds._progress(batch, "waiting", batch_id)
        if feeds._done(wh, batch, progress):
            return
        batch = stored(batch, "micro-batch")
        orders = batch.filter(F.col("table_name").isin(ORDER_TABLES))
        new = wh.store.write(ARRIVED, batch.filter(~F.col("table_name").isin(ORDER_TABLES)).select(*_IDS, "table_name").distinct())
        arrived = not wh.store.read(ARRIVED, _MEMBER_SCHEMA, new).isEmpty()
        members = wh.store.with_folder(ARRIVED, new) if arrived else wh.store.version(ARRIVED)
        if arrived:
            orders = orders.unionByName(waiting_orders(wh))
        known = wh.store.read(ARRIVED, _MEMBER_SCHEMA, members or [])
        checked = stored(with_partners(orders.distinct(), known), "checked")
        ready = checked.filter("ready").dropDuplicates(FACT_KEY)
        retried(lambda: load_fact(wh, ready, feeds._batch_ts(wh), checked=True, members=False))
        left = wh.store.write(WAITING, checked.filter("NOT ready").drop("ready"))
        tables = {WAITING: [left], ARRIVED: members} if arrived else {WAITING: wh.store.with_folder(WAITING, left)}
        retried(lambda: wh.store.commit(tables, {"step": "waiting"}, progress))
    return sink
