"""Audited loads, and money between two loads, on small snapshots built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from atelier.operators.history import revenue_restatement
from atelier.plans import refresh
from atelier.plans.pipeline import run_batch
from atelier.plans.warehouse import Warehouse
from atelier.session import scratch_root
from tests import fixtures as fx

AS_OF = dt.date(2024, 1, 1)
RUN1, RUN2 = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 12)
D = dt.date


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restated_money_is_new_orders_and_new_prices(spark):
    wh = Warehouse(spark, scratch_root(spark, "restated"))
    old = fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT)
    cheap = old.replace(craft_market_wide=old.craft_market_wide.withColumn("product_price", F.when(F.col("product_id") == 100, F.lit(1).cast("long"))
                                                                            .otherwise(F.col("product_price"))))
    run_batch(wh, cheap, RUN1, AS_OF)
    before = refresh.warehouse_star(wh.at(wh.store.snapshot()["seq"]), AS_OF)
    run_batch(wh, fx.sources(spark, fx.BATCH2_WIDE, fx.BATCH1_SPLIT), RUN2, AS_OF)
    money = lambda *values: tuple(Decimal(v).quantize(Decimal("0.01")) for v in values)
    assert _rows(revenue_restatement(before, refresh.warehouse_star(wh, AS_OF))) == [
        ("1", "2023-01", *money(451, 555, 0, 104)), ("1", "2023-02", *money(1, 105, 0, 104)),
        ("1", "2023-03", *money(0, 50, 50, 0)), ("2", "2023-01", *money(25, 25, 0, 0))]
