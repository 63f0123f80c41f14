"""Deleted orders, price histories and the earnings ledger, on small snapshots built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier.plans import refresh
from atelier.plans.deletions import remove_missing_orders, run_complete_batch
from atelier.plans.pipeline import load, run_batch
from atelier.plans.warehouse import Warehouse
from atelier.session import scratch_root
from tests import fixtures as fx

AS_OF = dt.date(2024, 1, 1)
D = dt.date
MART = "customer_report_datamart"


def _ts(day):
    return dt.datetime(2024, 1, day, 12)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _new(spark, purpose):
    return Warehouse(spark, scratch_root(spark, purpose))


def _priced(sources, product, price):
    changed = F.when(F.col("product_id") == product, F.lit(price).cast("long")).otherwise(F.col("product_price"))
    return sources.map(lambda name, df: df.withColumn("product_price", changed) if "product_price" in df.columns else df)


def _without(sources, *orders):
    return sources.map(lambda name, df: df.filter(~F.col("order_id").isin(*orders)) if "order_id" in df.columns else df)


UNDATED = ((8, None, None, "created"), 2, 10, 100)


def test_deleted_orders_leave_fact_and_mart(spark):
    wh, first = _new(spark, "deletions"), fx.sources(spark, [*fx.BATCH1_WIDE, UNDATED], fx.BATCH1_SPLIT)
    run_batch(wh, first, _ts(1), AS_OF)
    ids = {r["report_period"] + r["source_id"] + str(r["customer_id"]): r["id"] for r in wh.table(MART).collect()}
    assert wh.table("report_quarantine").count() == 1
    second = _without(first, 1, 4, 8)                       # order 4 is the only one of its month
    # source 2 still delivers order 6, but its maker's product is missing
    second = second.replace(craft_market_masters_products=second.craft_market_masters_products.limit(0))
    run_complete_batch(wh, second, _ts(2), AS_OF)
    assert {r["order_id"] for r in wh.table("f_order").collect()} == {2, 3, 5, 6}
    assert wh.table("report_quarantine").count() == 0
    rebuilt = _new(spark, "rebuilt")
    run_batch(rebuilt, _without(first, 1, 4, 8), _ts(2), AS_OF)
    assert _rows(wh.table(MART).drop("id")) == _rows(rebuilt.table(MART).drop("id"))
    assert all(ids[r["report_period"] + r["source_id"] + str(r["customer_id"])] == r["id"] for r in wh.table(MART).collect())
    commits = wh.store.snapshot()["seq"]
    assert run_complete_batch(wh, second, _ts(3), AS_OF)["changes"] is None and wh.store.snapshot()["seq"] == commits


def test_a_refresh_after_a_stop_still_finds_removed_orders(spark):
    wh, first = _new(spark, "stopped"), fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT)
    run_batch(wh, first, _ts(1), AS_OF)
    remove_missing_orders(wh, _without(first, 4, 6), _ts(2), complete=["craft_market_wide"])
    refresh.refresh(wh, _ts(3), AS_OF)                      # a later run goes on
    assert _rows(wh.table(MART).select("source_id", "customer_id", "report_period")) == [
        ("1", 1, "2023-01"), ("1", 2, "2023-01"), ("2", 1, "2023-01")]
    assert refresh.current_mark(wh) == _ts(2)
