import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier.operators.checks import IntegrityError
from atelier.plans.pipeline import load, run_batch
from atelier.plans.warehouse import Warehouse, load_dimensions
from atelier.schemas import ORDER_TABLES
from atelier.session import scratch_root
from atelier.sources import read_sources
from atelier.sources.conform import stage
from tests import fixtures as fx


def test_late_run_time_writes_nothing(spark, sf0001):
    wh = Warehouse(spark, scratch_root(spark, "late-run"))
    sources = read_sources(spark, sf0001)
    run_batch(wh, sources, dt.datetime(2025, 1, 2), dt.date(2025, 1, 2))
    before = len(wh.store.history())
    with pytest.raises(ValueError, match="not after the current mark"):
        run_batch(wh, sources, dt.datetime(2025, 1, 1), dt.date(2025, 1, 2))
    assert len(wh.store.history()) == before


def test_a_failed_load_reports_every_offending_row(spark):
    conflicts = [((i, dt.date(2023, 1, 5), None, status), 1, 10, 100) for i in range(1, 9) for status in ("created", "done")]
    with pytest.raises(IntegrityError) as failed:
        load(Warehouse(spark, scratch_root(spark, "conflicts")), fx.sources(spark, conflicts), dt.datetime(2025, 1, 1))
    assert spark.read.parquet(failed.value.path).count() == 8


def test_a_dimension_loads_when_only_other_tables_conflict(spark):
    wh = Warehouse(spark, scratch_root(spark, "one-dimension"))
    conflicts = [((1, dt.date(2023, 1, 5), None, status), 1, 10, 100) for status in ("created", "done")]
    load_dimensions(wh, stage(fx.sources(spark, conflicts)), dt.datetime(2025, 1, 1), dimensions=("product",))
    assert [r["product_ext_id"] for r in wh.table("d_product").collect()] == [100]


def test_sources_with_other_columns_stop_before_staging(spark):
    root = scratch_root(spark, "drifted")
    for name, df in fx.sources(spark, []).items():
        df.write.parquet(f"{root}/{name}.parquet")
    read_sources(spark, root)
    fx.sources(spark, []).ext_customers.withColumn("customer_id", F.lit("1")).write.mode("overwrite").parquet(f"{root}/ext_customers.parquet")
    with pytest.raises(ValueError, match="ext_customers.customer_id"):
        read_sources(spark, root)


def _deliver(spark, tables, root, first):
    """Adds one delivery of the order tables: orders before March 2023, or all others."""
    for name, df in tables.items():
        early = F.coalesce(F.col("order_created_date") < "2023-03-01", F.lit(False)) if name in ORDER_TABLES else F.lit(first)
        df.filter(early if first else ~early).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_a_load_leaves_the_files_of_other_months_alone(spark):
    wh = Warehouse(spark, scratch_root(spark, "months"))
    run_batch(wh, fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT), dt.datetime(2024, 1, 1), dt.date(2024, 1, 1))
    before = wh.store.snapshot()["tables"]
    run_batch(wh, fx.sources(spark, fx.BATCH2_WIDE, fx.BATCH1_SPLIT), dt.datetime(2024, 1, 2), dt.date(2024, 1, 1))
    after = wh.store.snapshot()["tables"]
    for table in ("f_order", "customer_report_datamart"):
        changed = {m for m in after[table] if after[table][m] != before[table].get(m)}
        assert set(after[table]) == {"2023-01", "2023-02", "2023-03"} and changed == {"2023-01", "2023-03"}
    assert all(after[t] == before[t] for t in ("d_customer", "d_craftsman", "d_product"))
