"""What a load stages from the sources, table by table."""

import datetime as dt

from atelier.plans.warehouse import Warehouse, batch_conflicts, batch_of, dimension_batch, fact_batch
from atelier.schemas import DIMENSIONS
from atelier.session import scratch_root
from atelier.sources.conform import stage
from tests import fixtures as fx


def _all_systems(spark):
    """Every order twice, in all four systems; one order of the last two finds no customer."""
    src, day = fx.sources(spark, fx.BATCH1_WIDE * 2, fx.BATCH1_SPLIT * 2), dt.date(2023, 4, 1)
    orders = [fx.order(i, day, None, "created") for i in (20, 21)]
    rows = {
        "craft_market_orders": [o + fx.product(100) + (12, c) for o, c in zip(orders, (3, 4), strict=True)],
        "craft_market_craftsmans": [fx.craftsman(12), fx.craftsman(12), fx.craftsman(13)],
        "craft_market_customers": [fx.customer(3), fx.customer(3), fx.customer(5)],
        "craft_products_orders": [o + fx.craftsman(12) + fx.product(101) + (c,) for o, c in zip(orders, (3, 4), strict=True)] * 2,
        "ext_customers": [fx.customer(3), fx.customer(3), fx.customer(5)]}
    return src.replace(**{name: spark.createDataFrame(r, dict(src.items())[name].schema) for name, r in rows.items()})


def test_a_batch_has_each_row_of_the_staged_feed_once(spark):
    src = _all_systems(spark)
    batch, staged = batch_of(src), stage(src)
    pairs = [(fact_batch(batch), fact_batch(staged)), *((dimension_batch(batch, kind), dimension_batch(staged, kind)) for kind in DIMENSIONS)]
    for found, expected in pairs:
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_conflicts_of_a_batch_equal_those_of_the_staged_feed(spark):
    orders = [((i, dt.date(2023, 1, 5), None, status), 1, 10, 100) for i in (1, 2) for status in ("created", "done")]
    src = fx.sources(spark, [*orders, *fx.BATCH1_WIDE[2:]], fx.BATCH1_SPLIT)
    found = batch_conflicts(batch_of(src)).collect()
    assert len(found) == 2 and set(found) == set(batch_conflicts(stage(src)).collect())


def test_a_first_load_joins_nothing_with_its_empty_table(spark):
    fact = Warehouse(spark, scratch_root(spark, "empty")).table("f_order")
    joined = spark.range(3).withColumnRenamed("id", "order_id").join(fact, "order_id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString() and joined.count() == 3
