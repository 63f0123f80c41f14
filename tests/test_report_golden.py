"""The worked six-order example: report values, the second batch's refresh, and the original computation."""

import datetime as dt
from decimal import Decimal

from atelier.operators import report
from atelier.plans import refresh as refreshing
from atelier.plans.pipeline import load, run_batch
from atelier.plans.warehouse import Warehouse, single_load_star
from atelier.session import scratch_root
from atelier.sources.conform import stage
from tests import fixtures as fx

AS_OF = dt.date(2024, 1, 1)
RUN1 = dt.datetime(2024, 1, 1, 12)
RUN2 = dt.datetime(2024, 1, 2, 12)


def _key(r):
    return (r["source_id"], r["customer_id"], r["report_period"])


def _summary(r):
    return (r["customer_money"], r["platform_money"], r["count_order"], r["avg_price_order"],
            r["median_time_order_completed"], r["top_product_category"], r["top_craftsman"],
            (r["count_order_created"], r["count_order_in_progress"], r["count_order_delivery"],
             r["count_order_done"], r["count_order_not_done"]))


EXPECTED = {
    ("1", 1, "2023-01"): (Decimal("355.00"), 36, 3, Decimal("118.33"), Decimal("2.5"), "clothes", 10, (0, 1, 0, 2, 1)),
    ("1", 1, "2023-02"): (Decimal("105.00"), 11, 1, Decimal("105.00"), None, "clothes", 11, (1, 0, 0, 0, 1)),
    ("1", 2, "2023-01"): (Decimal("200.00"), 20, 1, Decimal("200.00"), None, "toys", 10, (0, 1, 0, 0, 1)),
    ("2", 1, "2023-01"): (Decimal("25.00"), 3, 1, Decimal("25.00"), None, "decor", 11, (0, 0, 1, 0, 1)),
}


def test_documented_report(spark):
    src = fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT)
    rows = report.customer_report(single_load_star(stage(src), AS_OF)).collect()
    assert {_key(r): _summary(r) for r in rows} == EXPECTED


def test_as_written_report(spark):
    src = fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT)
    rows = report.customer_report_as_written(single_load_star(stage(src), AS_OF)).collect()
    got = sorted((_key(r), _summary(r)) for r in rows)
    assert got == [
        (("1", 1, "2023-01"), (Decimal("155.00"), 16, 2, Decimal("77.50"), Decimal("2.5"), "clothes", 10, (0, 0, 0, 2, 0))),
        (("1", 2, "2023-01"), (Decimal("200.00"), 20, 1, Decimal("200.00"), None, "clothes", 10, (0, 1, 0, 0, 1))),
    ]


def test_two_batches_refresh_one_update_and_one_insert(spark):
    wh = Warehouse(spark, scratch_root(spark, "golden"))
    first = run_batch(wh, fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT), RUN1, AS_OF)
    mart1 = {_key(r): (r["id"], _summary(r)) for r in wh.table("customer_report_datamart").collect()}
    assert {k: v[1] for k, v in mart1.items()} == EXPECTED
    assert first["new_mark"] == RUN1
    second = run_batch(wh, fx.sources(spark, fx.BATCH2_WIDE, fx.BATCH1_SPLIT), RUN2, AS_OF)
    changed = {(_key(r), r["action"]): _summary(r) for r in refreshing.changes(wh, second["changes"]).collect()}
    assert changed == {
        (("1", 1, "2023-01"), "update"): (Decimal("355.00"), 36, 3, Decimal("118.33"), Decimal("4.0"), "clothes", 10,
                                          (0, 0, 0, 3, 0)),
        (("1", 2, "2023-03"), "insert"): (Decimal("50.00"), 5, 1, Decimal("50.00"), None, "clothes", 11,
                                          (1, 0, 0, 0, 1)),
    }
    mart2 = {_key(r): r["id"] for r in wh.table("customer_report_datamart").collect()}
    assert all(mart2[k] == v[0] for k, v in mart1.items())
    assert mart2[("1", 2, "2023-03")] > max(v[0] for v in mart1.values())
    marks = sorted(r["load_dttm"] for r in wh.table("load_dates_craftsman_report_datamart").collect())
    assert marks == [RUN1, RUN2]


def test_reload_changes_nothing(spark):
    wh = Warehouse(spark, scratch_root(spark, "golden-reload"))
    src = fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT)
    run_batch(wh, src, RUN1, AS_OF)
    before = {t: sorted(map(tuple, wh.table(t).collect())) for t in ("d_customer", "d_craftsman", "d_product", "f_order")}
    again = run_batch(wh, src, RUN2, AS_OF)
    assert again["changes"] is None and again["new_mark"] is None
    after = {t: sorted(map(tuple, wh.table(t).collect())) for t in before}
    assert before == after


def test_run_ts_not_after_mark_is_rejected(spark):
    wh = Warehouse(spark, scratch_root(spark, "golden-mark"))
    run_batch(wh, fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT), RUN1, AS_OF)
    try:
        refreshing.refresh(wh, RUN1, AS_OF)
    except ValueError:
        return
    raise AssertionError("a run_ts equal to the mark must be rejected")


def test_refresh_stopped_before_the_mark_converges_on_rerun(spark):
    wh = Warehouse(spark, scratch_root(spark, "golden-restart"))
    run_batch(wh, fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT), RUN1, AS_OF)
    from atelier.plans.pipeline import load
    load(wh, fx.sources(spark, fx.BATCH2_WIDE, fx.BATCH1_SPLIT), RUN2)
    stopped = refreshing.refresh_mart(wh, RUN2, AS_OF)
    ids_before = {_key(r): r["id"] for r in wh.table("customer_report_datamart").collect()}
    assert stopped["new_mark"] == RUN2 and refreshing.current_mark(wh) == RUN1
    again = refreshing.refresh(wh, RUN2, AS_OF)
    rows = wh.table("customer_report_datamart").collect()
    assert {_key(r): r["id"] for r in rows} == ids_before
    assert len(rows) == len({_key(r) for r in rows}) == 5
    assert {k: v for k, v in ((_key(r), _summary(r)) for r in rows)}[("1", 1, "2023-01")][4] == Decimal("4.0")
    assert again["new_mark"] == RUN2
    marks = sorted(r["load_dttm"] for r in wh.table("load_dates_craftsman_report_datamart").collect())
    assert marks == [RUN1, RUN2]


def test_changed_orders_are_found_in_one_pass(spark):
    wh = Warehouse(spark, scratch_root(spark, "one-pass"))
    run_batch(wh, fx.sources(spark, fx.BATCH1_WIDE, fx.BATCH1_SPLIT), RUN1, AS_OF)
    load(wh, fx.sources(spark, fx.BATCH2_WIDE, fx.BATCH1_SPLIT), RUN2)
    delta = refreshing.delta_orders(wh, AS_OF)
    assert sorted(map(tuple, delta.select("order_id", "in_mart").collect())) == [(3, True), (7, False)]
    tables = [line for line in delta._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation" in line]
    assert sum("order_created_date" in line for line in tables) == 1
