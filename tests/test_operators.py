"""Operators against brute-force versions on small rows built here, including odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from atelier.functions import age_years, commission, mean_price
from atelier.operators import checks, keys, report, sketches
from atelier.operators.upsert import upsert

D = dt.date


def test_age_counts_birthdays_reached(spark):
    rows = [(D(2000, 2, 29), D(2023, 2, 28), 22), (D(2000, 2, 29), D(2023, 3, 1), 23),
            (D(2000, 2, 29), D(2024, 2, 29), 24), (D(1990, 12, 31), D(2025, 1, 1), 34),
            (D(1990, 1, 1), D(2025, 1, 1), 35), (None, D(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "b date, a date, want int")
    got = df.select(age_years("b", F.col("a")).alias("age"), "want").collect()
    assert all(r["age"] == r["want"] for r in got)


def test_money_rounding(spark):
    df = spark.createDataFrame([(25, 1), (355, 3), (5, 2), (1, 3), (2, 3), (999, 7)], "total long, n long")
    got = df.select(commission(F.col("total")).alias("c"), mean_price(F.col("total"), F.col("n")).alias("m")).collect()
    from decimal import ROUND_HALF_UP, Decimal
    for (total, n), r in zip([(25, 1), (355, 3), (5, 2), (1, 3), (2, 3), (999, 7)], got):
        assert r["c"] == int((Decimal(total) * Decimal("0.1")).quantize(Decimal(1), ROUND_HALF_UP))
        assert r["m"] == (Decimal(total) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_mean_overflow_fails(spark):
    df = spark.createDataFrame([(10 ** 8, 1)], "total long, n long")
    with pytest.raises(Exception):
        df.select(mean_price(F.col("total"), F.col("n"))).collect()


def test_dense_keys_equal_a_global_row_number(spark):
    rng = random.Random(7)
    pairs = sorted({(str(rng.randint(1, 4)), rng.randint(-50, 10 ** 9)) for _ in range(3000)})
    df = spark.createDataFrame(pairs, "source_id string, ext long").repartition(7)
    got = {(r["source_id"], r["ext"]): r["k"] for r in keys.dense_keys(df, ["source_id", "ext"], 40, "k").collect()}
    assert got == {p: 41 + i for i, p in enumerate(pairs)}


def test_assigned_ids_are_unique_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    a = keys.assign_ids(df, ["k"], 100, "sid", partitions=6)
    b = keys.assign_ids(df.repartition(3), ["k"], 100, "sid", partitions=6)
    ra = {r["k"]: r["sid"] for r in a.collect()}
    rb = {r["k"]: r["sid"] for r in b.collect()}
    assert ra == rb
    assert len(set(ra.values())) == 5000 and min(ra.values()) > 100


TARGET = "id long, k long, v string, w string, load_dttm timestamp_ntz"
T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.mark.parametrize("touch", ["on_change", "always", "never"])
def test_upsert_matches_a_brute_force_merge(spark, touch):
    target = [(1, 10, "a", "x", T0), (2, 20, None, "y", T0), (3, 30, "c", None, T0)]
    batch = [(10, "a", "x"), (20, None, "y2"), (30, None, None), (40, "d", None)]
    out = upsert(spark.createDataFrame(target, TARGET), spark.createDataFrame(batch, "k long, v string, w string"),
                 ["k"], ["v", "w"], T1, id_col="id", touch=touch)
    got = {r["k"]: (r["id"], r["v"], r["w"], r["load_dttm"], r["_action"]) for r in out.collect()}
    old = {k: (i, v, w, ts) for i, k, v, w, ts in target}
    for k, v, w in batch:
        if k in old:
            i, ov, ow, ts = old[k]
            changed = (ov, ow) != (v, w)
            stamp = {"on_change": T1 if changed else ts, "always": T1, "never": ts}[touch]
            action = "update" if changed or touch == "always" else "same"
            assert got[k] == (i, v, w, stamp, action)
        else:
            assert got[k][1:] == (v, w, T1, "insert") and got[k][0] > 3


def test_upsert_keeps_rows_missing_from_the_batch(spark):
    target = spark.createDataFrame([(1, 10, "a", "x", T0), (2, 20, "b", "y", T0)], TARGET)
    out = upsert(target, spark.createDataFrame([(10, "a", "x")], "k long, v string, w string"), ["k"], ["v", "w"],
                 T1, id_col="id")
    assert {r["k"]: r["_action"] for r in out.collect()} == {10: "same", 20: "kept"}


def test_checks(spark):
    fact = spark.createDataFrame([("1", 1, 5), ("1", 2, 6), ("2", 3, 5), ("1", 4, None)],
                                 "source_id string, order_id long, customer_id long")
    dim = spark.createDataFrame([("1", 5), ("2", 6)], "source_id string, customer_ext_id long")
    orphans = checks.orphans(fact, dim, "customer_id", "customer_ext_id", "customer")
    assert sorted((r["order_id"], r["ext_id"]) for r in orphans.collect()) == [(2, 6), (3, 5), (4, None)]
    cand = spark.createDataFrame([("1", 5), ("2", 6), ("2", 5)], "source_id string, customer_ext_id long")
    blocked = checks.blocked_deletes(cand, fact, "customer_ext_id", "customer_id")
    assert sorted(map(tuple, blocked.collect())) == [("1", 5, 1), ("2", 5, 1)]
    nulls = checks.null_violations(fact, "f_order", ["order_id", "customer_id"], ["source_id", "order_id"])
    assert [(r["order_id"], r["column_name"]) for r in nulls.collect()] == [(4, "customer_id")]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "source_id string, customer_id long, report_period string, "
                                       "order_created_date date, craftsman_id long, product_type string, "
                                       "product_price long, diff_order_date int, order_status string")


def test_top_with_ties_and_favourites(spark):
    day = D(2023, 1, 1)
    rows = [("1", 1, "2023-01", day, 10, "toys", 5, 1, "done"), ("1", 1, "2023-01", day, 11, "Toys", 5, 4, "done"),
            ("1", 1, "2023-01", day, 11, "toys", 5, None, "Done"), ("1", 1, "2023-01", day, 10, "Toys", 5, 2, "done ")]
    orders = _orders(spark, rows)
    cat = report.top_category(orders).first()
    assert (cat["top_product_category"], cat["category_orders"]) == ("Toys", 2)
    crafts = report.top_craftsman(orders).first()
    assert (crafts["top_craftsman"], crafts["craftsman_orders"]) == (10, 2)
    rep = report.customer_report(orders.withColumn("customer_name", F.lit("n")).withColumn("customer_address", F.lit("a"))
                                 .withColumn("customer_birthday", F.lit(day)).withColumn("customer_email", F.lit("e")))
    r = rep.first()
    assert (r["top_product_category"], r["top_craftsman"], float(r["median_time_order_completed"])) == ("Toys", 10, 2.0)
    assert (r["count_order_done"], r["count_order_not_done"]) == (2, 2)
    df = spark.createDataFrame([(1, 3), (1, 3), (1, 2), (2, 1)], "c long, n long")
    assert sorted(map(tuple, report.keep_top_with_ties(df, ["c"], "n").collect())) == [(1, 3), (1, 3), (2, 1)]


def test_sketches_within_their_bounds(spark):
    rng = random.Random(3)
    day = D(2023, 1, 1)
    rows = []
    for i in range(4000):
        cat = rng.choices(["clothes", "toys", "decor", "rare"], [70, 20, 9.5, 0.5])[0]
        rows.append(("1", i % 700, "2023-01", day, i % 13, cat, rng.randint(1, 500), rng.randint(-3, 60), "done"))
    orders = _orders(spark, rows)
    top = {r["product_type"]: r["approx_orders"] for r in sketches.approx_top_categories(orders).collect()}
    exact = {}
    for r in rows:
        exact[r[5]] = exact.get(r[5], 0) + 1
    n = len(rows)
    assert {c for c, k in exact.items() if k >= 0.06 * n} <= set(top) <= {c for c, k in exact.items() if k >= 0.04 * n}
    assert all(abs(top[c] - exact[c]) <= 0.01 * n for c in top)
    med = sketches.approx_median_completion(orders.withColumn("customer_id", F.lit(1))).first()["approx_median_days"]
    vals = sorted(r[7] for r in rows)
    below = sum(v < med for v in vals)
    above = sum(v > med for v in vals)
    assert below <= n / 2 + 0.01 * n + 1 and above <= n / 2 + 0.01 * n + 1
    staged = orders.withColumn("order_created_date", F.lit(day))
    distinct = sketches.approx_distinct_customers(staged).first()["approx_customers"]
    assert distinct == 700


def test_store_commits_are_atomic_and_readable_back(spark):
    from atelier.plans.warehouse import Warehouse
    from atelier.session import scratch_root
    wh = Warehouse(spark, scratch_root(spark, "store-test")).init()
    assert wh.table("f_order").count() == 0 and wh.store.snapshot()["seq"] == 1
    wh.init()
    assert wh.store.snapshot()["seq"] == 1
    row = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id long, load_dttm timestamp_ntz")
    wh.store.append("load_dates_craftsman_report_datamart", row)
    wh.store.append("load_dates_craftsman_report_datamart", row.selectExpr("2 AS id", "load_dttm"))
    assert sorted(r["id"] for r in wh.table("load_dates_craftsman_report_datamart").collect()) == [1, 2]
    assert wh.at(2).table("load_dates_craftsman_report_datamart").count() == 1
    uncommitted = wh.store.write("f_order", spark.createDataFrame([], "id long"))
    assert uncommitted and wh.table("f_order").count() == 0


def test_upsert_joins_once(spark):
    target = spark.createDataFrame([(1, 10, "a", "x", T0)], TARGET)
    merged = upsert(target, spark.createDataFrame([(20, "b", "y")], "k long, v string, w string"), ["k"], ["v", "w"],
                    T1, id_col="id")
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join FullOuter") == 1


def test_report_reads_its_orders_once(spark):
    rows = [("1", 7, "2024-03", D(2024, 3, 1), maker, kind, 10, "done", days) for maker, kind, days in
            ((12, "toys", 3), (11, None, None), (12, None, 9), (11, None, 4), (10, "decor", 4))]
    rows += [("1", 7, "2024-04", D(2024, 4, 1), 10, None, 5, "created", None), ("1", 7, None, None, 10, "toys", 5, "created", None)]
    orders = spark.createDataFrame(rows, "source_id string, customer_id long, report_period string, order_created_date date, "
                                         "craftsman_id long, product_type string, product_price long, order_status string, diff_order_date int")
    named = orders.withColumns({c: F.lit("x") for c in report.CUSTOMER_ATTRS})
    found = report.customer_report(named)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    got = [(r["report_period"], r["count_order"], r["median_time_order_completed"], r["top_product_category"], r["top_craftsman"]) for r in found.collect()]
    assert sorted(got) == [("2024-03", 5, 4, "decor", 11), ("2024-04", 1, None, None, 10)]
