"""Jobs without an exact SQL statement, checked against brute-force results on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from atelier import jobs
from atelier.operators import report
from tests.conftest import data_dir, duck_over


def test_full_rebuild_is_the_report_without_held_back_groups(spark):
    root = data_dir("sf0.01")
    mart = jobs.mart_full_rebuild(spark, root)
    assert mart.select("id").distinct().count() == mart.count()
    writable, _ = report.quarantine_split(jobs.customer_report(spark, root))
    cols = [c for c in mart.columns if c != "id"]
    assert mart.select(*cols).exceptAll(writable.select(*cols)).count() == 0
    assert writable.select(*cols).exceptAll(mart.select(*cols)).count() == 0


def test_approximate_answers_within_their_bounds(spark):
    root = data_dir("sf0.01")
    con = duck_over(root)
    exact_customers = {(r[0], r[1]): r[2] for r in con.sql(
        f"WITH staged AS ({jobs.STAGING_UNION_SQL}) SELECT source_id, strftime(order_created_date, '%Y-%m'), "
        "count(DISTINCT customer_id) FROM staged WHERE order_created_date IS NOT NULL GROUP BY 1, 2").fetchall()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers(spark, root).collect()}
    assert approx.keys() == exact_customers.keys()
    for k, n in exact_customers.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n

    spend = report.customer_report(jobs.orders_enriched(spark, root)).select("report_period", "customer_money")
    by_month = {}
    for r in spend.collect():
        by_month.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_spend_quantiles(spark, root).collect():
        values = sorted(by_month[r["report_period"]])
        n = len(values)
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    star = jobs.orders_enriched(spark, root)
    exact_types = {}
    totals = {}
    for r in star.groupBy("source_id", "product_type").count().collect():
        exact_types[(r[0], r[1])] = r[2]
        totals[r[0]] = totals.get(r[0], 0) + r[2]
    top = {(r[0], r[1]): r[2] for r in jobs.approx_top_categories(spark, root).collect()}
    for (s, t), n in exact_types.items():
        if n >= 0.06 * totals[s]:
            assert (s, t) in top
        if n < 0.04 * totals[s]:
            assert (s, t) not in top
    assert all(abs(v - exact_types[k]) <= 0.01 * totals[k[0]] for k, v in top.items())

    med = jobs.approx_median_completion(spark, root)
    durations = (star.filter(F.col("order_created_date").isNotNull() & F.col("diff_order_date").isNotNull())
                 .groupBy("source_id", "customer_id", "report_period")
                 .agg(F.collect_list("diff_order_date").alias("d")))
    for r in durations.join(med, ["source_id", "customer_id", "report_period"]).collect():
        n = len(r["d"])
        v = r["approx_median_days"]
        assert v in r["d"]
        assert sum(x < v for x in r["d"]) <= n / 2 + 0.01 * n + 1
        assert sum(x > v for x in r["d"]) <= n / 2 + 0.01 * n + 1


def test_dimension_and_fact_loads(spark):
    root = data_dir("sf0.01")
    dims = jobs.dimension_load(spark, root)
    assert dims.count() == dims.select("dimension", "source_id", "ext_id").distinct().count()
    assert dims.groupBy("dimension").agg(F.count("*").alias("n"), F.countDistinct("surrogate_id").alias("k")) \
        .filter("n != k").count() == 0
    con = duck_over(root)
    staged_members = con.sql(
        f"WITH staged AS ({jobs.STAGING_UNION_SQL}) SELECT (SELECT count(DISTINCT (source_id, customer_id)) FROM staged)"
        " + (SELECT count(DISTINCT (source_id, craftsman_id)) FROM staged)"
        " + (SELECT count(DISTINCT (source_id, product_id)) FROM staged)").fetchall()[0][0]
    assert dims.count() == staged_members
    fact = jobs.fact_load(spark, root)
    assert fact.count() == fact.select("source_id", "order_id").distinct().count()
    assert fact.count() == jobs.staging_union(spark, root).count()
