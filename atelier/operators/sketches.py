"""Cheap approximate answers from mergeable sketches.

Each sketch aggregates partially on the map side and merges after the shuffle,
so its cost per group is bounded by the sketch size, not by the group's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import report_period
from atelier.operators.report import dated
from atelier.schemas import REPORT_KEY

QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
THETA_LG_ENTRIES = 14  # exact below 16,384 distinct values, about 0.8% error above
TOP_K_TRACKED = 10000  # frequent-items map size; count error about 3.5 / 10000 of n
TOP_SHARE = 0.05  # categories reported as frequent: estimated share of a source's orders


def approx_median_completion(orders: DataFrame) -> DataFrame:
    """A median of completion days per group, one of the group's own values."""
    return (dated(orders).filter(F.col("diff_order_date").isNotNull()).groupBy(*REPORT_KEY)
            .agg(F.percentile_approx("diff_order_date", 0.5, QUANTILE_ACCURACY).cast("int").alias("approx_median_days")))


def approx_distinct_customers(staged: DataFrame) -> DataFrame:
    """Distinct customers per source and creation month from a theta sketch."""
    return (staged.filter(F.col("order_created_date").isNotNull())
            .withColumn("report_period", report_period("order_created_date"))
            .groupBy("source_id", "report_period")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", THETA_LG_ENTRIES))
                 .cast("long").alias("approx_customers")))


def approx_top_categories(orders: DataFrame, k: int = 100) -> DataFrame:
    """Frequent product categories per source with estimated order counts.

    A frequent-items sketch per source keeps the heaviest categories; those whose
    estimate reaches :data:`TOP_SHARE` of the source's orders are reported.
    """
    g = orders.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(product_type, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return (g.select("source_id", "_n", F.explode("_top").alias("_t"))
            .select("source_id", F.col("_t.item").alias("product_type"), F.col("_t.count").cast("long").alias("approx_orders"), "_n")
            .filter(F.col("approx_orders") >= F.col("_n") * TOP_SHARE)
            .drop("_n"))


def approx_spend_quantiles(report: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of monthly customer spend per month."""
    q = F.percentile_approx("customer_money", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (report.groupBy("report_period").agg(q.alias("_q"))
            .select("report_period", *[F.col("_q")[i].cast("decimal(15,2)").alias(n)
                                       for i, n in enumerate(["q50", "q90", "q99"])]))
