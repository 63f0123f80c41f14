"""Customers over time, and how reported money moves between two loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.report import dated

_MONEY = "decimal(25,2)"


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """First and latest order month, months with an order and total spend of each customer with a dated order.

    Orders are summed by month first, so a customer with very many orders is spread over tasks.
    """
    months = dated(orders).groupBy("source_id", "customer_id", "report_period").agg(F.sum("product_price").alias("money"))
    return months.groupBy("source_id", "customer_id").agg(
        F.min("report_period").alias("first_period"), F.max("report_period").alias("latest_period"),
        F.count(F.lit(1)).alias("months_active"), F.sum("money").cast(_MONEY).alias("customer_money"))


def _month_number(period: str):
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def customer_retention(report: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order: how many order again so many months later, and for how much.

    ``report`` has one row for each customer and month with an order.
    """
    first = report.groupBy("source_id", "customer_id").agg(F.min("report_period").alias("first_period"))
    rows = report.join(first, ["source_id", "customer_id"]).withColumn(
        "months_since", _month_number("report_period") - _month_number("first_period"))
    active = rows.groupBy("source_id", "first_period", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("customer_money").cast(_MONEY).alias("customer_money"))
    size = active.filter("months_since = 0").select("source_id", "first_period", F.col("customers").alias("cohort_customers"))
    return active.join(size, ["source_id", "first_period"]).select(
        "source_id", "first_period", "months_since", "cohort_customers", "customers", "customer_money")


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each month's money moved between two states of the star: by orders new to it, and by new prices.

    ``before`` and ``after`` are star rows at two loads' prices; orders are never removed between them.
    """
    old = dated(before).select("source_id", "order_id", F.col("product_price").alias("old_price"))
    orders = dated(after).select("source_id", "order_id", "report_period", "product_price").join(old, ["source_id", "order_id"], "left")
    money = {"money_before": F.coalesce("old_price", F.lit(0)), "money_after": F.col("product_price"),
             "new_order_money": F.when(F.col("old_price").isNull(), F.col("product_price")).otherwise(0),
             "repriced_money": F.coalesce(F.col("product_price") - F.col("old_price"), F.lit(0))}
    return orders.groupBy("source_id", "report_period").agg(*[F.sum(v).cast(_MONEY).alias(k) for k, v in money.items()])
