"""The monthly customer report and its building blocks.

The report has one row per (source_id, customer_id, report_period): spend,
platform commission, order count, mean order price, median completion days, the
favourite category and craftsman, and order counts by status.  Orders are joined to
their members and dealt by group once.  Median and favourites then come from places
and counts within each group, found by sorting, so nothing grows in memory with a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import (age_years, commission, day_diff, is_created, is_delivery, is_done,
                               is_in_progress, is_not_done, mean_price, median_days_rounded,
                               report_period, spend)
from atelier.schemas import REPORT_COLS, REPORT_KEY

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]
REQUIRED_CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday"]
STATUS_COLS = ["count_order_created", "count_order_in_progress", "count_order_delivery",
               "count_order_done", "count_order_not_done"]


def star(fact: DataFrame, d_customer: DataFrame, d_craftsman: DataFrame, d_product: DataFrame,
         as_of, customer_attrs: bool = True) -> DataFrame:
    """Orders joined to their customer, craftsman and product by (source_id, external id).

    Facts without all three members drop out.  Ids stay the sources' ids.  Adds
    customer_age (as of ``as_of``), diff_order_date, report_period and the load
    time of each of the four rows plus their greatest, max_load_dttm.  With
    ``customer_attrs`` False the customer's text columns are left out, so wide
    addresses do not travel through the joins (attach them after aggregating).
    """
    f = fact.select("source_id", "order_id", "customer_id", "craftsman_id", "product_id",
                    "order_created_date", "order_completion_date", "order_status",
                    F.col("load_dttm").alias("fact_load_dttm"))
    cust_cols = CUSTOMER_ATTRS if customer_attrs else ["customer_birthday"]
    c = d_customer.select("source_id", F.col("customer_ext_id").alias("customer_id"), *cust_cols,
                          F.col("load_dttm").alias("customer_load_dttm"))
    m = d_craftsman.select("source_id", F.col("craftsman_ext_id").alias("craftsman_id"),
                           F.col("load_dttm").alias("craftsman_load_dttm"))
    p = d_product.select("source_id", F.col("product_ext_id").alias("product_id"), "product_type",
                         "product_price", F.col("load_dttm").alias("product_load_dttm"))
    j = (f.join(p, ["source_id", "product_id"]).join(m, ["source_id", "craftsman_id"])
         .join(c, ["source_id", "customer_id"]))
    return derive(j, as_of).withColumn(
        "max_load_dttm", F.greatest("fact_load_dttm", "customer_load_dttm", "craftsman_load_dttm",
                                    "product_load_dttm"))


def derive(orders: DataFrame, as_of) -> DataFrame:
    """Add customer_age, diff_order_date and report_period to order rows."""
    return (orders.withColumn("customer_age", age_years("customer_birthday", as_of))
            .withColumn("diff_order_date", day_diff("order_completion_date", "order_created_date"))
            .withColumn("report_period", report_period("order_created_date")))


ENRICHED_COLS = ["source_id", "order_id", "customer_id", *CUSTOMER_ATTRS, "craftsman_id", "product_id",
                 "product_type", "product_price", "order_created_date", "order_completion_date",
                 "order_status", "customer_age", "diff_order_date", "report_period"]


def _measure_aggs(copies=1, median=None):
    """The measures of a group; each row counts ``copies`` times, the same number throughout a group.

    ``median`` replaces the aggregate that finds the median completion days.
    """
    copies = F.lit(copies)

    def times(condition):
        return F.sum(F.when(condition, copies).otherwise(0))

    return [
        F.sum(F.col("product_price") * copies).alias("_total"),
        F.sum(copies).alias("count_order"),
        (F.median("diff_order_date") if median is None else median).alias("_median"),
        times(is_created()).alias("count_order_created"),
        times(is_in_progress()).alias("count_order_in_progress"),
        times(is_delivery()).alias("count_order_delivery"),
        times(is_done()).alias("count_order_done"),
        times(is_not_done()).alias("count_order_not_done"),
    ]


def _top_category():
    return F.mode("product_type", deterministic=True).alias("top_product_category")


def _finish(g: DataFrame) -> DataFrame:
    return (g.withColumn("customer_money", spend(F.col("_total")))
            .withColumn("platform_money", commission(F.col("_total")))
            .withColumn("avg_price_order", mean_price(F.col("_total"), F.col("count_order")))
            .withColumn("median_time_order_completed", median_days_rounded(F.col("_median"))))


def dated(orders: DataFrame) -> DataFrame:
    """Orders that belong to a report month (a NULL creation date forms no group)."""
    return orders.filter(F.col("order_created_date").isNotNull())


def customer_report(orders: DataFrame, customers: DataFrame | None = None, newest: str | None = None) -> DataFrame:
    """The report over enriched order rows (see :func:`star`).

    Customer columns come from ``customers`` (source_id, customer_id and the four
    attributes) joined after aggregating, or, when it is None, from the order rows
    themselves, where they are the same on every row of a customer.  With ``newest``, a load time column,
    each group also has its largest value.
    """
    extra = [newest] if newest else []
    attrs = [] if customers is not None else CUSTOMER_ATTRS
    values = ["craftsman_id", "product_type", "product_price", "order_status", "diff_order_date", *attrs, *extra]
    rows = dated(orders).filter(F.col("source_id").isNotNull() & F.col("customer_id").isNotNull()).select(*REPORT_KEY, *values)
    # Dealt by group once; everything after that needs no further shuffle.
    by_days = Window.partitionBy(*REPORT_KEY).orderBy(F.col("diff_order_date").asc_nulls_last())
    rows = rows.repartition(*REPORT_KEY).withColumns({
        "_place": F.row_number().over(by_days),
        "_completed": F.count("diff_order_date").over(Window.partitionBy(*REPORT_KEY))}).withColumns({
        "_craftsman": _how_often("craftsman_id"), "_category": F.when(F.col("product_type").isNotNull(), _how_often("product_type"))})
    middle = F.abs(2 * F.col("_place") - F.col("_completed") - 1) <= 1
    g = rows.groupBy(*REPORT_KEY).agg(
        *_measure_aggs(median=F.avg(F.when(middle, F.col("diff_order_date")))), F.min("_category").getField("value").alias("top_product_category"),
        F.min("_craftsman").getField("value").alias("top_craftsman"), *[F.max(c).alias(c) for c in extra], *[F.min(c).alias(c) for c in attrs])
    if customers is not None:
        g = g.join(customers.select("source_id", "customer_id", *CUSTOMER_ATTRS), ["source_id", "customer_id"])
    return _finish(g).select(*REPORT_COLS, *extra)


def _how_often(item: str):
    """How often a row's ``item`` occurs in its report group, as a struct whose minimum is the most frequent, then lowest, item."""
    count = F.count(F.lit(1)).over(Window.partitionBy(*REPORT_KEY, item))
    return F.struct((-count).alias("neg"), F.col(item).alias("value"))


CRAFTSMAN_ATTRS = ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]
CRAFTSMAN_REPORT_COLS = [
    "craftsman_id", *CRAFTSMAN_ATTRS, "craftsman_money", "platform_money", "count_order", "avg_price_order",
    "median_time_order_completed", "top_product_category", "top_customer", *STATUS_COLS, "report_period",
    "source_id"]


def craftsman_report(orders: DataFrame) -> DataFrame:
    """The monthly report per craftsman: what their orders earned, the platform's share,
    order count, mean price, median completion days, their most ordered category and
    most frequent customer (lowest value on ties), and counts by status.

    One row per (source_id, craftsman_id, report_period) of dated orders; craftsman
    columns are the same on every order of a craftsman and are carried along.
    """
    key = ["source_id", "craftsman_id", "report_period"]
    aggs = [*_measure_aggs(), _top_category(), *[F.min(c).alias(c) for c in CRAFTSMAN_ATTRS]]
    top = most_frequent(dated(orders), key, "customer_id", "top_customer", "customer_orders")
    g = _finish(dated(orders).groupBy(*key).agg(*aggs).join(top, key))
    return g.withColumnRenamed("customer_money", "craftsman_money").select(*CRAFTSMAN_REPORT_COLS)


def order_measures(orders: DataFrame) -> DataFrame:
    """Spend, commission, order count, mean price and mean customer age per group."""
    g = dated(orders).groupBy(*REPORT_KEY).agg(
        F.sum("product_price").alias("_total"), F.count(F.lit(1)).alias("count_order"),
        F.avg("customer_age").alias("avg_age_customer"))
    g = (g.withColumn("customer_money", spend(F.col("_total")))
         .withColumn("platform_money", commission(F.col("_total")))
         .withColumn("avg_price_order", mean_price(F.col("_total"), F.col("count_order"))))
    return g.select(*REPORT_KEY, "customer_money", "platform_money", "count_order", "avg_price_order",
                    "avg_age_customer")


def median_completion(orders: DataFrame) -> DataFrame:
    """Exact interpolated median of completion days per group, and its rounded form."""
    g = dated(orders).groupBy(*REPORT_KEY).agg(F.median("diff_order_date").alias("median_days"))
    return g.withColumn("median_time_order_completed", median_days_rounded(F.col("median_days")))


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per group by status: created, in progress, delivery, done, not done."""
    return dated(orders).groupBy(*REPORT_KEY).agg(
        F.count_if(is_created()).alias("count_order_created"),
        F.count_if(is_in_progress()).alias("count_order_in_progress"),
        F.count_if(is_delivery()).alias("count_order_delivery"),
        F.count_if(is_done()).alias("count_order_done"),
        F.count_if(is_not_done()).alias("count_order_not_done"))


def most_frequent(orders: DataFrame, grain, item: str, value_name: str, count_name: str) -> DataFrame:
    """The most frequent ``item`` per ``grain`` and how often it occurs; the lowest value wins a tie.

    Counts per (grain, item) first, then keeps per grain the smallest
    (-count, item) pair: two partial aggregations, no window over a whole group.
    """
    counts = orders.groupBy(*grain, item).count()
    best = counts.groupBy(*grain).agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col(item).alias("v"))).alias("_best"))
    return best.select(*grain, F.col("_best.v").alias(value_name), (-F.col("_best.neg")).alias(count_name))


def top_category(orders: DataFrame) -> DataFrame:
    return most_frequent(dated(orders), REPORT_KEY, "product_type", "top_product_category", "category_orders")


def top_craftsman(orders: DataFrame) -> DataFrame:
    return most_frequent(dated(orders), REPORT_KEY, "craftsman_id", "top_craftsman", "craftsman_orders")


def category_counts(orders: DataFrame, copies=1) -> DataFrame:
    """Orders per (craftsman_id, product_type), pooling sources, months and customers; each counts ``copies`` times."""
    return orders.groupBy("craftsman_id", "product_type").agg(F.sum(F.lit(copies)).alias("count_product"))


def craftsman_counts(orders: DataFrame) -> DataFrame:
    """Orders per craftsman_id, pooling sources, months and customers."""
    return orders.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("count_craftsman"))


def keep_top_with_ties(df: DataFrame, partition_cols, by: str) -> DataFrame:
    """Rows whose ``by`` equals the largest ``by`` of their partition; ties all stay.

    Same rows as rank() == 1 over a descending order, but computed as a partial
    aggregate of the maximum joined back, so a hot partition key is never sorted
    in one task.
    """
    best = df.groupBy(*partition_cols).agg(F.max(by).alias("_best"))
    return df.join(best, list(partition_cols)).filter(F.col(by) == F.col("_best")).drop("_best")


def customer_report_as_written(orders: DataFrame, counts_from: DataFrame | None = None, copies=1) -> DataFrame:
    """The report as the original refresh computes it into an empty mart.

    Groups by customer columns and craftsman as well as by month, pairs every group
    with each category count of its craftsman (pooled over all customers), and
    keeps, per customer_id across sources and months, the pairs with the highest
    count.  Orders without a creation date stay, with a NULL month.
    ``counts_from`` gives the rows the category counts are taken from (default
    ``orders``); each row counts ``copies`` times, the same number for all rows of a
    customer.  Only a craftsman's highest counts can win, so only these are paired.  ``orders`` is read several times.
    """
    grain = ["source_id", "customer_id", *CUSTOMER_ATTRS, "craftsman_id", "report_period"]
    counts = keep_top_with_ties(category_counts(counts_from if counts_from is not None else orders, copies),
                                ["craftsman_id"], "count_product")
    # A pair's count depends on its craftsman alone, so the craftsmen that win are known before any group is computed.
    met = orders.select("customer_id", "craftsman_id").distinct().join(counts.select("craftsman_id", "count_product").distinct(), "craftsman_id")
    winners = keep_top_with_ties(met, ["customer_id"], "count_product").select("customer_id", "craftsman_id")
    groups = _finish(orders.join(winners, ["customer_id", "craftsman_id"], "left_semi").groupBy(*grain).agg(*_measure_aggs(copies)))
    kept = groups.join(counts, "craftsman_id")
    return kept.select(*[F.col("product_type").alias(c) if c == "top_product_category"
                         else F.col("craftsman_id").alias(c) if c == "top_craftsman"
                         else F.col(c) for c in REPORT_COLS])


def quarantine_split(report: DataFrame):
    """Split report rows into (writable, held back); held back rows lack a required customer column."""
    bad = F.lit(False)
    for c in REQUIRED_CUSTOMER_ATTRS:
        bad = bad | F.col(c).isNull()
    return report.filter(~bad), report.filter(bad)


def held_groups(report: DataFrame) -> DataFrame:
    """Report groups with NULL customer_name, customer_address or customer_birthday.

    ``null_columns`` lists them comma-separated, in that order; ``orders`` is the group's count.
    """
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_CUSTOMER_ATTRS])
    _, held = quarantine_split(report)
    return held.select("source_id", "customer_id", "report_period", names.alias("null_columns"), F.col("count_order").alias("orders"))


def held_undated(counts: DataFrame) -> DataFrame:
    """Customers' counts of orders without a creation date, in the shape of :func:`held_groups`."""
    return counts.select("source_id", "customer_id", F.lit(None).cast("string").alias("report_period"),
                         F.lit("order_created_date").alias("null_columns"), "orders")


def quarantine_rows(report: DataFrame, orders: DataFrame) -> DataFrame:
    """What the refresh holds back, with reasons: report groups and, by customer, orders without a creation date."""
    undated = orders.filter(F.col("order_created_date").isNull()).groupBy("source_id", "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return held_groups(report).unionByName(held_undated(undated))
