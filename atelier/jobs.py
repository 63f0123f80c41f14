"""Ready-to-run jobs over a folder of source tables.

Each job takes a session and the folder holding the eight source tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that need a written
warehouse create their own store below the shared checkpoint folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import history, keys, report
from atelier.operators import profile as profiling
from atelier.operators import sketches
from atelier.session import stored
from atelier.sources import conform
from atelier.sources.tables import read_sources, schema_check

# Fixed evaluation date of customer ages, so that results are reproducible.
AS_OF = dt.date(2025, 1, 1)


def _staged(spark, root) -> DataFrame:
    return conform.stage(read_sources(spark, root))


def _star(spark, root) -> DataFrame:
    from atelier.plans.warehouse import single_load_star
    return single_load_star(_staged(spark, root), AS_OF)


# -- sources and staging ----------------------------------------------------
def source_wide(spark: SparkSession, root: str) -> DataFrame:
    """Source 1 conformed to the 20 staged columns."""
    return conform.from_wide(read_sources(spark, root).craft_market_wide)


def source_split(spark: SparkSession, root: str) -> DataFrame:
    """Source 2 conformed: orders with customers joined to the makers' product listings."""
    s = read_sources(spark, root)
    return conform.from_split(s.craft_market_orders_customers, s.craft_market_masters_products)


def source_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Source 3 conformed: orders joined to craftsmen and customers."""
    s = read_sources(spark, root)
    return conform.from_normalized(s.craft_market_orders, s.craft_market_craftsmans, s.craft_market_customers)


def source_external(spark: SparkSession, root: str) -> DataFrame:
    """Source 4 conformed: orders joined to the external customer list."""
    s = read_sources(spark, root)
    return conform.from_external(s.craft_products_orders, s.ext_customers)


def staging_union(spark: SparkSession, root: str) -> DataFrame:
    """The staged feed of all four systems, repeated rows removed."""
    return _staged(spark, root)


def fact_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows narrowed to the order fact columns."""
    return conform.fact_rows(_staged(spark, root))


def customer_members(spark: SparkSession, root: str) -> DataFrame:
    return conform.members(_staged(spark, root), "customer")


def craftsman_members(spark: SparkSession, root: str) -> DataFrame:
    return conform.members(_staged(spark, root), "craftsman")


def product_members(spark: SparkSession, root: str) -> DataFrame:
    return conform.members(_staged(spark, root), "product")


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Source orders dropped at staging for a missing join partner, with the reason, as a written table."""
    return stored(conform.staging_rejects(read_sources(spark, root)), "staging-rejects")


def source_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated within each source table, with their number of copies."""
    return conform.repeated_rows(read_sources(spark, root))


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Each source column's declared and found type."""
    return schema_check(spark, root)


def order_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose dates contradict each other or their status."""
    return profiling.order_date_anomalies(_staged(spark, root))


def source_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume, distinct members and status mix per source and creation month."""
    return profiling.source_month_summary(_staged(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of the staged feed with more than one distinct row."""
    return profiling.key_variants_report(_staged(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense customer keys in (source_id, customer_id) order, as a first load assigns them."""
    pairs = _staged(spark, root).select("source_id", F.col("customer_id").alias("customer_ext_id")).distinct()
    return keys.dense_keys(pairs, ["source_id", "customer_ext_id"], 0, "customer_key")


# -- report over the star of one load ---------------------------------------
def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded order with its members and derived age, completion days and month."""
    return _star(spark, root)


def order_measures(spark: SparkSession, root: str) -> DataFrame:
    return report.order_measures(_star(spark, root))


def median_completion_days(spark: SparkSession, root: str) -> DataFrame:
    return report.median_completion(_star(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.status_counts(_star(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.category_counts(_star(spark, root))


def craftsman_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.craftsman_counts(_star(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    return report.top_category(_star(spark, root))


def top_craftsman(spark: SparkSession, root: str) -> DataFrame:
    return report.top_craftsman(_star(spark, root))


def customer_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly customer report over all sources."""
    return report.customer_report(_star(spark, root))


def craftsman_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report per craftsman over all sources."""
    from atelier.plans.warehouse import single_load_star
    from atelier.operators.report import CRAFTSMAN_ATTRS, ENRICHED_COLS
    staged = _staged(spark, root)
    star = single_load_star(staged, AS_OF, extra_cols=CRAFTSMAN_ATTRS)
    return report.craftsman_report(star.select(*ENRICHED_COLS, *CRAFTSMAN_ATTRS))


def customer_report_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The report as the original refresh would compute it into an empty mart."""
    return report.customer_report_as_written(_star(spark, root))


def report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Report groups and undated orders the mart refresh holds back, as a written table."""
    star = _star(spark, root)
    return stored(report.quarantine_rows(report.customer_report(star), star), "report-quarantine")


def monthly_platform_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Platform revenue and order volume per month and source, from the customer report."""
    return profiling.monthly_platform_revenue(report.customer_report(_star(spark, root)))


# -- approximate answers ----------------------------------------------------
def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and latest order month, active months and total spend of each customer."""
    return history.customer_lifetime(_star(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by first order month: how many order again in each later month, and their spend."""
    return history.customer_retention(report.order_measures(_star(spark, root)))


def approx_median_completion(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_median_completion(_star(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers(_staged(spark, root))


def approx_top_categories(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_categories(_star(spark, root))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_spend_quantiles(report.customer_report(_star(spark, root)))


# -- DuckDB formulations ------------------------------------------------------
# Independent DuckDB formulations of the jobs above, over views named after the
# source tables.  The tests run both and compare the results row for row.

_O = "order_id, order_created_date, order_completion_date, order_status"
_C = "craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email"
_P = "product_id, product_name, product_description, product_type, product_price"
_U = "customer_id, customer_name, customer_address, customer_birthday, customer_email"


def _q(cols, alias):
    return ", ".join(f"{alias}.{c.strip()}" for c in cols.split(","))


SOURCE_WIDE_SQL = f"SELECT {_O}, {_C}, {_P}, {_U}, '1' AS source_id FROM craft_market_wide"
SOURCE_SPLIT_SQL = (f"SELECT {_q(_O, 'a')}, {_q(_C, 'b')}, {_q(_P, 'b')}, {_q(_U, 'a')}, '2' AS source_id "
                    "FROM craft_market_orders_customers a JOIN craft_market_masters_products b "
                    "ON a.product_id = b.product_id AND a.craftsman_id = b.craftsman_id")
SOURCE_NORMALIZED_SQL = (f"SELECT {_q(_O, 'a')}, {_q(_C, 'b')}, {_q(_P, 'a')}, {_q(_U, 'c')}, '3' AS source_id "
                         "FROM craft_market_orders a JOIN craft_market_craftsmans b ON a.craftsman_id = b.craftsman_id "
                         "JOIN craft_market_customers c ON a.customer_id = c.customer_id")
SOURCE_EXTERNAL_SQL = (f"SELECT {_q(_O, 'a')}, {_q(_C, 'a')}, {_q(_P, 'a')}, {_q(_U, 'b')}, '4' AS source_id "
                       "FROM craft_products_orders a JOIN ext_customers b ON a.customer_id = b.customer_id")
STAGING_UNION_SQL = (f"{SOURCE_WIDE_SQL} UNION {SOURCE_SPLIT_SQL} UNION {SOURCE_NORMALIZED_SQL} "
                     f"UNION {SOURCE_EXTERNAL_SQL}")
_STAGED = f"staged AS ({STAGING_UNION_SQL})"

FACT_STAGING_SQL = (f"WITH {_STAGED} SELECT {_O}, product_id, craftsman_id, customer_id, source_id FROM staged")
CUSTOMER_MEMBERS_SQL = f"WITH {_STAGED} SELECT DISTINCT {_U}, source_id FROM staged"
CRAFTSMAN_MEMBERS_SQL = f"WITH {_STAGED} SELECT DISTINCT {_C}, source_id FROM staged"
PRODUCT_MEMBERS_SQL = f"WITH {_STAGED} SELECT DISTINCT {_P}, source_id FROM staged"

STAGING_REJECTS_SQL = """
SELECT '2' AS source_id, order_id, 'no_maker' AS reason FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                  WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT '3', order_id, CASE WHEN NOT EXISTS (SELECT 1 FROM craft_market_craftsmans c WHERE c.craftsman_id = o.craftsman_id)
                           THEN 'no_craftsman' ELSE 'no_customer' END
FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans c WHERE c.craftsman_id = o.craftsman_id)
   OR NOT EXISTS (SELECT 1 FROM craft_market_customers u WHERE u.customer_id = o.customer_id)
UNION ALL
SELECT '4', order_id, 'no_customer' FROM craft_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers u WHERE u.customer_id = o.customer_id)
"""

SOURCE_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({first} AS BIGINT) AS first_column_value, CAST(count(*) AS BIGINT) AS copies "
    f"FROM {t} GROUP BY ALL HAVING count(*) >= 2".replace("GROUP BY ALL", f"GROUP BY {cols}")
    for t, first, cols in [
        ("craft_market_wide", "order_id", f"{_O}, {_C}, {_P}, {_U}"),
        ("craft_market_orders_customers", "order_id", f"{_O}, product_id, craftsman_id, {_U}"),
        ("craft_market_masters_products", "craftsman_id", f"{_C}, {_P}"),
        ("craft_market_orders", "order_id", f"{_O}, {_P}, craftsman_id, customer_id"),
        ("craft_market_craftsmans", "craftsman_id", _C),
        ("craft_market_customers", "customer_id", _U),
        ("craft_products_orders", "order_id", f"{_O}, {_C}, {_P}, customer_id"),
        ("ext_customers", "customer_id", _U)])

ORDER_DATE_ANOMALIES_SQL = f"""
WITH {_STAGED}
SELECT DISTINCT source_id, order_id, 'completed_before_created' AS anomaly FROM staged
WHERE order_completion_date < order_created_date
UNION SELECT source_id, order_id, 'done_without_completion' FROM staged
WHERE order_status = 'done' AND order_completion_date IS NULL
UNION SELECT source_id, order_id, 'completion_without_done' FROM staged
WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done'
UNION SELECT source_id, order_id, 'no_created_date' FROM staged WHERE order_created_date IS NULL
"""

SOURCE_MONTH_SUMMARY_SQL = f"""
WITH {_STAGED}
SELECT source_id, strftime(order_created_date, '%Y-%m') AS report_period,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT craftsman_id) AS BIGINT) AS craftsmen,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT CASE WHEN order_status = 'done' THEN order_id END) AS BIGINT) AS done,
       CAST(count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS BIGINT) AS cancelled,
       CAST(count(DISTINCT CASE WHEN order_status NOT IN ('created', 'in progress', 'in-progress', 'delivery',
                                                          'done', 'cancelled') THEN order_id END) AS BIGINT) AS other_status
FROM staged GROUP BY 1, 2
"""

CHECK_UNIQUE_SQL = f"""
WITH {_STAGED}
SELECT 'd_customer' AS table_name, source_id, customer_id AS ext_id, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT {_U}, source_id FROM staged) GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'd_craftsman', source_id, craftsman_id, count(*) FROM (SELECT DISTINCT {_C}, source_id FROM staged)
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'd_product', source_id, product_id, count(*) FROM (SELECT DISTINCT {_P}, source_id FROM staged)
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'f_order', source_id, order_id, count(*)
FROM (SELECT DISTINCT {_O}, product_id, craftsman_id, customer_id, source_id FROM staged)
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

SURROGATE_KEYS_SQL = f"""
WITH {_STAGED}
SELECT source_id, customer_id AS customer_ext_id,
       CAST(row_number() OVER (ORDER BY source_id, customer_id) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT source_id, customer_id FROM staged)
"""

ORDERS_ENRICHED_SQL = f"""
WITH {_STAGED}
SELECT source_id, order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
       craftsman_id, product_id, product_type, product_price, order_created_date, order_completion_date,
       order_status,
       CAST(year(DATE '2025-01-01') - year(customer_birthday)
            - CASE WHEN month(customer_birthday) > 1 OR day(customer_birthday) > 1 THEN 1 ELSE 0 END AS INTEGER)
         AS customer_age,
       CAST(order_completion_date - order_created_date AS INTEGER) AS diff_order_date,
       strftime(order_created_date, '%Y-%m') AS report_period
FROM staged
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND craftsman_id IS NOT NULL AND product_id IS NOT NULL
"""
_STAR = f"star AS ({ORDERS_ENRICHED_SQL.replace('WITH ' + _STAGED, '')})"
_STAR_CTES = f"{_STAGED}, {_STAR}"

ORDER_MEASURES_SQL = f"""
WITH {_STAR_CTES}
SELECT source_id, customer_id, report_period,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
       CAST(round(CAST(sum(product_price) AS DECIMAL(20,0)) * 0.1, 0) AS BIGINT) AS platform_money,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(((200 * sum(product_price) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(10,2)) AS avg_price_order,
       avg(customer_age) AS avg_age_customer
FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3
"""

MEDIAN_COMPLETION_DAYS_SQL = f"""
WITH {_STAR_CTES}
SELECT source_id, customer_id, report_period, quantile_cont(diff_order_date, 0.5) AS median_days,
       CAST(round(quantile_cont(diff_order_date, 0.5), 1) AS DECIMAL(10,1)) AS median_time_order_completed
FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3
"""

_STATUS_AGGS = """
       CAST(count(*) FILTER (WHERE order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count(*) FILTER (WHERE order_status IN ('in progress', 'in-progress')) AS BIGINT) AS count_order_in_progress,
       CAST(count(*) FILTER (WHERE order_status = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS count_order_done,
       CAST(count(*) FILTER (WHERE order_status IS DISTINCT FROM 'done') AS BIGINT) AS count_order_not_done"""

STATUS_COUNTS_SQL = f"""
WITH {_STAR_CTES}
SELECT source_id, customer_id, report_period, {_STATUS_AGGS}
FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORY_COUNTS_SQL = f"""
WITH {_STAR_CTES}
SELECT craftsman_id, product_type, CAST(count(*) AS BIGINT) AS count_product FROM star GROUP BY 1, 2
"""

CRAFTSMAN_COUNTS_SQL = f"""
WITH {_STAR_CTES}
SELECT craftsman_id, CAST(count(*) AS BIGINT) AS count_craftsman FROM star GROUP BY 1
"""


def _top_sql(item, value_name, count_name):
    return f"""
WITH {_STAR_CTES},
counted AS (SELECT source_id, customer_id, report_period, {item} AS v, count(*) AS n
            FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id, customer_id, report_period
                                        ORDER BY n DESC, v) AS rn FROM counted)
SELECT source_id, customer_id, report_period, v AS {value_name}, CAST(n AS BIGINT) AS {count_name}
FROM ranked WHERE rn = 1
"""


TOP_CATEGORY_SQL = _top_sql("product_type", "top_product_category", "category_orders")
TOP_CRAFTSMAN_SQL = _top_sql("craftsman_id", "top_craftsman", "craftsman_orders")

_REPORT_MEASURES = f"""
       CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
       CAST(round(CAST(sum(product_price) AS DECIMAL(20,0)) * 0.1, 0) AS BIGINT) AS platform_money,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(((200 * sum(product_price) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(round(quantile_cont(diff_order_date, 0.5), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       {_STATUS_AGGS}"""

CUSTOMER_REPORT_SQL = f"""
WITH {_STAR_CTES},
m AS (SELECT source_id, customer_id, report_period, min(customer_name) AS customer_name,
             min(customer_address) AS customer_address, min(customer_birthday) AS customer_birthday,
             min(customer_email) AS customer_email, {_REPORT_MEASURES}
      FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3),
tc AS ({TOP_CATEGORY_SQL.replace('WITH ' + _STAR_CTES + ',', 'WITH')}),
tm AS ({TOP_CRAFTSMAN_SQL.replace('WITH ' + _STAR_CTES + ',', 'WITH')})
SELECT m.customer_id, customer_name, customer_address, customer_birthday, customer_email, customer_money,
       platform_money, count_order, avg_price_order, median_time_order_completed, tc.top_product_category,
       tm.top_craftsman, count_order_created, count_order_in_progress, count_order_delivery, count_order_done,
       count_order_not_done, m.report_period, m.source_id
FROM m JOIN tc USING (source_id, customer_id, report_period) JOIN tm USING (source_id, customer_id, report_period)
"""

CUSTOMER_REPORT_AS_WRITTEN_SQL = f"""
WITH {_STAR_CTES},
g AS (SELECT source_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
             craftsman_id, report_period, {_REPORT_MEASURES}
      FROM star GROUP BY source_id, customer_id, customer_name, customer_address, customer_birthday,
                         customer_email, craftsman_id, report_period),
cc AS (SELECT craftsman_id, product_type, count(*) AS count_product FROM star GROUP BY 1, 2),
ranked AS (SELECT g.*, cc.product_type,
                  rank() OVER (PARTITION BY g.customer_id ORDER BY cc.count_product DESC) AS rk
           FROM g JOIN cc ON g.craftsman_id = cc.craftsman_id)
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, customer_money,
       platform_money, count_order, avg_price_order, median_time_order_completed,
       product_type AS top_product_category, craftsman_id AS top_craftsman, count_order_created,
       count_order_in_progress, count_order_delivery, count_order_done, count_order_not_done, report_period,
       source_id
FROM ranked WHERE rk = 1
"""

REPORT_QUARANTINE_SQL = f"""
WITH {_STAR_CTES},
r AS ({CUSTOMER_REPORT_SQL.replace('WITH ' + _STAR_CTES + ',', 'WITH')})
SELECT source_id, customer_id, report_period,
       concat_ws(',', CASE WHEN customer_name IS NULL THEN 'customer_name' END,
                      CASE WHEN customer_address IS NULL THEN 'customer_address' END,
                      CASE WHEN customer_birthday IS NULL THEN 'customer_birthday' END) AS null_columns,
       count_order AS orders
FROM r WHERE customer_name IS NULL OR customer_address IS NULL OR customer_birthday IS NULL
UNION ALL
SELECT source_id, customer_id, NULL, 'order_created_date', CAST(count(*) AS BIGINT)
FROM star WHERE order_created_date IS NULL GROUP BY 1, 2
"""

CRAFTSMAN_REPORT_SQL = f"""
WITH {_STAGED},
star AS (SELECT *, CAST(order_completion_date - order_created_date AS INTEGER) AS diff_order_date,
                strftime(order_created_date, '%Y-%m') AS report_period FROM staged
         WHERE order_created_date IS NOT NULL),
m AS (SELECT source_id, craftsman_id, report_period, min(craftsman_name) AS craftsman_name,
             min(craftsman_address) AS craftsman_address, min(craftsman_birthday) AS craftsman_birthday,
             min(craftsman_email) AS craftsman_email,
             CAST(sum(product_price) AS DECIMAL(15,2)) AS craftsman_money,
             CAST(round(CAST(sum(product_price) AS DECIMAL(20,0)) * 0.1, 0) AS BIGINT) AS platform_money,
             CAST(count(*) AS BIGINT) AS count_order,
             CAST(((200 * sum(product_price) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(10,2)) AS avg_price_order,
             CAST(round(quantile_cont(diff_order_date, 0.5), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
             {_STATUS_AGGS}
      FROM star GROUP BY 1, 2, 3),
tc AS (SELECT source_id, craftsman_id, report_period, v AS top_product_category FROM (
         SELECT *, row_number() OVER (PARTITION BY source_id, craftsman_id, report_period ORDER BY n DESC, v) AS rn
         FROM (SELECT source_id, craftsman_id, report_period, product_type AS v, count(*) AS n FROM star
               GROUP BY 1, 2, 3, 4)) WHERE rn = 1),
tu AS (SELECT source_id, craftsman_id, report_period, v AS top_customer FROM (
         SELECT *, row_number() OVER (PARTITION BY source_id, craftsman_id, report_period ORDER BY n DESC, v) AS rn
         FROM (SELECT source_id, craftsman_id, report_period, customer_id AS v, count(*) AS n FROM star
               GROUP BY 1, 2, 3, 4)) WHERE rn = 1)
SELECT * FROM m JOIN tc USING (source_id, craftsman_id, report_period) JOIN tu USING (source_id, craftsman_id, report_period)
"""

MONTHLY_PLATFORM_REVENUE_SQL = f"""
WITH {_STAR_CTES},
r AS ({CUSTOMER_REPORT_SQL.replace('WITH ' + _STAR_CTES + ',', 'WITH')})
SELECT report_period, source_id, CAST(count(*) AS BIGINT) AS customers, CAST(sum(count_order) AS BIGINT) AS orders,
       CAST(sum(customer_money) AS DECIMAL(25,2)) AS customer_money,
       CAST(sum(platform_money) AS BIGINT) AS platform_money,
       CAST(sum(count_order_done) AS BIGINT) AS done_orders,
       CAST(sum(count_order_not_done) AS BIGINT) AS not_done_orders
FROM r GROUP BY 1, 2
"""


AUDITED_LOAD_SQL = f"""
WITH {_STAGED},
bad AS (SELECT * FROM ({CHECK_UNIQUE_SQL.replace('WITH ' + _STAGED, '')})),
delivered AS (SELECT '1' AS source_id, order_id FROM craft_market_wide UNION SELECT '2', order_id FROM craft_market_orders_customers
              UNION SELECT '3', order_id FROM craft_market_orders UNION SELECT '4', order_id FROM craft_products_orders),
outcome AS (SELECT DISTINCT source_id, order_id, CASE
    WHEN EXISTS (SELECT 1 FROM bad b WHERE b.source_id = s.source_id AND (b.table_name, b.ext_id) IN (
        ('d_customer', s.customer_id), ('d_craftsman', s.craftsman_id), ('d_product', s.product_id), ('f_order', s.order_id)))
        THEN 'conflicting'
    WHEN order_created_date IS NULL THEN 'undated'
    WHEN customer_name IS NULL OR customer_address IS NULL OR customer_birthday IS NULL THEN 'held' ELSE 'reported' END AS outcome
    FROM staged s)
SELECT d.source_id, count(*) AS delivered_orders, count(*) FILTER (outcome IS NULL) AS rejected_orders,
       count(*) FILTER (outcome = 'conflicting') AS conflicting_orders, count(*) FILTER (outcome = 'undated') AS undated_orders,
       count(*) FILTER (outcome = 'held') AS held_orders, count(*) FILTER (outcome = 'reported') AS reported_orders
FROM delivered d LEFT JOIN outcome o USING (source_id, order_id) GROUP BY 1
"""

CUSTOMER_LIFETIME_SQL = f"""
WITH {_STAR_CTES}
SELECT source_id, customer_id, min(report_period) AS first_period, max(report_period) AS latest_period,
       count(DISTINCT report_period) AS months_active, CAST(sum(product_price) AS DECIMAL(25,2)) AS customer_money
FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_STAR_CTES},
r AS (SELECT source_id, customer_id, date_trunc('month', order_created_date) AS month, sum(product_price) AS money
      FROM star WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3),
f AS (SELECT *, min(month) OVER (PARTITION BY source_id, customer_id) AS first FROM r),
size AS (SELECT source_id, first, count(DISTINCT customer_id) AS cohort_customers FROM f GROUP BY 1, 2)
SELECT source_id, strftime(first, '%Y-%m') AS first_period, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       cohort_customers, count(*) AS customers, CAST(sum(money) AS DECIMAL(25,2)) AS customer_money
FROM f JOIN size USING (source_id, first) GROUP BY source_id, first, month, cohort_customers
"""


# -- jobs over a written warehouse ------------------------------------------
LOAD_TS = dt.datetime(2025, 1, 2, 12, 0, 0)  # load time of the one-load jobs below


def load_all(spark: SparkSession, root: str, run_ts=LOAD_TS, store_root: str | None = None):
    """Load all sources once into a new warehouse (dimensions, then fact); returns it."""
    from atelier.plans.pipeline import load
    from atelier.plans.warehouse import Warehouse
    from atelier.session import scratch_root
    wh = Warehouse(spark, store_root or scratch_root(spark, "warehouse"))
    load(wh, read_sources(spark, root), run_ts)
    return wh


def dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage and load the three dimensions; one row per written member with its surrogate id."""
    from atelier.plans.pipeline import stage_once
    from atelier.plans.warehouse import Warehouse, load_dimensions
    from atelier.schemas import DIMENSIONS
    from atelier.session import scratch_root
    wh = Warehouse(spark, scratch_root(spark, "warehouse"))
    load_dimensions(wh, stage_once(read_sources(spark, root)), dt.datetime(2025, 1, 1, 12, 0, 0))
    parts = []
    for dim, (table, id_col, _, _) in DIMENSIONS.items():
        ext = id_col.replace("_id", "_ext_id")
        parts.append(wh.table(table).select(F.lit(dim).alias("dimension"), "source_id", F.col(ext).alias("ext_id"),
                                            F.col(id_col).alias("surrogate_id"), "load_dttm"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Load dimensions and then the order fact; the fact table as written."""
    return load_all(spark, root, dt.datetime(2025, 1, 1, 12, 0, 0)).table("f_order")


def mart_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Load everything once and build the mart from an empty state (one refresh)."""
    from atelier.plans import refresh as refreshing
    wh = load_all(spark, root)
    refreshing.refresh(wh, LOAD_TS, AS_OF)
    return wh.table("customer_report_datamart")


def audited_load(spark: SparkSession, root: str) -> DataFrame:
    """Load everything once, setting bad rows aside; orders of each source by what became of them."""
    from atelier.plans.audited import OUTCOMES, audit_table, audited_batch, load_summary
    from atelier.plans.warehouse import Warehouse
    from atelier.session import scratch_root
    wh = Warehouse(spark, scratch_root(spark, "audited"))
    audited_batch(wh, read_sources(spark, root), LOAD_TS, AS_OF)
    return load_summary(audit_table(wh, OUTCOMES, LOAD_TS))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Money and order totals of the star against the rebuilt mart and its quarantine, per source."""
    from atelier.plans import refresh as refreshing
    wh = load_all(spark, root)
    refreshing.refresh(wh, LOAD_TS, AS_OF)
    return refreshing.reconcile(wh, AS_OF)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns of the loaded warehouse and of the customer report."""
    from atelier.plans import refresh as refreshing
    wh = load_all(spark, root, dt.datetime(2025, 1, 1, 12, 0, 0))
    return refreshing.required_column_violations(wh, AS_OF)


# -- streaming jobs ------------------------------------------------------------
# Each keeps its tables and progress below ``store_root`` and goes on from there when called again; by
# default it starts anew below the shared checkpoint folder.
def _stream_store(spark: SparkSession, purpose: str, store_root: str | None):
    from atelier.plans.warehouse import Warehouse
    from atelier.session import scratch_root
    root = store_root or scratch_root(spark, purpose)
    return Warehouse(spark, root), f"{root}/_stream_checkpoint"


def stream_staging(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stage the order tables as streams; the staged rows written once all have arrived."""
    from atelier.streaming import feeds
    wh, ckpt = _stream_store(spark, "stream-staging", store_root)
    feeds.run(feeds.staged_stream(spark, root), feeds.append_staged(wh), ckpt)
    return feeds.staged_table(wh)


def stream_fact_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Maintain dimensions and the order fact from streamed orders; the final fact table."""
    from atelier.streaming import feeds
    wh, ckpt = _stream_store(spark, "stream-fact", store_root)
    feeds.run(feeds.staged_stream(spark, root, distinct=False), feeds.upsert_fact(wh), ckpt)
    return wh.table("f_order")


def stream_customer_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep the report mart current as orders stream in; the final mart."""
    from atelier.streaming import feeds
    wh, ckpt = _stream_store(spark, "stream-report", store_root)
    feeds.run(feeds.staged_stream(spark, root, distinct=False), feeds.refresh_report(wh, AS_OF), ckpt)
    return wh.table("customer_report_datamart")


def stream_status_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Running staged-order counts per source and status, after all rows have arrived."""
    from atelier.streaming import feeds
    wh, ckpt = _stream_store(spark, "stream-status", store_root)
    feeds.run(feeds.status_counts_stream(feeds.staged_stream(spark, root)), feeds.count_statuses(wh), ckpt,
              output_mode="complete")
    return feeds.status_table(wh)

_REPORT = f"r AS ({CUSTOMER_REPORT_SQL.replace('WITH ' + _STAR_CTES + ',', 'WITH')})"

MART_RECONCILIATION_SQL = f"""
WITH {_STAR_CTES}, {_REPORT},
s AS (SELECT source_id, CAST(sum(product_price) AS DECIMAL(25,2)) AS star_money, CAST(count(*) AS BIGINT) AS star_orders
      FROM star WHERE order_created_date IS NOT NULL GROUP BY 1),
m AS (SELECT source_id, CAST(sum(customer_money) AS DECIMAL(25,2)) AS mart_money,
             CAST(sum(count_order) AS BIGINT) AS mart_orders,
             CAST(count(*) FILTER (WHERE count_order_done + count_order_not_done <> count_order) AS BIGINT)
               AS bad_status_rows
      FROM r WHERE customer_name IS NOT NULL AND customer_address IS NOT NULL AND customer_birthday IS NOT NULL
      GROUP BY 1),
h AS (SELECT source_id, CAST(sum(customer_money) AS DECIMAL(25,2)) AS held_money,
             CAST(sum(count_order) AS BIGINT) AS held_orders
      FROM r WHERE customer_name IS NULL OR customer_address IS NULL OR customer_birthday IS NULL GROUP BY 1)
SELECT s.source_id, star_money, coalesce(mart_money, 0) AS mart_money, coalesce(held_money, 0) AS held_money,
       star_orders, coalesce(mart_orders, 0) AS mart_orders, coalesce(held_orders, 0) AS held_orders,
       coalesce(bad_status_rows, 0) AS bad_status_rows
FROM s LEFT JOIN m USING (source_id) LEFT JOIN h USING (source_id)
"""

_REQUIRED_REPORT = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
                    "customer_money", "platform_money", "count_order", "avg_price_order", "top_product_category",
                    "top_craftsman", "count_order_created", "count_order_in_progress", "count_order_delivery",
                    "count_order_done", "count_order_not_done", "report_period", "source_id"]


def _nulls(table, key, source, cols, period="NULL"):
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, source_id, {key} AS ext_id, {period} AS report_period, '{c}' AS column_name "
        f"FROM {source} WHERE {c} IS NULL" for c in cols)


CHECK_NOT_NULL_SQL = f"""
WITH {_STAR_CTES}, {_REPORT},
dc AS (SELECT DISTINCT {_C}, source_id FROM staged),
dp AS (SELECT DISTINCT {_P}, source_id FROM staged),
du AS (SELECT DISTINCT {_U}, source_id FROM staged),
fo AS (SELECT DISTINCT {_O}, product_id, craftsman_id, customer_id, source_id FROM staged)
{_nulls('d_craftsman', 'craftsman_id', 'dc', ['craftsman_id', 'craftsman_name', 'craftsman_address',
                                               'craftsman_birthday', 'craftsman_email', 'source_id'])}
UNION ALL {_nulls('d_product', 'product_id', 'dp', ['product_id', 'product_name', 'product_description',
                                                     'product_type', 'product_price', 'source_id'])}
UNION ALL {_nulls('d_customer', 'customer_id', 'du', ['customer_id', 'customer_email', 'source_id'])}
UNION ALL {_nulls('f_order', 'order_id', 'fo', ['order_id', 'product_id', 'craftsman_id', 'customer_id',
                                                 'order_status', 'source_id'])}
UNION ALL {_nulls('customer_report_datamart', 'customer_id', 'r', _REQUIRED_REPORT, 'report_period')}
"""
