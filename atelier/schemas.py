"""Declared schemas of the sources, the staged feed, the warehouse and the mart.

Source systems ship no DDL, so the source schemas are the column groups every
source table is built from.  Reading with these schemas (instead of inferring)
keeps every job's plan stable and lets a schema drift fail before staging.
"""

from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DateType()
_TS = T.TimestampNTZType()


def _fields(spec):
    return [T.StructField(name, dtype, True) for name, dtype in spec]


# Column groups shared by the source tables.
ORDER = _fields([("order_id", _L), ("order_created_date", _D),
                 ("order_completion_date", _D), ("order_status", _S)])
CRAFTSMAN = _fields([("craftsman_id", _L), ("craftsman_name", _S), ("craftsman_address", _S),
                     ("craftsman_birthday", _D), ("craftsman_email", _S)])
PRODUCT = _fields([("product_id", _L), ("product_name", _S), ("product_description", _S),
                   ("product_type", _S), ("product_price", _L)])
CUSTOMER = _fields([("customer_id", _L), ("customer_name", _S), ("customer_address", _S),
                    ("customer_birthday", _D), ("customer_email", _S)])

ORDER_COLS = [f.name for f in ORDER]
CRAFTSMAN_COLS = [f.name for f in CRAFTSMAN]
PRODUCT_COLS = [f.name for f in PRODUCT]
CUSTOMER_COLS = [f.name for f in CUSTOMER]


def _id(name):
    return T.StructField(name, _L, True)


# The eight source tables, their system and their columns in order.
SOURCE_SCHEMAS = {
    "craft_market_wide": T.StructType(ORDER + CRAFTSMAN + PRODUCT + CUSTOMER),
    "craft_market_orders_customers": T.StructType(ORDER + [_id("product_id"), _id("craftsman_id")] + CUSTOMER),
    "craft_market_masters_products": T.StructType(CRAFTSMAN + PRODUCT),
    "craft_market_orders": T.StructType(ORDER + PRODUCT + [_id("craftsman_id"), _id("customer_id")]),
    "craft_market_craftsmans": T.StructType(CRAFTSMAN),
    "craft_market_customers": T.StructType(CUSTOMER),
    "craft_products_orders": T.StructType(ORDER + CRAFTSMAN + PRODUCT + [_id("customer_id")]),
    "ext_customers": T.StructType(CUSTOMER),
}

SOURCE_SYSTEM = {
    "craft_market_wide": "1",
    "craft_market_orders_customers": "2",
    "craft_market_masters_products": "2",
    "craft_market_orders": "3",
    "craft_market_craftsmans": "3",
    "craft_market_customers": "3",
    "craft_products_orders": "4",
    "ext_customers": "4",
}

# Tables whose rows are orders (the rest list members).
ORDER_TABLES = ["craft_market_wide", "craft_market_orders_customers",
                "craft_market_orders", "craft_products_orders"]

STAGED_COLS = ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + CUSTOMER_COLS + ["source_id"]
STAGED = T.StructType(ORDER + CRAFTSMAN + PRODUCT + CUSTOMER + [T.StructField("source_id", _S, True)])

FACT_STAGING_COLS = ORDER_COLS + ["product_id", "craftsman_id", "customer_id", "source_id"]

# Warehouse.
D_CRAFTSMAN = T.StructType([
    _id("craftsman_id"), _id("craftsman_ext_id"), T.StructField("craftsman_name", _S),
    T.StructField("craftsman_address", _S), T.StructField("craftsman_birthday", _D),
    T.StructField("craftsman_email", _S), T.StructField("load_dttm", _TS), T.StructField("source_id", _S)])
D_CUSTOMER = T.StructType([
    _id("customer_id"), _id("customer_ext_id"), T.StructField("customer_name", _S),
    T.StructField("customer_address", _S), T.StructField("customer_birthday", _D),
    T.StructField("customer_email", _S), T.StructField("load_dttm", _TS), T.StructField("source_id", _S)])
D_PRODUCT = T.StructType([
    _id("product_id"), _id("product_ext_id"), T.StructField("product_name", _S),
    T.StructField("product_description", _S), T.StructField("product_type", _S),
    T.StructField("product_price", _L), T.StructField("load_dttm", _TS), T.StructField("source_id", _S)])
F_ORDER = T.StructType([
    _id("id"), _id("order_id"), _id("product_id"), _id("craftsman_id"), _id("customer_id"),
    T.StructField("order_created_date", _D), T.StructField("order_completion_date", _D),
    T.StructField("order_status", _S), T.StructField("load_dttm", _TS), T.StructField("source_id", _S)])

# A product's prices over time.  A price holds from first_date to last_date, both included; NULL leaves a side open.
D_PRODUCT_PRICE = T.StructType([
    _id("price_id"), T.StructField("source_id", _S), _id("product_id"), _id("product_price"),
    T.StructField("first_date", _D), T.StructField("last_date", _D), T.StructField("noted_date", _D)])

# The platform's monthly earnings as booked; rows are only ever added.
LEDGER = T.StructType([
    T.StructField("posting_date", _D), T.StructField("source_id", _S), T.StructField("report_period", _S),
    T.StructField("kind", _S), _id("platform_money")])

# Report columns shared by the mart and every report-shaped result, in order.
REPORT = T.StructType([
    _id("customer_id"), T.StructField("customer_name", _S), T.StructField("customer_address", _S),
    T.StructField("customer_birthday", _D), T.StructField("customer_email", _S),
    T.StructField("customer_money", T.DecimalType(15, 2)), T.StructField("platform_money", _L),
    T.StructField("count_order", _L), T.StructField("avg_price_order", T.DecimalType(10, 2)),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1)),
    T.StructField("top_product_category", _S), T.StructField("top_craftsman", _L),
    T.StructField("count_order_created", _L), T.StructField("count_order_in_progress", _L),
    T.StructField("count_order_delivery", _L), T.StructField("count_order_done", _L),
    T.StructField("count_order_not_done", _L), T.StructField("report_period", _S),
    T.StructField("source_id", _S)])
REPORT_COLS = [f.name for f in REPORT]
REPORT_KEY = ["source_id", "customer_id", "report_period"]

MART = T.StructType([_id("id")] + REPORT.fields)
LOAD_LOG = T.StructType([_id("id"), T.StructField("load_dttm", _TS)])
QUARANTINE = T.StructType([
    T.StructField("source_id", _S), _id("customer_id"), T.StructField("report_period", _S),
    T.StructField("null_columns", _S), _id("orders")])

# Required (NOT NULL) columns of each warehouse table.
REQUIRED = {
    "d_craftsman": [f.name for f in D_CRAFTSMAN],
    "d_product": [f.name for f in D_PRODUCT],
    "d_customer": [c for c in (f.name for f in D_CUSTOMER)
                   if c not in ("customer_name", "customer_address", "customer_birthday")],
    "f_order": [c for c in (f.name for f in F_ORDER)
                if c not in ("order_created_date", "order_completion_date")],
    "customer_report_datamart": [c for c in (f.name for f in MART)
                                 if c != "median_time_order_completed"],
}

# Members of each dimension: source column prefix, attribute columns, warehouse schema.
DIMENSIONS = {
    "craftsman": ("d_craftsman", "craftsman_id", CRAFTSMAN_COLS[1:], D_CRAFTSMAN),
    "product": ("d_product", "product_id", PRODUCT_COLS[1:], D_PRODUCT),
    "customer": ("d_customer", "customer_id", CUSTOMER_COLS[1:], D_CUSTOMER),
}
