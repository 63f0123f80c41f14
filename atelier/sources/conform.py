"""Conform the four source systems into the staged order feed.

Every system numbers its own orders and members, so each staged row carries a
``source_id`` tag and ids are only meaningful together with it.  Values pass
through unchanged: no trimming, case folding or status mapping happens here.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.schemas import (CRAFTSMAN_COLS, CUSTOMER_COLS, FACT_STAGING_COLS, ORDER_COLS, ORDER_TABLES,
                             PRODUCT_COLS, SOURCE_SCHEMAS, STAGED_COLS)
from atelier.sources.tables import SourceTables

_BODY = ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + CUSTOMER_COLS


def _tag(df: DataFrame, source_id: str) -> DataFrame:
    return df.select(*[c for c in _BODY if c in df.columns], F.lit(source_id).alias("source_id"))


def from_wide(wide: DataFrame) -> DataFrame:
    """Source 1: one denormalized row per order already holds all 19 columns."""
    return _tag(wide, "1")


def from_split(orders_customers: DataFrame, masters_products: DataFrame) -> DataFrame:
    """Source 2: orders with their customers, joined to the maker's product listing
    on (product_id, craftsman_id); orders without a listing drop out."""
    return _tag(orders_customers.join(masters_products, ["product_id", "craftsman_id"], "inner"), "2")


def from_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 3: orders carrying product columns, joined to craftsmen and customers by id."""
    return _tag(orders.join(craftsmen, "craftsman_id", "inner").join(customers, "customer_id", "inner"), "3")


def from_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 4: orders carrying craftsman and product columns, joined to customers by id."""
    return _tag(products_orders.join(customers, "customer_id", "inner"), "4")


def stage(src: SourceTables) -> DataFrame:
    """The staged feed: all four systems, each distinct row once.

    Distinct input rows give distinct joined rows, because a joined row carries
    every column of the rows it was built from.  So repeats are removed from each
    input before the joins, on narrow rows, and the wide joined feed needs no
    extra shuffle.  ``craft_market_orders`` is unique by its ``order_id`` and needs
    no pass.  The result equals the distinct union of the four conformed sources.
    """
    parts = [
        from_wide(src.craft_market_wide.distinct()),
        from_split(src.craft_market_orders_customers.distinct(), src.craft_market_masters_products.distinct()),
        from_normalized(src.craft_market_orders, src.craft_market_craftsmans.distinct(),
                        src.craft_market_customers.distinct()),
        from_external(src.craft_products_orders.distinct(), src.ext_customers.distinct()),
    ]
    return reduce(DataFrame.unionByName, parts).select(*STAGED_COLS)


def staged_columns(src: SourceTables, columns) -> DataFrame:
    """The distinct values of some columns of the staged feed, as ``stage(src).select(*columns).distinct()`` has them.

    Only these columns and the join keys are read, joined and shuffled, and repeats are removed once, at the end.
    """
    needed = {*columns, "product_id", "craftsman_id", "customer_id"}

    def narrowed(name, df):
        rows = df.select(*[c for c in df.columns if c in needed])
        return rows if name in ORDER_TABLES else rows.distinct()

    s = src.map(narrowed)
    parts = [
        from_wide(s.craft_market_wide),
        from_split(s.craft_market_orders_customers, s.craft_market_masters_products),
        from_normalized(s.craft_market_orders, s.craft_market_craftsmans, s.craft_market_customers),
        from_external(s.craft_products_orders, s.ext_customers),
    ]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts]).distinct()


def stage_sources(spark, root: str) -> DataFrame:
    from atelier.sources.tables import read_sources
    return stage(read_sources(spark, root))


def fact_rows(staged: DataFrame) -> DataFrame:
    """Narrow staged rows to the order fact columns; repeats after narrowing stay."""
    return staged.select(*FACT_STAGING_COLS)


def members(staged: DataFrame, dimension: str) -> DataFrame:
    """Distinct member rows of one dimension ('customer', 'craftsman' or 'product')."""
    cols = {"customer": CUSTOMER_COLS, "craftsman": CRAFTSMAN_COLS, "product": PRODUCT_COLS}[dimension]
    return staged.select(*cols, "source_id").distinct()


def staging_rejects(src: SourceTables) -> DataFrame:
    """Order rows of sources 2-4 that find no join partner, with the reason.

    Counted as often as they occur.  A NULL join key never matches.  A source-3
    order missing both partners is reported once, as 'no_craftsman'.
    """
    makers = src.craft_market_masters_products.select("product_id", "craftsman_id").distinct()
    s2 = (src.craft_market_orders_customers.join(makers, ["product_id", "craftsman_id"], "left_anti")
          .select(F.lit("2").alias("source_id"), "order_id", F.lit("no_maker").alias("reason")))
    o3 = src.craft_market_orders
    craftsmen = src.craft_market_craftsmans.select("craftsman_id").distinct()
    customers3 = src.craft_market_customers.select("customer_id").distinct()
    s3a = (o3.join(craftsmen, "craftsman_id", "left_anti")
           .select(F.lit("3").alias("source_id"), "order_id", F.lit("no_craftsman").alias("reason")))
    s3b = (o3.join(craftsmen, "craftsman_id", "left_semi").join(customers3, "customer_id", "left_anti")
           .select(F.lit("3").alias("source_id"), "order_id", F.lit("no_customer").alias("reason")))
    customers4 = src.ext_customers.select("customer_id").distinct()
    s4 = (src.craft_products_orders.join(customers4, "customer_id", "left_anti")
          .select(F.lit("4").alias("source_id"), "order_id", F.lit("no_customer").alias("reason")))
    return s2.unionByName(s3a).unionByName(s3b).unionByName(s4)


def repeated_rows(src: SourceTables) -> DataFrame:
    """Per source table, each distinct row that occurs twice or more, with its count."""
    parts = []
    for name, df in src.items():
        cols = SOURCE_SCHEMAS[name].fieldNames()
        parts.append(df.groupBy(*cols).count().filter(F.col("count") >= 2)
                     .select(F.lit(name).alias("table_name"),
                             F.col(cols[0]).cast("long").alias("first_column_value"),
                             F.col("count").alias("copies")))
    return reduce(DataFrame.unionByName, parts)
