"""Small source snapshots built in the tests.  Names, addresses and emails are made up for the tests."""

import datetime as dt

from atelier.schemas import SOURCE_SCHEMAS
from atelier.sources.tables import SourceTables

D = dt.date


def craftsman(cid):
    return (cid, f"Craftsman {cid}", f"{cid} Workshop Lane", D(1980, 1, cid % 28 + 1), f"m{cid}@example.com")


def customer(cid, name=None, address=None):
    return (cid, name or f"Customer {cid}", address or f"{cid} Main Street", D(1990, 5, cid % 28 + 1),
            f"c{cid}@example.com")


PRODUCTS = {100: ("clothes", 105), 101: ("toys", 200), 102: ("clothes", 50), 103: ("decor", 25)}


def product(pid):
    ptype, price = PRODUCTS[pid]
    return (pid, f"Product {pid}", f"Description of {pid}", ptype, price)


def order(oid, created, completed, status):
    return (oid, created, completed, status)


def sources(spark, wide_orders, split_orders=(), customers=None):
    """Sources 1 and 2 from (order, customer, craftsman, product) tuples; other tables empty."""
    customers = customers or {}
    wide = [order(*o) + craftsman(m) + product(p) + customer(c, *customers.get(c, ())) for o, c, m, p in wide_orders]
    oc = [order(*o) + (p, m) + customer(c) for o, c, m, p in split_orders]
    mp = sorted({craftsman(m) + product(p) for _, _, m, p in split_orders})
    rows = {name: [] for name in SOURCE_SCHEMAS}
    rows.update({"craft_market_wide": wide, "craft_market_orders_customers": oc, "craft_market_masters_products": mp})
    return SourceTables(**{n: spark.createDataFrame(r, SOURCE_SCHEMAS[n]) for n, r in rows.items()})


# The six orders of the worked example: (order, created, completed, status), customer, craftsman, product.
BATCH1_WIDE = [
    ((1, D(2023, 1, 5), D(2023, 1, 6), "done"), 1, 10, 100),
    ((2, D(2023, 1, 10), D(2023, 1, 14), "done"), 1, 10, 102),
    ((3, D(2023, 1, 20), None, "in progress"), 1, 11, 101),
    ((4, D(2023, 2, 1), None, "created"), 1, 11, 100),
    ((5, D(2023, 1, 7), None, "in-progress"), 2, 10, 101),
]
BATCH1_SPLIT = [((6, D(2023, 1, 9), None, "delivery"), 1, 11, 103)]
BATCH2_WIDE = [r if r[0][0] != 3 else ((3, D(2023, 1, 20), D(2023, 1, 30), "done"), 1, 11, 101)
               for r in BATCH1_WIDE] + [((7, D(2023, 3, 1), None, "created"), 2, 11, 102)]
