"""Customers matched to people, against a plain search over all pairs."""

import datetime as dt
import random

from atelier.operators.matching import match_customers

SCHEMA = "source_id string, customer_id long, customer_name string, customer_birthday date, customer_email string"
BORN = dt.date(1980, 1, 1)


def _expected(rows):
    """The person of each customer and their number of customers, by merging linked groups one by one."""
    def marks(row):
        name, email = ((row[i] or "").strip(" ").lower() for i in (2, 4))
        return {m for m in (("email", email), (name, row[3])) if all(m)}

    groups = []
    for row in rows:
        customers, shared = {row[:2]}, marks(row)
        for group in [g for g in groups if g[0] & customers or g[1] & shared]:
            groups.remove(group)
            customers, shared = customers | group[0], shared | group[1]
        groups.append((customers, shared))
    return {(*c, *min(g), len(g)) for g, _ in groups for c in g}


def _matched(spark, rows):
    found = [tuple(r) for r in match_customers(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_links_carry_over_and_empty_values_link_nobody(spark):
    rows = [("1", 1, "Ann", BORN, " A@x.test "), ("2", 7, "Bea", BORN, "a@X.test"), ("3", 2, " bea", BORN, None), ("4", 9, None, BORN, ""),
            ("4", 8, None, BORN, " "), ("1", 5, "Bea", None, None), ("1", 5, "Cy", BORN, "c@x.test"), ("1", 5, "Cy", BORN, "c@x.test")]
    assert _matched(spark, rows) == _expected(rows) == {
        ("1", 1, "1", 1, 3), ("2", 7, "1", 1, 3), ("3", 2, "1", 1, 3), ("4", 9, "4", 9, 1), ("4", 8, "4", 8, 1), ("1", 5, "1", 5, 1)}
    assert _matched(spark, []) == set()


def test_long_chains_and_crowded_values(spark):
    pick = random.Random(3)
    # made-up chain: each customer shares an email with the next or, every second time, a name and birthday
    order = list(range(60))
    pick.shuffle(order)
    rows = [("2", c, f"n{(i + 1) // 2}", BORN, f"e{i // 2}@x.test") for i, c in enumerate(order)]
    rows += [("3", c, f"m{pick.randrange(300)}", BORN, "crowd@x.test" if c % 3 == 0 else f"f{pick.randrange(200)}@x.test") for c in range(150)]
    assert _matched(spark, rows) == _expected(rows)
