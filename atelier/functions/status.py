"""Order status predicates.  Statuses compare exactly: case and blanks matter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values the report counts by name; anything else only counts as not done.
CREATED = "created"
IN_PROGRESS = ("in progress", "in-progress")
DELIVERY = "delivery"
DONE = "done"
CANCELLED = "cancelled"
KNOWN_STATUSES = (CREATED, "in progress", "in-progress", DELIVERY, DONE, CANCELLED)


def _s(status):
    return F.col(status) if isinstance(status, str) else status


def is_created(status="order_status") -> Column:
    return _s(status) == CREATED


def is_in_progress(status="order_status") -> Column:
    return _s(status).isin(*IN_PROGRESS)


def is_delivery(status="order_status") -> Column:
    return _s(status) == DELIVERY


def is_done(status="order_status") -> Column:
    return _s(status) == DONE


def is_not_done(status="order_status") -> Column:
    """Every status except exactly 'done'; a NULL status counts as not done."""
    return ~F.coalesce(_s(status) == DONE, F.lit(False))
