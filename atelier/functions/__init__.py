"""Column expressions shared by the jobs; all are Spark built-ins, so they stay in codegen."""

from atelier.functions.dates import age_years, day_diff, report_period
from atelier.functions.money import commission, mean_price, median_days_rounded, spend
from atelier.functions.status import (DONE, IN_PROGRESS, KNOWN_STATUSES, is_created, is_delivery,
                                      is_done, is_in_progress, is_not_done)

__all__ = [
    "age_years", "day_diff", "report_period", "commission", "mean_price", "median_days_rounded",
    "spend", "DONE", "IN_PROGRESS", "KNOWN_STATUSES", "is_created", "is_delivery", "is_done",
    "is_in_progress", "is_not_done",
]
