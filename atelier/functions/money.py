"""Money measures of the report, in exact integer and decimal arithmetic.

Prices are whole currency units.  Averages and commissions are rounded half
away from zero, as a decimal column would store them; doubles never enter.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMISSION_RATE = Decimal("0.1")  # platform share of what customers spend
_MAX_MEAN_CENTS = 10 ** 10  # decimal(10,2) holds means below 100,000,000


def spend(total) -> Column:
    """Total spend as decimal(15,2); an overflow fails the job."""
    return total.cast("decimal(15,2)")


def commission(total) -> Column:
    """10% of the total, rounded once, half away from zero, to whole units (25 -> 3)."""
    return F.round(total.cast("decimal(20,0)") * F.lit(COMMISSION_RATE), 0).cast("long")


def mean_price(total, count) -> Column:
    """total / count rounded half away from zero to cents, as decimal(10,2).

    Computed on integers (cents = (200 * |total| + count) div (2 * count)), so the
    result is exact for any count; a mean of 100,000,000 or more raises.
    """
    num = F.abs(total).cast("decimal(38,0)") * 200 + count
    den = (count * 2).cast("decimal(38,0)")
    cents = ((num - F.pmod(num, den)) / den).cast("long") * F.when(total < 0, -1).otherwise(1)
    checked = F.when(F.abs(cents) >= _MAX_MEAN_CENTS,
                     F.raise_error(F.lit("avg_price_order does not fit decimal(10,2)"))).otherwise(cents)
    return (checked.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def median_days_rounded(median) -> Column:
    """A median number of days rounded half up to one decimal, as decimal(10,1)."""
    return F.round(median, 1).cast("decimal(10,1)")
