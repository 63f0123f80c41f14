"""Date arithmetic of the report: customer age, completion days and the month label."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def age_years(birthday, as_of) -> Column:
    """Completed years from ``birthday`` to ``as_of``.

    The birthday counts as reached once (month, day) of ``as_of`` is not before
    that of the birthday, so someone born on 29 February turns a year older on
    1 March in non-leap years.  NULL when the birthday is NULL.
    """
    b = _col(birthday)
    a = F.lit(as_of).cast("date") if isinstance(as_of, (str, _dt.date)) else _col(as_of)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def day_diff(end, start) -> Column:
    """Days from ``start`` to ``end``; negative when ``end`` is earlier, NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def report_period(created) -> Column:
    """The 'yyyy-MM' month label of a creation date (NULL for a NULL date)."""
    return F.date_format(_col(created), "yyyy-MM")


def timestamp_literal(value) -> Column:
    """A timestamp without time zone, built from its text so no zone conversion applies."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
