"""Calendar keys for monthly and quarterly panels.

Months and quarters are stamped by their last calendar day, and ordered by an
integer ordinal ``year * 12 + month`` so that calendar windows can use range
frames (gaps in a series then shrink a window instead of stretching it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_end(d: str | Column) -> Column:
    return F.last_day(_c(d))


def quarter_end(d: str | Column) -> Column:
    return F.last_day(F.add_months(F.trunc(_c(d), "quarter"), 2))


def month_ordinal(d: str | Column) -> Column:
    """``year * 12 + month``: consecutive months differ by exactly one."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d)


def ordinal_to_month_end(k: str | Column) -> Column:
    """Inverse of :func:`month_ordinal`, as the month's last day."""
    k = _c(k)
    y = F.floor((k - 1) / 12).cast("int")
    m = (k - y * 12).cast("int")
    return F.last_day(F.make_date(y, m, F.lit(1)))


def yyyymm(d: str | Column) -> Column:
    """Display label only; never do arithmetic on it."""
    d = _c(d)
    return F.year(d) * 100 + F.month(d)


def six_month_ends_after(d: str | Column) -> Column:
    """The month end reached by six month-end steps from ``d``.

    Rolling forward to the current month end counts as a step, so a date that
    is already a month end moves six months and any other date five:
    15 January gives 30 June, 31 January gives 31 July.
    """
    d = _c(d)
    return F.last_day(F.add_months(d, F.when(d == F.last_day(d), F.lit(6)).otherwise(F.lit(5))))


def effective_date(datadate: str | Column, report_date: str | Column) -> Column:
    """When a statement becomes usable: its report month's end, else six month ends after fiscal year end."""
    return F.coalesce(F.last_day(_c(report_date)), six_month_ends_after(datadate))
