"""Calendar arithmetic of the platform's payout rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_index(d) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(d))


def base_date(d) -> Column:
    """The date itself, or the Friday before for Saturday and Sunday."""
    d = _col(d)
    return F.date_sub(d, F.greatest(F.weekday(d) - F.lit(4), F.lit(0)))


def payment_anchor(d) -> Column:
    """Plus 1 day Monday to Thursday, 3 on Friday, 2 on Saturday, 1 on Sunday."""
    d = _col(d)
    wd = F.weekday(d)
    return F.date_add(d, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def month_text(d) -> Column:
    """The month of a date as yyyy-MM."""
    return F.date_format(_col(d), "yyyy-MM")
