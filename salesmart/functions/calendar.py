"""Calendar attributes of an order day.

All attributes are derived from a ``DateType`` day.  An order time stored as a
timestamp without time zone gives its wall-clock day, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first; looked up by month number so the
# result never depends on the JVM locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(order_time: Column | str) -> Column:
    """The calendar day of an order time (timestamp without zone or date)."""
    return F.to_date(_col(order_time))


def date_key(day: Column | str) -> Column:
    """The ``yyyy-MM-dd`` join key of a day."""
    return _col(day).cast("string")


def day_of_key(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    return _col(key).cast("date")


def year(day: Column | str) -> Column:
    return F.year(_col(day))


def month(day: Column | str) -> Column:
    return F.month(_col(day))


def day_of_month(day: Column | str) -> Column:
    return F.dayofmonth(_col(day))


def month_name(month_number: Column | str) -> Column:
    """Full English name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month_number).cast("int"))


def quarter(day: Column | str) -> Column:
    """Calendar quarter 1..4 of a day."""
    return F.quarter(_col(day))


def quarter_label(quarter_number: Column | str) -> Column:
    """'Q' followed by the quarter number, such as 'Q3'."""
    return F.concat(F.lit("Q"), _col(quarter_number).cast("string"))


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """The seven date-dimension attributes of a day, in dimension order."""
    d = _col(day)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": year(d),
        "month": month(d),
        "day": day_of_month(d),
        "month_name": month_name(month(d)),
        "quarter": quarter(d),
    }
