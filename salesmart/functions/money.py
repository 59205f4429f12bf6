"""Exact money arithmetic.

Prices and costs are held as ``decimal(18,4)``; line revenue and every sum stay
decimal, so totals do not depend on how rows are split across partitions.  A
value is rounded once, at the end, half away from zero, and only then turned
into a double for presentation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
"""Storage type of unit prices, unit costs and line revenue inputs."""

QUANTITY_AS_DECIMAL = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast a price or cost to ``decimal(18,4)``.

    A double with at most four decimals converts exactly; finer values are
    rounded half up to four places.
    """
    return _col(c).cast(MONEY)


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact and unrounded; null if either is null."""
    return _col(quantity).cast(QUANTITY_AS_DECIMAL) * to_money(price)


def cost_of_line(cost: Column | str, quantity: Column | str) -> Column:
    """Unit cost times quantity, exact; null unless both are present."""
    return to_money(cost) * _col(quantity).cast(QUANTITY_AS_DECIMAL)


def money_out(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and present it as a double."""
    return F.round(_col(c), places).cast("double")


def exact_out(c: Column | str) -> Column:
    """Present an exact decimal unrounded, as a double."""
    return _col(c).cast("double")


def ratio_steps(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as a whole number of the last place.

    With two places the result counts cents, which add up exactly.  Computed with exact
    integer arithmetic on decimals, so the result never suffers double rounding:
    hundredths = (2·100·|n| + |d|) div (2·|d|), with the sign restored afterwards.  A zero or
    null divisor, or a null numerator, gives null.
    """
    n = _col(numerator).cast(DecimalType(38, 4))
    d = _col(denominator).cast(DecimalType(38, 4))
    a = F.lit(2 * 10**places) * F.abs(n) + F.abs(d)
    b = F.when(d != 0, F.abs(d) * F.lit(2))
    whole = ((a - a % b) / b).cast(DecimalType(38, 0))
    return F.when((n < 0) != (d < 0), -whole).otherwise(whole)


def ratio_out(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded like :func:`ratio_steps`, as a double."""
    return (ratio_steps(numerator, denominator, places) / F.lit(10**places)).cast("double")


def percent_out(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``100 × numerator / denominator`` rounded like :func:`ratio_out`."""
    return ratio_out(_col(numerator) * F.lit(100), denominator, places)
