"""Column helpers for money, ratios and rounding.

Money is summed as exact decimals. Every rounding is half away from zero,
done on exact integers, so the result never depends on how Spark sizes the
scale of an intermediate decimal quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal type of summed money in reports.
SUM_MONEY = "decimal(22,2)"
#: Decimal type of a difference of two summed amounts.
DIFF_MONEY = "decimal(23,2)"

# Integer scaling used before exact division: every operand has at most six places.
_SCALE = 10 ** 6


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity="quantity", unit_price="unit_price", discount="discount_pct") -> Column:
    """quantity * unit_price * (1 - discount), unrounded (six places)."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price) * (F.lit(Decimal("1.0000")) - col(discount))


def gross_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity * unit_price, the list value of a line."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def discount_amount(quantity="quantity", unit_price="unit_price", discount="discount_pct") -> Column:
    """quantity * unit_price * discount, unrounded."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price) * col(discount)


def cost_amount(quantity="quantity", cost_price="cost_price") -> Column:
    """quantity * cost_price."""
    return col(quantity).cast("decimal(10,0)") * col(cost_price)


def round_money(c, places: int = 2, type_: str = SUM_MONEY) -> Column:
    """Round a decimal half away from zero and cast to a report type."""
    return F.round(col(c), places).cast(type_)


def _as_scaled_integer(c) -> Column:
    return (col(c).cast("decimal(38,6)") * F.lit(_SCALE)).cast("decimal(38,0)")


def rounded_ratio(num, den, places: int, factor: int = 1, type_: str | None = None) -> Column:
    """factor * num / den rounded half away from zero to ``places``.

    Exact for decimal or integer operands with up to six places. NULL when
    either side is NULL or the denominator is 0. The result is a decimal with
    ``places`` places unless ``type_`` names another type (e.g. ``double``).
    """
    n = _as_scaled_integer(num) * F.lit(factor)
    d = _as_scaled_integer(den)
    top = F.abs(n) * F.lit(2 * 10 ** places) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    # (top - top mod bottom) is an exact multiple of bottom, so the quotient is exact.
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    result = F.when(d != 0, value)
    return result.cast(type_) if type_ else result


def pct(num, den, places: int = 1) -> Column:
    """100 * num / den to ``places`` places as a double; NULL on a zero denominator."""
    return rounded_ratio(num, den, places, factor=100, type_="double")


def mean_money(total, count, type_: str = SUM_MONEY) -> Column:
    """total / count to cents as a report decimal; NULL when count is 0."""
    return rounded_ratio(total, count, 2, type_=type_)
