"""Money arithmetic that stays exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterline.sources.schemas import MONEY


def to_cents(col: Column) -> Column:
    """Round half up to cents and type as DECIMAL(18,2)."""
    return F.round(col, 2).cast(MONEY)


def exact_int_div(a: Column, b: Column) -> Column:
    """Truncating division of two non-negative longs, exact at any size."""
    remainder = a % b
    return ((a - remainder).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def div_half_up(numerator: Column, count: Column, scale: int = 2) -> Column:
    """``numerator / count`` rounded half up (ties away from zero) to ``scale``
    places.

    The division runs on whole units of ``10**-scale`` as
    ``(2 * |units| + n) div (2 * n)``, so it is exact whatever the size of the
    count, unlike a decimal or floating division followed by ``round``.
    ``numerator`` must carry at most ``scale`` decimals (money or an integer)
    and ``count`` is a row count. NULL when the count is 0 or NULL.
    """
    factor = 10 ** scale
    units = (numerator * F.lit(factor)).cast("bigint")
    n = count.cast("bigint")
    quotient = exact_int_div(F.abs(units) * 2 + n, n * 2)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    value = (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(18,{scale})")
    return F.when(n > 0, value)


def average_cents(total: Column, count: Column) -> Column:
    """Average of a money sum over a row count, half up to cents; NULL on 0."""
    return div_half_up(total, count, 2)


def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")
