"""Stock labels shown on the inventory screens.

Thresholds are inclusive and stock may be negative: only exactly 0 is sold
out, so negative stock falls into the next band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity labels of a low-stock product: sold out, critical, low.
SOLD_OUT = "AGOTADO"
CRITICAL = "CRÍTICO"
LOW = "BAJO"

# Restock priorities: urgent, high, medium.
URGENT = "URGENTE"
HIGH = "ALTA"
MEDIUM = "MEDIA"

# Catalog availability: sold out, low stock, available.
AVAILABILITY_SOLD_OUT = "Agotado"
AVAILABILITY_LOW = "Stock bajo"
AVAILABILITY_OK = "Disponible"


def is_low_stock(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    return F.col(stock) <= F.col(min_stock)


def stock_ratio(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    """stock / min_stock as a double; NULL when the minimum is 0."""
    return F.try_divide(F.col(stock).cast("double"), F.col(min_stock).cast("double"))


def ratio_order(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    """Worst ratio first, a NULL ratio (no minimum) before all others.

    Equal fractions such as 1/2 and 2/4 give the same double, so ties fall
    through to the next sort key.
    """
    return stock_ratio(stock, min_stock).asc_nulls_first()


def severity(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    s, m = F.col(stock), F.col(min_stock)
    return (F.when(s == 0, F.lit(SOLD_OUT))
            .when(s * 2 <= m, F.lit(CRITICAL))
            .otherwise(F.lit(LOW)))


def restock_priority(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    s, m = F.col(stock), F.col(min_stock)
    return (F.when(s == 0, F.lit(URGENT))
            .when(s * 10 <= m * 3, F.lit(HIGH))
            .otherwise(F.lit(MEDIUM)))


def availability(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    s, m = F.col(stock), F.col(min_stock)
    return (F.when(s == 0, F.lit(AVAILABILITY_SOLD_OUT))
            .when(s <= m, F.lit(AVAILABILITY_LOW))
            .otherwise(F.lit(AVAILABILITY_OK)))
