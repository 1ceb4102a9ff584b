"""Reports as text for people: one specification of columns per report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "N/A"

Format = Callable[[Column], Column]


def plain(value: Column) -> Column:
    return value


def text(value: Column) -> Column:
    """Text, with a placeholder for missing and empty values."""
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(MISSING))


def money(currency: str = "$") -> Format:
    """An amount with its two decimals behind a currency sign; NULL stays NULL."""
    return lambda value: F.concat(F.lit(currency), value.cast("string"))


def moment(pattern: str = "yyyy-MM-dd HH:mm:ss") -> Format:
    """A date, a time of day or both; a placeholder where there is none."""
    return lambda value: F.coalesce(F.date_format(value, pattern), F.lit(MISSING))


def title(value: Column) -> Column:
    return F.initcap(F.trim(value))


# Output column -> the report's column and its format.
Spec = dict[str, tuple[str, Format]]


def format_report(report: DataFrame, spec: Spec) -> DataFrame:
    """The columns of ``spec``, in its order. A projection, so it neither
    shuffles nor hides filters from the report below it."""
    return report.select(*(form(F.col(source)).alias(name) for name, (source, form) in spec.items()))


SALES_LIST: Spec = {
    "position": ("position", plain), "sale_id": ("sale_id", plain),
    "invoice_text": ("invoice_number", text), "customer_name": ("customer_name", plain),
    "sold_at_text": ("sold_at", moment()), "time_of_day": ("sold_at", moment("HH:mm:ss")),
    "total_text": ("total", money()), "status_text": ("status", title)}

BEST_SELLERS: Spec = {
    "position": ("position", plain), "code": ("code", text), "product": ("product_name", text),
    "category": ("category_name", text), "units_sold": ("units_sold", plain),
    "revenue_text": ("revenue", money())}

TOP_CUSTOMERS: Spec = {
    "position": ("position", plain), "customer_id": ("customer_id", plain),
    "customer_name": ("full_name", text), "purchases": ("purchase_count", plain),
    "amount_text": ("amount", money())}
