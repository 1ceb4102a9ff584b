"""Sale details, invoices, totals and audits of the sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterline.functions.dates import ntz
from counterline.functions.joins import exists_flag, join_spreading_hot_keys, left_join_nullable
from counterline.functions.money import to_cents, zero_money
from counterline.functions.numbering import with_position
from counterline.functions.text import WALK_IN_NAME, full_name, or_placeholder

TAX_RATE = 0.12


def sale_detail_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines with the product's current code, name and description;
    lines of unknown products drop out."""
    prod = products.select("product_id", "code", F.col("name").alias("product_name"),
                           "description")
    df = join_spreading_hot_keys(lines, prod, "product_id")
    return df.select("line_id", "sale_id", "product_id", "code", "product_name", "description",
                     "quantity", "unit_price", "subtotal")


def known_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_id"), "product_id", "left_semi")


def sale_summary(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale: lines of known products and their units; the stored total as
    subtotal and total; no tax."""
    per_sale = known_product_lines(lines, products).groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("unit_count"))
    df = headers.select("sale_id", "total").join(per_sale, "sale_id", "left")
    return df.select("sale_id",
                     F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                     F.coalesce("unit_count", F.lit(0)).cast("bigint").alias("unit_count"),
                     F.col("total").alias("subtotal"),
                     F.lit(0).cast("decimal(18,2)").alias("tax"), "total")


def _tax_columns(total: str, tax_rate: float):
    rate = F.lit(str(tax_rate)).cast("decimal(10,6)")
    tax = to_cents(F.col(total) * rate).alias("tax")
    grand = to_cents(F.col(total) * (F.lit(1).cast("decimal(10,6)") + rate)).alias("grand_total")
    return tax, grand


def invoice_totals(headers: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Stored total as subtotal, tax and grand total each rounded half up."""
    tax, grand = _tax_columns("total", tax_rate)
    return headers.select("sale_id", "invoice_number", F.col("total").alias("subtotal"), tax,
                          grand)


def invoice_documents(headers: DataFrame, lines: DataFrame, products: DataFrame,
                      customers: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """One nested record per sale: number, issue time, customer block with
    'N/A' gaps, the lines of known products ordered by line_id, and totals."""
    items = sale_detail_lines(lines, products).select(
        "sale_id", F.struct(
            "line_id", "code", "product_name",
            F.coalesce("description", F.lit("")).alias("description"),
            "quantity", "unit_price", "subtotal").alias("line"))
    # Structs sort by their first field, line_id.
    per_sale = items.groupBy("sale_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    block = customers.select("customer_id", full_name().alias("customer_name"),
                             *(or_placeholder(c).alias(c) for c in ("tax_id", "address",
                                                                    "phone", "email")))
    df = left_join_nullable(headers.select("sale_id", "customer_id", "invoice_number", "sold_at",
                                           "total"), block, "customer_id", "sale_id")
    df = df.join(per_sale, "sale_id", "left")
    tax, grand = _tax_columns("total", tax_rate)
    line_type = items.schema["line"].dataType
    return df.select(
        "sale_id", "invoice_number", F.col("sold_at").alias("issued_at"),
        F.coalesce("customer_name", F.lit(WALK_IN_NAME)).alias("customer_name"),
        *(F.coalesce(c, F.lit("N/A")).alias(c) for c in ("tax_id", "address", "phone", "email")),
        F.coalesce("lines", F.array().cast(T.ArrayType(line_type))).alias("lines"),
        F.col("total").alias("subtotal"), tax, grand)


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum of subtotal and number of lines per sale_id."""
    return lines.groupBy("sale_id").agg(F.sum("subtotal").alias("line_total"),
                                        F.count(F.lit(1)).alias("line_count"))


def recompute_sale_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every sale's total reset to the sum of its line subtotals."""
    df = headers.select("sale_id", F.col("total").alias("stored_total")) \
        .join(line_totals(lines), "sale_id", "left") \
        .withColumn("line_total", F.coalesce("line_total", zero_money()).cast("decimal(28,2)"))
    return df.select("sale_id", "stored_total", "line_total", F.col("line_total").alias("total"),
                     (F.col("stored_total") != F.col("line_total")).alias("changed"))


def headers_with_totals(headers: DataFrame, recomputed: DataFrame) -> DataFrame:
    """sale_headers with the recomputed total, other columns unchanged."""
    cols = [F.col("new_total").cast("decimal(18,2)").alias("total") if c == "total" else F.col(c)
            for c in headers.columns]
    return headers.join(recomputed.select("sale_id", F.col("total").alias("new_total")),
                        "sale_id").select(*cols)


def sale_total_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales whose stored total differs from the sum of their lines."""
    df = headers.select("sale_id", "total", "status").join(line_totals(lines), "sale_id", "left") \
        .select("sale_id", "total",
                F.coalesce("line_total", zero_money()).cast("decimal(28,2)").alias("line_total"),
                F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "status")
    return df.where(F.col("total") != F.col("line_total")).select(
        "sale_id", "total", "line_total", (F.col("total") - F.col("line_total")).alias("difference"),
        "line_count", "status")


def orphan_line_audit(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Sale lines pointing at no product or at no sale."""
    df = join_spreading_hot_keys(lines, exists_flag(products, "product_id", "_has_product"),
                                 "product_id", "left") \
        .join(exists_flag(headers, "sale_id", "_has_sale"), "sale_id", "left")
    df = df.select("line_id", "sale_id", "product_id", "quantity", "subtotal",
                   F.col("_has_product").isNull().alias("missing_product"),
                   F.col("_has_sale").isNull().alias("missing_sale"))
    return df.where(F.col("missing_product") | F.col("missing_sale"))


def invoice_number_gaps(headers: DataFrame) -> DataFrame:
    """The runs of numbers missing within each invoice series.

    ``SERIES-digits`` counts, other invoice numbers do not. Every number is
    joined to the next one of its series by position, so a series that holds
    most invoices is still spread over all tasks.
    """
    parts = F.split("invoice_number", "-", -1)
    numbers = headers.where(F.col("invoice_number").rlike(r"\A[^-]*-[0-9]{1,18}\z")).select(
        parts.getItem(0).alias("series"), parts.getItem(1).cast("bigint").alias("number")).distinct()
    placed = with_position(numbers, [F.col("number").asc()], ("series",)) \
        .select("series", "number", "position")
    following = placed.select("series", (F.col("position") - 1).alias("position"),
                              F.col("number").alias("next"))
    gaps = placed.join(following, ["series", "position"]).where("next > number + 1")
    return gaps.select("series", (F.col("number") + 1).alias("first_missing"),
                       (F.col("next") - 1).alias("last_missing"),
                       (F.col("next") - F.col("number") - 1).alias("missing_count"))


_INTEGER_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"


def assign_invoice_numbers(headers: DataFrame, n: int = 1,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """The next n invoice numbers after the one on the highest sale_id.

    ``PREFIX-v`` continues as ``PREFIX-(v + k)`` padded to at least six
    digits; anything else starts a month series ``F-yyyyMM001`` from as_of.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    last = headers.agg(F.max_by("invoice_number", "sale_id").alias("last"))
    parts = F.split(F.col("last"), "-", -1)
    usable = F.col("last").isNotNull() & (F.size(parts) == 2) & \
        parts.getItem(1).rlike(_INTEGER_TEXT)
    base = last.select(
        F.when(usable, parts.getItem(0)).otherwise(F.lit("F")).alias("prefix"),
        F.when(usable, F.regexp_replace(parts.getItem(1), r"[\s_]", "").cast("bigint"))
        .otherwise(F.date_format(ntz(as_of or dt.datetime(1970, 1, 1)), "yyyyMM")
                   .cast("bigint") * 1000).alias("v"))
    ks = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("ordinal"))
    return ks.select(F.col("ordinal").cast("int"),
                     F.concat(F.col("prefix"), F.lit("-"),
                              F.format_string("%06d", F.col("v") + F.col("ordinal")))
                     .alias("invoice_number"))
