"""Stock screens and stock changes: low-stock lists, alerts, decrements,
physical counts and days of cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.dates import ntz
from counterline.functions.labels import (is_low_stock, ratio_order, restock_priority,
                                          severity, stock_ratio)
from counterline.functions.numbering import materialize, top_n, with_position
from counterline.operators.catalog import with_category_name
from counterline.sources.tables import distinct_seq


def low_stock_report(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product at or below its minimum, worst ratio first (no minimum
    first), with severity, restock priority and shortfall."""
    low = products.where(is_low_stock()).select(
        "product_id", "code", F.col("name").alias("product_name"), "category_id", "stock",
        "min_stock")
    low = with_category_name(low, categories).select(
        "product_id", "code", "product_name", "category_name", "stock", "min_stock",
        severity().alias("severity"), restock_priority().alias("priority"),
        (F.col("min_stock") - F.col("stock")).alias("shortfall"))
    low = with_position(low, [ratio_order(), F.col("product_id").asc()])
    return low.select("position", "product_id", "code", "product_name", "category_name", "stock",
                      "min_stock", "severity", "priority", "shortfall")


def low_stock_summary(products: DataFrame) -> DataFrame:
    """One row: low products, those at exactly zero, and those below the
    smallest minimum among the low products (0, 0, 0 when none is low)."""
    low = products.where(is_low_stock()).select("stock", "min_stock")
    smallest = low.agg(F.min("min_stock")).scalar()
    counted = low.agg(
        F.count(F.lit(1)).alias("low_count"),
        F.count_if(F.col("stock") == 0).alias("zero_count"),
        F.count_if(F.col("stock") < smallest).alias("below_smallest_minimum"))
    return counted.select(*(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ("low_count", "zero_count", "below_smallest_minimum")))


def lowest_stock(products: DataFrame, n: int = 5) -> DataFrame:
    """The n low products with the smallest absolute stock, with severity."""
    low = products.where(is_low_stock()).select(
        "product_id", "code", F.col("name").alias("product_name"), "stock", "min_stock",
        severity().alias("severity"))
    return top_n(low, [F.col("stock").asc(), F.col("product_id").asc()], n).select(
        "position", "product_id", "code", "product_name", "stock", "min_stock", "severity")


def stock_alerts(products: DataFrame, n: int = 5) -> DataFrame:
    """The n low products with the worst stock / minimum ratio."""
    low = products.where(is_low_stock()).select(
        "product_id", "code", F.col("name").alias("product_name"), "stock", "min_stock")
    return top_n(low, [ratio_order(), F.col("product_id").asc()], n).select(
        "position", "product_id", "code", "product_name", "stock", "min_stock")


def units_by_product(lines: DataFrame) -> DataFrame:
    """Sum of quantity per product_id. Aggregated map-side first, so a hot
    product costs one partial row per task before the shuffle."""
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def decrement_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock after subtracting the quantities on ``lines`` (no floor at 0).
    One row per product; lines of unknown products change nothing."""
    units = units_by_product(lines)
    df = products.select("product_id", F.col("stock").alias("stock_before")) \
        .join(units, "product_id", "left") \
        .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
    return df.select("product_id", "stock_before", "units",
                     (F.col("stock_before") - F.col("units")).alias("stock_after"))


def products_with_stock(products: DataFrame, new_stock: DataFrame, column: str) -> DataFrame:
    """The products table with ``stock`` replaced by ``new_stock[column]``
    (keyed by product_id), every other column unchanged."""
    cols = [F.col(column).alias("stock") if c == "stock" else F.col(c) for c in products.columns]
    return products.drop("stock").join(new_stock.select("product_id", column), "product_id") \
        .select(*cols)


def _judged_counts(products: DataFrame, stock_counts: DataFrame) -> DataFrame:
    codes = products.select("code").distinct().withColumn("_known", F.lit(True))
    counts = distinct_seq(stock_counts).join(codes, "code", "left")
    return counts.withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(F.col("counted_stock").isNull(), F.lit("null_count"))).drop("_known")


def winning_counts(products: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Latest usable count per product code: counts with a non-NULL value
    whose code exactly matches a product; the highest seq wins."""
    counts = distinct_seq(stock_counts).where(F.col("counted_stock").isNotNull())
    latest = counts.groupBy("code").agg(
        F.max_by(F.struct("seq", "counted_stock", "counted_at"), "seq").alias("w"))
    return latest.select("code", F.col("w.seq").alias("count_seq"),
                         F.col("w.counted_stock").alias("counted_stock"),
                         F.col("w.counted_at").alias("counted_at"))


def apply_stock_counts(products: DataFrame, stock_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite stock with the latest usable count per code.

    Returns (per-product result, refused counts with reason). Codes match
    exactly, so a count for an unknown code never changes a product.
    """
    wins = winning_counts(products, stock_counts)
    result = products.select("product_id", "code", F.col("stock").alias("stock_before")) \
        .join(wins.select("code", "count_seq", "counted_stock"), "code", "left") \
        .select("product_id", "code", "stock_before",
                F.coalesce("counted_stock", "stock_before").alias("stock"), "count_seq")
    refused = _judged_counts(products, stock_counts).where(F.col("reason").isNotNull())
    return result, refused


def stock_reconciliation(products: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Book stock against the winning physical count, valued at cost."""
    wins = winning_counts(products, stock_counts)
    df = products.select("product_id", "code", F.col("stock").alias("book_stock"), "cost_price") \
        .join(wins, "code")
    diff = (F.col("counted_stock") - F.col("book_stock"))
    return df.select("product_id", "code", "book_stock", "counted_stock",
                     diff.alias("difference"),
                     (diff * F.col("cost_price")).cast("decimal(38,2)").alias("value_difference"),
                     "counted_at")


def stock_count_variances(products: DataFrame, stock_counts: DataFrame, lines: DataFrame,
                          headers: DataFrame) -> DataFrame:
    """Every count of a product that has an earlier one, against that count
    less the units sold in between: above 0 goods came in, below 0 some are lost.

    Sales and counts of a product are laid out in time, and the units sold
    before each count are a running sum. It is built hour by hour, so a hot
    product is summed by many tasks, and no sale line meets the counts."""
    count = F.struct("seq", "cost_price", "counted_at", "counted_stock")
    counts = distinct_seq(stock_counts).where(F.col("counted_stock").isNotNull()) \
        .join(products.select("code", "product_id", "cost_price"), "code") \
        .select("product_id", F.col("counted_at").alias("at"), F.lit(0).cast("bigint").alias("units"),
                count.alias("count"))
    sold = lines.select("sale_id", "product_id", F.col("quantity").alias("units")) \
        .join(headers.where(F.col("sold_at").isNotNull()).select("sale_id", F.col("sold_at").alias("at")),
              "sale_id").select("product_id", "at", "units")
    events = materialize(sold.unionByName(counts, allowMissingColumns=True)
                         .withColumn("hour", F.date_trunc("hour", "at")), "sales-and-counts")

    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("product_id", "hour").agg(F.sum("units").alias("units")) \
        .select("product_id", "hour", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"))
    # A sale at the very time of a count comes after it.
    within = Window.partitionBy("product_id", "hour").orderBy("at", F.col("count").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("within", F.sum("units").over(within)).where(F.col("count").isNotNull()) \
        .join(hours, ["product_id", "hour"]) \
        .select("product_id", "count.*", (F.col("before") + F.col("within")).alias("sold_before"))

    in_order = Window.partitionBy("product_id").orderBy("counted_at", "seq")
    found = counted.select(
        "product_id", "seq", "cost_price", "counted_at", "counted_stock",
        F.lag("counted_at").over(in_order).alias("previous_at"),
        F.lag("counted_stock").over(in_order).alias("previous_stock"),
        (F.col("sold_before") - F.lag("sold_before").over(in_order)).alias("units_sold")) \
        .where(F.col("previous_at").isNotNull()) \
        .withColumn("difference", F.col("counted_stock") - F.col("previous_stock") + F.col("units_sold"))
    return found.select(
        "product_id", "seq", "previous_at", "counted_at", "previous_stock", "units_sold",
        "counted_stock", "difference",
        (F.col("difference") * F.col("cost_price")).cast("decimal(38,2)").alias("value_difference"))


def stock_cover_days(products: DataFrame, lines: DataFrame, headers: DataFrame,
                     as_of: dt.datetime, window_days: int = 30) -> DataFrame:
    """Days each product's stock lasts at its selling rate over the
    ``window_days`` days before ``as_of``."""
    start = as_of - dt.timedelta(days=window_days)
    recent_sales = headers.where((F.col("sold_at") >= ntz(start)) & (F.col("sold_at") < ntz(as_of))) \
        .select("sale_id")
    recent = lines.join(recent_sales, "sale_id", "left_semi")
    units = recent.groupBy("product_id").agg(F.sum("quantity").alias("recent_units"))
    df = products.select("product_id", "stock").join(units, "product_id", "left") \
        .withColumn("recent_units", F.coalesce("recent_units", F.lit(0)).cast("bigint"))
    rate = F.col("recent_units").cast("double") / F.lit(float(window_days))
    return df.select("product_id", "stock", "recent_units", rate.alias("daily_rate"),
                     F.when(rate > 0, F.col("stock").cast("double") / rate).alias("cover_days"))


def category_stock_value(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Stock on hand per category, valued at cost and at sale price, for the
    inventory close. Stock is taken as stored (negative stock lowers the
    value); products with a NULL or unknown category form one NULL group."""
    known = categories.select("category_id", F.col("name").alias("category_name"))
    df = products.join(known, "category_id", "left").withColumn(
        "category_id", F.when(F.col("category_name").isNotNull(), F.col("category_id")))
    return df.groupBy("category_id").agg(
        F.first("category_name", ignorenulls=True).alias("category_name"),
        F.count(F.lit(1)).alias("products"),
        F.sum("stock").alias("units_on_hand"),
        F.sum(F.col("stock") * F.col("cost_price")).cast("decimal(38,2)").alias("cost_value"),
        F.sum(F.col("stock") * F.col("sale_price")).cast("decimal(38,2)").alias("sale_value"))


__all__ = ["low_stock_report", "low_stock_summary", "lowest_stock", "stock_alerts",
           "decrement_stock", "products_with_stock", "apply_stock_counts",
           "stock_reconciliation", "stock_count_variances", "stock_cover_days", "stock_ratio", "winning_counts",
           "category_stock_value"]
