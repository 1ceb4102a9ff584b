"""Product sales figures, the best-seller ranking and revenue breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.money import div_half_up
from counterline.functions.numbering import top_n, with_position
from counterline.operators.catalog import with_category_name

RUN = 100_000       # positions per partial sum of a running total


def best_seller_order():
    """Best sellers: most units first, ties by product_id."""
    return [F.col("units_sold").desc(), F.col("product_id").asc()]


def product_totals(lines: DataFrame) -> DataFrame:
    """Units, revenue and distinct sales per product_id over ``lines``.

    Summing before the join means a product on a tenth of all lines reaches
    the product table as one row; the distinct count is planned as a
    (product, sale) pre-aggregation followed by a per-product count.
    """
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("subtotal").alias("revenue"),
        F.countDistinct("sale_id").alias("sale_count"))


def product_sales(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """All-time figures for every known product that appears on a line."""
    totals = product_totals(lines)
    df = products.select("product_id", "code", F.col("name").alias("product_name"),
                         "category_id").join(totals, "product_id")
    df = with_category_name(df, categories)
    return df.select(
        "product_id", "code", "product_name", "category_name",
        F.col("units_sold").cast("bigint"), F.col("revenue").cast("decimal(28,2)"),
        F.col("sale_count").cast("bigint"),
        div_half_up(F.col("units_sold"), F.col("sale_count")).alias("avg_units_per_sale"))


def best_sellers(lines: DataFrame, products: DataFrame, categories: DataFrame,
                 n: int = 10) -> DataFrame:
    """Top n products by units sold with a position and a top-three flag."""
    ranked = top_n(product_sales(lines, products, categories), best_seller_order(), n)
    return ranked.select("position", "product_id", (F.col("position") <= 3).alias("top3"), "code",
                         "product_name", "category_name", "units_sold", "revenue", "sale_count",
                         "avg_units_per_sale")


def price_drift_audit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: range of prices charged against today's price.

    Lines are first counted per (product, price charged), so the product
    table meets one row per distinct price instead of every line.
    """
    per_price = lines.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    known = per_price.join(
        products.select("product_id", F.col("sale_price").alias("current_price")), "product_id")
    off = F.when(F.col("unit_price") != F.col("current_price"), F.col("_n")).otherwise(F.lit(0))
    return known.groupBy("product_id", "current_price").agg(
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.sum(off).alias("off_price_lines"), F.sum("_n").alias("lines")).select(
        "product_id", "min_price", "max_price", "current_price",
        F.col("off_price_lines").cast("bigint"), F.col("lines").cast("bigint"))


def product_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's revenue, profit at today's cost and class: A for those
    that bring the first 80% of revenue, B up to 95%, C for the rest.

    The revenue ahead of a product is the total of the earlier runs of
    positions plus a running total inside its own, so no task sorts the catalog.
    """
    totals = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"),
                                             F.sum("subtotal").alias("revenue"))
    sold = products.select("product_id", "cost_price").join(totals, "product_id", "left").select(
        "product_id", "cost_price", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    placed = with_position(sold, [F.col("revenue").desc(), F.col("product_id").asc()]) \
        .withColumn("run", F.floor((F.col("position") - 1) / RUN))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("run").agg(F.sum("revenue").alias("run_revenue")).select(
        "run", F.coalesce(F.sum("run_revenue").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("run").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (F.col("before") + F.coalesce(F.sum("revenue").over(inside), F.lit(0))) \
        .cast("decimal(34,2)")
    total = placed.where("revenue > 0").agg(F.sum("revenue").cast("decimal(34,2)")).scalar()
    label = F.when(F.col("revenue") <= 0, "C").when(ahead * 100 < total * 80, "A") \
        .when(ahead * 100 < total * 95, "B").otherwise("C")
    profit = F.col("revenue") - F.col("units").cast("decimal(19,0)") * F.col("cost_price")
    return placed.join(runs, "run").select(
        "position", "product_id", "units", "revenue",
        profit.cast("decimal(38,2)").alias("gross_profit"), label.alias("class"))


def category_revenue(lines: DataFrame, headers: DataFrame, products: DataFrame,
                     categories: DataFrame, grain: str = "month") -> DataFrame:
    """Units, revenue and distinct sales by period of sale (``month`` or
    ``day``) and product category.

    Lines are summed per (sale, product) before meeting the headers and the
    products, so both joins see at most one row per sale and product.
    """
    per_sale_product = lines.groupBy("sale_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    day = F.col("sold_at").cast("date")
    period = F.trunc(day, "month") if grain == "month" else day
    periods = headers.where(F.col("sold_at").isNotNull()).select("sale_id", period.alias(grain))
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    prods = products.select("product_id", "category_id").join(cats, "category_id", "left") \
        .select("product_id", F.when(F.col("category_name").isNotNull(), F.col("category_id"))
                .alias("category_id"), "category_name")
    df = per_sale_product.join(periods, "sale_id").join(prods, "product_id")
    return df.groupBy(grain, "category_id").agg(
        F.first("category_name", ignorenulls=True).alias("category_name"),
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.countDistinct("sale_id").alias("sales")).select(
        grain, "category_id", "category_name", F.col("units").cast("bigint"), "revenue",
        F.col("sales").cast("bigint"))


def monthly_category_revenue(lines: DataFrame, headers: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Units, revenue and distinct sales by calendar month and category."""
    return category_revenue(lines, headers, products, categories, "month")


def daily_category_units(lines: DataFrame, headers: DataFrame, products: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Units, revenue and distinct sales by calendar day and category, the
    daily series a per-category demand plan starts from."""
    return category_revenue(lines, headers, products, categories, "day")
