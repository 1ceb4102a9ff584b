"""Catalog screens: products with their category, search, category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.labels import availability
from counterline.functions.numbering import with_position, with_small_position
from counterline.functions.text import NO_DESCRIPTION, contains_ignore_case, or_placeholder


def category_names(categories: DataFrame) -> DataFrame:
    """category_id -> category_name. The planner broadcasts the category
    list when its size allows (it is small in practice) and shuffles it
    otherwise; no broadcast is forced."""
    return categories.select("category_id", F.col("name").alias("category_name"))


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds category_name; NULL when category_id is NULL or unknown."""
    return df.join(category_names(categories), "category_id", "left")


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name and availability label, by name
    (binary order) then product_id."""
    df = with_category_name(products, categories).withColumn("availability", availability())
    df = with_position(df, [F.col("name").asc(), F.col("product_id").asc()])
    return df.select("position", "product_id", "code", "name", "description", "cost_price",
                     "sale_price", "stock", "min_stock", "category_id", "category_name",
                     "availability")


def sellable_products(products: DataFrame) -> DataFrame:
    """Products with positive stock, by name then product_id."""
    df = products.where(F.col("stock") > 0).select("product_id", "code", "name", "sale_price",
                                                    "stock")
    df = with_position(df, [F.col("name").asc(), F.col("product_id").asc()])
    return df.select("position", "product_id", "code", "name", "sale_price", "stock")


def search_products(products: DataFrame, term: str) -> DataFrame:
    """Sellable products whose code or name contains ``term`` ignoring case
    (not accents); an empty term matches all."""
    df = products.where((F.col("stock") > 0)
                        & (contains_ignore_case("code", term) | contains_ignore_case("name", term)))
    df = df.select("product_id", "code", "name", "sale_price", "stock")
    df = with_position(df, [F.col("name").asc(), F.col("product_id").asc()])
    return df.select("position", "product_id", "code", "name", "sale_price", "stock")


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its product count (0 included), by name then id.

    Products are counted per category_id first, so only one row per category
    meets the category list.
    """
    counts = products.where(F.col("category_id").isNotNull()) \
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))
    df = categories.join(counts, "category_id", "left").select(
        "category_id", "name",
        or_placeholder("description", NO_DESCRIPTION).alias("description_text"),
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"))
    df = with_position(df, [F.col("name").asc(), F.col("category_id").asc()])
    return df.select("position", "category_id", "name", "description_text", "product_count")


def lookup_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct non-NULL product_id in ``ids``: found flag and the
    product's code, name, sale price and stock (NULL when not found)."""
    wanted = ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    found = products.select("product_id", "code", "name", "sale_price", "stock") \
        .withColumn("found", F.lit(True))
    df = wanted.join(found, "product_id", "left")
    return df.select("product_id", F.coalesce("found", F.lit(False)).alias("found"), "code",
                     "name", "sale_price", "stock")


def _children_per_parent(parents: DataFrame, parent_key: str, children: DataFrame,
                         child_key: str, label: str) -> DataFrame:
    counts = children.where(F.col(child_key).isNotNull()).groupBy(child_key) \
        .agg(F.count(F.lit(1)).alias("children"))
    df = parents.select(F.col(parent_key).alias("parent_id")).join(
        counts.withColumnRenamed(child_key, "parent_id"), "parent_id", "left")
    return df.select(F.lit(label).alias("parent"), "parent_id",
                     F.coalesce("children", F.lit(0)).cast("bigint").alias("children"))


def dependent_counts(products: DataFrame, lines: DataFrame, customers: DataFrame,
                     headers: DataFrame, categories: DataFrame) -> DataFrame:
    """How many child rows refer to each parent row: sale lines per product,
    sales per customer, products per category (0 when none). These counts
    decide whether a delete is allowed. Children are counted per key before
    meeting the parents, so a busy product reaches the join as one row."""
    return _children_per_parent(products, "product_id", lines, "product_id", "product") \
        .unionByName(_children_per_parent(customers, "customer_id", headers, "customer_id",
                                          "customer")) \
        .unionByName(_children_per_parent(categories, "category_id", products, "category_id",
                                          "category"))
