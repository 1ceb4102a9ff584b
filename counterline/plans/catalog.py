"""Catalog jobs: catalog page, sellable list, search, category page, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.operators import catalog as ops
from counterline.plans.common import deliver, job_output, tables
from counterline.sources.writers import export_json

DEFAULT_PRODUCT_TERM = "Valve"


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.product_catalog(t.products, t.categories)


PRODUCT_CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY p.name, p.product_id) AS position,
       p.product_id, p.code, p.name, p.description, p.cost_price, p.sale_price, p.stock,
       p.min_stock, p.category_id, c.name AS category_name,
       CASE WHEN p.stock = 0 THEN 'Agotado' WHEN p.stock <= p.min_stock THEN 'Stock bajo'
            ELSE 'Disponible' END AS availability
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
"""


def sellable_products(spark: SparkSession, path: str) -> DataFrame:
    return ops.sellable_products(tables(spark, path).products)


SELLABLE_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY name, product_id) AS position,
       product_id, code, name, sale_price, stock
FROM products WHERE stock > 0
"""


def search_products(spark: SparkSession, path: str, term: str = DEFAULT_PRODUCT_TERM) -> DataFrame:
    return ops.search_products(tables(spark, path).products, term)


SEARCH_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY name, product_id) AS position,
       product_id, code, name, sale_price, stock
FROM products
WHERE stock > 0 AND (contains(lower(code), lower('Valve')) OR contains(lower(name), lower('Valve')))
"""


def category_product_counts(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.category_product_counts(t.categories, t.products)


CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY c.name, c.category_id) AS position,
       c.category_id, c.name,
       coalesce(nullif(c.description, ''), 'Sin descripción') AS description_text,
       CAST(coalesce(n.cnt, 0) AS BIGINT) AS product_count
FROM categories c
LEFT JOIN (SELECT category_id, count(*) AS cnt FROM products GROUP BY category_id) n
  ON c.category_id = n.category_id
"""


def lookup_products(spark: SparkSession, path: str, out_dir: str | None = None,
                    write_file: bool = True) -> DataFrame:
    """Products looked up by every id the carts refer to; also written as a
    JSON records file."""
    t = tables(spark, path)
    result = ops.lookup_products(t.products, t.cart_events)
    if not write_file:
        return result
    return deliver(result, "lookup_products",
                   lambda rows: export_json(rows, job_output(spark, "lookup_products", out_dir)))


LOOKUP_PRODUCTS_SQL = """
SELECT i.product_id, p.product_id IS NOT NULL AS found, p.code, p.name, p.sale_price, p.stock
FROM (SELECT DISTINCT product_id FROM cart_events WHERE product_id IS NOT NULL) i
LEFT JOIN products p ON p.product_id = i.product_id
"""


def dependent_counts(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.dependent_counts(t.products, t.sale_details, t.customers, t.sale_headers,
                                t.categories)


DEPENDENT_COUNTS_SQL = """
SELECT 'product' AS parent, p.product_id AS parent_id,
       (SELECT count(*) FROM sale_details d WHERE d.product_id = p.product_id) AS children
FROM products p
UNION ALL
SELECT 'customer', c.customer_id,
       (SELECT count(*) FROM sale_headers h WHERE h.customer_id = c.customer_id)
FROM customers c
UNION ALL
SELECT 'category', g.category_id,
       (SELECT count(*) FROM products p WHERE p.category_id = g.category_id)
FROM categories g
"""
