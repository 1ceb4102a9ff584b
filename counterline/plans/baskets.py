"""Basket analysis and approximate-figure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.operators import approx
from counterline.operators import baskets as ops
from counterline.plans.common import tables


def basket_pairs(spark: SparkSession, path: str, min_sales: int = ops.MIN_PAIR_SALES) -> DataFrame:
    t = tables(spark, path)
    return ops.basket_pairs(t.sale_details, t.products, min_sales)


_BASKETS_SQL = """
b AS (SELECT DISTINCT sale_id, product_id FROM sale_details
      WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT count(DISTINCT sale_id) AS n FROM b),
item_sales AS (SELECT product_id, count(*) AS sales FROM b GROUP BY product_id)
"""

BASKET_PAIRS_SQL = f"""
WITH {_BASKETS_SQL}
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together,
       any_value(sa.sales) AS sales_a, any_value(sb.sales) AS sales_b
FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id
JOIN item_sales sa ON sa.product_id = x.product_id
JOIN item_sales sb ON sb.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def frequent_itemsets(spark: SparkSession, path: str,
                      min_support: float = ops.MIN_SUPPORT) -> DataFrame:
    t = tables(spark, path)
    return ops.frequent_itemsets(t.sale_details, t.products, min_support)


# Frequent sets grown Apriori style: a set is a smaller frequent set extended
# by a larger frequent item, kept when enough baskets hold all its items.
_ITEMSETS_SQL = f"""{_BASKETS_SQL},
bl AS (SELECT sale_id, list(product_id) AS items FROM b GROUP BY sale_id),
l1 AS (SELECT [product_id] AS items, count(*) AS freq FROM b GROUP BY product_id
       HAVING count(*) >= 0.01 * (SELECT n FROM n)),
sets AS (
  SELECT items, freq FROM l1
  UNION ALL
  SELECT c.items, count(*) AS freq
  FROM (SELECT list_append(p.items, s.items[1]) AS items FROM sets p JOIN l1 s
        ON s.items[1] > p.items[len(p.items)]) c
  JOIN bl ON list_has_all(bl.items, c.items)
  GROUP BY c.items HAVING count(*) >= 0.01 * (SELECT n FROM n))"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ITEMSETS_SQL}
SELECT items, freq, freq / (SELECT n FROM n) AS support FROM sets
"""


def association_rules(spark: SparkSession, path: str, min_support: float = ops.MIN_SUPPORT,
                      min_confidence: float = ops.MIN_CONFIDENCE) -> DataFrame:
    t = tables(spark, path)
    return ops.association_rules(t.sale_details, t.products, min_support, min_confidence)


ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_ITEMSETS_SQL},
rules AS (
  SELECT list_filter(s.items, lambda x: x <> c.item) AS antecedent, c.item AS consequent,
         s.freq AS freq
  FROM sets s, (SELECT unnest(items) AS item, items AS src FROM sets WHERE len(items) >= 2) c
  WHERE c.src = s.items)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (i.freq / (SELECT n FROM n)) AS lift,
       r.freq / (SELECT n FROM n) AS support
FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets i ON i.items = [r.consequent]
WHERE r.freq / a.freq >= 0.1
"""


def approx_distinct_customers_daily(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(tables(spark, path).sale_headers)


def approx_sale_total_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_sale_total_quantiles(tables(spark, path).sale_headers)


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_products(tables(spark, path).sale_details)


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, count(*) AS line_count FROM sale_details GROUP BY product_id
HAVING count(*) >= (SELECT count(*) FROM sale_details) * 0.01
"""
