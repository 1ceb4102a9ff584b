"""Ranking jobs: product sales, the best-seller report and its CSV file,
price drift and monthly revenue by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.operators import rankings as ops
from counterline.plans.common import deliver, job_output, tables
from counterline.sources.writers import write_report_csv


def product_sales(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.product_sales(t.sale_details, t.products, t.categories)


def _avg_units_sql(units: str, count: str) -> str:
    return (f"CAST(CAST(sign({units}) * ((2 * abs({units}) * 100 + {count}) // (2 * {count})) "
            f"AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))")


PRODUCT_SALES_SQL = f"""
WITH t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
                  CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue,
                  count(DISTINCT sale_id) AS sale_count
           FROM sale_details GROUP BY product_id)
SELECT p.product_id, p.code, p.name AS product_name, c.name AS category_name, t.units_sold,
       t.revenue, t.sale_count, {_avg_units_sql('t.units_sold', 't.sale_count')} AS avg_units_per_sale
FROM t JOIN products p ON p.product_id = t.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""


def best_sellers_report(spark: SparkSession, path: str, n: int = 10, out_dir: str | None = None,
                        write_file: bool = True) -> DataFrame:
    """Top n products by units sold; also written as the best-seller CSV
    report in position order."""
    if n <= 0:
        raise ValueError("n must be positive")
    t = tables(spark, path)
    result = ops.best_sellers(t.sale_details, t.products, t.categories, n)
    if not write_file:
        return result
    return deliver(result, "best_sellers_report", lambda rows: write_report_csv(
        rows, job_output(spark, "best_sellers_report", out_dir),
        [("position", "Posición"), ("code", "Código"), ("product_name", "Producto"),
         ("category_name", "Categoría"), ("units_sold", "Cantidad Vendida"),
         ("revenue", "Ingresos Totales"), ("sale_count", "Número de Ventas")],
        [F.col("position").asc()], single_file=True))


BEST_SELLERS_REPORT_SQL = f"""
WITH ps AS ({PRODUCT_SALES_SQL})
SELECT row_number() OVER (ORDER BY units_sold DESC, product_id) AS position, product_id,
       row_number() OVER (ORDER BY units_sold DESC, product_id) <= 3 AS top3, code, product_name,
       category_name, units_sold, revenue, sale_count, avg_units_per_sale
FROM ps ORDER BY units_sold DESC, product_id LIMIT 10
"""


def price_drift_audit(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.price_drift_audit(t.sale_details, t.products)


PRICE_DRIFT_AUDIT_SQL = """
SELECT d.product_id, min(d.unit_price) AS min_price, max(d.unit_price) AS max_price,
       any_value(p.sale_price) AS current_price,
       count(*) FILTER (WHERE d.unit_price <> p.sale_price) AS off_price_lines, count(*) AS lines
FROM sale_details d JOIN products p ON p.product_id = d.product_id
GROUP BY d.product_id
"""


def product_abc_classes(spark: SparkSession, path: str) -> DataFrame:
    """Products classed by their share of revenue, to plan buying and counting."""
    t = tables(spark, path)
    return ops.product_abc_classes(t.sale_details, t.products)


PRODUCT_ABC_CLASSES_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS units, sum(subtotal) AS revenue
           FROM sale_details GROUP BY product_id),
p AS (SELECT p.product_id, p.cost_price, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
             CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue
      FROM products p LEFT JOIN s ON s.product_id = p.product_id),
r AS (SELECT *, row_number() OVER w AS position,
             coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS ahead,
             (SELECT sum(revenue) FROM p WHERE revenue > 0) AS total
      FROM p WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT position, product_id, units, revenue,
       CAST(revenue - units * cost_price AS DECIMAL(38,2)) AS gross_profit,
       CASE WHEN revenue <= 0 THEN 'C' WHEN ahead * 100 < total * 80 THEN 'A'
            WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM r
"""


def monthly_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.monthly_category_revenue(t.sale_details, t.sale_headers, t.products, t.categories)


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', h.sold_at) AS DATE) AS month, c.category_id,
       any_value(c.name) AS category_name, CAST(sum(d.quantity) AS BIGINT) AS units,
       CAST(sum(d.subtotal) AS DECIMAL(28,2)) AS revenue, count(DISTINCT d.sale_id) AS sales
FROM sale_details d
JOIN sale_headers h ON h.sale_id = d.sale_id
JOIN products p ON p.product_id = d.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
WHERE h.sold_at IS NOT NULL
GROUP BY 1, 2
"""


def daily_category_units(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.daily_category_units(t.sale_details, t.sale_headers, t.products, t.categories)


DAILY_CATEGORY_UNITS_SQL = MONTHLY_CATEGORY_REVENUE_SQL.replace(
    "CAST(date_trunc('month', h.sold_at) AS DATE) AS month", "CAST(h.sold_at AS DATE) AS day")
