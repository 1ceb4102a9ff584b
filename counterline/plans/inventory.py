"""Inventory jobs: low-stock report and alerts, stock decrements, physical
counts, reconciliation and days of cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.operators import inventory as ops
from counterline.plans.common import deliver, job_output, latest_sale_day, tables
from counterline.sources.writers import export_json, write_report_csv, write_table


def low_stock_report(spark: SparkSession, path: str, out_dir: str | None = None,
                     write_file: bool = True, single_file: bool = False) -> DataFrame:
    """Low-stock list; also written as the CSV report (code, product,
    category, stock, minimum, severity) in position order."""
    t = tables(spark, path)
    result = ops.low_stock_report(t.products, t.categories)
    if not write_file:
        return result
    return deliver(result, "low_stock_report", lambda rows: write_report_csv(
        rows, job_output(spark, "low_stock_report", out_dir),
        [("code", "Código"), ("product_name", "Producto"), ("category_name", "Categoría"),
         ("stock", "Stock Actual"), ("min_stock", "Stock Mínimo"), ("severity", "Estado")],
        [F.col("position").asc()], single_file=single_file))


LOW_STOCK_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY CAST(p.stock AS DOUBLE) / nullif(p.min_stock, 0) ASC NULLS FIRST,
                          p.product_id) AS position,
       p.product_id, p.code, p.name AS product_name, c.name AS category_name, p.stock, p.min_stock,
       CASE WHEN p.stock = 0 THEN 'AGOTADO' WHEN 2 * p.stock <= p.min_stock THEN 'CRÍTICO'
            ELSE 'BAJO' END AS severity,
       CASE WHEN p.stock = 0 THEN 'URGENTE' WHEN 10 * p.stock <= 3 * p.min_stock THEN 'ALTA'
            ELSE 'MEDIA' END AS priority,
       p.min_stock - p.stock AS shortfall
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
WHERE p.stock <= p.min_stock
"""


def low_stock_summary(spark: SparkSession, path: str) -> DataFrame:
    return ops.low_stock_summary(tables(spark, path).products)


LOW_STOCK_SUMMARY_SQL = """
WITH low AS (SELECT stock, min_stock FROM products WHERE stock <= min_stock)
SELECT CAST(count(*) AS BIGINT) AS low_count,
       CAST(count(*) FILTER (WHERE stock = 0) AS BIGINT) AS zero_count,
       CAST(count(*) FILTER (WHERE stock < (SELECT min(min_stock) FROM low)) AS BIGINT)
         AS below_smallest_minimum
FROM low
"""


def lowest_stock(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return ops.lowest_stock(tables(spark, path).products, n)


LOWEST_STOCK_SQL = """
SELECT row_number() OVER (ORDER BY stock, product_id) AS position, product_id, code,
       name AS product_name, stock, min_stock,
       CASE WHEN stock = 0 THEN 'AGOTADO' WHEN 2 * stock <= min_stock THEN 'CRÍTICO'
            ELSE 'BAJO' END AS severity
FROM products WHERE stock <= min_stock
ORDER BY stock, product_id LIMIT 5
"""


def stock_alerts_feed(spark: SparkSession, path: str, n: int = 5, out_dir: str | None = None,
                      write_file: bool = True) -> DataFrame:
    """The n worst stock ratios, also written as JSON records."""
    result = ops.stock_alerts(tables(spark, path).products, n)
    if not write_file:
        return result
    return deliver(result, "stock_alerts_feed", lambda rows: export_json(
        rows.coalesce(1), job_output(spark, "stock_alerts_feed", out_dir)))


STOCK_ALERTS_FEED_SQL = """
SELECT row_number() OVER (ORDER BY CAST(stock AS DOUBLE) / nullif(min_stock, 0) ASC NULLS FIRST,
                          product_id) AS position,
       product_id, code, name AS product_name, stock, min_stock
FROM products WHERE stock <= min_stock
ORDER BY CAST(stock AS DOUBLE) / nullif(min_stock, 0) ASC NULLS FIRST, product_id LIMIT 5
"""


def decrement_stock(spark: SparkSession, path: str, out_dir: str | None = None,
                    write_file: bool = True) -> DataFrame:
    """Stock after subtracting every sale line; also writes the new products
    table with the reduced stock."""
    t = tables(spark, path)
    result = ops.decrement_stock(t.products, t.sale_details)
    if not write_file:
        return result
    return deliver(result, "decrement_stock", lambda rows: write_table(
        ops.products_with_stock(t.products, rows, "stock_after"),
        job_output(spark, "decrement_stock", out_dir) + "/products"))


DECREMENT_STOCK_SQL = """
SELECT p.product_id, p.stock AS stock_before, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
       p.stock - CAST(coalesce(u.units, 0) AS BIGINT) AS stock_after
FROM products p
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM sale_details GROUP BY product_id) u
  ON p.product_id = u.product_id
"""


def apply_stock_counts(spark: SparkSession, path: str, out_dir: str | None = None,
                       write_files: bool = True) -> DataFrame:
    """Latest usable physical count per code written over the stock; writes
    the new products table and the quarantine of refused counts."""
    t = tables(spark, path)
    result, refused = ops.apply_stock_counts(t.products, t.stock_counts)
    if not write_files:
        return result
    out = job_output(spark, "apply_stock_counts", out_dir)
    write_table(refused, out + "/quarantine")
    return deliver(result, "apply_stock_counts", lambda rows: write_table(
        ops.products_with_stock(t.products, rows, "stock"), out + "/products"))


_WINNING_COUNTS_SQL = """
winning AS (
  SELECT code, arg_max(seq, seq) AS count_seq, arg_max(counted_stock, seq) AS counted_stock,
         arg_max(counted_at, seq) AS counted_at
  FROM (SELECT DISTINCT * FROM stock_counts) s
  WHERE counted_stock IS NOT NULL
  GROUP BY code)
"""

APPLY_STOCK_COUNTS_SQL = f"""
WITH {_WINNING_COUNTS_SQL}
SELECT p.product_id, p.code, p.stock AS stock_before, coalesce(w.counted_stock, p.stock) AS stock,
       w.count_seq
FROM products p LEFT JOIN winning w ON p.code = w.code
"""


def stock_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.stock_reconciliation(t.products, t.stock_counts)


STOCK_RECONCILIATION_SQL = f"""
WITH {_WINNING_COUNTS_SQL}
SELECT p.product_id, p.code, p.stock AS book_stock, w.counted_stock,
       w.counted_stock - p.stock AS difference,
       CAST((w.counted_stock - p.stock) * p.cost_price AS DECIMAL(38,2)) AS value_difference,
       w.counted_at
FROM products p JOIN winning w ON p.code = w.code
"""


def default_cover_as_of(headers: DataFrame) -> dt.datetime:
    """Midnight after the latest sale day: the window covers whole days."""
    day = latest_sale_day(headers) + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day)


def stock_cover_days(spark: SparkSession, path: str, as_of: dt.datetime | None = None,
                     window_days: int = 30) -> DataFrame:
    t = tables(spark, path)
    as_of = as_of or default_cover_as_of(t.sale_headers)
    return ops.stock_cover_days(t.products, t.sale_details, t.sale_headers, as_of, window_days)


STOCK_COVER_DAYS_SQL = """
WITH as_of AS (SELECT CAST(max(CAST(sold_at AS DATE)) + 1 AS TIMESTAMP) AS t FROM sale_headers),
recent AS (
  SELECT d.product_id, sum(d.quantity) AS units
  FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id, as_of
  WHERE h.sold_at >= as_of.t - INTERVAL 30 DAY AND h.sold_at < as_of.t
  GROUP BY d.product_id)
SELECT p.product_id, p.stock, CAST(coalesce(r.units, 0) AS BIGINT) AS recent_units,
       coalesce(r.units, 0) / 30.0 AS daily_rate,
       CASE WHEN coalesce(r.units, 0) / 30.0 > 0 THEN p.stock / (coalesce(r.units, 0) / 30.0) END
         AS cover_days
FROM products p LEFT JOIN recent r ON p.product_id = r.product_id
"""


def category_stock_value(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.category_stock_value(t.products, t.categories)


CATEGORY_STOCK_VALUE_SQL = """
SELECT c.category_id, any_value(c.name) AS category_name, count(*) AS products,
       CAST(sum(p.stock) AS BIGINT) AS units_on_hand,
       CAST(sum(p.stock * p.cost_price) AS DECIMAL(38,2)) AS cost_value,
       CAST(sum(p.stock * p.sale_price) AS DECIMAL(38,2)) AS sale_value
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_id
"""


def stock_count_variances(spark: SparkSession, path: str) -> DataFrame:
    """Each physical count explained by the one before it and the sales between."""
    t = tables(spark, path)
    return ops.stock_count_variances(t.products, t.stock_counts, t.sale_details, t.sale_headers)


STOCK_COUNT_VARIANCES_SQL = """
WITH c AS (
  SELECT p.product_id, s.seq, p.cost_price, s.counted_at, s.counted_stock,
         lag(s.counted_at) OVER w AS previous_at, lag(s.counted_stock) OVER w AS previous_stock,
         row_number() OVER w AS n
  FROM (SELECT DISTINCT * FROM stock_counts WHERE counted_stock IS NOT NULL) s
  JOIN products p ON p.code = s.code
  WINDOW w AS (PARTITION BY p.product_id ORDER BY s.counted_at, s.seq)),
u AS (
  SELECT c.product_id, c.seq, sum(d.quantity) AS units
  FROM c JOIN sale_details d ON d.product_id = c.product_id
  JOIN sale_headers h ON h.sale_id = d.sale_id
   AND h.sold_at >= c.previous_at AND h.sold_at < c.counted_at
  GROUP BY ALL),
v AS (
  SELECT c.*, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold
  FROM c LEFT JOIN u ON u.product_id = c.product_id AND u.seq = c.seq WHERE c.n > 1)
SELECT product_id, seq, previous_at, counted_at, previous_stock, units_sold, counted_stock,
       counted_stock - (previous_stock - units_sold) AS difference,
       CAST((counted_stock - (previous_stock - units_sold)) * cost_price AS DECIMAL(38,2))
         AS value_difference
FROM v
"""
