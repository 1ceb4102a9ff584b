"""Streaming jobs run to completion over the tables under a path.

Each run takes a fresh checkpoint folder under the session's checkpoint root
and a fresh output folder, processes everything available (availableNow),
and returns the job's current result, which equals its batch twin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.plans.common import job_output, tables
from counterline.session import checkpoint_root, new_output_dir
from counterline.sources.tables import table_path
from counterline.sources.writers import write_table
from counterline.streaming import jobs
from counterline.streaming.sources import stream_table


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    return new_output_dir(spark, job, checkpoint_root(spark)), job_output(spark, job, out_dir)


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_daily_totals(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    ckpt, out = _folders(spark, "stream_daily_totals", out_dir)
    _finish(jobs.run_daily_totals(spark, stream_table(spark, path, "sale_headers"), ckpt, out))
    result = jobs.current_daily_totals(spark, out)
    return result if result is not None else spark.createDataFrame(
        [], "day date, sale_count bigint, revenue decimal(28,2)")


STREAM_DAILY_TOTALS_SQL = """
SELECT CAST(sold_at AS DATE) AS day, count(*) AS sale_count,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM sale_headers WHERE sold_at IS NOT NULL GROUP BY 1
"""


def stream_best_sellers(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, path)
    ckpt, out = _folders(spark, "stream_best_sellers", out_dir)
    _finish(jobs.run_best_sellers(spark, stream_table(spark, path, "sale_details"), t.products,
                                  ckpt, out))
    result = jobs.current_best_sellers(spark, out, t.products, t.categories)
    return result if result is not None else spark.createDataFrame(
        [], "position bigint, product_id bigint, code string, product_name string, "
            "category_name string, units_sold bigint, revenue decimal(28,2), sale_count bigint")


STREAM_BEST_SELLERS_SQL = """
WITH t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
                  CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue,
                  count(DISTINCT sale_id) AS sale_count
           FROM sale_details GROUP BY product_id)
SELECT row_number() OVER (ORDER BY t.units_sold DESC, t.product_id) AS position, t.product_id,
       p.code, p.name AS product_name, c.name AS category_name, t.units_sold, t.revenue,
       t.sale_count
FROM t JOIN products p ON p.product_id = t.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
ORDER BY t.units_sold DESC, t.product_id LIMIT 10
"""


def stream_stock_alerts(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    t = tables(spark, path)
    ckpt, out = _folders(spark, "stream_stock_alerts", out_dir)
    _finish(jobs.run_stock_alerts(spark, stream_table(spark, path, "sale_details"), t.products,
                                  ckpt, out, trigger=jobs.Trigger(available_now=True)))
    result = jobs.current_stock_alerts(spark, out)
    return result if result is not None else spark.createDataFrame(
        [], "position bigint, product_id bigint, code string, product_name string, "
            "stock bigint, min_stock bigint")


STREAM_STOCK_ALERTS_SQL = """
WITH cur AS (
  SELECT p.product_id, p.code, p.name, p.min_stock,
         p.stock - CAST(coalesce(u.units, 0) AS BIGINT) AS stock
  FROM products p
  LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM sale_details GROUP BY product_id) u
    ON u.product_id = p.product_id)
SELECT row_number() OVER (ORDER BY CAST(stock AS DOUBLE) / nullif(min_stock, 0) ASC NULLS FIRST,
                          product_id) AS position,
       product_id, code, name AS product_name, stock, min_stock
FROM cur WHERE stock <= min_stock
ORDER BY CAST(stock AS DOUBLE) / nullif(min_stock, 0) ASC NULLS FIRST, product_id LIMIT 5
"""


def stream_replay_cart_events(spark: SparkSession, path: str,
                              out_dir: str | None = None) -> DataFrame:
    ckpt, out = _folders(spark, "stream_replay_cart_events", out_dir)
    _finish(jobs.run_cart_replay(spark, stream_table(spark, path, "cart_events"), ckpt, out))
    result = jobs.current_carts(spark, out)
    return result if result is not None else spark.createDataFrame(
        [], "cart_id bigint, product_id bigint, position int, quantity bigint, "
            "unit_price decimal(18,2), subtotal decimal(38,2)")


def stream_post_sale_requests(spark: SparkSession, path: str,
                              out_dir: str | None = None) -> DataFrame:
    """Posts submissions as they arrive; also writes the products table with the
    stock that the posted sales leave."""
    t = tables(spark, path)
    ckpt, out = _folders(spark, "stream_post_sale_requests", out_dir)
    _finish(jobs.run_sale_posting(spark, stream_table(spark, path, "sale_requests"),
                                  stream_table(spark, path, "sale_headers"), t.sale_headers,
                                  t.sale_details, t.products, out, ckpt))
    write_table(jobs.posted_products(spark, out, t.products), table_path(out, "products"))
    result = jobs.posted_outcomes(spark, out)
    return result if result is not None else spark.createDataFrame(
        [], "seq bigint, outcome string, reason string, sale_id bigint, invoice_number string, "
            "line_count int, total decimal(18,2)")
