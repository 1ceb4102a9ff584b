"""Approximate figures that stay cheap over long histories.

* distinct customers per day: DataSketches HLL sketches (``hll_sketch_agg``),
  merged map-side; small days are counted exactly by the sketch's list and
  set modes, large ones with about 0.8% relative error (2^14 buckets). The
  sketches can also be stored per day and unioned for longer periods;
* sale-total quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  rank error 1/accuracy of the row count;
* heavy-hitter products: per-product line counts are aggregated map-side
  (one partial row per product and task), which is already exact and as
  cheap as a sketch, so the reported counts carry no estimation error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.dates import calendar_day

QUANTILES = (0.5, 0.9, 0.99)


def daily_customer_sketches(headers: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of the registered customers per calendar day."""
    dated = headers.where(F.col("sold_at").isNotNull())
    return dated.groupBy(calendar_day("sold_at").alias("day")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))


def approx_distinct_customers_daily(headers: DataFrame, lg_k: int = 14) -> DataFrame:
    sketches = daily_customer_sketches(headers, lg_k)
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"))


def approx_sale_total_quantiles(headers: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                accuracy: int = 10_000) -> DataFrame:
    qs = F.array(*(F.lit(float(q)) for q in quantiles))
    agg = headers.agg(F.percentile_approx("total", qs, accuracy).alias("_v"))
    return agg.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("decimal(18,2)"))


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sale lines, with line counts."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("line_count") >= total * F.lit(share)) \
        .select("product_id", F.col("line_count").cast("bigint"))
