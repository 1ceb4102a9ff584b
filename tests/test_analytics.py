"""Queries without a fixed output or with an allowed error: checked against
brute force, stated tolerances or held-out data."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

from pyspark.sql import functions as F

from counterline.operators import approx
from counterline.sources.tables import read_table
from conftest import data_root, sf_dir


def _tables(spark, name="sf0.01"):
    folder = sf_dir(name) if name.startswith("sf") else os.path.join(data_root(), name)
    return {t: read_table(spark, folder, t) for t in
            ("sale_headers", "sale_details", "products", "customers")}


def _level_wise_itemsets(basket_rows, min_count):
    """Exact frequent sets by plain counting, one size at a time: a set can
    only be frequent if the set without its largest item is."""
    baskets_ = [frozenset(b) for b in basket_rows]
    counts = Counter(i for b in baskets_ for i in b)
    level = {(i,): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    items = sorted(i for (i,) in level)
    while level:
        candidates = {s + (i,) for s in level for i in items if i > s[-1]}
        counted = Counter()
        for b in baskets_:
            for c in candidates:
                if b.issuperset(c):
                    counted[c] += 1
        level = {c: n for c, n in counted.items() if n >= min_count}
        found.update(level)
    return found


def test_approx_distinct_customers_within_ten_percent(spark):
    headers = _tables(spark)["sale_headers"]
    exact = {r.day: r.n for r in headers.where(F.col("sold_at").isNotNull()).groupBy(
        F.to_date("sold_at").alias("day")).agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {r.day: r.customers for r in approx.approx_distinct_customers_daily(headers).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert (got[day] == 0) if n == 0 else abs(got[day] - n) <= 0.1 * n


def test_quantiles_are_actual_totals_within_rank_error(spark):
    headers = _tables(spark)["sale_headers"]
    totals = sorted(r.total for r in headers.select("total").collect())
    n = len(totals)
    for r in approx.approx_sale_total_quantiles(headers).collect():
        assert r.value in set(totals)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)


def test_top_products_bounds(spark):
    lines = _tables(spark)["sale_details"]
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.line_count for r in approx.approx_top_products(lines).collect()}
    for pid, c in exact.items():
        if c >= 0.011 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n
