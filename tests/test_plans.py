"""Physical plan checks: filters reach the Parquet scan, columns are pruned,
no Python UDF sits in a batch operator, and no fact-table window runs
unpartitioned."""

from __future__ import annotations

import datetime as dt

import pytest

from counterline.functions.dates import on_days
from counterline.operators import (catalog, customers, invoices, inventory, rankings, sales)
from counterline.sources.tables import StoreTables
from conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return StoreTables(spark, sf_dir("sf0.01"))


def test_day_range_is_pushed_to_the_scan(t):
    plan = _plan(t.sale_headers.where(on_days("sold_at", dt.date(2026, 6, 1),
                                              dt.date(2026, 6, 30))))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at," in plan
    assert "LessThan(sold_at," in plan


def test_columns_are_pruned(t):
    plan = _plan(rankings.product_totals(t.sale_details))
    assert "ReadSchema: struct<sale_id:bigint,product_id:bigint,quantity:bigint," \
           "subtotal:decimal(18,2)>" in plan


def test_lines_are_aggregated_before_the_product_join(t):
    plan = _plan(rankings.product_sales(t.sale_details, t.products, t.categories))
    join_at = plan.find("Join")
    agg_at = plan.find("HashAggregate(keys=[product_id")
    assert agg_at > join_at > -1  # the aggregate sits below (after) the join in the tree text


@pytest.mark.parametrize("build", [
    lambda t: rankings.best_sellers(t.sale_details, t.products, t.categories, 10),
    lambda t: inventory.low_stock_summary(t.products),
    lambda t: sales.dashboard_kpis(t.sale_headers, t.products, t.customers, dt.date(2026, 6, 1)),
    lambda t: customers.customer_stats(t.customers, t.sale_headers),
    lambda t: invoices.invoice_documents(t.sale_headers, t.sale_details, t.products, t.customers),
    lambda t: catalog.category_product_counts(t.categories, t.products),
])
def test_no_python_and_no_cross_product(t, build):
    plan = _plan(build(t))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_ledger_positions_avoid_a_single_partition_window(t):
    plan = _plan(sales.sales_ledger(t.sale_headers, t.customers))
    # Only the per-partition offset table (one row per range partition) is
    # gathered into one partition.
    assert plan.count("SinglePartition") <= 1
    assert "Window [row_number()" not in plan


def test_walk_in_sales_spread_over_join_keys(spark, t):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales.with_customer_name(t.sale_headers, t.customers))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(_jk" in plan
