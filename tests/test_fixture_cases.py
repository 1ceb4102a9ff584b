"""Hand-made store tables that pin thresholds, NULLs, ties, day boundaries,
binary text order and half-up rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import sf_dir
from counterline.operators import catalog, customers, inventory, invoices, rankings, sales
from counterline.plans import sales as sales_jobs
from counterline.sources import schemas as S

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def store(spark):
    def frame(schema, rows):
        return spark.createDataFrame(rows, schema)

    categories = frame(S.CATEGORIES, [(1, "Fasteners", "Bolts, nuts"), (2, "Ángulos", ""),
                                      (3, "empty", None)])
    products = frame(S.PRODUCTS, [
        (1, "A1", 'Bolt 3/4", zinc', None, D("1.00"), D("2.50"), 0, 10, 1, T0),
        (2, "A2", "Nut", None, D("0.50"), D("1.00"), 3, 10, 1, T0),
        (3, "A3", "Washer", None, D("0.10"), D("0.25"), 5, 10, 1, T0),
        (4, "B1", "Ángulo", None, D("5.00"), D("10.00"), 10, 10, 2, T0),
        (5, "B2", "Brace 100%", None, D("2.00"), D("4.00"), 11, 10, 2, T0),
        (6, "C1", "Oversold", None, D("3.00"), D("7.00"), -2, 4, None, T0),
        (7, "C2", "No minimum", None, D("1.00"), D("3.00"), 0, 0, None, T0)])
    people = frame(S.CUSTOMERS, [
        (1, "Zoe", "Ash", "zoe@example.com", None, None, None, T0),
        (2, "Álex", "Birch", None, None, None, None, T0),
        (3, "ana", "Cole", None, None, None, None, T0)])
    headers = frame(S.SALE_HEADERS, [
        (1, 1, 1, dt.datetime(2024, 2, 28, 23, 59, 59, 999999), D("9.50"), "completada", "F-000001"),
        (2, 1, 1, dt.datetime(2024, 2, 29), D("2.75"), "completada", "F-000002"),
        (3, None, 1, dt.datetime(2024, 2, 29, 23, 59, 59), D("40.00"), "completada", "F-000003"),
        (4, 2, 1, dt.datetime(2024, 3, 1), D("5.00"), "completada", None),
        (5, 2, 1, dt.datetime(2024, 2, 1, 12), D("1.00"), "completada", "F-999999")])
    lines = frame(S.SALE_DETAILS, [
        (1, 1, 1, 2, D("2.50"), D("5.00")), (2, 1, 1, 1, D("2.50"), D("2.50")),
        (3, 1, 2, 2, D("1.00"), D("2.00")), (4, 2, 1, 1, D("2.50"), D("2.50")),
        (5, 2, 3, 1, D("0.25"), D("0.25")), (6, 3, 4, 4, D("10.00"), D("40.00")),
        (7, 4, 99, 1, D("5.00"), D("5.00"))])
    return dict(categories=categories, products=products, customers=people, headers=headers,
                lines=lines)


def ids(df, col="product_id", order="position"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_best_sellers_tie_break_and_orphans(store):
    top = rankings.best_sellers(store["lines"], store["products"], store["categories"], 10)
    assert ids(top) == [1, 4, 2, 3]
    first = top.where("product_id = 1").first()
    assert (first.units_sold, first.revenue, first.sale_count) == (4, D("10.00"), 2)
    assert [r.top3 for r in top.orderBy("position").collect()] == [True, True, True, False]


def test_low_stock_ratio_order_null_first(store):
    report = inventory.low_stock_report(store["products"], store["categories"])
    assert ids(report) == [7, 6, 1, 2, 3, 4]
    assert ids(inventory.stock_alerts(store["products"], 5)) == [7, 6, 1, 2, 3]


def test_lowest_stock_absolute_order(store):
    assert ids(inventory.lowest_stock(store["products"], 5)) == [6, 1, 7, 2, 3]


def test_severity_and_priority_bands(store):
    rows = {r.product_id: r for r in
            inventory.low_stock_report(store["products"], store["categories"]).collect()}
    severity = {k: v.severity for k, v in rows.items()}
    priority = {k: v.priority for k, v in rows.items()}
    assert severity == {1: "AGOTADO", 7: "AGOTADO", 2: "CRÍTICO", 3: "CRÍTICO", 6: "CRÍTICO",
                        4: "BAJO"}
    assert priority == {1: "URGENTE", 7: "URGENTE", 2: "ALTA", 6: "ALTA", 3: "MEDIA", 4: "MEDIA"}
    assert rows[6].shortfall == 6


def test_low_stock_summary(store):
    r = inventory.low_stock_summary(store["products"]).first()
    assert (r.low_count, r.zero_count, r.below_smallest_minimum) == (6, 2, 1)


def test_low_stock_summary_without_low_products(spark):
    none_low = spark.createDataFrame(
        [(1, "X", "x", None, D("1.00"), D("2.00"), 5, 1, None, T0)], S.PRODUCTS)
    r = inventory.low_stock_summary(none_low).first()
    assert (r.low_count, r.zero_count, r.below_smallest_minimum) == (0, 0, 0)


def test_day_boundaries(store):
    day = sales.daily_sales_summary(store["headers"], dt.date(2024, 2, 29)).first()
    assert (day.sale_count, day.revenue, day.avg_sale) == (2, D("42.75"), D("21.38"))
    empty = sales.daily_sales_summary(store["headers"], dt.date(2023, 1, 1)).collect()
    assert [(r.sale_count, r.revenue, r.avg_sale) for r in empty] == [(0, D("0.00"), D("0.00"))]


def test_period_leap_day_inclusive(store):
    p = sales.period_summary(store["headers"], dt.date(2024, 2, 28), dt.date(2024, 3, 1)).first()
    assert (p.sale_count, p.revenue, p.avg_sale, p.period_days) == (4, D("57.25"), D("14.31"), 3)
    with pytest.raises(ValueError):
        sales.period_summary(store["headers"], dt.date(2024, 3, 2), dt.date(2024, 3, 1))


def test_daily_report_total_row_on_empty_day(store):
    rows = sales.daily_sales_report(store["headers"], store["customers"],
                                    dt.date(2023, 1, 1)).collect()
    assert len(rows) == 1 and rows[0].is_total and rows[0].total == D("0.00")
    assert rows[0].customer_name == "TOTAL"


def test_customer_stats_half_up_average(store):
    stats = {r.customer_id: r for r in
             customers.customer_stats(store["customers"], store["headers"]).collect()}
    assert (stats[1].purchase_count, stats[1].amount, stats[1].avg_amount) == (2, D("12.25"),
                                                                              D("6.13"))
    assert (stats[3].purchase_count, stats[3].amount, stats[3].avg_amount,
            stats[3].last_purchase) == (0, D("0.00"), None, None)


def test_customer_history_line_counts(store):
    hist = customers.customer_history(store["customers"], store["headers"], store["lines"])
    counts = {r.sale_id: r.line_count for r in hist.collect()}
    assert counts == {1: 3, 2: 2, 4: 1, 5: 0}
    positions = {r.sale_id: r.position for r in hist.collect()}
    assert positions[2] == 1 and positions[1] == 2 and positions[4] == 1 and positions[5] == 2


def test_category_counts_binary_order(store):
    df = catalog.category_product_counts(store["categories"], store["products"])
    assert [(r.name, r.product_count) for r in df.orderBy("position").collect()] == [
        ("Fasteners", 3), ("empty", 0), ("Ángulos", 2)]
    assert [r.description_text for r in df.orderBy("position").collect()] == [
        "Bolts, nuts", "Sin descripción", "Sin descripción"]


def test_customer_directory_binary_order(store):
    assert ids(customers.customer_directory(store["customers"]), "customer_id") == [1, 3, 2]


def test_invoice_totals(store):
    r = invoices.invoice_totals(store["headers"]).where("sale_id = 2").first()
    assert (r.subtotal, r.tax, r.grand_total) == (D("2.75"), D("0.33"), D("3.08"))


def test_recompute_totals_only_empty_sale_changes(store):
    changed = invoices.recompute_sale_totals(store["headers"], store["lines"]) \
        .where("changed").collect()
    assert [(r.sale_id, r.total) for r in changed] == [(5, D("0.00"))]


def test_invoice_numbers_continue_from_highest_sale_id(store, spark):
    got = invoices.assign_invoice_numbers(store["headers"], 2, dt.datetime(2024, 3, 5))
    assert [r.invoice_number for r in got.orderBy("ordinal").collect()] == ["F-1000000",
                                                                            "F-1000001"]
    none = spark.createDataFrame([], S.SALE_HEADERS)
    got = invoices.assign_invoice_numbers(none, 2, dt.datetime(2024, 3, 5))
    assert [r.invoice_number for r in got.orderBy("ordinal").collect()] == ["F-202403001",
                                                                            "F-202403002"]


def test_sale_summary_counts_known_products_only(store):
    rows = {r.sale_id: r for r in
            invoices.sale_summary(store["headers"], store["lines"], store["products"]).collect()}
    assert (rows[4].line_count, rows[4].unit_count) == (0, 0)
    assert (rows[1].line_count, rows[1].unit_count, rows[1].tax) == (3, 5, D("0.00"))


def test_invoice_document_for_walk_in(store):
    doc = invoices.invoice_documents(store["headers"], store["lines"], store["products"],
                                     store["customers"]).where("sale_id = 3").first()
    assert doc.customer_name == "Cliente General" and doc.tax_id == "N/A"
    assert [line.line_id for line in doc.lines] == [6] and doc.lines[0].description == ""


def test_period_jobs_refuse_reversed_dates_before_any_work(spark):
    for job in (sales_jobs.period_sales_report, sales_jobs.period_summary):
        with pytest.raises(ValueError):
            job(spark, sf_dir("sf0.001"), start="2026-06-30", end="2026-06-01")
