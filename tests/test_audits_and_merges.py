"""Small hand-made inputs with the rows that audits, classes, merges and
recommendations must give."""

from __future__ import annotations

import math
from decimal import Decimal

from counterline.operators import customers, inventory, invoices, rankings

D = Decimal


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gaps_lie_between_numbers_of_a_series(spark):
    # Invoice numbers made up for the test.
    numbers = ["F-000001", "F-4", "F-0004", "F-5", "f-9", "-7", "-10", "F-9-1", "F-x", "F-", None]
    headers = spark.createDataFrame([(n,) for n in numbers], "invoice_number string")
    assert _rows(invoices.invoice_number_gaps(headers)) == [("", 8, 9, 2), ("F", 2, 3, 2)]


def test_classes_at_exact_limits(spark, monkeypatch):
    monkeypatch.setattr(rankings, "RUN", 2)     # several runs even for six products
    lines = spark.createDataFrame(
        [(1, 8, D("80.00")), (2, 1, D("10.00")), (3, 1, D("5.00")), (4, 1, D("5.00")),
         (5, -1, D("-3.00")), (99, 1, D("500.00"))],
        "product_id bigint, quantity bigint, subtotal decimal(18,2)")
    products = spark.createDataFrame([(i, D("6.00")) for i in range(1, 7)],
                                     "product_id bigint, cost_price decimal(18,2)")
    assert _rows(rankings.product_abc_classes(lines, products)) == [
        (1, 1, 8, D("80.00"), D("32.00"), "A"), (2, 2, 1, D("10.00"), D("4.00"), "B"),
        (3, 3, 1, D("5.00"), D("-1.00"), "B"), (4, 4, 1, D("5.00"), D("-1.00"), "C"),
        (5, 6, 0, D("0.00"), D("0.00"), "C"), (6, 5, -1, D("-3.00"), D("3.00"), "C")]


def test_merged_customers_keep_their_sales_and_contacts(spark):
    # Contacts made up for the test.
    stored = spark.createDataFrame(
        [(1, "a@x.test", None, "", "T1"), (2, " A@X.test ", "", "Road 2", "T2"),
         (3, "a@x.test", "333", "Road 3", None), (4, None, None, None, None), (5, "", "5", "", None)],
        "customer_id bigint, email string, phone string, address string, tax_id string")
    headers = spark.createDataFrame([(10, 3), (11, 1), (12, None), (13, 3), (14, 77)],
                                    "sale_id bigint, customer_id bigint")
    groups = customers.shared_email_groups(stored)
    merged = customers.merged_away(stored, groups)
    assert _rows(merged) == [(2, 1), (3, 1)]
    after = customers.customers_after_merge(stored, groups, merged)
    assert {r.customer_id: tuple(r)[1:] for r in after.collect()} == {
        1: ("a@x.test", "333", "Road 2", "T1"), 4: (None,) * 4, 5: ("", "5", "", None)}
    assert dict(map(tuple, customers.sales_after_merge(headers, merged).collect())) == {
        10: 1, 11: 1, 12: None, 13: 1, 14: 77}
    assert customers.shared_email_groups(after).count() == 0


def test_count_variances_of_a_product_counted_often(spark):
    """Counts every 20 minutes and a sale every 10, some at the very time of a count."""
    at = "TIMESTAMP_NTZ'2026-01-01' + make_dt_interval(0, 0, {} * id)"
    counts = spark.sql(f"SELECT id AS seq, 'A' AS code, 100 - id AS counted_stock, {at.format(20)} AS counted_at "
                       "FROM range(50)")
    headers = spark.sql(f"SELECT id AS sale_id, {at.format(10)} AS sold_at FROM range(200)")
    lines = spark.sql("SELECT id AS sale_id, 1L AS product_id, id AS quantity FROM range(200)")
    products = spark.sql("SELECT 1L AS product_id, 'A' AS code, 2.00BD AS cost_price")
    found = inventory.stock_count_variances(products, counts, lines, headers)
    assert {r.seq: (r.units_sold, r.difference) for r in found.collect()} == {
        n: (4 * n - 3, 4 * n - 4) for n in range(1, 50)}
    # No row holds all counts of a product.
    assert "collect_list" not in found._jdf.queryExecution().toString()
