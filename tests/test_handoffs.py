"""Cases between jobs and formats: malformed sale payloads, checkout files that
posting reads, empty exports, large equal baskets, early and deep pages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from counterline.operators import sales
from counterline.operators.posting import parse_sale_requests
from counterline.plans import carts, posting
from counterline.sources import schemas as S
from counterline.sources.tables import read_table
from counterline.sources.writers import export_csv, read_exported_csv

ITEM = {"id": 1, "cantidad": 2, "precio": 1.5, "subtotal": 3.0}       # made up for the tests


def payload(*items, **more):
    return json.dumps({"cliente_id": None, "items": list(items), "total": 3, **more})


@pytest.mark.parametrize("text,reason", [
    (payload(ITEM), None),
    (payload({**ITEM, "cantidad": 2.0}), None),
    (payload({**ITEM, "cantidad": 2.5}), "bad_item"),
    (payload(ITEM, "text among objects"), "bad_item"),
    (payload(ITEM, None), "bad_item"),
    (payload(), "no_items"),
    (payload(ITEM) + " and more", "bad_json"),
    (payload(ITEM) + "] x", "bad_json"),
    (payload(ITEM) + "} x", "bad_json"),
    (payload(ITEM) + "," + payload(ITEM), "bad_json"),
    ("[1]", "bad_json"), ("", "bad_json"), (None, "bad_json"),
])
def test_payload_reasons(spark, text, reason):
    rows = spark.createDataFrame([(1, 1, None, text)],
                                 "seq bigint, user_id bigint, received_at timestamp_ntz, payload string")
    row = parse_sale_requests(rows).first()
    assert row.reason == reason
    if reason is None:
        assert row["items"][0].quantity == 2


def test_posting_checkout_files_equals_posting_carts(spark, tmp_path):
    """Both ways from carts to sales accept the same ones."""
    stored = sf_dir("sf0.001")
    carts.checkout_carts(spark, stored, str(tmp_path)).collect()
    (job,) = os.listdir(tmp_path)
    folder = tmp_path / job
    for name in ("sale_headers", "sale_details", "products"):
        os.symlink(f"{stored}/{name}.parquet", folder / f"{name}.parquet")
    accepted = lambda rows: {(r.seq, r.sale_id, r.invoice_number, r.line_count, r.total)
                             for r in rows.collect() if r.outcome == "accepted"}
    direct = accepted(carts.post_cart_sales(spark, stored))
    assert direct and accepted(posting.post_sale_requests(spark, str(folder))) == direct


def test_empty_export_has_its_header(spark, tmp_path):
    rows = read_table(spark, sf_dir("sf0.001"), "categories").where("false")
    path = export_csv(rows, str(tmp_path / "none"))
    assert [r.value for r in spark.read.text(path).collect()] == ['"category_id","name","description"']
    assert read_exported_csv(spark, path, rows.schema).count() == 0


def test_pages_in_another_order(spark):
    from counterline.plans.sales import page_rows, sort_columns
    headers = read_table(spark, sf_dir("sf0.001"), "sale_headers")
    order = [r.sale_id for r in headers.orderBy(F.col("total").desc(), "sale_id").collect()]
    found = page_rows(spark, sf_dir("sf0.001"), 3, 10, "total DESC").orderBy("position").collect()
    assert [r.sale_id for r in found] == order[30:40]
    with pytest.raises(ValueError):
        sort_columns("total SIDEWAYS")


def test_pages_with_undated_sales_and_past_the_end(spark):
    rows = [(i, None, 1, None if i % 3 == 0 else dt.datetime(2025, 1, 1 + i % 4, i), None, "x", None)
            for i in range(20)]
    headers = spark.createDataFrame(rows, S.SALE_HEADERS)
    customers = spark.createDataFrame([], S.CUSTOMERS)
    order = [r.sale_id for r in headers.orderBy(*sales.ledger_order()).collect()]
    for page in range(6):
        found = sales.ledger_page(headers, customers, page, 4).orderBy("position").collect()
        assert [(r.position, r.sale_id) for r in found] == [
            (n + 1, order[n]) for n in range(page * 4, min(page * 4 + 4, 20))]


@pytest.mark.parametrize("page", [0, 7, 60])
def test_pages_equal_a_plain_sort(spark, page):
    headers = read_table(spark, sf_dir("sf0.001"), "sale_headers")
    customers = read_table(spark, sf_dir("sf0.001"), "customers")
    order = [r.sale_id for r in headers.orderBy(*sales.ledger_order()).collect()]
    found = sales.ledger_page(headers, customers, page, 10).orderBy("position").collect()
    assert [r.sale_id for r in found] == order[page * 10:page * 10 + 10]
