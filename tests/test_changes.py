"""Bulk changes judged on hand-made batches: sale posting, form batches,
field checks and the constraint-checked load."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest

from counterline.operators import forms, posting
from counterline.plans import loading
from counterline.sources import schemas as S

T0 = dt.datetime(2025, 3, 1, 10)


@pytest.fixture(scope="module")
def stored(spark):
    products = spark.createDataFrame([
        (1, "P1", "Cement", None, D("5.00"), D("8.00"), 50, 10, 1, T0),
        (2, "P2", "Nail", None, D("0.10"), D("0.20"), 0, 5, 1, T0)], S.PRODUCTS)
    headers = spark.createDataFrame([
        (10, None, 1, T0, D("8.00"), "completada", "F-000010")], S.SALE_HEADERS)
    lines = spark.createDataFrame([(100, 10, 1, 1, D("8.00"), D("8.00"))], S.SALE_DETAILS)
    return products, headers, lines


def _request(seq, payload):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (seq, 3, T0 + dt.timedelta(minutes=seq), text)


def _item(pid, qty, price, sub):
    return {"id": pid, "codigo": "X", "nombre": "x", "cantidad": qty, "precio": price,
            "subtotal": sub}


# Sale submissions made up for the test, including broken ones.
REQUESTS = [
    _request(1, {"cliente_id": "5", "items": [_item(1, 2, 8.0, 16.0), _item(99, 1, 1.005, 1.005)],
                 "total": 17.004999999999999, "numero_factura": "F-000011"}),
    _request(2, {"cliente_id": None, "items": [], "total": 0, "numero_factura": "F-000012"}),
    _request(3, {"cliente_id": None, "total": 5, "numero_factura": "F-000013"}),
    _request(4, {"cliente_id": None, "items": [_item(1, None, 8.0, 8.0)], "total": 8,
                 "numero_factura": "F-000014"}),
    _request(5, {"cliente_id": None, "items": [_item(1, 1, 8.0, 8.0)], "total": None,
                 "numero_factura": "F-000015"}),
    _request(6, {"cliente_id": None, "items": [_item(2, 3, 0.2, 0.6)], "numero_factura": None}),
    _request(7, {"cliente_id": None, "items": [_item(1, 1, 8.0, 8.0)], "total": 8,
                 "numero_factura": "F-000010"}),
    _request(8, '{"cliente_id": "7", "items": [{"id": 1,'),
    _request(9, ""),
    _request(10, {"cliente_id": None, "items": [_item(1, 1, 8.0, 8.0)], "total": 8,
                  "numero_factura": "F-000011"}),
    _request(11, {"cliente_id": None, "items": [_item(1, 1, 8.0, 8.0)], "total": None,
                  "numero_factura": "F-000016"}),
    _request(12, {"cliente_id": None, "items": [_item(1, 4, 8.0, 32.0)], "total": 32,
                  "numero_factura": "F-000016"}),
]


def test_posting_outcomes_ids_and_stock(spark, stored):
    products, headers, lines = stored
    requests = spark.createDataFrame(REQUESTS + [REQUESTS[0]], S.SALE_REQUESTS)
    result = posting.post_sale_requests(requests, headers, lines, products)
    out = {r.seq: r for r in result.outcomes.collect()}
    assert len(out) == 12
    assert {k: v.reason for k, v in out.items()} == {
        1: None, 2: "no_items", 3: "no_items", 4: "bad_item", 5: "null_total", 6: None,
        7: "duplicate_invoice", 8: "bad_json", 9: "bad_json", 10: "duplicate_invoice",
        11: "null_total", 12: None}
    assert (out[1].sale_id, out[6].sale_id, out[12].sale_id) == (11, 12, 13)
    assert out[1].total == D("17.01") and out[6].total == D("0.00") and out[1].line_count == 2
    new_lines = sorted((r.line_id, r.sale_id, r.product_id, r.quantity, r.unit_price, r.subtotal)
                       for r in result.new_lines.collect())
    assert new_lines == [(101, 11, 1, 2, D("8.00"), D("16.00")),
                         (102, 11, 99, 1, D("1.01"), D("1.01")),
                         (103, 12, 2, 3, D("0.20"), D("0.60")),
                         (104, 13, 1, 4, D("8.00"), D("32.00"))]
    stock = {r.product_id: r.stock for r in result.products.collect()}
    assert stock == {1: 44, 2: -3}
    heads = {r.sale_id: r for r in result.new_headers.collect()}
    assert heads[11].customer_id == 5 and heads[12].customer_id is None
    assert heads[11].status == "completada" and heads[11].sold_at == T0 + dt.timedelta(minutes=1)
    assert result.quarantine.count() == 9


def test_parse_keeps_items_in_payload_order(spark):
    requests = spark.createDataFrame([REQUESTS[0]], S.SALE_REQUESTS)
    row = posting.parse_sale_requests(requests).first()
    assert [i.product_id for i in row["items"]] == [1, 99] and row.customer_id == 5


def _product_form(seq, action, pid, code, name, cost, sale, stock, minimum, cat):
    return (seq, T0, 1, action, pid, code, name, None, cost, sale, stock, minimum, cat)


def test_product_forms_batch(spark, stored):
    products, _, lines = stored
    rows = [
        _product_form(1, "create", None, "N1", "New", "1.00", "2.00", "5", "1", "1"),
        _product_form(2, "create", None, "N1", "Again", "1.00", "2.00", "5", "1", "1"),
        _product_form(3, "create", None, "P1", "Taken", "1.00", "2.00", "5", "1", "1"),
        _product_form(4, "create", None, "N2", "Bad", "12,50", "2.00", "5", "1", "1"),
        _product_form(5, "update", 2, None, "Nail v2", "0.10", "0.30", "7", "5", "1"),
        _product_form(6, "update", 2, None, "Nail v3", "0.10", "0.40", "9", "5", "1"),
        _product_form(7, "update", 77, None, "Ghost", "1", "1", "1", "1", "1"),
        _product_form(8, "delete", 1, None, None, None, None, None, None, None),
        _product_form(9, "create", None, "N3", "Neg", "1.00", "-2.00", "5", "1", "1"),
        _product_form(10, "create", None, " N4 ", " Spaced ", " 1.5 ", "2", " 3", "0", " 2 "),
    ]
    batch = forms.apply_product_forms(spark.createDataFrame(rows + rows[:1], S.PRODUCT_FORMS),
                                      products, lines)
    out = {r.seq: (r.outcome, r.reason, r.target_id) for r in batch.outcomes.collect()}
    assert out == {1: ("applied", None, 3), 2: ("rejected", "duplicate_code", None),
                   3: ("rejected", "duplicate_code", None), 4: ("rejected", "invalid_field", None),
                   5: ("applied", None, 2), 6: ("applied", None, 2),
                   7: ("ignored", "unknown_id", 77), 8: ("rejected", "in_use", 1),
                   9: ("rejected", "invalid_field", None), 10: ("applied", None, 4)}
    table = {r.product_id: r for r in batch.table.collect()}
    assert set(table) == {1, 2, 3, 4}
    assert (table[2].name, table[2].sale_price, table[2].stock, table[2].code) == (
        "Nail v3", D("0.40"), 9, "P2")
    assert table[4].cost_price == D("1.50") and table[4].created_at == T0
    assert batch.quarantine.count() == 5


def test_customer_forms_batch(spark):
    people = spark.createDataFrame([
        (1, "Ana", "Ruiz", "ana@x.com", None, None, None, T0),
        (2, "Luis", "Paz", "luis@x.com", None, None, None, T0)], S.CUSTOMERS)
    headers = spark.createDataFrame([(1, 2, 1, T0, D("1.00"), "completada", None)],
                                    S.SALE_HEADERS)
    # Contact details made up for the test.
    rows = [
        (1, T0, 1, "create", None, "Eva", "Sol", "ana@x.com", "555-1", None, None),
        (2, T0, 1, "create", None, "Eva", "Sol", "ANA@x.com", "555 1", None, None),
        (3, T0, 1, "create", None, "Ivo", "Mar", "ANA@x.com", None, None, None),
        (4, T0, 1, "update", 1, "Ana", "Ruiz", "ana@x.com", "(555) 1", None, None),
        (5, T0, 1, "update", 1, "Ana", "Ruiz", "  ", "+502 555", None, None),
        (6, T0, 1, "create", None, " ", "Sol", None, None, None, None),
        (7, T0, 1, "delete", 2, None, None, None, None, None, None),
        (8, T0, 1, "delete", 9, None, None, None, None, None, None),
        (9, T0, 1, "create", None, "Teo", "Gil", "teo@x", None, None, None),
    ]
    batch = forms.apply_customer_forms(spark.createDataFrame(rows, S.CUSTOMER_FORMS), people,
                                       headers)
    out = {r.seq: (r.outcome, r.reason) for r in batch.outcomes.collect()}
    assert out == {1: ("rejected", "duplicate_email"), 2: ("applied", None),
                   3: ("rejected", "duplicate_email"), 4: ("rejected", "invalid_field"),
                   5: ("applied", None), 6: ("rejected", "invalid_field"),
                   7: ("rejected", "in_use"), 8: ("ignored", "unknown_id"),
                   9: ("rejected", "invalid_field")}
    table = {r.customer_id: r for r in batch.table.collect()}
    assert table[1].email is None and table[3].email == "ANA@x.com"


def test_field_checks(spark):
    rows = [(1, T0, 1, "create", None, "", "L", "a b@c.d", "(555)", None, None),
            (2, T0, 1, "create", None, "F", "L", "a@b.c\n", "555$+-", None, None),
            (3, T0, 1, "delete", 3, None, None, None, None, None, None)]
    got = {r.seq: r.failures for r in
           forms.validate_customer_records(spark.createDataFrame(rows, S.CUSTOMER_FORMS)).collect()}
    assert got == {1: ["first_name:required", "email:format", "phone:format"],
                   2: ["email:format"], 3: ["first_name:required", "last_name:required"]}
    prows = [_product_form(1, "create", None, "", "N", "-1", "x", " ", "-0", "-3"),
             _product_form(2, "delete", 1, None, None, None, None, None, None, None)]
    got = {r.seq: r.failures for r in
           forms.validate_product_records(spark.createDataFrame(prows, S.PRODUCT_FORMS)).collect()}
    assert got == {1: ["code:required", "stock:required", "cost_price:negative"]}


def test_category_forms_batch(spark, stored):
    products = stored[0]
    cats = spark.createDataFrame([(1, "Tools", None), (2, "Paint", "")], S.CATEGORIES)
    rows = [(1, T0, 1, "create", None, "Tools", "again"), (2, T0, 1, "delete", 1, None, None),
            (3, T0, 1, "delete", 2, None, None), (4, T0, 1, "update", 5, "X", None),
            (5, T0, 1, "create", None, "  ", None)]
    batch = forms.apply_category_forms(spark.createDataFrame(rows, S.CATEGORY_FORMS), cats,
                                       products)
    out = {r.seq: (r.outcome, r.reason, r.target_id) for r in batch.outcomes.collect()}
    assert out == {1: ("applied", None, 3), 2: ("rejected", "in_use", 1), 3: ("applied", None, 2),
                   4: ("ignored", "unknown_id", 5), 5: ("rejected", "invalid_field", None)}
    assert sorted(r.category_id for r in batch.table.collect()) == [1, 3]


def test_load_refuses_broken_rows_and_wrong_types(spark):
    root = tempfile.mkdtemp(prefix="load-")
    good = {name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()}
    good["customers"] = spark.createDataFrame([
        (1, "A", "B", "x@y.z", None, None, None, T0), (1, "C", "D", None, None, None, None, T0),
        (2, "E", None, None, None, None, None, T0), (3, "G", "H", "q@y.z", None, None, None, T0),
        (4, "I", "J", "q@y.z", None, None, None, T0), (5, "K", "L", None, None, None, None, T0)],
        S.CUSTOMERS)
    for name, df in good.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    counts = {r.table_name: (r.rows_read, r.rows_valid, r.rows_rejected) for r in
              loading.load_store_tables(spark, root, out_dir=tempfile.mkdtemp()).collect()}
    assert counts["customers"] == (6, 1, 5)
    bad = tempfile.mkdtemp(prefix="load-bad-")
    for name, df in good.items():
        if name == "products":
            df = df.withColumn("stock", df["stock"].cast("string"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(loading.SchemaMismatch):
        loading.load_store_tables(spark, bad, out_dir=tempfile.mkdtemp())
