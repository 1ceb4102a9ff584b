"""Generic record operators on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from counterline.operators.records import coerce_records, insert_missing, rows_containing


def test_coerce_refuses_records_with_bad_numbers(spark):
    raw = spark.createDataFrame([(1, " 12.5 ", "3", "x"), (2, "12,5", "3", "y"),
                                 (3, "", "abc", "z"), (4, "7", " ", "w")],
                                "seq bigint, price string, qty string, note string")
    schema = T.StructType([T.StructField("price", T.DecimalType(18, 2)),
                           T.StructField("qty", T.LongType())])
    rows, refused = coerce_records(raw, schema)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, Decimal("12.50"), 3, "x"),
                                                        (4, Decimal("7.00"), None, "w")]
    assert {r.seq: r.bad_fields for r in refused.collect()} == {2: ["price"], 3: ["qty"]}


def test_insert_missing_keeps_stored_rows_and_first_new_row(spark):
    table = spark.createDataFrame([(1, "a@x", "old")], "id bigint, email string, name string")
    rows = spark.createDataFrame([(5, 2, "a@x", "dup"), (3, 3, "b@x", "first"),
                                  (4, 4, "b@x", "second"), (6, 5, None, "n1"),
                                  (7, 6, None, "n2")],
                                 "seq bigint, id bigint, email string, name string")
    new, refused = insert_missing(table, rows, "email")
    assert sorted(r.name for r in new.collect()) == ["first", "n1", "n2", "old"]
    assert sorted(r.seq for r in refused.collect()) == [4, 5]


def test_rows_breaking_not_null_are_refused_and_claim_nothing(spark):
    table = spark.createDataFrame([(1, "a@x", "old")], "id bigint, email string, name string")
    rows = spark.createDataFrame([(1, 2, "b@x", None), (2, 3, "b@x", "n"), (3, 4, "a@x", None),
                                  (4, 5, "b@x", "late")],
                                 "seq bigint, id bigint, email string, name string")
    new, refused = insert_missing(table, rows, "email", required=("name",))
    assert sorted(r.name for r in new.collect()) == ["n", "old"]
    assert {r.seq: r.reason for r in refused.collect()} == {
        1: "missing_value", 3: "missing_value", 4: "duplicate_key"}


def test_rows_containing_any_field(spark):
    df = spark.createDataFrame([(1, "Ana", None), (2, "Luis", "ANA@x"), (3, "Eva", "e@x")],
                               "id bigint, name string, email string")
    assert sorted(r.id for r in rows_containing(df, "aNa", ["name", "email"]).collect()) == [1, 2]
    assert rows_containing(df, "", ["name"]).count() == 3
