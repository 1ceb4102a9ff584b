"""Sinks: lossless CSV and JSON round trips, report CSV layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from counterline.plans import rankings, sales
from counterline.sources import schemas as S
from counterline.sources.writers import (export_csv, export_json, read_exported_csv,
                                         read_exported_json, write_report_csv)
from conftest import sf_dir

T = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)

# Product rows made up for the test: quotes, commas, line breaks, accents,
# outer spaces, empty text next to NULL, zero values.
AWKWARD_PRODUCTS = [
    (1, "A1", 'Bolt 3/4", zinc', "line one\nline two", Decimal("0.00"), Decimal("1.50"), 0, 0,
     None, T),
    (2, " B2 ", "Ángulo ½ ³ #5 100%", "", Decimal("-1.25"), Decimal("0.10"), -3, 7, 4,
     dt.datetime(2024, 1, 1)),
    (3, "C3", "comma, and \"quote\"", None, Decimal("12345.67"), Decimal("2.00"), 5, 1, 9, None),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(AWKWARD_PRODUCTS, S.PRODUCTS).repartition(2)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_csv(df, path)
    back = read_exported_csv(spark, path, S.PRODUCTS)
    assert _rows(back) == _rows(df)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(path + "/part-*"))
    assert '"",' in text or ',""' in text  # empty text is a quoted empty field
    assert ',,' in text or text.rstrip().endswith(",")  # NULL is an empty unquoted field


def test_csv_round_trip_of_whole_table(spark):
    products = spark.read.schema(S.PRODUCTS).parquet(os.path.join(sf_dir("sf0.001"),
                                                                  "products.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_csv(products, path)
    assert _rows(read_exported_csv(spark, path, S.PRODUCTS)) == _rows(products)


def test_json_round_trip_keeps_nulls(spark):
    rows = [(1, None, 3, T, Decimal("10.50"), "completada", None),
            (2, 7, 1, None, Decimal("0.00"), "", "F-000002")]
    df = spark.createDataFrame(rows, S.SALE_HEADERS)
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "out")
    export_json(df, path)
    assert _rows(read_exported_json(spark, path, S.SALE_HEADERS)) == _rows(df)
    line = next(ln for p in glob.glob(path + "/part-*") for ln in open(p) if '"sale_id":1' in ln)
    assert '"customer_id":null' in line and '"total":10.50' in line
    assert "2024-05-06T07:08:09.123456" in line


def test_report_csv_header_and_order(spark):
    df = spark.createDataFrame([(2, 'Nut "M6"', True), (1, "Bolt, zinc", False)],
                               "position bigint, name string, flag boolean")
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_report_csv(df, path, [("position", "Posición"), ("name", "Producto")],
                     [F.col("position").asc()], single_file=True)
    files = glob.glob(path + "/part-*")
    assert len(files) == 1
    raw = open(files[0], "rb").read().decode("utf-8")
    assert raw == 'Posición,Producto\r\n1,"Bolt, zinc"\r\n2,"Nut ""M6"""\r\n'


def test_best_seller_report_file(spark):
    out = tempfile.mkdtemp(prefix="best-")
    rows = rankings.best_sellers_report(spark, sf_dir("sf0.001"), n=10, out_dir=out).collect()
    files = glob.glob(out + "/best_sellers_report-*/part-*")
    text = open(files[0], "rb").read().decode("utf-8").split("\r\n")
    assert text[0] == ("Posición,Código,Producto,Categoría,Cantidad Vendida,Ingresos Totales,"
                       "Número de Ventas")
    assert len([ln for ln in text[1:] if ln]) == len(rows)
    assert text[1].startswith("1,")


def test_daily_report_file_total_last(spark):
    out = tempfile.mkdtemp(prefix="daily-")
    result = sales.daily_sales_report(spark, sf_dir("sf0.001"), out_dir=out)
    n = result.count()
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(
        glob.glob(out + "/daily_sales_report-*")[0])
    lines = []
    for p in sorted(glob.glob(out + "/daily_sales_report-*/part-*")):
        lines += [ln for ln in open(p, "rb").read().decode("utf-8").split("\r\n")[1:] if ln]
    assert back.count() == n
    assert lines[-1].startswith(",,,TOTAL,")
