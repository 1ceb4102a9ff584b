"""Invoice and audit jobs: sale details, invoice totals and documents, sale
summaries, total recomputation, mismatch and orphan audits, invoice numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from counterline.operators import invoices as ops
from counterline.plans.common import deliver, job_output, latest_sale_time, tables
from counterline.sources.writers import write_table


def sale_detail_lines(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.sale_detail_lines(t.sale_details, t.products)


SALE_DETAIL_LINES_SQL = """
SELECT d.line_id, d.sale_id, d.product_id, p.code, p.name AS product_name, p.description,
       d.quantity, d.unit_price, d.subtotal
FROM sale_details d JOIN products p ON p.product_id = d.product_id
"""


def sale_summary(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.sale_summary(t.sale_headers, t.sale_details, t.products)


SALE_SUMMARY_SQL = """
SELECT h.sale_id, coalesce(l.n, 0) AS line_count, CAST(coalesce(l.units, 0) AS BIGINT) AS unit_count,
       h.total AS subtotal, CAST(0 AS DECIMAL(18,2)) AS tax, h.total
FROM sale_headers h
LEFT JOIN (SELECT sale_id, count(*) AS n, sum(quantity) AS units FROM sale_details
           WHERE product_id IN (SELECT product_id FROM products) GROUP BY sale_id) l
  ON l.sale_id = h.sale_id
"""


def invoice_totals(spark: SparkSession, path: str, tax_rate: float = ops.TAX_RATE) -> DataFrame:
    return ops.invoice_totals(tables(spark, path).sale_headers, tax_rate)


INVOICE_TOTALS_SQL = """
SELECT sale_id, invoice_number, total AS subtotal,
       CAST(round(total * CAST(0.12 AS DECIMAL(10,6)), 2) AS DECIMAL(18,2)) AS tax,
       CAST(round(total * CAST(1.12 AS DECIMAL(10,6)), 2) AS DECIMAL(18,2)) AS grand_total
FROM sale_headers
"""


def invoice_documents(spark: SparkSession, path: str, tax_rate: float = ops.TAX_RATE) -> DataFrame:
    t = tables(spark, path)
    return ops.invoice_documents(t.sale_headers, t.sale_details, t.products, t.customers, tax_rate)


INVOICE_DOCUMENTS_SQL = """
WITH lines AS (
  SELECT d.sale_id,
         list({'line_id': d.line_id, 'code': p.code, 'product_name': p.name,
               'description': coalesce(p.description, ''), 'quantity': d.quantity,
               'unit_price': d.unit_price, 'subtotal': d.subtotal} ORDER BY d.line_id) AS lines
  FROM sale_details d JOIN products p ON p.product_id = d.product_id
  GROUP BY d.sale_id)
SELECT h.sale_id, h.invoice_number, h.sold_at AS issued_at,
       coalesce(c.first_name || ' ' || c.last_name, 'Cliente General') AS customer_name,
       coalesce(nullif(c.tax_id, ''), 'N/A') AS tax_id,
       coalesce(nullif(c.address, ''), 'N/A') AS address,
       coalesce(nullif(c.phone, ''), 'N/A') AS phone,
       coalesce(nullif(c.email, ''), 'N/A') AS email,
       coalesce(l.lines, []) AS lines,
       h.total AS subtotal,
       CAST(round(h.total * CAST(0.12 AS DECIMAL(10,6)), 2) AS DECIMAL(18,2)) AS tax,
       CAST(round(h.total * CAST(1.12 AS DECIMAL(10,6)), 2) AS DECIMAL(18,2)) AS grand_total
FROM sale_headers h
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN lines l ON l.sale_id = h.sale_id
"""


def recompute_sale_totals(spark: SparkSession, path: str, out_dir: str | None = None,
                          write_file: bool = True) -> DataFrame:
    """Every sale's total reset to its line sum; also writes the new
    sale_headers table."""
    t = tables(spark, path)
    result = ops.recompute_sale_totals(t.sale_headers, t.sale_details)
    if not write_file:
        return result
    return deliver(result, "recompute_sale_totals", lambda rows: write_table(
        ops.headers_with_totals(t.sale_headers, rows),
        job_output(spark, "recompute_sale_totals", out_dir) + "/sale_headers"))


RECOMPUTE_SALE_TOTALS_SQL = """
SELECT h.sale_id, h.total AS stored_total,
       CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS line_total,
       CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS total,
       h.total <> coalesce(l.s, 0) AS changed
FROM sale_headers h
LEFT JOIN (SELECT sale_id, sum(subtotal) AS s FROM sale_details GROUP BY sale_id) l
  ON l.sale_id = h.sale_id
"""


def sale_total_mismatches(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.sale_total_mismatches(t.sale_headers, t.sale_details)


SALE_TOTAL_MISMATCHES_SQL = """
SELECT h.sale_id, h.total, CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS line_total,
       CAST(h.total - coalesce(l.s, 0) AS DECIMAL(29,2)) AS difference,
       coalesce(l.n, 0) AS line_count, h.status
FROM sale_headers h
LEFT JOIN (SELECT sale_id, sum(subtotal) AS s, count(*) AS n FROM sale_details GROUP BY sale_id) l
  ON l.sale_id = h.sale_id
WHERE h.total <> coalesce(l.s, 0)
"""


def orphan_line_audit(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.orphan_line_audit(t.sale_details, t.products, t.sale_headers)


ORPHAN_LINE_AUDIT_SQL = """
SELECT d.line_id, d.sale_id, d.product_id, d.quantity, d.subtotal,
       p.product_id IS NULL AS missing_product, h.sale_id IS NULL AS missing_sale
FROM sale_details d
LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN sale_headers h ON h.sale_id = d.sale_id
WHERE p.product_id IS NULL OR h.sale_id IS NULL
"""


def invoice_number_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Missing invoice numbers per series, which an inspector asks to explain."""
    return ops.invoice_number_gaps(tables(spark, path).sale_headers)


INVOICE_NUMBER_GAPS_SQL = """
WITH n AS (SELECT DISTINCT split_part(invoice_number, '-', 1) AS series,
                  TRY_CAST(split_part(invoice_number, '-', 2) AS BIGINT) AS number
           FROM sale_headers WHERE regexp_full_match(invoice_number, '[^-]*-[0-9]{1,18}')),
g AS (SELECT series, number, lead(number) OVER (PARTITION BY series ORDER BY number) AS next FROM n)
SELECT series, number + 1 AS first_missing, next - 1 AS last_missing,
       next - number - 1 AS missing_count
FROM g WHERE next > number + 1
"""


def assign_invoice_numbers(spark: SparkSession, path: str, n: int = 1,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Next invoice numbers; ``as_of`` defaults to the latest sale time (it
    only matters when the last number cannot be continued)."""
    t = tables(spark, path)
    as_of = as_of or latest_sale_time(t.sale_headers) or dt.datetime(1970, 1, 1)
    return ops.assign_invoice_numbers(t.sale_headers, n, as_of)


ASSIGN_INVOICE_NUMBERS_SQL = """
WITH last AS (SELECT arg_max_null(invoice_number, sale_id) AS inv,
                     strftime(max(sold_at), '%Y%m') AS ym FROM sale_headers),
p AS (SELECT inv, ym, string_split(inv, '-') AS parts FROM last),
b AS (
  SELECT CASE WHEN inv IS NOT NULL AND len(parts) = 2
                   AND regexp_full_match(parts[2], '\\s*[+-]?[0-9]+(_[0-9]+)*\\s*')
              THEN parts[1] ELSE 'F' END AS prefix,
         CASE WHEN inv IS NOT NULL AND len(parts) = 2
                   AND regexp_full_match(parts[2], '\\s*[+-]?[0-9]+(_[0-9]+)*\\s*')
              THEN CAST(regexp_replace(parts[2], '[\\s_]', '', 'g') AS BIGINT)
              ELSE CAST(ym AS BIGINT) * 1000 END AS v
  FROM p)
SELECT CAST(k.ordinal AS INTEGER) AS ordinal, prefix || '-' || printf('%06d', v + k.ordinal)
       AS invoice_number
FROM b, range(1, 2) k(ordinal)
"""
