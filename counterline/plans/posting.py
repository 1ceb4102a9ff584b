"""Sale posting jobs: parse raw submissions, post them in bulk.

The stored fact tables are never rewritten. A posting run writes, under a
new folder: the sale_headers and sale_details rows it appends (a table is its
base folder plus its added folders), the full products table with reduced
stock, the quarantine of refused submissions, and the per-request outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.functions.numbering import materialize
from counterline.operators import posting as ops
from counterline.plans.common import job_output, tables
from counterline.sources.tables import SALE_MONTH, with_sale_month
from counterline.sources.writers import write_table


def parse_sale_requests(spark: SparkSession, path: str) -> DataFrame:
    return ops.parse_sale_requests(tables(spark, path).sale_requests)


_PARSED_SQL = """
WITH r AS (SELECT DISTINCT * FROM sale_requests),
v AS (
  SELECT seq, user_id, received_at,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS valid_json
  FROM r),
j AS (
  SELECT seq, user_id, received_at,
         CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS payload,
         coalesce(json_type(valid_json) = 'OBJECT', false) AS is_object
  FROM v),
p AS (
  SELECT seq, user_id, received_at, is_object,
         CASE WHEN is_object THEN TRY_CAST(payload->>'$.cliente_id' AS BIGINT) END AS customer_id,
         CASE WHEN is_object THEN payload->>'$.numero_factura' END AS invoice_number,
         CASE WHEN is_object THEN
           CASE WHEN NOT list_contains(json_keys(payload), 'total') THEN CAST(0 AS DECIMAL(18,2))
                ELSE CAST(round(TRY_CAST(payload->>'$.total' AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))
           END END AS total,
         CASE WHEN is_object THEN list_contains(json_keys(payload), 'total') END AS has_total,
         CASE WHEN is_object THEN
           coalesce(list_transform(
             CAST(CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN payload->'$.items' END
                  AS JSON[]),
             lambda x: {'product_id': TRY_CAST(x->>'$.id' AS BIGINT),
                   'quantity': TRY_CAST(x->>'$.cantidad' AS BIGINT),
                   'unit_price': CAST(round(TRY_CAST(x->>'$.precio' AS DECIMAL(38,18)), 2)
                                      AS DECIMAL(18,2)),
                   'subtotal': CAST(round(TRY_CAST(x->>'$.subtotal' AS DECIMAL(38,18)), 2)
                                    AS DECIMAL(18,2))}), []) END AS items
  FROM j)
SELECT seq, user_id, received_at, customer_id, invoice_number, total, items,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN len(items) = 0 THEN 'no_items'
            WHEN list_bool_or(list_transform(items, lambda x: x.product_id IS NULL OR x.quantity IS NULL
                 OR x.unit_price IS NULL OR x.subtotal IS NULL)) THEN 'bad_item'
            WHEN has_total AND total IS NULL THEN 'null_total' END AS reason
FROM p
"""

PARSE_SALE_REQUESTS_SQL = _PARSED_SQL


def write_posting(posting: ops.Posting, out: str) -> DataFrame:
    """Write everything a posting run changes under ``out`` and return its
    stored outcomes."""
    write_table(posting.outcomes, out + "/outcomes")
    write_table(with_sale_month(posting.new_headers), out + "/sale_headers_added",
                partition_by=[SALE_MONTH])
    write_table(posting.new_lines, out + "/sale_details_added")
    write_table(posting.products, out + "/products")
    write_table(posting.quarantine, out + "/quarantine")
    return posting.outcomes.sparkSession.read.schema(posting.outcomes.schema) \
        .parquet(out + "/outcomes")


def post_sale_requests(spark: SparkSession, path: str, out_dir: str | None = None,
                       write_files: bool = True) -> DataFrame:
    """Post every distinct submission; returns one outcome row per seq."""
    t = tables(spark, path)
    posting = ops.post_sale_requests(t.sale_requests, t.sale_headers, t.sale_details, t.products)
    if not write_files:
        return materialize(posting.outcomes, "posting-outcomes")
    return write_posting(posting, job_output(spark, "post_sale_requests", out_dir))


POST_SALE_REQUESTS_SQL = f"""
WITH parsed AS ({_PARSED_SQL}),
stored AS (SELECT DISTINCT invoice_number FROM sale_headers WHERE invoice_number IS NOT NULL),
claims AS (
  SELECT invoice_number, min(seq) AS first_seq FROM parsed
  WHERE reason IS NULL AND invoice_number IS NOT NULL
    AND invoice_number NOT IN (SELECT invoice_number FROM stored)
  GROUP BY invoice_number),
judged AS (
  SELECT p.*,
         CASE WHEN p.reason IS NOT NULL THEN p.reason
              WHEN p.invoice_number IS NOT NULL AND (
                   p.invoice_number IN (SELECT invoice_number FROM stored)
                   OR p.seq <> (SELECT first_seq FROM claims c WHERE c.invoice_number = p.invoice_number))
              THEN 'duplicate_invoice' END AS final_reason
  FROM parsed p),
numbered AS (
  SELECT seq, (SELECT coalesce(max(sale_id), 0) FROM sale_headers)
              + row_number() OVER (ORDER BY seq) AS sale_id
  FROM judged WHERE final_reason IS NULL)
SELECT j.seq, CASE WHEN j.final_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       j.final_reason AS reason, n.sale_id, j.invoice_number,
       CASE WHEN j.final_reason IS NULL THEN CAST(len(j.items) AS INTEGER) END AS line_count,
       CASE WHEN j.final_reason IS NULL THEN j.total END AS total
FROM judged j LEFT JOIN numbered n ON n.seq = j.seq
"""
