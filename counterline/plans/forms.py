"""Form jobs: coerce and validate submissions, apply product, customer and
category batches, and physical stock counts.

An apply job writes, under a new folder, the whole new table and the
quarantine of refused submissions, and returns one outcome row per seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.functions.numbering import materialize
from counterline.operators import forms as ops
from counterline.plans.common import job_output, tables
from counterline.sources.writers import write_table


def coerce_product_forms(spark: SparkSession, path: str) -> DataFrame:
    return ops.coerce_product_forms(tables(spark, path).product_forms)


def _blank_sql(col: str) -> str:
    return f"(coalesce(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '') = '')"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _money_sql(col: str) -> str:
    t = _trim_sql(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END")


def _int_sql(col: str) -> str:
    t = _trim_sql(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _parsed_sql(col: str) -> str:
    return _money_sql(col) if col in ops.PRICE_FIELDS else _int_sql(col)


def _failures_sql(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_BAD_FIELDS_SQL = _failures_sql([(f"NOT {_blank_sql(c)} AND ({_parsed_sql(c)}) IS NULL", c)
                                 for c in ops.PRODUCT_NUMBER_FIELDS])

COERCE_PRODUCT_FORMS_SQL = f"""
SELECT seq, action, product_id, code, name, description,
       {', '.join(f'{_parsed_sql(c)} AS {c}' for c in ops.PRODUCT_NUMBER_FIELDS)},
       CAST({_BAD_FIELDS_SQL} AS VARCHAR[]) AS bad_fields
FROM (SELECT DISTINCT * FROM product_forms)
"""


def validate_product_records(spark: SparkSession, path: str) -> DataFrame:
    return ops.validate_product_records(tables(spark, path).product_forms)


def _negative_sql(col: str) -> str:
    t = _trim_sql(col)
    return (f"coalesce(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND TRY_CAST({t} AS DOUBLE) < 0, false)")


_PRODUCT_FAILURES_SQL = _failures_sql(
    [(_blank_sql(c), f"{c}:required") for c in ops.PRODUCT_REQUIRED]
    + [(_negative_sql(c), f"{c}:negative") for c in ops.PRICE_FIELDS + ops.STOCK_FIELDS])

VALIDATE_PRODUCT_RECORDS_SQL = f"""
SELECT seq, CAST({_PRODUCT_FAILURES_SQL} AS VARCHAR[]) AS failures,
       len({_PRODUCT_FAILURES_SQL}) = 0 AS valid
FROM (SELECT DISTINCT * FROM product_forms) WHERE action IN ('create', 'update')
"""


def validate_customer_records(spark: SparkSession, path: str) -> DataFrame:
    return ops.validate_customer_records(tables(spark, path).customer_forms)


_CUSTOMER_FAILURES_SQL = _failures_sql([
    (_blank_sql("first_name"), "first_name:required"),
    (_blank_sql("last_name"), "last_name:required"),
    (f"NOT {_blank_sql('email')} AND NOT coalesce(regexp_full_match(email, "
     f"'[^\\s@]+@[^\\s@]+\\.[^\\s@]+'), false)", "email:format"),
    (f"NOT {_blank_sql('phone')} AND NOT coalesce(regexp_full_match(phone, '[0-9\\s+$-]+'), false)",
     "phone:format")])

VALIDATE_CUSTOMER_RECORDS_SQL = f"""
SELECT seq, CAST({_CUSTOMER_FAILURES_SQL} AS VARCHAR[]) AS failures,
       len({_CUSTOMER_FAILURES_SQL}) = 0 AS valid
FROM (SELECT DISTINCT * FROM customer_forms)
"""


def validate_category_records(spark: SparkSession, path: str) -> DataFrame:
    return ops.validate_category_records(tables(spark, path).category_forms)


_CATEGORY_FAILURES_SQL = _failures_sql([(_blank_sql("name"), "name:required")])

VALIDATE_CATEGORY_RECORDS_SQL = f"""
SELECT seq, CAST({_CATEGORY_FAILURES_SQL} AS VARCHAR[]) AS failures,
       len({_CATEGORY_FAILURES_SQL}) = 0 AS valid
FROM (SELECT DISTINCT * FROM category_forms) WHERE action IN ('create', 'update')
"""


def _run_batch(spark: SparkSession, batch: ops.FormBatch, job: str, table: str,
               out_dir: str | None, write_files: bool) -> DataFrame:
    if not write_files:
        return materialize(batch.outcomes, f"{job}-outcomes")
    out = job_output(spark, job, out_dir)
    write_table(batch.outcomes, f"{out}/outcomes")
    write_table(batch.table, f"{out}/{table}")
    write_table(batch.quarantine, f"{out}/quarantine")
    return spark.read.schema(batch.outcomes.schema).parquet(f"{out}/outcomes")


def apply_product_forms(spark: SparkSession, path: str, out_dir: str | None = None,
                        write_files: bool = True) -> DataFrame:
    t = tables(spark, path)
    batch = ops.apply_product_forms(t.product_forms, t.products, t.sale_details)
    return _run_batch(spark, batch, "apply_product_forms", "products", out_dir, write_files)


APPLY_PRODUCT_FORMS_SQL = f"""
WITH f AS (
  SELECT seq, action, product_id, code, name, submitted_at,
         {', '.join(f'{_parsed_sql(c)} AS {c}' for c in ops.PRODUCT_NUMBER_FIELDS)}
  FROM (SELECT DISTINCT * FROM product_forms)),
j AS (
  SELECT f.*,
         f.product_id IN (SELECT product_id FROM products) AS known,
         f.product_id IN (SELECT product_id FROM sale_details) AS in_use,
         f.code IN (SELECT code FROM products) AS code_taken,
         action IN ('create', 'update') AND (
           {_blank_sql('f.name')} OR f.category_id IS NULL OR f.cost_price IS NULL
           OR f.sale_price IS NULL OR f.stock IS NULL OR f.min_stock IS NULL
           OR (action = 'create' AND {_blank_sql('f.code')})
           OR f.cost_price < 0 OR f.sale_price < 0 OR f.stock < 0 OR f.min_stock < 0) AS invalid
  FROM f),
firsts AS (
  SELECT code, min(seq) AS first_seq FROM j
  WHERE action = 'create' AND NOT invalid AND NOT coalesce(code_taken, false) AND code IS NOT NULL
  GROUP BY code),
r AS (
  SELECT j.*,
         CASE WHEN action IN ('update', 'delete') AND NOT coalesce(known, false) THEN 'unknown_id'
              END AS ignored,
         CASE WHEN invalid THEN 'invalid_field'
              WHEN action = 'create' AND (coalesce(code_taken, false)
                   OR seq <> (SELECT first_seq FROM firsts WHERE firsts.code = j.code))
                THEN 'duplicate_code'
              WHEN action = 'delete' AND coalesce(in_use, false) THEN 'in_use'
              WHEN action NOT IN ('create', 'update', 'delete') THEN 'unknown_action' END AS rejected
  FROM j),
o AS (
  SELECT seq, action, product_id,
         CASE WHEN ignored IS NOT NULL THEN 'ignored' WHEN rejected IS NOT NULL THEN 'rejected'
              ELSE 'applied' END AS outcome,
         coalesce(ignored, rejected) AS reason
  FROM r)
SELECT seq, action,
       CASE WHEN action = 'create' THEN
         CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(product_id), 0) FROM products)
              + row_number() OVER (PARTITION BY action = 'create' AND outcome = 'applied'
                                   ORDER BY seq) END
       ELSE product_id END AS target_id,
       outcome, reason
FROM o
"""


def apply_customer_forms(spark: SparkSession, path: str, out_dir: str | None = None,
                         write_files: bool = True) -> DataFrame:
    t = tables(spark, path)
    batch = ops.apply_customer_forms(t.customer_forms, t.customers, t.sale_headers)
    return _run_batch(spark, batch, "apply_customer_forms", "customers", out_dir, write_files)


APPLY_CUSTOMER_FORMS_SQL = f"""
WITH f AS (
  SELECT seq, action, customer_id, first_name, last_name, phone,
         CASE WHEN {_blank_sql('email')} THEN NULL ELSE email END AS email
  FROM (SELECT DISTINCT * FROM customer_forms)),
j AS (
  SELECT f.*,
         f.customer_id IN (SELECT customer_id FROM customers) AS known,
         f.customer_id IN (SELECT customer_id FROM sale_headers WHERE customer_id IS NOT NULL)
           AS in_use,
         EXISTS (SELECT 1 FROM customers c WHERE c.email = f.email
                 AND (f.customer_id IS NULL OR c.customer_id <> f.customer_id)) AS email_taken,
         action IN ('create', 'update') AND len({_CUSTOMER_FAILURES_SQL}) > 0 AS invalid
  FROM f),
firsts AS (
  SELECT email, min(seq) AS first_seq FROM j
  WHERE action IN ('create', 'update') AND NOT invalid AND NOT email_taken AND email IS NOT NULL
    AND NOT (action = 'update' AND NOT coalesce(known, false))
  GROUP BY email),
r AS (
  SELECT j.*,
         CASE WHEN action IN ('update', 'delete') AND NOT coalesce(known, false) THEN 'unknown_id'
              END AS ignored,
         CASE WHEN invalid THEN 'invalid_field'
              WHEN action IN ('create', 'update') AND email IS NOT NULL AND (email_taken
                   OR seq <> (SELECT first_seq FROM firsts WHERE firsts.email = j.email))
                THEN 'duplicate_email'
              WHEN action = 'delete' AND coalesce(in_use, false) THEN 'in_use'
              WHEN action NOT IN ('create', 'update', 'delete') THEN 'unknown_action' END AS rejected
  FROM j),
o AS (
  SELECT seq, action, customer_id,
         CASE WHEN ignored IS NOT NULL THEN 'ignored' WHEN rejected IS NOT NULL THEN 'rejected'
              ELSE 'applied' END AS outcome,
         coalesce(ignored, rejected) AS reason
  FROM r)
SELECT seq, action,
       CASE WHEN action = 'create' THEN
         CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(customer_id), 0) FROM customers)
              + row_number() OVER (PARTITION BY action = 'create' AND outcome = 'applied'
                                   ORDER BY seq) END
       ELSE customer_id END AS target_id,
       outcome, reason
FROM o
"""


def apply_category_forms(spark: SparkSession, path: str, out_dir: str | None = None,
                         write_files: bool = True) -> DataFrame:
    t = tables(spark, path)
    batch = ops.apply_category_forms(t.category_forms, t.categories, t.products)
    return _run_batch(spark, batch, "apply_category_forms", "categories", out_dir, write_files)


APPLY_CATEGORY_FORMS_SQL = f"""
WITH r AS (
  SELECT seq, action, category_id,
         CASE WHEN action IN ('update', 'delete')
                   AND NOT coalesce(category_id IN (SELECT category_id FROM categories), false)
              THEN 'unknown_id' END AS ignored,
         CASE WHEN action IN ('create', 'update') AND {_blank_sql('name')} THEN 'invalid_field'
              WHEN action = 'delete' AND coalesce(category_id IN (
                   SELECT category_id FROM products WHERE category_id IS NOT NULL), false)
                THEN 'in_use'
              WHEN action NOT IN ('create', 'update', 'delete') THEN 'unknown_action' END AS rejected
  FROM (SELECT DISTINCT * FROM category_forms)),
o AS (
  SELECT seq, action, category_id,
         CASE WHEN ignored IS NOT NULL THEN 'ignored' WHEN rejected IS NOT NULL THEN 'rejected'
              ELSE 'applied' END AS outcome,
         coalesce(ignored, rejected) AS reason
  FROM r)
SELECT seq, action,
       CASE WHEN action = 'create' THEN
         CASE WHEN outcome = 'applied' THEN (SELECT coalesce(max(category_id), 0) FROM categories)
              + row_number() OVER (PARTITION BY action = 'create' AND outcome = 'applied'
                                   ORDER BY seq) END
       ELSE category_id END AS target_id,
       outcome, reason
FROM o
"""
