"""Customer jobs: directory, profiles, history, statistics, top accounts,
duplicate emails, search and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize, with_position
from counterline.functions.text import is_blank
from counterline.operators import customers as ops
from counterline.operators.records import judge_missing
from counterline.plans.sales import _avg_sql
from counterline.plans.common import job_output, tables
from counterline.sources.tables import distinct_seq, table_path
from counterline.sources.writers import write_table

DEFAULT_CUSTOMER_TERM = "MEL"


def customer_directory(spark: SparkSession, path: str) -> DataFrame:
    return ops.customer_directory(tables(spark, path).customers)


def _na(col: str) -> str:
    return f"coalesce(nullif({col}, ''), 'N/A') AS {col}"


CUSTOMER_DIRECTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY first_name, customer_id) AS position, customer_id,
       first_name || ' ' || last_name AS full_name, {_na('email')}, {_na('phone')},
       {_na('tax_id')}, {_na('address')}
FROM customers
"""


def customer_profiles(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.customer_profiles(t.customers, t.sale_headers)


CUSTOMER_PROFILES_SQL = """
SELECT i.customer_id, c.customer_id IS NOT NULL AS found,
       c.first_name || ' ' || c.last_name AS full_name, c.registered_at,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(nullif(c.email, ''), 'N/A') END AS email,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(nullif(c.phone, ''), 'N/A') END AS phone,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(nullif(c.tax_id, ''), 'N/A') END AS tax_id,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(nullif(c.address, ''), 'N/A') END
         AS address
FROM (SELECT DISTINCT customer_id FROM sale_headers WHERE customer_id IS NOT NULL) i
LEFT JOIN customers c ON c.customer_id = i.customer_id
"""


def customer_history(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.customer_history(t.customers, t.sale_headers, t.sale_details)


CUSTOMER_HISTORY_SQL = """
SELECT h.customer_id, h.sale_id,
       row_number() OVER (PARTITION BY h.customer_id ORDER BY h.sold_at DESC NULLS LAST, h.sale_id)
         AS position,
       h.sold_at, h.total, h.status, h.invoice_number, coalesce(l.n, 0) AS line_count
FROM sale_headers h
LEFT JOIN (SELECT sale_id, count(*) AS n FROM sale_details GROUP BY sale_id) l
  ON l.sale_id = h.sale_id
WHERE h.customer_id IN (SELECT customer_id FROM customers)
"""


def customer_stats(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.customer_stats(t.customers, t.sale_headers)


CUSTOMER_STATS_SQL = f"""
SELECT c.customer_id, coalesce(s.n, 0) AS purchase_count,
       CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS amount,
       CAST({_avg_sql('s.amount', 's.n')} AS DECIMAL(18,2)) AS avg_amount, s.last_purchase
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total) AS amount, max(sold_at) AS last_purchase
           FROM sale_headers GROUP BY customer_id) s ON s.customer_id = c.customer_id
"""


def top_customers(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    t = tables(spark, path)
    return ops.top_customers(t.customers, t.sale_headers, n)


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY s.amount DESC, c.customer_id) AS position, c.customer_id,
       c.first_name || ' ' || c.last_name AS full_name, s.n AS purchase_count,
       CAST(s.amount AS DECIMAL(28,2)) AS amount
FROM customers c
JOIN (SELECT customer_id, count(*) AS n, sum(total) AS amount FROM sale_headers
      GROUP BY customer_id) s ON s.customer_id = c.customer_id
ORDER BY s.amount DESC, c.customer_id LIMIT 10
"""


def duplicate_customer_emails(spark: SparkSession, path: str) -> DataFrame:
    return ops.duplicate_customer_emails(tables(spark, path).customers)


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT email_key, list_sort(list(customer_id)) AS customer_ids, count(*) AS holders
FROM (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key
      FROM customers)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(*) >= 2
"""


def search_rows(spark: SparkSession, path: str, term: str = DEFAULT_CUSTOMER_TERM) -> DataFrame:
    return ops.search_rows(tables(spark, path).customers, term)


SEARCH_ROWS_SQL = """
SELECT customer_id, first_name, last_name, email, phone, address, tax_id
FROM customers
WHERE coalesce(contains(lower(first_name), lower('MEL')), false)
   OR coalesce(contains(lower(last_name), lower('MEL')), false)
   OR coalesce(contains(lower(email), lower('MEL')), false)
   OR coalesce(contains(lower(phone), lower('MEL')), false)
   OR coalesce(contains(lower(address), lower('MEL')), false)
   OR coalesce(contains(lower(tax_id), lower('MEL')), false)
"""


def customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.customer_cohorts(t.customers, t.sale_headers)


CUSTOMER_COHORTS_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month
  FROM sale_headers
  WHERE sold_at IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort,
       CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN f ON m.customer_id = f.customer_id JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2
"""


def merge_duplicate_customers(spark: SparkSession, path: str,
                              out_dir: str | None = None) -> DataFrame:
    """Merges customers who share an email into the one with the lowest id.
    Returns who was merged into whom and how many sales moved; also writes the
    new customers and sale_headers tables."""
    t = tables(spark, path)
    groups = materialize(ops.shared_email_groups(t.customers), "shared-emails")
    merged = materialize(ops.merged_away(t.customers, groups), "merged-customers")
    out = job_output(spark, "merge_duplicate_customers", out_dir)
    write_table(ops.customers_after_merge(t.customers, groups, merged), table_path(out, "customers"))
    write_table(ops.sales_after_merge(t.sale_headers, merged), table_path(out, "sale_headers"))
    sales = t.sale_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))
    return merged.join(sales, "customer_id", "left").select(
        "customer_id", "merged_into", F.coalesce("sales", F.lit(0)).alias("sales_moved"))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, min(customer_id) OVER (
                    PARTITION BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS merged_into
           FROM customers WHERE regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> '')
SELECT customer_id, merged_into,
       (SELECT count(*) FROM sale_headers h WHERE h.customer_id = k.customer_id) AS sales_moved
FROM k WHERE customer_id > merged_into
"""


def insert_missing_customers(spark: SparkSession, path: str,
                             out_dir: str | None = None) -> DataFrame:
    """Loads the customers submitted for creation that are not stored yet; the
    load can be repeated. Returns one row per submission with the id it got or
    the reason it was skipped; also writes the new customers table and the
    skipped rows."""
    t = tables(spark, path)
    forms = distinct_seq(t.customer_forms.where("action = 'create'").drop("customer_id")) \
        .withColumn("email", F.when(~is_blank("email"), F.col("email")))
    judged = materialize(judge_missing(t.customers, forms, "email", ("first_name", "last_name")),
                         "customer-load")
    last = t.customers.agg(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    numbers = with_position(judged.where("reason is null").select("seq"), [F.col("seq").asc()]) \
        .select("seq", (last + F.col("position")).alias("customer_id"))
    reason = F.when(F.col("reason") == "missing_value", "missing_name") \
        .when(F.col("reason") == "duplicate_key", "duplicate_email")
    loaded = materialize(judged.join(numbers, "seq", "left").withColumn("reason", reason)
                         .withColumn("registered_at", F.col("submitted_at")), "customer-load")
    out = job_output(spark, "insert_missing_customers", out_dir)
    write_table(t.customers.unionByName(loaded.where("reason is null").select(*t.customers.columns)),
                table_path(out, "customers"))
    write_table(loaded.where("reason is not null"), f"{out}/skipped")
    return loaded.select("seq", F.col("reason").isNull().alias("inserted"), "reason", "customer_id")


INSERT_MISSING_CUSTOMERS_SQL = """
WITH f AS (SELECT DISTINCT seq, first_name, last_name,
                  CASE WHEN trim(email) <> '' THEN email END AS email
           FROM customer_forms WHERE action = 'create'),
judged AS (
  SELECT seq, CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
    WHEN email IN (SELECT email FROM customers WHERE email IS NOT NULL)
      OR seq > min(CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN seq END)
               OVER (PARTITION BY email) AND email IS NOT NULL THEN 'duplicate_email' END AS reason
  FROM f)
SELECT seq, reason IS NULL AS inserted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(customer_id) FROM customers)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS customer_id
FROM judged
"""
