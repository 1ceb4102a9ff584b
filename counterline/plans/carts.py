"""Cart jobs: replay, merge, stock checks, pricing, checkout and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.operators import carts as ops
from counterline.operators import posting as posting_ops
from counterline.plans.common import deliver, job_output, tables
from counterline.plans.posting import write_posting
from counterline.sources.tables import table_path
from counterline.sources.writers import write_table


def replay_cart_events(spark: SparkSession, path: str) -> DataFrame:
    return ops.replay_cart_events(tables(spark, path).cart_events)


_VALID_ADD_SQL = ("op = 'add' AND product_id IS NOT NULL AND quantity IS NOT NULL "
                  "AND unit_price IS NOT NULL AND quantity > 0")

_REPLAY_CTE_SQL = f"""
ev AS (SELECT DISTINCT * FROM {{events}}),
c AS (SELECT cart_id, max(seq) AS c FROM ev WHERE op = 'clear' GROUP BY cart_id),
r AS (SELECT cart_id, product_id, max(seq) AS r FROM ev
      WHERE op = 'remove' AND product_id IS NOT NULL GROUP BY cart_id, product_id),
m AS (
  SELECT ev.* FROM ev LEFT JOIN c ON c.cart_id = ev.cart_id
  LEFT JOIN r ON r.cart_id = ev.cart_id AND r.product_id = ev.product_id
  WHERE (({_VALID_ADD_SQL.replace('product_id', 'ev.product_id')})
         OR (op = 'set' AND ev.product_id IS NOT NULL AND quantity IS NOT NULL))
    AND ev.seq > greatest(coalesce(c.c, -9223372036854775807), coalesce(r.r, -9223372036854775807))),
e AS (
  SELECT cart_id, product_id, min(seq) FILTER (WHERE op = 'add') AS entry_seq,
         arg_min(unit_price, seq) FILTER (WHERE op = 'add') AS unit_price,
         max(seq) FILTER (WHERE op = 'set') AS s,
         arg_max(quantity, seq) FILTER (WHERE op = 'set') AS set_qty
  FROM m GROUP BY cart_id, product_id),
f AS (
  SELECT e.cart_id, e.product_id, e.entry_seq, e.unit_price,
         CASE WHEN e.s > e.entry_seq THEN e.s END AS s,
         CASE WHEN e.s > e.entry_seq THEN e.set_qty END AS set_qty
  FROM e WHERE e.entry_seq IS NOT NULL),
lines AS (
  SELECT f.cart_id, f.product_id, f.entry_seq, f.unit_price,
         CAST(coalesce(f.set_qty, 0) + coalesce((
           SELECT sum(m.quantity) FROM m
           WHERE m.cart_id = f.cart_id AND m.product_id = f.product_id AND m.op = 'add'
             AND m.seq > coalesce(f.s, f.entry_seq - 1)), 0) AS BIGINT) AS quantity
  FROM f)
"""

REPLAY_CART_EVENTS_SQL = f"""
WITH {_REPLAY_CTE_SQL.format(events='cart_events')}
SELECT cart_id, product_id,
       CAST(row_number() OVER (PARTITION BY cart_id ORDER BY entry_seq) AS INTEGER) AS position,
       quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(38,2)) AS subtotal
FROM lines
"""


def consolidate_carts(spark: SparkSession, path: str) -> DataFrame:
    return ops.consolidate_carts(tables(spark, path).cart_events)


CONSOLIDATE_CARTS_SQL = f"""
WITH a AS (SELECT cart_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity,
                  arg_min(unit_price, seq) AS unit_price, min(seq) AS first_seq
           FROM (SELECT DISTINCT * FROM cart_events) WHERE {_VALID_ADD_SQL}
           GROUP BY cart_id, product_id)
SELECT cart_id, product_id,
       CAST(row_number() OVER (PARTITION BY cart_id ORDER BY first_seq) AS INTEGER) AS position,
       quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(38,2)) AS subtotal
FROM a
"""


def validate_cart_adds(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.validate_cart_adds(t.cart_events, t.products)


_JUDGED_ADDS_SQL = """
SELECT a.*, CASE WHEN p.product_id IS NULL THEN 'unknown_product'
                 WHEN a.quantity IS NULL OR a.quantity <= 0 THEN 'bad_quantity'
                 WHEN a.quantity > p.stock THEN 'over_stock' END AS reason
FROM (SELECT DISTINCT * FROM cart_events WHERE op = 'add') a
LEFT JOIN products p ON p.product_id = a.product_id
"""

VALIDATE_CART_ADDS_SQL = f"""
SELECT seq, cart_id, product_id, quantity, reason IS NULL AS accepted, reason
FROM ({_JUDGED_ADDS_SQL})
"""


def price_cart_lines(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.price_cart_lines(t.cart_events, t.products)


PRICE_CART_LINES_SQL = f"""
WITH {_REPLAY_CTE_SQL.format(events='cart_events')},
numbered AS (SELECT cart_id, product_id, quantity,
       CAST(row_number() OVER (PARTITION BY cart_id ORDER BY entry_seq) AS INTEGER) AS position
       FROM lines)
SELECT n.cart_id, n.product_id, n.position, n.quantity, p.sale_price AS unit_price,
       CAST(n.quantity * p.sale_price AS DECIMAL(38,2)) AS subtotal
FROM numbered n JOIN products p ON p.product_id = n.product_id
"""


def checkout_carts(spark: SparkSession, path: str, out_dir: str | None = None,
                   write_file: bool = True) -> DataFrame:
    """Sale requests from carts; those with a cashier are also written in the
    raw sale submission shape, so that the sale posting job can read them, the
    others as quarantine."""
    t = tables(spark, path)
    result = ops.checkout_carts(t.cart_events, t.get("carts"), t.products)
    if not write_file:
        return result

    def write(rows: DataFrame) -> None:
        out = job_output(spark, "checkout_carts", out_dir)
        write_table(ops.checkout_requests(rows), table_path(out, "sale_requests"))
        write_table(rows.where("user_id IS NULL").withColumn("reason", F.lit("no_user")),
                    out + "/quarantine")
    return deliver(result, "checkout_carts", write)


CHECKOUT_CARTS_SQL = f"""
WITH kept AS (
  SELECT cart_id, seq, op, product_id, quantity, unit_price, event_at
  FROM ({_JUDGED_ADDS_SQL}) WHERE reason IS NULL
  UNION ALL
  SELECT DISTINCT * FROM cart_events WHERE op <> 'add'),
{_REPLAY_CTE_SQL.format(events='kept')},
numbered AS (
  SELECT cart_id, product_id, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(38,2)) AS subtotal,
         row_number() OVER (PARTITION BY cart_id ORDER BY entry_seq) AS position
  FROM lines)
SELECT n.cart_id, l.seq, l.received_at, c.user_id, c.customer_id, c.invoice_number,
       list({{'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price,
              'subtotal': subtotal}} ORDER BY position) AS items,
       CAST(count(*) AS INTEGER) AS item_count, CAST(sum(quantity) AS BIGINT) AS unit_count,
       CAST(round(sum(subtotal), 2) AS DECIMAL(38,2)) AS total
FROM numbered n
JOIN (SELECT cart_id, max(seq) AS seq, arg_max(event_at, seq) AS received_at
      FROM cart_events GROUP BY cart_id) l ON l.cart_id = n.cart_id
LEFT JOIN carts c ON c.cart_id = n.cart_id
GROUP BY ALL
"""


def post_cart_sales(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Checks out every cart and posts the sales in the same run: writes the
    new sale_headers and sale_details rows, the products with reduced stock and
    the refused carts, and returns one outcome per cart."""
    t = tables(spark, path)
    checkouts = ops.checkout_carts(t.cart_events, t.get("carts"), t.products)
    posting = posting_ops.post_checkouts(checkouts, t.sale_headers, t.sale_details, t.products)
    return write_posting(posting, job_output(spark, "post_cart_sales", out_dir))


POST_CART_SALES_SQL = f"""
WITH q AS ({CHECKOUT_CARTS_SQL}),
stored AS (SELECT DISTINCT invoice_number FROM sale_headers WHERE invoice_number IS NOT NULL),
firsts AS (SELECT invoice_number, min(seq) AS first_seq FROM q
           WHERE user_id IS NOT NULL AND invoice_number IS NOT NULL
             AND invoice_number NOT IN (SELECT invoice_number FROM stored)
           GROUP BY invoice_number),
judged AS (
  SELECT q.*, CASE WHEN user_id IS NULL THEN 'no_user'
                   WHEN invoice_number IS NOT NULL AND (
                     invoice_number IN (SELECT invoice_number FROM stored)
                     OR seq <> (SELECT first_seq FROM firsts f WHERE f.invoice_number = q.invoice_number))
                   THEN 'duplicate_invoice' END AS reason
  FROM q),
numbered AS (SELECT seq, (SELECT coalesce(max(sale_id), 0) FROM sale_headers)
                         + row_number() OVER (ORDER BY seq) AS sale_id
             FROM judged WHERE reason IS NULL)
SELECT j.cart_id, j.seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, n.sale_id, invoice_number, CASE WHEN reason IS NULL THEN item_count END AS line_count,
       CASE WHEN reason IS NULL THEN CAST(total AS DECIMAL(18,2)) END AS total
FROM judged j LEFT JOIN numbered n ON n.seq = j.seq
"""


def cart_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return ops.cart_activity_summary(tables(spark, path).cart_events)


CART_ACTIVITY_SUMMARY_SQL = """
SELECT cart_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
       count(*) AS events, count(*) FILTER (WHERE op = 'add') AS adds,
       count(*) FILTER (WHERE op = 'remove') AS removes,
       count(*) FILTER (WHERE op = 'set') AS sets,
       count(*) FILTER (WHERE op = 'clear') AS clears,
       CAST((epoch_us(max(event_at)) - epoch_us(min(event_at))) // 1000000 AS BIGINT)
         AS duration_seconds
FROM (SELECT DISTINCT * FROM cart_events) GROUP BY cart_id
"""
