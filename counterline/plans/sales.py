"""Sales jobs: sales list and pages, day and period reports with their CSV
files, summaries, dashboard figures and profiles.

Jobs that take a day default to the latest calendar day with a dated sale;
the period report defaults to the 31 days ending there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.dates import as_date, day_bounds
from counterline.operators import sales as ops
from counterline.plans.common import LATEST_DAY_SQL, deliver, job_output, latest_sale_day, tables
from counterline.sources.writers import display_timestamp, write_report_csv

def report_order():
    """TOTAL row last, sale rows by position."""
    return [F.col("is_total").asc(), F.col("position").asc()]


def sales_ledger(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.sales_ledger(t.sale_headers, t.customers)


SALES_LEDGER_SQL = """
SELECT row_number() OVER (ORDER BY h.sold_at DESC NULLS LAST, h.sale_id) AS position,
       h.sale_id, h.sold_at,
       coalesce(c.first_name || ' ' || c.last_name, 'Cliente General') AS customer_name,
       h.total, h.status, h.invoice_number
FROM sale_headers h LEFT JOIN customers c ON h.customer_id = c.customer_id
"""


def page_rows(spark: SparkSession, path: str, page: int = 0, size: int = 25,
              order: str | None = None) -> DataFrame:
    """One page of the sales list, newest first or by ``order``, SQL sort
    expressions such as ``total DESC``."""
    t = tables(spark, path)
    return ops.ledger_page(t.sale_headers, t.customers, page, size, sort_columns(order))


def sort_columns(order: str | None) -> list[Column]:
    """Columns of a comma-separated list of names, each with ASC or DESC after it
    if wanted. NULLs come last."""
    columns = []
    for name, *direction in (part.split() for part in (order or "").split(",") if part.strip()):
        if [d.upper() for d in direction] not in ([], ["ASC"], ["DESC"]):
            raise ValueError(f"cannot sort by {name} {' '.join(direction)}")
        descending = [d.upper() for d in direction] == ["DESC"]
        columns.append(F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last())
    return columns


PAGE_ROWS_SQL = f"""
SELECT * FROM ({SALES_LEDGER_SQL}) WHERE position > 0 AND position <= 25
"""


def _day_or_latest(t, day, tz: str = "UTC") -> dt.date:
    return as_date(day) if day is not None else latest_sale_day(t.sale_headers, tz)


def daily_sales_report(spark: SparkSession, path: str, day: dt.date | str | None = None,
                       out_dir: str | None = None, write_file: bool = True,
                       single_file: bool = False, tz: str = "UTC") -> DataFrame:
    """One day's sales with a TOTAL row; also written as the daily CSV
    report (ID, invoice, customer, time, total) with the TOTAL row last.
    The report is written as sorted part files, or as one file on request."""
    t = tables(spark, path)
    day_d = _day_or_latest(t, day, tz)
    result = ops.daily_sales_report(t.sales_between(*day_bounds(day_d, day_d, tz)), t.customers,
                                    day_d, tz)
    if not write_file:
        return result
    return deliver(result, "daily_sales_report", lambda rows: write_report_csv(
        rows, job_output(spark, "daily_sales_report", out_dir),
        [("sale_id", "ID"), ("invoice_number", "Factura"),
         (F.when(~F.col("is_total"), F.col("customer_name")), "Cliente"),
         (F.when(F.col("is_total"), F.lit("TOTAL")).otherwise(_timestamp_text()), "Fecha"),
         ("total", "Total")], report_order(), single_file=single_file))


def _timestamp_text():
    return display_timestamp("sold_at")


_REPORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY h.sold_at, h.sale_id) AS position, h.sale_id,
       h.invoice_number,
       coalesce(c.first_name || ' ' || c.last_name, 'Cliente General') AS customer_name,
       h.sold_at, {extra} CAST(h.total AS DECIMAL(28,2)) AS total, false AS is_total
FROM sale_headers h LEFT JOIN customers c ON h.customer_id = c.customer_id
WHERE CAST(h.sold_at AS DATE) BETWEEN {start} AND {end}
"""

_TOTAL_ROW_SQL = """
SELECT NULL, NULL, NULL, 'TOTAL', NULL, {extra}
       CAST(coalesce(sum(h.total), 0) AS DECIMAL(28,2)), true
FROM sale_headers h WHERE CAST(h.sold_at AS DATE) BETWEEN {start} AND {end}
"""

DAILY_SALES_REPORT_SQL = (
    _REPORT_ROWS_SQL.format(extra="strftime(h.sold_at, '%H:%M:%S') AS time_of_day,",
                            start=LATEST_DAY_SQL, end=LATEST_DAY_SQL)
    + " UNION ALL "
    + _TOTAL_ROW_SQL.format(extra="NULL,", start=LATEST_DAY_SQL, end=LATEST_DAY_SQL))


def _period(t, start, end, tz: str = "UTC") -> tuple[dt.date, dt.date]:
    end_d = _day_or_latest(t, end, tz)
    start_d = as_date(start) if start is not None else end_d - dt.timedelta(days=30)
    if start_d > end_d:
        raise ValueError("start must not be after end")
    return start_d, end_d


def period_sales_report(spark: SparkSession, path: str, start: dt.date | str | None = None,
                        end: dt.date | str | None = None, out_dir: str | None = None,
                        write_file: bool = True, single_file: bool = False,
                        tz: str = "UTC") -> DataFrame:
    """Sales of an inclusive date range with a TOTAL row; also written as the
    period CSV report. A start after the end is refused before any work."""
    t = tables(spark, path)
    start_d, end_d = _period(t, start, end, tz)
    result = ops.period_sales_report(t.sales_between(*day_bounds(start_d, end_d, tz)), t.customers,
                                     start_d, end_d, tz)
    if not write_file:
        return result
    return deliver(result, "period_sales_report", lambda rows: write_report_csv(
        rows, job_output(spark, "period_sales_report", out_dir),
        [("invoice_number", "Factura"),
         (F.when(~F.col("is_total"), F.col("customer_name")), "Cliente"),
         (F.when(F.col("is_total"), F.lit("TOTAL")).otherwise(_timestamp_text()), "Fecha"),
         ("total", "Total")], report_order(), single_file=single_file))


_PERIOD_START_SQL = f"({LATEST_DAY_SQL} - 30)"

PERIOD_SALES_REPORT_SQL = (
    _REPORT_ROWS_SQL.format(extra="", start=_PERIOD_START_SQL, end=LATEST_DAY_SQL)
    + " UNION ALL "
    + _TOTAL_ROW_SQL.format(extra="", start=_PERIOD_START_SQL, end=LATEST_DAY_SQL))


def daily_sales_summary(spark: SparkSession, path: str,
                        day: dt.date | str | None = None, tz: str = "UTC") -> DataFrame:
    t = tables(spark, path)
    return ops.daily_sales_summary(t.sale_headers, as_date(day) if day is not None else None, tz)


def _avg_sql(total: str, count: str) -> str:
    """Half-up average to cents on whole cents, as the jobs compute it."""
    cents = f"CAST(({total}) * 100 AS BIGINT)"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + ({count})) "
            f"// (2 * ({count}))) AS DECIMAL(38,0)) / 100 END")


DAILY_SALES_SUMMARY_SQL = f"""
SELECT CAST(sold_at AS DATE) AS day, count(*) AS sale_count,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       CAST({_avg_sql('sum(total)', 'count(*)')} AS DECIMAL(18,2)) AS avg_sale
FROM sale_headers WHERE sold_at IS NOT NULL GROUP BY 1
"""


def period_summary(spark: SparkSession, path: str, start: dt.date | str | None = None,
                   end: dt.date | str | None = None, tz: str = "UTC") -> DataFrame:
    t = tables(spark, path)
    start_d, end_d = _period(t, start, end, tz)
    return ops.period_summary(t.sales_between(*day_bounds(start_d, end_d, tz)), start_d, end_d, tz)


PERIOD_SUMMARY_SQL = f"""
SELECT {_PERIOD_START_SQL} AS start, {LATEST_DAY_SQL} AS "end", count(*) AS sale_count,
       CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce({_avg_sql('sum(total)', 'count(*)')}, 0) AS DECIMAL(18,2)) AS avg_sale,
       CAST(31 AS INTEGER) AS period_days
FROM sale_headers
WHERE CAST(sold_at AS DATE) BETWEEN {_PERIOD_START_SQL} AND {LATEST_DAY_SQL}
"""


def dashboard_kpis(spark: SparkSession, path: str, day: dt.date | str | None = None,
                   tz: str = "UTC") -> DataFrame:
    t = tables(spark, path)
    day_d = _day_or_latest(t, day, tz)
    return ops.dashboard_kpis(t.sales_between(*day_bounds(day_d, day_d, tz)), t.products,
                              t.customers, day_d, tz=tz)


DASHBOARD_KPIS_SQL = f"""
SELECT {LATEST_DAY_SQL} AS day,
       (SELECT count(*) FROM sale_headers WHERE CAST(sold_at AS DATE) = {LATEST_DAY_SQL})
         AS sales_today,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM sale_headers
         WHERE CAST(sold_at AS DATE) = {LATEST_DAY_SQL}) AS revenue_today,
       (SELECT count(*) FROM products) AS product_count,
       (SELECT count(*) FROM customers) AS customer_count,
       (SELECT count(*) FROM products WHERE stock <= min_stock) AS low_stock_count,
       least((SELECT count(*) FROM products WHERE stock <= min_stock), 5) AS low_stock_shown
"""


def latest_sales(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    t = tables(spark, path)
    return ops.latest_sales(t.sale_headers, t.customers, n)


LATEST_SALES_SQL = """
SELECT row_number() OVER (ORDER BY h.sold_at DESC NULLS LAST, h.sale_id) AS position, h.sale_id,
       h.sold_at, h.total, c.first_name || ' ' || c.last_name AS customer_name, h.invoice_number
FROM sale_headers h LEFT JOIN customers c ON h.customer_id = c.customer_id
ORDER BY h.sold_at DESC NULLS LAST, h.sale_id LIMIT 5
"""


def number_daily_sales(spark: SparkSession, path: str,
                       day: dt.date | str | None = None, tz: str = "UTC") -> DataFrame:
    t = tables(spark, path)
    return ops.number_daily_sales(t.sale_headers, as_date(day) if day is not None else None, tz)


NUMBER_DAILY_SALES_SQL = """
SELECT sale_id, CAST(sold_at AS DATE) AS day,
       row_number() OVER (PARTITION BY CAST(sold_at AS DATE) ORDER BY sold_at, sale_id) AS position,
       strftime(sold_at, '%H:%M:%S') AS time_of_day
FROM sale_headers WHERE sold_at IS NOT NULL
"""


def hourly_sales_profile(spark: SparkSession, path: str) -> DataFrame:
    return ops.hourly_sales_profile(tables(spark, path).sale_headers)


HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(s.n, 0) AS sale_count,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST({_avg_sql('s.revenue', 's.n')} AS DECIMAL(18,2)) AS avg_sale
FROM range(24) h(hour)
LEFT JOIN (SELECT hour(sold_at) AS hour, count(*) AS n, sum(total) AS revenue
           FROM sale_headers WHERE sold_at IS NOT NULL GROUP BY 1) s ON s.hour = h.hour
"""


def staff_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.staff_sales_summary(t.sale_headers, t.staff)


STAFF_SALES_SUMMARY_SQL = """
SELECT h.user_id, s.name, h.sale_count, h.revenue, h.first_sale, h.last_sale
FROM (SELECT user_id, count(*) AS sale_count, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
             min(sold_at) AS first_sale, max(sold_at) AS last_sale
      FROM sale_headers GROUP BY user_id) h
LEFT JOIN staff s ON s.user_id = h.user_id
"""


def voided_sales_by_staff(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return ops.voided_sales_by_staff(t.sale_headers, t.staff)


VOIDED_SALES_BY_STAFF_SQL = """
SELECT h.user_id, s.name, h.sales, h.voided_sales, h.voided_amount,
       h.voided_sales / h.sales AS voided_share
FROM (SELECT user_id, count(*) AS sales,
             count(*) FILTER (WHERE lower(trim(status)) = 'anulada') AS voided_sales,
             CAST(coalesce(sum(total) FILTER (WHERE lower(trim(status)) = 'anulada'), 0)
                  AS DECIMAL(28,2)) AS voided_amount
      FROM sale_headers GROUP BY user_id) h
LEFT JOIN staff s ON s.user_id = h.user_id
"""


def close_register_days(spark: SparkSession, path: str, tz: str = "-04:00") -> DataFrame:
    """Every cashier's day on the store's clock, to count the drawer against."""
    t = tables(spark, path)
    return ops.close_register_days(t.sale_headers, t.staff, tz)


CLOSE_REGISTER_DAYS_SQL = """
WITH s AS (SELECT user_id, total, sold_at - INTERVAL 4 HOUR AS local_at,
                  coalesce(lower(trim(status)) = 'anulada', false) AS voided
           FROM sale_headers WHERE sold_at IS NOT NULL)
SELECT d.day, d.user_id, t.name, sale_count, takings, voided_count, voided_amount, first_sale, last_sale
FROM (SELECT CAST(local_at AS DATE) AS day, user_id, count(*) AS sale_count,
             CAST(coalesce(sum(total) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,2)) AS takings,
             count(*) FILTER (WHERE voided) AS voided_count,
             CAST(coalesce(sum(total) FILTER (WHERE voided), 0) AS DECIMAL(28,2)) AS voided_amount,
             min(local_at) AS first_sale, max(local_at) AS last_sale
      FROM s GROUP BY ALL) d
LEFT JOIN staff t ON t.user_id = d.user_id
"""
