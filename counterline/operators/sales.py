"""Sales lists, day and period reports, dashboard figures and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.dates import calendar_day, local_time, on_days, time_of_day
from counterline.functions.joins import left_join_nullable
from counterline.functions.labels import is_low_stock
from counterline.functions.money import average_cents, zero_money
from counterline.functions.numbering import top_n, with_position
from counterline.functions.text import WALK_IN_NAME, full_name

TOTAL_LABEL = "TOTAL"


def ledger_order():
    """Newest first: sold_at descending with undated sales last, then sale_id."""
    return [F.col("sold_at").desc_nulls_last(), F.col("sale_id").asc()]


def time_order():
    """Time order used by the day and period reports."""
    return [F.col("sold_at").asc(), F.col("sale_id").asc()]


def customer_names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", full_name().alias("customer_name"))


def with_customer_name(sales: DataFrame, customers: DataFrame,
                       walk_in: str | None = WALK_IN_NAME) -> DataFrame:
    """Adds customer_name: the matching customer's full name, else ``walk_in``.

    Walk-in sales (NULL customer_id) are a large share of all sales; the join
    spreads them over many partitions instead of one.
    """
    df = left_join_nullable(sales, customer_names(customers), "customer_id", "sale_id")
    if walk_in is not None:
        df = df.withColumn("customer_name", F.coalesce("customer_name", F.lit(walk_in)))
    return df


def sales_ledger(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with its customer name, newest first."""
    df = with_customer_name(headers, customers)
    df = with_position(df, ledger_order())
    return df.select("position", "sale_id", "sold_at", "customer_name", "total", "status",
                     "invoice_number")


def page_rows(ledger: DataFrame, page: int = 0, size: int = 25) -> DataFrame:
    """Rows ``page * size + 1`` to ``(page + 1) * size`` of a positioned list."""
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    lo = page * size
    return ledger.where((F.col("position") > lo) & (F.col("position") <= lo + size))


def _days_of_page(headers: DataFrame, page: int, size: int) -> tuple[DataFrame, int]:
    """The sales of those days that the page's rows fall on, newest first, and
    the number of sales before them. Days are counted, one row each, and a page
    touches at most ``size`` of them."""
    days = headers.groupBy(calendar_day("sold_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    newest = Window.orderBy(F.col("day").desc_nulls_last())
    days = days.withColumn("through", F.sum("n").over(newest))
    before = F.col("through") - F.col("n")
    touched = days.where((F.col("through") > page * size) & (before < (page + 1) * size)) \
        .select("day", before.alias("before")).collect()
    dated = [row.day for row in touched if row.day]
    wanted = on_days("sold_at", min(dated), max(dated)) if dated else F.lit(False)
    if len(dated) < len(touched):
        wanted |= F.col("sold_at").isNull()
    return headers.where(wanted), min((row.before for row in touched), default=0)


def ledger_page(headers: DataFrame, customers: DataFrame, page: int = 0, size: int = 25,
                order: list[Column] | None = None) -> DataFrame:
    """One page of the sales list, early or deep, newest first or in another
    ``order`` (sale_id breaks its ties). Newest first, only the sales of the
    page's days are sorted; only the page's rows meet the customer table."""
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    rows = headers.select("sale_id", "customer_id", "sold_at", "total", "status", "invoice_number")
    if order:
        df = with_position(rows, [*order, F.col("sale_id").asc()])
    else:
        rows, before = _days_of_page(rows, page, size)
        df = with_position(rows, ledger_order()).withColumn("position", F.col("position") + before)
    df = page_rows(df, page, size)
    return with_customer_name(df, customers).select(
        "position", "sale_id", "sold_at", "customer_name", "total", "status", "invoice_number")


def _report_with_total(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Sale rows plus one closing TOTAL row (total 0.00 on an empty report)."""
    total = rows.agg(F.sum("total").alias("total")).select(
        *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns
          if c not in ("customer_name", "total", "is_total")),
        F.lit(TOTAL_LABEL).alias("customer_name"),
        F.coalesce(F.col("total"), zero_money()).cast("decimal(28,2)").alias("total"),
        F.lit(True).alias("is_total"))
    sale_rows = rows.withColumn("total", F.col("total").cast("decimal(28,2)")) \
        .withColumn("is_total", F.lit(False))
    return sale_rows.select(*columns).unionByName(total.select(*columns))


def period_sales_report(headers: DataFrame, customers: DataFrame, start: dt.date,
                        end: dt.date, tz: str = "UTC") -> DataFrame:
    """Sales whose calendar day, on the clock of ``tz``, is in [start, end], in
    time order, with customer names and a closing TOTAL row."""
    if start > end:
        raise ValueError("start must not be after end")
    sales = headers.where(on_days("sold_at", start, end, tz)) \
        .select("sale_id", "customer_id", local_time("sold_at", tz).alias("sold_at"), "total",
                "invoice_number")
    sales = with_customer_name(sales, customers)
    sales = with_position(sales, time_order())
    columns = ["position", "sale_id", "invoice_number", "customer_name", "sold_at", "total",
               "is_total"]
    return _report_with_total(sales, columns)


def daily_sales_report(headers: DataFrame, customers: DataFrame, day: dt.date,
                       tz: str = "UTC") -> DataFrame:
    """One day's sales in time order with time of day and a TOTAL row."""
    sales = headers.where(on_days("sold_at", day, day, tz)) \
        .select("sale_id", "customer_id", local_time("sold_at", tz).alias("sold_at"), "total",
                "invoice_number")
    sales = with_customer_name(sales, customers).withColumn("time_of_day", time_of_day("sold_at"))
    sales = with_position(sales, time_order())
    columns = ["position", "sale_id", "invoice_number", "customer_name", "sold_at",
               "time_of_day", "total", "is_total"]
    return _report_with_total(sales, columns)


def daily_sales_summary(headers: DataFrame, day: dt.date | None = None,
                        tz: str = "UTC") -> DataFrame:
    """Count, revenue and average sale per calendar day with sales; with
    ``day``, exactly one row for that day (zeros when it had none)."""
    dated = headers.where(F.col("sold_at").isNotNull())
    if day is not None:
        dated = dated.where(on_days("sold_at", day, day, tz))
    per_day = dated.groupBy(calendar_day("sold_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue"))
    if day is not None:
        spark = headers.sparkSession
        one = spark.range(1).select(F.lit(day).alias("day"))
        per_day = F.broadcast(one).join(per_day, "day", "left")
    per_day = per_day.select(
        "day", F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        F.coalesce("revenue", zero_money()).cast("decimal(28,2)").alias("revenue"))
    return per_day.withColumn(
        "avg_sale", F.coalesce(average_cents(F.col("revenue"), F.col("sale_count")),
                               F.lit(0).cast("decimal(18,2)")))


def period_summary(headers: DataFrame, start: dt.date, end: dt.date,
                   tz: str = "UTC") -> DataFrame:
    """One row for [start, end]: sale count, revenue, average, day count."""
    if start > end:
        raise ValueError("start must not be after end")
    agg = headers.where(on_days("sold_at", start, end, tz)).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue"))
    return agg.select(
        F.lit(start).alias("start"), F.lit(end).alias("end"),
        F.col("sale_count").cast("bigint").alias("sale_count"),
        F.coalesce("revenue", zero_money()).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(average_cents(F.col("revenue"), F.col("sale_count")),
                   F.lit(0).cast("decimal(18,2)")).alias("avg_sale"),
        F.lit((end - start).days + 1).cast("int").alias("period_days"))


def dashboard_kpis(headers: DataFrame, products: DataFrame, customers: DataFrame,
                   day: dt.date, shown: int = 5, tz: str = "UTC") -> DataFrame:
    """The dashboard's one row of headline figures for ``day``. Each figure
    is a global aggregate; the product and customer figures enter the day's
    aggregate as scalar subqueries, each computed once."""
    today = headers.where(on_days("sold_at", day, day, tz))
    stock = products.agg(F.struct(F.count(F.lit(1)).alias("products"),
                                  F.count_if(is_low_stock()).alias("low"))).scalar()
    row = today.agg(F.count(F.lit(1)).alias("sales_today"),
                    F.sum("total").alias("revenue_today")).select(
        "*", stock.getField("products").alias("product_count"),
        stock.getField("low").alias("low_stock_count"),
        customers.agg(F.count(F.lit(1))).scalar().alias("customer_count"))
    return row.select(
        F.lit(day).alias("day"), F.col("sales_today").cast("bigint"),
        F.coalesce("revenue_today", zero_money()).cast("decimal(28,2)").alias("revenue_today"),
        F.col("product_count").cast("bigint"), F.col("customer_count").cast("bigint"),
        F.col("low_stock_count").cast("bigint"),
        F.least(F.col("low_stock_count"), F.lit(shown)).cast("bigint").alias("low_stock_shown"))


def latest_sales(headers: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The n newest sales, customer name NULL for walk-ins and unknown ids.
    The top n is taken before the join, so only n rows meet the customers."""
    first = top_n(headers.select("sale_id", "customer_id", "sold_at", "total", "invoice_number"),
                  ledger_order(), n)
    df = first.join(customer_names(customers), "customer_id", "left")
    return df.select("position", "sale_id", "sold_at", "total", "customer_name", "invoice_number")


def number_daily_sales(headers: DataFrame, day: dt.date | None = None,
                       tz: str = "UTC") -> DataFrame:
    """1-based position of each dated sale within its calendar day."""
    dated = headers.where(F.col("sold_at").isNotNull())
    if day is not None:
        dated = dated.where(on_days("sold_at", day, day, tz))
    dated = dated.select("sale_id", "sold_at", calendar_day("sold_at", tz).alias("day"))
    df = with_position(dated, time_order(), partition_by=("day",))
    return df.select("sale_id", "day", "position", time_of_day("sold_at", tz).alias("time_of_day"))


def hourly_sales_profile(headers: DataFrame) -> DataFrame:
    """Sale count and revenue for each of the 24 hours of the day."""
    per_hour = headers.where(F.col("sold_at").isNotNull()) \
        .groupBy(F.hour("sold_at").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue"))
    hours = headers.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    df = F.broadcast(hours).join(per_hour, "hour", "left").select(
        "hour", F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        F.coalesce("revenue", zero_money()).cast("decimal(28,2)").alias("revenue"))
    return df.withColumn("avg_sale", average_cents(F.col("revenue"), F.col("sale_count")))


def staff_sales_summary(headers: DataFrame, staff: DataFrame) -> DataFrame:
    """Per user_id on the sales: staff name, count, revenue, first and last
    sale. Sales are aggregated per user before meeting the staff table."""
    per_user = headers.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue"),
        F.min("sold_at").alias("first_sale"), F.max("sold_at").alias("last_sale"))
    df = per_user.join(staff.select("user_id", "name"), "user_id", "left")
    return df.select("user_id", "name", "sale_count", "revenue", "first_sale", "last_sale")


# Status of a voided sale, compared after trimming and lower-casing.
VOIDED = "anulada"


def is_voided() -> Column:
    return F.coalesce(F.lower(F.trim(F.col("status"))) == VOIDED, F.lit(False))


def close_register_days(headers: DataFrame, staff: DataFrame, tz: str = "-04:00") -> DataFrame:
    """Per day on the store's clock and cashier: sales, takings, voided sales
    and their amount, first and last sale. Undated sales are left out. Sales are
    summed before they meet the staff table."""
    local = headers.where(F.col("sold_at").isNotNull()).select(
        "user_id", "total", is_voided().alias("voided"), local_time("sold_at", tz).alias("at"))
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("total"))), zero_money()) \
        .cast("decimal(28,2)")
    days = local.groupBy(F.to_date("at").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("sale_count"), amount(~F.col("voided")).alias("takings"),
        F.count_if("voided").alias("voided_count"), amount(F.col("voided")).alias("voided_amount"),
        F.min("at").alias("first_sale"), F.max("at").alias("last_sale"))
    return days.join(staff.select("user_id", "name"), "user_id", "left").select(
        "day", "user_id", "name", "sale_count", "takings", "voided_count", "voided_amount",
        "first_sale", "last_sale")


def voided_sales_by_staff(headers: DataFrame, staff: DataFrame) -> DataFrame:
    """Per user_id on the sales: all sales, voided sales and their amount,
    and the voided share, for loss control at the counter. Status variants
    in case and outer spaces count as the same status."""
    voided = F.lower(F.trim(F.col("status"))) == F.lit(VOIDED)
    per_user = headers.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(voided).alias("voided_sales"),
        F.sum(F.when(voided, F.col("total"))).alias("voided_amount"))
    df = per_user.join(staff.select("user_id", "name"), "user_id", "left")
    return df.select(
        "user_id", "name", F.col("sales").cast("bigint"), F.col("voided_sales").cast("bigint"),
        F.coalesce("voided_amount", zero_money()).cast("decimal(28,2)").alias("voided_amount"),
        (F.col("voided_sales") / F.col("sales")).alias("voided_share"))
