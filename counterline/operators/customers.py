"""Customer screens and customer analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.joins import left_join_nullable
from counterline.functions.money import average_cents, zero_money
from counterline.functions.numbering import top_n, with_position
from counterline.functions.text import full_name, or_placeholder
from counterline.operators.records import rows_containing

CONTACT_FIELDS = ("email", "phone", "tax_id", "address")
SEARCH_FIELDS = ("first_name", "last_name", "email", "phone", "address", "tax_id")


def customer_directory(customers: DataFrame) -> DataFrame:
    """All customers by first name (binary order) then id, with full name and
    'N/A' for missing contact fields."""
    df = customers.select("customer_id", "first_name", full_name().alias("full_name"),
                          *(or_placeholder(c).alias(c) for c in CONTACT_FIELDS))
    df = with_position(df, [F.col("first_name").asc(), F.col("customer_id").asc()])
    return df.select("position", "customer_id", "full_name", "email", "phone", "tax_id",
                     "address")


def customer_profiles(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Profile block for every distinct customer id on a sale; all but the id
    and the found flag are NULL when no customer has the id."""
    ids = headers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    profile = customers.select(
        "customer_id", F.lit(True).alias("found"), full_name().alias("full_name"),
        "registered_at", *(or_placeholder(c).alias(c) for c in ("email", "phone", "tax_id",
                                                                 "address")))
    df = ids.join(profile, "customer_id", "left")
    return df.select("customer_id", F.coalesce("found", F.lit(False)).alias("found"),
                     "full_name", "registered_at", "email", "phone", "tax_id", "address")


def line_counts(lines: DataFrame) -> DataFrame:
    """Number of sale_details rows per sale_id."""
    return lines.groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_count"))


def customer_history(customers: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each registered customer's sales, newest first, with their line count.
    Positions restart per customer without sorting a busy account's sales in
    a single task."""
    sales = headers.join(customers.select("customer_id"), "customer_id", "left_semi")
    sales = sales.join(line_counts(lines), "sale_id", "left") \
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
    df = with_position(sales, [F.col("sold_at").desc_nulls_last(), F.col("sale_id").asc()],
                       partition_by=("customer_id",))
    return df.select("customer_id", "sale_id", "position", "sold_at", "total", "status",
                     "invoice_number", "line_count")


def purchase_totals(headers: DataFrame) -> DataFrame:
    """Per customer_id: purchase count, amount and latest dated purchase."""
    return headers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("total").alias("amount"),
        F.max("sold_at").alias("last_purchase"))


def customer_stats(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Purchase count, amount, average and last purchase for every customer."""
    df = customers.select("customer_id").join(purchase_totals(headers), "customer_id", "left")
    df = df.select("customer_id",
                   F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("purchase_count"),
                   F.coalesce("amount", zero_money()).cast("decimal(28,2)").alias("amount"),
                   "last_purchase")
    return df.select("customer_id", "purchase_count", "amount",
                     average_cents(F.col("amount"), F.col("purchase_count")).alias("avg_amount"),
                     "last_purchase")


def top_customers(customers: DataFrame, headers: DataFrame, n: int = 10) -> DataFrame:
    """The n registered customers with the largest purchase amount."""
    df = purchase_totals(headers).join(
        customers.select("customer_id", full_name().alias("full_name")), "customer_id")
    df = top_n(df, [F.col("amount").desc(), F.col("customer_id").asc()], n)
    return df.select("position", "customer_id", "full_name",
                     F.col("purchase_count").cast("bigint"),
                     F.col("amount").cast("decimal(28,2)"))


def with_email_key(customers: DataFrame) -> DataFrame:
    """Customers that have an email, with it in lower case and trimmed."""
    return customers.withColumn("email_key", F.lower(F.regexp_replace(
        F.col("email"), r"^\s+|\s+$", ""))) \
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Emails shared by two or more customers once outer whitespace and case
    are ignored."""
    groups = with_email_key(customers).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return groups.where(F.col("holders") >= 2).select("email_key", "customer_ids",
                                                      F.col("holders").cast("bigint"))


MERGED_FIELDS = ("phone", "address", "tax_id")


def shared_email_groups(customers: DataFrame) -> DataFrame:
    """Per shared email: the lowest customer_id, and for each contact field the
    value of the lowest id that has one."""
    first_known = [F.min_by(c, F.when(F.col(c) != "", F.col("customer_id"))).alias(f"known_{c}")
                   for c in MERGED_FIELDS]
    return with_email_key(customers).groupBy("email_key").agg(
        F.min("customer_id").alias("merged_into"), F.count(F.lit(1)).alias("holders"),
        *first_known).where("holders > 1").drop("holders")


def merged_away(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Each customer that gives way to another one of the same email."""
    return with_email_key(customers).select("customer_id", "email_key").join(
        groups.select("email_key", "merged_into"), "email_key") \
        .where("customer_id > merged_into").select("customer_id", "merged_into")


def customers_after_merge(customers: DataFrame, groups: DataFrame, merged: DataFrame) -> DataFrame:
    """The customers that stay; blank contact fields are filled from their group."""
    known = groups.drop("email_key").withColumnRenamed("merged_into", "customer_id")
    return customers.join(merged.select("customer_id"), "customer_id", "left_anti") \
        .join(known, "customer_id", "left").select(*[
            F.when(F.coalesce(F.col(c), F.lit("")) == "", F.coalesce(f"known_{c}", c))
            .otherwise(F.col(c)).alias(c) if c in MERGED_FIELDS else F.col(c)
            for c in customers.columns])


def sales_after_merge(headers: DataFrame, merged: DataFrame) -> DataFrame:
    """sale_headers with merged customers' sales under the customer that stays."""
    return left_join_nullable(headers, merged, "customer_id", "sale_id").select(*[
        F.coalesce("merged_into", c).alias(c) if c == "customer_id" else F.col(c)
        for c in headers.columns])


def search_rows(customers: DataFrame, term: str) -> DataFrame:
    """Customers where any shown field contains ``term`` ignoring case."""
    return rows_containing(customers.select("customer_id", *SEARCH_FIELDS), term,
                           list(SEARCH_FIELDS))


def customer_cohorts(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, and how many
    of each cohort buy in each later month."""
    sales = headers.where(F.col("sold_at").isNotNull()) \
        .join(customers.select("customer_id"), "customer_id", "left_semi") \
        .select("customer_id", F.trunc(F.col("sold_at").cast("date"), "month").alias("month"))
    months = sales.distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(first, "customer_id").withColumn(
        "month_offset", (F.months_between("month", "cohort")).cast("int"))
    per = active.groupBy("cohort", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return per.join(sizes, "cohort").select(
        "cohort", "month_offset", F.col("active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"))
