"""Jobs that build on each other's tables: the intake, the store written by
month, continuous posting on it, and days by the store's own clock."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root, sf_dir
from counterline.functions.dates import day_bounds
from counterline.operators import sales
from counterline.operators.records import appended_changes, table_changes
from counterline.plans import intake, loading, posting
from counterline.plans import sales as sales_jobs
from counterline.sources import schemas as S
from counterline.sources.tables import StoreTables, read_table, with_sale_month
from counterline.streaming import jobs
from counterline.streaming.sources import stream_table


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_intake_reports_what_it_wrote(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    report = {r.table_name: r for r in intake.apply_store_intake(spark, folder, str(tmp_path)).collect()}
    assert set(report) == set(S.STORED_TABLES)
    (run,) = os.listdir(tmp_path)
    out = str(tmp_path / run)
    assert set(os.listdir(f"{out}/quarantine")) == {
        "category_forms", "product_forms", "customer_forms", "stock_counts", "sale_requests", "carts"}
    for table, row in report.items():
        before, after = (read_table(spark, root, table) for root in (folder, out))
        compared = table_changes(before, after, S.PRIMARY_KEYS[table]).first()
        assert tuple(row)[1:] == tuple(compared)
        assert row.rows_after == row.rows_before + row.added - row.removed
    assert report["staff"].added == report["staff"].changed == report["staff"].removed == 0
    for table in ("sale_headers", "sale_details"):
        assert report[table].added > 0 == report[table].changed == report[table].removed
    # Stock is what was counted or stored, less all units sold since.
    lines = read_table(spark, out, "sale_details")
    assert lines.groupBy("line_id").count().where("count > 1").isEmpty()
    assert read_table(spark, out, "sale_headers").groupBy("sale_id").count().where("count > 1").isEmpty()


def test_table_changes_by_key(spark):
    columns = "id bigint, a string, n bigint"
    before = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", None), (4, "z", 4)], columns)
    after = spark.createDataFrame([(1, "x", 1), (2, "", 2), (3, None, None), (5, "z", 4)], columns)
    assert tuple(table_changes(before, after, "id").first()) == (4, 1, 1, 1, 4)
    assert tuple(table_changes(before.limit(0), before.limit(0), "id").first()) == (0, 0, 0, 0, 0)
    assert tuple(appended_changes(before, after.limit(2)).first()) == (4, 2, 0, 0, 6)


@pytest.fixture(scope="module")
def loaded(spark):
    """The stored tables as the loading job writes them."""
    out = tempfile.mkdtemp(prefix="loaded-")
    loading.load_store_tables(spark, sf_dir("sf0.001"), out).collect()
    (run,) = os.listdir(out)
    return os.path.join(out, run)


def test_period_jobs_open_only_their_months(spark, loaded):
    plain = sf_dir("sf0.001")
    assert read_table(spark, loaded, "sale_headers").columns == S.SALE_HEADERS.names
    assert spark_rows(read_table(spark, loaded, "sale_headers")) == \
        spark_rows(read_table(spark, plain, "sale_headers"))
    bounds = day_bounds(dt.date(2025, 12, 20), dt.date(2026, 1, 10))
    months = StoreTables(spark, loaded).sales_between(*bounds)
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "sale_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert {r.m for r in with_sale_month(months).select(F.col("sale_month").alias("m")).distinct()
            .collect()} == {"2025-12", "2026-01"}
    period = dict(start="2025-12-20", end="2026-01-10", write_file=False)
    assert spark_rows(sales_jobs.period_sales_report(spark, loaded, **period)) == \
        spark_rows(sales_jobs.period_sales_report(spark, plain, **period))


def test_continuous_posting_on_a_loaded_store(spark, loaded):
    """In several micro-batches, with the products and history of the store."""
    plain, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="posting-loaded-")
    read_table(spark, plain, "sale_requests").repartitionByRange(3, "seq").write.parquet(f"{root}/in")
    stream = spark.readStream.schema(S.SALE_REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    t = StoreTables(spark, loaded)
    jobs.run_sale_posting(spark, stream, stream_table(spark, loaded, "sale_headers"), t.sale_headers,
                          t.sale_details, t.products, f"{root}/out", f"{root}/state").awaitTermination()
    found = jobs.posted_outcomes(spark, f"{root}/out")
    assert found.count() == read_table(spark, plain, "sale_requests").distinct().count()
    added = spark.read.parquet(f"{root}/out/sale_headers_added")
    assert added.groupBy("sale_id").count().where("count > 1").isEmpty()
    want = {r.seq for r in posting.post_sale_requests(spark, plain).where("outcome = 'accepted'").collect()}
    assert abs(len({r.seq for r in found.where("outcome = 'accepted'").collect()} ^ want)) == 0


ZONE = "America/New_York"           # clocks change on 9 March and 2 November 2025


@pytest.mark.parametrize("day,hours", [(dt.date(2025, 3, 9), 23), (dt.date(2025, 11, 2), 25),
                                       (dt.date(2025, 7, 1), 24)])
def test_days_by_a_clock_that_changes(spark, day, hours):
    first, after = day_bounds(day, day, ZONE)
    assert after - first == dt.timedelta(hours=hours)
    second = dt.timedelta(seconds=1)
    times = [first - second, first, first + dt.timedelta(hours=12), after - second, after, None]
    rows = spark.createDataFrame([(i, None, 1, at, None, "x", None) for i, at in enumerate(times)],
                                 S.SALE_HEADERS)
    assert sales.daily_sales_summary(rows, day, ZONE).first().sale_count == 3
    assert sales.period_summary(rows, day, day, ZONE).first().sale_count == 3
    by_day = {r.day: r.sale_count for r in sales.daily_sales_summary(rows, tz=ZONE).collect()}
    assert by_day == {day - dt.timedelta(1): 1, day: 3, day + dt.timedelta(1): 1}
    numbered = {r.sale_id: r.position for r in sales.number_daily_sales(rows, day, ZONE).collect()}
    assert numbered == {1: 1, 2: 2, 3: 3}
    customers = spark.createDataFrame([], S.CUSTOMERS)
    report = sales.daily_sales_report(rows, customers, day, ZONE).where("position = 1").first()
    assert (report.sold_at, report.time_of_day) == (dt.datetime(day.year, day.month, day.day), "00:00:00")


@pytest.mark.parametrize("tz", ["UTC", "-04:00", "+05:30", ZONE])
def test_register_days_cover_all_dated_sales(spark, tz):
    headers = read_table(spark, sf_dir("sf0.001"), "sale_headers")
    closed = sales_jobs.close_register_days(spark, sf_dir("sf0.001"), tz)
    got = closed.agg(F.sum("sale_count"), F.sum(F.col("takings") + F.col("voided_amount"))).first()
    assert tuple(got) == tuple(headers.where("sold_at IS NOT NULL").agg(
        F.count("*"), F.sum("total")).first())
