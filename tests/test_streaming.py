"""Streaming jobs over several arriving files, stopped and restarted from
their checkpoints, end equal to their batch twins."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from counterline.operators import carts, inventory, posting, rankings, sales
from counterline.sources import schemas as S
from counterline.sources.tables import read_table
from counterline.streaming import jobs
from counterline.streaming.sources import stream_table
from compare import spark_rows
from conftest import sf_dir

DATA = sf_dir("sf0.001")


def _arrivals(spark, name: str, parts: int, order: str):
    """The table split into ``parts`` files in ``order``; files are offered
    to the stream in two waves to simulate a stop and a restart."""
    root = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = read_table(spark, DATA, name)
    staged = os.path.join(root, "staged")
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.startswith("part-"))
    source = os.path.join(root, "source")
    os.makedirs(source)
    return root, staged, files, source


def _offer(staged, files, source):
    """Files arrive one after another: the file source orders them by
    modification time, so each gets a later time than the one before."""
    base = time.time() - 10_000
    for f in files:
        target = os.path.join(source, f)
        shutil.copyfile(os.path.join(staged, f), target)
        stamp = base + int(f.split("-")[1])
        os.utime(target, (stamp, stamp))


def _stream(spark, name, source):
    return spark.readStream.schema(S.SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(source)


def _twice(spark, name, order, run, parts=4):
    """Runs ``run(stream, checkpoint, out)`` once on the first files and once
    more, from the same checkpoint, after the rest arrive."""
    root, staged, files, source = _arrivals(spark, name, parts, order)
    ckpt, out = os.path.join(root, "ckpt"), os.path.join(root, "out")
    _offer(staged, files[:2], source)
    for q in _as_list(run(_stream(spark, name, source), ckpt, out)):
        q.awaitTermination()
    _offer(staged, files[2:], source)
    for q in _as_list(run(_stream(spark, name, source), ckpt, out)):
        q.awaitTermination()
    return out


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_daily_totals_equal_batch(spark):
    out = _twice(spark, "sale_headers", "sale_id",
                 lambda s, c, o: jobs.run_daily_totals(spark, s, c, o))
    got = jobs.current_daily_totals(spark, out)
    want = sales.daily_sales_summary(read_table(spark, DATA, "sale_headers")).drop("avg_sale")
    assert spark_rows(got) == spark_rows(want)


def test_best_sellers_equal_batch(spark):
    products = read_table(spark, DATA, "products")
    categories = read_table(spark, DATA, "categories")
    out = _twice(spark, "sale_details", "line_id",
                 lambda s, c, o: jobs.run_best_sellers(spark, s, products, c, o))
    got = jobs.current_best_sellers(spark, out, products, categories)
    want = rankings.best_sellers(read_table(spark, DATA, "sale_details"), products, categories, 10) \
        .select("position", "product_id", "code", "product_name", "category_name", "units_sold",
                "revenue", "sale_count")
    assert spark_rows(got) == spark_rows(want)


def test_stock_alerts_equal_batch(spark):
    products = read_table(spark, DATA, "products")
    lines = read_table(spark, DATA, "sale_details")
    out = _twice(spark, "sale_details", "line_id",
                 lambda s, c, o: jobs.run_stock_alerts(spark, s, products, c, o,
                                                       trigger=jobs.Trigger(True)))
    after = inventory.products_with_stock(products, inventory.decrement_stock(products, lines),
                                          "stock_after")
    assert spark_rows(jobs.current_stock_alerts(spark, out)) == \
        spark_rows(inventory.stock_alerts(after, 5))


def test_cart_replay_equal_batch(spark):
    out = _twice(spark, "cart_events", "seq", lambda s, c, o: jobs.run_cart_replay(spark, s, c, o))
    want = carts.replay_cart_events(read_table(spark, DATA, "cart_events"))
    assert spark_rows(jobs.current_carts(spark, out)) == spark_rows(want)


def test_cart_replay_keeps_large_ids_beside_missing_ones(spark):
    root = tempfile.mkdtemp(prefix="large-ids-")
    large = (1 << 53) + 1
    spark.sql(f"""SELECT * FROM VALUES
        (1L, 1L, 'add', {large}L, 2L, 1.50BD), (1L, 2L, 'add', NULL, 1L, 1.00BD),
        (1L, 3L, 'set', {large}L, {large}L, NULL), (2L, 4L, 'clear', NULL, NULL, NULL)
        AS t(cart_id, seq, op, product_id, quantity, unit_price)""").coalesce(1).write.parquet(
        os.path.join(root, "events"))
    schema = spark.read.parquet(os.path.join(root, "events")).schema
    stream = spark.readStream.schema(schema).parquet(os.path.join(root, "events"))
    jobs.run_cart_replay(spark, stream, os.path.join(root, "state"),
                         os.path.join(root, "out")).awaitTermination()
    got = jobs.current_carts(spark, os.path.join(root, "out"))
    assert got.select("cart_id", "product_id", "quantity").collect() == [(1, large, large)]


def test_sale_posting_equal_batch(spark):
    headers = read_table(spark, DATA, "sale_headers")
    lines = read_table(spark, DATA, "sale_details")
    products = read_table(spark, DATA, "products")
    root = tempfile.mkdtemp(prefix="posting-")
    stored = stream_table(spark, DATA, "sale_headers")
    _twice(spark, "sale_requests", "seq",
           lambda s, c, o: jobs.run_sale_posting(spark, s, stored, headers, lines, products,
                                                 os.path.join(root, "posted"), c))
    batch = posting.post_sale_requests(read_table(spark, DATA, "sale_requests"), headers, lines,
                                       products)
    posted = os.path.join(root, "posted")
    assert spark_rows(jobs.posted_outcomes(spark, posted)) == spark_rows(batch.outcomes)
    assert spark_rows(jobs.posted_products(spark, posted, products)) == \
        spark_rows(batch.products)


def test_sale_posting_keeps_stored_numbers_by_series(spark):
    root = tempfile.mkdtemp(prefix="series-")
    for name, rows in (("stored", "SELECT concat('F-', lpad(id, 6, '0')) AS invoice_number FROM range(5000)"),
                       ("requests", """SELECT id AS seq, 1L AS user_id, TIMESTAMP_NTZ'2026-01-01' AS received_at,
                           concat('{"items": [{"id": 1, "cantidad": 1, "precio": 1, "subtotal": 1}], ',
                                  '"numero_factura": "F-00', 4998 + id DIV 2, '"}') AS payload
                           FROM range(8)""")):
        spark.sql(rows).coalesce(1).write.parquet(os.path.join(root, name))
    streams = [spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
               for folder in (os.path.join(root, "requests"), os.path.join(root, "stored"))]
    query = jobs.judged_stream(*streams).writeStream.format("memory").queryName("judged_by_series") \
        .option("checkpointLocation", os.path.join(root, "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    judged = {r.seq: r.taken for r in spark.table("judged_by_series").collect()}
    assert judged == {seq: seq not in (4, 6) for seq in range(8)}
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 6


@pytest.mark.parametrize("name", ["sale_headers"])
def test_replayed_batch_overwrites_its_output(spark, name):
    root = tempfile.mkdtemp(prefix="replay-")
    from counterline.streaming.sources import read_batches, write_batch
    df = read_table(spark, DATA, name).limit(5)
    write_batch(df, root, 3)
    write_batch(df, root, 3)
    assert read_batches(spark, root).count() == 5
    assert read_batches(spark, root).agg(F.max("batch_id")).first()[0] == 3


def test_daily_totals_do_not_depend_on_session_zone(spark):
    from counterline.plans import streams
    spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
    try:
        got = streams.stream_daily_totals(spark, DATA)
        want = sales.daily_sales_summary(read_table(spark, DATA, "sale_headers")).drop("avg_sale")
        assert spark_rows(got) == spark_rows(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
