"""Structured Streaming jobs that keep store figures current.

Each job reads its fact table as a file stream, keeps its state in the
checkpoint (which survives restarts: a restarted query resumes from the last
committed micro-batch, and a replayed batch overwrites its own output), and
writes per-batch results through ``foreachBatch``. ``run_*`` helpers start a
query with a given trigger; ``availableNow`` processes what has arrived and
stops, which is how the equivalence with the batch jobs is checked.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from counterline.functions.numbering import materialize, top_n
from counterline.operators import carts as cart_ops
from counterline.operators import posting as posting_ops
from counterline.operators.catalog import with_category_name
from counterline.operators.inventory import stock_alerts
from counterline.operators.rankings import best_seller_order
from counterline.streaming.sources import (batch_path, latest_batch, latest_per_key, read_batches,
                                            write_batch)

ALERT_REFRESH = "5 minutes"
DAILY_LATENESS = "35 days"


@dataclass
class Trigger:
    """How a query is triggered: ``available_now`` for catch-up runs, else a
    processing-time interval."""
    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _query_name(name: str) -> str:
    """Active query names must be unique; runs of one job may overlap."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str, trigger: Trigger):
    writer = df.writeStream.queryName(_query_name(name)).outputMode(mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(handler)
    return trigger.apply(writer).start()


# ---------------------------------------------------------------- daily totals

def daily_totals_stream(sales: DataFrame, lateness: str = DAILY_LATENESS) -> DataFrame:
    """Per calendar day count and revenue of streamed sales. sold_at is the
    event time; state of days older than the lateness behind the latest
    sale seen is closed by the watermark.

    Watermarks need a zoned timestamp, so sold_at (UTC wall-clock time) is
    turned into the instant with that UTC reading whatever the session time
    zone; one-day windows then fall on the sale's calendar days.
    """
    zone = sales.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    timed = sales.where(F.col("sold_at").isNotNull()).withColumn(
        "_event", F.from_utc_timestamp(F.col("sold_at").cast("timestamp"), zone))
    return timed.withWatermark("_event", lateness) \
        .groupBy(F.window("_event", "1 day").alias("_w")) \
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total").alias("revenue")) \
        .select(F.to_date(F.to_utc_timestamp(F.col("_w.start"), zone)).alias("day"),
                "sale_count", F.col("revenue").cast("decimal(28,2)").alias("revenue"))


def run_daily_totals(spark: SparkSession, sales: DataFrame, checkpoint: str, out: str,
                     trigger: Trigger = Trigger()):
    """Emits updated days each micro-batch (update mode)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
    return _start(daily_totals_stream(sales), "daily_totals", checkpoint, handle, "update", trigger)


def current_daily_totals(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_batches(spark, out)
    return None if df is None else latest_per_key(df, ["day"]).drop("batch_id")


# ---------------------------------------------------------------- best sellers

def run_best_sellers(spark: SparkSession, lines: DataFrame, products: DataFrame,
                     checkpoint: str, out: str, trigger: Trigger = Trigger()):
    """Two queries over the same line stream, both keyed by product: running
    units and revenue, and distinct sales counted as first-seen (sale,
    product) pairs. State is one row per product plus the pair set."""
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    totals = known.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                              F.sum("subtotal").alias("revenue"))
    sales = known.select("sale_id", "product_id").dropDuplicates(["sale_id", "product_id"]) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("sale_count"))

    def sink(sub: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{out}/{sub}", batch_id)
        return handle
    return [_start(totals, "best_seller_totals", f"{checkpoint}/totals", sink("totals"), "update",
                   trigger),
            _start(sales, "best_seller_sales", f"{checkpoint}/sales", sink("sales"), "update",
                   trigger)]


def current_best_sellers(spark: SparkSession, out: str, products: DataFrame,
                         categories: DataFrame, n: int = 10) -> DataFrame | None:
    totals = read_batches(spark, f"{out}/totals")
    sales = read_batches(spark, f"{out}/sales")
    if totals is None or sales is None:
        return None
    per = latest_per_key(totals, ["product_id"]).drop("batch_id") \
        .join(latest_per_key(sales, ["product_id"]).drop("batch_id"), "product_id")
    df = products.select("product_id", "code", F.col("name").alias("product_name"),
                         "category_id").join(per, "product_id")
    df = with_category_name(df, categories).select(
        "product_id", "code", "product_name", "category_name",
        F.col("units_sold").cast("bigint"), F.col("revenue").cast("decimal(28,2)"),
        F.col("sale_count").cast("bigint"))
    return top_n(df, best_seller_order(), n).select(
        "position", "product_id", "code", "product_name", "category_name", "units_sold",
        "revenue", "sale_count")


# ---------------------------------------------------------------- stock alerts

def run_stock_alerts(spark: SparkSession, lines: DataFrame, products: DataFrame,
                     checkpoint: str, out: str, n: int = 5,
                     trigger: Trigger = Trigger(False, ALERT_REFRESH)):
    """Running units sold per known product (one state row per product); at
    every trigger the alert list is recomputed from the starting stock minus
    those units and written for that batch."""
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    sold = known.groupBy("product_id").agg(F.sum("quantity").alias("units"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = products.join(batch, "product_id", "left").withColumn(
            "stock", F.col("stock") - F.coalesce("units", F.lit(0)))
        write_batch(stock_alerts(current, n), out, batch_id)
    return _start(sold, "stock_alerts", checkpoint, handle, "complete", trigger)


def current_stock_alerts(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_batches(spark, out)
    return None if df is None else latest_batch(df).drop("batch_id")


# ---------------------------------------------------------------- cart replay

def run_cart_replay(spark: SparkSession, events: DataFrame, checkpoint: str, out: str,
                    trigger: Trigger = Trigger()):
    """Sums up what each micro-batch did to every cart it touched; the current
    contents are the summaries joined in order. The seqs seen are the query's
    state, so a redelivered action never applies twice."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(cart_ops.summarize_runs(batch, F.lit(batch_id).cast("bigint")), out, batch_id)
    return _start(events.dropDuplicates(["seq"]), "cart_replay", checkpoint, handle, "append", trigger)


def current_carts(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_batches(spark, out)
    return None if df is None else cart_ops.cart_contents(cart_ops.join_runs(df.drop("batch_id")))


# ---------------------------------------------------------------- sale posting

_CLAIM = T.StructType([T.StructField(n, t) for n, t in (
    ("seq", T.LongType()), ("user_id", T.StringType()), ("received_at", T.StringType()),
    ("payload", T.StringType()), ("taken", T.BooleanType()))])
_CLAIM_STATE = T.StructType([T.StructField(n, T.ArrayType(t)) for n, t in (
    ("numbers", T.StringType()), ("taken", T.BooleanType()), ("last_seqs", T.LongType()))])


STORED = -(1 << 63)        # stands for the seq of sales that were on record before
OWN_DIGITS = 3             # last characters that tell apart the numbers of one series


def _invoice_keeper(columns: list[str]):
    """The state function of one series of invoice numbers, as a closure so
    that it travels to the Python workers by value."""

    def _keep_invoices(key, batches, state):
        """Says of each new request whether its number was taken before it.
        Requests at or below their number's last seq are redelivered copies."""
        import pandas as pd
        known = {number: (taken, last) for number, taken, last in zip(*state.get)} if state.exists else {}
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", ignore_index=True)
        new, were_taken = [], []
        for i, (number, seq, opens) in enumerate(zip(rows["number"], rows["seq"].tolist(),
                                                     rows["open"].tolist())):
            taken, last = known.get(number, (False, STORED))
            if seq == STORED:
                known[number] = (True, last)
            elif seq > last:
                new.append(i)
                were_taken.append(taken)
                known[number] = (taken or opens, seq)
        state.update((list(known), [taken for taken, _ in known.values()],
                      [last for _, last in known.values()]))
        yield rows.iloc[new].assign(taken=pd.Series(were_taken, index=new, dtype=bool))[columns]

    return _keep_invoices


def judged_stream(requests: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Streamed requests, each once, with ``taken``: whether a stored sale or an
    earlier accepted request holds their invoice number. The numbers are state
    kept by series (up to a thousand numbers that differ in their last digits),
    so no batch looks them up in the sales on record."""
    parsed = posting_ops.parse_payloads(requests)
    # Requests without a number have a key of their own, which no number equals.
    number = F.coalesce(F.concat(F.lit("="), "invoice_number"), F.col("seq").cast("string"))
    asked = parsed.select(number.alias("number"), "seq", F.col("user_id").cast("string"),
                          F.col("received_at").cast("string"), "payload",
                          F.col("reason").isNull().alias("open"))
    nothing = F.lit(None).cast("string")
    held = stored_sales.where(F.col("invoice_number").isNotNull()).select(
        F.concat(F.lit("="), "invoice_number").alias("number"), F.lit(STORED).alias("seq"),
        nothing.alias("user_id"), nothing.alias("received_at"), nothing.alias("payload"),
        F.lit(False).alias("open"))
    series = F.substring("number", F.lit(1), F.greatest(F.length("number") - OWN_DIGITS, F.lit(0)))
    return asked.unionByName(held).withColumn("series", series).groupBy("series").applyInPandasWithState(
        _invoice_keeper(_CLAIM.names), _CLAIM, _CLAIM_STATE, "append", GroupStateTimeout.NoTimeout)


def run_sale_posting(spark: SparkSession, requests: DataFrame, stored_sales: DataFrame,
                     headers: DataFrame, lines: DataFrame, products: DataFrame, out: str,
                     checkpoint: str, trigger: Trigger = Trigger()):
    """Posts each micro-batch with the batch job's rules.

    ``stored_sales`` is sale_headers as a stream: its invoice numbers enter the
    state when the query first starts. ``headers`` and ``lines`` are read in the
    first micro-batch only, for the highest ids; later ones go on from the ids
    that the one before wrote.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            ids = spark.read.parquet(batch_path(f"{out}/last_ids", batch_id - 1)).first()
            last = posting_ops.LastIds(F.lit(ids.sale_id), F.lit(ids.line_id))
        else:
            last = posting_ops.LastIds.stored(headers, lines)
        rows = materialize(batch, "new-requests")
        raw = rows.select("seq", F.col("user_id").cast("bigint"),
                          F.col("received_at").cast("timestamp_ntz"), "payload")
        judged = posting_ops.parse_sale_requests(raw).join(rows.select("seq", "taken"), "seq") \
            .withColumn("reason", F.coalesce("reason", F.when(F.col("taken"), F.lit("duplicate_invoice")))) \
            .drop("taken")
        posting = posting_ops.post_judged(raw, judged, last, products)
        write_batch(posting.outcomes, f"{out}/outcomes", batch_id)
        write_batch(posting.new_headers, f"{out}/sale_headers_added", batch_id)
        write_batch(posting.new_lines, f"{out}/sale_details_added", batch_id)
        write_batch(posting.quarantine, f"{out}/quarantine", batch_id)
        added = spark.read.parquet(batch_path(f"{out}/sale_details_added", batch_id))
        write_batch(added.groupBy("product_id").agg(F.sum("quantity").alias("sold")),
                    f"{out}/stock_changes", batch_id)
        highest = added.agg(F.max("sale_id").alias("s"), F.max("line_id").alias("l"))
        write_batch(highest.select(F.coalesce("s", last.sale_id).alias("sale_id"),
                                   F.coalesce("l", last.line_id).alias("line_id")),
                    f"{out}/last_ids", batch_id)
    writer = judged_stream(requests, stored_sales).writeStream.queryName(_query_name("sale_posting")) \
        .option("checkpointLocation", checkpoint).foreachBatch(handle)
    return trigger.apply(writer).start()


def posted_outcomes(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_batches(spark, f"{out}/outcomes")
    return None if df is None else df.drop("batch_id")


def posted_products(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    """Products with stock reduced by what every batch has sold."""
    changes = read_batches(spark, f"{out}/stock_changes")
    if changes is None:
        return products
    sold = changes.groupBy("product_id").agg(F.sum("sold").cast("bigint").alias("_sold"))
    cols = [(F.col("stock") - F.coalesce("_sold", F.lit(0))).alias("stock") if c == "stock"
            else F.col(c) for c in products.columns]
    return products.join(sold, "product_id", "left").select(*cols)


__all__ = ["Trigger", "run_daily_totals", "current_daily_totals", "run_best_sellers",
           "current_best_sellers", "run_stock_alerts", "current_stock_alerts", "run_cart_replay",
           "current_carts", "run_sale_posting", "posted_outcomes", "posted_products"]
