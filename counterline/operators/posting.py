"""Posting sale submissions: parse raw JSON payloads, judge them, number the
accepted sales and lines without gaps, and derive every table change from the
one accepted set, so each submission is all or nothing.

Acceptance is decided while a submission is still one nested row; headers,
lines and stock changes are then derived from that single set of accepted
rows, so a refused submission can leave no header, line or stock change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterline.functions.numbering import materialize, with_position
from counterline.sources.tables import distinct_seq

COMPLETED = "completada"

# Numbers are read as their JSON text and converted exactly afterwards, so
# float noise such as 151.82999999999998 rounds half up as written. Items stay
# JSON text at first: one malformed item must not empty the list.
_RAW_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in
                          ("id", "cantidad", "precio", "subtotal")])
_RAW_PAYLOAD = T.StructType([
    T.StructField("cliente_id", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("total", T.StringType()),
    T.StructField("numero_factura", T.StringType()),
])

ITEM_TYPE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("subtotal", T.DecimalType(18, 2)),
])


def _money_text(c: Column) -> Column:
    return F.round(c.try_cast("decimal(38,18)"), 2).cast("decimal(18,2)")


def _whole_number(c: Column) -> Column:
    """An integer, also when written with a zero fraction (2.0)."""
    number = c.try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def _is_one_object(payload: Column) -> Column:
    """Whether the whole text is one JSON object. The parsers stop at the end
    of the first value, so the text is also read as the only element of an
    array and of an object: what follows the value breaks one of the two."""
    return (F.json_object_keys(payload).isNotNull()
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1,
                         F.lit(False))
            & F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull())


def parse_sale_requests(requests: DataFrame) -> DataFrame:
    """Typed requests, one per distinct seq, with the first reason that
    stops a request from being posted (NULL when it can be)."""
    return parse_payloads(distinct_seq(requests)).drop("payload")


def parse_payloads(requests: DataFrame) -> DataFrame:
    """The same for every row as it comes, with its payload. Works on streams."""
    keys = F.json_object_keys(F.col("payload"))
    raw = F.from_json(F.col("payload"), _RAW_PAYLOAD)
    df = requests.select("seq", "user_id", "received_at", "payload", keys.alias("_keys"), raw.alias("_p"),
                    _is_one_object(F.col("payload")).alias("_one"))
    is_object = F.col("_one")
    raw_items = F.transform(F.coalesce(F.col("_p.items"), F.array()),
                            lambda x: F.from_json(x, _RAW_ITEM))
    items = F.transform(raw_items, lambda x: F.struct(
        _whole_number(x["id"]).alias("product_id"),
        _whole_number(x["cantidad"]).alias("quantity"),
        _money_text(x["precio"]).alias("unit_price"),
        _money_text(x["subtotal"]).alias("subtotal")))
    has_total = F.array_contains(F.col("_keys"), "total")
    total = F.when(~has_total, F.lit(0).cast("decimal(18,2)")).otherwise(_money_text(F.col("_p.total")))
    df = df.select(
        "seq", "user_id", "received_at", "payload",
        F.when(is_object, F.col("_p.cliente_id").try_cast("bigint")).alias("customer_id"),
        F.when(is_object, F.col("_p.numero_factura")).alias("invoice_number"),
        F.when(is_object, total).alias("total"),
        F.when(is_object, items.cast(T.ArrayType(ITEM_TYPE))).alias("items"),
        is_object.alias("_object"), has_total.alias("_has_total"))
    bad_item = F.exists("items", lambda x: x["product_id"].isNull() | x["quantity"].isNull()
                        | x["unit_price"].isNull() | x["subtotal"].isNull())
    reason = (F.when(~F.col("_object"), F.lit("bad_json"))
              .when(F.size("items") == 0, F.lit("no_items"))
              .when(bad_item, F.lit("bad_item"))
              .when(F.col("_has_total") & F.col("total").isNull(), F.lit("null_total")))
    return df.withColumn("reason", reason).drop("_object", "_has_total")


@dataclass
class Posting:
    """Result of posting one batch: per-request outcomes, the rows to append
    to sale_headers and sale_details, the products with reduced stock, and
    the refused raw submissions."""
    outcomes: DataFrame
    new_headers: DataFrame
    new_lines: DataFrame
    products: DataFrame
    quarantine: DataFrame


def judge_requests(parsed: DataFrame, stored_invoices: DataFrame) -> DataFrame:
    """Adds the final reason: on top of the parse checks, a request whose
    invoice number is already stored, or taken by an accepted request with a
    lower seq, is a duplicate. Refused requests never hold a number."""
    stored = stored_invoices.select(F.col("invoice_number").alias("_inv")) \
        .where(F.col("_inv").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    df = parsed.join(stored, parsed["invoice_number"] == stored["_inv"], "left").drop("_inv")
    open_claims = df.where(F.col("reason").isNull() & F.col("invoice_number").isNotNull()
                           & F.col("_stored").isNull())
    winners = open_claims.groupBy("invoice_number").agg(F.min("seq").alias("_first"))
    df = df.join(winners, "invoice_number", "left")
    duplicate = F.col("invoice_number").isNotNull() & (
        F.col("_stored").isNotNull() | (F.col("_first").isNotNull() & (F.col("seq") != F.col("_first"))))
    return df.withColumn("reason", F.when(F.col("reason").isNull() & duplicate,
                                          F.lit("duplicate_invoice")).otherwise(F.col("reason"))) \
        .drop("_stored", "_first")


@dataclass
class LastIds:
    """Highest sale_id and line_id in use, as one-row columns or numbers."""
    sale_id: Column
    line_id: Column

    @classmethod
    def stored(cls, headers: DataFrame, lines: DataFrame) -> LastIds:
        return cls(headers.agg(F.coalesce(F.max("sale_id"), F.lit(0))).scalar(),
                   lines.agg(F.coalesce(F.max("line_id"), F.lit(0))).scalar())


def record_sales(judged: DataFrame, last: LastIds, products: DataFrame) -> Posting:
    """Turns judged requests (seq, user_id, received_at, customer_id,
    invoice_number, total, items, reason and any further columns) into
    outcomes, new rows and changed products; those refused are the quarantine.

    ``judged`` is read several times, so it should be stored."""
    accepted = judged.where(F.col("reason").isNull())
    numbered = with_position(accepted.select("seq"), [F.col("seq").asc()], name="_rank") \
        .select("seq", (last.sale_id + F.col("_rank")).alias("sale_id"))
    outcomes = judged.join(numbered, "seq", "left").select(
        "seq", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        .alias("outcome"), "reason", "sale_id", "invoice_number",
        F.when(F.col("reason").isNull(), F.size("items")).cast("int").alias("line_count"),
        F.when(F.col("reason").isNull(), F.col("total").cast("decimal(18,2)")).alias("total"))

    posted = accepted.join(numbered, "seq")
    new_headers = posted.select(
        "sale_id", "customer_id", "user_id", F.col("received_at").alias("sold_at"),
        F.col("total").cast("decimal(18,2)").alias("total"),
        F.lit(COMPLETED).alias("status"), "invoice_number")
    items = posted.select("sale_id", F.posexplode("items").alias("_pos", "item"))
    items = with_position(items, [F.col("sale_id").asc(), F.col("_pos").asc()], name="_rank")
    new_lines = items.select(
        (last.line_id + F.col("_rank")).alias("line_id"), "sale_id",
        F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
        F.col("item.subtotal").cast("decimal(18,2)").alias("subtotal"))
    sold = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    cols = [(F.col("stock") - F.coalesce("_sold", F.lit(0))).alias("stock") if c == "stock"
            else F.col(c) for c in products.columns]
    new_products = products.join(sold, "product_id", "left").select(*cols)
    return Posting(outcomes, new_headers, new_lines, new_products,
                   judged.where(F.col("reason").isNotNull()))


def post_sale_requests(requests: DataFrame, headers: DataFrame, lines: DataFrame,
                       products: DataFrame) -> Posting:
    """Post a batch of raw submissions against the stored tables."""
    return post_judged(requests, judge_requests(parse_sale_requests(requests), headers),
                       LastIds.stored(headers, lines), products)


def post_judged(requests: DataFrame, judged: DataFrame, last: LastIds,
                products: DataFrame) -> Posting:
    """Post submissions whose acceptance is decided; the quarantine holds the
    refused ones as received."""
    posting = record_sales(materialize(judged, "judged-requests"), last, products)
    posting.quarantine = distinct_seq(requests).join(posting.quarantine.select("seq", "reason"), "seq")
    return posting


def post_checkouts(checkouts: DataFrame, headers: DataFrame, lines: DataFrame,
                   products: DataFrame) -> Posting:
    """Post cart checkouts directly, in the order of their last action. A cart
    without a form has no cashier and is refused; stock is not checked again."""
    known = checkouts.withColumn("reason", F.when(F.col("user_id").isNull(), F.lit("no_user")))
    judged = materialize(judge_requests(known, headers), "judged-checkouts")
    posting = record_sales(judged, LastIds.stored(headers, lines), products)
    posting.outcomes = posting.outcomes.join(judged.select("cart_id", "seq"), "seq") \
        .select("cart_id", *posting.outcomes.columns)
    return posting
