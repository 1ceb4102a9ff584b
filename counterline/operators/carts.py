"""Point-of-sale carts: replaying cart actions, merging adds, stock checks,
pricing, checkout into sale requests and activity summaries.

Replay by summaries. What a run of actions does to one product of a cart fits
into a few fields, and the summaries of two runs that follow each other join
into the summary of both. So the actions are cut into runs by their seq, every
run is summed up on its own, and the summaries are joined in the order of the
runs: a busy cart is many runs in many tasks, and a stream sums up each
micro-batch once and never returns to its actions.

A summary says: ``reset``, whether the product was taken out; ``entry``,
``price`` and ``quantity``, what is in the cart afterwards if the product was
not in it before or was taken out (NULL if nothing is); ``fixed`` and
``change``, what happens to a quantity that was there before: it becomes
``change`` if ``fixed``, else it grows by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.joins import join_spreading_hot_keys
from counterline.sources.tables import distinct_seq

CART_OPS = ("add", "remove", "set", "clear")
CART_KEY = ["cart_id", "product_id"]


def valid_add() -> Column:
    return ((F.col("op") == "add") & F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
            & F.col("unit_price").isNotNull() & (F.col("quantity") > 0))


# Seqs of one run: an upper bound on the actions that one task keeps together.
RUN_LENGTH = 1 << 20
SUMMARY = ("struct<reset:boolean,entry:bigint,price:decimal(18,2),quantity:bigint,fixed:boolean,"
           "change:bigint>")


def _summary(reset, entry, price, quantity, fixed, change) -> Column:
    as_column = lambda value: value if isinstance(value, Column) else F.lit(value)
    return F.struct(*map(as_column, (reset, entry, price, quantity, fixed, change))).cast(SUMMARY)


def _summary_of(action: Column) -> Column:
    """Summary of one add, set or remove."""
    is_add, is_set = action["op"] == "add", action["op"] == "set"
    return _summary(action["op"] == "remove", F.when(is_add, action["seq"]),
                    F.when(is_add, action["unit_price"]), F.when(is_add, action["quantity"]), is_set,
                    F.when(is_add | is_set, action["quantity"]).otherwise(0))


def _join_summaries(first: Column, then: Column) -> Column:
    """Summary of two runs, one after the other."""
    anew = then["reset"] | first["entry"].isNull()
    changed = F.when(then["fixed"], then["change"])
    return _summary(
        first["reset"] | then["reset"],
        F.when(anew, then["entry"]).otherwise(first["entry"]),
        F.when(anew, then["price"]).otherwise(first["price"]),
        F.when(anew, then["quantity"]).otherwise(
            F.coalesce(changed, first["quantity"] + then["change"])),
        first["fixed"] | then["fixed"], F.coalesce(changed, first["change"] + then["change"]))


def _nothing_happened() -> Column:
    return _summary(False, None, None, None, False, 0)


def summarize_runs(events: DataFrame, run: Column, add_filter: Column | None = None) -> DataFrame:
    """cart_id, product_id, run, cleared and summary of every run of actions.
    Redelivered actions within a run count once. A cleared cart keeps what
    follows its last clear, and a row with a NULL product says that it was cleared."""
    adds = valid_add() if add_filter is None else add_filter
    on_product = F.col("product_id").isNotNull()
    counts = adds | (F.col("op") == "clear") | (on_product & (F.col("op") == "remove")) | (
        on_product & (F.col("op") == "set") & F.col("quantity").isNotNull())
    is_clear = F.col("op") == "clear"
    actions = events.where(counts).select(
        "cart_id", F.when(~is_clear, F.col("product_id")).alias("product_id"), run.alias("run"),
        F.struct("seq", "op", "quantity", "unit_price").alias("action"))
    # Dealt once; neither the grouping nor the window below needs another shuffle.
    grouped = actions.repartition("cart_id", "run").groupBy("cart_id", "run", "product_id") \
        .agg(F.collect_set("action").alias("actions"))
    last_clear = F.max(F.when(F.col("product_id").isNull(), F.array_max("actions")["seq"])) \
        .over(Window.partitionBy("cart_id", "run"))
    left = F.array_sort(F.filter("actions", lambda a: F.col("_clear").isNull() | (a["seq"] > F.col("_clear"))))
    summary = F.aggregate(F.when(F.col("product_id").isNotNull(), left).otherwise(F.array()),
                          _nothing_happened(), lambda so_far, a: _join_summaries(so_far, _summary_of(a)))
    return grouped.withColumn("_clear", last_clear).select(
        "cart_id", "product_id", "run", F.col("_clear").isNotNull().alias("cleared"),
        summary.alias("summary"))


def join_runs(runs: DataFrame) -> DataFrame:
    """Final (cart, product) lines with entry seq, quantity and price, from the
    summaries of all runs. Nothing before the last run with a clear counts."""
    last_cleared = F.max(F.when(F.col("cleared"), F.col("run"))).over(Window.partitionBy("cart_id"))
    kept = runs.withColumn("_from", last_cleared) \
        .where(F.col("product_id").isNotNull() & (F.col("_from").isNull() | (F.col("run") >= F.col("_from"))))
    whole = kept.groupBy(*CART_KEY).agg(F.aggregate(
        F.array_sort(F.collect_list(F.struct("run", "summary"))), _nothing_happened(),
        lambda so_far, r: _join_summaries(so_far, r["summary"])).alias("s"))
    return whole.where(F.col("s.entry").isNotNull()).select(
        *CART_KEY, F.col("s.entry").alias("entry_seq"), F.col("s.price").alias("unit_price"),
        F.col("s.quantity").alias("quantity"))


def _final_lines(events: DataFrame, add_filter: Column | None = None) -> DataFrame:
    return join_runs(summarize_runs(events, F.floor(F.col("seq") / RUN_LENGTH), add_filter))


def _number_in_cart(lines: DataFrame, entry_col: str) -> DataFrame:
    """Position of each line within its cart by entry seq. A final cart holds
    at most one line per product, so each window partition is bounded by the
    catalog size whatever the number of actions."""
    w = Window.partitionBy("cart_id").orderBy(F.col(entry_col).asc())
    return lines.withColumn("position", F.row_number().over(w).cast("int"))


def _cart_line_columns(lines: DataFrame) -> DataFrame:
    return lines.select("cart_id", "product_id", "position", "quantity", "unit_price",
                        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
                        .alias("subtotal"))


def replay_cart_events(events: DataFrame) -> DataFrame:
    """Every cart's final lines after its ordered add, remove, set and clear
    actions; redelivered actions count once, other ops are ignored."""
    return cart_contents(_final_lines(events))


def cart_contents(lines: DataFrame) -> DataFrame:
    """Lines as ``join_runs`` gives them, numbered in order of entry and priced."""
    return _cart_line_columns(_number_in_cart(lines, "entry_seq"))


def consolidate_carts(events: DataFrame) -> DataFrame:
    """Valid adds merged per cart and product: quantities summed, the first
    add's price and position kept. Removes, sets and clears are not applied."""
    adds = distinct_seq(events).where(valid_add())
    merged = adds.groupBy(*CART_KEY).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min_by("unit_price", "seq").alias("unit_price"), F.min("seq").alias("first_seq"))
    return _cart_line_columns(_number_in_cart(merged, "first_seq"))


def judge_cart_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every add (distinct seq, op exactly 'add') with the reason it is
    refused, judged alone against the product's stored stock."""
    adds = distinct_seq(events).where(F.col("op") == "add")
    stock = products.select("product_id", F.col("stock").alias("_stock"))
    df = join_spreading_hot_keys(adds, stock, "product_id", "left")
    reason = (F.when(F.col("_stock").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
              .when(F.col("quantity") > F.col("_stock"), F.lit("over_stock")))
    return df.withColumn("reason", reason).drop("_stock")


def validate_cart_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    df = judge_cart_adds(events, products)
    return df.select("seq", "cart_id", "product_id", "quantity",
                     F.col("reason").isNull().alias("accepted"), "reason")


def price_cart_lines(events: DataFrame, products: DataFrame) -> DataFrame:
    """Final cart lines priced at the product's current sale price; lines of
    unknown products are dropped."""
    lines = replay_cart_events(events).select("cart_id", "product_id", "position", "quantity")
    priced = lines.join(products.select("product_id", F.col("sale_price").alias("unit_price")),
                        "product_id")
    return _cart_line_columns(priced)


def checkout_carts(events: DataFrame, carts: DataFrame, products: DataFrame) -> DataFrame:
    """One sale request per cart that ends non-empty, replaying only the adds
    that pass the stock check. Cashier, customer and invoice number come from
    the cart's form (NULL without one), seq and time from its last action."""
    stock = products.select("product_id", F.col("stock").alias("_stock"))
    ev = join_spreading_hot_keys(events, stock, "product_id", "left")
    # An add counts only when the stock check would accept it on its own.
    accepted = valid_add() & F.col("_stock").isNotNull() & (F.col("quantity") <= F.col("_stock"))
    lines = cart_contents(_final_lines(ev, F.coalesce(accepted, F.lit(False))))
    item = F.struct("position", "product_id", "quantity", "unit_price", "subtotal")
    filled = lines.groupBy("cart_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.sum("quantity").cast("bigint").alias("unit_count"),
        F.sum("subtotal").alias("_total"))
    items = F.transform("_items", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["quantity"].alias("quantity"),
        x["unit_price"].alias("unit_price"), x["subtotal"].alias("subtotal")))
    last = events.groupBy("cart_id").agg(F.max("seq").alias("seq"),
                                         F.max_by("event_at", "seq").alias("received_at"))
    return filled.join(last, "cart_id").join(carts, "cart_id", "left").select(
        "cart_id", "seq", "received_at", "user_id", "customer_id", "invoice_number",
        items.alias("items"), "item_count", "unit_count",
        F.round("_total", 2).cast("decimal(38,2)").alias("total"))


def checkout_requests(checkouts: DataFrame) -> DataFrame:
    """Checkouts with a cashier in the raw sale submission shape (seq, user_id,
    received_at, JSON payload)."""
    payload = F.to_json(F.struct(
        F.col("customer_id").cast("string").alias("cliente_id"),
        F.transform("items", lambda x: F.struct(
            x["product_id"].alias("id"), x["quantity"].alias("cantidad"),
            x["unit_price"].alias("precio"), x["subtotal"].cast("decimal(18,2)").alias("subtotal")))
        .alias("items"),
        F.col("total").cast("decimal(18,2)").alias("total"),
        F.col("invoice_number").alias("numero_factura")), {"ignoreNullFields": "false"})
    return checkouts.where(F.col("user_id").isNotNull()).select(
        "seq", "user_id", "received_at", payload.alias("payload"))


def cart_activity_summary(events: DataFrame) -> DataFrame:
    """Per cart: first and last action time, action counts by kind and the
    whole seconds between first and last action."""
    ev = distinct_seq(events)
    counts = [F.count_if(F.col("op") == op).cast("bigint").alias(f"{op}s") for op in CART_OPS]
    df = ev.groupBy("cart_id").agg(
        F.min("event_at").alias("first_event_at"), F.max("event_at").alias("last_event_at"),
        F.count(F.lit(1)).cast("bigint").alias("events"), *counts)
    return df.select("cart_id", "first_event_at", "last_event_at", "events", "adds", "removes",
                     "sets", "clears",
                     F.expr("timestampdiff(SECOND, first_event_at, last_event_at)")
                     .cast("bigint").alias("duration_seconds"))
