"""Laws that hold on the whole store tables: every input row is accounted
for, stock is conserved, inserts are idempotent, and results do not depend
on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import sf_dir
from counterline.operators import carts, customers, forms, inventory, posting, rankings, sales
from counterline.operators.records import insert_missing
from counterline.sources.tables import StoreTables


@pytest.fixture(scope="module")
def t(spark):
    return StoreTables(spark, sf_dir("sf0.001"))


def _distinct_seqs(df):
    return df.select("seq").distinct().count()


def test_posting_accounts_for_every_request_and_conserves_stock(t):
    result = posting.post_sale_requests(t.sale_requests, t.sale_headers, t.sale_details,
                                        t.products)
    outcomes = result.outcomes
    assert outcomes.count() == _distinct_seqs(t.sale_requests)
    accepted = outcomes.where(F.col("outcome") == "accepted").count()
    assert result.new_headers.count() == accepted
    assert accepted + result.quarantine.count() == outcomes.count()
    known = result.new_lines.join(t.products.select("product_id"), "product_id", "left_semi")
    sold = known.agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0]
    before = t.products.agg(F.sum("stock")).first()[0]
    after = result.products.agg(F.sum("stock")).first()[0]
    assert before - after == sold
    line_total = result.new_lines.agg(F.count(F.lit(1))).first()[0]
    assert line_total == outcomes.agg(F.coalesce(F.sum("line_count"), F.lit(0))).first()[0]


@pytest.mark.parametrize("apply, table, stored", [
    (lambda t: forms.apply_product_forms(t.product_forms, t.products, t.sale_details),
     "product_forms", "products"),
    (lambda t: forms.apply_customer_forms(t.customer_forms, t.customers, t.sale_headers),
     "customer_forms", "customers"),
    (lambda t: forms.apply_category_forms(t.category_forms, t.categories, t.products),
     "category_forms", "categories"),
])
def test_form_batches_account_for_every_submission(t, apply, table, stored):
    batch = apply(t)
    outcomes = batch.outcomes
    assert outcomes.count() == _distinct_seqs(t.get(table))
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert batch.quarantine.count() == counts.get("rejected", 0)
    created = outcomes.where((F.col("action") == "create") & (F.col("outcome") == "applied"))
    deleted = outcomes.where((F.col("action") == "delete") & (F.col("outcome") == "applied")) \
        .select("target_id").distinct()
    assert batch.table.count() == t.get(stored).count() + created.count() - deleted.count()


def test_decrement_conserves_units(t):
    result = inventory.decrement_stock(t.products, t.sale_details)
    known = t.sale_details.join(t.products.select("product_id"), "product_id", "left_semi")
    assert result.agg(F.sum("units")).first()[0] == known.agg(F.sum("quantity")).first()[0]


def test_insert_missing_is_idempotent_for_non_null_keys(spark, t):
    """NULL keys never collide, so only rows with a key are idempotent."""
    rows = t.customers.select("customer_id", "email").withColumn("seq", F.col("customer_id"))
    base = spark.createDataFrame([], "customer_id bigint, email string")
    once, _ = insert_missing(base, rows, "email")
    twice, refused = insert_missing(once, rows, "email")
    keyed = F.col("email").isNotNull()
    assert spark_rows(once.where(keyed)) == spark_rows(twice.where(keyed))
    assert refused.where(keyed).count() == rows.where(keyed).count()
    nulls = rows.where(~keyed).count()
    assert twice.where(~keyed).count() == 2 * nulls


@pytest.mark.parametrize("build", [
    lambda t: rankings.product_sales(t.sale_details, t.products, t.categories),
    lambda t: sales.sales_ledger(t.sale_headers, t.customers),
    lambda t: customers.customer_history(t.customers, t.sale_headers, t.sale_details),
    lambda t: carts.replay_cart_events(t.cart_events),
    lambda t: inventory.low_stock_report(t.products, t.categories),
])
def test_results_survive_repartitioning(spark, t, build):
    class Shuffled:
        def __init__(self, tables):
            self._t = tables

        def __getattr__(self, name):
            return self._t.get(name).repartition(5, F.rand(7))

    assert spark_rows(build(t)) == spark_rows(build(Shuffled(t)))
