"""The store's intake: everything received since the last run, applied to the
stored tables in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.operators import carts, forms, inventory, posting
from counterline.operators.records import appended_changes, table_changes
from counterline.plans.common import job_output, tables
from counterline.sources.schemas import PRIMARY_KEYS, STORED_TABLES
from counterline.sources.tables import StoreTables
from counterline.sources.writers import write_store_tables, write_table


class Intake:
    """The stored tables as the last job left them. Every job's new rows are
    stored before the next one reads them; the sales on record are never
    rewritten between jobs, only added to."""

    def __init__(self, store: StoreTables, out: str):
        self.store, self.out = store, out
        self.added: dict[str, list[DataFrame]] = {"sale_headers": [], "sale_details": []}

    def refuse(self, source: str, rows: DataFrame) -> None:
        write_table(rows, f"{self.out}/quarantine/{source}")

    def replace(self, name: str, rows: DataFrame) -> None:
        self.store = self.store.replaced(**{name: materialize(rows, name)})

    def apply_forms(self, source: str, name: str, batch: forms.FormBatch) -> None:
        self.refuse(source, batch.quarantine)
        self.replace(name, batch.table)

    def count_stock(self) -> None:
        counted, refused = inventory.apply_stock_counts(self.store.products, self.store.stock_counts)
        self.refuse("stock_counts", refused)
        self.replace("products", inventory.products_with_stock(self.store.products, counted, "stock"))

    def post(self, source: str, sales: posting.Posting) -> None:
        self.refuse(source, sales.quarantine)
        for name, rows in (("sale_headers", sales.new_headers), ("sale_details", sales.new_lines)):
            rows = materialize(rows, name)
            self.added[name].append(rows)
            self.store = self.store.replaced(**{name: self.store.get(name).unionByName(rows)})
        self.replace("products", sales.products)


def apply_store_intake(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Applies category, product and customer forms, stock counts, sale
    submissions and carts, in this order, each to the tables the one before
    left. Writes the six new tables and the refused rows of every input to a
    new folder and returns how many rows of each table were added, changed and
    removed."""
    before = tables(spark, path)
    run = Intake(before, job_output(spark, "apply_store_intake", out_dir))

    s = run.store
    run.apply_forms("category_forms", "categories",
                    forms.apply_category_forms(s.category_forms, s.categories, s.products))
    run.apply_forms("product_forms", "products",
                    forms.apply_product_forms(s.product_forms, s.products, s.sale_details))
    run.apply_forms("customer_forms", "customers",
                    forms.apply_customer_forms(s.customer_forms, s.customers, s.sale_headers))
    run.count_stock()
    s = run.store
    run.post("sale_requests", posting.post_sale_requests(s.sale_requests, s.sale_headers,
                                                         s.sale_details, s.products))
    s = run.store
    checkouts = carts.checkout_carts(s.cart_events, s.get("carts"), s.products)
    run.post("carts", posting.post_checkouts(checkouts, s.sale_headers, s.sale_details, s.products))

    after = run.store
    write_store_tables({name: after.get(name) for name in STORED_TABLES}, run.out)
    changes = []
    for name in STORED_TABLES:
        if name in run.added:
            row = appended_changes(before.get(name), reduce(DataFrame.unionByName, run.added[name]))
        else:
            row = table_changes(before.get(name), after.get(name), PRIMARY_KEYS[name])
        changes.append(row.select(F.lit(name).alias("table_name"), "*"))
    return materialize(reduce(DataFrame.unionByName, changes), "store-changes")
