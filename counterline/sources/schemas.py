"""Declared schemas of the store's tables.

Stored tables are what the point of sale keeps; input tables are raw
submissions and actions as received. Money is DECIMAL(18,2), times are
TIMESTAMP_NTZ holding UTC, ids are BIGINT. Tables are always read with these
schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAFF = _schema(("user_id", LONG), ("name", STR), ("email", STR), ("role", STR),
                ("created_at", TS))

CATEGORIES = _schema(("category_id", LONG), ("name", STR), ("description", STR))

PRODUCTS = _schema(("product_id", LONG), ("code", STR), ("name", STR), ("description", STR),
                   ("cost_price", MONEY), ("sale_price", MONEY), ("stock", LONG),
                   ("min_stock", LONG), ("category_id", LONG), ("created_at", TS))

CUSTOMERS = _schema(("customer_id", LONG), ("first_name", STR), ("last_name", STR),
                    ("email", STR), ("phone", STR), ("address", STR), ("tax_id", STR),
                    ("registered_at", TS))

SALE_HEADERS = _schema(("sale_id", LONG), ("customer_id", LONG), ("user_id", LONG),
                       ("sold_at", TS), ("total", MONEY), ("status", STR),
                       ("invoice_number", STR))

SALE_DETAILS = _schema(("line_id", LONG), ("sale_id", LONG), ("product_id", LONG),
                       ("quantity", LONG), ("unit_price", MONEY), ("subtotal", MONEY))

CART_EVENTS = _schema(("cart_id", LONG), ("seq", LONG), ("op", STR), ("product_id", LONG),
                      ("quantity", LONG), ("unit_price", MONEY), ("event_at", TS))

CARTS = _schema(("cart_id", LONG), ("user_id", LONG), ("customer_id", LONG),
                ("invoice_number", STR))

SALE_REQUESTS = _schema(("seq", LONG), ("user_id", LONG), ("received_at", TS),
                        ("payload", STR))

PRODUCT_FORMS = _schema(("seq", LONG), ("submitted_at", TS), ("user_id", LONG),
                        ("action", STR), ("product_id", LONG), ("code", STR), ("name", STR),
                        ("description", STR), ("cost_price", STR), ("sale_price", STR),
                        ("stock", STR), ("min_stock", STR), ("category_id", STR))

CUSTOMER_FORMS = _schema(("seq", LONG), ("submitted_at", TS), ("user_id", LONG),
                         ("action", STR), ("customer_id", LONG), ("first_name", STR),
                         ("last_name", STR), ("email", STR), ("phone", STR),
                         ("address", STR), ("tax_id", STR))

CATEGORY_FORMS = _schema(("seq", LONG), ("submitted_at", TS), ("user_id", LONG),
                         ("action", STR), ("category_id", LONG), ("name", STR),
                         ("description", STR))

STOCK_COUNTS = _schema(("seq", LONG), ("counted_at", TS), ("user_id", LONG), ("code", STR),
                       ("counted_stock", LONG))

SCHEMAS: dict[str, T.StructType] = {
    "staff": STAFF,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sale_headers": SALE_HEADERS,
    "sale_details": SALE_DETAILS,
    "cart_events": CART_EVENTS,
    "carts": CARTS,
    "sale_requests": SALE_REQUESTS,
    "product_forms": PRODUCT_FORMS,
    "customer_forms": CUSTOMER_FORMS,
    "category_forms": CATEGORY_FORMS,
    "stock_counts": STOCK_COUNTS,
}

STORED_TABLES = ("staff", "categories", "products", "customers", "sale_headers",
                 "sale_details")

# Primary key, NOT NULL columns and UNIQUE columns (NULLs exempt) of each
# stored table.
PRIMARY_KEYS = {
    "staff": "user_id",
    "categories": "category_id",
    "products": "product_id",
    "customers": "customer_id",
    "sale_headers": "sale_id",
    "sale_details": "line_id",
}

NOT_NULL = {
    "staff": ("name", "email", "role"),
    "categories": ("name",),
    "products": ("code", "name", "cost_price", "sale_price", "stock", "min_stock"),
    "customers": ("first_name", "last_name"),
    "sale_headers": ("user_id", "total"),
    "sale_details": ("sale_id", "product_id", "quantity", "unit_price", "subtotal"),
}

UNIQUE = {
    "staff": ("email",),
    "categories": (),
    "products": ("code",),
    "customers": ("email",),
    "sale_headers": ("invoice_number",),
    "sale_details": (),
}
