"""Bulk changes to products, customers and categories from form submissions.

Each batch is judged against the tables as they stood before it: a
redelivered submission counts once; an update or delete of an unknown id is
ignored first; then field checks, then uniqueness and in-use guards. The
result has one outcome row per distinct seq, the new table and a quarantine
of refused submissions. Creates take ids after the stored maximum in seq
order; among several applied updates of one row the highest seq wins; an
applied delete removes the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterline.functions.checks import (failures, is_blank, parse_integer, parse_money,
                                          rule_failures)
from counterline.functions.numbering import materialize, with_position
from counterline.sources.tables import distinct_seq

PRICE_FIELDS = ("cost_price", "sale_price")
STOCK_FIELDS = ("stock", "min_stock")
PRODUCT_NUMBER_FIELDS = ("cost_price", "sale_price", "stock", "min_stock", "category_id")
PRODUCT_REQUIRED = ("code", "category_id", "name", "cost_price", "sale_price", "stock", "min_stock")
CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "address", "tax_id")


def _parsed(name: str) -> Column:
    return parse_money(name) if name in PRICE_FIELDS else parse_integer(name)


def coerce_product_forms(forms: DataFrame) -> DataFrame:
    """Typed product submissions with the names of fields that are
    non-blank but do not parse."""
    df = distinct_seq(forms)
    bad = failures(*((~is_blank(c) & _parsed(c).isNull(), c) for c in PRODUCT_NUMBER_FIELDS))
    return df.select("seq", "action", "product_id", "code", "name", "description",
                     *(_parsed(c).alias(c) for c in PRODUCT_NUMBER_FIELDS),
                     bad.alias("bad_fields"))


# Field rules of each kind of submission, in the order failures are listed.
PRODUCT_RULES = [(c, "required") for c in PRODUCT_REQUIRED] + \
    [(c, "negative") for c in PRICE_FIELDS + STOCK_FIELDS]
CUSTOMER_RULES = [("first_name", "required"), ("last_name", "required"), ("email", "email"),
                  ("phone", "phone")]
CATEGORY_RULES = [("name", "required")]


def validate_records(records: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per distinct seq with every failing (field, rule) check and a
    valid flag."""
    return distinct_seq(records).select("seq", rule_failures(rules).alias("failures")) \
        .withColumn("valid", F.size("failures") == 0)


def validate_product_records(forms: DataFrame) -> DataFrame:
    """Every failing check of each create or update: required fields in
    field order, then negative numbers in field order."""
    return validate_records(forms.where(F.col("action").isin("create", "update")), PRODUCT_RULES)


def customer_record_checks() -> Column:
    return rule_failures(CUSTOMER_RULES)


def validate_customer_records(forms: DataFrame) -> DataFrame:
    """Every failing check of each customer submission, in check order."""
    return validate_records(forms, CUSTOMER_RULES)


def validate_category_records(forms: DataFrame) -> DataFrame:
    """Every failing check of each category create or update."""
    return validate_records(forms.where(F.col("action").isin("create", "update")),
                            CATEGORY_RULES)


@dataclass
class FormBatch:
    """Outcome per seq, the table after the batch, and refused rows."""
    outcomes: DataFrame
    table: DataFrame
    quarantine: DataFrame


def _known_flag(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    ids = stored.select(F.col(key).alias("_id")).withColumn("_known", F.lit(True))
    return df.join(ids, df[key] == ids["_id"], "left").drop("_id")


def _in_use_flag(df: DataFrame, children: DataFrame, child_key: str, key: str) -> DataFrame:
    """Marks rows whose record is to be deleted although ``children`` refer to
    it. The few ids in question filter the children as they are scanned, so
    the rest of them is never shuffled."""
    asked = df.where((F.col("action") == "delete") & F.col(key).isNotNull()) \
        .select(F.col(key).alias("_uid")).distinct()
    used = children.select(F.col(child_key).alias("_uid")).join(asked, "_uid", "left_semi") \
        .distinct().withColumn("_in_use", F.lit(True))
    return df.join(used, df[key] == used["_uid"], "left").drop("_uid")


def _first_claims(df: DataFrame, claim: str, eligible: Column) -> DataFrame:
    """Marks rows whose ``claim`` value is taken by an eligible row with a
    lower seq (only the lowest eligible seq per value may keep it)."""
    firsts = df.where(eligible & F.col(claim).isNotNull()).groupBy(claim) \
        .agg(F.min("seq").alias("_first_seq"))
    return df.join(firsts.withColumnRenamed(claim, "_claim"), df[claim] == F.col("_claim"),
                   "left").drop("_claim")


def _outcome(reason_ignored: Column, reason_rejected: Column) -> tuple[Column, Column]:
    outcome = (F.when(reason_ignored.isNotNull(), F.lit("ignored"))
               .when(reason_rejected.isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("applied")))
    reason = F.coalesce(reason_ignored, reason_rejected)
    return outcome, reason


def _number_creates(judged: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """New ids for applied creates: the stored maximum plus the rank by seq."""
    base = stored.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    creates = judged.where((F.col("action") == "create") & (F.col("outcome") == "applied")) \
        .select("seq")
    ranked = with_position(creates, [F.col("seq").asc()], name="_rank")
    return ranked.select("seq", (base + F.col("_rank")).alias("_new_id"))


def _finish(judged: DataFrame, stored: DataFrame, key: str, update_cols: list[str],
            create_cols: dict[str, Column]) -> FormBatch:
    # The outcomes, the new table and the quarantine are all made from it.
    judged = materialize(judged, "judged-forms")
    numbered = _number_creates(judged, stored, key)
    judged = judged.join(numbered, "seq", "left")
    outcomes = judged.select(
        "seq", "action",
        F.when(F.col("action") == "create", F.col("_new_id")).otherwise(F.col(key))
        .cast("bigint").alias("target_id"), "outcome", "reason")

    applied = judged.where(F.col("outcome") == "applied")
    deletes = applied.where(F.col("action") == "delete").select(F.col(key).alias("_del")).distinct()
    latest = applied.where(F.col("action") == "update").groupBy(key).agg(
        F.max_by(F.struct(*update_cols), "seq").alias("_upd"))
    kept = stored.join(deletes, stored[key] == deletes["_del"], "left_anti")
    updated = kept.join(latest, key, "left")
    cols = [F.when(F.col("_upd").isNotNull(), F.col(f"_upd.{c}")).otherwise(F.col(c)).alias(c)
            if c in update_cols else F.col(c) for c in stored.columns]
    updated = updated.select(*cols)
    created = applied.where(F.col("action") == "create").select(
        *(create_cols.get(c, F.col("_new_id") if c == key else F.lit(None))
          .cast(stored.schema[c].dataType).alias(c) for c in stored.columns))
    table = updated.unionByName(created)
    quarantine = judged.where(F.col("outcome") == "rejected")
    return FormBatch(outcomes, table, quarantine)


def apply_product_forms(forms: DataFrame, products: DataFrame, lines: DataFrame) -> FormBatch:
    df = coerce_product_forms(forms).join(
        distinct_seq(forms).select("seq", "submitted_at"), "seq")
    df = _known_flag(df, products, "product_id")
    df = _in_use_flag(df, lines, "product_id", "product_id")
    stored_codes = products.select(F.col("code").alias("_scode")).distinct() \
        .withColumn("_code_taken", F.lit(True))
    df = df.join(stored_codes, df["code"] == stored_codes["_scode"], "left").drop("_scode")
    is_change = F.col("action").isin("create", "update")
    ignored = F.when(F.col("action").isin("update", "delete") & F.col("_known").isNull(),
                     F.lit("unknown_id"))
    # Blank or unparseable numbers are NULL after coercion.
    invalid = is_blank("name") | ((F.col("action") == "create") & is_blank("code"))
    for c in ("category_id",) + PRICE_FIELDS + STOCK_FIELDS:
        invalid = invalid | F.col(c).isNull()
    for c in PRICE_FIELDS + STOCK_FIELDS:
        invalid = invalid | (F.col(c) < 0)
    df = df.withColumn("_invalid", is_change & invalid)
    eligible = (F.col("action") == "create") & ignored.isNull() & ~F.col("_invalid") \
        & F.col("_code_taken").isNull()
    df = _first_claims(df, "code", eligible)
    duplicate = (F.col("action") == "create") & (
        F.col("_code_taken").isNotNull() | (F.col("seq") != F.col("_first_seq")))
    rejected = (F.when(F.col("_invalid"), F.lit("invalid_field"))
                .when(duplicate, F.lit("duplicate_code"))
                .when((F.col("action") == "delete") & F.col("_in_use").isNotNull(), F.lit("in_use"))
                .when(~F.col("action").isin("create", "update", "delete"), F.lit("unknown_action")))
    outcome, reason = _outcome(ignored, rejected)
    judged = df.withColumn("outcome", outcome).withColumn("reason", reason)
    update_cols = ["name", "description", "cost_price", "sale_price", "stock", "min_stock",
                   "category_id"]
    create_cols = {c: F.col(c) for c in ["code"] + update_cols}
    create_cols["created_at"] = F.col("submitted_at")
    return _finish(judged, products, "product_id", update_cols, create_cols)


def apply_customer_forms(forms: DataFrame, customers: DataFrame, headers: DataFrame) -> FormBatch:
    df = distinct_seq(forms).withColumn(
        "email", F.when(is_blank("email"), F.lit(None)).otherwise(F.col("email")))
    df = df.withColumn("_checks", customer_record_checks())
    df = _known_flag(df, customers, "customer_id")
    df = _in_use_flag(df, headers, "customer_id", "customer_id")
    held = customers.select(F.col("customer_id").alias("_holder"), F.col("email").alias("_hemail")) \
        .where(F.col("_hemail").isNotNull())
    taken = df.select("seq", "customer_id", "email").join(
        held, F.col("email") == F.col("_hemail")) \
        .where(F.col("_holder").isNull() | F.col("customer_id").isNull()
               | (F.col("_holder") != F.col("customer_id"))) \
        .select("seq").distinct().withColumn("_email_taken", F.lit(True))
    df = df.join(taken, "seq", "left")
    is_change = F.col("action").isin("create", "update")
    ignored = F.when(F.col("action").isin("update", "delete") & F.col("_known").isNull(),
                     F.lit("unknown_id"))
    invalid = is_change & (F.size("_checks") > 0)
    eligible = is_change & ignored.isNull() & ~invalid & F.col("_email_taken").isNull()
    df = _first_claims(df, "email", eligible)
    duplicate = is_change & F.col("email").isNotNull() & (
        F.col("_email_taken").isNotNull() | (F.col("seq") != F.col("_first_seq")))
    rejected = (F.when(invalid, F.lit("invalid_field"))
                .when(duplicate, F.lit("duplicate_email"))
                .when((F.col("action") == "delete") & F.col("_in_use").isNotNull(), F.lit("in_use"))
                .when(~F.col("action").isin("create", "update", "delete"), F.lit("unknown_action")))
    outcome, reason = _outcome(ignored, rejected)
    judged = df.withColumn("outcome", outcome).withColumn("reason", reason)
    create_cols = {c: F.col(c) for c in CUSTOMER_FIELDS}
    create_cols["registered_at"] = F.col("submitted_at")
    return _finish(judged, customers, "customer_id", list(CUSTOMER_FIELDS), create_cols)


def apply_category_forms(forms: DataFrame, categories: DataFrame, products: DataFrame) -> FormBatch:
    df = distinct_seq(forms)
    df = _known_flag(df, categories, "category_id")
    df = _in_use_flag(df, products, "category_id", "category_id")
    ignored = F.when(F.col("action").isin("update", "delete") & F.col("_known").isNull(),
                     F.lit("unknown_id"))
    rejected = (F.when(F.col("action").isin("create", "update") & is_blank("name"),
                       F.lit("invalid_field"))
                .when((F.col("action") == "delete") & F.col("_in_use").isNotNull(), F.lit("in_use"))
                .when(~F.col("action").isin("create", "update", "delete"), F.lit("unknown_action")))
    outcome, reason = _outcome(ignored, rejected)
    judged = df.withColumn("outcome", outcome).withColumn("reason", reason)
    return _finish(judged, categories, "category_id", ["name", "description"],
                   {"name": F.col("name"), "description": F.col("description")})
