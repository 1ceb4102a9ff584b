"""Generic record operators: typed coercion of text fields, inserting only
missing keys, and substring search over shown fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterline.functions.checks import failures, is_blank, trimmed
from counterline.functions.text import contains_ignore_case


def coerce_records(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Casts the text columns of ``raw`` named in ``schema`` to its types
    after trimming outer whitespace; blanks become NULL. A non-blank value
    that does not convert refuses the whole record.

    Returns (typed rows, refused rows with ``bad_fields``). Other columns of
    ``raw`` are kept as they are.
    """
    typed = {}
    checks = []
    for field in schema:
        text = trimmed(field.name)
        value = F.when(is_blank(field.name), F.lit(None)).otherwise(text.try_cast(field.dataType))
        typed[field.name] = value
        checks.append((~is_blank(field.name) & value.isNull(), field.name))
    flagged = raw.withColumn("bad_fields", failures(*checks))
    rows = flagged.where(F.size("bad_fields") == 0).withColumns(typed).drop("bad_fields")
    refused = flagged.where(F.size("bad_fields") > 0)
    return rows, refused


def judge_missing(table: DataFrame, rows: DataFrame, key: str, required: tuple[str, ...] = (),
                  seq: str = "seq") -> DataFrame:
    """Adds ``reason`` to the rows of a repeatable load: 'missing_value' when a
    ``required`` column is NULL, 'duplicate_key' when ``key`` is stored already
    or an accepted row with lower ``seq`` has it, NULL when the row is to be
    inserted. NULL keys never collide; a refused row claims no key.

    The first row per key comes from an aggregate (min seq per key) joined
    back, so a key repeated by many new rows is never sorted in one task.
    """
    missing = F.lit(False)
    for column in required:
        missing = missing | F.col(column).isNull()
    stored = table.select(F.col(key).alias("_key")).where("_key is not null").distinct() \
        .withColumn("_stored", F.lit(True))
    firsts = rows.where(~missing & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")) \
        .agg(F.min(seq).alias("_first"))
    taken = firsts.join(stored, "_key", "left")
    # Rows without a key have nothing to meet and stay out of the join.
    marked = rows.where(F.col(key).isNotNull()).join(taken, F.col(key) == F.col("_key"), "left") \
        .drop("_key").unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    duplicate = F.col("_stored").isNotNull() | (F.col(seq) > F.col("_first"))
    return marked.withColumn("reason", F.when(missing, "missing_value").when(
        duplicate, "duplicate_key")).drop("_stored", "_first")


def insert_missing(table: DataFrame, rows: DataFrame, key: str, required: tuple[str, ...] = (),
                   seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """The table with the rows that :func:`judge_missing` accepts, and the
    refused rows with their reason."""
    judged = judge_missing(table, rows, key, required, seq)
    added = judged.where("reason is null")
    return table.unionByName(added.select(*table.columns)), judged.where("reason is not null")


def rows_containing(df: DataFrame, term: str, columns: list[str]) -> DataFrame:
    """Rows where the lower-cased ``term`` occurs in the lower-cased text of
    any of ``columns``; an empty term keeps every row."""
    if not term:
        return df
    cond = F.lit(False)
    for c in columns:
        cond = cond | contains_ignore_case(F.col(c).cast("string"), term)
    return df.where(cond)


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that compares two versions of a table by ``key``: rows_before,
    added, changed, removed, rows_after. NULL and empty text count as equal.
    Only keys and 64-bit digests of the rows are shuffled."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in before.columns if c != key]
    version = lambda rows, old: rows.select(F.col(key).alias("key"), F.lit(old).alias("old"),
                                            F.xxhash64(*columns).alias("digest"))
    old, new = F.col("old"), ~F.col("old")
    rows = version(before, True).unionAll(version(after, False)).groupBy("key").agg(
        F.count_if(old).alias("before"), F.count_if(new).alias("after"),
        F.max(F.when(old, F.col("digest"))).alias("was"), F.max(F.when(new, F.col("digest"))).alias("is"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rows.agg(total("before").alias("rows_before"), F.count_if(F.col("before") == 0).alias("added"),
                    F.count_if(F.col("was") != F.col("is")).alias("changed"),
                    F.count_if(F.col("after") == 0).alias("removed"), total("after").alias("rows_after"))


def appended_changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """The same row for a table that only gains rows, without comparing it."""
    count = lambda rows: rows.agg(F.count(F.lit(1))).scalar()
    nothing = F.lit(0).cast("bigint")
    return added.sparkSession.range(1).select(count(before).alias("rows_before"), count(added).alias("added")) \
        .select("rows_before", "added", nothing.alias("changed"), nothing.alias("removed"),
                (F.col("rows_before") + F.col("added")).alias("rows_after"))
