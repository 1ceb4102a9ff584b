"""Loading and export jobs: typed load with constraint checks, lossless CSV
and JSON Lines exports that read back to the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.plans.common import job_output, tables
from counterline.sources.schemas import NOT_NULL, PRIMARY_KEYS, SCHEMAS, STORED_TABLES, UNIQUE
from counterline.sources.tables import table_path
from counterline.sources.writers import (export_csv as write_csv_export, export_json as
                                         write_json_export, read_exported_csv, read_exported_json,
                                         write_store_tables, write_table)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the file's own schema with the declared one."""
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(path, name)).schema}
    for field in SCHEMAS[name]:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name}: {found[field.name].simpleString()} "
                                 f"instead of {field.dataType.simpleString()}")


def _repeated(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Flags rows whose non-NULL ``col`` value occurs more than once. Values
    are counted with a partial aggregate; only repeated values join back."""
    reps = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select(F.col(col).alias(f"_{flag}"), F.lit(True).alias(flag))
    return df.join(reps, df[col] == reps[f"_{flag}"], "left").drop(f"_{flag}")


def judge_table(df: DataFrame, name: str) -> DataFrame:
    """Adds ``reason``: the first broken rule of the row, NULL when valid.
    Every copy of a repeated key or unique value is refused."""
    pk = PRIMARY_KEYS[name]
    judged = _repeated(df, pk, "_pk_rep")
    for col in UNIQUE[name]:
        judged = _repeated(judged, col, f"_u_{col}")
    reason = F.when(F.col(pk).isNull(), F.lit("primary_key_null")) \
        .when(F.col("_pk_rep").isNotNull(), F.lit("primary_key_repeated"))
    for col in NOT_NULL[name]:
        reason = reason.when(F.col(col).isNull(), F.lit(f"not_null:{col}"))
    for col in UNIQUE[name]:
        reason = reason.when(F.col(f"_u_{col}").isNotNull(), F.lit(f"unique:{col}"))
    helper = ["_pk_rep"] + [f"_u_{c}" for c in UNIQUE[name]]
    return judged.withColumn("reason", reason).drop(*helper)


def load_store_tables(spark: SparkSession, path: str, out_dir: str | None = None,
                      write_files: bool = True) -> DataFrame:
    """Load the six stored tables with their schemas, refuse rows that break
    a key, NOT NULL or UNIQUE rule, write the valid tables (sale_headers by
    month of sale) and the quarantine, and report counts per table."""
    t = tables(spark, path)
    out = job_output(spark, "load_store_tables", out_dir) if write_files else None
    counts = []
    for name in STORED_TABLES:
        check_schema(spark, path, name)
        judged = materialize(judge_table(t.get(name), name), f"judged-{name}")
        if out:
            valid = judged.where(F.col("reason").isNull()).drop("reason")
            write_store_tables({name: valid}, out)
            rejected = judged.where(F.col("reason").isNotNull()).select(
                F.lit(name).alias("table_name"), "reason",
                F.to_json(F.struct(*[c for c in judged.columns if c != "reason"]),
                          {"ignoreNullFields": "false"}).alias("row"))
            write_table(rejected, f"{out}/quarantine/{name}")
        counts.append(judged.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason").isNull()).alias("rows_valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")))
    return reduce(DataFrame.unionByName, counts)


_COUNT_SQL = """
SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({bad})) AS rows_valid,
       count(*) FILTER (WHERE {bad}) AS rows_rejected
FROM {name}
"""


def _bad_sql(name: str) -> str:
    pk = PRIMARY_KEYS[name]
    parts = [f"{pk} IS NULL",
             f"{pk} IN (SELECT {pk} FROM {name} WHERE {pk} IS NOT NULL GROUP BY 1 "
             f"HAVING count(*) > 1)"]
    parts += [f"{c} IS NULL" for c in NOT_NULL[name]]
    parts += [f"coalesce({c} IN (SELECT {c} FROM {name} WHERE {c} IS NOT NULL GROUP BY 1 "
              f"HAVING count(*) > 1), false)" for c in UNIQUE[name]]
    return " OR ".join(f"({p})" for p in parts)


LOAD_STORE_TABLES_SQL = " UNION ALL ".join(
    _COUNT_SQL.format(name=n, bad=_bad_sql(n)) for n in STORED_TABLES)


def export_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The products table written as lossless CSV and read back."""
    target = job_output(spark, "export_csv", out_dir)
    write_csv_export(tables(spark, path).products, target)
    return read_exported_csv(spark, target, SCHEMAS["products"])


EXPORT_CSV_SQL = "SELECT * FROM products"


def export_json(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The sale_headers table written as JSON Lines and read back."""
    target = job_output(spark, "export_json", out_dir)
    write_json_export(tables(spark, path).sale_headers, target)
    return read_exported_json(spark, target, SCHEMAS["sale_headers"])


EXPORT_JSON_SQL = "SELECT * FROM sale_headers"
