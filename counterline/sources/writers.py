"""Sinks: report CSV files, lossless CSV and JSON Lines exports, Parquet tables.

Report CSV files follow the common spreadsheet dialect: comma separated,
fields quoted only when needed, quotes doubled, CRLF line ends, UTF-8, and
no trimming of outer spaces. Outputs always go to a new folder; part files
are written in sort order, and a single file is opt-in for results whose size
is bounded (a top-n list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterline.sources.tables import SALE_MONTH, with_sale_month

NTZ_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

REPORT_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

def display_timestamp(col: str) -> Column:
    """A timestamp as text the way the point of sale prints it: seconds, and
    microseconds only when there are any."""
    c = F.col(col)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole) \
        .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return display_timestamp(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.col(name), F.lit("True")).when(~F.col(name), F.lit("False"))
    return F.col(name).cast("string")


def write_report_csv(df: DataFrame, path: str, columns: list[tuple[str | Column, str]],
                     order: list[Column], single_file: bool = False) -> str:
    """Write a report: ``columns`` pairs a source column (or expression) with
    its header label; rows are written in ``order`` (a global sort, so part
    files follow each other in order). ``single_file`` merges the sorted
    partitions into one file and is meant for bounded results."""
    exprs = []
    for i, (src, _label) in enumerate(columns):
        col = _as_text(df, src) if isinstance(src, str) else src.cast("string")
        exprs.append(col.alias(f"c{i}"))
    ordered = df.orderBy(*order).select(*exprs)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.toDF(*[label for _, label in columns]).write.options(**REPORT_CSV_OPTIONS).csv(path)
    return path


# Never present in exported text; tells the reader that only an unquoted
# empty field is NULL, so a quoted empty field stays empty text.
_NO_NULL_MARKER = "\u0000"


def _csv_field(df: DataFrame, name: str) -> Column:
    """One value as a CSV field: NULL as nothing, anything else quoted with
    inner quotes doubled."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(F.col(name), NTZ_TEXT_FORMAT)
    else:
        text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(name).isNull(), F.lit("")).otherwise(quoted)


def export_csv(df: DataFrame, path: str) -> str:
    """Lossless CSV: a header of column names in every part file, every
    non-NULL value quoted, NULL as an empty unquoted field and empty text as
    a quoted empty field.

    The header stands in front of each partition's first row, whose
    monotonically increasing id has no row part. A table without rows gives a
    file with the header alone.
    """
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    line = F.concat_ws(",", *(_csv_field(df, c) for c in df.columns))
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")) \
        .write.text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(1).select(F.lit(header).alias("value")).write.mode("append").text(path)
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a file written by ``export_csv`` with the table's schema."""
    return spark.read.schema(schema).options(
        header="true", sep=",", quote='"', escape='"', multiLine="true", encoding="UTF-8",
        nullValue=_NO_NULL_MARKER, emptyValue="", ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", timestampNTZFormat=NTZ_TEXT_FORMAT,
        mode="FAILFAST").csv(path)


def export_json(df: DataFrame, path: str) -> str:
    """JSON Lines, one object per row, every column present (NULL as null),
    money with its two decimals, timestamps as ISO text with microseconds."""
    df.write.options(ignoreNullFields="false", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     encoding="UTF-8").json(path)
    return path


def read_exported_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", mode="FAILFAST").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Persist a table as Parquet in a new folder (never over an input)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_store_tables(frames: dict[str, DataFrame], root: str) -> str:
    """Persist a set of store tables under a new folder ``root`` as
    ``<root>/<name>.parquet``; sale_headers is partitioned by the month of
    sale, so that jobs over a period open only its months."""
    for name, df in frames.items():
        target = f"{root.rstrip('/')}/{name}.parquet"
        if name == "sale_headers":
            write_table(with_sale_month(df), target, partition_by=[SALE_MONTH])
        else:
            write_table(df, target)
    return root
