"""Typed readers for the store's tables and de-duplication of raw inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.sources.schemas import SCHEMAS


# Partition column of stored sales: month of sale, yyyy-MM, NULL for undated ones.
SALE_MONTH = "sale_month"


def with_sale_month(headers: DataFrame) -> DataFrame:
    return headers.withColumn(SALE_MONTH, F.date_format("sold_at", "yyyy-MM"))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``);
    ``root`` may be a local folder or a URI."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               sold: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Read one table with its declared schema and no further columns.

    ``sold`` names the earliest and latest time of sale that the caller looks
    at. Where sales are stored by month, files of other months are not opened;
    the caller still filters by time.

    A stored file whose column is missing or has another type fails the read
    (Parquet refuses a mismatching physical type), so bad inputs fail early.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    if sold and SALE_MONTH in df.columns:
        first, last = (time.strftime("%Y-%m") for time in sold)
        df = df.where(F.col(SALE_MONTH).between(first, last))
    return df.select(*schema.names)


def distinct_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``. A redelivered input row repeats its seq and
    all its values, so whole-row ``distinct`` removes exactly the copies; it
    plans as a hash aggregate that drops copies before the shuffle, where a
    per-seq ``first()`` over text columns would need a sort-based aggregate."""
    return df.distinct()


class StoreTables:
    """Lazily opened tables under one folder; each is read at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> StoreTables:
        """The same store with other versions of some tables, as a job left them."""
        other = StoreTables(self.spark, self.root)
        other._replaced = {**self._replaced, **frames}
        return other

    def get(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def sales_between(self, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """sale_headers, less the months that hold no sale between two times."""
        if "sale_headers" in self._replaced:
            return self._replaced["sale_headers"]
        return read_table(self.spark, self.root, "sale_headers", (first, last))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
