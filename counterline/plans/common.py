"""Shared pieces of the runnable jobs: table access, data-derived defaults
and output folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.dates import calendar_day
from counterline.functions.numbering import materialize
from counterline.session import new_output_dir
from counterline.sources.tables import StoreTables


def tables(spark: SparkSession, path: str) -> StoreTables:
    return StoreTables(spark, path)


def latest_sale_time(headers: DataFrame) -> dt.datetime | None:
    """Latest sold_at, one aggregated value brought to the driver."""
    row = headers.agg(F.max("sold_at").alias("m")).first()
    return row["m"] if row else None


def latest_sale_day(headers: DataFrame, tz: str = "UTC") -> dt.date:
    """Default report day: the latest calendar day with a dated sale."""
    last = headers.agg(F.max("sold_at").alias("last")).select(calendar_day("last", tz)).first()[0]
    return last or dt.date(1970, 1, 1)


def job_output(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """A new folder for this run's files under ``out_dir`` (or the session's
    output root)."""
    return new_output_dir(spark, job, out_dir)


def deliver(result: DataFrame, job: str, write) -> DataFrame:
    """Computes ``result`` once: its rows are written to the checkpoint
    folder, ``write`` makes the job's files from them, and the same rows are
    returned, so neither the files nor the caller recompute the plan."""
    rows = materialize(result, job)
    write(rows)
    return rows


# SQL fragment for the DuckDB statements of jobs that default to the latest
# sale day.
LATEST_DAY_SQL = "(SELECT max(CAST(sold_at AS DATE)) FROM sale_headers)"
