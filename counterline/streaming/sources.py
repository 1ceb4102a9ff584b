"""Streaming readers and idempotent per-batch sinks.

Every streaming job writes each micro-batch's output to
``<out>/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
failure replaces its own earlier output instead of adding to it, and the
current result is read back as the rows of the latest batch per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from counterline.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with its declared
    schema; new files of the table are picked up in arrival order."""
    folder = f"{root.rstrip('/')}/{name}.parquet"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if ":" not in local and os.path.isfile(local):
        # A table kept as one file: stream its folder, filtered to that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(folder)


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Overwrite this micro-batch's own folder (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_path(out, batch_id))


def read_batches(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """All micro-batch outputs under ``out`` with their batch_id (None when
    no batch has been written), optionally only batches before ``before``."""
    try:
        df = spark.read.parquet(out)
    except AnalysisException as error:
        # Only a folder without any batch means "none yet"; one that cannot be
        # read must stop the stream, or it would start its numbers again.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    df = df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch in which each key appeared."""
    last = df.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    return df.join(last, keys).where(F.col("batch_id") == F.col("_last")).drop("_last")


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the most recent batch only."""
    return df.where(F.col("batch_id") == df.agg(F.max("batch_id")).scalar())
