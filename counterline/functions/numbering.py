"""Gap-free 1-based positions over a sort order, without a single-task window.

``row_number()`` over an unpartitioned window, or over a window partitioned
by a key that may hold a large share of the rows (one busy day, one contractor
account), sorts that whole share in one task. ``with_position`` instead:

1. range-partitions the rows on (group keys, sort keys) into many balanced
   partitions and sorts each one;
2. tags every row with ``monotonically_increasing_id`` (partition index in the
   high bits, row index within the partition in the low bits) and writes the
   tagged rows to the session's checkpoint folder, so the tags are fixed even
   if a task or executor is lost and parts of the plan are recomputed;
3. counts rows per (partition, group) block - at most partitions + groups
   rows - and turns the counts into offsets with a small window;
4. adds each row's offset to its index within its block.

Sort keys must form a total order (end with a unique id) so that positions are
deterministic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.session import checkpoint_root

_LOW_BITS = 33


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, label: str = "positions") -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint root and
    read it back: later uses see fixed rows and a short lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: list[Column], partition_by: tuple[str, ...] = (),
                  name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``, restarting for
    every distinct value of ``partition_by`` (NULL is a group of its own)."""
    n = partitions or _shuffle_partitions(df)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id()))
    tagged = materialize(tagged).withColumn("_part", F.shiftright("_rid", _LOW_BITS))

    group = ["_part", *partition_by]
    blocks = tagged.groupBy(*group).agg(F.min("_rid").alias("_first"),
                                        F.count(F.lit(1)).alias("_rows"))
    by_part = Window.partitionBy(*partition_by).orderBy("_part") if partition_by \
        else Window.orderBy("_part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*group, "_first",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    if partition_by:
        cond = [tagged["_part"] == blocks["_part"]] + \
               [tagged[c].eqNullSafe(blocks[c]) for c in partition_by]
        joined = tagged.join(blocks, cond).drop(blocks["_part"])
        for c in partition_by:
            joined = joined.drop(blocks[c])
    else:
        # One row per range partition: bounded by the partition count.
        joined = tagged.join(F.broadcast(blocks), "_part")
    position = F.col("_rid") - F.col("_first") + 1 + F.col("_before")
    return joined.withColumn(name, position.cast("bigint")).drop("_rid", "_part", "_first",
                                                                  "_before")


def with_small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Position over a table whose size is fixed (a top-n result, the category
    list): a single sorted window is the cheapest plan there."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so only n rows reach the window.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    return with_small_position(df.orderBy(*order).limit(n), order, name)
