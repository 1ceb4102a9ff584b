"""Join helpers for fact tables whose foreign keys are often NULL or hot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of distinct join keys NULL-key rows are spread over.
NULL_SPREAD = 1024


def left_join_nullable(left: DataFrame, right: DataFrame, key: str,
                       spread_by: str | Column) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``key`` where many left rows have a
    NULL key (walk-in sales have no customer).

    A shuffled join sends every NULL key to one partition. Here NULL keys are
    replaced, for partitioning only, by one of ``NULL_SPREAD`` negative values
    chosen from ``spread_by``; the extra ``key IS NOT NULL`` condition makes
    sure they never match. ``right`` must be unique on ``key``.
    """
    spread = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    jk = "_jk"
    l2 = left.withColumn(jk, F.coalesce(F.col(key), -1 - F.pmod(F.xxhash64(spread), F.lit(NULL_SPREAD))))
    r2 = right.withColumnRenamed(key, "_rk")
    joined = l2.join(r2, (l2[jk] == r2["_rk"]) & l2[key].isNotNull(), "left")
    return joined.drop(jk, "_rk")


def exists_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ``key`` values of ``keys`` with a constant TRUE ``flag``, for a
    left join that marks whether a foreign key resolves."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


# A partition's even share of the rows is made of this many pieces, so that
# pieces of hot keys fall evenly on the partitions.
PIECES = 16


def join_spreading_hot_keys(facts: DataFrame, dim: DataFrame, key: str,
                            how: str = "inner") -> DataFrame:
    """``facts`` joined to ``dim`` so that a key holding a large share of the
    fact rows (one product on half of all sale lines) is spread over as many
    partitions as its rows would fill. Rows with a NULL key are spread too.

    One partial aggregate over the key column finds the keys that hold at least
    a quarter of a partition's even share; there are at most four for each
    partition, so their list is broadcast. Fact rows of a hot key get a salt
    from a hash of the row, out of a range set by the key's own share; the
    matching dimension rows are repeated once per salt, so every fact row still
    meets exactly one copy of each.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    pieces = PIECES * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    size = F.ceil(F.col("_n") * F.lit(pieces) / total)
    hot = F.broadcast(
        facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .select(key, size.cast("int").alias("_spread")).where(F.col("_spread") >= PIECES // 4))
    spread = F.when(F.col(key).isNull(), F.lit(pieces)).otherwise(F.coalesce("_spread", F.lit(1)))
    salted = facts.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), spread).cast("int")).drop("_spread")
    copies = dim.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_spread", F.lit(1)) - 1))).drop("_spread")
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
