"""Joins stay even, and right, when one product or none is on most lines."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from counterline.functions.joins import join_spreading_hot_keys


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables: by shuffle, and with nothing mended at run time."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
               "spark.sql.shuffle.partitions": "20"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_hot_and_null_keys_fill_no_partition(spark, shuffled_joins):
    key = F.when(F.col("id") % 2 == 0, F.lit(7)).when(F.col("id") % 10 == 1, F.lit(None)) \
        .otherwise(F.col("id") % 5000)
    lines = spark.range(100_000).select(F.col("id").alias("line_id"), key.alias("product_id"))
    products = spark.range(0, 4000).select(F.col("id").alias("product_id"),
                                           (F.col("id") * 2).alias("price"))
    joined = join_spreading_hot_keys(lines, products, "product_id", "left")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 2 * median(sizes)

    plain = lines.join(products, "product_id", "left")
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).count() == 0 and joined.count() == 100_000
    inner = join_spreading_hot_keys(lines, products, "product_id")
    assert inner.exceptAll(plain.where("price is not null")).count() == 0
    assert inner.count() == plain.where("price is not null").count()


def test_nothing_to_join(spark):
    lines = spark.createDataFrame([], "line_id bigint, product_id bigint")
    products = spark.createDataFrame([(1, 2)], "product_id bigint, price int")
    assert join_spreading_hot_keys(lines, products, "product_id", "left").count() == 0
