"""Join helpers give the same rows as plain joins on skewed input."""

from __future__ import annotations

import random

import pytest

from counterline.functions.joins import join_spreading_hot_keys, left_join_nullable


def _facts(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        # Two thirds on one key, some NULL keys, some keys with no dimension row.
        key = 7 if r < 0.66 else (None if r < 0.72 else rnd.randint(1, 60))
        rows.append((i, key, rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "row_id bigint, k bigint, v bigint")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spreading_hot_keys_equals_plain_join(spark, how):
    facts = _facts(spark)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 50)], "k bigint, name string")
    got = sorted(tuple(r) for r in join_spreading_hot_keys(facts, dim, "k", how)
                 .select("row_id", "k", "v", "name").collect())
    want = sorted(tuple(r) for r in facts.join(dim, "k", how).select("row_id", "k", "v", "name")
                  .collect())
    assert got == want


def test_null_keys_spread_and_never_match(spark):
    facts = _facts(spark)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 50)], "k bigint, name string")
    got = sorted(tuple(r) for r in left_join_nullable(facts, dim, "k", "row_id")
                 .select("row_id", "k", "name").collect())
    want = sorted(tuple(r) for r in facts.join(dim, "k", "left").select("row_id", "k", "name")
                  .collect())
    assert got == want
