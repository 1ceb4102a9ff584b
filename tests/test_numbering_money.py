"""Gap-free positions and exact half-up averages, checked against plain
Python on generated rows with ties, NULLs and one dominant group."""

from __future__ import annotations

import os
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from counterline.functions.money import div_half_up
from counterline.functions.numbering import top_n, with_position
from counterline.operators import sales
from counterline.sources.tables import read_table
from conftest import data_root


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows; scores repeat and may be NULL.
        group = 0 if rnd.random() < 0.34 else rnd.randint(1, 40)
        score = None if rnd.random() < 0.05 else rnd.randint(0, 30)
        rows.append((i, group if rnd.random() > 0.02 else None, score))
    rnd.shuffle(rows)
    return rows


def _expected(rows, grouped: bool):
    key = (lambda r: (r[1] is not None, r[1] or 0)) if grouped else (lambda r: 0)
    out, groups = {}, {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        for pos, r in enumerate(members, 1):
            out[r[0]] = pos
    return out


def test_global_position_matches_sequential(spark):
    rows = _rows(3000, 1)
    df = spark.createDataFrame(rows, "id bigint, grp bigint, score bigint").repartition(7)
    got = with_position(df, [F.col("score").desc_nulls_last(), F.col("id").asc()], partitions=5)
    assert {r.id: r.position for r in got.collect()} == _expected(rows, grouped=False)


def test_group_position_with_dominant_group(spark):
    rows = _rows(3000, 2)
    df = spark.createDataFrame(rows, "id bigint, grp bigint, score bigint").repartition(3)
    got = with_position(df, [F.col("score").desc_nulls_last(), F.col("id").asc()],
                        partition_by=("grp",), partitions=6)
    assert {r.id: r.position for r in got.collect()} == _expected(rows, grouped=True)


def test_position_of_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert with_position(df, [F.col("id").asc()]).count() == 0


def test_top_n_is_prefix_of_full_order(spark):
    rows = _rows(500, 3)
    df = spark.createDataFrame(rows, "id bigint, grp bigint, score bigint")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    full = {r.id: r.position for r in with_position(df, order).collect()}
    top = {r.id: r.position for r in top_n(df, order, 17).collect()}
    assert top == {k: v for k, v in full.items() if v <= 17}


def _half_up(total: Decimal, n: int) -> Decimal:
    return (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1,
                max_size=30))
def test_div_half_up_is_exact(spark, pairs):
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(18,2), n bigint")
    got = [r.avg for r in df.select(div_half_up(F.col("total"), F.col("n")).alias("avg")).collect()]
    assert got == [_half_up(t, n) for t, n in rows]


def test_div_half_up_ties_and_zero_count(spark):
    df = spark.createDataFrame([(Decimal("12.25"), 2), (Decimal("-2.675"), 1),
                                (Decimal("0.01"), 2), (Decimal("5.00"), 0)],
                               "total decimal(18,3), n bigint")
    got = [r.a for r in df.select(div_half_up(F.round("total", 2), F.col("n")).alias("a")).collect()]
    assert got == [Decimal("6.13"), Decimal("-2.68"), Decimal("0.01"), None]


def test_deep_page_path_equals_top_k_path(spark):
    folder = os.path.join(data_root(), "odd")
    headers, people = read_table(spark, folder, "sale_headers"), read_table(spark, folder,
                                                                            "customers")
    ledger = sales.sales_ledger(headers, people)
    for page in (0, 3, 41):
        deep = sorted(tuple(r) for r in sales.page_rows(ledger, page, 10).collect())
        early = sorted(tuple(r) for r in sales.ledger_page(headers, people, page, 10).collect())
        assert deep == early and len(deep) <= 10
