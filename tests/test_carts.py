"""Cart replay checked against a plain sequential model of the cart."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from counterline.operators import carts
from counterline.sources import schemas as S
from conftest import data_root


def sequential_replay(events):
    """The cart as the point of sale screen would hold it, action by action."""
    state: dict[int, dict[int, list]] = {}
    seen = set()
    for cart_id, seq, op, pid, qty, price, _at in sorted(events, key=lambda e: e[1]):
        if seq in seen:
            continue
        seen.add(seq)
        cart = state.setdefault(cart_id, {})
        if op == "clear":
            cart.clear()
        elif op == "remove" and pid is not None:
            cart.pop(pid, None)
        elif op == "set" and pid is not None and qty is not None and pid in cart:
            cart[pid][1] = qty
        elif op == "add" and None not in (pid, qty, price) and qty > 0:
            if pid in cart:
                cart[pid][1] += qty
            else:
                cart[pid] = [seq, qty, price]
    out = {}
    for cart_id, cart in state.items():
        for pos, (pid, (entry, qty, price)) in enumerate(
                sorted(cart.items(), key=lambda kv: kv[1][0]), 1):
            out[(cart_id, pid)] = (pos, qty, price, qty * price)
    return out


def _made_up_events(n: int, seed: int):
    rnd = random.Random(seed)
    ops = ["add"] * 6 + ["remove", "set", "set", "clear", "Add", "checkout"]
    events, t = [], dt.datetime(2025, 1, 1)
    for seq in range(1, n + 1):
        op = rnd.choice(ops)
        pid = None if op == "clear" else rnd.choice([1, 1, 1, 2, 3, 4, None])
        qty = rnd.choice([1, 2, 5, 0, -1, None]) if op in ("add", "set", "Add") else None
        price = Decimal(rnd.choice(["1.50", "2.25", "0.00"])) if op in ("add", "Add") else None
        if op == "add" and rnd.random() < 0.05:
            price = None
        events.append((rnd.choice([10, 10, 10, 11, 12]), seq, op, pid, qty, price, t))
    events += rnd.sample(events, n // 20)  # redelivered copies
    return events


def _as_dict(df):
    return {(r.cart_id, r.product_id): (r.position, r.quantity, r.unit_price, r.subtotal)
            for r in df.collect()}


@pytest.mark.parametrize("seed", [5, 11, 23, 42])
def test_replay_matches_sequential_model(spark, seed):
    events = _made_up_events(600, seed)
    df = spark.createDataFrame(events, S.CART_EVENTS)
    assert _as_dict(carts.replay_cart_events(df)) == sequential_replay(events)


def test_replay_matches_sequential_model_on_odd_table(spark):
    df = spark.read.schema(S.CART_EVENTS).parquet(os.path.join(data_root(), "odd",
                                                               "cart_events.parquet"))
    events = [tuple(r) for r in df.collect()]
    assert _as_dict(carts.replay_cart_events(df)) == sequential_replay(events)


def test_consolidate_keeps_first_price_and_position(spark):
    t = dt.datetime(2025, 1, 1)
    events = [(1, 1, "add", 7, 2, Decimal("1.00"), t), (1, 2, "add", 8, 1, Decimal("3.00"), t),
              (1, 3, "add", 7, 3, Decimal("1.10"), t), (1, 4, "remove", 7, None, None, t),
              (1, 5, "add", 9, 0, Decimal("9.00"), t)]
    got = _as_dict(carts.consolidate_carts(spark.createDataFrame(events, S.CART_EVENTS)))
    assert got == {(1, 7): (1, 5, Decimal("1.00"), Decimal("5.00")),
                   (1, 8): (2, 1, Decimal("3.00"), Decimal("3.00"))}


def test_validate_adds_is_per_add(spark):
    t = dt.datetime(2025, 1, 1)
    products = spark.createDataFrame(
        [(7, "C7", "x", None, Decimal("1"), Decimal("2"), 3, 1, None, t),
         (8, "C8", "y", None, Decimal("1"), Decimal("2"), 0, 1, None, t)], S.PRODUCTS)
    events = spark.createDataFrame(
        [(1, 1, "add", 7, 3, Decimal("2"), t), (1, 2, "add", 7, 3, Decimal("2"), t),
         (1, 3, "add", 7, 4, Decimal("2"), t), (1, 4, "add", 8, 1, Decimal("2"), t),
         (1, 5, "add", 9, 1, Decimal("2"), t), (1, 6, "add", 7, 0, Decimal("2"), t)],
        S.CART_EVENTS)
    got = {r.seq: r.reason for r in carts.validate_cart_adds(events, products).collect()}
    assert got == {1: None, 2: None, 3: "over_stock", 4: "over_stock", 5: "unknown_product",
                   6: "bad_quantity"}


def test_checkout_matches_sequential_model(spark):
    t = dt.datetime(2025, 1, 1)
    stock = {1: 3, 2: 0, 3: 10}
    products = spark.createDataFrame(
        [(p, f"C{p}", "x", None, Decimal("1"), Decimal("2"), s, 1, None, t)
         for p, s in stock.items()], S.PRODUCTS)
    events = _made_up_events(500, 7)
    # An add counts only when the product exists and its quantity fits the stock.
    kept = [e for e in events if e[2] != "add" or
            (e[3] in stock and e[4] is not None and 0 < e[4] <= stock[e[3]])]
    lines = sequential_replay(kept)
    want = {}
    for (cart, pid), (pos, qty, price, sub) in lines.items():
        want.setdefault(cart, []).append((pos, pid, qty, price, sub))
    forms = spark.createDataFrame([(10, 7, None, "F-1"), (99, 7, 5, None)], S.CARTS)
    got = carts.checkout_carts(spark.createDataFrame(events, S.CART_EVENTS), forms, products).collect()
    assert {r.cart_id for r in got} == set(want)
    for r in got:
        items = sorted(want[r.cart_id])
        assert [(i.product_id, i.quantity, i.unit_price, i.subtotal) for i in r["items"]] == \
            [(pid, qty, price, sub) for _, pid, qty, price, sub in items]
        assert r.item_count == len(items) and r.unit_count == sum(i[2] for i in items)
        assert r.total == sum(i[4] for i in items)
        assert r.seq == max(e[1] for e in events if e[0] == r.cart_id)
        assert (r.user_id, r.invoice_number) == ((7, "F-1") if r.cart_id == 10 else (None, None))


@pytest.mark.parametrize("length", [1, 7, 100])
def test_runs_of_any_length_join_to_the_same_carts(spark, monkeypatch, length):
    events = _made_up_events(400, length)
    monkeypatch.setattr(carts, "RUN_LENGTH", length)
    got = carts.replay_cart_events(spark.createDataFrame(events, S.CART_EVENTS)).collect()
    assert {(r.cart_id, r.product_id): (r.position, r.quantity, r.unit_price, r.subtotal)
            for r in got} == sequential_replay(events)


def test_replay_scans_the_actions_once(spark):
    rows = spark.createDataFrame(_made_up_events(50, 1), S.CART_EVENTS)
    plan = carts.replay_cart_events(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Python" not in plan
