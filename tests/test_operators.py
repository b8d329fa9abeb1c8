"""Operators on small hand-built rows, checked against straightforward Python versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tidemark.operators import graph, merge, quality
from tidemark.operators.ids import assign_dense_ids


def test_dense_ids_follow_key_order(spark):
    keys = [f"{random.Random(i).getrandbits(40):012x}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    rows = assign_dense_ids(df, "k", first_id=11, num_partitions=5).collect()
    got = {r.k: r.id for r in rows}
    assert [got[k] for k in sorted(keys)] == list(range(11, 11 + len(keys)))


def test_dense_ids_with_adaptive_partition_count(spark):
    keys = [f"k{i:05d}" for i in range(0, 3000, 3)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(5)
    rows = assign_dense_ids(df, "k").collect()
    assert sorted((r.id, r.k) for r in rows) == list(zip(range(1, len(keys) + 1), keys))


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_dense_ids(df, "k").count() == 0


def test_duplicate_groups_keep_null_keys_together(spark):
    rows = [(1, 10), (1, 10), (1, 10), (None, 10), (None, 10), (None, 10), (2, None), (2, None), (3, 1)]
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.order_id, r.product_id): r.n for r in quality.duplicate_groups(df, ["order_id", "product_id"], 2).collect()}
    assert got == {(1, 10): 3, (None, 10): 3}


def test_dependency_violations_count_null_as_a_value(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "b"), (2, "b"), (3, "c"), (3, "C"), (3, "c "), (4, None), (4, None)]
    df = spark.createDataFrame(rows, "product_id long, brand string")
    got = {r.product_id: r.n_values for r in quality.dependency_violations(df, "product_id", "brand").collect()}
    assert got == {1: 2, 3: 3}


def test_constraint_violations(spark):
    rows = [(1, "x" * 51), (1, "ok"), (2, None), (None, "é" * 50)]
    df = spark.createDataFrame(rows, "id long, name string")
    got = {(r.rule, r.column_name): r.violations for r in quality.constraint_violations(df, "id", (("name", 50),)).collect()}
    assert got == {("primary_key", "id"): 3, ("max_length_50", "name"): 1}


def test_merge_fact_cells_replaces_and_keeps_ids(spark):
    fact = spark.createDataFrame(
        [(1, 2020010100, "A", 2, Decimal("5.00")), (2, 2020010101, "B", 1, Decimal("1.00"))],
        "id long, date_key int, product_hash string, sales_count int, price decimal(20,2)",
    )
    cells = spark.createDataFrame(
        [(2020010100, "A", 3, Decimal("7.50")), (2020010102, "C", 1, Decimal("2.00")), (2020010102, "a", 1, Decimal("3.00"))],
        "date_key int, product_hash string, sales_count int, price decimal(20,2)",
    )
    got = {(r.date_key, r.product_hash): (r.id, r.sales_count, r.price) for r in merge.merge_fact_cells(fact, cells).collect()}
    assert got[(2020010100, "A")] == (1, 3, Decimal("7.50"))
    assert got[(2020010101, "B")] == (2, 1, Decimal("1.00"))
    assert {got[(2020010102, "C")][0], got[(2020010102, "a")][0]} == {3, 4}


def test_upsert_by_natural_key_never_matches_null_keys(spark):
    dim = spark.createDataFrame(
        [(5, 100, 1, "old", "b"), (9, 200, None, "n", "b")],
        "id long, product_id long, category_id long, category_code string, brand string",
    )
    src = spark.createDataFrame(
        [(100, 1, "new", None), (200, None, "m", "z"), (300, 2, "x", "y")],
        "product_id long, category_id long, category_code string, brand string",
    )
    out = merge.upsert_by_natural_key(dim, src, ["product_id", "category_id"], ["category_code", "brand"]).collect()
    by_key = {(r.product_id, r.category_id, r.id): (r.category_code, r.brand) for r in out}
    assert by_key[(100, 1, 5)] == ("new", None)
    assert (200, None, 9) in by_key
    new_ids = sorted(r.id for r in out if r.id not in (5, 9))
    assert new_ids == [10, 11]
    assert len(out) == 4


def test_upsert_state_inserts_then_updates(spark):
    empty = spark.createDataFrame([("other", "k", "v")], "table_name string, key_name string, key_value string")
    once = merge.upsert_state(empty, "m1")
    twice = merge.upsert_state(once, "m2")
    assert sorted(tuple(r) for r in twice.collect()) == [("other", "k", "v"), ("raw_sales", "last_processed_id", "m2")]
    assert merge.upsert_state(twice, None).count() == 2


def _random_baskets(seed: int, orders: int = 60, products: int = 25):
    rng = random.Random(seed)
    rows = set()
    for o in range(orders):
        size = rng.choice([1, 1, 2, 3, 4, 9])
        for p in rng.sample(range(products), size):
            rows.add((o, 1000 + p))
    return sorted(rows)


def test_pair_counts_match_brute_force(spark):
    rows = _random_baskets(3)
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): r.orders for r in graph.pair_counts(df, 2).collect()}
    by_order = defaultdict(set)
    for o, p in rows:
        by_order[o].add(p)
    expected = Counter()
    for ps in by_order.values():
        for a, b in itertools.combinations(sorted(ps), 2):
            expected[(a, b)] += 1
    assert got == {k: v for k, v in expected.items() if v >= 2}


def test_pair_counts_split_large_orders_exactly(spark):
    rng = random.Random(11)
    rows = set(_random_baskets(7, orders=40, products=30))
    for order in (900, 901, 902, 903, 904):
        for p in rng.sample(range(30), 25):
            rows.add((order, 1000 + p))
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): r.orders for r in graph.pair_counts(df, 3, chunk=4).collect()}
    by_order = defaultdict(set)
    for o, p in rows:
        by_order[o].add(p)
    expected = Counter()
    for ps in by_order.values():
        for a, b in itertools.combinations(sorted(ps), 2):
            expected[(a, b)] += 1
    assert got == {k: v for k, v in expected.items() if v >= 3}


def test_connected_components_match_union_find(spark):
    rows = _random_baskets(5, orders=25, products=40)
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {r.product_id: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    parent = {p: p for _, p in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for o, p in rows:
        by_order[o].append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            ra, rb = find(ps[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == expected


def test_connected_components_collapse_a_long_chain(spark):
    # Orders linking products 0-1, 1-2, ..., 39-40 form one chain.
    rows = [(o, p) for o in range(40) for p in (o, o + 1)]
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {r.product_id: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == {p: (0, 41) for p in range(41)}


def test_basket_pagerank_matches_linear_solution(spark):
    rows = _random_baskets(9, orders=30, products=25) + [(999, 500)]
    got = {r.product_id: r.rank for r in graph.basket_pagerank(spark.createDataFrame(rows, "order_id long, product_id long")).collect()}
    by_order = defaultdict(set)
    for o, p in rows:
        by_order[o].add(p)
    nodes = sorted({p for ps in by_order.values() if len(ps) > 1 for p in ps})
    w = np.zeros((len(nodes), len(nodes)))
    for ps in by_order.values():
        for a, b in itertools.permutations(ps, 2):
            w[nodes.index(a), nodes.index(b)] += 1
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * (w / w.sum(axis=1, keepdims=True)).T, np.full(n, 0.15 / n))
    assert got == pytest.approx(dict(zip(nodes, exact)), rel=1e-6)


def test_duplicate_details_repeat_the_time_n_times(spark):
    import datetime as dt

    t = dt.datetime(2020, 3, 1, 5, 6, 7)
    rows = [(1, "a", t), (1, "a", t), (1, "a", t), (2, None, t)]
    df = spark.createDataFrame(rows, "order_id long, brand string, event_time timestamp")
    out = quality.duplicate_details(df, ["order_id", "brand", "event_time"]).collect()
    assert len(out) == 1 and out[0].n == 3
    assert out[0].event_times == ",".join(["2020-03-01 05:06:07"] * 3)
