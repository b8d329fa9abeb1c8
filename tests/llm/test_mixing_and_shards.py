from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, sharding


def targets_by_hand(sizes, weights, share, most):
    """Share out, cap what is above, and share the excess again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(sizes), share * sum(sizes.values())
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if rate * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: rate * weight[s] for s in open_sources}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= above
    return target


def test_mix_meets_its_targets(documents, prose):
    rows = [(i, prose(5 + i * 37 % 90, i), None, None if i % 11 == 0 else f"s{min(i % 9, 4)}") for i in range(900)]
    rows += [(1000, None, None, "s0"), (1001, "", None, "empty")]
    docs = documents(rows)
    mix = mixing.mix_sources(docs, [5, 2, 1], 1.5, 2).collect()
    sizes, taken = Counter(), Counter()
    for doc_id, text, _, source in rows:
        sizes[source] += len((text or "").split())
    for r in mix:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r.size
    expected = targets_by_hand(sizes, [5, 2, 1], 1.5, 2)
    assert len(mix) == len(rows)
    for r in mix:
        assert r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 2 * 95
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1], 1.5, 2).collect()
    assert {(r.document, r.copies) for r in again} == {(r.document, r.copies) for r in mix}


def test_mixed_rows_are_repeated_whole(documents):
    docs = documents([(1, "a b", "en", "x"), (2, "c d e", "en", "x"), (None, "f", None, None)])
    mixed = mixing.mixed_documents(docs, [1], 2.0, 2)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {1: 2, 2: 2, None: 2}
    assert mixing.mixed_documents(documents([]), [1], 1.5, 2).count() == 0


@pytest.mark.parametrize("axes", [1, 2, 3])
def test_curve_visits_every_cell_by_single_steps(spark, axes, monkeypatch):
    monkeypatch.setattr(sharding, "BITS", 3)
    cells = list(itertools.product(range(8), repeat=axes))
    table = spark.createDataFrame(cells, [f"x{i}" for i in range(axes)])
    found = table.select("*", sharding.hilbert_index([F.col(c) for c in table.columns]).alias("place")).collect()
    path = [tuple(r)[:-1] for r in sorted(found, key=lambda r: r.place)]
    assert sorted(r.place for r in found) == list(range(8**axes))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_narrow(documents, prose):
    rows = [(i, prose(i % 50, i), "en" if i % 3 else None, f"src{i % 7}") for i in range(1000)] + [(5, "x", None, None)] * 3
    placed = sharding.curve_shards(documents(rows), ["source", "lang", "doc_id"], 24).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and set(slots) == set(range(24))
    assert {len(s) for s in slots.values()} <= {len(rows) // 24, len(rows) // 24 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sharded_rows_keep_their_columns(documents):
    docs = documents([(1, "a", "en", "x"), (1, "a", "en", "x"), (None, None, None, None)]).withColumn("slot", F.lit("old"))
    found = sharding.sharded_documents(docs, ["source", "lang"], 2)
    assert found.columns == ["doc_id", "text", "lang", "source", "size", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(0, 0), (0, 1), (1, 0)]
    assert sharding.sharded_documents(documents([]), ["source"], 2).count() == 0
