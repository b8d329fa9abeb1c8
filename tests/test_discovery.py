"""Column dependencies, spelling groups and the order index against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from tidemark.operators import dependencies
from tidemark.operators.dependencies import column_dependencies
from tidemark.operators.spellings import spelling_groups
from tidemark.sources.order_index import find_order, write_order_index


def plain_dependencies(rows, columns, percent):
    found = []
    for size in range(len(columns)):
        for chosen in combinations(range(len(columns)), size):
            for dependent in set(range(len(columns))) - set(chosen):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in chosen)][row[dependent]] += 1
                exceptions = len(rows) - sum(max(g.values()) for g in groups.values())
                smaller = any(d == dependent and set(x) <= set(chosen) for x, d, _ in found)
                if 100 * exceptions <= percent * len(rows) and not smaller:
                    found.append((chosen, dependent, exceptions))
    return sorted((",".join(sorted(columns[i] for i in x)), columns[d], n) for x, d, n in found)


def test_column_dependencies(spark):
    dice = random.Random(3)
    rows = []
    for i in range(400):
        a, b = dice.randrange(12), dice.choice([None, "x", "X", "x "])
        rows.append((a, b, a % 4 if i % 150 else 9, None if b == "x" else a % 3, "same" if i % 200 else None))
    columns = ["e", "b", "d", "c", "a"]
    for percent in (0, 1, 5):
        found = column_dependencies(spark.createDataFrame(rows, "e int, b string, d int, c int, a string"), percent)
        assert sorted(map(tuple, found.collect())) == plain_dependencies(rows, columns, percent)
    nothing = column_dependencies(spark.createDataFrame([], "a int, b string"))
    assert sorted(map(tuple, nothing.collect())) == [("", "a", 0), ("", "b", 0)]


def test_column_dependencies_count_few_sets(spark, monkeypatch):
    sets, count = [], dependencies._rows_kept

    def noted(rows, pairs):
        sets.append({x | {d} for x, d in pairs})
        return count(rows, pairs)

    monkeypatch.setattr(dependencies, "_rows_kept", noted)
    dice = random.Random(4)
    rows = [(i // 2, *(dice.randrange(3) for _ in range(5))) for i in range(300)]
    found = column_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int"))
    assert sorted(map(tuple, found.collect())) == plain_dependencies(rows, "abcdef", 1)
    assert max(map(len, sets)) <= 8


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(values):
    names = {key: key[1].strip(" ").lower() for key in values}
    group = {key: {key} for key in values}
    for a, b in combinations(values, 2):
        if a[0] == b[0] and 5 * distance(names[a], names[b]) <= max(len(names[a]), len(names[b])) and group[a] is not group[b]:
            group[a] |= group[b]
            for key in group[b]:
                group[key] = group[a]
    best = {key: min(group[key], key=lambda k: (-values[k], k[1])) for key in values}
    return sorted((*key, values[key], best[key][1]) for key in values if len(group[key]) > 1)


def test_spelling_groups(spark):
    dice = random.Random(5)
    values = {("brand", v): 2 for v in ["", " ", "Ab", "ab ", "abc", "abcd", "abcde", "né", "ne", "naïvety", "naivety"]}
    for length in (4, 5, 6, 9, 10, 11, 14, 15, 24, 25, 34, 60, 61, 130):
        for _ in range(4):
            word = "".join(dice.choice("abcé ") for _ in range(length))
            for _ in range(5):
                letters = list(word)
                for _ in range(dice.randrange(length // 4 + 2)):
                    place = dice.randrange(len(letters) + 1)
                    letters[place : place + dice.randrange(2)] = dice.choice(["", "a", "b", "x"])
                values[dice.choice(["brand", "category_code"]), "".join(letters)] = dice.randrange(1, 4)
    frame = spark.createDataFrame([(*key, n) for key, n in values.items()], "column_name string, value string, lines long")
    assert sorted(map(tuple, spelling_groups(frame).collect())) == plain_groups(values)


def test_order_index(spark, scratch_dir):
    dice = random.Random(7)
    orders = [dice.randrange(3000) for _ in range(9000)] + [1500] * 2500 + [-4] * 700 + [None] * 1800
    raw = spark.createDataFrame(list(enumerate(orders)), "id long, order_id long")
    parts = write_order_index(raw, f"{scratch_dir}/index").orderBy("part").collect()
    assert [p.part for p in parts] == list(range(1, len(parts) + 1))
    assert sum(p.lines for p in parts) == len(orders) and sum(p.orders for p in parts) == len(set(orders) - {None})
    assert [(p.orders, p.lines) for p in parts if p.first_order_id is None] == [(0, 1800)]
    known = sorted((p.first_order_id, p.last_order_id, p.lines, p.orders) for p in parts if p.orders)
    assert all(a[1] < b[0] for a, b in zip(known, known[1:])) and all(p[2] <= 1000 or p[3] == 1 for p in known)
    for order in (1500, -4, orders[0], 5000):
        found = find_order(spark, f"{scratch_dir}/index", order)
        assert sorted(r.id for r in found.collect()) == [i for i, o in enumerate(orders) if o == order]
        assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()
    empty = write_order_index(raw.limit(0), f"{scratch_dir}/empty")
    assert empty.count() == 0 and find_order(spark, f"{scratch_dir}/empty", 1).count() == 0
