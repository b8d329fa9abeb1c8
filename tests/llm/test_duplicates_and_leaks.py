from __future__ import annotations

import random
import re

import xxhash

from tidemark.llm import decontamination, simhash


def slow_fingerprint(text, size):
    """Bit by bit, as the definition says."""
    words = (text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]).lower() for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_by_brute_force(fingerprints, distance):
    """Smallest id reachable for each id, comparing all pairs."""
    root = {i: i for i in fingerprints}
    for _ in fingerprints:
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_groups_equal_brute_force(documents, prose):
    rows = [(i, prose(300, i // 4).replace("w7 ", f"v{i % 4} ", 1)) for i in range(24)]
    rows += [(50, None), (51, " "), (52, "Only three WORDS"), (53, "only three words"), (54, prose(600, 9)), (55, prose(4, 1))]
    expected = {i: slow_fingerprint(t, 4) for i, t in rows}
    found = simhash.near_duplicates(documents(rows), 4, 4).collect()
    assert {r.document.doc_id: r.fingerprint % (1 << 64) for r in found} == expected
    assert {r.document.doc_id: r.component_id for r in found} == roots_by_brute_force(expected, 4)


def test_close_fingerprints_connect_what_all_pairs_connect(spark):
    dice = random.Random(5)
    values = [dice.getrandbits(64) for _ in range(30)]
    for _ in range(120):
        value = dice.choice(values)
        for bit in dice.sample(range(64), dice.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    expected = roots_by_brute_force({v: v % (1 << 64) for v in values}, 4)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict.fromkeys(values)
    found |= {r.node: r.root for r in simhash.connected_components(simhash.close_fingerprints(table, 4)).collect()}
    assert {v: v if r is None else r for v, r in found.items()} == expected


def test_one_document_of_each_group_stays(documents, prose):
    a, b = prose(80, 1, 1000), prose(80, 2, 1000)
    docs = documents([(3, a), (1, a), (1, a), (2, b), (None, b), (9, None)])
    kept = simhash.keep_one_per_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", a, b])
    assert simhash.keep_one_per_group(documents([]), 4, 4).count() == 0


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(documents, prose):
    rows = [(i, prose(80, n, 1000)) for n, i in enumerate([None, None, 7, 7])]
    kept = simhash.keep_one_per_group(documents(rows), 4, 4).collect()
    assert sorted(r.text for r in kept) == sorted(t for _, t in rows)


def containment_by_brute_force(item, text):
    def shingles(t, length):
        words = re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", t.lower())
        return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()

    length = min(5, len(next(iter(shingles(item, 5)))))
    return len(shingles(item, length) & shingles(text, length)) / len(shingles(item, length))


def test_contained_items_equal_brute_force(spark, documents, prose):
    items = [(i, prose(15 + 5 * i, 100 + i, 400)) for i in range(8)] + [(20, prose(2000, 55, 5000)), (None, "short item")]
    items += [(21, "What is photosynthesis"), (22, "Why?"), (23, "光合作用是植物制造食物的过程")]
    bench = spark.createDataFrame([*items, (8, None), items[0], (9, " .. ")], "item_id long, text string")
    rows = []
    for i, (_, item) in enumerate(items[:9]):
        words = item.split()
        rows += [
            (10 * i, f"{prose(500, i)}. {item.upper()}! {prose(700, i + 50)}"),
            (10 * i + 1, " ".join([prose(9, i), *words[: int(len(words) * 0.93)]])),
            (10 * i + 2, " ".join(words[: len(words) // 2])),
        ]
    rows += [(900, None), (901, ""), (902, "Short item."), (903, "a short item in it")]
    rows += [(904, "quiz: What is photosynthesis? Answer: plants"), (905, "shorts item what is"), (906, "so, why not"), (907, "我们知道光合作用是植物制造食物的过程，对吗")]
    found = decontamination.contained_items(documents(rows), bench).collect()
    expected = {(d, i) for d, t in rows for i, item in items if t and containment_by_brute_force(item, t) >= 0.8}
    assert {(r.document.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = decontamination.remove_contaminated(documents(rows), bench)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in rows} - {d for d, _ in expected}
    assert decontamination.contained_items(documents([]), bench).count() == 0
    assert decontamination.contained_items(documents(rows), bench.limit(0)).count() == 0


def test_decontamination_and_sharding_run_no_python(documents, spark):
    from tidemark.llm import sharding

    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    for df in (decontamination.contained_items(documents([(1, "x")]), bench), sharding.curve_shards(documents([(1, "x")]), ["source"], 2)):
        plan = df._jdf.queryExecution().toString()
        assert "Python" not in plan and "Arrow" not in plan
