"""Recommendations and column profiles on hand-made sales."""

from __future__ import annotations

import random

from tidemark.operators.profile import profile_columns
from tidemark.operators.recommend import recommend_products

COLUMNS = "user_id long, category_code string, product_hash string"


def test_customers_get_what_others_in_their_categories_buy(spark):
    rows = [(1, "a", "A1"), (2, "a", "A1"), (2, "a", "A2"), (3, "a", "A2"), (3, "a", "A3"), (3, "b", "B1"), (None, "a", "A9"), (4, "c", "C1")]
    found = recommend_products(spark.createDataFrame(rows, COLUMNS), k=2).collect()
    by_user = {}
    for r in sorted(found, key=lambda r: (r.user_id, r["rank"])):
        by_user.setdefault(r.user_id, []).append((r.product_hash, round(r.score, 3)))
    assert by_user == {1: [("A2", 0.667), ("A3", 0.333)], 2: [("A3", 0.333)], 3: [("A1", 0.444)]}


def test_recommendations_equal_brute_force(spark):
    dice = random.Random(2)
    rows = [(dice.randrange(20), c := dice.choice("abc"), f"{c}{int(dice.triangular(0, 15, 0))}") for _ in range(400)]
    owned = {(u, p) for u, _, p in rows}
    expected = {}
    for user in range(20):
        own = [r for r in rows if r[0] == user]
        scores = {}
        for _, c, p in set(rows):
            if (user, p) not in owned:
                share = sum(r[1] == c for r in own) / len(own)
                scores[p] = share * len({r[0] for r in rows if r[2] == p}) / len({r[0] for r in rows if r[1] == c})
        best = sorted(((round(-s, 9), p) for p, s in scores.items() if s > 0))[:3]
        expected |= {(user, i): p for i, (_, p) in enumerate(best, 1)}
    found = recommend_products(spark.createDataFrame(rows, COLUMNS), k=3).collect()
    assert {(r.user_id, r["rank"]): r.product_hash for r in found} == expected


def test_every_column_is_profiled(spark):
    df = spark.sql("""SELECT * FROM VALUES (10, 'b', TIMESTAMP'2020-03-01 05:00:00', 1.50BD), (9, '', NULL, 12.00BD), (9, 'B', NULL, NULL)
                      AS t(n, text, time, price)""")
    assert [tuple(r) for r in profile_columns(df).collect()] == [
        ("n", 3, 0, 2, "9", "10"),
        ("text", 3, 0, 3, "", "b"),
        ("time", 3, 2, 1, "2020-03-01 05:00:00", "2020-03-01 05:00:00"),
        ("price", 3, 1, 2, "1.50", "12.00"),
    ]
    assert [tuple(r)[1:] for r in profile_columns(df.limit(0)).collect()] == [(0, 0, 0, None, None)] * 4
