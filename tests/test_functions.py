"""Column functions: product keys, value parsing and calendar parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from tidemark.functions.calendar import calendar_row, hour_key
from tidemark.functions.keys import PRODUCT_KEY_SYMBOLS, insert_day, product_key
from tidemark.functions.parsing import category_leaf, json_number_text, price_amount, sale_time

KEY_VECTORS = [
    (0, "A"),
    (5, "F"),
    (26, "a"),
    (99, "•"),
    (100, "BA"),
    (101, "BB"),
    (1234, "Mi"),
    (12345, "BXt"),
    (6372, '",'),
    (9195, "©€"),
    (2273948314225345410, "CbnwfqZi2K"),
    (9223372036854775807, "JWh,D(2<6H"),
]


def slow_key(n: int) -> str:
    """Straightforward per-value form of the key, for comparison."""
    digits = str(n)
    if len(digits) % 2:
        digits = "0" + digits
    return "".join(PRODUCT_KEY_SYMBOLS[int(digits[i : i + 2])] for i in range(0, len(digits), 2))


def test_symbol_table_has_100_distinct_symbols():
    assert len(PRODUCT_KEY_SYMBOLS) == 100
    assert len(set(PRODUCT_KEY_SYMBOLS)) == 100


def test_product_key_vectors(spark):
    df = spark.createDataFrame([(n,) for n, _ in KEY_VECTORS] + [(-5,), (None,)], "p long")
    got = {r.p: r.k for r in df.select("p", product_key("p").alias("k")).collect()}
    for n, key in KEY_VECTORS:
        assert got[n] == key
    assert got[-5] is None
    assert got[None] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**63 - 1), min_size=1, max_size=50, unique=True))
def test_product_key_matches_slow_form_and_is_one_to_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p long")
    rows = df.select("p", product_key("p").alias("k")).collect()
    assert all(r.k == slow_key(r.p) for r in rows)
    assert len({r.k for r in rows}) == len(values)
    assert all(len(r.k) <= 10 for r in rows)


def test_price_amount_rounds_half_up_and_refuses_out_of_range(spark):
    texts = ["1.005", "63.129999999999995", "12.5", "100000000.0", "99999999.995", "abc", None, "-3.333", "1.0E8"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.p for r in df.select("t", price_amount("t").alias("p")).collect()}
    assert got["1.005"] == Decimal("1.01")
    assert got["63.129999999999995"] == Decimal("63.13")
    assert got["12.5"] == Decimal("12.50")
    assert got["-3.333"] == Decimal("-3.33")
    for bad in ("100000000.0", "99999999.995", "abc", None, "1.0E8"):
        assert got[bad] is None


def test_sale_time_accepts_unpadded_and_refuses_bad_values(spark):
    texts = [
        "2020-01-05 10:15:00 UTC",
        "2020-1-7 5:3:2 UTC",
        "2020-02-30 01:00:00 UTC",
        "2148-03-02 11:00:00 UTC",
        "2147-12-31 23:00:00 UTC",
        "2020-04-15T10:15:00Z",
        "20200415 101500 UTC",
        "02020-01-01 00:00:00 UTC",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", sale_time("t").alias("ts")).collect()}
    assert got["2020-01-05 10:15:00 UTC"] == dt.datetime(2020, 1, 5, 10, 15)
    assert got["2020-1-7 5:3:2 UTC"] == dt.datetime(2020, 1, 7, 5, 3, 2)
    assert got["2147-12-31 23:00:00 UTC"] == dt.datetime(2147, 12, 31, 23)
    for bad in ("2020-02-30 01:00:00 UTC", "2148-03-02 11:00:00 UTC", "2020-04-15T10:15:00Z",
                "20200415 101500 UTC", "02020-01-01 00:00:00 UTC", None):
        assert got[bad] is None


def test_category_leaf(spark):
    df = spark.createDataFrame([("electronics.audio.headphone",), ("kettle",), ("home.",), (" a.b ",), (None,)], "c string")
    got = [r.l for r in df.select(category_leaf("c").alias("l")).collect()]
    assert got == ["headphone", "kettle", "", "b ", None]


def test_json_number_text_keeps_literal_digits(spark):
    docs = ['{"price": 100000000.0, "x": 1}', '{"price": "12.5"}', '{"price": null}', '{"a": 1}', '{"price": 63.129999999999995}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [r.p for r in df.select(json_number_text("doc", "price").alias("p")).collect()]
    assert got == ["100000000.0", None, None, None, "63.129999999999995"]


def test_calendar_parts_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 5, 10, 0),), (dt.datetime(2020, 1, 6, 23, 0),)], "h timestamp")
    rows = df.select(*calendar_row("h")).collect()
    sunday, monday = rows
    assert sunday.date_key == 2020010510 and sunday.weekday == 0 and sunday.day_of_week == 0 and sunday.is_weekend
    assert monday.date_key == 2020010623 and monday.weekday == 1 and not monday.is_weekend
    assert sunday.quarter == 1 and sunday.full_date == dt.date(2020, 1, 5)


def test_hour_key_and_insert_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59), "5e5b3e82580000025a37003a")], "t timestamp, oid string")
    row = df.select(hour_key("t").alias("k"), insert_day("oid").alias("d")).first()
    assert row.k == 2020123123
    assert row.d == dt.date(2020, 3, 1)


def test_stages_too_large_for_java_to_compile_are_not_fused(spark):
    from tidemark.session import prepare

    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
