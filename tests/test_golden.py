"""Two daily runs over ten hand-written documents that pin the edge cases.

The documents are made up for the test: copies within and across runs, a
null brand, a price that rounds, the 1970 placeholder time, a sale exactly
on the floor, a missing key, a late sale, a quoted price, an unpadded time,
a trailing dot and a product key made of CSV metacharacters.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.load import run_load
from tidemark.sources.warehouse import Warehouse

HEADPHONE = {"product_id": 1234, "category_id": 10, "category_code": "electronics.audio.headphone", "brand": "acme"}
DOCS = [
    ("01", {"order_id": 1, **HEADPHONE, "user_id": 7, "price": 10.0, "event_time": "2020-01-05 10:15:00 UTC"}),
    ("02", {"order_id": 1, **HEADPHONE, "user_id": 7, "price": 10.0, "event_time": "2020-01-05 10:15:00 UTC"}),
    ("03", {"order_id": 2, **HEADPHONE, "user_id": 8, "price": 12.5, "event_time": "2020-01-05 10:59:59 UTC"}),
    ("04", {"order_id": 3, "product_id": 12345, "category_id": 11, "category_code": "kettle", "brand": None,
            "user_id": 8, "price": 1.005, "event_time": "2020-01-06 00:00:00 UTC"}),
    ("05", {"order_id": 4, "product_id": 5, "category_id": 12, "category_code": "a.b", "brand": "acme",
            "user_id": 9, "price": 5.0, "event_time": "1970-01-01 00:33:40 UTC"}),
    ("06", {"order_id": 5, "product_id": 5, "category_id": 12, "category_code": "a.b", "brand": "acme",
            "user_id": 9, "price": 5.0, "event_time": "2020-01-01 00:00:00 UTC"}),
    ("07", {"order_id": 6, "product_id": 5, "category_id": 12, "category_code": "a.b",
            "user_id": 9, "price": 5.0, "event_time": "2020-01-05 11:00:00 UTC"}),
    ("08", {"order_id": 7, **HEADPHONE, "user_id": 9, "price": 20.0, "event_time": "2020-01-05 10:30:00 UTC"}),
    ("09", {"order_id": 1, **HEADPHONE, "user_id": 7, "price": 10.0, "event_time": "2020-01-05 10:15:00 UTC"}),
    ("0a", {"order_id": 8, "product_id": 6372, "category_id": 13, "category_code": "home.", "brand": "zeta",
            "user_id": 9, "price": "3.25", "event_time": "2020-1-7 5:3:2 UTC"}),
]


def oid(short: str) -> str:
    return short.rjust(24, "0")


def frame(spark, shorts):
    rows = []
    for short, body in DOCS:
        if short in shorts:
            doc = {"_id": {"$oid": oid(short)}, **body}
            rows.append((oid(short), json.dumps(doc)))
    return spark.createDataFrame(rows, schemas.ORDER_DOCS)


def fact_cell(wh, date_key, key):
    row = wh.table(schemas.FACT).where((F.col("date_key") == date_key) & (F.col("product_hash") == key)).first()
    return None if row is None else (row.sales_count, row.price)


def test_two_runs(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = run_load(spark, frame(spark, {"01", "02", "03", "04", "05", "06", "07"}), wh)
    assert (first.docs_seen, first.docs_valid) == (7, 6)
    assert wh.mark() == oid("06")
    assert wh.table(schemas.RAW).count() == 6
    assert wh.table(schemas.STAGING).count() == 3
    calendar = wh.table(schemas.DIM_DATE)
    assert calendar.count() == 48
    assert calendar.agg(F.min("date_key"), F.max("date_key")).first() == (2020010500, 2020010623)
    assert {tuple(r) for r in wh.table(schemas.DIM_PRODUCTS).collect()} == {("Mi", "headphone", "acme"), ("BXt", "kettle", None)}
    assert fact_cell(wh, 2020010510, "Mi") == (2, Decimal("22.50"))
    assert fact_cell(wh, 2020010600, "BXt") == (1, Decimal("1.01"))
    sunday = calendar.where(F.col("date_key") == 2020010510).first()
    assert sunday.weekday == 0 and sunday.is_weekend

    second = run_load(spark, frame(spark, {s for s, _ in DOCS}), wh)
    assert (second.docs_seen, second.docs_valid) == (4, 3)
    assert wh.mark() == oid("0a")
    raw = wh.table(schemas.RAW)
    assert raw.count() == 9
    assert sorted(r.id for r in raw.collect()) == list(range(1, 10))
    assert wh.table(schemas.STAGING).count() == 5
    assert wh.table(schemas.DIM_DATE).count() == 72
    assert wh.table(schemas.DIM_DATE).agg(F.max("date_key")).first()[0] == 2020010723
    assert ('",', "", "zeta") in {tuple(r) for r in wh.table(schemas.DIM_PRODUCTS).collect()}
    assert fact_cell(wh, 2020010510, "Mi") == (3, Decimal("42.50"))
    assert fact_cell(wh, 2020010600, "BXt") == (1, Decimal("1.01"))
    assert fact_cell(wh, 2020010705, '",') == (1, Decimal("3.25"))
    facts = wh.table(schemas.FACT)
    assert facts.select("id").distinct().count() == facts.count()

    third = run_load(spark, frame(spark, {s for s, _ in DOCS}), wh)
    assert third.skipped and third.docs_valid == 0


def test_rejects_are_quarantined_with_one_reason(spark, scratch_dir):
    base = {"order_id": 1, "product_id": 5, "category_id": 1, "category_code": "a.b", "brand": "x", "user_id": 1,
            "price": 1.0, "event_time": "2020-03-01 10:00:00 UTC"}
    cases = {
        "11": ({**base, "category_code": None}, "null_category_code"),
        "12": ({**base, "price": None}, "bad_price"),
        "13": ({**base, "event_time": None}, "bad_event_time"),
        "14": ({**base, "product_id": None}, "bad_product_id"),
        "15": ({**base, "product_id": -5}, "bad_product_id"),
        "16": ({**base, "price": 100000000}, "bad_price"),
        "17": ({**base, "event_time": "2020-02-30 10:00:00 UTC"}, "bad_event_time"),
        "18": ({**base, "event_time": "2148-01-01 10:00:00 UTC"}, "bad_event_time"),
        "19": ({**base, "product_id": None, "price": "abc"}, "bad_product_id"),
        "1a": ({**base, "brand": None, "order_id": None}, None),
    }
    rows = [(oid(k), json.dumps({"_id": {"$oid": oid(k)}, **body})) for k, (body, _) in cases.items()]
    docs = spark.createDataFrame(rows, schemas.ORDER_DOCS)
    wh = Warehouse(spark, scratch_dir)
    run_load(spark, docs, wh)
    got = {r["_id"]: r.reason for r in wh.table(schemas.QUARANTINE).collect()}
    expected = {oid(k): reason for k, (_, reason) in cases.items() if reason}
    assert got == expected
    assert [r.mongo_id for r in wh.table(schemas.RAW).collect()] == [oid("1a")]
