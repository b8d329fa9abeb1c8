"""Retention, reconciliation, strict loads and JSON-lines exports on hand-made documents."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.operators import reports
from tidemark.operators.reconciliation import reconcile_documents
from tidemark.plans.load import StrictLoadError, run_load
from tidemark.sources.documents import read_order_docs_json
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import feeds

FIRST_DAY = 1583020800  # 2020-03-01 00:00:00 UTC


def order_doc(day: int, number: int, without: str = "", **changes) -> tuple[str, str]:
    """A made-up document inserted ``day`` days after the first."""
    oid = f"{FIRST_DAY + day * 86400:08x}{number:016x}"
    sale = {"order_id": 1, "product_id": 10, "category_id": 5, "category_code": "a.b", "brand": "x", "user_id": 7}
    sale |= {"price": 10.0, "event_time": "2020-03-01 10:00:00 UTC"} | changes
    sale.pop(without, None)
    return oid, json.dumps({"_id": {"$oid": oid}} | sale, ensure_ascii=False)


def table(spark, docs):
    return spark.createDataFrame(docs, "_id string, doc string")


MIXED = [
    order_doc(0, 1),
    order_doc(0, 1),
    order_doc(0, 2),
    order_doc(0, 3, price="abc"),
    order_doc(0, 4, without="brand"),
    order_doc(0, 5, event_time="1970-01-01 00:33:40 UTC"),
    order_doc(1, 6),
    order_doc(1, 7, price=2.5),
]


def test_every_document_is_accounted_for(spark):
    found = sorted(tuple(r) for r in reconcile_documents(table(spark, MIXED)).collect())
    assert found == [
        (dt.date(2020, 3, 1), 6, 1, 1, 1, 1, 1, 1, Decimal("10.00")),
        (dt.date(2020, 3, 2), 2, 0, 0, 0, 0, 1, 1, Decimal("2.50")),
    ]


def test_retention_counts_months_across_years(spark):
    rows = [
        (1, dt.datetime(2020, 12, 5), Decimal(10)),
        (1, dt.datetime(2021, 2, 1), Decimal(5)),
        (1, dt.datetime(2021, 2, 28), Decimal(5)),
        (2, dt.datetime(2020, 12, 31), Decimal(1)),
        (3, dt.datetime(2021, 2, 3), Decimal(3)),
        (None, dt.datetime(2021, 2, 3), Decimal(9)),
    ]
    staged = spark.createDataFrame(rows, "user_id long, event_time timestamp, price decimal(10,2)")
    december, february = dt.date(2020, 12, 1), dt.date(2021, 2, 1)
    assert sorted(tuple(r) for r in reports.customer_retention(staged).collect()) == [
        (december, 0, 2, 2, Decimal(11)),
        (december, 2, 2, 1, Decimal(10)),
        (february, 0, 1, 1, Decimal(3)),
    ]


def test_a_strict_load_stops_before_it_writes(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    run_load(spark, table(spark, [order_doc(0, 1)]), warehouse, strict=True)
    mark = warehouse.mark()
    bad = [order_doc(1, 9, price="abc"), order_doc(1, 8, category_code=None), order_doc(1, 7, brand="y")]
    for from_scratch in (False, True):
        with pytest.raises(StrictLoadError) as stop:
            run_load(spark, table(spark, [order_doc(0, 1), *bad]), warehouse, from_scratch=from_scratch, strict=True)
        assert (stop.value.bad_documents, stop.value.first_bad_id) == (2, bad[1][0])
        assert (stop.value.first_reason, stop.value.conflicting_products) == ("null_category_code", 1)
        assert warehouse.row_count(schemas.RAW) == 1 and warehouse.mark() == mark
    run_load(spark, table(spark, [order_doc(1, 7, price=3)]), warehouse, strict=True)
    assert warehouse.row_count(schemas.RAW) == 2


def test_only_line_feeds_end_a_document(spark, scratch_dir):
    docs = [order_doc(0, 1, brand="a b\x85c"), order_doc(0, 2)]
    os.makedirs(f"{scratch_dir}/export")
    with open(f"{scratch_dir}/export/part.json", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(doc.replace(', "price"', ',\r"price"') for _, doc in docs) + "\n\n")
    found = read_order_docs_json(spark, f"{scratch_dir}/export")
    assert sorted(r[0] for r in found.collect()) == [oid for oid, _ in docs]
    streamed = feeds.load_stream(spark, feeds.read_json_feed(spark, f"{scratch_dir}/export"), f"{scratch_dir}/out")
    assert {r.brand for r in streamed.table(schemas.RAW).collect()} == {"a b\x85c", "x"}


def test_streamed_rejects_are_set_aside_once(spark, scratch_dir):
    for _ in range(2):
        table(spark, MIXED).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    for _ in range(2):
        feed = feeds.read_feed(spark, f"{scratch_dir}/feed", files_per_batch=1)
        found = feeds.quarantine_stream(spark, feed, f"{scratch_dir}/out").collect()
        assert [tuple(r) for r in found] == [(*MIXED[3], "bad_price")]
