"""Customers erased, documents corrected and categories repaired in a loaded warehouse."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import history, ingest, reports, staging
from tidemark.plans import corrections
from tidemark.plans.load import run_load
from tidemark.sources.documents import parse_documents
from tidemark.sources.warehouse import Warehouse

CATEGORIES = {1: "home.kettle", 2: "garden.hose", 3: None}
DAY = 86400


def made_up_documents(n: int = 120) -> dict[str, dict]:
    """Invented sales of five customers over a week: late, repeated, and faulty ones among them."""
    dice, documents = random.Random(4), {}
    for i in range(n):
        product = dice.randrange(6)
        sold = 1583100000 + dice.randrange(7 * DAY)
        body = {
            "order_id": dice.randrange(60), "product_id": product, "category_id": 1 + product % 3, "brand": dice.choice(["acme", "Acme", None]),
            "category_code": CATEGORIES[1 + product % 3], "user_id": dice.choice([1, 1, 2, 3, None]),
            "price": dice.choice([5, 7.25, "9.5", -1 if i % 20 else "free"]), "event_time": f"{datetime.fromtimestamp(sold):%Y-%m-%d %H}:00:00 UTC",
        }
        documents[f"{sold + dice.choice([0, 60, 5 * DAY]):08x}{i:016x}"] = body
        if i % 10 == 0:
            documents[f"{sold + 9 * DAY:08x}{i:015x}f"] = body
    documents[f"{1583100000:08x}{1000:016x}"] = {**body, "category_id": 3, "category_code": "toys.kite", "price": 1}
    documents[f"{1583100000 + 90 * DAY:08x}{1001:016x}"] = {**body, "user_id": 1, "category_code": "x", "price": 2, "event_time": "2020-05-01 08:00:00 UTC"}
    return documents


@pytest.fixture()
def frame(spark):
    def make(documents):
        rows = [(i, json.dumps({"_id": {"$oid": i}, **body})) for i, body in documents.items()]
        return spark.createDataFrame(rows, schemas.ORDER_DOCS)

    return make


def tables(warehouse):
    names = [schemas.RAW, schemas.STAGING, schemas.FACT, schemas.QUARANTINE, schemas.DIM_PRODUCTS, schemas.META]
    return {name: sorted(map(tuple, warehouse.table(name).collect()), key=str) for name in names}


def assert_holds(found, docs, before):
    """The tables equal those made of ``docs`` alone, and what stayed kept its id."""
    parsed = parse_documents(docs, keep_doc=True)
    raw = ingest.normalize_sales(parsed)
    staged = staging.stage_distinct_sales(raw)
    expected = {schemas.RAW: raw, schemas.STAGING: staged, schemas.FACT: staging.hourly_product_sales(staged), schemas.QUARANTINE: ingest.quarantine(parsed)}
    for name, rows in expected.items():
        own = [r[1:] if name in (schemas.RAW, schemas.FACT) else r for r in found[name]]
        assert sorted(own, key=str) == sorted(map(tuple, rows.collect()), key=str), name
    for name, key in ((schemas.RAW, slice(1, 2)), (schemas.FACT, slice(1, 3))):
        ids = {r[key]: r[0] for r in before[name]}
        assert all(ids.get(r[key], r[0]) == r[0] for r in found[name]) and len({r[0] for r in found[name]}) == len(found[name])


def test_erase_customer(spark, frame, scratch_dir):
    documents, warehouse = made_up_documents(), Warehouse(spark, scratch_dir)
    run_load(spark, frame(documents), warehouse)
    before = tables(warehouse)
    corrections.erase_customer(warehouse, 99)
    assert tables(warehouse) == before
    corrections.erase_customer(warehouse, 1)
    after = tables(warehouse)
    assert_holds(after, frame({i: body for i, body in documents.items() if body["user_id"] != 1}), before)
    assert after[schemas.DIM_PRODUCTS] == before[schemas.DIM_PRODUCTS] and after[schemas.META] == before[schemas.META]
    corrections.erase_customer(warehouse, 1)
    assert tables(warehouse) == after


def test_sync_collection(spark, frame, scratch_dir):
    documents, warehouse = made_up_documents(), Warehouse(spark, scratch_dir)
    run_load(spark, frame(documents), warehouse)
    before = tables(warehouse)
    later = {i: {**body, "price": 1} if i[-1] in "13" else body for i, body in documents.items() if i[-1] not in "09"}
    later[f"{1583100000:08x}{2000:016x}"] = next(iter(later.values())) | {"event_time": "2020-06-01 10:00:00 UTC", "category_code": "new.one"}
    corrections.sync_collection(spark, frame(later), warehouse)
    after = tables(warehouse)
    assert_holds(after, frame(later), before)
    corrections.sync_collection(spark, frame(later), warehouse)
    assert tables(warehouse) == after


def test_undo_last_run(spark, frame, scratch_dir, monkeypatch):
    documents, warehouse = made_up_documents(), Warehouse(spark, scratch_dir)
    mark = sorted(documents)[80]
    run_load(spark, frame({i: body for i, body in documents.items() if i <= mark}), warehouse)
    before = tables(warehouse)
    corrections.undo_last_run(warehouse)
    assert tables(warehouse) == before  # the first load isn't a daily run

    run_load(spark, frame(documents), warehouse)
    after = tables(warehouse)
    assert all(after[name] != before[name] for name in before)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "delete_above_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.undo_last_run(warehouse)
    corrections.undo_last_run(warehouse)
    assert tables(warehouse) == before
    corrections.undo_last_run(warehouse)
    assert tables(warehouse) == before

    run_load(spark, frame(documents), warehouse)
    assert tables(warehouse) == after


def test_repair_missing_categories(spark, frame, scratch_dir):
    documents, warehouse = made_up_documents(), Warehouse(spark, scratch_dir)
    run_load(spark, frame(documents), warehouse)
    before = tables(warehouse)
    recovered = corrections.repair_missing_categories(spark, frame(documents), warehouse).collect()
    after = tables(warehouse)
    missing = {i for i, body in documents.items() if body["category_code"] is None}
    good = {i for i in missing if documents[i]["price"] != "free"}
    assert {r.mongo_id for r in recovered} == good and {r.category_code for r in recovered} == {"kite"}
    assert {r[2] for r in after[schemas.QUARANTINE]} == {"bad_price"}
    completed = frame({i: {**body, "category_code": "toys.kite"} if i in good else body for i, body in documents.items()})
    expected = staging.hourly_product_sales(staging.stage_distinct_sales(ingest.normalize_sales(parse_documents(completed))))
    assert sorted(r[1:] for r in after[schemas.FACT]) == sorted(map(tuple, expected.collect()))
    assert set(before[schemas.META]) == set(after[schemas.META])
    assert corrections.repair_missing_categories(spark, frame(documents), warehouse).count() == 0


RAW_COLUMNS = "mongo_id string, product_id long, event_time timestamp, category_code string, brand string, price decimal(10,2), user_id long"


@pytest.fixture()
def raw(spark):
    """Raw sales of hand-written rows (mongo_id, product_id, hour, category_code, brand, price, user_id)."""

    def make(rows):
        start = datetime(2020, 3, 1)
        full = [(m, p, start + timedelta(hours=h), c, b, Decimal(price), u) for m, p, h, c, b, price, u in rows]
        df = spark.createDataFrame(full, RAW_COLUMNS)
        return df.select("*", F.lit(1).cast("long").alias("order_id"), F.lit(1).cast("long").alias("category_id"), F.lit("k").alias("product_hash"))

    return make


def test_product_versions(raw):
    sales = raw([
        ("1", 7, 0, "a", None, 1, 1), ("2", 7, 0, "b", "x", 2, 1), ("3", 7, 1, "b", "x", 4, 1), ("4", 7, 2, "a", None, 8, 1),
        ("5", 7, 3, "b", "x", 16, 1), ("6", 7, 3, "b", "x", 16, 1), ("7", 8, 5, None, None, 3, 1),
    ])
    versions = history.product_versions(sales)
    found = [(r.product_id, r.version, r.category_code, r.brand, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.sales_count, r.revenue)
             for r in versions.orderBy("product_id", "version").collect()]
    assert found == [(7, 1, "b", "x", 0, 2, 3, 7), (7, 2, "a", None, 2, 3, 1, 8), (7, 3, "b", "x", 3, None, 1, 16), (8, 1, None, None, 5, None, 1, 3)]
    placed = history.as_of(sales, versions)
    assert placed.count() == 7 and {(r.mongo_id, r.version) for r in placed.where("product_id = 7").collect()} == set(zip("123456", [1, 1, 1, 2, 3, 3]))


def test_revenue_restatements(raw):
    march = f"{1583020800:08x}"  # 2020-03-01
    april = f"{1585785600:08x}"  # 2020-04-02
    sales = raw([(f"{march}1", 7, 0, "a", None, 6, 1), (f"{april}2", 7, 0, "a", None, 6, 1), (f"{april}3", 7, 30, "a", None, 2, 1)])
    found = [tuple(r)[2:] for r in history.revenue_restatements(sales).orderBy("known_on").collect()]
    assert found == [(-30, 1, 6, 6, 0.75), (2, 1, 2, 8, 1.0)]


def test_sales_cube(raw):
    sales = staging.stage_distinct_sales(raw([(str(i), 7, i * 24, ["a", None][i % 2], "xy"[i % 3 == 0], 1, i % 10) for i in range(60)]))
    rows = reports.sales_cube(sales).withColumn("customers", F.hll_sketch_estimate("customers")).collect()
    whole = [r for r in rows if not (r.by_month or r.by_category or r.by_brand)]
    assert [(r.sales_count, r.revenue, r.customers) for r in whole] == [(60, 60, 10)]
    by_category = {r.category_code: (r.sales_count, r.customers) for r in rows if (r.by_month, r.by_category, r.by_brand) == (False, True, False)}
    assert by_category == {"a": (30, 5), None: (30, 5)}
    assert len({tuple(r)[:6] for r in rows}) == len(rows) and sum(r.by_month and r.by_category and r.by_brand for r in rows) == 8
