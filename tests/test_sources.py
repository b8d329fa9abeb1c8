"""Readers and writers: JSON-lines exports and the JDBC round trip."""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import EVENT_TIME_PATTERN
from tidemark.operators.ingest import normalize_sales
from tidemark.sources.documents import parse_documents, read_order_docs_json
from tidemark.sources.warehouse import Warehouse


def test_json_lines_export_keeps_ids_and_key_presence(spark, scratch_dir):
    # Two made-up export lines: one with an ObjectId wrapper, one with a plain id.
    lines = [
        {"_id": {"$oid": "5E5B3E82580000025A37003A"}, "order_id": 1, "product_id": 2, "brand": None, "price": "1.5"},
        {"_id": "5e5b3e82580000025a37003b", "order_id": 3, "category_code": "a.b", "price": 100000000.0},
    ]
    path = os.path.join(scratch_dir, "export.json")
    with open(path, "w") as out:
        out.write("\n".join(json.dumps(line) for line in lines) + "\n\n")
    docs = read_order_docs_json(spark, path)
    assert sorted(r["_id"] for r in docs.collect()) == ["5e5b3e82580000025a37003a", "5e5b3e82580000025a37003b"]
    parsed = {r["_id"]: r for r in parse_documents(docs, exact_price_text=True).collect()}
    first = parsed["5e5b3e82580000025a37003a"]
    assert "brand" not in first.missing_fields and "category_code" in first.missing_fields
    assert first.price_text == "1.5" and first.brand is None
    second = parsed["5e5b3e82580000025a37003b"]
    assert second.price_text == "100000000.0"
    assert not second.has_all_fields


def test_folders_of_a_small_table_are_written_by_several_tasks(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.create_tables()
    days = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGED_SALES if f.name != "event_time"]
    rows = spark.range(60).select(F.timestamp_seconds(F.col("id") * 86400).alias("event_time"), *days)
    warehouse.overwrite(schemas.STAGING, rows)
    files = list(Path(warehouse.path(schemas.STAGING)).glob("*/*.parquet"))
    assert len(files) == 60 and len({f.name.split("-")[1] for f in files}) > 1
    assert warehouse.row_count(schemas.STAGING) == 60


def test_a_null_field_counts_as_present_and_an_absent_one_does_not(spark):
    full = dict.fromkeys(["order_id", "product_id", "category_id", "category_code", "brand", "user_id", "price", "event_time"], 1)
    docs = [full, full | {"brand": None}, {k: v for k, v in full.items() if k != "brand"}, full | {"other": None}]
    rows = [(str(i), json.dumps(d)) for i, d in enumerate(docs)] + [("4", "{"), ("5", None)]
    found = parse_documents(spark.createDataFrame(rows, "_id string, doc string")).orderBy("_id").collect()
    assert [r.has_all_fields for r in found] == [True, True, False, True, False, False]
    assert [len(r.missing_fields) for r in found] == [0, 0, 1, 0, 8, 8]
    assert [r.extra_fields for r in found] == [[], [], [], ["other"], [], []]


def test_sale_times_are_parsed_once_for_checks_and_rows(spark):
    docs = spark.createDataFrame([("a", "{}")], "_id string, doc string")
    plan = normalize_sales(parse_documents(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(EVENT_TIME_PATTERN) == 1
