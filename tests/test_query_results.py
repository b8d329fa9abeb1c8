"""Whole results of reports, lookups and loads over six sales, written out by hand.

The sales are made up for the test: two before the load mark on a Friday
night, one on the Saturday after, which the mark names, and then a copy of the
first one, a sale without customer and category id, and one without an order.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.plans import analytics, approximate, jobs, profiling, quality, reports
from tidemark.plans.inputs import SalesInputs


def inserted(time: str, n: int) -> str:
    """A document id of this insert time."""
    return f"{int(datetime.fromisoformat(time).replace(tzinfo=UTC).timestamp()):08x}{n:016x}"


PHONES = {"product_id": 1234, "category_id": 10, "category_code": "audio.headphone", "brand": "acme"}
KETTLE = {"product_id": 12345, "category_id": 11, "category_code": "kettle", "brand": None}
KITE = {"product_id": 6372, "category_id": None, "category_code": "toys.kite", "brand": "Zeta"}
FIRST = {**PHONES, "order_id": 1, "user_id": 7, "price": 10, "event_time": "2020-03-06 22:15:00 UTC"}
IDS = [
    inserted("2020-03-06 23:00", 1),
    inserted("2020-03-06 23:30", 2),
    inserted("2020-03-07 22:00", 3),
    inserted("2020-03-09 09:00", 4),
    inserted("2020-04-01 10:00", 5),
    inserted("2020-04-01 10:01", 6),
]
SALES = [
    FIRST,
    {**KETTLE, "order_id": 1, "user_id": 7, "price": 4.5, "event_time": "2020-03-06 22:15:00 UTC"},
    {**PHONES, "order_id": 2, "user_id": 8, "price": 12, "event_time": "2020-03-07 21:00:00 UTC"},
    FIRST,
    {**KITE, "order_id": 3, "user_id": None, "price": 3, "event_time": "2020-04-01 08:00:00 UTC"},
    {**PHONES, "brand": "Acme2", "order_id": None, "user_id": 8, "price": 1, "event_time": "2020-04-01 08:30:00 UTC"},
]
KEYS = {1234: "Mi", 12345: "BXt", 6372: '",'}


@pytest.fixture(scope="module")
def sales_tables(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-test-tables-")
    hours = [(2020030505, date(2020, 3, 5), 2020, 1, 3, 5, 4, 5, 4, False), (2020030622, date(2020, 3, 6), 2020, 1, 3, 6, 5, 22, 5, False)]
    tables = {
        "order_docs": ([(i, json.dumps({"_id": {"$oid": i}, **sale})) for i, sale in zip(IDS, SALES)], schemas.ORDER_DOCS),
        "product_dim": ([("Mi", "headphone", "acme"), ("old", "x", None)], schemas.PRODUCT_DIM),
        "hour_dim": (hours, schemas.HOUR_DIM),
        "load_state": ([(schemas.MARK_TABLE, schemas.MARK_KEY, IDS[2])], schemas.LOAD_STATE),
        "product_keys": ([(4, 1234, 10, "x", "y"), (9, 6372, None, "x", "y")], schemas.PRODUCT_KEYS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def raw_row(n: int) -> tuple:
    """The raw sale with load id ``n``."""
    sale = SALES[n - 1]
    time = datetime.fromisoformat(sale["event_time"].removesuffix(" UTC"))
    leaf = sale["category_code"].split(".")[-1]
    ids = [sale[c] for c in ("order_id", "product_id", "category_id")]
    return (n, IDS[n - 1], *ids, leaf, sale["brand"], sale["user_id"], Decimal(str(sale["price"])), time, KEYS[sale["product_id"]])


MARCH_6, MARCH_7, MARCH_9, APRIL_1 = date(2020, 3, 6), date(2020, 3, 7), date(2020, 3, 9), date(2020, 4, 1)

# Amounts compare equal to decimals of any scale.
EXPECTED = {
    quality.cross_run_copies: [(IDS[3], IDS[0], 2)],
    # The hour 23 hours earlier still counts.
    reports.rolling_24h_product_sales: [
        (2020030622, "Mi", 1, 10), (2020030721, "Mi", 2, 22), (2020030622, "BXt", 1, 4.5), (2020040108, '",', 1, 3), (2020040108, "Mi", 1, 1),
    ],
    reports.top_products_by_revenue: [
        (2020, 3, 1, "Mi", 22, 2), (2020, 3, 2, "BXt", 4.5, 1), (2020, 4, 1, '",', 3, 1), (2020, 4, 2, "Mi", 1, 1),
    ],
    reports.category_monthly_revenue: [
        (2020, 3, "headphone", 2, 22, 22 / 26.5), (2020, 3, "kettle", 1, 4.5, 4.5 / 26.5), (2020, 4, "kite", 1, 3, 0.75), (2020, 4, "headphone", 1, 1, 0.25),
    ],
    # The newest sale names the brand of all sales of a product.
    reports.monthly_brand_revenue: [(2020, 3, "Acme2", 2, 22), (2020, 3, None, 1, 4.5), (2020, 4, "Zeta", 1, 3), (2020, 4, "Acme2", 1, 1)],
    # March 6 to April 1: 27 days, 8 of them on weekends.
    reports.weekend_vs_weekday_sales: [(True, 1, 12, 192, 0.0625), (False, 4, 18.5, 456, 18.5 / 456)],
    quality.fact_foreign_key_violations: [
        (2020030622, "BXt", False, True), (2020030721, "Mi", True, False), (2020040108, '",', True, True), (2020040108, "Mi", True, False),
    ],
    quality.product_dim_drift: [
        ("Mi", "brand", "headphone", "headphone", "acme", "Acme2"), ("BXt", "new", None, "kettle", None, None), ('",', "new", None, "kite", None, "Zeta"),
    ],
    jobs.raw_partition_layout: [(MARCH_6, MARCH_6, 2), (MARCH_7, MARCH_7, 1), (MARCH_9, MARCH_6, 1), (APRIL_1, APRIL_1, 2)],
    jobs.reset_and_reload: [raw_row(n) for n in range(1, 7)],
    jobs.table_sizes: [
        ("raw_sales", 6, 6), ("non_duplicate_sales", 5, None), ("dim_products", 3, None), ("dim_date", 648, None), ("fact_sales", 5, 5), ("meta_table", 1, None),
    ],
    # The run finds the hours from March 8 on, two of three products, and two new cells.
    jobs.publish_star_changes: [("dim_date", 647, 0, 2), ("dim_products", 2, 1, 1), ("fact_sales", 2, 0, 3), ("meta_table", 0, 1, 0)],
    # A pair without category id matches no known one.
    jobs.resolve_product_surrogates: [
        (IDS[0], 1234, 10, 4), (IDS[1], 12345, 11, 11), (IDS[2], 1234, 10, 4), (IDS[3], 1234, 10, 4), (IDS[4], 6372, None, 10), (IDS[5], 1234, 10, 4),
    ],
    profiling.lookup_order_lines: [raw_row(n) for n in (1, 2, 4)],
    profiling.lookup_product_lines: [raw_row(n) for n in (1, 3, 4, 6)],
    profiling.table_preview: [("Mi", "headphone", "acme"), ("old", "x", None)],
    approximate.approx_top_products: [(1234, 3), (12345, 1), (6372, 1)],
    # Recency, orders and spend of two customers; orders without an id don't count.
    analytics.customer_segments: [(7, 25, 1, 14.5, 3, 1, 3, "promising"), (8, 0, 1, 13, 5, 1, 1, "new")],
    # Sales of an hour of the week per week since the first sale: one week for the kite, four for the others.
    analytics.hourly_demand_forecast: [('",', 2020040808, 1), ("Mi", 2020040808, 0.25), ("Mi", 2020040421, 0.25), ("Mi", 2020040322, 0.25), ("BXt", 2020040322, 0.25)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_whole_result(spark, sales_tables, query):
    found = [tuple(row) for row in query(spark, sales_tables).collect()]
    assert len(found) == len(EXPECTED[query])
    assert all(row in found for row in EXPECTED[query]), found


def test_products_are_sorted_by_code_point_with_nulls_last(spark, sales_tables):
    found = [tuple(row) for row in profiling.sorted_products(spark, sales_tables).collect()]
    assert found == [('",', "Zeta", "kite"), ("BXt", None, "kettle"), ("Mi", "Acme2", "headphone"), ("Mi", "acme", "headphone")]


def test_hours_are_labelled_and_gaps_found(spark, sales_tables):
    labels = {row.date_key: tuple(row)[1:] for row in profiling.hour_labels(spark, sales_tables).collect()}
    assert len(labels) == 649 and labels[2020030505] == ("20200305", "05", "2020030505")
    gaps = reports.hourly_sales_gaps(spark, sales_tables).collect()
    assert {row.date_key for row in gaps} == set(labels) - {2020030622, 2020030721, 2020040108} and len(gaps) == 646
    assert (2020030505, date(2020, 3, 5), 5) in map(tuple, gaps)


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().analyzed().toString()


def test_report_over_the_star_schema_does_not_parse_documents_again(spark, sales_tables):
    assert "from_json" not in plan_of(reports.monthly_brand_revenue(spark, sales_tables))


def test_customer_segments_are_scored_from_stored_customers(spark, sales_tables):
    assert "from_json" not in plan_of(analytics.customer_segments(spark, sales_tables))


def test_dimension_checks_do_not_parse_documents_again(spark, sales_tables):
    assert "from_json" not in plan_of(quality.dim_constraint_violations(spark, sales_tables))


def test_key_checks_parse_the_documents_once(spark, sales_tables, monkeypatch):
    parsed, calls = SalesInputs.parsed, []
    monkeypatch.setattr(SalesInputs, "parsed", lambda self, **options: calls.append(1) or parsed(self, **options))
    quality.key_and_range_violations(spark, sales_tables)
    assert len(calls) == 1
