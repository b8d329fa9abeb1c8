"""Spark queries against the same results stated in DuckDB SQL.

Each pair runs over the sf0.001 tables and the small table set with nulls,
repeated rows and repeated keys; results are compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import jobs, profiling, quality, reports

PAIRS = {
    "parse_order_docs": (jobs.parse_order_docs, jobs.PARSE_ORDER_DOCS_SQL),
    "encode_product_keys": (jobs.encode_product_keys, jobs.ENCODE_PRODUCT_KEYS_SQL),
    "ingest_stats": (jobs.ingest_stats, jobs.INGEST_STATS_SQL),
    "reject_reason_counts": (jobs.reject_reason_counts, jobs.REJECT_REASON_COUNTS_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects, jobs.QUARANTINE_REJECTS_SQL),
    "load_raw_sales": (jobs.load_raw_sales, jobs.LOAD_RAW_SALES_SQL),
    "stage_distinct_sales": (jobs.stage_distinct_sales, jobs.STAGE_DISTINCT_SALES_SQL),
    "event_time_bounds": (profiling.event_time_bounds, profiling.EVENT_TIME_BOUNDS_SQL),
    "time_profile": (profiling.time_profile, profiling.TIME_PROFILE_SQL),
    "sales_column_profile": (profiling.sales_column_profile, profiling.SALES_COLUMN_PROFILE_SQL),
    "daily_counts": (profiling.daily_counts, profiling.DAILY_COUNTS_SQL),
    "hourly_counts": (profiling.hourly_counts, profiling.HOURLY_COUNTS_SQL),
    "hourly_counts_in_range": (profiling.hourly_counts_in_range, profiling.HOURLY_COUNTS_IN_RANGE_SQL),
    "sentinel_cardinality_profile": (profiling.sentinel_cardinality_profile, profiling.SENTINEL_CARDINALITY_PROFILE_SQL),
    "observed_calendar": (profiling.observed_calendar, profiling.OBSERVED_CALENDAR_SQL),
    "id_length_profile": (profiling.id_length_profile, profiling.ID_LENGTH_PROFILE_SQL),
    "late_arrival_profile": (profiling.late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    "category_leaf_map": (profiling.category_leaf_map, profiling.CATEGORY_LEAF_MAP_SQL),
    "distinct_product_variants": (profiling.distinct_product_variants, profiling.DISTINCT_PRODUCT_VARIANTS_SQL),
    "latest_loaded_rows": (profiling.latest_loaded_rows, profiling.LATEST_LOADED_ROWS_SQL),
    "dup_all_fields": (quality.dup_all_fields, quality.DUP_ALL_FIELDS_SQL),
    "dup_order_product_category_user": (quality.dup_order_product_category_user, quality.DUP_ORDER_PRODUCT_CATEGORY_USER_SQL),
    "dup_order_product_user": (quality.dup_order_product_user, quality.DUP_ORDER_PRODUCT_USER_SQL),
    "dup_order_product": (quality.dup_order_product, quality.DUP_ORDER_PRODUCT_SQL),
    "dup_product_category": (quality.dup_product_category, quality.DUP_PRODUCT_CATEGORY_SQL),
    "busy_orders": (quality.busy_orders, quality.BUSY_ORDERS_SQL),
    "duplicate_details": (quality.duplicate_details, quality.DUPLICATE_DETAILS_SQL),
    "product_category_conflicts": (quality.product_category_conflicts, quality.PRODUCT_CATEGORY_CONFLICTS_SQL),
    "product_brand_conflicts": (quality.product_brand_conflicts, quality.PRODUCT_BRAND_CONFLICTS_SQL),
    "product_price_conflicts": (quality.product_price_conflicts, quality.PRODUCT_PRICE_CONFLICTS_SQL),
    "redelivered_docs": (quality.redelivered_docs, quality.REDELIVERED_DOCS_SQL),
    "order_line_collapses": (quality.order_line_collapses, quality.ORDER_LINE_COLLAPSES_SQL),
    "new_products_in_run": (quality.new_products_in_run, quality.NEW_PRODUCTS_IN_RUN_SQL),
    "daily_sales_summary": (reports.daily_sales_summary, reports.DAILY_SALES_SUMMARY_SQL),
    "user_purchase_summary": (reports.user_purchase_summary, reports.USER_PURCHASE_SUMMARY_SQL),
    "order_basket_summary": (reports.order_basket_summary, reports.ORDER_BASKET_SUMMARY_SQL),
}

TABLES = ("order_docs", "load_state", "product_dim", "hour_dim", "product_keys")


def normal(value):
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01"))) if value.as_tuple().exponent < 0 else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, tables_dir, name):
    query, sql = PAIRS[name]
    got = [tuple(normal(v) for v in row) for row in query(spark, tables_dir).collect()]
    expected = duck_rows(tables_dir, sql)
    assert Counter(got) == Counter(expected), name
