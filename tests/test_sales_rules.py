"""Prices, history and table replacement on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import price_amount
from tidemark.operators import quality, reports
from tidemark.plans import analytics, approximate, jobs, reports as report_jobs
from tidemark.plans.inputs import SalesInputs
from tidemark.sources.warehouse import Warehouse


def test_only_decimal_numbers_are_prices(spark):
    texts = ["12.5", "1e2", " 7 ", "-.5", "12.5d", "12f", "0x1p3", "NaN", "", "1,5", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] and float(r[0]) for r in table.orderBy("i").select(price_amount("t")).collect()]
    assert found == [12.5, 100.0, 7.0, -0.5] + [None] * 7


def test_a_price_change_is_reported_once_and_an_error_as_an_error(spark):
    start = dt.datetime(2020, 3, 1, 12)
    rows = [(f"{d:03}{i}", 1, start + dt.timedelta(days=d, minutes=i), 10.0 if d < 30 else 12.0) for d in range(60) for i in range(3)]
    rows += [("typo", 1, start + dt.timedelta(days=45), 120.0), ("once", 2, start, 5.0)]
    sales = spark.createDataFrame(rows, "mongo_id string, product_id long, event_time timestamp, price double")
    found = analytics.unusual_prices(sales.withColumn("price", F.col("price").cast("decimal(10,2)"))).collect()
    assert {(r.mongo_id, r.kind, float(r.usual_price)) for r in found} == {("0300", "price_change", 10.0), ("typo", "above", 12.0)}
    assert len(found) == 2


def test_prices_of_slow_sellers_are_compared_across_gaps(spark):
    start = dt.datetime(2020, 1, 1, 12)
    prices = {1: [10, 10, 100, 10, 10], 2: [10, 10, 12, 12, 12], 3: [100, 10, 10], 4: [10, 100, 10, 10], 5: [7]}
    rows = [(f"{p}-{i}", p, start + dt.timedelta(days=30 * i), float(x)) for p, own in prices.items() for i, x in enumerate(own)]
    sales = spark.createDataFrame(rows, "mongo_id string, product_id long, event_time timestamp, price double")
    found = analytics.unusual_prices(sales.withColumn("price", F.col("price").cast("decimal(10,2)"))).collect()
    assert sorted((r.mongo_id, r.kind) for r in found) == [("1-2", "above"), ("2-2", "price_change"), ("3-0", "above"), ("3-1", "price_change"), ("4-1", "above")]


def test_daily_estimates_stay_within_their_error(spark, small_tables):
    exact = {r.sale_date: r for r in report_jobs.daily_sales_summary(spark, small_tables).collect()}
    found = approximate.approx_daily_cardinality(spark, small_tables).collect()
    assert {r.sale_date for r in found} == set(exact)
    for r in found:
        for mine, true in zip((r.lines, r.orders, r.users, r.products), (exact[r.sale_date][c] for c in ("lines", "orders", "users", "products"))):
            assert mine == pytest.approx(true, rel=0.05)


def test_composite_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a")]
    table = spark.createDataFrame(rows, "k int, v string")
    assert quality.key_violations(table, ["k", "v"]) == 4
    assert quality.key_violations(table, ["k", "v"], nulls_allowed=True) == 2
    assert quality.count_where(table, F.col("k") == 1) == 3


def test_attribute_history_marks_the_current_description(spark):
    t = [dt.datetime(2020, 3, d) for d in (1, 2, 3)]
    staged = spark.createDataFrame(
        [(1, "p", "x", None, t[0]), (1, "p", "x", None, t[1]), (1, "p", "x", "b", t[2]), (2, "q", None, None, t[0])],
        "product_id long, product_hash string, category_code string, brand string, event_time timestamp",
    )
    current = spark.createDataFrame([("p", "x", "b"), ("q", None, None)], "id string, category_code string, brand string")
    found = {tuple(r) for r in quality.attribute_history(staged, current).collect()}
    assert found == {(1, "x", None, t[0], t[1], False), (1, "x", "b", t[2], t[2], True), (2, None, None, t[0], t[0], True)}


def test_a_month_without_revenue_has_no_share(spark):
    facts = spark.createDataFrame([(2020030105, "p", 1, 0.0)], "date_key int, product_hash string, sales_count int, price double")
    facts = facts.withColumn("price", F.col("price").cast("decimal(20,2)"))
    products = spark.createDataFrame([("p", "c", "b")], "id string, category_code string, brand string")
    assert reports.category_monthly_revenue(facts, products).first().share is None


def test_a_failed_overwrite_leaves_the_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_tables()
    rows = spark.createDataFrame([("p", "c", "b"), ("q", "c", "b")], "id string, category_code string, brand string")
    wh.overwrite(schemas.DIM_PRODUCTS, rows)
    with pytest.raises(Exception, match="stop here"):
        wh.overwrite(schemas.DIM_PRODUCTS, rows.withColumn("brand", F.when(F.col("id") == "q", F.raise_error(F.lit("stop here"))).otherwise("new")))
    assert {r.brand for r in wh.table(schemas.DIM_PRODUCTS).collect()} == {"b"}
    wh.overwrite(schemas.DIM_PRODUCTS, wh.table(schemas.DIM_PRODUCTS).limit(1))
    assert wh.row_count(schemas.DIM_PRODUCTS) == 1
    wh.truncate(schemas.DIM_PRODUCTS)
    assert wh.row_count(schemas.DIM_PRODUCTS) == 0


def test_daily_run_fills_a_calendar_that_starts_late(spark, small_tables):
    from tidemark.plans.load import run_load

    inputs = SalesInputs(spark, small_tables)
    wh = Warehouse(spark, jobs.new_work_dir(spark, "late-calendar"))
    jobs.bootstrap_destination(spark, inputs, wh)
    wh.overwrite(schemas.DIM_DATE, inputs.hour_dim.where("full_date >= '2020-07-01'"))
    run_load(spark, inputs.order_docs, wh)
    missing = wh.table(schemas.FACT).join(wh.table(schemas.DIM_DATE), "date_key", "left_anti")
    assert missing.count() == 0
    assert wh.row_count(schemas.DIM_DATE) == inputs.staged_calendar().count()
