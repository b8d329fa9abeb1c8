"""Load invariants on the sf0.001 tables: any split into runs gives the same facts."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import approximate, jobs, reports
from tidemark.plans.inputs import SalesInputs
from tidemark.plans.load import run_load
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import feeds

MEASURES = ["date_key", "product_hash", "sales_count", "price"]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_then_incremental_equals_one_pass(spark, small_tables, scratch_dir):
    inputs = SalesInputs(spark, small_tables)
    expected = inputs.fact_cells()
    mark = inputs.mark()
    wh = Warehouse(spark, scratch_dir)
    run_load(spark, inputs.order_docs.where(F.col("_id") <= mark), wh, from_scratch=True)
    prior_max = wh.max_id(schemas.FACT)
    prior_raw = wh.max_id(schemas.RAW)
    run_load(spark, inputs.order_docs, wh)
    facts = wh.table(schemas.FACT)
    assert same_rows(facts.select(*MEASURES), expected)
    assert facts.select("id").distinct().count() == facts.count()
    raw = wh.table(schemas.RAW)
    assert raw.agg(F.min("id"), F.max("id")).first() == (1, raw.count())
    assert raw.where(F.col("mongo_id") > mark).agg(F.min("id")).first()[0] == prior_raw + 1
    new_ids = facts.where(F.col("id") > prior_max).count()
    assert new_ids == facts.count() - prior_max
    assert int(facts.agg(F.sum("sales_count")).first()[0]) == wh.table(schemas.STAGING).count()
    missing_hours = facts.join(wh.table(schemas.DIM_DATE), "date_key", "left_anti").count()
    missing_products = facts.join(wh.table(schemas.DIM_PRODUCTS).withColumnRenamed("id", "product_hash"), "product_hash", "left_anti").count()
    assert missing_hours == 0 and missing_products == 0


def test_stream_load_matches_batch(spark, small_tables, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    staging_dir = os.path.join(scratch_dir, "split")
    docs = SalesInputs(spark, small_tables).order_docs
    docs.orderBy("_id").repartition(3).write.parquet(staging_dir)
    docs.limit(200).coalesce(1).write.parquet(staging_dir + "_again")
    os.makedirs(feed_dir)
    for i, path in enumerate(sorted(glob.glob(staging_dir + "*/*.parquet"))):
        shutil.copy(path, os.path.join(feed_dir, f"part{i}.parquet"))
    feed = feeds.read_feed(spark, feed_dir, files_per_batch=2)
    wh = feeds.load_stream(spark, feed, os.path.join(scratch_dir, "out"))
    expected = SalesInputs(spark, small_tables).fact_cells()
    assert same_rows(wh.table(schemas.FACT).select(*MEASURES), expected)
    rerun = feeds.load_stream(spark, feeds.read_feed(spark, feed_dir), os.path.join(scratch_dir, "out"))
    assert same_rows(rerun.table(schemas.FACT).select(*MEASURES), expected)


def test_star_report_totals_equal_fact_totals(spark, small_tables):
    report = reports.sales_star_report(spark, small_tables)
    cells = SalesInputs(spark, small_tables).fact_cells()
    r = report.agg(F.sum("sales_count"), F.sum("revenue")).first()
    c = cells.agg(F.sum("sales_count"), F.sum("price")).first()
    assert int(r[0]) == int(c[0]) and r[1] == c[1]


def test_approximate_answers_within_stated_error(spark, small_tables):
    exact = {r.sale_date: r for r in reports.daily_sales_summary(spark, small_tables).collect()}
    approx = approximate.approx_daily_cardinality(spark, small_tables).collect()
    for row in approx:
        e = exact[row.sale_date]
        assert row.lines == e.lines
        for col in ("orders", "users", "products"):
            assert abs(row[col] - e[col]) <= 0.05 * e[col] + 1e-9
    staged = SalesInputs(spark, small_tables).staged().select(F.to_date("event_time").alias("d"), "price").collect()
    by_day = {}
    for d, p in staged:
        by_day.setdefault(d, []).append(p)
    for row in approximate.approx_daily_price_quantiles(spark, small_tables).collect():
        prices = sorted(by_day[row.sale_date])
        n = len(prices)
        assert row.lines == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            positions = [i + 1 for i, p in enumerate(prices) if p == value]
            assert positions and min(abs(pos - q * n) for pos in positions) <= max(0.01 * n, 1)


def test_empty_second_run_changes_nothing(spark, small_tables):
    row = jobs.empty_run_noop(spark, small_tables).first()
    assert row.docs_valid == 0 and row.tables_changed is False


def test_incremental_dimensions_equal_one_shot_builds(spark, small_tables, scratch_dir):
    inputs = SalesInputs(spark, small_tables)
    wh = Warehouse(spark, scratch_dir)
    jobs.bootstrap_destination(spark, inputs, wh)
    run_load(spark, inputs.order_docs, wh)
    assert same_rows(wh.table(schemas.DIM_PRODUCTS), jobs.build_product_dim(spark, small_tables))
    assert same_rows(wh.table(schemas.DIM_DATE), jobs.build_hour_dim(spark, small_tables))
    assert same_rows(wh.table(schemas.FACT).select(*MEASURES), inputs.fact_cells())
    assert wh.mark() == jobs.ingest_stats(spark, small_tables).first().last_valid_id


def test_stored_files_show_every_rewrite(spark, scratch_dir):
    def write(day, mode):
        spark.range(3).write.mode(mode).parquet(f"{scratch_dir}/sales/day={day}")

    write(1, "error")
    write(2, "error")
    before = jobs.stored_files(spark, scratch_dir)
    assert sorted(before.collect()) == sorted(jobs.stored_files(spark, scratch_dir).collect()) != []
    write(2, "overwrite")
    after = jobs.stored_files(spark, scratch_dir)
    changed = before.exceptAll(after).collect()
    assert changed and all("day=2" in row.path for row in changed)
