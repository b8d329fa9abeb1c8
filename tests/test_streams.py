"""Streaming jobs over a feed split into several files, with a repeated slice."""

from __future__ import annotations

import glob
import os
import shutil

from tidemark.plans import jobs
from tidemark.plans.inputs import SalesInputs
from tidemark.streaming import feeds


def make_feed(spark, tables_dir: str, root: str) -> str:
    """Copy the collection into four export files plus one repeating 150 documents."""
    docs = SalesInputs(spark, tables_dir).order_docs
    split = os.path.join(root, "split")
    docs.repartition(4).write.parquet(split)
    docs.limit(150).coalesce(1).write.parquet(split + "_repeat")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    for i, path in enumerate(sorted(glob.glob(split + "*/*.parquet"))):
        shutil.copy(path, os.path.join(feed, f"export{i}.parquet"))
    return feed


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_rejects_and_hourly_sales(spark, small_tables, scratch_dir):
    feed = make_feed(spark, small_tables, scratch_dir)
    inputs = SalesInputs(spark, small_tables)

    landed = feeds.dedup_docs_stream(spark, feeds.read_feed(spark, feed, files_per_batch=2), os.path.join(scratch_dir, "d"))
    assert same_rows(landed, inputs.order_docs.distinct())

    counts = feeds.reject_counts_stream(spark, feeds.read_feed(spark, feed, files_per_batch=2), os.path.join(scratch_dir, "r"))
    assert same_rows(counts, jobs.reject_reason_counts(spark, small_tables))

    hourly = feeds.hourly_sales_stream(spark, feeds.read_feed(spark, feed, files_per_batch=2), os.path.join(scratch_dir, "h"))
    assert same_rows(hourly, inputs.fact_cells())


def test_streams_read_a_table_stored_as_a_folder(spark, small_tables, scratch_dir):
    SalesInputs(spark, small_tables).order_docs.repartition(3).write.parquet(os.path.join(scratch_dir, "order_docs.parquet"))
    assert same_rows(feeds.stream_dedup_docs(spark, scratch_dir), SalesInputs(spark, small_tables).order_docs.distinct())
    assert same_rows(feeds.stream_reject_counts(spark, scratch_dir), jobs.reject_reason_counts(spark, small_tables))
    assert same_rows(feeds.stream_hourly_sales(spark, scratch_dir), SalesInputs(spark, small_tables).fact_cells())
    measures = ["date_key", "product_hash", "sales_count", "price"]
    assert same_rows(feeds.stream_load(spark, scratch_dir).select(*measures), SalesInputs(spark, small_tables).fact_cells().select(*measures))
