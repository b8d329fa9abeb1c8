"""Approximate dashboard aggregates over the staged sales.

HyperLogLog distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task summarizes its rows and only the small summaries are
shuffled, so the cost per day does not depend on how many sales it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.inputs import SalesInputs

# Size of the distinct-count sketches as a power of two: a standard error of
# under 1%, and nearly exact counts of small sets.
SKETCH_SIZE = 14
# Quantile sketch accuracy: the rank error is at most 1/ACCURACY of the day's rows.
QUANTILE_ACCURACY = 10000
# Products on at least this share of all staged lines are best sellers.
TOP_SHARE = 0.01


def approx_daily_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: exact lines and estimated distinct orders, customers and products.

    One pass: each task keeps a sketch per day and column, and only the
    sketches are shuffled. Small sets are kept exactly inside a sketch.
    """
    staged = SalesInputs(spark, tables_dir).staged()

    def distinct(column: str, name: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE)).alias(name)

    return staged.groupBy(F.to_date("event_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), distinct("order_id", "orders"), distinct("user_id", "users"), distinct("product_id", "products")
    )


def approx_daily_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: exact lines and approximate median and 95th percentile price."""
    staged = SalesInputs(spark, tables_dir).staged()
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    daily = staged.groupBy(F.to_date("event_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    )
    return daily.select(
        "sale_date",
        "lines",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p95"),
    )


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = TOP_SHARE) -> DataFrame:
    """Products on at least ``share`` of all staged lines, with their line counts.

    Lines are counted per product with partial aggregation in each task, so
    the shuffle carries one row per product per task whatever a product's
    share; the total comes from the same counts as a scalar subquery. The
    counts reported are exact, which is within any stated error.
    """
    staged = SalesInputs(spark, tables_dir).staged()
    counts = staged.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= F.lit(share) * total).select("product_id", "lines")
