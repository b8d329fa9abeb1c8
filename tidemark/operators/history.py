"""How products were described, and how much was known of each month's sales, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import insert_day
from tidemark.operators.staging import after_floor, staged_columns
from tidemark.schemas import PRODUCT_VERSION_ROWS, STAGED_COLUMNS


def _first_seen(raw: DataFrame, pick) -> DataFrame:
    """Distinct sales after the floor, with the ``pick`` (first or last) of the documents that hold each."""
    return staged_columns(after_floor(raw), "mongo_id").groupBy(*STAGED_COLUMNS).agg(pick("mongo_id").alias("mongo_id"))


def product_versions(raw: DataFrame) -> DataFrame:
    """Every description of a product with the period in which it held, and its sales then.

    At a time of sale the description is that of the greatest document id. A
    version lasts from its first sale until the first sale of the next one;
    the last has no end. A description that returns opens a new version.

    Sales are first added up by product and second, so the window of a best
    seller holds at most one row a second of the period.
    """
    described = F.struct("category_code", "brand")
    moments = _first_seen(raw, F.max).groupBy("product_id", "event_time").agg(
        F.max_by(described, "mongo_id").alias("described"),
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("price").alias("revenue"),
    )
    in_time = Window.partitionBy("product_id").orderBy("event_time")
    changed = ~F.col("described").eqNullSafe(F.lag("described").over(in_time))
    numbered = moments.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time))
    versions = numbered.groupBy("product_id", "version").agg(
        F.first("described").alias("described"),
        F.min("event_time").alias("valid_from"),
        F.sum("sales_count").alias("sales_count"),
        F.sum("revenue").alias("revenue"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    versions = versions.select("*", "described.*", following.alias("valid_to"))
    return versions.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_VERSION_ROWS.fields])


def as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the category_code and brand of their product's version at the time of sale.

    Versions are few for each product, so the join is by product and the
    period is a condition on it. Sales before a product's first version are left out.
    """
    v = versions.select("product_id", "version", "valid_from", "valid_to", "category_code", "brand").alias("v")
    s = sales.drop("category_code", "brand").alias("s")
    during = (F.col("event_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    joined = s.join(v, (F.col("s.product_id") == F.col("v.product_id")) & during)
    return joined.select("s.*", "version", "v.category_code", "v.brand")


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """For each sale month and day, the sales that became known that day and the month's revenue so far.

    A sale becomes known with the first document that holds it; copies add nothing.
    """
    month = F.trunc(F.to_date("event_time"), "month")
    known = _first_seen(raw, F.min).groupBy(month.alias("sale_month"), insert_day("mongo_id").alias("known_on"))
    daily = known.agg(F.count(F.lit(1)).alias("sales_count"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    by_month = Window.partitionBy("sale_month")
    to_date = F.sum("revenue").over(by_month.orderBy("known_on")).cast("decimal(20,2)")
    total = F.sum("revenue").over(by_month)
    return daily.select(
        "sale_month",
        "known_on",
        F.datediff("known_on", F.last_day("sale_month")).alias("days_after_close"),
        "sales_count",
        "revenue",
        to_date.alias("revenue_to_date"),
        F.when(total != 0, to_date.cast("double") / total.cast("double")).alias("share"),
    )
