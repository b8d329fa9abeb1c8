"""Staging and fact-grain aggregation of raw sale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import hour_key
from tidemark.schemas import DATE_FLOOR, STAGED_COLUMNS


def after_floor(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Raw rows whose sale time is strictly after the floor (UTC).

    The 1970 placeholder and a sale exactly at the floor drop out.
    """
    return raw.where(F.col("event_time") > F.to_timestamp(F.lit(floor)))


def staged_columns(raw: DataFrame, *more: str) -> DataFrame:
    """The ten staged values of each raw row, and ``more`` of its columns; copies are not yet removed."""
    return raw.select(
        "event_time",
        "order_id",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "user_id",
        "price",
        "product_hash",
        hour_key("event_time").alias("date_key"),
        *more,
    )


def stage_distinct_sales(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Distinct sales after the floor, with the integer hour key.

    Load ids and document ids are ignored, so a sale inserted twice, or two
    identical lines of one order (there is no quantity field), give one row.
    Nulls compare equal. One shuffle on all ten columns; partial
    deduplication happens before it.
    """
    return staged_columns(after_floor(raw, floor)).distinct().select(*STAGED_COLUMNS)


def hourly_product_sales(staged: DataFrame) -> DataFrame:
    """Sales count and exact revenue per (date_key, product_hash) cell.

    Partial aggregation runs before the shuffle, so a best-selling product
    spread over many hours costs one row per hour per task.
    """
    return staged.groupBy("date_key", "product_hash").agg(
        F.count(F.lit(1)).cast("int").alias("sales_count"),
        F.sum("price").cast("decimal(20,2)").alias("price"),
    )


def newest_sales(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Per product_hash, the document id, category_code and brand of its newest sale after the floor."""
    return (
        after_floor(raw, floor)
        .groupBy("product_hash")
        .agg(F.max_by(F.struct("mongo_id", "category_code", "brand"), "mongo_id").alias("s"))
        .select(F.col("product_hash").alias("id"), "s.mongo_id", "s.category_code", "s.brand")
    )


def merge_newest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Combine two newest-sale tables; per product the greater document id wins."""
    both = stored.select("id", "mongo_id", "category_code", "brand").unionByName(fresh)
    return both.groupBy("id").agg(F.max_by(F.struct("mongo_id", "category_code", "brand"), "mongo_id").alias("s")).select(
        "id", "s.mongo_id", "s.category_code", "s.brand"
    )


def latest_product_attributes(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """One row per product_hash with the category_code and brand of its newest sale.

    Among raw rows after the floor, the row with the greatest ``mongo_id``
    wins, which does not depend on how the documents were split into loads.
    ``max_by`` is aggregated partially, so a product on a tenth of all lines
    costs one row per task before the shuffle.
    """
    return (
        after_floor(raw, floor)
        .groupBy("product_hash")
        .agg(F.max_by(F.struct("category_code", "brand"), "mongo_id").alias("attrs"))
        .select(
            F.col("product_hash").alias("id"),
            F.col("attrs.category_code").alias("category_code"),
            F.col("attrs.brand").alias("brand"),
        )
    )
