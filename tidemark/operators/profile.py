"""Profiling operators over raw sale rows: time bounds, counts, layouts, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import iso_week, join_text
from tidemark.functions.keys import insert_day, insert_seconds
from tidemark.functions.parsing import category_leaf
from tidemark.schemas import DATE_FLOOR, PLACEHOLDER_TIME

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def _ts(text: str):
    return F.to_timestamp(F.lit(text))


def column_bounds(raw: DataFrame) -> DataFrame:
    """First and last sale time and day, with the row count (nulls when empty)."""
    return raw.agg(
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.to_date(F.min("event_time")).alias("min_date"),
        F.to_date(F.max("event_time")).alias("max_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, exact distinct values, least and greatest value as text.

    All columns are measured in one pass. Texts compare by code point,
    everything else by value. An empty table has no bounds.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        measures += [
            F.count(c).alias(f"filled_{i}"),
            F.count_distinct(c).alias(f"distinct_{i}"),
            F.min(c).cast("string").alias(f"min_{i}"),
            F.max(c).cast("string").alias(f"max_{i}"),
        ]
    columns = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"),
            F.col(f"distinct_{i}").alias("distinct_values"),
            F.col(f"min_{i}").alias("min_value"),
            F.col(f"max_{i}").alias("max_value"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*measures).select(F.inline(F.array(*columns)))


def time_profile(raw: DataFrame, after: str = PLACEHOLDER_TIME) -> DataFrame:
    """Rows, distinct sale times, first and last time strictly after ``after``."""
    return raw.where(F.col("event_time") > _ts(after)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_time").alias("distinct_times"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def daily_counts(raw: DataFrame) -> DataFrame:
    """Rows per UTC day of the sale time, in date order."""
    return raw.groupBy(F.to_date("event_time").alias("sale_date")).agg(F.count(F.lit(1)).alias("n")).orderBy("sale_date")


def hourly_counts(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows per UTC day and hour, optionally within the half-open range [start, end)."""
    rows = raw
    if start is not None:
        rows = rows.where(F.col("event_time") >= _ts(start))
    if end is not None:
        rows = rows.where(F.col("event_time") < _ts(end))
    return rows.groupBy(
        F.to_date("event_time").alias("sale_date"), F.hour("event_time").alias("sale_hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def cardinality_profile(raw: DataFrame, at: str = PLACEHOLDER_TIME) -> DataFrame:
    """Row count, six exact distinct counts and revenue of rows at one sale time."""
    rows = raw.where(F.col("event_time") == _ts(at))
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category_id").alias("category_ids"),
        F.count_distinct("category_code").alias("category_codes"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("user_id").alias("users"),
        F.sum("price").cast("decimal(20,2)").alias("total_sales"),
    )


def observed_calendar(raw: DataFrame) -> DataFrame:
    """Distinct sale hours with ISO week and quarter, in time order."""
    t = F.col("event_time")
    hours = raw.select(
        F.to_date(t).alias("full_date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        iso_week(t).alias("week"),
        F.quarter(t).alias("quarter"),
    ).distinct()
    return hours.orderBy("year", "month", "day", "hour")


def id_length_profile(raw: DataFrame, columns: tuple[str, ...] = ("order_id", "product_id", "category_id", "user_id")) -> DataFrame:
    """Rows per (column, number of decimal digits) of the integer ids, nulls left out."""
    lengths = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(F.regexp_replace(F.col(c).cast("string"), "^-", "")).alias("id_length"))
            for c in columns
        ]
    )
    exploded = raw.select(F.inline(lengths)).where(F.col("id_length").isNotNull())
    return exploded.groupBy("column_name", "id_length").agg(F.count(F.lit(1)).alias("n"))


def late_arrival_profile(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Per sale day: rows arriving within an hour, within a day, or later.

    The insert time is read from the document id; a negative lag counts as
    within the hour.
    """
    lag = insert_seconds("mongo_id") - F.unix_seconds("event_time")
    rows = raw.where(F.col("event_time") > _ts(floor)).select(F.to_date("event_time").alias("sale_date"), lag.alias("lag"))
    return rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") < HOUR_SECONDS).alias("within_hour"),
        F.count_if((F.col("lag") >= HOUR_SECONDS) & (F.col("lag") < DAY_SECONDS)).alias("within_day"),
        F.count_if(F.col("lag") >= DAY_SECONDS).alias("later"),
        F.max("lag").alias("max_lag_seconds"),
    )


def partition_layout(raw: DataFrame) -> DataFrame:
    """Rows per (load day, sale day): the folders the raw table is stored in."""
    return raw.groupBy(
        insert_day("mongo_id").alias("load_day"), F.to_date("event_time").alias("sale_day")
    ).agg(F.count(F.lit(1)).alias("n"))


def category_leaf_map(accepted_docs: DataFrame) -> DataFrame:
    """Full category paths of loaded documents with the leaf kept for each."""
    return accepted_docs.groupBy(F.col("category_code").alias("category_path")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        "category_path",
        category_leaf("category_path").alias("leaf"),
        F.char_length(category_leaf("category_path")).cast("int").alias("leaf_length"),
        "n",
    )


def lookup_rows(df: DataFrame, **equals) -> DataFrame:
    """Rows equal to every given value; a null column never matches."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def latest_rows(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` raw rows loaded last, newest first, with their load ids.

    Load ids count from 1 in document id order, so the ids of the last rows
    follow from the number of rows; the others need none.
    """
    newest = raw.drop("id").orderBy(F.desc("mongo_id")).limit(k)
    place = F.row_number().over(Window.orderBy(F.desc("mongo_id")))
    last_id = raw.agg(F.count(F.lit(1))).scalar()
    return newest.select((last_id - place + 1).cast("long").alias("id"), *newest.columns).orderBy(F.desc("id"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of a table, reading only as much as needed."""
    return df.limit(n)


def sorted_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations sorted ascending with nulls last, strings by code point."""
    return df.select(*columns).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def hour_labels(calendar: DataFrame) -> DataFrame:
    """Display labels of each calendar hour: day text, two-digit hour and both joined."""
    day_label = F.date_format("full_date", "yyyyMMdd")
    hour_label = F.lpad(F.col("hour").cast("string"), 2, "0")
    return calendar.select(
        "date_key",
        day_label.alias("day_label"),
        hour_label.alias("hour_label"),
        join_text(day_label, hour_label).alias("key_text"),
    )
