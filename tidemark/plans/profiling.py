"""Profiling jobs over the loaded raw sales: each takes (spark, tables_dir).

The raw rows are those a full load of the folder's ``order_docs`` writes.
Jobs that do not show load ids use the rows without numbering them, which
saves the ordered numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, profile
from tidemark.operators.ids import assign_dense_ids
from tidemark.plans.inputs import SalesInputs
from tidemark.plans.raw_sales_sql import insert_seconds_sql, with_raw
from tidemark.schemas import RAW_COLUMNS, STAGED_COLUMNS


def event_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale time and day of the loaded raw sales, with the row count."""
    return profile.column_bounds(SalesInputs(spark, tables_dir).raw_rows())


def sales_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and bounds of every column of the staged sales."""
    staged = SalesInputs(spark, tables_dir).staged().select(*STAGED_COLUMNS)
    return profile.profile_columns(staged)


def time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct times, first and last time after the 1970 placeholder."""
    return profile.time_profile(SalesInputs(spark, tables_dir).raw_rows())


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per UTC sale day, placeholder rows included, in date order."""
    return profile.daily_counts(SalesInputs(spark, tables_dir).raw_rows())


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per UTC sale day and hour."""
    return profile.hourly_counts(SalesInputs(spark, tables_dir).raw_rows())


def hourly_counts_in_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2020-06-10 00:00:00",
    end: str = "2020-06-11 00:00:00",
) -> DataFrame:
    """Raw rows per sale day and hour with ``start <= event_time < end`` (UTC)."""
    return profile.hourly_counts(SalesInputs(spark, tables_dir).raw_rows(), start, end)


def sentinel_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of distinct ids, categories, brands and revenue of the placeholder-time rows."""
    return profile.cardinality_profile(SalesInputs(spark, tables_dir).raw_rows())


def observed_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sale hours with ISO week and quarter, in time order."""
    return profile.observed_calendar(SalesInputs(spark, tables_dir).raw_rows())


def id_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per id column and number of digits, to spot ids a column cannot hold."""
    return profile.id_length_profile(SalesInputs(spark, tables_dir).raw_rows())


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: sales inserted within an hour, within a day, or later."""
    return profile.late_arrival_profile(SalesInputs(spark, tables_dir).raw_rows())


def category_leaf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each full category path of loaded documents with its stored leaf and count."""
    inputs = SalesInputs(spark, tables_dir)
    return profile.category_leaf_map(ingest.accepted(inputs.parsed()))


def _lines_with_ids(raw: DataFrame, **equals: int) -> DataFrame:
    """The raw rows with the given values and their load ids; only document ids are numbered, not whole rows."""
    ids = assign_dense_ids(raw.select("mongo_id"), "mongo_id")
    return profile.lookup_rows(raw, **equals).join(ids, "mongo_id").select(*RAW_COLUMNS)


def lookup_order_lines(spark: SparkSession, tables_dir: str, order_id: int | None = None) -> DataFrame:
    """All loaded raw rows of one order; by default the order of the first loaded row."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    if order_id is None:
        order_id = raw.agg(F.min_by("order_id", "mongo_id")).first()[0]
    return _lines_with_ids(raw, order_id=order_id)


def lookup_product_lines(spark: SparkSession, tables_dir: str, product_id: int | None = None) -> DataFrame:
    """All loaded raw rows of one product; by default the one on most rows, the smallest id of equals."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    if product_id is None:
        best = raw.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first()
        product_id = best and best.product_id
    return _lines_with_ids(raw, product_id=product_id)


def latest_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently loaded raw rows, by load id, newest first."""
    return profile.latest_rows(SalesInputs(spark, tables_dir).raw_rows(), 5)


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the product dimension, read without a full scan."""
    return profile.preview(SalesInputs(spark, tables_dir).product_dim, 5)


def sorted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product_hash, brand, category_code) of staged sales, database order."""
    return profile.sorted_distinct(SalesInputs(spark, tables_dir).staged(), ["product_hash", "brand", "category_code"])


def distinct_product_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product_id, category_id, category_code, brand) of raw sales, sorted."""
    return profile.sorted_distinct(
        SalesInputs(spark, tables_dir).raw_rows(), ["product_id", "category_id", "category_code", "brand"]
    )


def hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every hour of the extended calendar."""
    inputs = SalesInputs(spark, tables_dir)
    return profile.hour_labels(inputs.staged_calendar(existing=inputs.hour_dim))


# -- the same results stated in DuckDB SQL over order_docs --------------------

EVENT_TIME_BOUNDS_SQL = with_raw("""
SELECT min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       CAST(min(event_time) AS DATE) AS min_date, CAST(max(event_time) AS DATE) AS max_date,
       count(*) AS rows
FROM raw_sales""")

TIME_PROFILE_SQL = with_raw("""
SELECT count(*) AS rows, count(DISTINCT event_time) AS distinct_times,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM raw_sales WHERE event_time > TIMESTAMP '1970-01-01 00:33:40'""")

DAILY_COUNTS_SQL = with_raw("""
SELECT CAST(event_time AS DATE) AS sale_date, count(*) AS n FROM raw_sales GROUP BY 1 ORDER BY 1""")

HOURLY_COUNTS_SQL = with_raw("""
SELECT CAST(event_time AS DATE) AS sale_date, CAST(hour(event_time) AS INTEGER) AS sale_hour, count(*) AS n
FROM raw_sales GROUP BY 1, 2""")

HOURLY_COUNTS_IN_RANGE_SQL = with_raw("""
SELECT CAST(event_time AS DATE) AS sale_date, CAST(hour(event_time) AS INTEGER) AS sale_hour, count(*) AS n
FROM raw_sales
WHERE event_time >= TIMESTAMP '2020-06-10 00:00:00' AND event_time < TIMESTAMP '2020-06-11 00:00:00'
GROUP BY 1, 2""")

SENTINEL_CARDINALITY_PROFILE_SQL = with_raw("""
SELECT count(*) AS total, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
       count(DISTINCT category_id) AS category_ids, count(DISTINCT category_code) AS category_codes,
       count(DISTINCT brand) AS brands, count(DISTINCT user_id) AS users,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_sales
FROM raw_sales WHERE event_time = TIMESTAMP '1970-01-01 00:33:40'""")

OBSERVED_CALENDAR_SQL = with_raw("""
SELECT DISTINCT CAST(event_time AS DATE) AS full_date, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day,
       CAST(hour(event_time) AS INTEGER) AS hour, CAST(weekofyear(event_time) AS INTEGER) AS week,
       CAST(quarter(event_time) AS INTEGER) AS quarter
FROM raw_sales ORDER BY year, month, day, hour""")

ID_LENGTH_PROFILE_SQL = with_raw("""
SELECT column_name, CAST(length(ltrim(CAST(v AS VARCHAR), '-')) AS INTEGER) AS id_length, count(*) AS n
FROM (SELECT 'order_id' AS column_name, order_id AS v FROM raw_sales
      UNION ALL SELECT 'product_id', product_id FROM raw_sales
      UNION ALL SELECT 'category_id', category_id FROM raw_sales
      UNION ALL SELECT 'user_id', user_id FROM raw_sales)
WHERE v IS NOT NULL GROUP BY 1, 2""")

LATE_ARRIVAL_PROFILE_SQL = with_raw(f"""
SELECT sale_date, count(*) AS rows,
       count(*) FILTER (WHERE lag < 3600) AS within_hour,
       count(*) FILTER (WHERE lag >= 3600 AND lag < 86400) AS within_day,
       count(*) FILTER (WHERE lag >= 86400) AS later,
       max(lag) AS max_lag_seconds
FROM (SELECT CAST(event_time AS DATE) AS sale_date,
             {insert_seconds_sql('mongo_id')} - CAST(epoch(event_time) AS BIGINT) AS lag
      FROM raw_sales WHERE event_time > TIMESTAMP '2020-01-01 00:00:00')
GROUP BY 1""")

CATEGORY_LEAF_MAP_SQL = with_raw("""
SELECT category_code AS category_path, regexp_extract(category_code, '[^.]*$') AS leaf,
       CAST(length(regexp_extract(category_code, '[^.]*$')) AS INTEGER) AS leaf_length, count(*) AS n
FROM outcomes WHERE reason IS NULL GROUP BY category_code""")

DISTINCT_PRODUCT_VARIANTS_SQL = with_raw("""
SELECT DISTINCT product_id, category_id, category_code, brand FROM raw_sales
ORDER BY product_id NULLS LAST, category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST""")

LATEST_LOADED_ROWS_SQL = with_raw("""
SELECT row_number() OVER (ORDER BY mongo_id) AS id, mongo_id, order_id, product_id, category_id, category_code,
       brand, user_id, price, event_time, product_hash
FROM raw_sales ORDER BY id DESC LIMIT 5""")

SALES_COLUMN_PROFILE_SQL = with_raw(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM staged_sales"""
        for c in STAGED_COLUMNS
    )
)
