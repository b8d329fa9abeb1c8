"""Table schemas, table names and the constants the load depends on."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business fields every sale document must contain to be loaded.
SALE_FIELDS = (
    "order_id",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "user_id",
    "price",
    "event_time",
)

# Sales at or before this instant (UTC) are kept in raw but never staged.
DATE_FLOOR = "2020-01-01 00:00:00"

# Placeholder sale time written by the source system when it had no time.
PLACEHOLDER_TIME = "1970-01-01 00:33:40"

# The integer hour key yyyyMMddHH overflows a 32-bit integer from this year.
FIRST_UNSUPPORTED_YEAR = 2148

# Load state: which table the mark belongs to and under which key it is kept.
MARK_TABLE = "raw_sales"
MARK_KEY = "last_processed_id"

# Destination table names.
RAW = "raw_sales"
STAGING = "non_duplicate_sales"
DIM_PRODUCTS = "dim_products"
DIM_DATE = "dim_date"
FACT = "fact_sales"
META = "meta_table"
QUARANTINE = "quarantine"
# The older product dimension keyed by a surrogate id.
PRODUCT_KEYS_TABLE = "product_keys"

# Newest sale of each product (by document id), kept so the product upsert
# never has to scan all raw sales.
PRODUCT_LATEST = "product_latest"

# Every description a product was sold under, with the period it held.
PRODUCT_VERSIONS = "product_versions"

# Subtotals of sales by month, category and brand, with sketches of their customers.
SALES_CUBE = "sales_cube"

# Which version of each small table the last daily run started from, to take the run back.
RUN_START = "run_start"

DESTINATION_TABLES = (RAW, STAGING, DIM_PRODUCTS, DIM_DATE, FACT, META, QUARANTINE, PRODUCT_LATEST, RUN_START)

ORDER_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("doc", T.StringType(), False),
    ]
)

RAW_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("mongo_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("product_hash", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SALES.fields)

# Partition columns of the stored raw table: the insert day of the document
# and the sale day, so loads and late-sale refreshes prune to a few folders.
RAW_PARTITIONS = ("load_day", "sale_day")

STAGED_SALES = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("product_hash", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
    ]
)
STAGED_COLUMNS = tuple(f.name for f in STAGED_SALES.fields)

PRODUCT_DIM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

HOUR_DIM = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)
HOUR_DIM_COLUMNS = tuple(f.name for f in HOUR_DIM.fields)

FACT_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_hash", T.StringType()),
        T.StructField("sales_count", T.IntegerType()),
        T.StructField("price", T.DecimalType(20, 2)),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SALES.fields)

# Facts are stored by day so a refresh rewrites only the days it touches.
FACT_PARTITIONS = ("day_key",)

LOAD_STATE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
    ]
)

RUN_START_ROWS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

QUARANTINE_ROWS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

PRODUCT_LATEST_ROWS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("mongo_id", T.StringType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

PRODUCT_VERSION_ROWS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("sales_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
    ]
)

SALES_CUBE_ROWS = T.StructType(
    [
        T.StructField("by_month", T.BooleanType()),
        T.StructField("by_category", T.BooleanType()),
        T.StructField("by_brand", T.BooleanType()),
        T.StructField("month", T.DateType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("sales_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("customers", T.BinaryType()),
    ]
)

PRODUCT_KEYS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

# Declared column length limits of the destination tables (characters).
RAW_LENGTH_LIMITS = (("mongo_id", 50), ("product_hash", 50), ("category_code", 1000), ("brand", 500))
DIM_PRODUCT_LENGTH_LIMITS = (("id", 50), ("category_code", 255), ("brand", 255))

# Amounts of numeric(10,2) stay below this in absolute value.
PRICE_LIMIT = 100_000_000
