"""Data quality jobs: repeated sales, conflicting attributes, constraint and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import dependencies, quality, spellings, staging
from tidemark.plans import jobs
from tidemark.plans.inputs import SalesInputs, is_new
from tidemark.plans.raw_sales_sql import with_raw

EIGHT_FIELDS = list(schemas.SALE_FIELDS)


def dup_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales repeated more than twice across all eight business fields."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, EIGHT_FIELDS, 2)


def dup_order_product_category_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, product, category, user) combinations seen more than twice."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["order_id", "product_id", "category_id", "user_id"], 2)


def dup_order_product_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, product, user) combinations seen more than twice."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["order_id", "product_id", "user_id"], 2)


def dup_order_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, product) pairs seen more than twice."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["order_id", "product_id"], 2)


def dup_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(product, category) pairs seen more than twice."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["product_id", "category_id"], 2)


def dup_order_product_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to fifty repeated (order, product) pairs with their full counts."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["order_id", "product_id"], 1).limit(50)


def busy_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with more than four loaded raw lines."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_groups(raw, ["order_id"], 4)


def duplicate_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully repeated sales with their count and their times joined by commas."""
    raw = SalesInputs(spark, tables_dir).raw_rows()
    return quality.duplicate_details(raw, EIGHT_FIELDS)


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products seen under more than one category id (null is a value)."""
    return quality.dependency_violations(SalesInputs(spark, tables_dir).raw_rows(), "product_id", "category_id")


def product_brand_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products seen with more than one exact brand text (null is a value)."""
    return quality.dependency_violations(SalesInputs(spark, tables_dir).raw_rows(), "product_id", "brand")


def product_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold at more than one stored price (null is a value)."""
    return quality.dependency_violations(SalesInputs(spark, tables_dir).raw_rows(), "product_id", "price")


def raw_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded raw sales against the declared primary key and length limits."""
    raw = SalesInputs(spark, tables_dir).raw_sales
    return quality.constraint_violations(raw, "id", schemas.RAW_LENGTH_LIMITS)


def dim_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted product dimension and extended calendar against their declared rules."""
    inputs = SalesInputs(spark, tables_dir).store_rows()
    products = quality.constraint_violations(
        inputs.upserted_products(), "id", schemas.DIM_PRODUCT_LENGTH_LIMITS, prefix=(("table_name", schemas.DIM_PRODUCTS),)
    )
    calendar = quality.constraint_violations(
        inputs.staged_calendar(existing=inputs.hour_dim),
        "date_key",
        (),
        prefix=(("table_name", schemas.DIM_DATE),),
        not_null=("full_date",),
    )
    return products.unionByName(calendar)


def fact_foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact cells whose hour or product is missing from the given dimensions."""
    inputs = SalesInputs(spark, tables_dir)
    return quality.foreign_key_violations(inputs.fact_cells(), inputs.hour_dim, inputs.product_dim)


def product_dim_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the next upsert adds to or changes in the given product dimension."""
    inputs = SalesInputs(spark, tables_dir)
    return quality.dimension_drift(inputs.product_dim, inputs.latest_products())


def new_products_in_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold above the mark that the product dimension does not know yet."""
    inputs = SalesInputs(spark, tables_dir)
    mark = inputs.mark()
    new_sales = staging.after_floor(inputs.raw_rows().where(is_new(mark)))
    # Counted first, so a best seller is one row a task when it meets the dimension.
    sold = new_sales.groupBy("product_hash").agg(F.min("event_time").alias("first_seen"), F.count(F.lit(1)).alias("lines"))
    return sold.join(inputs.product_dim.select(F.col("id").alias("product_hash")), "product_hash", "left_anti")


def cross_run_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales above the mark that repeat a sale already loaded at or below it."""
    inputs = SalesInputs(spark, tables_dir)
    return quality.cross_run_copies(inputs.raw_rows(), inputs.mark())


def order_line_collapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, raw lines that deduplication merges into one staged line."""
    return quality.order_line_collapses(SalesInputs(spark, tables_dir).raw_rows())


def redelivered_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids exported more than once, with copies and distinct texts."""
    return quality.redelivered_docs(SalesInputs(spark, tables_dir).order_docs)


# -- the same results stated in DuckDB SQL over order_docs --------------------

_EIGHT = "order_id, product_id, category_id, category_code, brand, user_id, price, event_time"


def _groups_sql(keys: str, more_than: int) -> str:
    return with_raw(f"SELECT {keys}, count(*) AS n FROM raw_sales GROUP BY ALL HAVING count(*) > {more_than}")


def _conflicts_sql(col: str) -> str:
    return with_raw(
        f"SELECT product_id, count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS n_values "
        f"FROM raw_sales GROUP BY product_id "
        f"HAVING count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) > 1"
    )


DUP_ALL_FIELDS_SQL = _groups_sql(_EIGHT, 2)
DUP_ORDER_PRODUCT_CATEGORY_USER_SQL = _groups_sql("order_id, product_id, category_id, user_id", 2)
DUP_ORDER_PRODUCT_USER_SQL = _groups_sql("order_id, product_id, user_id", 2)
DUP_ORDER_PRODUCT_SQL = _groups_sql("order_id, product_id", 2)
DUP_PRODUCT_CATEGORY_SQL = _groups_sql("product_id, category_id", 2)
BUSY_ORDERS_SQL = _groups_sql("order_id", 4)
PRODUCT_CATEGORY_CONFLICTS_SQL = _conflicts_sql("category_id")
PRODUCT_BRAND_CONFLICTS_SQL = _conflicts_sql("brand")
PRODUCT_PRICE_CONFLICTS_SQL = _conflicts_sql("price")

DUPLICATE_DETAILS_SQL = with_raw(f"""
SELECT {_EIGHT}, count(*) AS n, string_agg(strftime(event_time, '%Y-%m-%d %H:%M:%S'), ',') AS event_times
FROM raw_sales GROUP BY ALL HAVING count(*) > 1""")

REDELIVERED_DOCS_SQL = """
SELECT _id, count(*) AS copies, count(DISTINCT doc) AS distinct_docs
FROM order_docs GROUP BY _id HAVING count(*) > 1"""

ORDER_LINE_COLLAPSES_SQL = with_raw("""
SELECT order_id, sum(c) AS raw_lines, count(*) AS staged_lines, sum(c) - count(*) AS collapsed
FROM (SELECT order_id, count(*) AS c FROM raw_sales
      WHERE event_time > TIMESTAMP '2020-01-01 00:00:00'
      GROUP BY event_time, order_id, product_id, category_id, category_code, brand, user_id, price, product_hash)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING max(c) > 1""")

NEW_PRODUCTS_IN_RUN_SQL = with_raw("""
SELECT product_hash, min(event_time) AS first_seen, count(*) AS lines
FROM raw_sales
WHERE mongo_id > (SELECT key_value FROM load_state WHERE table_name = 'raw_sales' AND key_name = 'last_processed_id')
  AND event_time > TIMESTAMP '2020-01-01 00:00:00'
  AND product_hash NOT IN (SELECT id FROM product_dim)
GROUP BY product_hash""")


def key_and_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the facts, the load state and the surrogate-key products that break a declared key, range or length."""
    inputs = SalesInputs(spark, tables_dir).store_rows()
    facts, state, products = jobs.write_hourly_fact(inputs), inputs.load_state, jobs.write_product_keys(inputs)
    limit = schemas.PRICE_LIMIT
    rows = [
        ("fact_sales", "primary_key", "id", quality.key_violations(facts, ["id"])),
        ("fact_sales", "numeric_10_2", "price", quality.count_where(facts, F.abs("price") >= limit)),
        ("meta_table", "primary_key", "table_name,key_name", quality.key_violations(state, ["table_name", "key_name"])),
        ("product_keys", "primary_key", "id", quality.key_violations(products, ["id"])),
        ("product_keys", "not_null", "product_id", quality.count_where(products, F.col("product_id").isNull())),
        ("product_keys", "unique", "product_id,category_id", quality.key_violations(products, ["product_id", "category_id"], nulls_allowed=True)),
        ("product_keys", "max_length_255", "category_code", quality.count_where(products, F.char_length("category_code") > 255)),
        ("product_keys", "max_length_255", "brand", quality.count_where(products, F.char_length("brand") > 255)),
    ]
    return spark.createDataFrame(rows, "table_name string, rule string, column_name string, violations long")


def product_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every brand and category each product was sold under, and which of them the dimension keeps."""
    inputs = SalesInputs(spark, tables_dir)
    return quality.attribute_history(inputs.staged(), inputs.latest_products())


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the staged sales that determine others but for one row in a hundred."""
    columns = ["order_id", "product_id", "category_id", "category_code", "brand", "user_id", "price", "event_time"]
    return dependencies.column_dependencies(SalesInputs(spark, tables_dir).staged().select(*columns))


def name_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands and categories of the staged sales in several spellings, with the spelling to keep."""
    names = F.explode(F.create_map(F.lit("brand"), F.col("brand"), F.lit("category_code"), F.col("category_code"))).alias("column_name", "value")
    values = SalesInputs(spark, tables_dir).staged().select(names).where("value IS NOT NULL")
    return spellings.spelling_groups(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines")))
