"""DuckDB SQL for the raw and staged sales, the base of the SQL restatements.

These statements restate, in plain SQL over the ``order_docs`` table, what
the ingest computes, so a second engine can check the Spark jobs. Each
``*_SQL`` constant elsewhere starts with :data:`RAW_SALES_CTE`.
"""

from __future__ import annotations

from tidemark.functions.keys import PRODUCT_KEY_SYMBOLS
from tidemark.schemas import SALE_FIELDS

_FIELDS = ", ".join(f"'{f}'" for f in SALE_FIELDS)

# The text product key of an integer column, in DuckDB SQL.
def product_key_sql(col: str) -> str:
    digits = f"CASE WHEN length(CAST({col} AS VARCHAR)) % 2 = 1 THEN '0' || CAST({col} AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
    return (
        f"CASE WHEN {col} >= 0 THEN array_to_string(list_transform(range(0, length({digits}) // 2), "
        f"lambda i: substr('{PRODUCT_KEY_SYMBOLS}', CAST(substr({digits}, 2 * i + 1, 2) AS INTEGER) + 1, 1)), '') END"
    )


def insert_seconds_sql(col: str) -> str:
    """Epoch seconds in the first eight hex digits of a document id."""
    return f"CAST(('0x' || substr({col}, 1, 8)) AS BIGINT)"


RAW_SALES_CTE = f"""
docs AS (SELECT _id, any_value(doc) AS doc FROM order_docs GROUP BY _id),
parsed AS (
  SELECT _id, doc, json_keys(doc) AS keys,
         TRY_CAST(json_extract_string(doc, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(doc, '$.product_id') AS BIGINT) AS product_id,
         TRY_CAST(json_extract_string(doc, '$.category_id') AS BIGINT) AS category_id,
         json_extract_string(doc, '$.category_code') AS category_code,
         json_extract_string(doc, '$.brand') AS brand,
         TRY_CAST(json_extract_string(doc, '$.user_id') AS BIGINT) AS user_id,
         json_extract_string(doc, '$.price') AS price_text,
         json_extract_string(doc, '$.event_time') AS event_time_text
  FROM docs),
checked AS (
  SELECT *,
    list_has_all(keys, [{_FIELDS}]) AS has_all_fields,
    TRY_CAST(TRY_CAST(TRY_CAST(price_text AS DOUBLE) AS VARCHAR) AS DECIMAL(10,2)) AS price,
    CASE WHEN regexp_full_match(event_time_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} UTC')
         THEN try_strptime(event_time_text, '%Y-%m-%d %H:%M:%S UTC') END AS parsed_time
  FROM parsed),
outcomes AS (
  SELECT *,
    CASE WHEN NOT has_all_fields THEN 'missing_fields'
         WHEN product_id IS NULL OR product_id < 0 THEN 'bad_product_id'
         WHEN category_code IS NULL THEN 'null_category_code'
         WHEN price IS NULL THEN 'bad_price'
         WHEN parsed_time IS NULL OR year(parsed_time) >= 2148 THEN 'bad_event_time' END AS reason
  FROM checked),
raw_sales AS (
  SELECT _id AS mongo_id, order_id, product_id, category_id,
         regexp_extract(category_code, '[^.]*$') AS category_code,
         brand, user_id, price, parsed_time AS event_time,
         {product_key_sql('product_id')} AS product_hash
  FROM outcomes WHERE reason IS NULL),
staged_sales AS (
  SELECT DISTINCT event_time, order_id, product_id, category_id, category_code, brand, user_id, price, product_hash,
         CAST(strftime(event_time, '%Y%m%d%H') AS INTEGER) AS date_key
  FROM raw_sales WHERE event_time > TIMESTAMP '2020-01-01 00:00:00')
"""


def with_raw(select: str) -> str:
    """A full statement: the raw-sales CTE followed by ``select``."""
    return "WITH " + RAW_SALES_CTE.strip() + "\n" + select.strip()
