"""Ingest operators: validation, quarantine and normalization to raw sale rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import product_key
from tidemark.functions.parsing import category_leaf
from tidemark.operators.ids import assign_dense_ids
from tidemark.schemas import RAW_COLUMNS

# Reject reasons, in the order the checks run; the first failure is reported.
REJECT_REASONS = ("bad_product_id", "null_category_code", "bad_price", "bad_event_time")
# Reason reported for documents that lack one of the eight sale keys.
MISSING_FIELDS_REASON = "missing_fields"


def reject_reason() -> Column:
    """Why a complete parsed document cannot be loaded, or null when it can.

    Nulls in order_id, category_id, brand or user_id are loaded as they are;
    only values the destination cannot hold are refused.
    """
    product_id = F.col("product_id")
    return (
        F.when(product_id.isNull() | (product_id < 0), F.lit("bad_product_id"))
        .when(F.col("category_code").isNull(), F.lit("null_category_code"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("sold_at").isNull(), F.lit("bad_event_time"))
    )


def document_outcome() -> Column:
    """``missing_fields``, a reject reason, or null for a loadable document."""
    return F.when(~F.col("has_all_fields"), F.lit(MISSING_FIELDS_REASON)).otherwise(reject_reason())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Complete documents the sales tables cannot hold, with one reason each.

    ``parsed`` must come from ``parse_documents(..., keep_doc=True)``.
    Incomplete documents are skipped, not quarantined.
    """
    return (
        parsed.where(F.col("has_all_fields"))
        .select("_id", "doc", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Complete documents that pass every check."""
    return parsed.where(F.col("has_all_fields") & reject_reason().isNull())


def normalize_sales(parsed: DataFrame) -> DataFrame:
    """Typed raw sale rows without load ids, from accepted parsed documents.

    category_code keeps only the last level of its path, price is rounded to
    two places, event_time is the UTC instant and product_hash is the text
    product key.
    """
    return accepted(parsed).select(
        F.col("_id").alias("mongo_id"),
        "order_id",
        "product_id",
        "category_id",
        category_leaf("category_code").alias("category_code"),
        "brand",
        "user_id",
        "price",
        F.col("sold_at").alias("event_time"),
        product_key("product_id").alias("product_hash"),
    )


def raw_sales_rows(parsed: DataFrame, first_id: int = 1) -> DataFrame:
    """Accepted documents as raw sale rows with dense ids in ``_id`` order.

    Ids run from ``first_id`` upwards without gaps.
    """
    rows = normalize_sales(parsed)
    numbered = assign_dense_ids(rows, order_by="mongo_id", first_id=first_id)
    return numbered.select(*RAW_COLUMNS)
