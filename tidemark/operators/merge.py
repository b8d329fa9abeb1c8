"""Upserts expressed as joins: Parquet tables have no MERGE, so each merge is
a function from (target, source) to the new target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ids import assign_dense_ids
from tidemark.schemas import FACT_COLUMNS, LOAD_STATE, MARK_KEY, MARK_TABLE


def upsert_product_dim(dim: DataFrame, products: DataFrame) -> DataFrame:
    """Type-1 upsert on ``id``: source rows replace matching rows, nulls included.

    ``products`` holds one row per id (see ``latest_product_attributes``).
    Unmatched target rows are kept as they are. Keys compare exactly.
    """
    source = products.select("id", "category_code", "brand")
    kept = dim.join(source.select("id"), "id", "left_anti")
    return kept.select("id", "category_code", "brand").unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target`` (insert, existing rows win)."""
    return source.join(target.select(*keys), keys, "left_anti").select(*target.columns)


def merge_fact_cells(fact: DataFrame, cells: DataFrame) -> DataFrame:
    """Upsert recomputed cells into the fact table on (date_key, product_hash).

    A matched cell keeps its id and takes both measures from the source
    (replaced, never added). Unmatched target cells are unchanged. New cells
    get dense ids above the target's largest id, in (date_key, product_hash)
    order. Returns the whole merged table.
    """
    keys = ["date_key", "product_hash"]
    src = cells.select(*keys, "sales_count", "price")
    untouched = fact.join(src.select(*keys), keys, "left_anti").select(*FACT_COLUMNS)
    matched = fact.select("id", *keys).join(src, keys, "inner").select(*FACT_COLUMNS)
    fresh = src.join(fact.select(*keys), keys, "left_anti")
    top = fact.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = assign_dense_ids(fresh, keys, first_id=int(top) + 1).select(*FACT_COLUMNS)
    return untouched.unionByName(matched).unionByName(numbered)


def upsert_state(state: DataFrame, value: str | None, table_name: str = MARK_TABLE, key_name: str = MARK_KEY) -> DataFrame:
    """Set one state value, inserting the row when absent; other rows unchanged.

    A null value leaves the state as it is.
    """
    if value is None:
        return state
    spark = state.sparkSession
    row = spark.createDataFrame([(table_name, key_name, value)], LOAD_STATE)
    same = (F.col("table_name") == table_name) & (F.col("key_name") == key_name)
    return state.where(~same).select(*LOAD_STATE.fieldNames()).unionByName(row)


def upsert_by_natural_key(dim: DataFrame, source: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Upsert on a natural key, keeping surrogate ``id`` values.

    Matched target rows take the source attributes, nulls included;
    unmatched source rows get dense ids above the target's maximum (ordered
    by the key). A null key never matches, as in SQL.
    """
    src = source.select(*keys, *attrs)
    on = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    untouched = dim.alias("t").join(src.alias("s"), on, "left_anti")
    matched = dim.alias("t").join(src.alias("s"), on, "inner").select(
        F.col("t.id").alias("id"), *[F.col(f"t.{k}").alias(k) for k in keys], *[F.col(f"s.{a}").alias(a) for a in attrs]
    )
    fresh = src.alias("s").join(dim.alias("t"), on, "left_anti")
    top = dim.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = assign_dense_ids(fresh, keys, first_id=int(top) + 1)
    cols = ["id", *keys, *attrs]
    return untouched.select(*cols).unionByName(matched.select(*cols)).unionByName(numbered.select(*cols))
