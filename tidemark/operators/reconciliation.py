"""Accounting for every delivered document on its way into the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import insert_day
from tidemark.operators import ingest, staging
from tidemark.schemas import DATE_FLOOR, STAGED_COLUMNS
from tidemark.sources.documents import parse_documents

COUNTS = ["received", "distinct", "incomplete", "rejected", "before_floor", "sales"]


def reconcile_documents(docs: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """What became of the rows of the collection, per UTC day of insertion.

    Every received row is redelivered (beyond the first of its ``_id``),
    incomplete, rejected, not after the floor, a copy of a sale with a smaller
    document id, or a sale. ``revenue`` is the price total of the sales.
    """
    day = insert_day("_id").alias("insert_day")
    received = docs.groupBy(day).agg(F.count(F.lit(1)).alias("received"))

    parsed = parse_documents(docs)
    outcome = parsed.select(day, ingest.document_outcome().alias("reason"), F.col("sold_at").alias("sold"))
    loadable = F.col("reason").isNull()
    outcomes = outcome.groupBy("insert_day").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("reason") == ingest.MISSING_FIELDS_REASON).alias("incomplete"),
        F.count_if(F.col("reason").isin(*ingest.REJECT_REASONS)).alias("rejected"),
        F.count_if(loadable & (F.col("sold") <= F.to_timestamp(F.lit(floor)))).alias("before_floor"),
    )

    # Copies agree in all staged values; the smallest document id is the sale.
    raw = staging.after_floor(ingest.normalize_sales(parsed), floor)
    firsts = staging.staged_columns(raw, "mongo_id").groupBy(*STAGED_COLUMNS).agg(F.min("mongo_id").alias("_id"))
    sales = firsts.groupBy(day).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))

    parts = received.unionByName(outcomes, allowMissingColumns=True).unionByName(sales, allowMissingColumns=True)
    days = parts.groupBy("insert_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    return days.select(
        "insert_day",
        "received",
        (F.col("received") - F.col("distinct")).alias("redelivered"),
        "incomplete",
        "rejected",
        "before_floor",
        F.expr("distinct - incomplete - rejected - before_floor - sales").alias("copies"),
        "sales",
        "revenue",
    )
