"""Purchases of a customer grouped into sessions by the pauses between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def time_slot(time: Column | str, pause: int = PAUSE_SECONDS) -> Column:
    """Number of the slot, as long as the pause, that a time falls in."""
    return F.floor(F.unix_seconds(time) / F.lit(pause))


def customer_sessions(sales: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session: sales of a customer with less than ``pause`` seconds between successive ones.

    Sales of a customer in one slot always share a session, so only the slots
    are put in order, not the sales. Their number depends on the calendar,
    however much one customer buys. Sales without a customer are left out.
    """
    sales = sales.where(F.col("user_id").isNotNull()).withColumn("slot", time_slot("event_time", pause))
    slots = sales.groupBy("user_id", "slot").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    since = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    slots = slots.withColumn("opens", F.when(F.coalesce(since, F.lit(pause)) >= pause, F.col("first")))
    slots = slots.select("user_id", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    return sales.join(slots, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
    )
