"""Raw sales stored a second time, arranged by order, so that an order is found in a small part of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.session import checkpoint_root

# A part holds at most a hundredth of all lines, or this many if that is more.
LEAST_PART_LINES = 1000


def write_order_index(raw: DataFrame, path: str) -> DataFrame:
    """Store ``raw`` under the new folder ``path`` in parts by ranges of ``order_id``; returns the list of parts.

    No order is split. A part exceeds a hundredth of all lines only where a
    single order does. Lines without an order form a part of their own.
    The list of parts is written last, so an index without it is incomplete.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    sizes = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    sizes = sizes.repartitionByRange("order_id").checkpoint(eager=True).withColumn("task", F.spark_partition_id())
    # Lines of all smaller orders: those of earlier ranges, and those before it in its own.
    tasks = sizes.groupBy("task").agg(F.sum("lines").alias("task_lines"), F.min("order_id").alias("first"))
    total = int(tasks.agg(F.coalesce(F.sum("task_lines"), F.lit(0))).first()[0])
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("task_lines").over(earlier), F.lit(0)).alias("before_task"))
    within = Window.partitionBy("task").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_task") + F.coalesce(F.sum("lines").over(within), F.lit(0))
    # An order belongs to the block its first line falls in; one longer than a block is the last to start in it.
    block = max(total // 100, LEAST_PART_LINES) // 2
    place = F.struct(F.col("order_id").isNotNull().alias("known"), F.floor(before / block).alias("block"), (F.col("lines") > block).alias("large"))
    placed = sizes.join(F.broadcast(tasks), "task").select("order_id", "lines", place.alias("place")).checkpoint(eager=True)
    parts = placed.groupBy("place").agg(
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
    )
    # At most a few hundred parts, whatever the number of lines.
    parts = parts.withColumn("part", F.row_number().over(Window.orderBy("place"))).checkpoint(eager=True)
    part_of = placed.join(F.broadcast(parts.select("place", "part")), "place").select(F.col("order_id").alias("key"), "part")
    lines = raw.join(part_of, F.col("order_id").eqNullSafe(F.col("key"))).drop("key")
    lines.hint("rebalance", "part").sortWithinPartitions("part", "order_id").write.partitionBy("part").parquet(f"{path}/lines")
    parts.select("part", "first_order_id", "last_order_id", "orders", "lines").coalesce(1).write.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/parts")


def find_order(spark: SparkSession, path: str, order_id: int) -> DataFrame:
    """All stored lines of one order, read from its own part only."""
    parts = spark.read.parquet(f"{path}/parts").where(F.lit(order_id).between(F.col("first_order_id"), F.col("last_order_id")))
    found = parts.select("part").first()
    lines = spark.read.schema(T.StructType([*schemas.RAW_SALES, T.StructField("part", T.IntegerType())])).parquet(f"{path}/lines")
    return lines.where((F.col("part") == (found[0] if found else 0)) & (F.col("order_id") == order_id)).drop("part")
