"""Dense, ordered row ids without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are range
partitioned on the ordering key and sorted within each partition, then
checkpointed so that partition boundaries and row positions stay fixed even
if a task is retried. Each row's id is its position inside its partition
plus the number of rows in all partitions holding smaller keys; those
per-partition offsets form a table with one row per partition, which is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def assign_dense_ids(
    df: DataFrame,
    order_by: str | list[str],
    first_id: int = 1,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``first_id, first_id + 1, ...`` in key order.

    The ordering key must be unique for the numbering to be deterministic.
    The ranged rows are checkpointed to the session's checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    # Without a fixed count, adaptive execution may merge neighbouring key
    # ranges of a small input; offsets are ordered by each partition's first
    # key, so merged ranges number correctly.
    if num_partitions:
        ranged = df.repartitionByRange(max(1, num_partitions), *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    fixed = ranged.checkpoint(eager=True)

    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    first_key = F.struct(*[F.col(k) for k in keys])
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min(first_key).alias("_first"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(first_id) + F.col("_offset") + position).cast("long")
    )
    return numbered.drop("_part", "_mono", "_offset")
