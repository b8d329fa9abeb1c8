"""Reading and writing the relational tables kept as Parquet folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas

# Schemas of the tables this library reads, by their file name.
KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "order_docs": schemas.ORDER_DOCS,
    "product_dim": schemas.PRODUCT_DIM,
    "hour_dim": schemas.HOUR_DIM,
    "load_state": schemas.LOAD_STATE,
    "product_keys": schemas.PRODUCT_KEYS,
    schemas.RAW: schemas.RAW_SALES,
    schemas.STAGING: schemas.STAGED_SALES,
    schemas.DIM_PRODUCTS: schemas.PRODUCT_DIM,
    schemas.DIM_DATE: schemas.HOUR_DIM,
    schemas.FACT: schemas.FACT_SALES,
    schemas.META: schemas.LOAD_STATE,
    schemas.QUARANTINE: schemas.QUARANTINE_ROWS,
}


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """A Parquet table, with its declared schema when the name is known."""
    schema = KNOWN_SCHEMAS.get(name or "")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_load_mark(
    state: DataFrame, table_name: str = schemas.MARK_TABLE, key_name: str = schemas.MARK_KEY
) -> str | None:
    """The stored mark for (table_name, key_name), or None when absent.

    The state table holds a handful of rows, so the one value is fetched.
    """
    rows = (
        state.where((F.col("table_name") == table_name) & (F.col("key_name") == key_name))
        .select("key_value")
        .limit(1)
        .collect()
    )
    return rows[0][0] if rows else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is an existing folder, on any Hadoop-compatible file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def partition_filter(rows: DataFrame, *columns: str) -> Column:
    """A filter for the partitions that ``rows`` fall in, as literal values.

    Partition columns are days, so their values are few however many rows
    there are. With literals the scan lists and reads only these folders.
    """
    found = rows.agg(*[F.collect_set(c) for c in columns]).first()
    condition = F.lit(True)
    for column, values in zip(columns, found):
        condition = condition & (F.col(column).isin(values) | F.col(column).isNull())
    return condition


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
