"""Reading corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """The file ``name`` of the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and gives the optimizer the
    real size, so a join broadcasts the table only if it is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _send_once(spark: SparkSession, application_id: str) -> None:
    root = Path(__file__).resolve().parents[2]
    if root.is_dir():  # not when it came as a zip file itself
        package = shutil.make_archive(f"{tempfile.mkdtemp()}/tidemark", "zip", root, "tidemark")
        spark.sparkContext.addPyFile(package)


def send_package(spark: SparkSession) -> None:
    """Let the Python workers of this application import the package, wherever they run."""
    _send_once(spark, spark.sparkContext.applicationId)


def map_arrow(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def row_key() -> Column:
    """(doc_id, hash of text) as one value, which names a document even when ids are null or repeated.

    Unlike two columns it compares equal where both ids are null.
    """
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text")).alias("text_hash"))


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """(key, row): each row whole beside its key, so that no name of its columns clashes with others."""
    return docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; null has none."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all first bytes before all second ones, as high bytes are much alike."""
    planes = np.ascontiguousarray(values.astype(values.dtype if values.dtype == np.uint64 else np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers given to ``pack``."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).ravel()
