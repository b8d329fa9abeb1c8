"""The destination star schema kept as Parquet folders under one root.

Spark's file tables have no transactions, primary keys or ``MERGE``, so
every change is written so that repeating it gives the same files:

* raw sales and quarantined documents are partitioned by the document's
  insert day (and raw also by sale day); a load replaces only the partitions
  it touches, rewriting them as the rows at or below the starting mark plus
  the new rows, so a retry after a failure replaces a partial load;
* staging is partitioned by sale day and facts by day key, so a refresh
  rewrites only the days that new sales touch;
* the dimensions and the state table are small and rewritten whole, each time
  as a new version beside the old ones. Readers take the newest complete
  version, so a write that fails leaves the table as it was;
* anything computed from a table that is about to be overwritten is first
  checkpointed to the shared folder, because a plan must not read the files
  it replaces.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.keys import insert_day
from tidemark.session import checkpoint_root
from tidemark.sources.tables import empty_frame, partition_filter, path_exists, read_load_mark

# Stored layout of each table: (schema, partition columns).
LAYOUT = {
    schemas.RAW: (schemas.RAW_SALES, schemas.RAW_PARTITIONS),
    schemas.STAGING: (schemas.STAGED_SALES, ("sale_day",)),
    schemas.DIM_PRODUCTS: (schemas.PRODUCT_DIM, ()),
    schemas.DIM_DATE: (schemas.HOUR_DIM, ()),
    schemas.FACT: (schemas.FACT_SALES, schemas.FACT_PARTITIONS),
    schemas.META: (schemas.LOAD_STATE, ()),
    schemas.QUARANTINE: (schemas.QUARANTINE_ROWS, ("load_day",)),
    schemas.PRODUCT_KEYS_TABLE: (schemas.PRODUCT_KEYS, ()),
    schemas.PRODUCT_LATEST: (schemas.PRODUCT_LATEST_ROWS, ()),
    schemas.RUN_START: (schemas.RUN_START_ROWS, ()),
    schemas.SALES_CUBE: (schemas.SALES_CUBE_ROWS, ()),
    schemas.PRODUCT_VERSIONS: (schemas.PRODUCT_VERSION_ROWS, ()),
}

MERGE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"

# Writes of emptied partitions that run at a time.
SMALL_WRITES = 8

# Types of the partition columns, needed to read a table that has no files yet.
PARTITION_TYPES = {"load_day": T.DateType(), "sale_day": T.DateType(), "day_key": T.IntegerType()}


def _balanced(df: DataFrame, parts) -> DataFrame:
    """Group rows by output partition so each folder gets few, large files.

    The rebalance hint lets adaptive execution split a partition that holds
    a large share of the rows over several tasks.
    """
    if not parts:
        return df
    return df.hint("rebalance", *parts)


def _write_parts(df: DataFrame, parts, path: str, mode: str, **options: str) -> None:
    """Write rows into one folder for each of their partitions, by all tasks at once.

    Adaptive execution would merge small partitions into one task by their
    size, and that task would then make thousands of folders one after the
    other. All rows of a folder meet in one task either way, so leaving the
    partitions unmerged makes no more files.
    """
    conf = df.sparkSession.conf
    before = conf.get(MERGE_PARTITIONS)
    conf.set(MERGE_PARTITIONS, "false")
    try:
        _balanced(df, parts).write.mode(mode).options(**options).partitionBy(*parts).parquet(path)
    finally:
        conf.set(MERGE_PARTITIONS, before)


def _location(path: str) -> tuple[str, str]:
    """(authority, path) of a URI or plain path, so file:/a and file:///a compare equal."""
    parsed = urlparse(path)
    return parsed.netloc, "/" + parsed.path.strip("/")


def _inside(path: tuple[str, str], folder: tuple[str, str]) -> bool:
    return path[0] == folder[0] and (path[1] == folder[1] or path[1].startswith(folder[1] + "/"))


def _root_paths(df: DataFrame) -> list[str]:
    """Folders the plan's file scans were opened on (not their files, which may be millions)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if not hasattr(relation, "location"):
            continue
        paths = relation.location().rootPaths()
        roots.extend(paths.apply(j).toString() for j in range(paths.size()))
    return roots


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def _partition_values(name: str, df: DataFrame) -> DataFrame:
    """Add the partition columns a table is stored under."""
    if name == schemas.RAW:
        return df.withColumn("load_day", insert_day("mongo_id")).withColumn("sale_day", F.to_date("event_time"))
    if name == schemas.STAGING:
        return df.withColumn("sale_day", F.to_date("event_time"))
    if name == schemas.FACT:
        return df.withColumn("day_key", (F.col("date_key") / 100).cast("int"))
    if name == schemas.QUARANTINE:
        return df.withColumn("load_day", insert_day("_id"))
    return df


class Warehouse:
    """The destination tables under ``root``: raw, staging, dimensions, facts, state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """A table with its partition columns, e.g. ``sale_day``, for pruning."""
        schema, parts = LAYOUT[name]
        full = T.StructType(list(schema.fields) + [T.StructField(p, PARTITION_TYPES[p]) for p in parts])
        version = None if parts else self._versions(name)[0]
        df = self.spark.read.schema(full).parquet(self.path(name) + (f"/{version}" if version else ""))
        return df.select(*schema.fieldNames(), *parts)

    def _versions(self, name: str) -> tuple[str | None, str]:
        """(newest complete version of an unpartitioned table, name for the next one)."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
        found = [v for v in found if v.startswith("v")]
        complete = [v for v in found if path_exists(self.spark, f"{self.path(name)}/{v}/_SUCCESS")]
        return (complete[-1] if complete else None), f"v{int(found[-1][1:]) + 1 if found else 1:012d}"

    def table(self, name: str) -> DataFrame:
        """A table in its declared columns only."""
        schema, _ = LAYOUT[name]
        return self.read(name).select(*schema.fieldNames())

    # -- table lifecycle -------------------------------------------------

    def create_tables(self) -> None:
        """Create every destination table that does not exist yet, empty.

        A table is a folder read with its declared schema, so an empty table
        is an empty folder; no job runs.
        """
        for name in schemas.DESTINATION_TABLES:
            if not self.exists(name):
                make_dirs(self.spark, self.path(name))

    def reset_tables(self) -> None:
        """Empty every existing destination table; ids restart at 1 on the next load."""
        for name in schemas.DESTINATION_TABLES:
            if self.exists(name):
                self.truncate(name)

    def truncate(self, name: str) -> None:
        """Empty one table; a table with ids restarts them at 1 on its next write."""
        self._write_empty(name)

    def _write_empty(self, name: str) -> None:
        schema, parts = LAYOUT[name]
        df = empty_frame(self.spark, schema)
        if not parts:
            self.overwrite(name, df)
            return
        _partition_values(name, df).write.mode("overwrite").partitionBy(*parts).parquet(self.path(name))

    # -- writes ------------------------------------------------------------

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table. ``df`` may be derived from the table itself."""
        schema, parts = LAYOUT[name]
        if not parts:
            df.select(*schema.fieldNames()).write.parquet(f"{self.path(name)}/{self._versions(name)[1]}")
            return
        rows = self._detach_if_reading(name, _partition_values(name, df.select(*schema.fieldNames())))
        _write_parts(rows, parts, self.path(name), "overwrite")

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows in.

        ``df`` must hold every row those partitions should keep.
        """
        schema, parts = LAYOUT[name]
        rows = self._detach_if_reading(name, _partition_values(name, df.select(*schema.fieldNames())))
        _write_parts(rows, parts, self.path(name), "overwrite", partitionOverwriteMode="dynamic")

    def append(self, name: str, df: DataFrame) -> None:
        schema, parts = LAYOUT[name]
        rows = df.select(*schema.fieldNames())
        if not parts:
            self.overwrite(name, self.table(name).unionByName(rows))
            return
        _write_parts(_partition_values(name, rows), parts, self.path(name), "append")

    def replace_above_mark(self, name: str, new_rows: DataFrame, id_col: str, mark: str | None) -> None:
        """Write one load's rows so that repeating the load replaces them.

        Rows already stored whose ``id_col`` is above the mark belong to an
        earlier, interrupted attempt of this load and are dropped from the
        partitions the load touches; rows at or below the mark are kept.
        """
        if mark is None:
            self.overwrite(name, new_rows)
            return
        schema, parts = LAYOUT[name]
        fresh = _partition_values(name, new_rows.select(*schema.fieldNames()))
        touched = fresh.select(*parts).distinct()
        kept = (
            self.read(name)
            .where(partition_filter(touched, *parts))
            .join(F.broadcast(touched), list(parts), "left_semi")
            .where(F.col(id_col) <= F.lit(mark))
        )
        combined = kept.select(*schema.fieldNames(), *parts).unionByName(fresh)
        self.replace_partitions(name, combined.select(*schema.fieldNames()))

    def replace_rows(self, name: str, new_rows: DataFrame, key_col: str) -> None:
        """Write rows so that writing them again replaces them, by key.

        Stored rows of the touched partitions whose key is among the new
        rows' keys are dropped; the others are kept. A key always falls in
        the same partition, so only the touched partitions are read.
        """
        schema, parts = LAYOUT[name]
        fresh = _partition_values(name, new_rows.select(*schema.fieldNames()))
        touched = fresh.select(*parts).distinct()
        kept = (
            self.read(name)
            .where(partition_filter(touched, *parts))
            .join(F.broadcast(touched), list(parts), "left_semi")
            .join(fresh.select(key_col), key_col, "left_anti")
        )
        combined = kept.select(*schema.fieldNames(), *parts).unionByName(fresh)
        self.replace_partitions(name, combined.select(*schema.fieldNames()))

    def partitions_of(self, name: str, rows: DataFrame) -> DataFrame:
        """The distinct partitions that rows of this table fall in."""
        return _partition_values(name, rows).select(*LAYOUT[name][1]).distinct()

    def replace_touched(self, name: str, df: DataFrame, touched: DataFrame) -> None:
        """Replace the partitions that ``touched`` names with the rows of ``df``, even where it has none.

        ``df`` must hold every row these partitions should keep. Spark only
        replaces partitions that get rows, so those left without any are
        each written by themselves, as an empty file.
        """
        schema, parts = LAYOUT[name]
        checkpoint_root(self.spark)
        rows = df.select(*schema.fieldNames()).checkpoint(eager=True)
        emptied = touched.select(*parts).distinct().join(self.partitions_of(name, rows), list(parts), "left_anti").collect()
        self.replace_partitions(name, rows)
        folders = ["/".join(f"{part}={partition[part]}" for part in parts) for partition in emptied]
        self._empty_folders(name, folders, empty_frame(self.spark, schema))

    def _empty_folders(self, name: str, folders: list[str], rows: DataFrame, *parts: str) -> None:
        """Overwrite each folder of a table with ``rows``, which has none.

        Such a write is one tiny job that mostly waits, so several run at a time.
        """

        def empty(folder: str) -> None:
            rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{self.path(name)}/{folder}")

        with ThreadPool(SMALL_WRITES) as pool:
            pool.map(inheritable_thread_target(self.spark)(empty), folders, chunksize=1)

    def delete_where(self, name: str, condition: Column) -> None:
        """Delete the rows of a partitioned table for which ``condition`` holds; it must not be null.

        Only the partitions that hold such rows are rewritten.
        """
        schema, parts = LAYOUT[name]
        checkpoint_root(self.spark)
        touched = self.read(name).where(condition).select(*parts).distinct().checkpoint(eager=True)
        if touched.isEmpty():
            return
        rows = self.read(name).where(partition_filter(touched, *parts)).join(F.broadcast(touched), list(parts), "left_semi")
        self.replace_touched(name, rows.where(~condition), touched)

    def delete_above_mark(self, name: str, id_col: str, mark: str) -> None:
        """Delete the rows of a table stored by insert day whose document id is above the mark.

        Document ids start with the insert time, so of the mark's own day some
        rows stay, and later days are emptied as whole folders.
        """
        schema, parts = LAYOUT[name]
        above, day = F.col(id_col) > F.lit(mark), insert_day(F.lit(mark))
        self.delete_where(name, above & (F.col("load_day") == day))
        later = self.read(name).where(above & (F.col("load_day") > day)).select("load_day").distinct().collect()
        rows = _partition_values(name, empty_frame(self.spark, schema)).drop("load_day")
        self._empty_folders(name, [f"load_day={row.load_day}" for row in later], rows, *parts[1:])

    def _detach_if_reading(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` first when its plan reads the table it replaces.

        Overwriting deletes the old files before the new ones are complete,
        so such a plan is checkpointed to the shared folder first.
        """
        target = _location(self.path(name))
        if not any(_inside(_location(root), target) for root in _root_paths(df)):
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    # -- state ----------------------------------------------------------------

    def note_run_start(self) -> None:
        """Keep which version of each small table is current, for :meth:`restore_run_start`.

        A run that failed and starts again keeps the note of its first start.
        """
        tables = [n for n in schemas.DESTINATION_TABLES if not LAYOUT[n][1] and n != schemas.RUN_START]
        versions = {n: self._versions(n)[0] for n in tables}
        noted = {r.table_name: r.version for r in self.table(schemas.RUN_START).collect()}
        if noted.get(schemas.META) != versions[schemas.META]:
            self.overwrite(schemas.RUN_START, self.spark.createDataFrame(list(versions.items()), schemas.RUN_START_ROWS))

    def restore_run_start(self) -> bool:
        """Give the small tables, the load mark first, the rows they had at the noted start; False without a note."""
        noted = {r.table_name: r.version for r in self.table(schemas.RUN_START).collect()}
        for name in sorted(noted, key=lambda n: n != schemas.META):
            schema = LAYOUT[name][0]
            old = self.spark.read.schema(schema).parquet(f"{self.path(name)}/{noted[name]}") if noted[name] else empty_frame(self.spark, schema)
            self.overwrite(name, old)
        return bool(noted)

    def mark(self) -> str | None:
        if not self.exists(schemas.META):
            return None
        return read_load_mark(self.table(schemas.META))

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    def max_id(self, name: str, where=None) -> int:
        """Largest id of a table, 0 when it is empty."""
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        return int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])

    def seed(self, name: str, df: DataFrame) -> None:
        """Start a table from given rows, e.g. dimensions left by an earlier system."""
        self.overwrite(name, df)
