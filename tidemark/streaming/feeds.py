"""Streaming jobs over the document feed.

The feed is a folder of export files read with Structured Streaming. Every
job processes what is new and stops (``availableNow``), and can be started
again from its checkpoint. Late sales are accepted however late they are,
so no watermark is used and no sale state is kept in the stream: each
micro-batch is applied to tables with ``foreachBatch``.

Every batch write is repeatable. Landed documents are stored by insert day
and batch id; a batch that is replayed after a failure rewrites its own
partitions, and a document is new only if no other batch landed its id.
An id always falls on the same insert day, so only the batch's days are
read to check that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.keys import insert_day
from tidemark.operators import ingest, sessions, staging
from tidemark.plans import load
from tidemark.session import new_work_dir, prepare
from tidemark.sources.documents import documents_of_lines, parse_rows
from tidemark.sources.tables import is_folder, partition_filter, path_exists
from tidemark.sources.warehouse import Warehouse

# Documents are landed with their parsed values, so no later step reads the text again.
LANDED = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("has_all_fields", T.BooleanType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

STAGED_BY_BATCH = T.StructType(
    list(schemas.STAGED_SALES.fields)
    + [T.StructField("sale_day", T.DateType()), T.StructField("batch_id", T.LongType())]
)

ID_RANGES = T.StructType(
    [
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

CELLS = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_hash", T.StringType()),
        T.StructField("sales_count", T.IntegerType()),
        T.StructField("price", T.DecimalType(20, 2)),
        T.StructField("day_key", T.IntegerType()),
    ]
)

SESSION_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("orders", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("spend", T.DecimalType(20, 2)),
        T.StructField("start_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_feed(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 1000) -> DataFrame:
    """The document feed: export files in ``folder`` as a stream of (_id, doc)."""
    reader = spark.readStream.schema(schemas.ORDER_DOCS).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_json_feed(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The document feed as JSON-lines files in ``folder``."""
    reader = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch)
    return documents_of_lines(reader.text(folder))


def collection_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection table as a feed, whether it is one file or a folder of part files."""
    table = f"{tables_dir.rstrip('/')}/order_docs.parquet"
    return read_feed(spark, table) if is_folder(spark, table) else read_feed(spark, tables_dir, "order_docs.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions the batch writes (repeatable on replay)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def land_batch(batch: DataFrame, batch_id: int, landing: str) -> DataFrame:
    """Store the batch's documents that no other batch landed; return them.

    Each landed document carries its outcome: null when loadable,
    ``missing_fields`` or a reject reason otherwise. The returned frame
    reads back the batch's own partitions.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["_id"]).withColumn("load_day", insert_day("_id"))
    days = batch.select(insert_day("_id").alias("load_day")).distinct()
    earlier = (
        _read(spark, landing, LANDED)
        .where(partition_filter(days, "load_day"))
        .where(F.col("batch_id") != F.lit(batch_id))
        .select("_id")
    )
    fresh = rows.join(earlier, "_id", "left_anti")
    outcome = parse_rows(fresh, keep_doc=True).withColumn("reason", ingest.document_outcome())
    landed = outcome.withColumn("load_day", insert_day("_id")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    _write_batch(landed.select(*LANDED.fieldNames()), landing, ["load_day", "batch_id"])
    return _read(spark, landing, LANDED).where(F.col("batch_id") == F.lit(batch_id))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- landing each document once -----------------------------------------------


def dedup_docs_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Land the feed so each document id is stored once; returns (_id, doc)."""
    prepare(spark)
    landing = f"{out_root}/landed_docs"
    _run(feed, lambda df, bid: land_batch(df, bid, landing), f"{out_root}/_checkpoint_landing")
    return _read(spark, landing, LANDED).select("_id", "doc")


def stream_dedup_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection streamed into a landing table holding each document once."""
    out = new_work_dir(spark, "stream-docs")
    return dedup_docs_stream(spark, collection_feed(spark, tables_dir), out)


# -- monitoring rejects -------------------------------------------------------------


def _land_and_set_aside(spark: SparkSession, feed: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Land the feed, writing rejected documents to a quarantine table as their batch arrives; both tables."""
    prepare(spark)
    landing = f"{out_root}/landed_docs"
    quarantine = f"{out_root}/quarantine"

    def handle(df: DataFrame, batch_id: int) -> None:
        landed = land_batch(df, batch_id, landing)
        _write_batch(landed.where(F.col("reason").isin(*ingest.REJECT_REASONS)), quarantine, ["load_day", "batch_id"])

    _run(feed, handle, f"{out_root}/_checkpoint_rejects")
    return _read(spark, landing, LANDED), _read(spark, quarantine, LANDED)


def reject_counts_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Running counts of incomplete and rejected documents per insert day and reason."""
    landed, _ = _land_and_set_aside(spark, feed, out_root)
    rejects = landed.where(F.col("reason").isNotNull())
    return rejects.groupBy(F.col("load_day").alias("insert_day"), "reason").agg(F.count(F.lit(1)).alias("n"))


def quarantine_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """The rejected documents of the feed, each once, with text and reason."""
    return _land_and_set_aside(spark, feed, out_root)[1].select("_id", "doc", "reason")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of the streamed collection."""
    out = new_work_dir(spark, "stream-quarantine")
    return quarantine_stream(spark, collection_feed(spark, tables_dir), out)


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject reasons of the streamed collection, per insert day."""
    out = new_work_dir(spark, "stream-rejects")
    return reject_counts_stream(spark, collection_feed(spark, tables_dir), out)


# -- hourly sales kept current --------------------------------------------------


def stage_batch(batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """Land the batch, and store and return its sales that no other batch staged (nulls equal)."""
    spark = batch.sparkSession
    landed = land_batch(batch, batch_id, f"{out_root}/landed_docs").where(F.col("reason").isNull())
    sales = staging.stage_distinct_sales(ingest.normalize_sales(landed)).withColumn("sale_day", F.to_date("event_time"))
    days = landed.select(F.to_date("sold_at").alias("sale_day")).distinct()
    earlier = (
        _read(spark, f"{out_root}/staged", STAGED_BY_BATCH)
        .where(partition_filter(days, "sale_day"))
        .where(F.col("batch_id") != F.lit(batch_id))
    )
    on = [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in schemas.STAGED_COLUMNS]
    fresh = sales.alias("n").join(earlier.alias("e"), on, "left_anti")
    fresh = fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
    # Rows of a day meet in few tasks, or each task would write a file for every day.
    _write_batch(fresh.select(*STAGED_BY_BATCH.fieldNames()).hint("rebalance", "sale_day"), f"{out_root}/staged", ["sale_day", "batch_id"])
    return fresh


def hourly_sales_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Product-by-hour sales counts kept current as documents stream in.

    Each batch stages its new sales (a sale already staged by another batch
    is skipped, nulls equal), then recomputes only the cells it touches from
    every staged sale of those days, so late sales correct their old hours.
    """
    prepare(spark)
    cells_path = f"{out_root}/hourly_sales"

    def handle(df: DataFrame, batch_id: int) -> None:
        fresh = stage_batch(df, batch_id, out_root)
        touched = load.touched_cells(fresh)
        all_staged = _read(spark, f"{out_root}/staged", STAGED_BY_BATCH)
        recomputed = load.recompute_cells(all_staged, touched).withColumn("day_key", (F.col("date_key") / 100).cast("int"))
        day_keys = recomputed.select("day_key").distinct()
        existing = _read(spark, cells_path, CELLS).where(partition_filter(day_keys, "day_key"))
        kept = existing.join(recomputed.select(*load.FACT_KEYS), load.FACT_KEYS, "left_anti")
        merged = kept.select(*CELLS.fieldNames()).unionByName(recomputed.select(*CELLS.fieldNames())).checkpoint(eager=True)
        _write_batch(merged.hint("rebalance", "day_key"), cells_path, ["day_key"])

    _run(feed, handle, f"{out_root}/_checkpoint_hourly")
    return _read(spark, cells_path, CELLS).select("date_key", "product_hash", "sales_count", "price")


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly product sales of the streamed collection."""
    out = new_work_dir(spark, "stream-hourly")
    return hourly_sales_stream(spark, collection_feed(spark, tables_dir), out)


# -- customer sessions ---------------------------------------------------------------


def sessions_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Shopping sessions of each customer, kept current as documents stream in, however late.

    A batch adds the sessions it changes to a log, stored by first day and
    batch; a session's newest entry counts, and one without lines says that
    an earlier sale took the session over. A replayed batch replaces its own
    entries and looks only at those of other batches. Only the sales of
    changed sessions are read again.
    """
    prepare(spark)
    log_path = f"{out_root}/sessions"
    key = ["user_id", "session_start"]

    def current(log: DataFrame) -> DataFrame:
        values = F.struct("session_end", "orders", "lines", "spend")
        return log.groupBy(*key).agg(F.max_by(values, "batch_id").alias("s")).select(*key, "s.*").where("lines > 0")

    def handle(df: DataFrame, batch_id: int) -> None:
        fresh = stage_batch(df, batch_id, out_root).where(F.col("user_id").isNotNull())
        first, last = fresh.agg(F.min("event_time"), F.max("event_time")).first()
        if first is None:
            return
        pause = F.make_interval(secs=F.lit(sessions.PAUSE_SECONDS))
        # A session only grows, so its newest entry passes this filter if any does.
        log = _read(spark, log_path, SESSION_LOG).where(F.col("batch_id") != batch_id)
        near = log.where((F.col("start_day") <= F.to_date(F.lit(last) + pause)) & (F.col("session_end") > F.lit(first) - pause))
        new_slots = fresh.select("user_id", sessions.time_slot("event_time").alias("slot")).distinct()
        # Slots are as long as the pause: a sale can only join a session in its own slot or the next ones.
        reach = F.explode(F.sequence(sessions.time_slot("session_start") - 1, sessions.time_slot("session_end") + 1))
        changed = current(near).withColumn("slot", reach).join(new_slots, ["user_id", "slot"], "left_semi")
        changed = changed.select(*key, "session_end").distinct().checkpoint(eager=True)
        held = F.explode(F.sequence(sessions.time_slot("session_start"), sessions.time_slot("session_end")))
        slots = changed.select("user_id", held.alias("slot")).union(new_slots).distinct().checkpoint(eager=True)
        days = slots.select(F.to_date(F.timestamp_seconds(F.col("slot") * sessions.PAUSE_SECONDS)).alias("sale_day")).distinct()
        staged = _read(spark, f"{out_root}/staged", STAGED_BY_BATCH).where(partition_filter(days, "sale_day"))
        sales = staged.withColumn("slot", sessions.time_slot("event_time")).join(slots, ["user_id", "slot"], "left_semi")
        found = sessions.customer_sessions(sales).checkpoint(eager=True)
        ended = changed.join(found, key, "left_anti").withColumn("lines", F.lit(0).cast("long"))
        entries = found.unionByName(ended, allowMissingColumns=True)
        entries = entries.withColumn("start_day", F.to_date("session_start")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch(entries.select(*SESSION_LOG.fieldNames()), log_path, ["start_day", "batch_id"])

    _run(feed, handle, f"{out_root}/_checkpoint_sessions")
    return current(_read(spark, log_path, SESSION_LOG))


def stream_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping sessions of the streamed collection."""
    out = new_work_dir(spark, "stream-sessions")
    return sessions_stream(spark, collection_feed(spark, tables_dir), out)


# -- the whole load as a stream -----------------------------------------------------


def load_stream(spark: SparkSession, feed: DataFrame, out_root: str) -> Warehouse:
    """Run the load continuously: each batch's new documents go through the star schema.

    Documents are new when no other batch landed their id, whatever their
    position relative to earlier ids, so no id mark is applied. Raw ids
    continue above the rows of other batches; a replayed batch replaces its
    own raw rows and reuses its id range. The id range of each batch is kept
    in a table of one row per batch, so no batch scans raw for the next id.
    Returns the destination.
    """
    prepare(spark)
    landing = f"{out_root}/landed_docs"
    id_ranges = f"{out_root}/raw_id_ranges"
    wh = Warehouse(spark, f"{out_root}/warehouse")
    wh.create_tables()

    def handle(df: DataFrame, batch_id: int) -> None:
        landed = land_batch(df, batch_id, landing)
        _, valid, last_valid = load.ingest_counts(landed)
        if valid == 0:
            return
        others = _read(spark, id_ranges, ID_RANGES).where(F.col("batch_id") != F.lit(batch_id))
        first_id = int(others.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]) + 1
        wh.replace_rows(schemas.QUARANTINE, ingest.quarantine(landed), "_id")
        new_raw = ingest.raw_sales_rows(landed, first_id=first_id)
        wh.replace_rows(schemas.RAW, new_raw, "mongo_id")
        last_id = new_raw.agg(F.coalesce(F.max("id"), F.lit(first_id - 1))).first()[0]
        ranges = spark.createDataFrame([(first_id, int(last_id), batch_id)], ID_RANGES)
        _write_batch(ranges, id_ranges, ["batch_id"])
        load.apply_new_rows(wh, new_raw, full=False)
        current = wh.mark()
        if current is None or (last_valid is not None and last_valid > current):
            load.write_mark(wh, last_valid)

    _run(feed, handle, f"{out_root}/_checkpoint_load")
    return wh


def stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load run as a stream over the collection; returns the fact table."""
    out = new_work_dir(spark, "stream-load")
    wh = load_stream(spark, collection_feed(spark, tables_dir), out)
    return wh.table(schemas.FACT)
