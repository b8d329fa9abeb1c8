"""Jobs that write destination tables and return what they wrote, read back.

Each job takes (spark, tables_dir) and builds its destination under a new
folder in the session's shared checkpoint root, so runs never collide and
nothing is removed. The folder's tables are what a reporting tool or the
next daily run would read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.keys import insert_day, product_key
from tidemark.operators import ingest, merge, reports, staging
from tidemark.operators.ids import assign_dense_ids
from tidemark.plans import corrections
from tidemark.plans.inputs import SalesInputs, is_new
from tidemark.plans.raw_sales_sql import insert_seconds_sql, product_key_sql, with_raw
from tidemark.plans.load import (
    FACT_KEYS,
    StrictLoadError,
    ingest_counts,
    ingest_step,
    merge_cells_into,
    parse_for_load,
    recompute_cells,
    run_load,
    touched_cells,
    write_mark,
)
from tidemark.session import checkpoint_root, new_work_dir
from tidemark.sources.documents import PARSED_COLUMNS, after_mark, parse_documents
from tidemark.sources.jdbc import read_jdbc, write_jdbc
from tidemark.sources.order_index import write_order_index
from tidemark.sources.publish import publish_changes
from tidemark.sources.warehouse import Warehouse, make_dirs


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


# -- parsing and ingest -----------------------------------------------------


def parse_order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection read with a fixed schema, absent keys told apart from nulls."""
    parsed = SalesInputs(spark, tables_dir).parsed(exact_price_text=True)
    return parsed.select(*PARSED_COLUMNS)


def encode_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-negative product id in the collection with its text product key."""
    ids = SalesInputs(spark, tables_dir).parsed().select("product_id").where(F.col("product_id") >= 0).distinct()
    return ids.select("product_id", product_key("product_id").alias("product_hash"))


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents above the stored mark, complete ones, and the next mark."""
    inputs = SalesInputs(spark, tables_dir)
    parsed = parse_for_load(after_mark(inputs.order_docs, inputs.mark()))
    return parsed.agg(
        F.count(F.lit(1)).alias("docs_seen"),
        F.count_if(F.col("has_all_fields")).alias("docs_valid"),
        F.max(F.when(F.col("has_all_fields"), F.col("_id"))).alias("last_valid_id"),
    )


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents not loaded, per insert day and reason (incomplete or rejected)."""
    parsed = SalesInputs(spark, tables_dir).parsed()
    outcome = parsed.select(insert_day("_id").alias("insert_day"), ingest.document_outcome().alias("reason"))
    return outcome.where(F.col("reason").isNotNull()).groupBy("insert_day", "reason").agg(F.count(F.lit(1)).alias("n"))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete documents the sales tables cannot hold, written to the quarantine table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "quarantine")
    wh.create_tables()
    wh.overwrite(schemas.QUARANTINE, ingest.quarantine(parse_for_load(inputs.order_docs)))
    return wh.table(schemas.QUARANTINE)


def load_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ingest into new destination tables; returns the raw sales table.

    Creates the tables, writes rejects to quarantine and raw rows with ids
    1..n in document id order, then stores the load mark.
    """
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "ingest")
    step = ingest_step(spark, inputs.order_docs, wh, from_scratch=True)
    write_mark(wh, step.report.last_valid_id)
    return wh.table(schemas.RAW)


def raw_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per stored (load day, sale day) folder after a full ingest."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "layout")
    ingest_step(spark, inputs.order_docs, wh, from_scratch=True)
    return wh.read(schemas.RAW).groupBy("load_day", "sale_day").agg(F.count(F.lit(1)).alias("n"))


# -- building the star schema ---------------------------------------------


def stage_distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated sales after the floor, written as the staging table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "staging")
    wh.create_tables()
    wh.overwrite(schemas.STAGING, inputs.staged())
    return wh.table(schemas.STAGING)


def build_product_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given product dimension upserted with the staged products, rewritten."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "products")
    wh.create_tables()
    wh.seed(schemas.DIM_PRODUCTS, inputs.product_dim)
    wh.overwrite(schemas.DIM_PRODUCTS, merge.upsert_product_dim(wh.table(schemas.DIM_PRODUCTS), inputs.latest_products()))
    return wh.table(schemas.DIM_PRODUCTS)


def build_hour_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given calendar with the missing hours of the staged span inserted."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "calendar")
    wh.create_tables()
    wh.seed(schemas.DIM_DATE, inputs.hour_dim)
    hours = inputs.staged_calendar()
    wh.append(schemas.DIM_DATE, merge.insert_missing(wh.table(schemas.DIM_DATE), hours, ["date_key"]).checkpoint(eager=True))
    return wh.table(schemas.DIM_DATE)


def build_hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and revenue per product and hour, written as the fact table."""
    return write_hourly_fact(SalesInputs(spark, tables_dir))


def write_hourly_fact(inputs: SalesInputs) -> DataFrame:
    wh = _warehouse(inputs.spark, "facts")
    wh.create_tables()
    merge_cells_into(wh, inputs.fact_cells())
    return wh.table(schemas.FACT)


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole star schema from scratch; returns the fact table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "full")
    run_load(spark, inputs.order_docs, wh, from_scratch=True)
    return wh.table(schemas.FACT)


def bootstrap_destination(spark: SparkSession, inputs: SalesInputs, wh: Warehouse) -> str | None:
    """Adopt an existing destination whose raw and fact tables are not at hand.

    Raw sales and facts are rebuilt from the documents at or below the stored
    mark, then the given product dimension, calendar and load state are put
    in place, as the earlier loads left them. Returns the stored mark.
    """
    mark = inputs.mark()
    old_docs = inputs.order_docs if mark is None else inputs.order_docs.where(F.col("_id") <= F.lit(mark))
    run_load(spark, old_docs, wh, from_scratch=True)
    wh.seed(schemas.DIM_PRODUCTS, inputs.product_dim)
    wh.seed(schemas.DIM_DATE, inputs.hour_dim)
    wh.seed(schemas.META, inputs.load_state)
    return mark


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over documents above the stored mark; returns the fact table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "daily")
    bootstrap_destination(spark, inputs, wh)
    run_load(spark, inputs.order_docs, wh)
    return wh.table(schemas.FACT)


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modificationTime) of every data file under ``root`` now; the files themselves are not read.

    Tasks look the files up, so thousands of them take seconds.
    """
    checkpoint_root(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", "length", "modificationTime").checkpoint(eager=True)


def strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily run that stops before its first write if anything breaks the tables' rules, and says why."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "strict")
    bootstrap_destination(spark, inputs, wh)
    found: tuple = (True, 0, None, None, 0)
    try:
        run_load(spark, inputs.order_docs, wh, strict=True)
    except StrictLoadError as stop:
        found = (False, stop.bad_documents, stop.first_bad_id, stop.first_reason, stop.conflicting_products)
    columns = "loaded boolean, bad_documents long, first_bad_id string, first_reason string, conflicting_products long, raw_rows long"
    return spark.createDataFrame([(*found, wh.row_count(schemas.RAW))], columns)


def empty_run_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load twice; the second run finds nothing new and writes nothing."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "noop")
    bootstrap_destination(spark, inputs, wh)
    run_load(spark, inputs.order_docs, wh)
    before = stored_files(spark, wh.root)
    report = run_load(spark, inputs.order_docs, wh)
    after = stored_files(spark, wh.root)
    changed = not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty())
    return spark.createDataFrame(
        [(report.docs_seen, report.docs_valid, changed)], "docs_seen bigint, docs_valid bigint, tables_changed boolean"
    )


def reset_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a populated destination from scratch; returns the new raw table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "reset")
    bootstrap_destination(spark, inputs, wh)
    run_load(spark, inputs.order_docs, wh)
    run_load(spark, inputs.order_docs, wh, from_scratch=True)
    return wh.table(schemas.RAW)


def late_hour_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact cells touched by documents above the mark, recomputed from all sales."""
    inputs = SalesInputs(spark, tables_dir)
    raw = inputs.raw_rows()
    new_sales = staging.after_floor(raw.where(is_new(inputs.mark())))
    cells = touched_cells(new_sales)
    staged = inputs.staged().withColumn("sale_day", F.to_date("event_time"))
    return recompute_cells(staged, cells).select(*FACT_KEYS, "sales_count", "price")


def merge_fact_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the documents up to the mark, merged with the refreshed cells."""
    inputs = SalesInputs(spark, tables_dir)
    mark = inputs.mark()
    wh = _warehouse(spark, "merge")
    wh.create_tables()
    old = inputs.order_docs if mark is None else inputs.order_docs.where(F.col("_id") <= F.lit(mark))
    old_cells = staging.hourly_product_sales(staging.stage_distinct_sales(ingest.normalize_sales(parse_documents(old))))
    merge_cells_into(wh, old_cells)
    merge_cells_into(wh, late_hour_refresh(spark, tables_dir))
    return wh.table(schemas.FACT)


def upsert_load_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state table with the mark advanced to the last complete new document."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "state")
    wh.create_tables()
    wh.seed(schemas.META, inputs.load_state)
    parsed = parse_for_load(after_mark(inputs.order_docs, inputs.mark()))
    _, _, last_valid = ingest_counts(parsed)
    write_mark(wh, last_valid)
    return wh.table(schemas.META)


def table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and largest id of each destination table after a full load."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "sizes")
    run_load(spark, inputs.order_docs, wh, from_scratch=True)
    parts = []
    for name in (schemas.RAW, schemas.STAGING, schemas.DIM_PRODUCTS, schemas.DIM_DATE, schemas.FACT, schemas.META):
        table = wh.table(name)
        if name in (schemas.RAW, schemas.FACT):
            top = F.coalesce(F.max("id"), F.lit(0)).cast("long")
        else:
            top = F.lit(None).cast("long")
        parts.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), top.alias("max_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _database(url: str | None) -> tuple[str, dict[str, str]]:
    """(URL, connection properties); without a URL, those of a new database in this process's memory."""
    target = url or f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex};create=true"
    return target, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if target.startswith("jdbc:derby:") else {}


def publish_star(warehouse: Warehouse, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Bring a reporting database's calendar, products, facts and load state up to date; returns the numbers of changes."""
    keys = {schemas.DIM_DATE: ["date_key"], schemas.DIM_PRODUCTS: ["id"], schemas.FACT: FACT_KEYS, schemas.META: ["table_name", "key_name"]}
    tables = {name: (warehouse.table(name), key) for name, key in keys.items()}
    return publish_changes(warehouse.spark, tables, url, properties)


def publish_star_changes(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Publish the star schema before a daily run, then only what the run changed; returns the numbers of changes.

    Without a URL the tables go to a database inside this process, which
    only a local session's tasks can reach.
    """
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "publish")
    target, properties = _database(url)
    bootstrap_destination(spark, inputs, wh)
    publish_star(wh, target, properties)
    run_load(spark, inputs.order_docs, wh)
    return publish_star(wh, target, properties)


def write_fact_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "fact_sales") -> DataFrame:
    """Publish the fact table over JDBC in batches of 1000 rows and read it back.

    Without a URL the table goes to an in-memory Derby database embedded in
    this process, which opens no network port.
    """
    inputs = SalesInputs(spark, tables_dir)
    facts = assign_dense_ids(inputs.fact_cells(), FACT_KEYS).select(*schemas.FACT_COLUMNS)
    target, props = _database(url)
    write_jdbc(facts, target, table, column_types="product_hash VARCHAR(50)", properties=props)
    back = read_jdbc(spark, target, table, properties=props)
    return back.select(
        F.col("id").cast("long").alias("id"),
        F.col("date_key").cast("int").alias("date_key"),
        F.col("product_hash").cast("string").alias("product_hash"),
        F.col("sales_count").cast("int").alias("sales_count"),
        F.col("price").cast("decimal(20,2)").alias("price"),
    )


def order_lookup_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw sales a second time, arranged by order; returns the list of parts."""
    return write_order_index(SalesInputs(spark, tables_dir).raw_sales, new_work_dir(spark, "order-index"))


# -- corrections of a loaded warehouse --------------------------------------


def _loaded_warehouse(inputs: SalesInputs, purpose: str) -> Warehouse:
    wh = _warehouse(inputs.spark, purpose)
    run_load(inputs.spark, inputs.order_docs, wh, from_scratch=True)
    return wh


def erase_customer(spark: SparkSession, tables_dir: str, user_id: int = 1515000000000004242) -> DataFrame:
    """Erase one customer from a loaded warehouse; returns the corrected fact table."""
    wh = _loaded_warehouse(SalesInputs(spark, tables_dir), "erase")
    corrections.erase_customer(wh, user_id)
    return wh.table(schemas.FACT)


def undo_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take back a daily run over documents above the stored mark; returns the fact table."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "undo")
    bootstrap_destination(spark, inputs, wh)
    run_load(spark, inputs.order_docs, wh)
    corrections.undo_last_run(wh)
    return wh.table(schemas.FACT)


def repair_missing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales recovered from quarantine with the usual category text of their category id."""
    inputs = SalesInputs(spark, tables_dir)
    return corrections.repair_missing_categories(spark, inputs.order_docs, _loaded_warehouse(inputs, "repair"))


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every description of each product with its period, written after an earlier load and after a daily run."""
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "versions")
    mark = inputs.mark()
    if mark is not None:
        step = ingest_step(spark, inputs.order_docs.where(F.col("_id") <= F.lit(mark)), wh, from_scratch=True)
        write_mark(wh, step.report.last_valid_id)
    make_dirs(spark, wh.path(schemas.PRODUCT_VERSIONS))
    corrections.refresh_product_versions(wh)
    step = ingest_step(spark, inputs.order_docs, wh)
    if not step.report.skipped:
        corrections.refresh_product_versions(wh, step.new_rows)
    return wh.table(schemas.PRODUCT_VERSIONS)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subtotal of sales by month, category and brand, with the estimated number of customers."""
    wh = _warehouse(spark, "cube")
    wh.overwrite(schemas.SALES_CUBE, reports.sales_cube(SalesInputs(spark, tables_dir).staged()))
    return wh.table(schemas.SALES_CUBE).withColumn("customers", F.hll_sketch_estimate("customers"))


# -- the older surrogate-key product table ----------------------------------


def _pair_attributes(raw: DataFrame, pick) -> DataFrame:
    """One row per (product_id, category_id) with the chosen row's attributes."""
    return raw.groupBy("product_id", "category_id").agg(pick(F.struct("category_code", "brand"), "mongo_id").alias("a")).select(
        "product_id", "category_id", F.col("a.category_code").alias("category_code"), F.col("a.brand").alias("brand")
    )


def upsert_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert loaded products into the surrogate-key table on (product_id, category_id)."""
    return write_product_keys(SalesInputs(spark, tables_dir))


def write_product_keys(inputs: SalesInputs) -> DataFrame:
    wh = _warehouse(inputs.spark, "product-keys")
    wh.seed(schemas.PRODUCT_KEYS_TABLE, inputs.product_keys)
    # The upsert reads its source three times.
    source = _pair_attributes(inputs.raw_rows(), F.max_by).checkpoint(eager=True)
    merged = merge.upsert_by_natural_key(
        wh.table(schemas.PRODUCT_KEYS_TABLE), source, ["product_id", "category_id"], ["category_code", "brand"]
    )
    wh.overwrite(schemas.PRODUCT_KEYS_TABLE, merged)
    return wh.table(schemas.PRODUCT_KEYS_TABLE)


def resolve_product_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded sale with the surrogate id of its (product, category) pair.

    Pairs missing from the table get new ids above its maximum and are
    inserted with the attributes of their earliest sale. A null category id
    never matches an existing row.
    """
    inputs = SalesInputs(spark, tables_dir)
    wh = _warehouse(spark, "surrogates")
    wh.seed(schemas.PRODUCT_KEYS_TABLE, inputs.product_keys)
    keys_table = wh.table(schemas.PRODUCT_KEYS_TABLE)
    raw = inputs.raw_rows()
    pairs = _pair_attributes(raw, F.min_by)
    on = [F.col("p.product_id") == F.col("k.product_id"), F.col("p.category_id") == F.col("k.category_id")]
    fresh = pairs.alias("p").join(keys_table.alias("k"), on, "left_anti")
    top = int(keys_table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    numbered = assign_dense_ids(fresh, ["product_id", "category_id"], first_id=top + 1).select(*schemas.PRODUCT_KEYS.fieldNames())
    wh.append(schemas.PRODUCT_KEYS_TABLE, numbered)
    lookup = (
        wh.table(schemas.PRODUCT_KEYS_TABLE)
        .where(F.col("category_id").isNotNull() | (F.col("id") > top))
        .select("id", "product_id", "category_id")
    )
    cond = [F.col("s.product_id") == F.col("l.product_id"), F.col("s.category_id").eqNullSafe(F.col("l.category_id"))]
    return raw.alias("s").join(lookup.alias("l"), cond, "left").select(
        F.col("s.mongo_id").alias("mongo_id"),
        F.col("s.product_id").alias("product_id"),
        F.col("s.category_id").alias("category_id"),
        F.col("l.id").alias("product_key_id"),
    )


# -- the same results stated in DuckDB SQL over order_docs --------------------

ENCODE_PRODUCT_KEYS_SQL = with_raw(f"""
SELECT DISTINCT product_id, {product_key_sql('product_id')} AS product_hash
FROM parsed WHERE product_id >= 0""")

INGEST_STATS_SQL = with_raw("""
SELECT count(*) AS docs_seen, count(*) FILTER (WHERE has_all_fields) AS docs_valid,
       max(CASE WHEN has_all_fields THEN _id END) AS last_valid_id
FROM outcomes
WHERE _id > coalesce((SELECT max(key_value) FROM load_state
                      WHERE table_name = 'raw_sales' AND key_name = 'last_processed_id'), '')""")

REJECT_REASON_COUNTS_SQL = with_raw(f"""
SELECT CAST(to_timestamp({insert_seconds_sql('_id')}) AT TIME ZONE 'UTC' AS DATE) AS insert_day, reason, count(*) AS n
FROM outcomes WHERE reason IS NOT NULL GROUP BY 1, 2""")

QUARANTINE_REJECTS_SQL = with_raw("""
SELECT _id, doc, reason FROM outcomes WHERE reason IS NOT NULL AND reason <> 'missing_fields'""")

LOAD_RAW_SALES_SQL = with_raw("""
SELECT row_number() OVER (ORDER BY mongo_id) AS id, mongo_id, order_id, product_id, category_id, category_code,
       brand, user_id, price, event_time, product_hash
FROM raw_sales""")

STAGE_DISTINCT_SALES_SQL = with_raw("SELECT * FROM staged_sales")

_SORTED_FIELDS = ", ".join(f"'{f}'" for f in sorted(schemas.SALE_FIELDS))
_ALL_FIELDS = ", ".join(f"'{f}'" for f in ("_id", *schemas.SALE_FIELDS))

PARSE_ORDER_DOCS_SQL = with_raw(f"""
SELECT _id, has_all_fields,
       list_filter([{_SORTED_FIELDS}], lambda k: NOT list_contains(keys, k)) AS missing_fields,
       list_sort(list_filter(keys, lambda k: NOT list_contains([{_ALL_FIELDS}], k))) AS extra_fields,
       order_id, product_id, category_id, category_code, brand, user_id, price_text, event_time_text AS event_time
FROM outcomes""")
