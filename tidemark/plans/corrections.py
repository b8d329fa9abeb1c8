"""Changes to a loaded warehouse that no load mark announces.

A customer is erased, documents are corrected or deleted in the collection,
or sales set aside for a missing category are completed. Each change finds
the partitions it touches, rewrites only those, and corrects the fact cells
whose sales changed. The table that tells what is still to do is written
last, so a run that was interrupted is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.keys import insert_day
from tidemark.operators import ingest, merge, staging
from tidemark.operators.history import product_versions
from tidemark.operators.ids import assign_dense_ids
from tidemark.plans.load import (
    apply_new_rows,
    extend_calendar,
    merge_cells_into,
    parse_for_load,
    recompute_cells,
    touched_cells,
)
from tidemark.session import checkpoint_root, prepare
from tidemark.sources.documents import parse_documents
from tidemark.sources.tables import partition_filter
from tidemark.sources.warehouse import Warehouse

_VALUES = [c for c in schemas.RAW_COLUMNS if c != "id"]


def erase_customer(warehouse: Warehouse, user_id: int) -> None:
    """Delete every sale and every quarantined document of one customer, and correct the facts.

    Products, calendar and load mark stay. A customer who isn't stored
    changes nothing. Earlier checkpoints of the session aren't searched: the
    shared checkpoint folder has to expire by itself.
    """
    checkpoint_root(warehouse.spark)
    theirs = F.col("user_id").eqNullSafe(F.lit(user_id).cast("long"))
    in_document = F.from_json("doc", "user_id string")["user_id"].try_cast("long")
    warehouse.delete_where(schemas.QUARANTINE, in_document.eqNullSafe(F.lit(user_id).cast("long")))
    warehouse.delete_where(schemas.RAW, theirs)
    staged = warehouse.read(schemas.STAGING)
    cells = staged.where(theirs).select("date_key", "product_hash").distinct().checkpoint(eager=True)
    if cells.isEmpty():
        return
    merge_cells_into(warehouse, recompute_cells(staged.where(~theirs), cells), cells)
    warehouse.delete_where(schemas.STAGING, theirs)


def _sync_quarantine(warehouse: Warehouse, wanted: DataFrame) -> None:
    """Make the quarantine hold exactly ``wanted``, rewriting only the days that differ."""
    stored, columns = warehouse.table(schemas.QUARANTINE), schemas.QUARANTINE_ROWS.fieldNames()
    changed = stored.join(wanted, columns, "left_anti").unionByName(wanted.join(stored, columns, "left_anti"))
    days = warehouse.partitions_of(schemas.QUARANTINE, changed).checkpoint(eager=True)
    if not days.isEmpty():
        rows = wanted.withColumn("load_day", insert_day("_id")).join(F.broadcast(days), "load_day", "left_semi")
        warehouse.replace_touched(schemas.QUARANTINE, rows, days)


def sync_collection(spark: SparkSession, export: DataFrame, warehouse: Warehouse) -> None:
    """Bring the warehouse in line with ``export``, a later state of the whole collection.

    Documents that are gone, new or changed are found by comparing every
    stored sale with the export by document id, so changes at or below the
    load mark count as well. A sale stays while another document still holds
    it. Sales and fact cells that stay keep their ids, and products take the
    description of their newest sale. The load mark stays; documents above it
    are loaded again by the next daily run, which changes nothing.
    """
    prepare(spark)
    warehouse.create_tables()
    checkpoint_root(spark)
    parsed = parse_for_load(export).checkpoint(eager=True)
    _sync_quarantine(warehouse, ingest.quarantine(parsed))

    fresh, stored = ingest.normalize_sales(parsed), warehouse.table(schemas.RAW)
    new = fresh.select("mongo_id", F.struct(*_VALUES).alias("new"))
    both = new.join(stored.select("mongo_id", "id", F.struct(*_VALUES).alias("old")), "mongo_id", "full_outer")
    changes = both.where(~F.col("new").eqNullSafe(F.col("old"))).checkpoint(eager=True)
    if changes.isEmpty():
        return
    before = changes.where(F.col("old").isNotNull()).select("id", "old.*")
    after = changes.where(F.col("new").isNotNull()).select("id", "new.*")
    sales = staging.after_floor(before.unionByName(after)).checkpoint(eager=True)

    days = warehouse.partitions_of(schemas.STAGING, sales).checkpoint(eager=True)
    if not days.isEmpty():
        on_days = fresh.withColumn("sale_day", F.to_date("event_time")).where(partition_filter(days, "sale_day"))
        warehouse.replace_touched(schemas.STAGING, staging.stage_distinct_sales(on_days), days)
        extend_calendar(warehouse)
        products = sales.select("product_hash").distinct()
        newest = staging.newest_sales(fresh.join(products, "product_hash", "left_semi")).checkpoint(eager=True)
        others = warehouse.table(schemas.PRODUCT_LATEST).join(products.withColumnRenamed("product_hash", "id"), "id", "left_anti")
        warehouse.overwrite(schemas.PRODUCT_LATEST, others.unionByName(newest))
        described = newest.select("id", "category_code", "brand")
        warehouse.overwrite(schemas.DIM_PRODUCTS, merge.upsert_product_dim(warehouse.table(schemas.DIM_PRODUCTS), described))
        cells = touched_cells(sales).checkpoint(eager=True)
        merge_cells_into(warehouse, recompute_cells(warehouse.read(schemas.STAGING), cells), cells)

    added = assign_dense_ids(after.where("id is null").drop("id"), "mongo_id", first_id=warehouse.max_id(schemas.RAW) + 1)
    folders = warehouse.partitions_of(schemas.RAW, before.unionByName(after)).checkpoint(eager=True)
    kept = warehouse.read(schemas.RAW).where(partition_filter(folders, *folders.columns))
    kept = kept.join(F.broadcast(folders), folders.columns, "left_semi").join(changes.select("mongo_id"), "mongo_id", "left_anti")
    columns = list(schemas.RAW_COLUMNS)
    rows = kept.select(*columns).unionByName(after.where("id is not null")).unionByName(added.select(*columns))
    warehouse.replace_touched(schemas.RAW, rows, folders)


def undo_last_run(warehouse: Warehouse) -> None:
    """Take back the last daily run, so that every table holds the rows it held before.

    Only a run that continued from a load mark can be taken back, and only
    the last one; without such a run nothing changes. The mark is set back
    first, and the raw rows, which tell what else to correct, go last: an undo
    that was stopped is finished by another undo or by the next daily run.
    Corrections made since the run to products or the calendar are lost.
    Rows above the earlier mark go whoever wrote them.
    """
    checkpoint_root(warehouse.spark)
    if not warehouse.restore_run_start():
        return
    mark = warehouse.mark()
    # Insert days are folders, so only those from the mark's on are read.
    recent = F.col("load_day") >= insert_day(F.lit(mark))
    undone = staging.after_floor(warehouse.read(schemas.RAW).where(recent & (F.col("mongo_id") > F.lit(mark))))
    days = warehouse.partitions_of(schemas.STAGING, undone).checkpoint(eager=True)
    if not days.isEmpty():
        cells = touched_cells(undone).checkpoint(eager=True)
        kept = warehouse.read(schemas.RAW).where(partition_filter(days, "sale_day") & (F.col("mongo_id") <= F.lit(mark)))
        warehouse.replace_touched(schemas.STAGING, staging.stage_distinct_sales(kept), days)
        merge_cells_into(warehouse, recompute_cells(warehouse.read(schemas.STAGING), cells), cells)
    warehouse.delete_above_mark(schemas.QUARANTINE, "_id", mark)
    warehouse.delete_above_mark(schemas.RAW, "mongo_id", mark)
    warehouse.truncate(schemas.RUN_START)


def usual_categories(parsed: DataFrame) -> DataFrame:
    """(category_id, usual): the category text most loadable documents of each id carry, the least of equals."""
    counts = ingest.accepted(parsed).where("category_id is not null").groupBy("category_id", "category_code").count()
    order = F.struct(-F.col("count"), F.col("category_code"))
    return counts.groupBy("category_id").agg(F.min_by("category_code", order).alias("usual"))


def repair_missing_categories(spark: SparkSession, docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load quarantined documents that lack only the category text, with the usual text of their category id.

    ``docs`` is the collection the usual texts are learned from. A completed
    document with another fault stays in quarantine under that reason; one
    whose category no document names stays as it is. Returns the recovered
    raw rows. The load mark stays.
    """
    prepare(spark)
    checkpoint_root(spark)
    waiting = warehouse.table(schemas.QUARANTINE).where(F.col("reason") == "null_category_code").drop("reason")
    completed = parse_documents(waiting, keep_doc=True).join(usual_categories(parse_documents(docs)), "category_id")
    completed = completed.withColumn("category_code", F.col("usual")).drop("usual").checkpoint(eager=True)
    recovered = ingest.raw_sales_rows(completed, first_id=warehouse.max_id(schemas.RAW) + 1).checkpoint(eager=True)
    if not recovered.isEmpty():
        warehouse.replace_rows(schemas.RAW, recovered, "mongo_id")
        apply_new_rows(warehouse, recovered, full=False)
    if not completed.isEmpty():
        others = warehouse.table(schemas.QUARANTINE).join(completed.select("_id"), "_id", "left_anti")
        _sync_quarantine(warehouse, others.unionByName(ingest.quarantine(completed)))
    return recovered


def refresh_product_versions(warehouse: Warehouse, new_rows: DataFrame | None = None) -> None:
    """Write the table of product versions from the stored sales.

    With ``new_rows``, only products that these raw rows sell are computed
    anew, over all their sales, so late sales correct earlier periods.
    """
    raw = warehouse.table(schemas.RAW)
    if new_rows is None:
        warehouse.overwrite(schemas.PRODUCT_VERSIONS, product_versions(raw))
        return
    products = staging.after_floor(new_rows).select("product_id").distinct()
    others = warehouse.table(schemas.PRODUCT_VERSIONS).join(products, "product_id", "left_anti")
    fresh = product_versions(raw.join(products, "product_id", "left_semi"))
    warehouse.overwrite(schemas.PRODUCT_VERSIONS, others.unionByName(fresh))
