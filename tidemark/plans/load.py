"""The daily load: documents above the mark into the star schema.

One function, :func:`run_load`, covers the first load, the daily
incremental run, a run with nothing new and a rebuild from scratch:

1. read the stored mark; with no mark, or an empty raw table, read every
   document and restart raw ids at 1, otherwise only documents above it;
2. parse, count what was seen, and stop without touching any table when no
   complete document is new;
3. write quarantined documents and raw rows (ids continue above the raw
   rows at or below the mark, so a retry reuses the same ids);
4. restage the sale days the new rows touch, from all raw rows of those days;
5. add the calendar hours the staged sales span that are missing;
6. upsert the product dimension from the newest sale of each product;
7. recompute the fact cells the new rows touch, from all staged sales, and
   merge them (a late sale corrects its hour; a re-sent copy of an earlier
   sale changes nothing);
8. write the new mark last.

Every write before the mark replaces what it writes, so rerunning an
interrupted load gives the tables an uninterrupted load gives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.calendar import hour_key, hourly_calendar
from tidemark.functions.keys import insert_day
from tidemark.operators import ingest, merge, staging
from tidemark.operators.ids import assign_dense_ids
from tidemark.session import checkpoint_root, prepare
from tidemark.sources.documents import after_mark, distinct_ids, parse_rows
from tidemark.sources.tables import partition_filter
from tidemark.sources.warehouse import Warehouse

FACT_KEYS = ["date_key", "product_hash"]


@dataclass(frozen=True)
class LoadReport:
    """What one run saw and did."""

    docs_seen: int
    docs_valid: int
    last_valid_id: str | None
    skipped: bool


class StrictLoadError(ValueError):
    """A strict load found rows that break the tables' rules, and wrote nothing."""

    def __init__(self, bad_documents: int, first_bad_id: str | None, first_reason: str | None, conflicting_products: int):
        super().__init__(
            f"{bad_documents} documents cannot be loaded (first: {first_bad_id}, {first_reason}); "
            f"{conflicting_products} products have more than one description"
        )
        self.bad_documents = bad_documents
        self.first_bad_id = first_bad_id
        self.first_reason = first_reason
        self.conflicting_products = conflicting_products


def check_strictly(parsed: DataFrame, loaded: DataFrame | None, floor: str = schemas.DATE_FLOOR) -> None:
    """Raise :class:`StrictLoadError` for rejected documents or products described in two ways.

    ``loaded`` are the raw rows already stored; descriptions are compared over
    these and the new ones.
    """
    rejects = ingest.quarantine(parsed)
    bad = rejects.agg(F.count(F.lit(1)), F.min("_id"), F.min_by("reason", "_id")).first()
    described = ["event_time", "product_hash", "category_code", "brand"]
    rows = ingest.normalize_sales(parsed).select(*described)
    if loaded is not None:
        rows = rows.unionByName(loaded.select(*described))
    pairs = staging.after_floor(rows, floor).select(*described[1:]).distinct()
    conflicts = pairs.groupBy("product_hash").count().where("count > 1").count()
    if bad[0] or conflicts:
        raise StrictLoadError(*bad, conflicts)


def _noop(_: str) -> None:
    return None


def parse_for_load(docs: DataFrame) -> DataFrame:
    """Parsed documents, keeping the original text only for quarantined ones.

    The text is dropped before the shuffle that removes repeated rows, so a
    4 KB document crosses the network only when it is rejected.
    """
    rows = parse_rows(docs, keep_doc=True).drop("missing_fields", "extra_fields", "price_text", "event_time")
    outcome = ingest.document_outcome()
    rows = rows.withColumn("doc", F.when(outcome.isNotNull() & F.col("has_all_fields"), F.col("doc")))
    return distinct_ids(rows)


def ingest_counts(parsed: DataFrame) -> tuple[int, int, str | None]:
    """(documents seen, complete documents, greatest complete ``_id``)."""
    row = parsed.agg(
        F.count(F.lit(1)).alias("seen"),
        F.count_if(F.col("has_all_fields")).alias("valid"),
        F.max(F.when(F.col("has_all_fields"), F.col("_id"))).alias("last"),
    ).first()
    return int(row["seen"]), int(row["valid"]), row["last"]


@dataclass(frozen=True)
class IngestResult:
    """Outcome of writing one load's documents to raw and quarantine."""

    report: LoadReport
    mark_before: str | None
    full: bool
    new_rows: DataFrame | None = None


def ingest_step(
    spark: SparkSession,
    docs: DataFrame,
    warehouse: Warehouse,
    from_scratch: bool = False,
    after_write: Callable[[str], None] | None = None,
    strict: bool = False,
) -> IngestResult:
    """Create the tables if needed, then write new raw rows and rejects.

    With no mark, or an empty raw table, every document is read and raw ids
    restart at 1; otherwise only documents above the mark are read and ids
    continue above the raw rows at or below it. Nothing is written when no
    complete document is new, or when ``strict`` finds a fault.
    """
    prepare(spark)
    checkpoint_root(spark)
    notify = after_write or _noop
    if not from_scratch:
        warehouse.create_tables()

    mark = None if from_scratch else warehouse.mark()
    full = mark is None or warehouse.table(schemas.RAW).isEmpty()
    if full:
        mark = None
        incoming = docs
        first_id = 1
    else:
        incoming = after_mark(docs, mark)
        first_id = last_raw_id(warehouse, mark) + 1

    parsed = parse_for_load(incoming).checkpoint(eager=True)
    if strict:
        check_strictly(parsed, None if full else warehouse.table(schemas.RAW))
    if from_scratch:
        warehouse.reset_tables()
        warehouse.create_tables()
    seen, valid, last_valid = ingest_counts(parsed)
    if valid == 0:
        return IngestResult(LoadReport(seen, valid, last_valid, skipped=True), mark, full)
    if not full:
        warehouse.note_run_start()
    elif not from_scratch:
        warehouse.truncate(schemas.RUN_START)

    warehouse.replace_above_mark(schemas.QUARANTINE, ingest.quarantine(parsed), "_id", mark)
    notify(schemas.QUARANTINE)
    # Numbering already checkpoints the ranged rows, so this frame is stable.
    new_raw = ingest.raw_sales_rows(parsed, first_id=first_id)
    warehouse.replace_above_mark(schemas.RAW, new_raw, "mongo_id", mark)
    notify(schemas.RAW)
    return IngestResult(LoadReport(seen, valid, last_valid, skipped=False), mark, full, new_raw)


def last_raw_id(warehouse: Warehouse, mark: str) -> int:
    """Largest raw id among rows at or below the mark.

    Ids follow document id order across loads and the insert day is part
    of the document id, so that row lies in the latest insert day that has
    rows at or below the mark; the mark's own day is read first and the
    whole table only when that day holds none.
    """
    raw = warehouse.read(schemas.RAW).where(F.col("mongo_id") <= F.lit(mark))
    top = raw.where(F.col("load_day") == insert_day(F.lit(mark))).agg(F.max("id")).first()[0]
    if top is None:
        top = raw.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return int(top)


def write_mark(warehouse: Warehouse, value: str | None) -> None:
    """Store the new load mark; a null value leaves the state unchanged."""
    warehouse.overwrite(schemas.META, merge.upsert_state(warehouse.table(schemas.META), value))


def run_load(
    spark: SparkSession,
    docs: DataFrame,
    warehouse: Warehouse,
    from_scratch: bool = False,
    floor: str = schemas.DATE_FLOOR,
    after_write: Callable[[str], None] | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load the documents above the stored mark into ``warehouse``.

    ``from_scratch`` empties every destination table first. ``after_write``
    is called with each table name once that table is written, e.g. for
    progress reporting. ``strict`` raises :class:`StrictLoadError` before the
    first write instead of setting faulty documents aside.
    """
    notify = after_write or _noop
    step = ingest_step(spark, docs, warehouse, from_scratch=from_scratch, after_write=notify, strict=strict)
    if step.report.skipped:
        return step.report
    apply_new_rows(warehouse, step.new_rows, step.full, floor, notify)
    write_mark(warehouse, step.report.last_valid_id)
    notify(schemas.META)
    return step.report


def apply_new_rows(
    warehouse: Warehouse,
    new_rows: DataFrame,
    full: bool,
    floor: str = schemas.DATE_FLOOR,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Bring staging, calendar, products and facts up to date with new raw rows.

    ``new_rows`` are raw rows already written to the warehouse; ``full``
    says they are the whole raw table, which restages everything and spares
    reading the table back.
    """
    notify = after_write or _noop
    raw_all = new_rows if full else warehouse.read(schemas.RAW)
    new_sales = staging.after_floor(new_rows, floor)

    # Staging: restage the touched sale days from every raw row of those days.
    # The set of days is bounded by the calendar span, not by the data volume.
    if full:
        warehouse.overwrite(schemas.STAGING, staging.stage_distinct_sales(raw_all, floor))
    else:
        days = new_sales.select(F.to_date("event_time").alias("sale_day")).distinct()
        day_rows = raw_all.where(partition_filter(days, "sale_day"))
        warehouse.replace_partitions(schemas.STAGING, staging.stage_distinct_sales(day_rows, floor))
    notify(schemas.STAGING)
    staged_all = warehouse.read(schemas.STAGING)

    extend_calendar(warehouse)
    notify(schemas.DIM_DATE)

    # Products: the newest sale of each product decides its attributes. The
    # newest sale per product is kept in its own small table and merged with
    # the new rows' newest sales, so raw is not scanned.
    fresh = staging.newest_sales(new_rows, floor)
    newest = fresh if full else staging.merge_newest(warehouse.table(schemas.PRODUCT_LATEST), fresh)
    warehouse.overwrite(schemas.PRODUCT_LATEST, newest)
    products = warehouse.table(schemas.PRODUCT_LATEST).select("id", "category_code", "brand")
    warehouse.overwrite(schemas.DIM_PRODUCTS, merge.upsert_product_dim(warehouse.table(schemas.DIM_PRODUCTS), products))
    notify(schemas.DIM_PRODUCTS)

    if full:
        fresh_cells = staging.hourly_product_sales(staged_all.select(*schemas.STAGED_COLUMNS))
    else:
        fresh_cells = recompute_cells(staged_all, touched_cells(new_sales))
    merge_cells_into(warehouse, fresh_cells)
    notify(schemas.FACT)


def extend_calendar(warehouse: Warehouse) -> None:
    """Add the missing hours of every day that the staged sales span; existing rows win.

    Staging is partitioned by day, so its span takes no column of its files.
    """
    bounds = warehouse.read(schemas.STAGING).agg(F.min("sale_day").alias("first_date"), F.max("sale_day").alias("last_date"))
    warehouse.append(schemas.DIM_DATE, merge.insert_missing(warehouse.table(schemas.DIM_DATE), hourly_calendar(bounds), ["date_key"]))


def touched_cells(new_sales: DataFrame) -> DataFrame:
    """Distinct (date_key, product_hash) cells of new sales after the floor."""
    return new_sales.select(hour_key("event_time").alias("date_key"), "product_hash").distinct()


def recompute_cells(staged_all: DataFrame, cells: DataFrame) -> DataFrame:
    """Count and revenue of the given cells over every staged sale in them.

    Staging is partitioned by sale day, so only the touched days are read.
    """
    days = cells.select(F.to_date(F.col("date_key").cast("string"), "yyyyMMddHH").alias("sale_day")).distinct()
    rows = staged_all.where(partition_filter(days, "sale_day")).join(cells, FACT_KEYS, "left_semi")
    return staging.hourly_product_sales(rows)


def merge_cells_into(warehouse: Warehouse, fresh_cells: DataFrame, touched: DataFrame | None = None) -> None:
    """Merge recomputed cells into the stored facts, rewriting only their days.

    Matched cells keep their ids and take both measures; new cells get
    dense ids above the largest stored id. ``touched`` names the cells that
    were recomputed, if some of them may have no sales left: those are deleted.
    """
    facts_all = warehouse.read(schemas.FACT)
    top = int(facts_all.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    cols = list(schemas.FACT_COLUMNS)
    if top == 0:
        numbered = assign_dense_ids(fresh_cells.select(*FACT_KEYS, "sales_count", "price"), FACT_KEYS)
        warehouse.overwrite(schemas.FACT, numbered.select(*cols))
        return
    fresh_cells = fresh_cells.select(*FACT_KEYS, "sales_count", "price").checkpoint(eager=True)
    replaced = fresh_cells.select(*FACT_KEYS) if touched is None else touched.select(*FACT_KEYS)
    day_keys = warehouse.partitions_of(schemas.FACT, replaced)
    facts_days = facts_all.where(partition_filter(day_keys, "day_key")).select(*schemas.FACT_COLUMNS)
    untouched = facts_days.join(replaced, FACT_KEYS, "left_anti")
    matched = facts_days.select("id", *FACT_KEYS).join(fresh_cells, FACT_KEYS, "inner")
    new_cells = fresh_cells.join(facts_days.select(*FACT_KEYS), FACT_KEYS, "left_anti")
    numbered = assign_dense_ids(new_cells, FACT_KEYS, first_id=top + 1)
    merged = untouched.select(*cols).unionByName(matched.select(*cols)).unionByName(numbered.select(*cols))
    if touched is None:
        warehouse.replace_partitions(schemas.FACT, merged)
    else:
        warehouse.replace_touched(schemas.FACT, merged, day_keys)
