"""The derived frames most queries start from, built from a folder of tables.

A folder holds one Parquet table per name (``order_docs.parquet``,
``product_dim.parquet``, ...). :class:`SalesInputs` reads them and derives
the parsed documents, the raw sale rows a full load would write and the
staged sales, each as a lazy DataFrame, so every query declares only the
part of the plan it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.calendar import hourly_calendar
from tidemark.operators import ingest, merge, staging
from tidemark.session import new_work_dir, prepare
from tidemark.sources.documents import parse_documents, read_order_docs
from tidemark.sources.tables import read_load_mark, read_table


class SalesInputs:
    """Tables in ``tables_dir`` and the standard frames derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.tables_dir = tables_dir.rstrip("/")
        self._stored_rows: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def order_docs(self) -> DataFrame:
        return read_order_docs(self.spark, self.path("order_docs"))

    @property
    def product_dim(self) -> DataFrame:
        return self.table("product_dim")

    @property
    def hour_dim(self) -> DataFrame:
        return self.table("hour_dim")

    @property
    def product_keys(self) -> DataFrame:
        return self.table("product_keys")

    @property
    def load_state(self) -> DataFrame:
        return self.table("load_state")

    def mark(self) -> str | None:
        """The stored load mark, or None when the state row is absent."""
        return read_load_mark(self.load_state)

    def parsed(self, keep_doc: bool = False, exact_price_text: bool = False) -> DataFrame:
        """One parsed row per distinct document id."""
        return parse_documents(self.order_docs, keep_doc=keep_doc, exact_price_text=exact_price_text)

    def raw_rows(self) -> DataFrame:
        """Raw sale rows of a full load, without load ids (no numbering pass)."""
        if self._stored_rows is not None:
            return self._stored_rows
        return ingest.normalize_sales(self.parsed())

    def store_rows(self) -> SalesInputs:
        """Parse the documents now and keep the raw rows in a new folder, which later frames read.

        Spark parses all documents again for every frame of a query. One that
        combines several frames therefore calls this first.
        """
        if self._stored_rows is None:
            rows, folder = self.raw_rows(), new_work_dir(self.spark, "rows")
            rows.write.parquet(folder)
            self._stored_rows = self.spark.read.schema(rows.schema).parquet(folder)
        return self

    @cached_property
    def raw_sales(self) -> DataFrame:
        """Raw sale rows of a full load with dense ids in ``_id`` order."""
        return ingest.raw_sales_rows(self.parsed())

    def staged(self) -> DataFrame:
        """Distinct sales after the date floor with their hour keys."""
        return staging.stage_distinct_sales(self.raw_rows())

    def fact_cells(self) -> DataFrame:
        """Sales count and revenue per hour and product, without ids."""
        return staging.hourly_product_sales(self.staged())

    def latest_products(self) -> DataFrame:
        """One row per staged product with the attributes of its newest sale."""
        return staging.latest_product_attributes(self.raw_rows())

    def staged_calendar(self, existing: DataFrame | None = None) -> DataFrame:
        """Calendar covering every hour of every day the staged sales span.

        With ``existing`` rows, those are kept and only missing hours added.
        """
        # Deduplication changes no bound, so the bounds skip the distinct step.
        sales = staging.after_floor(self.raw_rows())
        bounds = sales.agg(
            F.to_date(F.min("event_time")).alias("first_date"), F.to_date(F.max("event_time")).alias("last_date")
        )
        hours = hourly_calendar(bounds)
        if existing is None:
            return hours
        return existing.select(*schemas.HOUR_DIM_COLUMNS).unionByName(merge.insert_missing(existing, hours, ["date_key"]))

    def upserted_products(self) -> DataFrame:
        """The given product dimension upserted with the staged products."""
        return merge.upsert_product_dim(self.product_dim, self.latest_products())

    def star_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(facts, calendar, products) as a load from scratch leaves them."""
        self.store_rows()
        return self.fact_cells(), self.staged_calendar(), self.latest_products()


def is_new(mark: str | None):
    """Predicate on ``mongo_id``: above the mark, or every row without one."""
    if mark is None:
        return F.lit(True)
    return F.col("mongo_id") > F.lit(mark)
