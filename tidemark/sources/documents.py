"""Reading and parsing the exported document collection.

The collection arrives as rows of (``_id``, ``doc``) where ``doc`` is the
whole JSON document. Parsing uses a fixed schema in which every sale field
is read as text, so that quoted numbers survive and values can be validated
afterwards, and keeps the document's top-level keys so that an absent key
can be told apart from one holding ``null``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import json_number_text, price_amount, sale_time
from tidemark.schemas import ORDER_DOCS, SALE_FIELDS

# Every sale field is read as text and typed later.
DOCUMENT_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in SALE_FIELDS])

_SORTED_FIELDS = sorted(SALE_FIELDS)


def _as_long(name: str) -> Column:
    return F.col(f"f.{name}").try_cast("long").alias(name)


def read_order_docs(spark: SparkSession, path: str) -> DataFrame:
    """The exported collection stored as Parquet rows of (``_id``, ``doc``).

    A file of one row group is read by one task. For such exports the session
    setting ``spark.tidemark.parse.tasks`` deals the documents to that many tasks
    before they are parsed; unset, they are parsed where they are read.
    """
    docs = spark.read.schema(ORDER_DOCS).parquet(path)
    tasks = spark.conf.get("spark.tidemark.parse.tasks", None)
    return docs.repartition(int(tasks)) if tasks else docs


def documents_of_lines(lines: DataFrame) -> DataFrame:
    """(_id, doc) of JSON lines (``value``); blank lines are skipped.

    ``_id`` is the ObjectId in lower case, whether the export writes
    it as ``{"$oid": ...}`` or as a plain string.
    """
    oid = F.coalesce(F.get_json_object("value", "$._id['$oid']"), F.get_json_object("value", "$._id"))
    return lines.where(F.trim("value") != "").select(F.lower(oid).alias("_id"), F.col("value").alias("doc"))


def read_order_docs_json(spark: SparkSession, path: str) -> DataFrame:
    """The collection as JSON lines, one document per line (the usual document-store export).

    Only a line feed ends a document; a carriage return may stand inside one.
    """
    return documents_of_lines(spark.read.text(path, lineSep="\n"))


def after_mark(docs: DataFrame, mark: str | None) -> DataFrame:
    """Documents whose ``_id`` is greater than the mark; all of them without a mark.

    On Parquet the comparison is pushed into the scan, so row groups wholly
    at or below the mark are skipped.
    """
    if mark is None:
        return docs
    return docs.where(F.col("_id") > F.lit(mark))


def parse_rows(docs: DataFrame, keep_doc: bool = False, exact_price_text: bool = False) -> DataFrame:
    """Parse each row of the collection; repeated rows are not removed yet.

    Columns: ``_id``; ``has_all_fields`` (all eight sale keys present, a key
    holding null counts as present); ``missing_fields`` and ``extra_fields``
    (sorted); the four ids as 64-bit integers; ``category_code``, ``brand``
    and ``event_time`` as exact text; ``price_text``; ``price`` and ``sold_at``,
    the typed price and sale time, null where the text is none. They are typed
    here, so that every later check and output reads them. With ``keep_doc`` the
    original text is kept for quarantine. With ``exact_price_text`` a JSON
    number keeps its literal digits instead of Spark's rendering, which costs
    one more pass over the text.
    """
    keys = F.json_object_keys("doc")
    cols: list[Column] = [F.col("_id"), F.col("doc"), F.from_json("doc", DOCUMENT_FIELDS).alias("f")]
    if exact_price_text:
        cols.append(json_number_text("doc", "price").alias("price_literal"))
    parsed = docs.select(*cols)

    present = F.coalesce(keys, F.array().cast("array<string>"))
    wanted = F.array(*[F.lit(k) for k in _SORTED_FIELDS])
    missing = F.array_except(wanted, present)
    # A field with a value is there; only for nulls are the keys read, which takes another pass over the text.
    any_null = reduce(or_, [F.col(f"f.{k}").isNull() for k in _SORTED_FIELDS])
    has_all_fields = F.when(any_null, F.size(F.array_except(wanted, present)) == 0).otherwise(F.lit(True))
    extra = F.array_sort(F.filter(present, lambda k: ~k.isin("_id", *SALE_FIELDS)))
    price_text = F.col("f.price")
    if exact_price_text:
        price_text = F.coalesce(F.col("price_literal"), price_text)
    out = [F.col("_id")]
    if keep_doc:
        out.append(F.col("doc"))
    out += [
        has_all_fields.alias("has_all_fields"),
        missing.alias("missing_fields"),
        extra.alias("extra_fields"),
    ]
    out += [
        _as_long("order_id"),
        _as_long("product_id"),
        _as_long("category_id"),
        F.col("f.category_code").alias("category_code"),
        F.col("f.brand").alias("brand"),
        _as_long("user_id"),
        price_text.alias("price_text"),
        F.col("f.event_time").alias("event_time"),
        price_amount(price_text).alias("price"),
        sale_time("f.event_time").alias("sold_at"),
    ]
    return parsed.select(*out)


def parse_documents(docs: DataFrame, keep_doc: bool = False, exact_price_text: bool = False) -> DataFrame:
    """One parsed row per distinct ``_id`` (see :func:`parse_rows` for the columns).

    Parsing happens before the shuffle that removes repeated rows, so the
    shuffle carries the narrow parsed columns rather than whole documents.
    """
    return distinct_ids(parse_rows(docs, keep_doc=keep_doc, exact_price_text=exact_price_text))


def distinct_ids(parsed: DataFrame) -> DataFrame:
    """Keep one row per ``_id``; rows sharing an ``_id`` are copies of one export row."""
    return parsed.dropDuplicates(["_id"])


PARSED_COLUMNS = (
    "_id",
    "has_all_fields",
    "missing_fields",
    "extra_fields",
    "order_id",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "user_id",
    "price_text",
    "event_time",
)
