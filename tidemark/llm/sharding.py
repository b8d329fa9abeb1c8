"""Sharding documents along a Hilbert curve over their metadata.

Each metadata column is quantised into equally filled steps. The curve
visits all cells of the resulting grid, neighbours after one another, so
rows sorted by their place on it and cut into runs give shards that are
narrow in every dimension, and a filter on any of them skips most shards.
Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import keyed, read_table, row_key
from tidemark.operators.ids import assign_dense_ids

#: Each dimension has two to this power steps.
BITS = 5
_ROOM = 6


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ordinal(df: DataFrame, column: str) -> Column:
    """The column as a number that keeps its order; texts by the bytes after their common prefix."""
    if not isinstance(df.schema[column].dataType, T.StringType):
        return F.col(column).cast("double")
    least, most = df.agg(F.min(column), F.max(column)).first()
    a, b = (least or "").encode(), (most or "").encode()
    common = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), common + 1, _ROOM)), 2 * _ROOM, "0")
    return F.conv(rest, 16, 10).cast("double")


def quantised(df: DataFrame, columns: list[str]) -> list[Column]:
    """A step from 0 to ``2 ** BITS - 1`` for each column, about equally filled; null is step 0.

    The cut points are approximate quantiles over all rows.
    """
    ordinals = [_ordinal(df, c) for c in columns]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = df.agg(*[F.percentile_approx(o, shares).alias(f"c{i}") for i, o in enumerate(ordinals)]).first()

    def step(ordinal: Column, bounds: list[float] | None) -> Column:
        if bounds is None:
            return F.lit(0)
        literal = F.array(*[F.lit(float(b)) for b in bounds])
        return _bind(ordinal, lambda o: F.coalesce(F.size(F.filter(literal, lambda b: b < o)), F.lit(0)))

    return [step(o, cuts[i]) for i, o in enumerate(ordinals)]


def hilbert_index(steps: list[Column]) -> Column:
    """Place of a grid cell on the Hilbert curve.

    Going from the highest bit down, each step selects a half of every axis
    and turns the remaining cube so that the curve enters where it left the
    cube before.
    """
    n = len(steps)

    def put(x: Column, changes: dict[int, Column]) -> Column:
        return F.array(*[changes.get(i, x[i]) for i in range(n)])

    def turn(axis: int, level: Column):
        def apply(x: Column) -> Column:
            below = level - 1
            swap = (x[0].bitwiseXOR(x[axis])).bitwiseAND(below)
            return F.when(x[axis].bitwiseAND(level) != 0, put(x, {0: x[0].bitwiseXOR(below)})).otherwise(
                put(x, {0: x[0].bitwiseXOR(swap)} | ({axis: x[axis].bitwiseXOR(swap)} if axis else {}))
            )

        return apply

    def all_axes(x: Column, level: Column) -> Column:
        for axis in range(n):
            x = _bind(x, turn(axis, level))
        return x

    levels = F.array(*[F.lit(1 << b) for b in range(BITS - 1, 0, -1)])
    turned = F.aggregate(levels, F.array(*[s.cast("int") for s in steps]), all_axes)

    def gray(x: Column) -> Column:
        coded = [x[0]]
        for i in range(1, n):
            coded.append(coded[-1].bitwiseXOR(x[i]))
        return F.array(*coded)

    def joined(x: Column) -> Column:
        flip = F.aggregate(levels, F.lit(0), lambda t, level: F.when(x[n - 1].bitwiseAND(level) != 0, t.bitwiseXOR(level - 1)).otherwise(t))

        def interleave(f: Column) -> Column:
            place = F.lit(0).cast("long")
            for bit in range(BITS - 1, -1, -1):
                for axis in range(n):
                    own = F.shiftright(x[axis].bitwiseXOR(f), bit).bitwiseAND(F.lit(1))
                    place = place + F.shiftleft(own.cast("long"), bit * n + n - 1 - axis)
            return place

        return _bind(flip, interleave)

    return _bind(_bind(turned, gray), joined)


def curve_shards(docs: DataFrame, dimensions: list[str], shards: int, key: Column | None = None) -> DataFrame:
    """(document, size, text_crc32, shard, slot) for every row: where it goes.

    Rows are ordered along the curve over ``dimensions``, ties by text hash
    and id, and cut into ``shards`` runs whose row counts differ by one at
    most; ``slot`` counts from 0 within a shard. Size is the bytes of the
    text plus 8. A null text has no bytes; repeated rows get a slot each.
    ``document`` holds ``key``, id and text hash by default.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        (row_key() if key is None else key).alias("document"),
        (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        hilbert_index(quantised(docs, dimensions)).alias("place"),
        F.xxhash64("text").alias("text_hash"),
        F.col("doc_id"),
    )
    ranked = assign_dense_ids(placed, ["place", "text_hash", "doc_id"], first_id=0, id_col="rank")
    rows = max(1, ranked.count())
    # The first rank of shard s is the least r with floor(r * shards / rows) = s.
    ranked = ranked.withColumn("shard", F.expr(f"rank * {shards} div {rows}"))
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return ranked.select("document", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def sharded_documents(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``docs`` with the ``shard`` and ``slot`` of each row; columns of these names are replaced.

    Rows repeated in the input, such as those a mix takes twice, get a slot
    each. Columns of map type are not supported.
    """
    docs = docs.drop("shard", "slot")
    key = F.struct(F.col("doc_id"), F.xxhash64(*docs.columns))
    places = curve_shards(docs, dimensions, shards, key).select("document", "shard", "slot")
    rows = keyed(docs, key).dropDuplicates(["key"])
    return rows.join(places, F.col("key") == F.col("document")).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard 0 to 23 and slot of every document, in the order of a curve over source, language and length."""
    placed = curve_shards(read_table(spark, tables_dir, "documents"), ["source", "lang", "n_chars"], shards=24)
    return placed.select(
        "document.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
