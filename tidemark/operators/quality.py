"""Data quality operators: repeated keys, dependency conflicts and constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import insert_seconds
from tidemark.schemas import DATE_FLOOR, STAGED_COLUMNS

DAY_SECONDS = 86400


def duplicate_groups(df: DataFrame, keys: list[str], more_than: int) -> DataFrame:
    """Key combinations seen more than ``more_than`` times; nulls group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)


def duplicate_details(raw: DataFrame, keys: list[str], time_col: str = "event_time") -> DataFrame:
    """Fully repeated rows with their count and their times joined by commas.

    Every row of a group has the same time, so the text is the group's time
    repeated ``n`` times; it is built from the count instead of collecting
    the group's rows.
    """
    groups = duplicate_groups(raw, keys, 1)
    stamp = F.date_format(F.col(time_col), "yyyy-MM-dd HH:mm:ss")
    return groups.withColumn("event_times", F.array_join(F.array_repeat(stamp, F.col("n").cast("int")), ","))


def dependency_violations(df: DataFrame, key: str, dependent: str) -> DataFrame:
    """Keys with more than one distinct dependent value; null counts as a value.

    ``count_distinct`` skips nulls, so a null is added back as one value.
    Spark aggregates (key, value) pairs before the key shuffle, so a key on
    a tenth of the rows costs one row per value per task.
    """
    n_values = F.count_distinct(dependent) + F.max(F.when(F.col(dependent).isNull(), 1).otherwise(0))
    return df.groupBy(key).agg(n_values.alias("n_values")).where(F.col("n_values") > 1)


def _primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or occurs more than once."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return counted.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("c") > 1), F.col("c"))), F.lit(0)).cast("long").alias("violations")
    )


def constraint_violations(df: DataFrame, primary_key: str | None, length_limits, prefix=(), not_null=()) -> DataFrame:
    """One row per rule with its number of violating rows.

    Rules: ``primary_key`` (null or repeated key), ``max_length_N`` per
    column (non-null values longer than N characters) and ``not_null``.
    ``prefix`` is a tuple of (name, value) columns put in front, such as the
    table name.
    """
    lengths = [
        F.count_if(F.char_length(F.col(c)) > limit).alias(f"max_length_{limit}|{c}")
        for c, limit in length_limits
    ] + [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in not_null]
    parts = []
    if primary_key is not None:
        pk = _primary_key_violations(df, primary_key).select(
            F.lit("primary_key").alias("rule"), F.lit(primary_key).alias("column_name"), "violations"
        )
        parts.append(pk)
    if lengths:
        counts = df.agg(*lengths)
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name.split("|")[0]).alias("rule"),
                            F.lit(name.split("|")[1]).alias("column_name"),
                            F.col(f"`{name}`").cast("long").alias("violations"),
                        )
                        for name in counts.columns
                    ]
                )
            )
        )
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if prefix:
        out = out.select(*[F.lit(v).alias(n) for n, v in prefix], *out.columns)
    return out


def foreign_key_violations(cells: DataFrame, hours: DataFrame, products: DataFrame) -> DataFrame:
    """Fact cells whose hour or product has no dimension row; null keys never violate."""
    hour_keys = hours.select("date_key").distinct().withColumn("_hour", F.lit(True))
    product_keys = products.select(F.col("id").alias("product_hash")).distinct().withColumn("_product", F.lit(True))
    flagged = (
        cells.select("date_key", "product_hash")
        .join(hour_keys, "date_key", "left")
        .join(product_keys, "product_hash", "left")
        .select(
            "date_key",
            "product_hash",
            (F.col("date_key").isNotNull() & F.col("_hour").isNull()).alias("missing_hour"),
            (F.col("product_hash").isNotNull() & F.col("_product").isNull()).alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_hour") | F.col("missing_product"))


def dimension_drift(old: DataFrame, new_rows: DataFrame) -> DataFrame:
    """How an upsert of ``new_rows`` changes ``old``: new products and changed attributes."""
    o = old.select(F.col("id"), F.col("category_code").alias("old_category_code"), F.col("brand").alias("old_brand"))
    n = new_rows.select(F.col("id"), F.col("category_code").alias("new_category_code"), F.col("brand").alias("new_brand"))
    joined = n.join(o.withColumn("_known", F.lit(True)), "id", "left")
    cat_changed = ~F.col("old_category_code").eqNullSafe(F.col("new_category_code"))
    brand_changed = ~F.col("old_brand").eqNullSafe(F.col("new_brand"))
    change = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(cat_changed & brand_changed, F.lit("both"))
        .when(brand_changed, F.lit("brand"))
        .when(cat_changed, F.lit("category_code"))
    )
    return joined.select(
        "id", change.alias("change"), "old_category_code", "new_category_code", "old_brand", "new_brand"
    ).where(F.col("change").isNotNull())


def cross_run_copies(raw: DataFrame, mark: str | None, floor: str = DATE_FLOOR) -> DataFrame:
    """New rows (above the mark) repeating a sale already loaded at or below it.

    Sales compare on the ten staged values with nulls equal. For each new
    copy: the earliest matching old document and the whole days between the
    two insert times.
    """
    from tidemark.operators.staging import after_floor

    rows = after_floor(raw, floor)
    full = rows.select("mongo_id", *_staged_exprs())
    if mark is None:
        return full.limit(0).select(F.col("mongo_id"), F.col("mongo_id").alias("first_mongo_id"), F.lit(0).cast("long").alias("lag_days"))
    old = full.where(F.col("mongo_id") <= F.lit(mark))
    new = full.where(F.col("mongo_id") > F.lit(mark))
    first_old = old.groupBy(*STAGED_COLUMNS).agg(F.min("mongo_id").alias("first_mongo_id")).alias("o")
    on = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in STAGED_COLUMNS]
    matched = new.alias("n").join(first_old, on, "inner").select("n.mongo_id", "o.first_mongo_id")
    lag = F.floor((insert_seconds("mongo_id") - insert_seconds("first_mongo_id")) / DAY_SECONDS).cast("long")
    return matched.select("mongo_id", "first_mongo_id", lag.alias("lag_days"))


def _staged_exprs():
    from tidemark.functions.calendar import hour_key

    return [
        "event_time",
        "order_id",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "user_id",
        "price",
        "product_hash",
        hour_key("event_time").alias("date_key"),
    ]


def order_line_collapses(raw: DataFrame, floor: str = DATE_FLOOR) -> DataFrame:
    """Per order: raw lines, staged lines and how many deduplication merged."""
    from tidemark.operators.staging import after_floor, staged_columns

    groups = staged_columns(after_floor(raw, floor)).groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_order = groups.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("c").cast("long").alias("raw_lines"),
        F.count(F.lit(1)).alias("staged_lines"),
        F.max("c").alias("_largest"),
    )
    return per_order.where(F.col("_largest") > 1).select(
        "order_id", "raw_lines", "staged_lines", (F.col("raw_lines") - F.col("staged_lines")).alias("collapsed")
    )


def redelivered_docs(docs: DataFrame) -> DataFrame:
    """Document ids delivered more than once, with copies and distinct texts.

    Only ids are shuffled to find the repeated ones; the document texts of
    those ids alone are then compared.
    """
    repeated = docs.groupBy("_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    texts = docs.join(repeated.select("_id"), "_id", "left_semi").groupBy("_id").agg(F.count_distinct("doc").alias("distinct_docs"))
    return repeated.join(texts, "_id").select("_id", "copies", "distinct_docs")


def key_violations(df: DataFrame, key: list[str], nulls_allowed: bool = False) -> int:
    """Rows whose key, of one or more columns, is repeated or has a null.

    With ``nulls_allowed`` a key with a null never violates, as in a unique
    constraint; without, as in a primary key, it always does.
    """
    complete = F.lit(True)
    for column in key:
        complete = complete & F.col(column).isNotNull()
    bad = (complete & (F.col("n") > 1)) | (~complete & F.lit(not nulls_allowed))
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("long").alias("violations")).first()[0]


def count_where(df: DataFrame, condition: Column) -> int:
    """Rows for which the condition holds; null does not."""
    return df.agg(F.count_if(condition)).first()[0]


def attribute_history(staged: DataFrame, current: DataFrame) -> DataFrame:
    """First and last sale of each (product, category, brand), nulls equal.

    ``wins`` marks the description that ``current``, the product dimension by
    key, holds.
    """
    described = staged.groupBy("product_id", "product_hash", "category_code", "brand").agg(
        F.min("event_time").alias("first_sale"), F.max("event_time").alias("last_sale")
    )
    kept = current.select(F.col("id").alias("product_hash"), F.struct("category_code", "brand").alias("kept"))
    wins = F.struct("category_code", "brand").eqNullSafe(F.col("kept"))
    return described.join(kept, "product_hash", "left").select(
        "product_id", "category_code", "brand", "first_sale", "last_sale", wins.alias("wins")
    )
