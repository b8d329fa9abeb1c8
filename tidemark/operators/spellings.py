"""Names that are probably one name in several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import connected_components
from tidemark.session import checkpoint_root

# From this length on, pieces are looked for anywhere in the shorter name: the number
# of places where they fit grows with the cube of the length, that of all places doesn't.
LONG = 40

# One edit is allowed for every five characters of the longer name. A name of n
# characters is cut into n div 5 + 1 pieces, one more than the edits allowed, so
# a similar name holds one of the pieces unchanged. Counting edits from the left
# shows that for some piece i exactly i edits come before it. That leaves few
# places where the shorter name can hold it. Pieces of long names have 4 or 5
# characters; names similar in length share the number of binary digits of it.
_PIECES = f"""
transform(sequence(0, n div 5), i -> struct(
    if(n < {LONG}, n, -length(bin(n))) AS size, if(n < {LONG}, i, 0) AS piece,
    substr(name, i * n div (n div 5 + 1) + 1, (i + 1) * n div (n div 5 + 1) - i * n div (n div 5 + 1)) AS part))
"""
_PLACES = f"""
if(n >= {LONG}, array(), flatten(transform(sequence(n, least(n * 5 div 4, {LONG} - 1)), size ->
    flatten(transform(sequence(0, size div 5), i ->
        transform(
            filter(
                sequence(-i, i),
                shift -> abs(shift - n + size) <= size div 5 - i
                     AND i * size div (size div 5 + 1) + shift >= 0
                     AND (i + 1) * size div (size div 5 + 1) + shift <= n),
            shift -> struct(
                size, i AS piece,
                substr(name, i * size div (size div 5 + 1) + shift + 1,
                       (i + 1) * size div (size div 5 + 1) - i * size div (size div 5 + 1)) AS part)))))))
"""
_ANYWHERE = f"""
if(n * 5 div 4 < {LONG}, array(), flatten(transform(array(length(bin(n)), length(bin(n * 5 div 4))), digits ->
    flatten(transform(sequence(4, 5), width ->
        transform(sequence(1, n - width + 1), start -> struct(-digits AS size, 0 AS piece, substr(name, start, width) AS part)))))))
"""


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (kind, a, b) of different names whose edit distance is at most a fifth of the longer one's length.

    ``names`` has distinct rows (kind, name). Only names that share a piece
    at a fitting place are compared, and no such pair is missed.
    """
    sized = names.select("kind", "name", F.char_length("name").alias("n"))
    longer = sized.select("kind", F.col("name").alias("b"), F.explode(F.expr(_PIECES)).alias("key"))
    key = "struct<size:bigint,piece:bigint,part:string>"
    longer = longer.withColumn("key", F.col("key").cast(key))
    places = F.concat(*[F.expr(places).cast(f"array<{key}>") for places in (_PLACES, _ANYWHERE)])
    shorter = sized.select("kind", F.col("name").alias("a"), F.explode(F.array_distinct(places)).alias("key"))
    fits = F.char_length("b").between(F.char_length("a"), F.char_length("a") * 5 / 4)
    pairs = shorter.join(longer, ["kind", "key"]).where((F.col("a") != F.col("b")) & fits).select("kind", "a", "b").distinct()
    return pairs.where(5 * F.levenshtein("a", "b") <= F.char_length("b"))


def spelling_groups(values: DataFrame) -> DataFrame:
    """Groups of values that are linked by similar spelling, directly or through others.

    ``values`` has distinct rows (column_name, value, lines). Values are
    compared in lower case without outer spaces. Returns the values that have
    company, each with ``preferred``, its group's value with the most lines
    (on a tie the first by code point).
    """
    checkpoint_root(values.sparkSession)
    values = values.withColumn("name", F.struct(F.col("column_name").alias("kind"), F.lower(F.trim("value")).alias("name")))
    values = values.checkpoint(eager=True)
    links = similar_names(values.select("name.*").distinct())
    a, b = F.struct("kind", F.col("a").alias("name")), F.struct("kind", F.col("b").alias("name"))
    # A name and all it is linked to form one basket.
    baskets = links.select(a.alias("order_id"), F.explode(F.array(a, b)).alias("product_id")).distinct()
    groups = connected_components(baskets).select(F.col("product_id").alias("name"), "component")
    placed = values.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
    best = placed.groupBy("component").agg(
        F.min_by("value", F.struct(-F.col("lines"), F.col("value"))).alias("preferred"), F.count(F.lit(1)).alias("members")
    )
    return placed.join(best.where("members > 1"), "component").select("column_name", "value", "lines", "preferred")
