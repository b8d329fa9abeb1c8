"""Which columns of a table determine others, but for a few exceptions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

FOUND = "determinant string, dependent string, exceptions long"
#: (determinant, dependent)
Pair = tuple[frozenset[str], str]
#: A set of columns is first tried on one in so many values of one of them.
PARTS = 8
#: Sets of columns counted in one pass; each sends every row once.
SETS_AT_ONCE = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column_dependencies(rows: DataFrame, exceptions_percent: int = 1) -> DataFrame:
    """The least sets of columns that determine another column of ``rows``.

    ``exceptions`` is the least number of rows to leave out so that rows equal
    in the determinant are equal in the dependent column; at most
    ``exceptions_percent`` of all rows may be. Nulls compare equal. The empty
    determinant stands for a column that is constant but for the exceptions.

    Sets are searched by size. More columns never need more exceptions, so a
    set is not tried for a column that a part of it determines already, nor
    if a set around it fails: from two columns on, the widest sets still
    possible are tried first. Fewer rows never need more exceptions either,
    so a set that fails on a part of the rows is out without a look at the
    rest. Values are counted for the sets that remain over all rows, a few sets
    at a time, and the most frequent dependent value of each group stays. Both
    steps are aggregated per task first, so a value on many rows does not slow them.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    columns, total = rows.columns, rows.count()
    found: dict[Pair, int] = {}
    failed: set[Pair] = set()

    def undecided(chosen: frozenset[str], dependent: str) -> bool:
        known = any(d == dependent and x <= chosen for x, d in found)
        return not known and not any(d == dependent and chosen <= x for x, d in failed)

    def sets_of(size: int) -> list[Pair]:
        pairs = [(frozenset(x), d) for x in combinations(columns, size) for d in columns if d not in x]
        return [pair for pair in pairs if undecided(*pair)]

    def fails(exceptions: int) -> bool:
        return 100 * exceptions > exceptions_percent * total

    def decide(pairs: list[Pair]) -> dict[Pair, int]:
        """Note the pairs that fail; returns the exceptions of the others."""
        for column in columns:
            mine = [pair for pair in pairs if column == min(pair[0], default=None)]
            if mine:
                part = rows.where(F.pmod(F.xxhash64(column), F.lit(PARTS)) == 0)
                failed.update(pair for pair, n in _exceptions(part, part.count(), mine).items() if fails(n))
        exceptions = _exceptions(rows, total, [pair for pair in pairs if pair not in failed])
        failed.update(pair for pair, n in exceptions.items() if fails(n))
        return {pair: n for pair, n in exceptions.items() if not fails(n)}

    with _shuffles_removed(spark):
        for size in range(len(columns)):
            if size > 1 and sets_of(size):
                wide: list[Pair] = []
                for more in range(len(columns) - 1, size, -1):
                    wide += [(x, d) for x, d in sets_of(more) if not any(d == e and x < y for y, e in wide)]
                decide(wide)
            found |= decide(sets_of(size))
    return spark.createDataFrame([(",".join(sorted(x)), d, n) for (x, d), n in found.items()], FOUND)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, each query's shuffle files are removed when it ends, not when their plan is forgotten."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _exceptions(rows: DataFrame, total: int, pairs: list[Pair]) -> dict[Pair, int]:
    """The least number of the ``total`` rows to leave out, for each pair."""
    pairs = sorted(pairs, key=lambda pair: sorted(pair[0] | {pair[1]}))
    groups = list(dict.fromkeys(x | {d} for x, d in pairs))
    found: dict[Pair, int] = {}
    for i in range(0, len(groups), SETS_AT_ONCE):
        some = [pair for pair in pairs if pair[0] | {pair[1]} in groups[i : i + SETS_AT_ONCE]]
        kept = _rows_kept(rows, some)
        found |= {pair: total - kept.get(pair, 0) for pair in some}
    return found


def _rows_kept(rows: DataFrame, pairs: list[Pair]) -> dict[Pair, int]:
    """For each (determinant, dependent), the rows that have the most frequent dependent value of their group."""
    columns = rows.columns
    dependents: dict[frozenset[str], list[str]] = {}
    for determinant, dependent in pairs:
        dependents.setdefault(determinant | {dependent}, []).append(dependent)
    # grouping_id has a bit for each column, the first one highest, set where the column is not grouped by.
    numbers = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in group): group for group in dependents}
    counts = rows.groupingSets([sorted(group) for group in dependents], *columns).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n")
    )
    asked = F.coalesce(*[F.when(F.col("_set") == n, F.array(*map(F.lit, dependents[group]))) for n, group in numbers.items()])
    each = counts.withColumn("_dependent", F.explode(asked))
    groups = [F.when(F.col("_dependent") != c, F.col(c)).alias(c) for c in columns]
    largest = each.groupBy("_set", "_dependent", *groups).agg(F.max("_n").alias("_n"))
    sums = largest.groupBy("_set", "_dependent").agg(F.sum("_n").alias("_n")).collect()
    return {(numbers[r["_set"]] - {r["_dependent"]}, r["_dependent"]): r["_n"] for r in sums}
