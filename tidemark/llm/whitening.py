"""Whitening of embeddings, with principal components found by slicing the spectrum.

How many eigenvalues of a symmetric matrix lie above a number is the count of
positive pivots when the matrix, less that number on its diagonal, is
factored as LDLᵀ. Such counts isolate each leading eigenvalue in an interval
of its own, Rayleigh quotient iteration converges in it, and two more counts
certify which number the eigenvalue has. Sums over all vectors are made in
tasks; only the covariance matrix reaches the session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, read_table, saved

#: Steps into which a unit of an embedding's entries is divided, and the number that entry 0 becomes.
STEPS, ZERO = 64, 1_000_000
#: Eigenvalues closer than this share of the largest count as one of several dimensions.
SAME = 1e-11
#: Eigenvalues below this share of the largest are rounding errors of zero.
NOTHING = 1e-12


def positive_pivots(matrix: np.ndarray) -> int:
    """Positive eigenvalues of a symmetric matrix, by the signs of D in its pivoted LDLᵀ factors."""
    rest, positive = matrix.copy(), 0
    while len(rest):
        diagonal, size = np.abs(np.diag(rest)), len(rest)
        aside = np.abs(rest - np.diag(np.diag(rest)))
        i, j = divmod(int(aside.argmax()), size)
        # A block of two where the diagonal is small beside the greatest other entry keeps the factors bounded.
        block = [int(diagonal.argmax())] if diagonal.max() >= 0.64 * aside[i, j] else [i, j]
        pivot = rest[np.ix_(block, block)]
        if len(block) == 1:
            if pivot[0, 0] == 0:
                return positive  # all that is left is zero
            positive += int(pivot[0, 0] > 0)
        else:
            positive += 1  # its determinant is negative, so one eigenvalue is positive and one negative
        others = np.setdiff1d(np.arange(size), block)
        columns = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - columns @ np.linalg.solve(pivot, columns.T)
        rest = (rest + rest.T) / 2
    return positive


def _quotient_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to the rows of ``found``."""
    identity = np.eye(len(matrix))

    def solve(value: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # exactly an eigenvalue
            vector = np.linalg.solve(matrix - np.nextafter(value, np.inf) * identity + 1e-300 * identity, vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(seed).normal(size=len(matrix))
    for _ in range(3):
        vector = solve(shift, vector)
    value, change = float(vector @ matrix @ vector), np.inf
    for _ in range(20):
        vector = solve(value, vector)
        new = float(vector @ matrix @ vector)
        if abs(new - value) >= change:
            break
        value, change = new, abs(new - value)
    return value, vector


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues that are not zero, falling, and their unit eigenvectors as rows."""
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max()) if size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((0, size))
    matrix, identity = covariance / scale, np.eye(size)
    above: dict[float, int] = {NOTHING: positive_pivots(matrix - NOTHING * identity), 1.0 + SAME: 0}

    def count(value: float) -> int:
        if value not in above:
            above[value] = positive_pivots(matrix - value * identity)
        return above[value]

    values, vectors = np.zeros(0), np.zeros((0, size))
    while len(values) < min(k, above[NOTHING]):
        number = len(values) + 1
        low = max(x for x, n in above.items() if n >= number)
        high = min(x for x, n in above.items() if n < number)
        inside = above[low] - above[high]
        if inside > 1 and high - low > SAME:
            count((low + high) / 2)
            continue
        new = [_quotient_iteration(matrix, (low + high) / 2, vectors, number)]
        if inside == 1:
            value = new[0][0]
            if not low <= value <= high or count(value - SAME) != number or count(value + SAME) != number - 1:
                if high - low > SAME:  # it went to another eigenvalue: start nearer
                    count((low + high) / 2)
                    continue
        else:  # equal eigenvalues: any directions at right angles will do
            while len(new) < inside:
                taken = np.vstack([vectors, *[v for _, v in new]])
                new.append(_quotient_iteration(matrix, (low + high) / 2, taken, number + len(new)))
        new.sort(key=lambda pair: -pair[0])
        values = np.append(values, [value for value, _ in new])
        vectors = np.vstack([vectors, *[vector for _, vector in new]])
    return values[:k] * scale, vectors[:k]


class Whitener(NamedTuple):
    """What was learned from ``n`` vectors of whole numbers."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, entries: np.ndarray) -> np.ndarray:
        """Entries less their means. The whole parts are taken off first, so nothing is rounded before."""
        whole = [round(Fraction(s, self.n)) for s in self.sums]
        rest = [float(Fraction(s, self.n) - w) for s, w in zip(self.sums, whole)]
        return (entries - np.array(whole, np.int64)) - np.array(rest)

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        """Each vector's place along the components, in standard deviations."""
        return self.centred(entries) @ self.components.T / np.sqrt(self.values)

    def deviations(self, entries: np.ndarray) -> list[int | None]:
        """Exact squared distance of n times each vector from the sums; null beyond 64 bits."""
        lowest, highest = int(entries.min()), int(entries.max())
        reach = max([max(abs(self.n * lowest - s), abs(self.n * highest - s)) for s in self.sums])
        if len(self.sums) * reach**2 < 2**63 and self.n * max(abs(lowest), abs(highest)) < 2**63:
            return ((self.n * entries - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums)) for row in entries.tolist())
        return [x if x < 2**63 else None for x in exact]


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, entries): each entry in steps of a 64th, rounded down, plus a million.

    Null vectors and those with a null or non-finite entry are left out, and
    those of another length than most, which have no covariance with the rest.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    infinite = F.lit(float("inf"))
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual[0] if usual else 0)).where(F.size("embedding") > 0)
    entries = F.transform("embedding", lambda x: F.floor(x * STEPS).cast("long") + F.lit(ZERO).cast("long"))
    return rows.select("vec_id", entries.alias("entries"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(rows: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``centred`` makes of the entries. Each task adds up its own rows, and the shuffle the tasks'."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = centred(_matrix(batch.column(0)))
                total = own.T @ own + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["line", "products"])

    def add(tasks: pa.Table) -> pa.Table:
        total = np.sum(tasks.column("products").to_pylist(), axis=0)
        return pa.table({"line": tasks.column("line")[:1], "products": pa.array([total.tolist()])})

    parts = map_arrow(rows.select("entries"), products, "line long, products array<double>")
    lines = sorted(parts.groupBy("line").applyInArrow(add, parts.schema).collect())
    return np.array([line.products for line in lines]) / n


def fit_whitener(rows: DataFrame, k: int) -> Whitener | None:
    """Means, variance and the ``k`` leading components of (vec_id, entries); null without rows."""
    sums = rows.select(F.posexplode("entries")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")), F.count("col"))
    lines = sorted(sums.collect())
    if not lines:
        return None
    means = Whitener(lines[0][2], [int(s) for _, s, _ in lines], np.zeros(0), np.zeros((0, len(lines))), 0.0)
    covariance = _covariance(rows, means.n, means.centred)
    values, components = leading_components((covariance + covariance.T) / 2, k)
    return means._replace(values=values, components=components, variance=float(np.trace(covariance)))


def whiten(vectors: DataFrame, k: int) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of each usable vector and component.

    Learns from all usable vectors (see ``whole_numbers``), ``n`` of them.
    ``deviation`` is the exact squared distance of n times the vector from the
    sum of all, ``whitened`` the coordinate along the component in standard
    deviations, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from
    the identity. Repeated rows count and stay. Components without variance
    are left out, so equal vectors, a single one or none give no rows.
    """
    rows = saved(whole_numbers(vectors), "whole-numbers")
    fitted = fit_whitener(rows, k)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained"]
    schema = ", ".join(map(" ".join, zip(names, ["long", "int", "long", "long", "double", "double"])))
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    error = float(np.abs(_covariance(rows, fitted.n, fitted.whitened) - np.eye(len(fitted.values))).max())
    explained = fitted.values / fitted.variance

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = len(explained)
        for batch in batches:
            if batch.num_rows:
                entries = _matrix(batch.column(1))
                each = np.repeat(np.arange(len(entries)), found)
                columns = [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(entries))),
                    pa.array(np.full(len(each), fitted.n)),
                    pa.array(fitted.deviations(entries), pa.int64()).take(pa.array(each)),
                    pa.array(fitted.whitened(entries).ravel()),
                    pa.array(np.tile(explained, len(entries))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return map_arrow(rows, place, schema).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened coordinates of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"), k=32)
