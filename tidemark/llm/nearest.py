"""Nearest vectors by inner product, with an adaptive scan over dimensions.

Vectors are lifted by one coordinate to equal length, so that the largest
inner product becomes the smallest distance, and rotated at random, so that
any block of columns is a fair sample of the distance. They lie in lists
around centroids. In every list a query probes, candidates are compared
column block by column block; a hypothesis test on the partial distance
abandons those that are already too far, and only the rest get an exact
score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, saved, send_package

#: Vectors the centroids are fitted on, at most.
SAMPLE = 20_000
LISTS = 64
#: Share of the lists each query probes. Vectors without clusters need this many for nine tenths of the neighbours.
PROBED = 0.7
#: Columns compared between two tests.
COLUMNS = 16
#: How many standard errors a partial distance must exceed before a candidate is abandoned.
CONFIDENCE = 2.0
#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 4096


class VectorIndex(NamedTuple):
    """What tasks need to place vectors: greatest squared length, rotation and centroids."""

    length2: float
    rotation: np.ndarray
    centroids: np.ndarray

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the coordinate that makes all stored ones equally long."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Squared distance to each centroid, but for a constant per vector."""
        return (self.centroids**2).sum(axis=1) - 2 * lifted @ self.centroids.T


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows that can be compared.

    Null and zero vectors, vectors with a null or non-finite component, and
    vectors of another length than most take no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    infinite = F.lit(float("inf"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    rows = rows.where(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual[0] if usual else 0))


def fit_index(rows: DataFrame) -> VectorIndex:
    """Centroids of a sample of at most ``SAMPLE`` vectors, picked by hash of their id."""
    length2 = rows.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0.0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow().to_pandas()["embedding"]
    vectors = np.stack(sample.to_numpy()) if len(sample) else np.zeros((1, 1))
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(vectors.shape[1] + 1,) * 2))[0]
    index = VectorIndex(length2, rotation, np.zeros((1, len(rotation))))
    lifted = index.lift(vectors)
    index = index._replace(centroids=lifted[random.permutation(len(lifted))[:LISTS]])
    for _ in range(10):
        nearest = index.distances(lifted).argmin(axis=1)
        means = [lifted[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(index.centroids)]
        index = index._replace(centroids=np.stack(means))
    return index


def scan_list(queries: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) whose squared distance may be within the query's limit.

    After ``d`` of ``D`` columns the distance is estimated as ``D / d`` times
    the partial one, with an error of about ``CONFIDENCE / sqrt(d)``.
    """
    width = queries.shape[1]
    q, c = np.repeat(np.arange(len(queries)), len(candidates)), np.tile(np.arange(len(candidates)), len(queries))
    partial = np.zeros(len(q))
    for start in range(0, width, COLUMNS):
        done = min(start + COLUMNS, width)
        if start == 0:
            a, b = queries[:, :done], candidates[:, :done]
            partial = ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T).ravel()
        else:
            partial += ((queries[q, start:done] - candidates[c, start:done]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(done)) ** 2 if done < width else 1 + 1e-9
        near = partial <= limits[q] * (done / width) * slack + 1e-9
        q, c, partial = q[near], c[near], partial[near]
    return q, c


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, index: VectorIndex, k: int):
    """The ``k`` best of these vectors for each query, as (query_id, vec_id, score) arrays."""
    lifted, lifted_queries = index.lift(vectors), index.lift(queries, query=True)
    lists = index.distances(lifted).argmin(axis=1)
    order = index.distances(lifted_queries).argsort(axis=1)
    probes = max(1, int(np.ceil(PROBED * len(index.centroids))))
    # Where these lists hold fewer than k vectors besides the query's own, the next ones are probed as well.
    before = np.cumsum(np.bincount(lists, minlength=len(index.centroids))[order], axis=1)
    before = np.column_stack([np.zeros(len(queries), int), before[:, :-1]])
    probed = np.zeros((len(queries), len(index.centroids)), bool)
    np.put_along_axis(probed, order, (np.arange(len(index.centroids)) < probes) | (before <= k), axis=1)
    limits = np.full(len(queries), np.inf)
    query_length2 = (queries**2).sum(axis=1)
    best = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for one in range(len(index.centroids)):
        members, asking = np.flatnonzero(lists == one), np.flatnonzero(probed[:, one])
        if not len(members) or not len(asking):
            continue
        found = []
        for part in np.array_split(asking, 1 + len(asking) * len(members) // 500_000):
            q, c = scan_list(lifted_queries[part], lifted[members], limits[part])
            q, c = part[q], members[c]
            q, c = q[(own := query_ids[q] != ids[c])], c[own]
            found.append((q, c, (queries[q] * vectors[c]).sum(axis=1)))
        q, c, score = (np.concatenate(columns) for columns in zip(best, *found))
        ranked = np.lexsort((ids[c], -score, q))
        q, c, score = q[ranked], c[ranked], score[ranked]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = tuple(x[rank < k] for x in (q, c, score))
        full = rank == k - 1
        limits[q[full]] = index.length2 + query_length2[q[full]] - 2 * score[full]
    return query_ids[best[0]], ids[best[1]], best[2]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors of largest inner product found.

    Both tables have ``vec_id`` and ``embedding``; a vector with the query's
    own id is no candidate. Ties go to the smaller id. The search is
    approximate: it may miss neighbours in lists it doesn't probe. Scores are
    exact. Blocks of queries meet blocks of vectors, dealt by hash, so no
    list or repeated vector lands in one task.
    """
    stored = saved(usable(vectors), "vectors")
    asked = saved(usable(queries), "queries")
    index = fit_index(stored)
    asked = asked.where(F.size("embedding") == len(index.rotation) - 1)
    vector_blocks = 1 + stored.count() // VECTORS_PER_BLOCK
    query_blocks = 1 + asked.count() // QUERIES_PER_BLOCK
    width = len(index.rotation) - 1

    def block_of(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = stored.select(block_of(vector_blocks).alias("v"), every(query_blocks).alias("q"), "vec_id", "embedding")
    right = asked.select(every(vector_blocks).alias("v"), block_of(query_blocks).alias("q"), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("embedding").combine_chunks()
        flat = flat.flatten() if isinstance(flat, pa.Array) else pa.concat_arrays([c.flatten() for c in flat.chunks])
        return table.column("vec_id").to_numpy(), flat.to_numpy().reshape(-1, width)

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        if own.num_rows and asking.num_rows:
            found = search_block(*matrix(own), *matrix(asking), index, k)
        else:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    send_package(vectors.sparkSession)
    near = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
