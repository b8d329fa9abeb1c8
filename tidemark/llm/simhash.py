"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints meet in the middle: two that differ in at most ``d`` bits
differ in at most ``d / 2`` bits of their upper or their lower half. Every
fingerprint therefore emits, for each half, all variants within half of that
radius; both emit a common variant, on which they are shuffled together and
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import keyed, map_arrow, read_table, row_key, saved

SEED = 42
_LOW = 0xFFFFFFFF


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    ASCII letters count as lower case. A bit is set if more than half of the
    shingles' XXH64 hashes have it. With fewer words than a shingle the whole
    sequence is the one shingle; without words the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in zip(starts, starts[shingle_words:])], np.uint64)
    ones = np.zeros(64, np.int64)
    # Eight counters share a 64-bit word; none overflows within 255 rows.
    for i in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8), bitorder="little")
        ones += bits.view(np.uint64).reshape(-1, 8).sum(axis=0).view(np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(document, fingerprint) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["document", "fingerprint"])

    rows = docs.select(row_key().alias("document"), F.col("text").cast("binary"))
    return map_arrow(rows, compute, "document struct<doc_id: long, text_hash: long>, fingerprint long")


def flips(first_bit: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the 32 bits from ``first_bit``, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(first_bit, first_bit + 32), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever the fingerprints' pairs within ``distance`` connect, at most one per fingerprint."""
    links, left = [], group
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached[-1]) <= distance
            source = reached.pop()
            links += [(source, other) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints of at most ``max_distance`` differing bits.

    Pairs within the distance are linked directly or through others that
    meet on the same variant, so a large group costs one link per
    fingerprint and not one per pair.
    """
    half = max_distance // 2
    radius = (half + 1) // 2

    def variants(bits: int, first_bit: int):
        own = F.col("fingerprint").bitwiseAND(F.lit(bits).cast("long"))
        return F.transform(F.array(*[F.lit(m).cast("long") for m in flips(first_bit, radius)]), lambda m: own.bitwiseXOR(m))

    emitted = distinct.select("fingerprint", F.explode(F.concat(variants(_LOW, 0), variants(~_LOW, 32))).alias("variant"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        held_key = None

        def rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            found: list[tuple[int, int]] = []
            for start, end in zip(edges, edges[1:]):
                if keys[start] != held_key:
                    if sum(map(len, held)) > 1:
                        found += _spanning_links(np.unique(np.concatenate(held)), max_distance)
                    held, held_key = [], keys[start]
                held.append(values[start:end])
            yield rows(found)
        if sum(map(len, held)) > 1:
            yield rows(_spanning_links(np.unique(np.concatenate(held)), max_distance))

    grouped = emitted.select("variant", "fingerprint").repartition("variant").sortWithinPartitions("variant")
    return map_arrow(grouped, link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(document, fingerprint, group, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked. ``group`` names all that are reachable over links;
    ``component_id`` is the smallest id among them, null if all are null, and
    may name two groups if documents share an id. Equal fingerprints are reduced to one before
    any comparison, so groups of copies may have any size. Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("document.doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct, max_distance))
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = saved(joined.join(smallest, "root").select("fingerprint", F.col("root").alias("group"), "component_id"), "components")
    alone = distinct.join(linked, "fingerprint", "left_anti").select(
        "fingerprint", F.col("fingerprint").alias("group"), F.col("first_id").alias("component_id")
    )
    return prints.join(linked.unionByName(alone), "fingerprint").select("document", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one of the smallest id.

    Of repeated rows one stays. Columns are unchanged.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    chosen = saved(groups.groupBy("group").agg(F.min("document").alias("key")).select("key"), "kept-documents")
    return keyed(docs, row_key()).join(chosen, "key").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four bits apart."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("document.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
