"""Removing passages that an earlier document, or an earlier place, already has.

Documents are parsed relative to the corpus, in the manner of relative
Lempel-Ziv compression. The corpus is indexed in reference blocks by its
windows of ``window`` words. Every document looks its windows up in all
blocks at once and is then read greedily into factors: the longest stretches
that the index holds earlier. A factor ends where the next window is new,
and every window across that boundary has been looked up as well, so factors
are exact. Their words are the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, read_table, saved, send_package

#: Characters whose windows make up one reference block, about.
BLOCK_CHARACTERS = 16_000_000
_BASE = 0x9E3779B97F4A7C15
_LOCAL = -1


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """64-bit hashes of all runs of ``window`` words.

    Two different runs share a hash with a probability of 2 ** -64.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64)
    power = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    done, length = None, 0
    # Runs of 1, 2, 4, ... words; those of the binary digits of the window are joined.
    for bit in range(window.bit_length()):
        size = 1 << bit
        factor = np.uint64(pow(_BASE, size, 1 << 64))
        if window & size:
            done = power if done is None else done[: len(power) - length] * factor + power[length:][: len(done)]
            length += size
        power = power[:-size] * factor + power[size:] if len(power) > size else power[:0]
    done = done[: len(words) - window + 1]
    done ^= done >> np.uint64(31)
    return done * np.uint64(_BASE)


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The reference block that indexes each window."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Whether a hash occurs earlier in the array."""
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return again


def factors(found: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(start, words) of the longest stretches whose windows are all found; they may overlap."""
    steps = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return [(int(a), int(b - a) + window - 1) for a, b in zip(steps[::2], steps[1::2])]


def _lookups(docs: DataFrame, window: int, blocks: int) -> DataFrame:
    """(doc_id, answers): for each document with repeats, which of its windows occur earlier, by block.

    Each batch of documents sends every block the hashes it indexes, in
    document order, and the block answers with one bit a window. Windows
    repeated within the batch are settled there and only sent once, so a
    passage that a third of all documents share costs one hash a batch.
    Those are answered under block ``_LOCAL`` with their positions.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = batch.column(1).to_pylist()
            order = np.argsort(ids, kind="stable")
            each = [window_hashes((texts[i] or b"").split(), window) for i in order]
            counts = np.array([len(e) for e in each], np.int64)
            hashes = np.concatenate(each) if each else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(each)), counts)
            position = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            known = _repeated(hashes)
            rows = []

            def add(block: int, chosen: np.ndarray, payload: np.ndarray) -> None:
                owners, sizes = np.unique(owner[chosen], return_counts=True)
                rows.append((block, ids[order[owners]].tobytes(), sizes.astype(np.uint32).tobytes(), payload.tobytes()))

            if known.any():
                # Answers already known go to any block; it passes them on. The ids choose it, as a passage may be in most batches.
                local = np.flatnonzero(known)
                add(_LOCAL - xxhash.xxh64_intdigest(ids.tobytes()) % blocks, local, position[local].astype(np.uint32))
            sent = np.flatnonzero(~known)
            block = block_of(hashes[sent], blocks)
            by_block = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[by_block], np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(ends)):
                chosen = sent[by_block[ends[b] : ends[b + 1]]]
                add(int(b), chosen, hashes[chosen])
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "ids", "sizes", "payload"])

    def answer(asked: pa.Table) -> pa.Table:
        block = asked.column("block")[0].as_py()
        parts = asked.select(["ids", "sizes", "payload"]).to_pydict()
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in parts["ids"]])
        sizes = np.concatenate([np.frombuffer(x, np.uint32) for x in parts["sizes"]]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        if block <= _LOCAL:
            places = np.concatenate([np.frombuffer(x, np.uint32) for x in parts["payload"]])
            some, block = np.arange(len(ids)), _LOCAL
            marks = [places[s : s + n].tobytes() for s, n in zip(starts, sizes)]
        else:
            hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in parts["payload"]])
            order = np.lexsort((np.repeat(ids, sizes), hashes))
            again = np.zeros(len(hashes), bool)
            again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            some = np.flatnonzero(np.add.reduceat(again, starts))
            marks = [np.packbits(again[starts[i] : starts[i] + sizes[i]]).tobytes() for i in some]
        # Answers travel by groups of documents, not one by one.
        group = block_of(ids[some].view(np.uint64) * np.uint64(_BASE), blocks)
        rows = []
        for g in np.unique(group):
            own = np.flatnonzero(group == g)
            lengths = np.array([len(marks[i]) for i in own], np.uint32)
            rows.append((int(g), block, ids[some[own]].tobytes(), lengths.tobytes(), b"".join(marks[i] for i in own)))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["documents", "block", "ids", "sizes", "marks"])

    def collect(answered: pa.Table) -> pa.Table:
        by_document: dict[int, list[dict]] = {}
        for row in answered.to_pylist():
            start = 0
            for doc_id, length in zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["sizes"], np.uint32).tolist()):
                by_document.setdefault(doc_id, []).append({"block": row["block"], "marks": row["marks"][start : start + length]})
                start += length
        kind = pa.list_(pa.struct([("block", pa.int64()), ("marks", pa.binary())]))
        return pa.table({"doc_id": pa.array(by_document.keys(), pa.int64()), "answers": pa.array(by_document.values(), kind)})

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    asked = map_arrow(rows, ask, "block long, ids binary, sizes binary, payload binary")
    answered = asked.groupBy("block").applyInArrow(answer, "documents long, block long, ids binary, sizes binary, marks binary")
    return answered.groupBy("documents").applyInArrow(collect, "doc_id long, answers array<struct<block: long, marks: binary>>")


def found_windows(hashes: np.ndarray, answers: list[dict], blocks: int) -> np.ndarray:
    """Whether each window of a document occurs earlier, put together from the blocks' answers."""
    found = np.zeros(len(hashes), bool)
    for a in answers:
        if a["block"] == _LOCAL:
            found[np.frombuffer(a["marks"], np.uint32)] = True
    sent = np.flatnonzero(~found)
    block = block_of(hashes[sent], blocks)
    for a in answers:
        if a["block"] != _LOCAL:
            own = sent[block == a["block"]]
            found[own[np.unpackbits(np.frombuffer(a["marks"], np.uint8), count=len(own)).astype(bool)]] = True
    return found


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, n_words, factors, text): each text without words that an earlier place has.

    A word goes if it lies in a run of ``window`` words that also starts
    earlier: in a document of smaller id, or further up in the same one. Runs
    are judged on the input, not on what is left. Every row is a document:
    rows that share an id, null included, are ordered by a hash of their text,
    and null comes before all other ids. ``factors`` lists the
    removed stretches as (start, words), which may overlap; the kept words
    are joined by single spaces. Words are runs of characters other than
    ASCII white space. Null and empty texts have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows, ids, characters = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id"), F.sum(F.length("text"))).first()
    if ids == rows:
        docs = docs.withColumn("place", F.col("doc_id"))
    else:
        # Ids don't tell all rows apart, so their places in this order do. The last key spreads copies of a row.
        order = [F.asc_nulls_first("doc_id"), F.xxhash64("text"), F.col("row")]
        ordered = docs.withColumn("row", F.monotonically_increasing_id()).orderBy(*order).drop("row")
        docs = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-documents")
    blocks = 1 + (characters or 0) // BLOCK_CHARACTERS
    send_package(docs.sparkSession)
    answers = _lookups(docs.select(F.col("place").alias("doc_id"), "text"), window, blocks).withColumnRenamed("doc_id", "place")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                parsed: list[tuple[int, int]] = []
                n_words = len(words)
                if own:
                    parsed = factors(found_windows(window_hashes(words, window), own, blocks), window)
                    kept, end = [], 0
                    for start, length in parsed:
                        kept += words[end:start]
                        end = start + length
                    words = kept + words[end:]
                out.append((n_words, [{"start": s, "words": n} for s, n in parsed], b" ".join(words).decode()))
            columns = list(zip(*out)) or [[]] * 3
            kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["doc_id", "n_words", "factors", "text"]
            )

    joined = docs.join(answers, "place", "left").select("doc_id", F.col("text").cast("binary"), "answers")
    return map_arrow(joined, parse, "doc_id long, n_words long, factors array<struct<start: long, words: long>>, text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier run of 20 words, and the digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), window=20)
    left = F.when(F.col("text") == "", F.lit(0)).otherwise(F.size(F.split("text", " ")))
    return kept.select("doc_id", "n_words", (F.col("n_words") - left).cast("long").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
