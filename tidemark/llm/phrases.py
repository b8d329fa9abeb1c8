"""Phrases whose words stand together more often than the words' own counts suggest.

A phrase occurs as often as suffixes of the corpus begin with it. Suffixes,
cut after as many words as a phrase may have, are routed by their first two
words, so that all that begin alike meet in one task. There a three-way
quicksort by one word after another splits them into parts that are equal so
far; the size of such a part is the count of a phrase, and parts that are too
small are abandoned with all they hold.

Batches of documents add up equal suffixes before sending them. Beginnings
that hold more than a fair share of the corpus are routed by one more word,
and their own count is sent apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, pack, read_table, saved, unpack

#: Characters of text in a batch, and characters whose suffixes meet in one task, about.
BATCH_CHARACTERS, BLOCK_CHARACTERS = 4_000_000, 8_000_000
#: A beginning is routed by one more word if it holds this share of a task's suffixes.
CROWDED = 0.25
#: Beginnings routed by one more word, at most about twice this many of each length.
MOST_CROWDED = 1_000_000
#: Stands for no further word.
END = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD, _BLANK, _BREAK = range(3)


def _kinds(blanks: str, breaks: str) -> np.ndarray:
    kinds = np.full(256, _WORD, np.uint8)
    kinds[list(blanks.encode())], kinds[list(breaks.encode())] = _BLANK, _BREAK
    return kinds


#: What each byte of a text is. Bytes of longer characters belong to words.
KINDS = _kinds(blanks=" \t", breaks=".,;:!?\n\v\f\r")


class Suffixes(NamedTuple):
    """Distinct suffixes of two words or more: word codes by place, how often each occurs, and what the codes mean.

    ``names`` holds a word, a blank and the language of code 1 and so on. The
    rows are in the order of their codes.
    """

    words: np.ndarray
    counts: np.ndarray
    names: pa.Array
    name_counts: np.ndarray


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words in ASCII lower case, and the number of the piece each lies in."""
    content = np.frombuffer("\n".join(t or "" for t in texts).encode().lower(), np.uint8)
    kinds = KINDS[content]
    inside = np.concatenate([[False], kinds == _WORD, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content[inside[1:-1]].tobytes())]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), np.cumsum(kinds == _BREAK, dtype=np.int32)[starts]


def suffixes(texts: list[str | None], languages: np.ndarray, longest: int) -> Suffixes:
    """The distinct suffixes of these texts, up to ``longest`` words each."""
    codes, pieces, names = [], [], []
    n_names = n_pieces = 0
    for language in sorted(set(languages.tolist())):
        words, piece = split_words([texts[i] for i in np.flatnonzero(languages == language)])
        if len(words):
            encoded = words.dictionary_encode()
            codes.append(encoded.indices.to_numpy() + 1 + n_names)
            pieces.append(piece + n_pieces)
            names.append(pc.binary_join_element_wise(encoded.dictionary, pa.scalar(language.encode(), pa.large_binary()), pa.scalar(b" ", pa.large_binary())))
            n_names, n_pieces = n_names + len(names[-1]), pieces[-1][-1] + 1
    if not codes:
        return Suffixes(np.zeros((longest, 0), np.int32), np.zeros(0, np.int64), pa.array([], pa.large_binary()), np.zeros(0, np.int64))
    code, piece = np.concatenate(codes).astype(np.int32), np.concatenate(pieces)
    table = np.zeros((longest, len(code)), np.int32)
    for i in range(longest):
        table[i, : len(code) - i] = np.where(piece[i:] == piece[: len(code) - i], code[i:], END)
    table = table[:, table[1] != END]
    # Two codes fit into one number, so half as many keys are sorted.
    keys = [table[i].astype(np.int64) * (n_names + 1) + (table[i + 1] if i + 1 < longest else 0) for i in range(0, longest, 2)]
    order = np.lexsort(keys[::-1])
    new = np.any([np.diff(key[order], prepend=-1) != 0 for key in keys], axis=0)
    first = np.flatnonzero(new)
    return Suffixes(table[:, order[first]], np.diff(first, append=len(order)), pa.concat_arrays(names), np.bincount(code, minlength=n_names + 1)[1:])


def beginnings(found: Suffixes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct beginning of ``length`` words, and how often it occurs."""
    if not len(found.counts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.any(np.diff(found.words[:length], axis=1, prepend=-1) != 0, axis=0))
    return first, np.add.reduceat(found.counts, first)


def begin_hashes(words: np.ndarray, names: pa.Array) -> list[np.ndarray]:
    """For each length, a 64-bit hash of that many first words of each row of codes."""
    used = np.unique(words[words != END])
    own = np.zeros(len(names) + 1, np.uint64)
    own[used] = np.fromiter(map(xxhash.xxh64_intdigest, names.take(pa.array(used - 1)).to_pylist()), np.uint64, len(used))
    hashes, so_far = [], np.zeros(words.shape[1], np.uint64)
    for column in words:
        so_far = (so_far ^ (so_far >> np.uint64(31))) * _BASE + own[column]
        hashes.append(so_far ^ (so_far >> np.uint64(29)))
    return hashes


def frequent_phrases(words: np.ndarray, counts: np.ndarray, shortest: int, least: int) -> list[tuple[int, int, int]]:
    """(row, length, count) of each beginning of at least ``shortest`` words that occurs ``least`` times.

    Rows are split into those whose word at the current place comes before,
    equals or comes after the word of one of them. Equal ones go on to the
    next place.
    """
    found, parts = [], [(np.arange(len(counts)), 0)]
    while parts:
        rows, place = parts.pop()
        if not len(rows) or counts[rows].sum() < least:
            continue
        own = words[place][rows]
        pivot = own[len(own) // 2]
        parts += [(rows[own < pivot], place), (rows[own > pivot], place)]
        same = rows[own == pivot]
        if pivot != END and (count := int(counts[same].sum())) >= least:
            if place + 1 >= shortest:
                found.append((same[0], place + 1, count))
            if place + 1 < len(words):
                parts.append((same, place + 1))
    return found


def pack_names(names: pa.Array) -> tuple[np.ndarray, bytes]:
    """Length of each name, and all names as compressed bytes."""
    joined = b"".join(names.to_pylist())
    return pc.binary_length(names).to_numpy(), pa.compress(joined, codec="zstd", asbytes=True)


def unpack_names(lengths: np.ndarray, packed: bytes) -> pa.Array:
    """The names given to ``pack_names``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    joined = pa.decompress(packed, decompressed_size=int(offsets[-1]), codec="zstd", asbytes=True)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])


def _batches(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Suffixes]:
    """The suffixes of (lang, text) rows, in batches of about ``BATCH_CHARACTERS``."""
    for whole in batches:
        lengths = pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // BATCH_CHARACTERS)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lengths)]):
            if start < end:
                languages, texts = (column.to_pylist() for column in whole.slice(start, end - start))
                yield suffixes(texts, np.array(languages, object), longest)


def _single_counts(rows: DataFrame, longest: int, blocks: int) -> DataFrame:
    """(lang, phrase, length, begins, n): counts of all words, of each language (length 0) and of crowded beginnings.

    A beginning with a share of all words of ``1 / most`` has half of it in at
    least some batches, and the counts from these add up to half of all. So
    only such ones are sent, at most ``2 * most`` a batch.
    """
    most = min(blocks / CROWDED, MOST_CROWDED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _batches(batches, longest):
            crowded = []
            for length in range(2, longest):
                first, n = beginnings(own, length)
                often = n * 2 * most >= own.name_counts.sum()
                hashes = begin_hashes(own.words[:length, first[often]], own.names)
                crowded.append((length, hashes[-1].view(np.int64), n[often]))
            lengths = np.concatenate([np.ones(len(own.names)), *[np.full(len(n), length) for length, _, n in crowded]])
            columns = [
                pa.concat_arrays([own.names.cast(pa.large_string()), pa.nulls(len(lengths) - len(own.names), pa.large_string())]).cast(pa.string()),
                pa.array(lengths.astype(np.int32)),
                pa.array(np.concatenate([np.zeros(len(own.names), np.int64), *[h for _, h, _ in crowded]])),
                pa.array(np.concatenate([own.name_counts, *[n for _, _, n in crowded]]).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["name", "length", "begins", "n"])

    counted = map_arrow(rows, count, "name string, length int, begins long, n long")
    return counted.groupBy("name", "length", "begins").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) of all phrases up to ``longest`` words that occur ``least`` times, and (lang, n).

    ``n`` is the number of words of the language.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    singles = saved(_single_counts(rows, longest, blocks), "word-counts")
    lang = F.expr("substring(name, instr(name, ' ') + 1)").alias("lang")
    words = singles.where("length = 1").select(lang, F.substring_index("name", " ", 1).alias("phrase"), "length", F.col("n").alias("a"))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    limit = total / (2 * min(blocks / CROWDED, MOST_CROWDED))
    crowded = singles.where((F.col("length") > 1) & (F.col("n") >= limit)).select("length", "begins").toArrow()
    crowded = {i: crowded["begins"].to_numpy()[crowded["length"].to_numpy() == i].view(np.uint64) for i in range(2, longest)}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _batches(batches, longest):
            hashes = begin_hashes(own.words, own.names)
            waiting, parts = np.arange(len(own.counts)), []
            for length in range(2, longest + 1):
                key = hashes[length - 1]
                if length > 2:  # nothing more to count where the text ends
                    waiting = waiting[own.words[length - 1][waiting] != END]
                split = np.isin(key[waiting], crowded[length]) if length < longest else np.zeros(len(waiting), bool)
                stay = waiting[~split]
                parts.append((length, stay, own.words[:, stay], own.counts[stay], key[stay]))
                # The crowded beginnings themselves go as suffixes that end there.
                first, n = beginnings(own, length)
                counted = np.isin(first, waiting[split]) if len(waiting) else np.zeros(len(first), bool)
                first, n = first[counted], n[counted]
                cut = own.words[:, first].copy()
                cut[length:] = END
                parts.append((length, first, cut, n, key[first]))
                waiting = waiting[split]
            shortest = np.concatenate([np.full(len(p[1]), p[0], np.int8) for p in parts])
            table, counts = np.concatenate([p[2] for p in parts], axis=1), np.concatenate([p[3] for p in parts])
            block = ((np.concatenate([p[4] for p in parts]) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                chosen = order[ends[b] : ends[b + 1]]
                used, codes = np.unique(table[:, chosen], return_inverse=True)
                codes = codes.reshape(longest, -1).astype(np.int32) + int(used[0] != END)
                lengths, names = pack_names(own.names.take(pa.array(used[used != END] - 1)))
                sent = pack(np.concatenate([lengths, shortest[chosen], counts[chosen], codes.ravel()]))
                columns = [pa.array([b]), pa.array([len(lengths)]), pa.array([names]), pa.array([sent])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "n_names", "names", "suffixes"])

    def sort(asked: pa.Table) -> pa.Table:
        names, parts, known = [], [], 0
        for n_names, own_names, own in zip(*(asked[c].to_pylist() for c in ("n_names", "names", "suffixes"))):
            lengths, rest = np.split(unpack(own), [n_names])
            names.append(unpack_names(lengths, own_names))
            part = rest.reshape(2 + longest, -1)
            part[2:] += np.where(part[2:] == END, 0, known)
            parts.append(part.astype(np.int32) if part.max() < 2**31 else part)
            known += n_names
        encoded = pa.concat_arrays(names).dictionary_encode()
        shortest, counts, *words = np.concatenate(parts, axis=1)
        # Equal words of different batches get one code.
        codes = np.concatenate([[END], encoded.indices.to_numpy() + 1]).astype(np.int32)
        words, counts = codes[np.stack(words)], counts.astype(np.int64)
        phrases = []
        for length in range(2, longest + 1):
            rows = np.flatnonzero(shortest == length)
            for row, size, count in frequent_phrases(words[:, rows], counts[rows], length, least):
                split = [encoded.dictionary[int(c) - 1].as_py().split(b" ", 1) for c in words[:size, rows[row]]]
                phrases.append((split[0][1].decode(), b" ".join(word for word, _ in split).decode(), size, count))
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*phrases) if phrases else [[]] * 4, kinds)], ["lang", "phrase", "length", "a"])

    routed = map_arrow(rows, route, "block long, n_names long, names binary, suffixes binary")
    longer = routed.groupBy("block").applyInArrow(sort, "lang string, phrase string, length int, a long")
    return saved(words.where(F.col("a") >= least).unionByName(longer), "phrase-counts"), totals


def _words(phrase: str, start: Column, end: Column) -> Column:
    """Words number ``start + 1`` to ``end`` of a phrase."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, end - start), " ")


def collocations(docs: DataFrame, longest: int, least: int, inside_percent: int, per_language: int) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that hold together best.

    Words are split at blanks and in ASCII lower case, and phrases don't
    cross punctuation or line ends. A phrase of 2 to ``longest`` words that
    occurs ``least`` times (``a``) is cut in two where its parts, of ``l`` and
    ``r`` occurrences, explain it best; its score is the share of common ones
    in millionths, ``2a / (l + r)``. Phrases that occur mostly inside a longer
    one are dropped: those where ``inside_percent`` of the occurrences are.
    ``n`` is the number of words of the language.

    Null texts have no words, a null language is ``und``. Repeated rows count
    as often as they occur. An empty table gives no phrases.
    """
    counts, totals = phrase_counts(docs, longest, least)
    phrases = counts.where("length > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", _words("phrase", F.lit(0), F.col("k"))).withColumn("right", _words("phrase", F.col("k"), F.col("length")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    within = within.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
    longer = within.groupBy("lang", _words("phrase", F.col("start"), F.col("start") + F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    inside = F.expr(f"cast(100 as decimal(3, 0)) * longer >= cast({int(inside_percent)} as decimal(3, 0)) * a")
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~inside)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of up to four words of each language of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    return collocations(docs, longest=4, least=30, inside_percent=80, per_language=2000)
