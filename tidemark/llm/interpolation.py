"""Scoring texts with an n-gram model smoothed by deleted interpolation.

The model mixes the maximum-likelihood estimates of word pairs, of single
words and a uniform one. How far a pair estimate can be trusted depends on
how often its context was seen, so contexts are put into buckets by
frequency, each with mixture weights of its own, learned by
expectation-maximisation on counts held out from the estimates.

Every word and every pair counts, however rare. Documents are taken in
batches. Each batch sends its distinct words and pairs, with their counts, to
blocks dealt by hash; a block adds them up and answers every batch with the
totals. So a word or pair that all documents share costs one entry a batch,
and no table of all pairs is ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, pack, read_table, row_key, saved, unpack

#: Bytes of text in one batch, and characters whose words and pairs make up one block, about.
BATCH_BYTES = BLOCK_CHARACTERS = 16_000_000
#: A word of white space can't occur in a text, so it marks the end of one.
END = b"\n"
#: Buckets of contexts, one for each binary order of magnitude.
BUCKETS = 64
#: Batches whose held-out pairs give the weights to start from.
FIRST_BATCHES = 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENTS = "documents array<struct<doc_id: long, text_hash: long>>"


def tokens(text: bytes | None) -> list[bytes]:
    """Words in ASCII lower case, then the end; a null text has only the end."""
    return [*(text or b"").lower().split(), END]


def distinct_pairs(codes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and next word of each distinct pair, and the pair that ends at each token.

    The context of a text's first word is the end of the one before; as every
    text ends alike, that of the batch's first word is the end of its last text.
    """
    pairs, place = np.unique(np.roll(codes, 1) * n_words + codes, return_inverse=True)
    return *np.divmod(pairs, n_words), place


def own_counts(codes: np.ndarray, place: np.ndarray, role: np.ndarray, n_words: int, n_pairs: int) -> list[np.ndarray]:
    """How often a batch has all its words, then all its pairs, in tokens of role 1 and of role 2."""
    counts = [(np.bincount(codes[role == r], minlength=n_words), np.bincount(place[role == r], minlength=n_pairs)) for r in (1, 2)]
    return [np.concatenate(both) for both in counts]


def keys(words: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit hashes of all words, then of all pairs; two of them are equal with a probability of 2 ** -64."""
    mixed = np.concatenate([words, (words[context] ^ (words[context] >> np.uint64(29))) * _BASE + words[word]])
    mixed ^= mixed >> np.uint64(32)
    mixed *= _BASE
    return mixed ^ (mixed >> np.uint64(29))


def counted_batches(docs: DataFrame, training: Column, held_out: Column) -> DataFrame:
    """One row a batch: its texts as word codes, and how often the corpus has each of its words and pairs.

    ``parts`` are the codes, the tokens of each text, and for all words, then
    all pairs, the counts in texts learned from, held out ones included.
    ``cases`` are the held-out pairs of the batch: the counts of context, pair
    and word in the texts learned from, and how often the batch has the pair.
    ``kept`` and ``held`` are the batch's own tokens of either kind, and
    ``words`` its share of the distinct words.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    batch_bytes = BATCH_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            sizes = np.array([len(t or b"") for t in whole.column(1).to_pylist()], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_bytes)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
                if start == end:
                    continue
                batch = whole.slice(start, end - start)
                each = []
                for text in batch.column(1).to_pylist():
                    own = tokens(text)
                    each.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
                lengths = np.array([len(e) for e in each])
                words, codes = np.unique(np.concatenate(each), return_inverse=True)
                # The most frequent words get the smallest codes, which take the least room.
                by_count = np.argsort(-np.bincount(codes), kind="stable")
                words, codes = words[by_count], np.argsort(by_count)[codes]
                context, word, place = distinct_pairs(codes, len(words))
                kept, held = own_counts(codes, place, np.repeat(batch.column(2).to_numpy(), lengths), len(words), len(word))
                hashes = keys(words, context, word)
                order = np.argsort(hashes)
                block = ((hashes[order] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
                ends = np.searchsorted(block, np.arange(blocks + 1))
                # The batch itself passes by a block of its own.
                roles = batch.column(2).to_numpy()
                rows = [(-1 - number, batch.column(0).to_pylist(), [pack(x) for x in (words, codes, lengths, roles)])]
                for b in np.flatnonzero(np.diff(ends)).tolist():
                    chosen = order[ends[b] : ends[b + 1]]
                    # Sorted hashes lie close together, so their steps are shorter numbers.
                    steps = np.diff(hashes[chosen], prepend=np.uint64(0))
                    rows.append((b, None, [pack(x) for x in (steps, kept[chosen], held[chosen])]))
                kinds = [pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.binary())]
                block_column, documents, parts = (pa.array(c, k) for c, k in zip(zip(*rows), kinds))
                yield pa.RecordBatch.from_arrays(
                    [block_column, pa.array([number] * len(rows)), documents, parts], ["block", "batch", "documents", "parts"]
                )
                number += 1

    def answer(asked: pa.Table) -> pa.Table:
        if asked.column("block")[0].as_py() < 0:
            return asked
        parts = asked.column("parts").to_pylist()
        hashes = [np.cumsum(unpack(p[0], np.uint64), dtype=np.uint64) for p in parts]
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        same = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        own = [np.concatenate([unpack(p[i]) for p in parts]) for i in (1, 2)]
        kept, held = (np.bincount(same, counts).astype(np.int64)[same] for counts in own)
        # What was learned from apart is asked only of words and pairs that the batch itself holds out.
        split = zip(np.split(kept + held, ends), np.split(kept, ends), np.split(own[1] > 0, ends))
        answers = pa.array([[pack(both), pack(apart[asks])] for both, apart, asks in split], pa.list_(pa.binary()))
        return asked.set_column(asked.schema.get_field_index("parts"), "parts", answers)

    def collect(answered: pa.Table) -> pa.Table:
        own, *answers = answered.sort_by("block").to_pylist()
        words, codes, lengths, roles = (unpack(p, np.uint64 if i == 0 else np.int64) for i, p in enumerate(own["parts"]))
        context, word, place = distinct_pairs(codes, len(words))
        kept, held = own_counts(codes, place, np.repeat(roles, lengths), len(words), len(word))
        order = np.argsort(keys(words, context, word))
        totals, apart = np.zeros((2, len(order)), np.int64)
        totals[order] = np.concatenate([unpack(a["parts"][0]) for a in answers])
        apart[order[held[order] > 0]] = np.concatenate([unpack(a["parts"][1]) for a in answers])
        n = len(words)
        # Both words of a held-out pair are held out as well, as every held-out text has an end.
        seen = np.flatnonzero(held[n:])
        cases = [apart[context[seen]], apart[n + seen], apart[word[seen]], held[n + seen]]
        # Over all batches, the shares of a word add up to one.
        share = ((kept + held)[:n] / np.maximum(totals[:n], 1)).sum()
        row = {
            "documents": own["documents"],
            "parts": [pack(x) for x in (codes, lengths, totals)],
            "cases": [pack(x) for x in cases],
            "kept": int(kept[:n].sum()),
            "held": int(held[:n].sum()),
            "words": float(share),
        }
        kinds = [answered.schema.field("documents").type, pa.list_(pa.binary()), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.float64()]
        return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(row.items(), kinds)})

    role = F.when(training & held_out, 2).when(training, 1).otherwise(0).cast("long")
    rows = docs.select(row_key().alias("document"), F.col("text").cast("binary"), role.alias("role"))
    asked = map_arrow(rows, ask, f"block long, batch long, {_DOCUMENTS}, parts array<binary>")
    answered = asked.groupBy("block").applyInArrow(answer, asked.schema)
    schema = f"{_DOCUMENTS}, parts array<binary>, cases array<binary>, kept long, held long, words double"
    return saved(answered.groupBy("batch").applyInArrow(collect, schema), "counted-batches")


def by_word(counts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Probability of words by their own counts with half a count added; all unknown words are one more."""
    return (counts + 0.5) / (total + 0.5 * (distinct + 1))


def estimates(context: np.ndarray, pair: np.ndarray, word: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """The three estimates to mix for pairs of these counts: by pair, by next word alone, uniform.

    A context never seen has no pairs, and estimates by the next word alone.
    """
    alone = by_word(word, total, distinct)
    return np.stack([np.where(context > 0, pair / np.maximum(context, 1), alone), alone, np.full(len(alone), 1 / (distinct + 1))])


def buckets(context: np.ndarray) -> np.ndarray:
    """Bucket of each context: the binary order of magnitude of its count."""
    return np.log2(context + 1).astype(np.int64)


def expected(cases: list[np.ndarray], weights: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """For each bucket, how many held-out pairs each estimate accounts for, and their log likelihood."""
    context, pair, word, n = cases
    own = estimates(context, pair, word, total, distinct) * weights[:, bucket := buckets(context)]
    mixed = own.sum(axis=0)
    return np.stack([np.bincount(bucket, x, BUCKETS) for x in (*(own / mixed * n), n * np.log(mixed))])


def learn_weights(weights: np.ndarray, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mixture weights of each bucket that make the held-out pairs most likely; ``sums`` gives ``expected`` over all.

    A bucket without held-out pairs takes the weights of the nearest one with some.
    """
    reached = -np.inf
    while True:
        *parts, likelihood = sums(weights)
        n = np.sum(parts, axis=0)
        known = np.flatnonzero(n)
        if likelihood.sum() - reached <= 1e-7 * n.sum():
            return weights
        reached = likelihood.sum()
        learned = np.maximum(np.stack(parts)[:, known] / n[known], 1e-6)
        nearest = np.abs(np.arange(BUCKETS)[:, None] - known).argmin(axis=1)
        weights = (learned / learned.sum(axis=0))[:, nearest]


def score_texts(docs: DataFrame, training: Column, held_out: Column) -> DataFrame:
    """(document, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Learns from rows where ``training`` holds; the weights from those where
    ``held_out`` holds too. ``base_score`` is the log10 probability under
    single-word counts with half a count added, ``score`` that under the
    whole model. Null and empty texts are scored as one end. Repeated rows
    stay repeated. Without training texts every token is unknown.
    """
    counted = counted_batches(docs, training, held_out)
    kept, held, shares = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("kept", "held", "words")]).first()
    total, distinct = kept + held, round(shares)

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((4, BUCKETS))
            for batch in batches:
                for cases in batch.column(0):
                    found += expected([unpack(c.as_py()) for c in cases], weights, kept, distinct)
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel().tolist()])], ["sums"])

        parts = map_arrow(counted.select("cases"), add, "sums array<double>").collect()
        return np.sum([np.zeros(4 * BUCKETS), *[p.sums for p in parts]], axis=0).reshape(4, BUCKETS)

    first = [[unpack(c) for c in r.cases] for r in counted.where("held > 0").select("cases").limit(FIRST_BATCHES).collect()]
    weights = np.full((3, BUCKETS), 1 / 3)
    if first:
        weights = learn_weights(weights, lambda w: np.sum([expected(c, w, kept, distinct) for c in first], axis=0))
        weights = learn_weights(weights, sums)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, parts in zip(batch.column(0), batch.column(1)):
                codes, lengths, counts = (unpack(p.as_py()) for p in parts)
                n_words = int(codes.max()) + 1
                context, word, place = distinct_pairs(codes, n_words)
                own = estimates(counts[context], counts[n_words:], counts[word], total, distinct)
                mixed = np.log10((own * weights[:, buckets(counts[context])]).sum(axis=0))
                base = np.log10(by_word(counts[:n_words], total, distinct))
                starts = np.cumsum(lengths) - lengths
                known = np.add.reduceat((counts[:n_words] > 0).astype(np.int64)[codes], starts)
                columns = [documents.values, lengths, known, np.add.reduceat(base[codes], starts), np.add.reduceat(mixed[place], starts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["document", "n_tokens", "n_known", "base_score", "score"])

    schema = "document struct<doc_id: long, text_hash: long>, n_tokens long, n_known long, base_score double, score double"
    scored = map_arrow(counted.select("documents", "parts"), score, schema)
    return scored.select("document", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; the fifth with ``crc32(doc_id) mod 5 = 1`` is never learned from."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    scores = score_texts(read_table(spark, tables_dir, "documents"), training=fold != 1, held_out=fold == 0)
    doc_id = F.col("document.doc_id")
    held_out = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return scores.select(doc_id, held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
