"""Language identification of documents that may mix languages.

Every language is a distribution over hashed byte trigrams. A document is a
mixture of them: expectation-maximisation estimates the share of each
language, and a further language joins the document's set only if the
log-likelihood it adds exceeds a penalty for its parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import map_arrow, read_table

GRAM = 3
#: Trigrams are hashed to this many features, so a model has a fixed size per language.
FEATURES = 1 << 13
#: More distinct languages than this are taken for a wrong column, and refused.
MAX_LANGUAGES = 500
UNKNOWN = "und"

# ASCII characters that are no letters carry no language: all count as a space.
_SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))

PREDICTION = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("shares", T.ArrayType(T.DoubleType())),
]


class LanguageModel(NamedTuple):
    """Trigram probabilities, one row per language."""

    languages: list[str]
    probabilities: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """How often each trigram feature occurs in the whole lower-cased text."""
    raw = np.frombuffer(b" " + text.lower().encode().translate(_SPACED) + b" ", np.uint8).astype(np.uint32)
    grams = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    grams = grams[grams != 0x202020]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=FEATURES)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn one trigram distribution per non-null ``lang`` from all rows of (text, lang).

    Rows with a null text or language teach nothing. Counts are summed per
    task before the shuffle; the driver gets at most ``MAX_LANGUAGES`` x
    ``FEATURES`` sums.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = trigram_counts(text)
                if lang in totals:
                    totals[lang] += found
                else:
                    totals[lang] = found
        for lang, counts in totals.items():
            features = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(features), pa.string()), pa.array(features, pa.int32()), pa.array(counts[features], pa.int64())],
                ["lang", "feature", "n"],
            )

    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sums = map_arrow(rows, count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = sums.limit(MAX_LANGUAGES * FEATURES + 1).toArrow().to_pandas()
    languages = sorted(found["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: is lang a language column?")
    counts = np.full((len(languages), FEATURES), 0.5)
    for row, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts[row, own["feature"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def fit_shares(counts: np.ndarray, probabilities: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the given languages by expectation-maximisation, and the log-likelihood they reach."""
    total = counts.sum()
    shares = np.full(len(probabilities), 1 / len(probabilities))
    reached = -np.inf
    while True:
        parts = shares[:, None] * probabilities
        mixture = parts.sum(axis=0)
        likelihood = float(counts @ np.log(mixture))
        if likelihood - reached <= 1e-7 * total:
            return shares, likelihood
        reached = likelihood
        shares = (parts / mixture) @ counts / total


def language_shares(text: str, model: LanguageModel, logs: np.ndarray) -> dict[int, float]:
    """Index and share of each language of the text, by penalised likelihood.

    The log-likelihood is concave in the shares, so its slope towards a
    language bounds what that language can add. Languages whose bound stays
    below the penalty need no fit. Overlapping trigrams repeat evidence,
    hence the factor ``GRAM`` on the usual penalty of half the logarithm of
    the sample size.
    """
    every = trigram_counts(text)
    used = np.flatnonzero(every)
    counts = every[used].astype(float)
    total = counts.sum()
    penalty = GRAM * 0.5 * np.log(total + 1)
    single = logs[:, used] @ counts
    chosen = [int(single.argmax())]
    likelihood, shares = float(single[chosen[0]]), np.ones(1)
    probabilities = model.probabilities[:, used]
    while len(chosen) < len(model.languages):
        mixture = shares @ probabilities[chosen]
        bound = (probabilities / mixture) @ counts - total
        bound[chosen] = 0
        fits = [(i, *fit_shares(counts, probabilities[[*chosen, i]])) for i in np.flatnonzero(bound > penalty)]
        best = max(fits, key=lambda fit: fit[2], default=None)
        if best is None or best[2] - likelihood <= penalty:
            break
        chosen.append(int(best[0]))
        shares, likelihood = best[1], best[2]
    return dict(zip(chosen, shares.tolist(), strict=True))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with its main language and all its languages.

    Adds ``lang_pred`` (language of the largest share, ties to the first by
    name), ``score`` (that share), ``languages`` and ``shares`` (all, largest
    first). A text that is null or has no letter, or any text under a model
    without languages, gets ``und``, 0 and empty lists. Kept columns with one
    of these names are replaced.
    """
    keep = [c for c in keep if c not in {f.name for f in PREDICTION}]
    schema = T.StructType([docs.schema[c] for c in keep] + PREDICTION)
    logs = np.log(model.probabilities)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(len(keep)).to_pylist():
                if not model.languages or text is None or not any(map(str.isalpha, text)):
                    found.append([])
                    continue
                shares = language_shares(text, model, logs)
                found.append(sorted(((model.languages[i], s) for i, s in shares.items()), key=lambda x: (-x[1], x[0])))
            columns = [
                pa.array([x[0][0] if x else UNKNOWN for x in found], pa.string()),
                pa.array([min(1.0, x[0][1]) if x else 0.0 for x in found], pa.float64()),
                pa.array([[name for name, _ in x] for x in found], pa.list_(pa.string())),
                pa.array([[share for _, share in x] for x in found], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + columns, schema.names)

    return map_arrow(docs.select(*keep, F.col("text").alias("_text")), predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    The fifth with ``crc32(doc_id) mod 5 = 0`` is held out of learning, so
    accuracy can be measured on it.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares"
    )
