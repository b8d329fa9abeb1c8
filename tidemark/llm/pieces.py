"""SentencePiece ids of texts by a table of last pieces, and texts from ids.

Merging pairs by score leaves every prefix of a text with exactly one last
piece, and a sequence of pieces is what merging gives if each two neighbours
are what merging gives for the two alone. So one pass over a text finds the
piece that ends each prefix: an automaton names all pieces that end there,
and the one that is compatible with the last piece before it is right. The
ids are then read off from the end. The time grows in proportion to the text,
however long it is without a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.tables import map_arrow, read_table, row_key, tokenizer_path

SPACE = "▁"
#: Words and runs, and tested neighbours, that a task remembers, about; then it starts afresh.
REMEMBERED = 500_000
#: Texts whose ids are sent together.
ROWS = 1000


class PieceEncoder:
    """Encodes normalised texts with the pieces of a model that merges pairs and falls back to bytes."""

    def __init__(self, model: bytes):
        self.library = _library(model)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no piece for each byte")
        special = (self.library.is_byte, self.library.is_control, self.library.is_unknown)
        self.ids = {name: i for i, name in enumerate(names) if not any(test(i) for test in special)}
        self.scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        #: For each piece, whether the pieces seen before it are compatible with it.
        self.compatible: list[dict[str, bool]] = []
        self.tested = 0
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            if self.merge(name) == [name]:
                self.compatible.append({})
                self.automaton.add_word(name, (name, len(name), self.compatible[-1]))
        self.automaton.make_automaton()
        # Neighbours that no piece holds side by side are never merged. Texts are cut there into runs that many texts share.
        self.joined = {name[i : i + 2] for name in self.ids for i in range(len(name) - 1)}
        inner = any(pair[1] == SPACE != pair[0] for pair in self.joined)
        self.words = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.known: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the neighbours whose union scores best are merged first, the leftmost of equals."""
        parts = list(text)
        while True:
            scored = [(self.scores[both], -i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                return parts
            i = -max(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def encode_run(self, run: str) -> list[int]:
        """Ids of a run, from the table of the last piece of each of its prefixes.

        A prefix that no piece can end ends in a character without one.
        """
        last: list[str | None] = [None] * len(run)
        for end, (piece, length, compatible) in self.automaton.iter(run):
            if last[end] is not None:
                continue
            if end >= length:
                before = last[end - length] or run[end - length]
                fits = compatible.get(before)
                if fits is None:
                    fits = compatible[before] = self.merge(before + piece) == [before, piece]
                    self.tested += 1
                if not fits:
                    continue
            last[end] = piece
        ids: list[int] = []
        end = len(run)
        while end:
            piece = last[end - 1] or run[end - 1]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word, run by run."""
        ids, start = [], 0
        for i in range(1, len(word) + 1):
            if word[i - 1 : i + 1] not in self.joined:
                run = word[start:i]
                own = self.known.get(run)
                if own is None:
                    own = self.encode_run(run)
                    if i - start < 100:
                        self.known[run] = own
                ids += own
                start = i
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, none added."""
        if max(len(self.known), self.tested) > REMEMBERED:
            self.known.clear()
            for neighbours in self.compatible:
                neighbours.clear()
            self.tested = 0
        known, ids = self.known, []
        for word in self.words.findall(self.library.normalize(text)):
            own = known.get(word)
            if own is None:
                own = self.encode_word(word)
                if len(word) < 100:
                    known[word] = own
            ids += own
        return ids


@lru_cache(maxsize=2)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_path: str, end: bool = False) -> DataFrame:
    """(document, ids) of every row: the piece ids of the whole text, with the end id last if ``end`` holds.

    Ids equal those of the sentencepiece library for the same model, which
    must merge pairs and have byte pieces. Null texts count as empty. Repeated
    rows stay repeated, and an empty table gives an empty one.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        last = [encoder.library.eos_id()] if end else []
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            ids, ends = array("i"), [0]
            for text in batch.column(1):
                ids.extend(encoder.encode(text.as_py()) + last)
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["document", "ids"])

    rows = docs.select(row_key().alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(rows, encode, "document struct<doc_id: long, text_hash: long>, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with its column ``ids`` and the text they stand for as ``decoded``.

    Begin and end ids stand for nothing. Null ids give an empty text.
    """
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(model.value)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            # One row at a time, as numbers take ten times the room in lists.
            texts = pa.array([library.decode(own.values.to_numpy().tolist() if own.is_valid else []) for own in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return map_arrow(kept, decode, StructType([*kept.schema, StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the piece ids of every document, and the digest of the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), model, end=True), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
