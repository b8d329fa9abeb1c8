"""Token counts of documents through a cache keyed by content and tokenizer.

Encoding costs far more than hashing. A text's digest and the digest of the
tokenizer file are looked up in a table of known counts; only distinct texts
not found there are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_arrow, read_table, row_key, saved
from tidemark.session import new_work_dir
from tidemark.sources.tables import path_exists

# How a byte-level tokenizer of this kind splits text before merging bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SCHEMA = "digest binary, n_tokens long"


def _byte_symbols() -> dict[str, int]:
    """The byte each vocabulary character stands for: printable ones themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _plain_byte_pairs(spec: dict) -> bool:
    """Whether a tokenizer file says nothing but byte-level pair merges, ranked by token id."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
        return False
    if split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("ignore_merges") or model.get("dropout"):
        return False
    if any(t[f] for t in spec.get("added_tokens", []) for f in ("lstrip", "rstrip", "single_word", "normalized")):
        return False
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ids = [model["vocab"][a + b] for a, b in pairs]
    return all(a < b for a, b in zip(ids, ids[1:]))


@lru_cache(maxsize=4)
def token_counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, for a ``.json`` or ``.model`` tokenizer file.

    No begin, end or other special token is added. The same merges run about
    four times faster in tiktoken than in tokenizers, so a file that holds
    plain byte-level merges is read by it; any other by its own library.
    """
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if kind != ".json":
        raise ValueError(f"not a tokenizer file: {kind}")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def by_library(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    spec = json.loads(content)
    if not _plain_byte_pairs(spec):
        return by_library
    import tiktoken

    symbols = _byte_symbols()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("merges", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def count(text: str) -> int:
        try:
            return len(encoding.encode(text, allowed_special="all"))
        except ValueError:  # its splitting gives up on about a million spaces in a row
            return by_library([text])[0]

    return lambda texts: [count(t) for t in texts]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(document, n_bytes, n_tokens) of every row; counts new to the cache are added to it.

    Whole texts are encoded. A null text counts as empty, with 0 tokens.
    Repeated rows stay repeated. ``cache_path`` is a folder that all
    executors reach; it may be empty or absent at first, and may hold counts
    of other tokenizers.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    kind = os.path.splitext(tokenizer_path)[1]
    cache = f"{cache_path.rstrip('/')}/tokenizer={hashlib.sha256(kind.encode() + content).hexdigest()}"
    spark = docs.sparkSession
    tokenizer_file = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(kind, tokenizer_file.value)
        for batch in batches:
            counts = pa.array(count(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["digest", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    # Copies are dropped within each task before any text is shuffled.
    missing = docs.select(digest, text.alias("text")).dropDuplicates(["digest"])
    if path_exists(spark, cache):
        missing = missing.join(spark.read.schema(_SCHEMA).parquet(cache), "digest", "left_anti")
    map_arrow(missing, encode, _SCHEMA).write.mode("append").parquet(cache)

    # Two runs at once may both have added a text. The counts are joined as a table of their own: a join that
    # reuses the grouping's shuffle can't be split where one text has very many copies.
    known = saved(spark.read.schema(_SCHEMA).parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "known-counts")
    rows = docs.select(row_key().alias("document"), F.octet_length(text).cast("long").alias("n_bytes"), digest)
    return rows.join(known, "digest").select("document", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` of the folder in TOKENIZER_DIR;
    counts go to a new cache.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer, new_work_dir(spark, "token-counts"))
    return counts.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
