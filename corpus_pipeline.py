"""From raw documents to a balanced, sharded training corpus.

``run`` applies the stages in order. Each takes the documents its predecessor
kept and returns documents of the same columns; the last adds the shard and
slot of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, mixing, sharding, simhash
from tidemark.llm.tables import read_table, saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in a language, and name it where ``lang`` is null.

    Texts without letters are rejected. Texts that mix languages stay, and so
    do all texts with letters when no labelled document teaches a language.
    """
    found = language.identify_languages(docs, language.learn_languages(docs), docs.columns)
    found = found.where(F.col("text").rlike(r"\p{L}"))
    named = F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return found.withColumn("lang", named).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; a document may be taken twice."""
    return mixing.mixed_documents(docs, weights=[5, 2, 1], share=1.5, max_repeats=2)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and slot of every row."""
    return sharding.sharded_documents(docs, ["source", "lang", "n_chars"], shards=24)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_targets),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded training corpus made of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
