"""Mixing sources to target weights by cube-method balanced sampling.

A source whose target is 1.4 times its size takes each document once and two
fifths of them again. Which ones is decided by the cube method: the
fractional inclusion probabilities of a few documents at a time move along
the null-space of the balancing constraints, which keeps both the number of
words and the number of documents taken, until one of them is certain. Each
task does so over its share of every source in constant memory and leaves at
most two documents per source undecided. Those few are balanced again. For
the landing, every source holds back about ``LANDING`` documents. They give up
the balance of documents and keep that of words, long ones first, so that the
last one undecided is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keyed, map_arrow, read_table, row_key, saved, word_count
from tidemark.operators.ids import assign_dense_ids

#: Documents per task of the first balancing round.
DOCUMENTS_PER_TASK = 100_000
#: Documents of each source, about, that are balanced last and by words alone.
LANDING = 200
_CERTAIN = 1e-9
_UNITS = "document struct<doc_id: long, text_hash: long>, source string, size long, chance double, draw double, late boolean"


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) for (source, size) rows.

    Sources in code-point order, null last, weigh ``weights``, repeating.
    Together they get ``share`` times the total size. No target exceeds
    ``max_repeats`` times its source's size; the excess goes to the others by
    weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    ranked = assign_dense_ids(totals, ["last", "source"], first_id=0, id_col="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = saved(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")), "sources")
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    rate = 0.0
    while True:
        # Each pass adds sources to those at their limit, so this ends.
        full = F.col("most") < F.lit(rate) * F.col("weight")
        capped, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (capped or 0.0)) / open_weight if open_weight else rate
        if raised <= rate:
            break
        rate = raised
    return sources.select("source", "source_size", F.least(F.lit(rate) * F.col("weight"), F.col("most")).alias("target"))


def balance(pending: list[list], decided: list[list], constraints: int) -> None:
    """Move the chances of ``pending`` units until at most ``constraints`` are open.

    A unit is [row, size, chance, draw]. With two constraints the words and
    the number of units expected stay as they are, with one the words: there
    the first unit keeps heading for the end it drew, and the others make up
    for it.
    """
    while len(pending) > constraints:
        units = pending[: constraints + 1]
        if constraints == 2:
            a, b, c = (u[1] for u in units)
            direction = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        else:
            a, b = (u[1] for u in units)
            direction = (b, -a) if a or b else (1, -1)
        # The longest steps forth and back that keep every chance from 0 to 1.
        forth = min((1 - u[2]) / d if d > 0 else u[2] / -d for u, d in zip(units, direction) if d)
        back = min(u[2] / d if d > 0 else (1 - u[2]) / -d for u, d in zip(units, direction) if d)
        if constraints == 2:
            step = forth if units[-1][3] * (forth + back) < back else -back
        else:
            step = forth if units[0][3] < units[0][2] else -back
        for unit, d in zip(units, direction):
            unit[2] += step * d
            if unit[2] < _CERTAIN or unit[2] > 1 - _CERTAIN:
                unit[2] = float(round(unit[2]))
                decided.append(unit)
                pending.remove(unit)


def _balanced(units: DataFrame, landing: bool) -> DataFrame:
    """Balance units sorted by source within each partition, one source after another.

    Late units pass unchanged unless this is the landing. There the last one
    undecided is taken if that comes nearer to the target.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, pending = None, []
        schema = None

        def finish(decided: list[list]) -> None:
            if landing:
                balance(pending, decided, 1)
                for unit in pending:
                    unit[2] = float(round(unit[2]))
            decided += pending
            pending.clear()

        def rows(decided: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([u[0] | {"chance": u[2]} for u in decided], schema=schema)

        for batch in batches:
            schema = batch.schema
            decided: list[list] = []
            for row in batch.to_pylist():
                if row["source"] != source:
                    finish(decided)
                    source = row["source"]
                unit = [row, row["size"], row["chance"], row["draw"]]
                if 0 < row["chance"] < 1 and (landing or not row["late"]):
                    pending.append(unit)
                    balance(pending, decided, 1 if row["late"] else 2)
                else:
                    decided.append(unit)
            yield rows(decided)
        if pending:
            decided = []
            finish(decided)
            yield rows(decided)

    return map_arrow(units, run, _UNITS)


def mix_sources(docs: DataFrame, weights: list[float], share: float, max_repeats: int, seed: int = 0) -> DataFrame:
    """(document, source, size, source_size, target, copies): how often the mix takes each document.

    ``size`` is the number of words. Repeated rows (same id, source and text)
    are one unit: their sizes add up and each is taken ``copies`` times. A
    null source is a source of its own; null and empty texts have size 0.
    The same input gives the same mix.
    """
    rows = docs.select(row_key().alias("document"), "source", word_count(F.col("text")).alias("size"))
    sized = saved(rows.groupBy("document", "source").agg(F.sum("size").alias("size")), "sized-documents")
    targets = source_targets(sized, weights, share, max_repeats)
    counts = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents")).withColumnRenamed("source", "of")
    targets = saved(targets.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "targets")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same_source = sized["source"].eqNullSafe(targets["source"])

    def draw(purpose: str) -> Column:
        """A number from 0 to 1 that depends on the document alone."""
        return F.shiftrightunsigned(F.xxhash64("document", F.lit(seed), F.lit(purpose)), 11) / F.lit(float(1 << 53))

    units = sized.join(targets, same_source).select(
        "document",
        sized["source"],
        "size",
        (repeats - F.floor(repeats)).alias("chance"),
        draw("step").alias("draw"),
        (draw("landing") * F.col("documents") < LANDING).alias("late"),
    )
    tasks = 1 + sized.count() // DOCUMENTS_PER_TASK
    # The order must tell nothing about the draws.
    order = ["source", "late", F.when(F.col("late"), -F.col("size")), draw("order"), "document"]
    first = saved(_balanced(units.repartition(tasks, "document").sortWithinPartitions(*order), landing=False), "balanced")
    open_chance = (F.col("chance") > 0) & (F.col("chance") < 1)
    last = _balanced(first.where(open_chance).repartition("source").sortWithinPartitions(*order), landing=True)
    chosen = first.where(~open_chance).unionByName(last)
    return chosen.join(targets, chosen["source"].eqNullSafe(targets["source"])).select(
        "document",
        chosen["source"],
        "size",
        "source_size",
        "target",
        (F.floor(repeats) + F.col("chance")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated."""
    taken = mix_sources(docs, weights, share, max_repeats).where("copies > 0")
    taken = saved(taken.select(F.struct("document", "source").alias("key"), "copies"), "taken-documents")
    joined = keyed(docs, F.struct(row_key().alias("document"), "source")).join(taken, "key")
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 and share 150 % of all words."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), weights=[5, 2, 1], share=1.5, max_repeats=2)
    return mix.select("document.doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
