"""Benchmark items inside documents, by size-partitioned MinHash containment.

Test items are short and documents long, so their Jaccard similarity says
nothing; what counts is the share of an item's shingles a document contains.
Items are partitioned by size. Each partition keeps, of every item, the
shingles with the smallest hashes, below a bound chosen so that about
``SKETCH`` of them stay; documents are searched for those. The share found
estimates the containment, and candidates are verified on the exact
shingles. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keyed, read_table, row_key, saved

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Thai and Lao, Burmese, Khmer, Japanese syllables and Chinese characters: scripts written without spaces between words.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]"
#: Minimum hashes kept of an item, about; items of fewer shingles keep all.
SKETCH = 128
#: A sketch may miss the threshold by this many standard errors and still be verified.
SLACK_ERRORS = 5.0
#: Item sketches of up to this many hashes (some 50 MB) are sent to every executor; larger ones are shuffled.
BROADCAST_HASHES = 1_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so punctuation and line breaks don't hide an item.

    Scripts that set no spaces between words give one word for each character.
    """
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, short: list[int] | None = None) -> Column:
    """64-bit hashes of all runs of five words, repeats included, and of runs of each length in ``short``.

    Null where no run starts. A text of fewer than five words has one run, all its words.
    """

    def hashes(w: Column) -> Column:
        def runs(length: int) -> Column:
            starts = F.size(w) - length
            first = F.lit(length == SHINGLE_WORDS)
            return F.transform(w, lambda _, i: F.when((first & (i == 0)) | (i <= starts), F.xxhash64(*[F.get(w, i + k) for k in range(length)])))

        return F.concat(*[runs(length) for length in (SHINGLE_WORDS, *(short or []))])

    # The outer transform evaluates the words once for all runs.
    return F.transform(F.array(words(text)), hashes)[0]


def shingle_set(own: Column) -> Column:
    """The distinct runs of five of these words, as texts."""
    starts = F.size(own) - SHINGLE_WORDS
    runs = F.transform(own, lambda _, i: F.when((i == 0) | (i <= starts), F.array_join(F.slice(own, i + 1, SHINGLE_WORDS), " ")))
    return F.array_distinct(F.array_compact(runs))


def _fraction(shingle: Column) -> Column:
    """A hash as a number from 0 to 1."""
    return F.shiftrightunsigned(shingle, 11) / F.lit(float(1 << 53))


def item_sketches(items: DataFrame) -> DataFrame:
    """(item, sketch_size, slack, shingle): the minimum hashes of each item of (item, text)."""
    hashed = items.select("item", F.explode(F.array_distinct(F.array_compact(shingle_hashes(F.col("text"))))).alias("shingle"))
    sizes = hashed.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # Partitions by size double from one to the next.
    bound = F.least(F.lit(1.0), F.lit(float(SKETCH)) / F.pow(F.lit(2.0), F.floor(F.log2("n"))))
    kept = hashed.join(sizes.withColumn("bound", bound), "item").where(_fraction(F.col("shingle")) <= F.col("bound"))
    counts = kept.groupBy("item").agg(F.count(F.lit(1)).alias("sketch_size"))
    error = F.sqrt(F.lit(MIN_CONTAINMENT * (1 - MIN_CONTAINMENT)) * (1 - F.col("bound")) / F.col("sketch_size"))
    return kept.join(counts, "item").select("item", "sketch_size", (SLACK_ERRORS * error).alias("slack"), "shingle")


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(document, item_id, containment) for each benchmark item that a document contains.

    An item is contained if at least four fifths of its distinct five-word
    shingles occur anywhere in the whole text. Null texts and texts without
    words contain nothing and are contained nowhere. An item of fewer than
    five words is contained if its words follow one another in the text.
    Repeated rows of either table give one row.
    """
    named = benchmark.select(F.struct("item_id", "text").alias("item"), "text").where(F.col("text").isNotNull()).distinct()
    sketches = saved(item_sketches(named), "item-sketches")
    if sketches.count() <= BROADCAST_HASHES:
        sketches = F.broadcast(sketches)
    sizes = named.select(F.size(words(F.col("text"))).alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    short = sorted(r.n for r in sizes.collect())
    rows = docs.select(row_key().alias("document"), F.explode(shingle_hashes(F.col("text"), short)).alias("shingle"))
    hits = rows.where(F.col("shingle").isNotNull()).join(sketches, "shingle")
    found = hits.groupBy("document", "item", "sketch_size", "slack").agg(F.count_distinct("shingle").alias("found"))
    likely = found.where(F.col("found") / F.col("sketch_size") >= F.lit(MIN_CONTAINMENT) - F.col("slack") - 1e-9)
    likely = saved(likely.groupBy("document").agg(F.collect_set("item").alias("items")), "contained-candidates")

    texts = docs.select(row_key().alias("document"), "text").join(likely, "document").dropDuplicates(["document"])
    split = texts.select("document", words(F.col("text")).alias("words"), "items")
    sets = split.select("document", "words", shingle_set(F.col("words")).alias("in_document"), "items")
    pairs = sets.select("document", "words", "in_document", F.explode("items").alias("item"))
    pairs = pairs.withColumn("item_words", words(F.col("item.text"))).withColumn("in_item", shingle_set(F.col("item_words")))

    def line(own: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))

    share = F.size(F.array_intersect("in_item", "in_document")) / F.size("in_item")
    whole = F.contains(line("words"), line("item_words")).cast("double")
    containment = F.when(F.size("item_words") < SHINGLE_WORDS, whole).otherwise(share)
    exact = pairs.select("document", "item.item_id", containment.alias("containment")).where(F.col("containment") >= MIN_CONTAINMENT)
    return exact.groupBy("document", "item_id").agg(F.max("containment").alias("containment"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    leaks = saved(contained_items(docs, benchmark).select(F.col("document").alias("key")).distinct(), "contaminated")
    return keyed(docs, row_key()).join(leaks, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that was found."""
    found = contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("document.doc_id", "item_id", "containment")
