"""Co-purchase graph operators over (order_id, product_id) baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# Iterations between checkpoints that cut the lineage of iterative jobs.
CHECKPOINT_EVERY = 5
# Products per chunk when an order's pairs are formed chunk by chunk.
ORDER_CHUNK = 64


def baskets(staged: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of staged sales with both ids present."""
    return (
        staged.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def pair_counts(basket_rows: DataFrame, min_orders: int, chunk: int = ORDER_CHUNK) -> DataFrame:
    """Orders containing each unordered pair of distinct products, kept at ``min_orders`` or more.

    A pair can only reach the threshold if each of its products is in that
    many orders, so rarer products are dropped before pairs are formed.
    Orders are then split into hash chunks of about ``chunk`` products, and
    pairs are formed per (order, chunk pair): every order is covered once
    per unordered pair, and no join key carries more than about two chunks
    of rows however large one order is. An order of at most ``chunk``
    products is one chunk and is not copied.
    """
    frequent = (
        basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    )
    kept = basket_rows.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    chunks = F.ceil(F.col("m") / F.lit(chunk)).cast("int")
    placed = kept.join(sizes, "order_id").select(
        "order_id",
        "product_id",
        chunks.alias("chunks"),
        F.pmod(F.xxhash64("product_id"), chunks).cast("int").alias("c"),
    )
    # Each row meets every chunk of its order: as the lower chunk of a pair
    # on the left side, as the upper chunk on the right side.
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("j")
    spread = placed.select("order_id", "product_id", "c", other)
    left = spread.where(F.col("c") <= F.col("j")).select(
        "order_id", F.col("c").alias("lo"), F.col("j").alias("hi"), F.col("product_id").alias("a")
    )
    right = spread.where(F.col("c") >= F.col("j")).select(
        "order_id", F.col("j").alias("lo"), F.col("c").alias("hi"), F.col("product_id").alias("b")
    )
    joined = left.join(right, ["order_id", "lo", "hi"])
    pairs = joined.where((F.col("lo") < F.col("hi")) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def connected_components(basket_rows: DataFrame) -> DataFrame:
    """Products linked through shared orders, transitively.

    Works on the order-product bipartite graph, so no product pairs are
    formed: each round gives every order the smallest label of its products
    and every product the smallest label of its orders. Both steps are
    grouped aggregations with partial ``min`` per task, so a very large
    order or a product on many orders costs one row per task. Each round
    also lets a product take its label's own label (pointer jumping), so
    long chains collapse in about logarithmically many rounds. Stops when no
    label changes. Returns product_id, component (smallest product id
    reachable) and component_size.
    """
    checkpoint_root(basket_rows.sparkSession)
    edges = basket_rows.select("order_id", "product_id").checkpoint(eager=True)
    labels = edges.select("product_id").distinct().withColumn("label", F.col("product_id"))
    while True:
        order_labels = edges.join(labels, "product_id").groupBy("order_id").agg(F.min("label").alias("label"))
        proposed = edges.join(order_labels, "order_id").groupBy("product_id").agg(F.min("label").alias("proposed"))
        updated = labels.join(proposed, "product_id", "left").select(
            "product_id", F.least("label", F.coalesce("proposed", "label")).alias("label"), (F.col("proposed") < F.col("label")).alias("changed")
        )
        # Pointer jumping: a product's label is itself a product of the same
        # component, whose own label may already be smaller.
        hop = updated.select(F.col("product_id").alias("label"), F.col("label").alias("hop"))
        jumped = updated.join(hop, "label", "left").select(
            "product_id",
            F.least("label", F.coalesce("hop", "label")).alias("label"),
            (F.col("changed") | (F.col("hop") < F.col("label"))).alias("changed"),
        )
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.where(F.col("changed")).limit(1).count()
        labels = jumped.select("product_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("product_id", F.col("label").alias("component"), "component_size")


def basket_pagerank(basket_rows: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank of products in the graph weighted by the orders two products share.

    rank(v) = (1 - damping)/N + damping * sum over neighbours u of
    rank(u) * w(u, v) / W(u). No pair is formed: an order of m products gives
    each of them m - 1 towards W, and hands v the sum of rank/W over its
    products, less v's own. Iterates until no rank changes by more than
    ``tolerance`` of itself. Returns (product_id, rank) for products that share
    an order with another.
    """
    checkpoint_root(basket_rows.sparkSession)
    sizes = basket_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    links = basket_rows.join(sizes, "order_id").checkpoint(eager=True)
    weights = links.groupBy("product_id").agg(F.sum(F.col("m") - 1).alias("weight"), F.count(F.lit(1)).alias("orders"))
    weights = weights.checkpoint(eager=True)
    n = weights.count()
    links = links.select("order_id", "product_id")
    ranks = weights.withColumn("rank", F.lit(1.0 / max(1, n)))
    step = 0
    while n:
        share = F.col("rank") / F.col("weight")
        handed = links.join(ranks.select("product_id", share.alias("share")), "product_id").groupBy("order_id").agg(F.sum("share").alias("handed"))
        incoming = links.join(handed, "order_id").groupBy("product_id").agg(F.sum("handed").alias("incoming"))
        new = F.lit((1 - damping) / n) + F.lit(damping) * (F.col("incoming") - F.col("orders") * share)
        moved = ranks.join(incoming, "product_id").select("product_id", "weight", "orders", new.alias("rank"), F.abs(new / F.col("rank") - 1).alias("change"))
        step += 1
        moved = moved.checkpoint(eager=True) if step % CHECKPOINT_EVERY == 0 else moved.persist()
        largest = moved.agg(F.max("change")).first()[0]
        ranks.unpersist()
        ranks = moved
        if largest <= tolerance:
            break
    return ranks.select("product_id", "rank")
