"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Each round a node takes the smallest root among its own, its neighbours'
    and its root's; following roots makes long chains collapse quickly.
    Rounds run until nothing changes. A node's neighbours are reduced to
    their minimum per task before the shuffle, so a node may have any number.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").where("node <> other")
    both = saved(both.distinct(), "links")
    roots = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots")
    while True:
        of_other = roots.select(F.col("node").alias("other"), F.col("root").alias("other_root"))
        nearest = both.join(of_other, "other").groupBy("node").agg(F.min("other_root").alias("nearest"))
        of_root = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        best = F.least("root", "nearest", F.coalesce("next", "root"))
        step = roots.join(nearest, "node").join(of_root, "root", "left").select(
            "node", best.alias("root"), (best < F.col("root")).alias("changed")
        )
        step = saved(step, "roots")
        roots = step.select("node", "root")
        if step.where("changed").isEmpty():
            return roots
