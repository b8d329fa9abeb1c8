"""Cross-selling jobs on the co-purchase graph of staged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import graph
from tidemark.plans.inputs import SalesInputs


def product_pair_counts(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` orders."""
    return graph.pair_counts(graph.baskets(SalesInputs(spark, tables_dir).staged()), min_orders)


def basket_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into families linked, transitively, by shared orders."""
    return graph.connected_components(graph.baskets(SalesInputs(spark, tables_dir).staged()))


def copurchase_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centrality of each product in the co-purchase graph weighted by shared orders."""
    return graph.basket_pagerank(graph.baskets(SalesInputs(spark, tables_dir).staged()))
