"""Product recommendations from what customers of the same categories buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recommend_products(sales: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, product_hash, category_code, score): ``k`` products each customer has not bought yet.

    A product scores the share of the customer's purchases in its category
    times the share of that category's buyers who have it. Ties go to the
    smaller product key. Customers who have everything in their categories
    get fewer rows or none; sales without a customer teach nothing.

    Someone who has ``b`` products of a category finds ``k`` others among
    its ``b + k`` best, so no more are looked up, and the work grows with
    the number of purchases. They are looked up by category and place, which
    spreads a category that many customers share.
    """
    known = sales.where(F.col("user_id").isNotNull() & F.col("category_code").isNotNull())
    bought = known.groupBy("user_id", "category_code", "product_hash").agg(F.count(F.lit(1)).alias("lines"))
    buyers = bought.groupBy("category_code", "product_hash").agg(F.count(F.lit(1)).alias("buyers"))
    in_category = bought.select("category_code", "user_id").distinct().groupBy("category_code").agg(F.count(F.lit(1)).alias("customers"))
    best_first = Window.partitionBy("category_code").orderBy(F.desc("buyers"), "product_hash")
    ranked = buyers.join(in_category, "category_code").select(
        "category_code", "product_hash", (F.col("buyers") / F.col("customers")).alias("liked"), F.row_number().over(best_first).alias("place")
    )

    taste = bought.groupBy("user_id", "category_code").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("products"))
    total = bought.groupBy("user_id").agg(F.sum("lines").alias("all_lines"))
    wanted = taste.join(total, "user_id").select(
        "user_id",
        "category_code",
        (F.col("lines") / F.col("all_lines")).alias("taste"),
        F.explode(F.sequence(F.lit(1), (F.col("products") + k).cast("int"))).alias("place"),
    )
    offered = wanted.join(ranked, ["category_code", "place"])
    new = offered.join(bought.select("user_id", "product_hash"), ["user_id", "product_hash"], "left_anti")
    # A product may have been sold under two categories.
    scored = new.groupBy("user_id", "product_hash").agg(
        F.max_by("category_code", F.struct("taste", "category_code")).alias("category_code"), F.sum(F.col("taste") * F.col("liked")).alias("score")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_hash")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_hash", "category_code", "score"
    )
