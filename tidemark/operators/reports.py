"""Reporting operators over the star schema and the staged sales.

Calendar rows number one per hour of the covered span, so the calendar is
broadcast explicitly; its size grows with time, not with sales. Whether the
product dimension is broadcast is left to Spark's size estimate, since the
catalogue grows with the business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import hour_of_key

HOUR_SECONDS = 3600


def _revenue(col: str = "price", scale: str = "decimal(30,2)"):
    return F.sum(col).cast(scale)


def star(fact: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row with its calendar row (on date_key) and product row (on id)."""
    cal = F.broadcast(calendar.select("date_key", "full_date", "year", "month", "is_weekend"))
    prod = products.select(F.col("id").alias("product_hash"), "category_code", "brand")
    return fact.join(cal, "date_key").join(prod, "product_hash")


def star_report(fact: DataFrame, calendar: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """Sales count and revenue grouped by calendar and product attributes."""
    return star(fact, calendar, products).groupBy(*by).agg(
        F.sum("sales_count").cast("long").alias("sales_count"), _revenue().alias("revenue")
    )


def weekend_vs_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Totals and revenue per calendar hour for weekend and weekday hours."""
    hours = calendar.groupBy("is_weekend").agg(F.count(F.lit(1)).alias("calendar_hours"))
    sales = (
        fact.join(F.broadcast(calendar.select("date_key", "is_weekend")), "date_key")
        .groupBy("is_weekend")
        .agg(F.sum("sales_count").cast("long").alias("sales_count"), _revenue().alias("revenue"))
    )
    joined = hours.join(sales, "is_weekend", "left")
    return joined.select(
        "is_weekend",
        F.coalesce("sales_count", F.lit(0).cast("long")).alias("sales_count"),
        F.coalesce("revenue", F.lit(0).cast("decimal(30,2)")).alias("revenue"),
        "calendar_hours",
        (F.coalesce("revenue", F.lit(0)).cast("double") / F.col("calendar_hours")).alias("revenue_per_hour"),
    )


def month_of_key(date_key: str = "date_key") -> tuple:
    """(year, month) of an integer ``yyyyMMddHH`` key."""
    k = F.col(date_key)
    return (F.floor(k / 1000000).cast("int").alias("year"), (F.floor(k / 10000) % 100).cast("int").alias("month"))


def category_monthly_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, sales and share of the month per category and month."""
    prod = products.select(F.col("id").alias("product_hash"), "category_code")
    year, month = month_of_key()
    monthly = (
        fact.join(prod, "product_hash")
        .groupBy(year, month, "category_code")
        .agg(F.sum("sales_count").cast("long").alias("sales_count"), _revenue().alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share", F.try_divide(F.col("revenue").cast("double"), month_total.cast("double")))


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month.

    Ties are broken by product key in code-point order. Spark keeps only the
    top ``k`` rows of each month inside every task before the shuffle, so no
    task holds a whole month of products.
    """
    year, month = month_of_key()
    monthly = fact.groupBy(year, month, "product_hash").agg(
        _revenue().alias("revenue"), F.sum("sales_count").cast("long").alias("sales_count")
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("product_hash").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "product_hash", "revenue", "sales_count")


def daily_sales_summary(staged: DataFrame) -> DataFrame:
    """Lines, distinct orders, customers and products, and revenue per sale day."""
    return staged.groupBy(F.to_date("event_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        _revenue(scale="decimal(20,2)").alias("revenue"),
    )


def user_purchase_summary(staged: DataFrame) -> DataFrame:
    """Orders, lines, spend and first and last purchase per customer."""
    return staged.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _revenue(scale="decimal(20,2)").alias("spend"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
    )


def order_basket_summary(staged: DataFrame) -> DataFrame:
    """Lines, distinct products, basket value, time and customer per order."""
    return staged.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        _revenue(scale="decimal(20,2)").alias("basket_value"),
        F.min("event_time").alias("order_time"),
        F.max("user_id").alias("user_id"),
    )


def hourly_sales_gaps(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Calendar hours with no fact row at all."""
    sold = fact.select("date_key").distinct()
    return calendar.join(sold, "date_key", "left_anti").select("date_key", "full_date", "hour")


def rolling_sales(fact: DataFrame, hours: int = 24) -> DataFrame:
    """Per product and hour with sales: sales and revenue over the trailing window.

    The window covers the ``hours`` hours ending with this one by real time.
    Each product's partition holds at most one row per calendar hour, so its
    size is bounded by the time span, whatever the product's share of sales.
    """
    t = F.unix_seconds(hour_of_key("date_key"))
    w = Window.partitionBy("product_hash").orderBy(t).rangeBetween(-(hours - 1) * HOUR_SECONDS, 0)
    return fact.select(
        "date_key",
        "product_hash",
        F.sum("sales_count").over(w).cast("long").alias("sales_24h"),
        F.sum("price").over(w).cast("decimal(30,2)").alias("revenue_24h"),
    )


def customer_retention(staged: DataFrame) -> DataFrame:
    """Customers of each first-purchase month that bought again, by months since then.

    Sales are summed per customer and month first, so what follows has at
    most one row per customer and month.
    """
    sales = staged.where(F.col("user_id").isNotNull())
    monthly = sales.groupBy("user_id", F.trunc("event_time", "month").alias("month")).agg(F.sum("price").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month")
    months = monthly.select(cohort, "month", "revenue").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    # Every customer of a cohort buys in its first month.
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))
    return months.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.max(first).over(Window.partitionBy("cohort_month")).alias("cohort_size"),
        "customers",
        "revenue",
    )


def sales_cube(staged: DataFrame) -> DataFrame:
    """Sales, revenue and a sketch of the customers at every level of month, category and brand.

    ``by_month``, ``by_category`` and ``by_brand`` tell whether a level keeps
    the column, so a null category or brand is no subtotal. The sketches of
    any cells can be combined with ``hll_union_agg``; a customer in several
    counts once. Their estimates are off by about 1.5% as a rule.

    Sales are first added up by cell, so the eight levels multiply cells, not sales.
    """
    month = F.trunc(F.to_date("event_time"), "month").alias("month")
    cells = staged.groupBy(month, "category_code", "brand").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("price").alias("revenue"), F.hll_sketch_agg("user_id", 12).alias("customers")
    )
    levels = cells.cube("month", "category_code", "brand").agg(
        (F.grouping("month") == 0).alias("by_month"),
        (F.grouping("category_code") == 0).alias("by_category"),
        (F.grouping("brand") == 0).alias("by_brand"),
        F.sum("sales_count").alias("sales_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return levels.select("by_month", "by_category", "by_brand", "month", "category_code", "brand", "sales_count", "revenue", "customers")
