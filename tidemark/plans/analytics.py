"""Analytics on the sales history: customer segments, demand forecast, price anomalies.

All three are grouped aggregations whose quantiles come from mergeable
sketches (``percentile_approx``), so no group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import hour_key, hour_of_key
from tidemark.operators import staging
from tidemark.operators.recommend import recommend_products
from tidemark.plans.inputs import SalesInputs
from tidemark.session import checkpoint_root

# Quintile edges used to score recency, frequency and spend from 1 to 5.
QUINTILES = [0.2, 0.4, 0.6, 0.8]
# Weeks of hourly history averaged by the forecast.
FORECAST_WEEKS = 4
HOURS_PER_WEEK = 168
# Days before and after a sale whose prices are compared with it.
PRICE_DAYS = 14
# A price is another one when it differs by more than this share.
PRICE_TOLERANCE = 0.05


def _score(value: Column, edges: Column, higher_is_better: bool = True) -> Column:
    """1 to 5: one plus the number of quintile edges the value exceeds."""
    above = [F.when(value > edges[i], 1).otherwise(0) for i in range(len(QUINTILES))]
    score = sum(above[1:], above[0]) + 1
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored on recency, frequency and spend, and named by segment.

    Recency is the number of days from the customer's last purchase to the
    last sale in the data. Each measure is scored 1 (low) to 5 (high) by
    global approximate quintiles; the segment follows the usual RFM names.
    """
    checkpoint_root(spark)
    groups = SalesInputs(spark, tables_dir).staged().groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
        F.max("event_time").alias("last_purchase"),
    )
    # The last sale and the quintiles are read from these few rows, not from all sales again.
    groups = groups.checkpoint(eager=True)
    last_sale = groups.agg(F.max("last_purchase")).scalar()
    rfm = groups.where(F.col("user_id").isNotNull()).withColumn(
        "recency_days", F.floor((F.unix_seconds(last_sale) - F.unix_seconds("last_purchase")) / 86400).cast("int")
    )
    r_edges = rfm.agg(F.percentile_approx("recency_days", QUINTILES)).scalar()
    f_edges = rfm.agg(F.percentile_approx("orders", QUINTILES)).scalar()
    m_edges = rfm.agg(F.percentile_approx(F.col("spend").cast("double"), QUINTILES)).scalar()
    scored = rfm.select(
        "user_id",
        "recency_days",
        "orders",
        "spend",
        _score(F.col("recency_days"), r_edges, higher_is_better=False).alias("r_score"),
        _score(F.col("orders"), f_edges).alias("f_score"),
        _score(F.col("spend").cast("double"), m_edges).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "hibernating")
        .otherwise("promising")
    )
    return scored.withColumn("segment", segment)


def customer_product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet, by their categories' other buyers."""
    return recommend_products(SalesInputs(spark, tables_dir).staged(), k=10)


def _week_slot(ts: str) -> Column:
    """Hour of the week: day of the week and hour of the day."""
    return (F.dayofweek(ts) * 24 + F.hour(ts)).alias("slot")


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected sales per product for each hour of the week after the history.

    Seasonal average: for each product and hour of the week, the mean
    sales count of that hour over the last ``weeks`` weeks, or those since its
    first sale in them, hours without sales counting as zero. Only products sold in those weeks appear, and
    only future hours with a positive forecast.
    """
    cells = SalesInputs(spark, tables_dir).fact_cells()
    hours = cells.select("product_hash", "sales_count", hour_of_key("date_key").alias("hour_start"))
    last_hour = hours.agg(F.max("hour_start")).scalar()
    window_start = last_hour - F.expr(f"INTERVAL {weeks * 7} DAYS")
    recent = hours.where(F.col("hour_start") > window_start)
    # A product launched within these weeks is averaged over the weeks since.
    age_days = F.datediff(last_hour, F.min("hour_start")) + 1
    on_sale = recent.groupBy("product_hash").agg(F.ceil(age_days / 7).alias("weeks"))
    per_slot = (
        recent.groupBy("product_hash", _week_slot("hour_start"))
        .agg(F.sum("sales_count").alias("sales"))
        .join(on_sale, "product_hash")
        .select("product_hash", "slot", (F.col("sales") / F.least(F.col("weeks"), F.lit(weeks))).alias("forecast_sales"))
    )
    future = (
        spark.range(1, HOURS_PER_WEEK + 1)
        .select((last_hour + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    )
    future = future.select(hour_key("hour_start").alias("date_key"), _week_slot("hour_start"))
    joined = per_slot.join(F.broadcast(future), "slot")
    return joined.select("product_hash", "date_key", "forecast_sales").where(F.col("forecast_sales") > 0)


def _differs(price: Column, usual: Column) -> Column:
    return F.abs(price - usual) > F.lit(PRICE_TOLERANCE) * F.abs(usual)


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines whose price is unusual for their product at that time, and price changes."""
    return unusual_prices(staging.after_floor(SalesInputs(spark, tables_dir).raw_rows()))


def unusual_prices(sales: DataFrame) -> DataFrame:
    """Lines that fit neither the product's price before nor after them, and the first line of each new price.

    The price before and after is the median of the daily median prices in
    the ``PRICE_DAYS`` days on that side, or that of the nearest sale day if
    there was none in them. An error on that one day must not make its
    neighbours look wrong, so the day beyond it counts too. ``kind`` is ``above`` or ``below``
    for an unusual line, such as an entry error, and ``price_change`` for the
    first sale at a price that then stays. Products are summed up by day
    before anything is compared, and lines meet their product's day, so a best
    seller is spread over tasks. A product sold on one day only is compared
    with that day's median.
    """
    day = F.datediff(F.to_date("event_time"), F.lit("1970-01-01")).alias("day")
    lines = sales.select("mongo_id", "product_id", "event_time", "price", F.col("price").cast("double").alias("p"), day)
    lines = lines.where(F.col("p").isNotNull())
    first = F.min(F.struct("event_time", "mongo_id", "price")).alias("first")
    daily = lines.groupBy("product_id", "day").agg(F.percentile_approx("p", 0.5).alias("median"), first)
    by_day = Window.partitionBy("product_id").orderBy("day")

    def usual(start: int, end: int, *sale_days: int) -> Column:
        prices = F.sort_array(F.collect_list("median").over(by_day.rangeBetween(start, end)))
        nearest = [F.lead("median", n).over(by_day) for n in sale_days]
        return F.coalesce(F.get(prices, F.floor(F.size(prices) / 2).cast("int")), *nearest)

    daily = daily.select(
        "*",
        usual(-PRICE_DAYS, -1, -1).alias("before"),
        usual(-PRICE_DAYS, -1, -2, -1).alias("long_before"),
        usual(1, PRICE_DAYS, 1).alias("after"),
        usual(1, PRICE_DAYS, 2, 1).alias("long_after"),
        F.lag("median").over(by_day).alias("previous"),
    )
    changed = _differs(F.col("after"), F.col("before")) & ~_differs(F.col("median"), F.col("after")) & ~_differs(F.col("previous"), F.col("before"))
    # After an error on a single sale day the old price is no change.
    changes = daily.where(changed & _differs(F.col("after"), F.col("long_before"))).select(
        "first.mongo_id", "product_id", "first.event_time", "first.price", F.col("before").alias("usual"), F.lit("price_change").alias("kind")
    )
    nearest = F.coalesce("before", "long_after", "median")
    known = daily.select("product_id", "day", nearest.alias("usual"), F.coalesce("after", "long_before", "median").alias("other"))
    unusual = lines.join(known, ["product_id", "day"]).where(_differs(F.col("p"), F.col("usual")) & _differs(F.col("p"), F.col("other")))
    kind = F.when(F.col("p") > F.col("usual"), "above").otherwise("below").alias("kind")
    found = unusual.select("mongo_id", "product_id", "event_time", "price", "usual", kind).unionByName(changes)
    ratio = F.round(F.try_divide(F.col("price").cast("double"), F.col("usual")), 4)
    return found.select(
        "mongo_id", "product_id", "event_time", "price", F.col("usual").cast("decimal(10,2)").alias("usual_price"), ratio.alias("price_ratio"), "kind"
    )
