"""Reporting jobs over the star schema a full load leaves and over staged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history, reports
from tidemark.operators.reconciliation import reconcile_documents
from tidemark.plans.inputs import SalesInputs
from tidemark.plans.raw_sales_sql import with_raw


def sales_star_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: sales count and revenue by day, category and brand."""
    fact, calendar, products = SalesInputs(spark, tables_dir).star_tables()
    return reports.star_report(fact, calendar, products, ["full_date", "category_code", "brand"])


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue grew day by day, late sales included."""
    return history.revenue_restatements(SalesInputs(spark, tables_dir).raw_rows())


def monthly_brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales count per brand per calendar month."""
    fact, calendar, products = SalesInputs(spark, tables_dir).star_tables()
    return reports.star_report(fact, calendar, products, ["year", "month", "brand"])


def weekend_vs_weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday hours: totals and revenue per calendar hour."""
    fact, calendar, _ = SalesInputs(spark, tables_dir).star_tables()
    return reports.weekend_vs_weekday(fact, calendar)


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per category and month with the category's share of the month."""
    fact, _, products = SalesInputs(spark, tables_dir).star_tables()
    return reports.category_monthly_revenue(fact, products)


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each month."""
    return reports.top_products_by_revenue(SalesInputs(spark, tables_dir).fact_cells(), 10)


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lines, orders, customers, products and revenue of deduplicated sales."""
    return reports.daily_sales_summary(SalesInputs(spark, tables_dir).staged())


def user_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, lines, spend, first and last purchase."""
    return reports.user_purchase_summary(SalesInputs(spark, tables_dir).staged())


def order_basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: lines, distinct products, basket value, time and customer."""
    return reports.order_basket_summary(SalesInputs(spark, tables_dir).staged())


def hourly_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar hours in which no product sold anything."""
    inputs = SalesInputs(spark, tables_dir)
    return reports.hourly_sales_gaps(inputs.staged_calendar(existing=inputs.hour_dim), inputs.fact_cells())


def rolling_24h_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and hour with sales: sales and revenue over the trailing 24 hours."""
    return reports.rolling_sales(SalesInputs(spark, tables_dir).fact_cells(), 24)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back later, and what they spend."""
    return reports.customer_retention(SalesInputs(spark, tables_dir).staged())


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered document, per day of insertion."""
    return reconcile_documents(SalesInputs(spark, tables_dir).order_docs)


# -- the same results stated in DuckDB SQL over order_docs --------------------

DAILY_SALES_SUMMARY_SQL = with_raw("""
SELECT CAST(event_time AS DATE) AS sale_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM staged_sales GROUP BY 1""")

USER_PURCHASE_SUMMARY_SQL = with_raw("""
SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(price) AS DECIMAL(20,2)) AS spend,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM staged_sales WHERE user_id IS NOT NULL GROUP BY user_id""")

ORDER_BASKET_SUMMARY_SQL = with_raw("""
SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(price) AS DECIMAL(20,2)) AS basket_value, min(event_time) AS order_time, max(user_id) AS user_id
FROM staged_sales WHERE order_id IS NOT NULL GROUP BY order_id""")

BUILD_HOURLY_FACT_CELLS_SQL = with_raw("""
SELECT date_key, product_hash, CAST(count(*) AS INTEGER) AS sales_count, CAST(sum(price) AS DECIMAL(20,2)) AS price
FROM staged_sales GROUP BY date_key, product_hash""")
