"""One job per report: each takes a Spark session and the folder holding the
raw exports (``pos_store``, ``pos_employee``, ``pos_product``,
``pos_customer``, ``pos_line`` as Parquet) and returns a lazy DataFrame.

Jobs use the default business parameters: age counted in 2022, heavy
accounts above 1,000 lines, RFM measured as of 2022-05-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets, charts, cleaning, comparisons, drilldown, forecast, insights, journeys, levels, loyalty, pricing, profiling,
    rfm, summaries,
)
from tillroll.operators.channels import B2C, non_retail_customers, split_channels
from tillroll.operators.orders import assign_order_ids, number_orders
from tillroll.session import write_intermediate
from tillroll.sources.raw import read_raw

AS_OF_YEAR = 2022
LINE_THRESHOLD = 1000
AS_OF = "2022-05-01"
QUARTER_BEFORE = "2022-02-01"


# ----------------------------------------------------------------------------
# Building blocks shared by the jobs
# ----------------------------------------------------------------------------


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customer(read_raw(spark, data_dir, "pos_customer"), AS_OF_YEAR)


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_store(read_raw(spark, data_dir, "pos_store"))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_employee(read_raw(spark, data_dir, "pos_employee"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_product(read_raw(spark, data_dir, "pos_product"))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_raw(spark, data_dir, "pos_line"))


def channel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_channels(write_intermediate(sales(spark, data_dir), "clean-sales"), LINE_THRESHOLD)


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with order numbers; only reports that show order numbers need them."""
    return assign_order_ids(channel_lines(spark, data_dir))


def b2c(df: DataFrame) -> DataFrame:
    return df.where(F.col("channel") == B2C).drop("channel")


# ----------------------------------------------------------------------------
# Cleaning and order reconstruction
# ----------------------------------------------------------------------------


def clean_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with age; personal columns removed."""
    return customers(spark, data_dir)


def clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension, stores with missing values kept."""
    return stores(spark, data_dir)


def clean_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee dimension with onboarding date."""
    return employees(spark, data_dir)


def clean_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with boolean flags."""
    return products(spark, data_dir)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated and deduplicated sale lines from every export file."""
    return sales(spark, data_dir)


def non_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy accounts and their cleaned line counts."""
    return non_retail_customers(sales(spark, data_dir), LINE_THRESHOLD)


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines tagged B2B or B2C."""
    return channel_lines(spark, data_dir)


def order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with transaction ids replaced by order numbers 1..N per channel."""
    return numbered_lines(spark, data_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines kept twice only because their raw date or time text differed."""
    return cleaning.near_duplicate_lines(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# Sales summaries
# ----------------------------------------------------------------------------


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue of every order."""
    return summaries.total_by_order(number_orders(channel_lines(spark, data_dir)))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per channel and day."""
    return summaries.order_by_date(summaries.order_totals(channel_lines(spark, data_dir)))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per channel and month."""
    return summaries.order_by_month(daily_totals(spark, data_dir))


def b2c_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What are B2C quantity and revenue per month?"""
    return b2c(monthly_totals(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per sold product and channel, with catalogue attributes."""
    return summaries.total_by_product(channel_lines(spark, data_dir), products(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per buying customer and channel, with demographics."""
    return summaries.total_by_customer(
        channel_lines(spark, data_dir), customers(spark, data_dir)
    )


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and distinct buyers per selling store and channel."""
    return summaries.total_by_store(channel_lines(spark, data_dir), stores(spark, data_dir))


def customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers per home store, with its location."""
    return summaries.customer_per_store(customers(spark, data_dir), stores(spark, data_dir))


def heavy_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per heavy account."""
    return summaries.non_retail_orders(channel_lines(spark, data_dir))


def list_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at prices charged against revenue at current list price."""
    return summaries.price_list_gap(product_totals(spark, data_dir))


def products_not_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products no line of a channel sold."""
    return summaries.unsold_products(channel_lines(spark, data_dir), products(spark, data_dir))


def customers_never_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers with no cleaned sale line."""
    return summaries.customers_without_purchase(customers(spark, data_dir), sales(spark, data_dir))


# ----------------------------------------------------------------------------
# RFM segmentation (B2C)
# ----------------------------------------------------------------------------


def b2c_rfm(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return rfm.rfm_metrics(b2c(channel_lines(spark, data_dir)), AS_OF, grain)


def rfm_line_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per B2C customer, line grain."""
    return b2c_rfm(spark, data_dir, "line")


def rfm_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, order count and true spend per B2C customer."""
    return b2c_rfm(spark, data_dir, "order")


def rfm_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F and M scores per B2C customer."""
    return rfm.rfm_scores(b2c_rfm(spark, data_dir))


def rfm_scored_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """R, F and M scores with approximate F and M edges."""
    return rfm.approx_rfm_scores(b2c_rfm(spark, data_dir))


def rfm_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment label per B2C customer."""
    return rfm.rfm_segments(rfm_scored(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C customers per non-empty segment."""
    return rfm.segment_count(rfm_segmented(spark, data_dir))


# ----------------------------------------------------------------------------
# Dashboard chart data (B2C)
# ----------------------------------------------------------------------------


def b2c_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return b2c(store_totals(spark, data_dir))


def b2c_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return b2c(customer_totals(spark, data_dir))


def b2c_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return b2c(product_totals(spark, data_dir))


def store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each B2C selling store's share of buyers and revenue."""
    return charts.store_share(b2c_store_totals(spark, data_dir))


def store_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of the B2C selling stores."""
    return charts.store_centroid(b2c_store_totals(spark, data_dir))


def store_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marker per B2C selling store."""
    return charts.store_markers(b2c_store_totals(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C daily and monthly series over each look-back period."""
    daily = b2c(daily_totals(spark, data_dir))
    return charts.sales_trend(daily, summaries.order_by_month(daily.withColumn("channel", F.lit(B2C))))


def customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of B2C customers by quantity, revenue and age."""
    return charts.customer_histogram(b2c_customer_totals(spark, data_dir))


def product_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of sold B2C products by quantity and revenue."""
    return charts.product_histogram(b2c_product_totals(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of B2C customer and product totals."""
    lines = channel_lines(spark, data_dir)
    return charts.totals_box_stats(
        b2c(summaries.total_by_customer(lines, customers(spark, data_dir))),
        b2c(summaries.total_by_product(lines, products(spark, data_dir))),
    )


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C buyers and share per gender."""
    return charts.gender_share(b2c_customer_totals(spark, data_dir))


def sales_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C revenue and buyers by age and gender."""
    return charts.sales_by_age_gender(b2c_customer_totals(spark, data_dir))


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, youngest and oldest age of B2C buyers per gender."""
    return charts.age_gender_profile(b2c_customer_totals(spark, data_dir))


def age_density_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of B2C buyers' age per gender."""
    return charts.age_density_by_gender(b2c_customer_totals(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of sold B2C products per group, category, type and tax status."""
    return charts.product_mix(b2c_product_totals(spark, data_dir))


def sales_by_group_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C revenue per product group and category."""
    return charts.sales_by_group_category(b2c_product_totals(spark, data_dir))


def sales_by_cost_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C revenue per unit-cost bin and product group."""
    return charts.sales_by_cost_bin(b2c_product_totals(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM segment's share of B2C customers."""
    return charts.segment_share(segment_sizes(spark, data_dir))


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer RFM values and segment."""
    return charts.rfm_points(rfm_segmented(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of recency, frequency and monetary value per segment."""
    return charts.segment_box_stats(rfm_segmented(spark, data_dir))


# ----------------------------------------------------------------------------
# Business questions and approximate variants
# ----------------------------------------------------------------------------


def six_month_store_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, profit, margin and share per store and channel, last six months."""
    return insights.six_month_store_margin(channel_lines(spark, data_dir), products(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of B2C first-purchase cohorts."""
    return insights.monthly_cohort_retention(b2c(channel_lines(spark, data_dir)))


def staff_q1_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff revenue, 5% commission, share and rank in the first quarters of 2021 and 2022."""
    return insights.staff_q1_commission(channel_lines(spark, data_dir))


def store_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's share of the company's revenue and profit, last six months."""
    return comparisons.store_profit_share(six_month_store_margin(spark, data_dir))


def staff_q1_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and average revenue per employee, first quarter of 2022 against 2021."""
    return comparisons.staff_quarter_comparison(staff_q1_commission(spark, data_dir))


def first_sale_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in the order of their first sale."""
    return comparisons.first_sale_order(sales(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How B2C customers moved between segments over the last quarter."""
    return rfm.segment_migration(b2c(channel_lines(spark, data_dir)), QUARTER_BEFORE, AS_OF)


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per store for the next four weeks, tested on the last four."""
    return forecast.store_sales_forecast(sales(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of lines and by quantity, per channel and store."""
    return baskets.basket_sizes(channel_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share B2C orders, with confidence and lift."""
    return baskets.bought_together(b2c(channel_lines(spark, data_dir)))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that B2C customers often buy in one order."""
    return baskets.frequent_baskets(b2c(channel_lines(spark, data_dir)))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that B2C customers come to buy one after another."""
    return journeys.purchase_sequences(b2c(channel_lines(spark, data_dir)), products(spark, data_dir))


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each store's daily revenue, and the dates on which they changed."""
    return levels.sales_level_shifts(sales(spark, data_dir))


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that each B2C customer is expected to place in the next 90 days, tested on the last 90."""
    return loyalty.expected_purchases(b2c(channel_lines(spark, data_dir)))


def late_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per export file and sale year, with lateness."""
    return insights.late_export_lines(read_raw(spark, data_dir, "pos_line"))


def approx_store_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct buyers per store and channel."""
    return insights.approx_store_buyers(channel_lines(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of B2C customer quantity and revenue."""
    return insights.approx_box_stats(b2c_customer_totals(spark, data_dir))


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue totals of every summary per channel, to check agreement."""
    lines = channel_lines(spark, data_dir)
    orders = summaries.order_totals(lines)
    daily = summaries.order_by_date(orders)
    tables = {
        "total_by_order": orders,
        "order_by_date": daily,
        "order_by_month": summaries.order_by_month(daily),
        "total_by_product": summaries.total_by_product(lines, products(spark, data_dir)),
        "total_by_customer": summaries.total_by_customer(lines, customers(spark, data_dir)),
        "total_by_store": summaries.total_by_store(lines, stores(spark, data_dir)),
    }
    return summaries.channel_reconciliation(tables, lines.select("channel").distinct())


# ----------------------------------------------------------------------------
# Profiling of the raw exports
# ----------------------------------------------------------------------------


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every integer column of the raw sale lines."""
    return profiling.describe_columns(read_raw(spark, data_dir, "pos_line"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw sale lines."""
    return profiling.null_counts(read_raw(spark, data_dir, "pos_line"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column of the raw sale lines, null counted."""
    return profiling.distinct_counts(read_raw(spark, data_dir, "pos_line"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every column of the raw catalogue."""
    return profiling.distinct_values(read_raw(spark, data_dir, "pos_product"))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sale lines that have at least one identical copy."""
    return profiling.duplicate_row_count(read_raw(spark, data_dir, "pos_line"))


def orphan_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between raw tables whose key matches no row."""
    store = read_raw(spark, data_dir, "pos_store")
    employee = read_raw(spark, data_dir, "pos_employee")
    product = read_raw(spark, data_dir, "pos_product")
    customer = read_raw(spark, data_dir, "pos_customer")
    line = read_raw(spark, data_dir, "pos_line")
    return profiling.orphan_key_counts(
        {
            "pos_line.store_id": (line, "store_id", store, "store_id"),
            "pos_line.staff_id": (line, "staff_id", employee, "staff_id"),
            "pos_line.customer_id": (line, "customer_id", customer, "customer_id"),
            "pos_line.product_id": (line, "product_id", product, "product_id"),
            "pos_customer.home_store": (customer, "home_store", store, "store_id"),
            "pos_store.manager": (store, "manager", employee, "staff_id"),
        }
    )


def monthly_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2C buyers and revenue per month, first-time against returning buyers."""
    return insights.monthly_new_returning(b2c(channel_lines(spark, data_dir)))


def store_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and average basket per channel, store and month."""
    return insights.store_basket_stats(channel_lines(spark, data_dir))


def staff_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and average basket per channel, staff member and month."""
    return insights.staff_basket_stats(channel_lines(spark, data_dir))


# ----------------------------------------------------------------------------
# Prices, drill-down and tills
# ----------------------------------------------------------------------------


def price_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product sold below, at and above the store's last regular price."""
    return pricing.price_changes(sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and buyers for every mix of store, product category and month."""
    return drilldown.sales_cube(sales(spark, data_dir), products(spark, data_dir))


def store_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest number of orders per store, weekday and hour."""
    return drilldown.busy_hours(write_intermediate(sales(spark, data_dir), "clean-sales"))


def till_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each store's tills write times and prices."""
    return profiling.till_formats(read_raw(spark, data_dir, "pos_line"))
