"""Cleaning of the raw exports into the star schema.

The order of the steps matters and differs between tables: it decides which
rows survive. Customer and product rows are deduplicated while personal and
description columns are still present, so two rows differing only there give
two identical output rows; employees lose names and end date first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import (
    PRICE,
    age_in_year,
    parse_decimal_comma,
    parse_sale_time,
    parse_us_date,
    replace_first,
    yes_no_flag,
)


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all).

    Uses ``isNotNull`` rather than ``na.drop``, which would also drop NaN.
    """
    cols = columns or df.columns
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def clean_customer(raw: DataFrame, as_of_year: int = 2022) -> DataFrame:
    """Customer dimension: id, home store, gender, membership date and age.

    Dates parse as ``M/d/yyyy``; the first ``Not Specified`` in gender becomes
    ``na``. Rows with any null among the eight raw columns are dropped, equal
    rows are reduced to one, and only then are name, email, card number and
    birthdate removed.
    """
    parsed = raw.select(
        "customer_id",
        "home_store",
        "customer_first_name",
        "customer_email",
        parse_us_date("customer_since").alias("customer_since"),
        "loyalty_card_number",
        parse_us_date("birthdate").alias("birthdate"),
        replace_first("gender", "Not Specified", "na").alias("gender"),
    )
    kept = drop_null_rows(parsed).distinct()
    return kept.select(
        F.col("customer_id").alias("id"),
        F.col("home_store").alias("store"),
        "gender",
        F.col("customer_since").alias("since"),
        age_in_year("birthdate", as_of_year).alias("age"),
    )


def clean_store(raw: DataFrame) -> DataFrame:
    """Store dimension; rows with missing values (a roastery without manager) are kept."""
    return raw.select(
        F.col("store_id").alias("id"),
        F.col("store_type").alias("type"),
        F.col("store_square_feet").alias("square_feet"),
        F.col("store_address").alias("address"),
        F.col("store_longitude").alias("longitude"),
        F.col("store_latitude").alias("latitude"),
        "manager",
    ).distinct()


def clean_employee(raw: DataFrame) -> DataFrame:
    """Employee dimension: id, position and onboarding date.

    Names and end date are removed before null rows are dropped, so an
    unknown end date never loses an employee.
    """
    parsed = raw.select("staff_id", "position", parse_us_date("start_date").alias("start_date"))
    return (
        drop_null_rows(parsed)
        .distinct()
        .select(F.col("staff_id").alias("id"), "position", F.col("start_date").alias("onboard"))
    )


def clean_product(raw: DataFrame) -> DataFrame:
    """Product dimension with boolean flags; the description is dropped after dedup."""
    parsed = raw.select(
        "product_id",
        "product_group",
        "product_category",
        "product_type",
        "product",
        "product_description",
        "unit_of_measure",
        "current_cost",
        "current_wholesale_price",
        "current_retail_price",
        yes_no_flag("tax_exempt_yn").alias("tax_exempt_yn"),
        yes_no_flag("promo_yn").alias("promo_yn"),
        yes_no_flag("new_product_yn").alias("new_product_yn"),
    )
    return (
        drop_null_rows(parsed)
        .distinct()
        .select(
            F.col("product_id").alias("id"),
            F.col("product_group").alias("group"),
            F.col("product_category").alias("category"),
            F.col("product_type").alias("type"),
            F.col("product").alias("name"),
            F.col("unit_of_measure").alias("unit"),
            F.col("current_cost").alias("cost"),
            F.col("current_wholesale_price").alias("wholesale"),
            F.col("current_retail_price").alias("retail"),
            F.col("tax_exempt_yn").alias("is_tax_exempt"),
            F.col("promo_yn").alias("is_promo"),
            F.col("new_product_yn").alias("is_new"),
        )
    )


# Columns of a cleaned sale line, in output order.
SALES_COLUMNS = [
    "id",
    "customer_id",
    "is_promo",
    "price",
    "product_id",
    "quantity",
    "staff_id",
    "store_id",
    "time",
]

# What makes two raw lines the same sale: the raw date and time text still
# count, the price counts after parsing ("2,50" equals "2.50").
SALE_IDENTITY = [
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "store_id",
    "staff_id",
    "customer_id",
    "product_id",
    "quantity_sold",
    "price",
    "is_promo",
]


def convert_sale_lines(raw: DataFrame) -> DataFrame:
    """Typed view of raw sale lines, raw date and time text still attached.

    Adds ``time``, ``price`` and ``is_promo``; keeps every raw column. Rows are
    neither filtered nor deduplicated here.
    """
    return raw.withColumns(
        {
            "time": parse_sale_time("transaction_date", "transaction_time"),
            "price": parse_decimal_comma("unit_price", PRICE),
            "is_promo": yes_no_flag("promo_item_yn"),
        }
    )


def valid_sale_lines(converted: DataFrame) -> DataFrame:
    """Converted lines with no null among the sale columns."""
    return drop_null_rows(converted, SALE_IDENTITY + ["time"])


def to_clean_sales(lines: DataFrame) -> DataFrame:
    """Project converted lines onto the cleaned sale line columns."""
    return lines.select(
        F.col("transaction_id").alias("id"),
        "customer_id",
        "is_promo",
        "price",
        "product_id",
        F.col("quantity_sold").alias("quantity"),
        "staff_id",
        "store_id",
        "time",
    )


def clean_sales(raw_lines: DataFrame) -> DataFrame:
    """Typed, validated and deduplicated sale lines from all export files.

    Export file and export time are ignored. A line with a null in any
    converted column is dropped. Lines equal in transaction id, raw date text,
    raw time text, store, staff, customer, product, quantity, parsed price and
    flag are one sale: ``2,50`` and ``2.50`` collapse, while ``7:05`` and
    ``7:05:00`` stay two (equal) output rows.

    The timestamp is a function of the raw date and time text, so it is
    parsed after deduplication: once per sale, in the parallel reduce tasks,
    instead of once per raw line before the shuffle.
    """
    typed = raw_lines.withColumns(
        {
            "price": parse_decimal_comma("unit_price", PRICE),
            "is_promo": yes_no_flag("promo_item_yn"),
        }
    )
    sales = drop_null_rows(typed, SALE_IDENTITY).select(*SALE_IDENTITY).distinct()
    timed = sales.withColumn("time", parse_sale_time("transaction_date", "transaction_time"))
    return to_clean_sales(timed.where(F.col("time").isNotNull()))


def near_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Cleaned lines kept more than once because their raw text differed.

    One row per group of identical cleaned lines with its number of copies.
    """
    return (
        sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
