"""Declared schemas of the raw point-of-sale exports and their readers.

Raw tables are read with a declared schema and columns matched by name, so a
file with reordered or extra columns still loads, and a missing column or a
changed type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import write_intermediate

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("store_square_feet", T.LongType()),
        T.StructField("store_address", T.StringType()),
        T.StructField("store_city", T.StringType()),
        T.StructField("store_state_province", T.StringType()),
        T.StructField("store_postal_code", T.StringType()),
        T.StructField("store_longitude", T.DoubleType()),
        T.StructField("store_latitude", T.DoubleType()),
        T.StructField("manager", T.LongType()),
        # Spelled as the till system exports it.
        T.StructField("Neighorhood", T.StringType()),
    ]
)

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("staff_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

MONEY4 = T.DecimalType(18, 4)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("unit_of_measure", T.StringType()),
        T.StructField("current_cost", MONEY4),
        T.StructField("current_wholesale_price", MONEY4),
        T.StructField("current_retail_price", MONEY4),
        T.StructField("tax_exempt_yn", T.StringType()),
        T.StructField("promo_yn", T.StringType()),
        T.StructField("new_product_yn", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("home_store", T.LongType()),
        T.StructField("customer_first_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_since", T.StringType()),
        T.StructField("loyalty_card_number", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("promo_item_yn", T.StringType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "pos_store": STORE_SCHEMA,
    "pos_employee": EMPLOYEE_SCHEMA,
    "pos_product": PRODUCT_SCHEMA,
    "pos_customer": CUSTOMER_SCHEMA,
    "pos_line": LINE_SCHEMA,
}

# The ten columns of a sale line as the till writes it (export metadata excluded).
SALE_COLUMNS = [f.name for f in LINE_SCHEMA.fields][:10]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export (Parquet) with its declared schema, by column name."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def split_by_export(raw: DataFrame) -> tuple[list[str], Callable[[str], DataFrame]]:
    """Names of the export files that ``raw`` came in, in order, and a function that reads one of them.

    The lines are written once into a folder per file, so reading one does not touch the others.
    """
    filed = write_intermediate(raw, "lines-by-export", ["export_file"])
    names = [r[0] for r in filed.select("export_file").distinct().orderBy("export_file").collect()]
    return names, lambda name: filed.where(F.col("export_file").eqNullSafe(name)).select(*raw.columns)


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Fail unless every declared column is present with its declared type.

    Extra columns are allowed and dropped; the result has the declared order.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        f"{have[f.name].simpleString() if f.name in have else 'nothing'}"
        for f in expected.fields
        if have.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError("input does not match its declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
