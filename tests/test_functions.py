import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import scalars as S


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_dates_padded_or_not(spark):
    assert one(spark, S.parse_us_date("s"), "3/7/2015") == dt.date(2015, 3, 7)
    assert one(spark, S.parse_us_date("s"), "03/07/2015") == dt.date(2015, 3, 7)


def test_invalid_date_fails(spark):
    with pytest.raises(Exception):
        one(spark, S.parse_us_date("s"), "13/40/2015")


def test_sale_time_with_and_without_seconds(spark):
    df = spark.createDataFrame([("3/7/2022", "7:05"), ("03/07/2022", "7:05:00"), (None, "7:05")],
                               "d string, t string")
    got = [r[0] for r in df.select(S.parse_sale_time("d", "t")).collect()]
    assert got == [dt.datetime(2022, 3, 7, 7, 5), dt.datetime(2022, 3, 7, 7, 5), None]


def test_replace_first_only(spark):
    assert one(spark, S.replace_first("s", "Not Specified", "na"), "Not Specified/Not Specified") == "na/Not Specified"
    assert one(spark, S.replace_first("s", ",", "."), "1,234,5") == "1.234,5"
    assert one(spark, S.replace_first("s", "$x", "a$b"), "q$x") == "qa$b"


def test_decimal_comma(spark):
    assert one(spark, S.parse_decimal_comma("s"), "2,50") == Decimal("2.5000")
    assert one(spark, S.parse_decimal_comma("s"), "3.5") == Decimal("3.5000")


def test_flags_are_exact(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), ("?",), (" Y",), (None,)], "s string")
    assert [r[0] for r in df.select(S.yes_no_flag("s")).collect()] == [True, False, None, None, None, None]


def test_age_ignores_birthday(spark):
    assert one(spark, S.age_in_year(F.to_date(F.col("s")), 2022), "1990-12-31") == 32


def test_recency_counts_whole_days(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 4, 29, 10, 0),), (dt.datetime(2022, 5, 2, 10, 0),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(S.whole_days_between("t", "2022-05-01")).collect()]
    assert got == [1, -1]


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),)], "v decimal(18,4)")
    assert [r[0] for r in df.select(S.round_money("v")).collect()] == [Decimal("2.35"), Decimal("-2.35")]


def test_regex_label_passes_unmatched_through(spark):
    rules = [(r"^1$", "one")]
    df = spark.createDataFrame([("1",), ("2",)], "s string")
    assert [r[0] for r in df.select(S.regex_label("s", rules)).collect()] == ["one", "2"]
