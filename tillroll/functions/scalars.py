"""Scalar column expressions, all built from Spark's JVM-side functions.

None of these is a Python UDF: each returns a ``Column`` that Catalyst can
fold, push down and compile with whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 4)

# Till dates are month/day/year; the pattern accepts one or two digit months and days.
US_DATE_FORMAT = "M/d/yyyy"
US_TIMESTAMP_FORMAT = "M/d/yyyy H:mm:ss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy`` text, zero padded or not, into a date."""
    return F.to_date(_col(c), US_DATE_FORMAT)


def count_matches(c: ColumnOrName, pattern: str) -> Column:
    """Number of regular-expression matches in a text column."""
    return F.regexp_count(_col(c), F.lit(pattern))


def pad_seconds(c: ColumnOrName) -> Column:
    """Append ``:00`` to a time written with exactly one colon (``7:05``)."""
    c = _col(c)
    colons = F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit("")))
    return F.when(colons == 1, F.concat(c, F.lit(":00"))).otherwise(c)


def parse_sale_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine till date and time text into a timestamp without time zone.

    ``concat`` (not ``concat_ws``) keeps a null part null, so incomplete lines
    are later dropped instead of getting a made-up time.
    """
    text = F.concat(_col(date), F.lit(" "), pad_seconds(time))
    return F.to_timestamp_ntz(text, F.lit(US_TIMESTAMP_FORMAT))


def replace_first(c: ColumnOrName, literal: str, value: str) -> Column:
    """Replace only the first occurrence of ``literal`` in a text column.

    Plain position arithmetic (``instr`` and ``overlay``), no regular expression.
    """
    c = _col(c)
    at = F.instr(c, literal)
    return F.when(at > 0, F.overlay(c, F.lit(value), at, F.lit(len(literal)))).otherwise(c)


def parse_decimal_comma(c: ColumnOrName, dtype: T.DecimalType = PRICE) -> Column:
    """Read ``2,50`` or ``2.50`` as an exact decimal: the first comma becomes a point."""
    return replace_first(c, ",", ".").cast(dtype)


def map_values(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Exact dictionary lookup; values outside the mapping become null."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None)


# Flag text as exported: exactly these two spellings are valid.
YES_NO = {"Y": True, "N": False}


def yes_no_flag(c: ColumnOrName) -> Column:
    """``Y`` to true and ``N`` to false; anything else (``y``, ``?``, null) is null."""
    return map_values(c, YES_NO).cast(T.BooleanType())


def age_in_year(birthdate: ColumnOrName, year: int) -> Column:
    """Age reached in ``year``, ignoring whether the birthday has passed."""
    return (F.lit(year) - F.year(_col(birthdate))).cast(T.IntegerType())


def calendar_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")


def whole_days_between(ts: ColumnOrName, as_of: str) -> Column:
    """Complete 24-hour periods from ``ts`` to midnight starting ``as_of``.

    Truncates toward zero, so 29 April 10:00 to 1 May is one day, and times
    after ``as_of`` give negative counts. ``datediff`` would count calendar
    boundaries instead.
    """
    return F.timestamp_diff("DAY", _col(ts), F.to_timestamp_ntz(F.lit(as_of + " 00:00:00")))


def line_total(quantity: ColumnOrName = "quantity", price: ColumnOrName = "price") -> Column:
    """Revenue of a sale line at the price actually charged."""
    return _col(quantity) * _col(price)


def round_money(c: ColumnOrName) -> Column:
    """Round to cents, half away from zero, as a ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast(MONEY)


def score_code(*scores: ColumnOrName) -> Column:
    """Concatenate integer scores into a text code such as ``"53"``."""
    return F.concat(*[_col(s).cast("string") for s in scores])


def regex_label(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """Label text by the first rule whose pattern matches; unmatched text passes through."""
    c = _col(c)
    expr = None
    for pattern, label in rules:
        cond = c.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c) if expr is not None else c
