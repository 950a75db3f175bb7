"""Scalar subqueries: attach a one-row result to every row without a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> Column:
    """The single row of ``df`` as a struct-valued scalar subquery.

    Spark runs the subquery once and substitutes its value, so a total or a
    set of parameters reaches every row without a cross join or broadcast.
    Fields are read with ``one_row(df)[name]``; an empty ``df`` gives null.
    """
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("_row")).scalar()
