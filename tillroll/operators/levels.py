"""Lasting changes in how much a store sells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import line_total
from tillroll.functions.subquery import one_row
from tillroll.operators.quantiles import materialise

LEVELS = "store_id long, from_date date, to_date date, level double"


def cut_levels(revenue: np.ndarray, shortest: int = 7) -> list[int]:
    """First day of each level of the cheapest cut of a daily series.

    A cut costs the squared distance of all days from the mean of their level,
    and for each level after the first the day-to-day variance times twice the
    logarithm of the number of days. For every day the cheapest cut up to it is
    found from those of all earlier days, so the result is exact; the work grows
    with the square of the days, which the calendar bounds.
    """
    n = len(revenue)
    noise = np.mean(np.diff(revenue) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    price = 2 * noise * np.log(n)
    centred = revenue - revenue.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + price
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def _store_levels(days: pd.DataFrame) -> pd.DataFrame:
    first = days["date"].min()
    length = (days["last"].iloc[0] - first).days + 1
    revenue = np.zeros(length)
    revenue[[(d - first).days for d in days["date"]]] = days["revenue"]
    starts = cut_levels(revenue)
    ends = [*starts[1:], length]
    day = lambda i: first + pd.Timedelta(days=i).to_pytimedelta()
    return pd.DataFrame({
        "store_id": days["store_id"].iloc[0],
        "from_date": [day(a) for a in starts], "to_date": [day(b - 1) for b in ends],
        "level": [revenue[a:b].mean() for a, b in zip(starts, ends)],
    })


def sales_level_shifts(sales: DataFrame) -> DataFrame:
    """The levels of every store's daily revenue, from its first sale to the last day of any store.

    Lines are summed per store and day before a store's days, one row each, come together.
    """
    daily = materialise(
        sales.groupBy("store_id", F.to_date("time").alias("date")).agg(F.sum(line_total()).cast("double").alias("revenue"))
    )
    last = one_row(daily.agg(F.max("date").alias("date")))["date"]
    return daily.withColumn("last", last).groupBy("store_id").applyInPandas(_store_levels, LEVELS)
