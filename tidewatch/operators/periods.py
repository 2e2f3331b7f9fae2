"""Periods of steady traffic: where a daily series changes its level.

A cut of a series costs the squared differences from each period's mean and a
price per further period, which rises with the usual change from day to day, so
noise alone makes no period.  The cheapest of all cuts is found exactly: the best
cut up to a day extends the best cut up to an earlier one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ship_package

PERIOD_SCHEMA = "location string, first_day date, last_day date, days bigint, events bigint, daily_mean double"


def cheapest_cut(series: np.ndarray, price: float = 3.0) -> list[int]:
    """The places where the periods of a series begin; of equally cheap cuts one with the fewest periods."""
    n = len(series)
    values = series.astype(float) - series.min()
    noise = (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
    further = price * np.log(n) * noise
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    cost, periods, begins = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -further
    for end in range(1, n + 1):
        length = end - np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        total = cost[:end] + np.maximum(spread, 0.0) + further
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        begins[end] = equal[np.argmin(periods[equal])]
        cost[end], periods[end] = total[begins[end]], periods[begins[end]] + 1
    cut, end = [], n
    while end:
        end = int(begins[end])
        cut.append(end)
    return cut[::-1]


def traffic_periods(events: DataFrame, price: float = 3.0) -> DataFrame:
    """One row per harbor and period of steady traffic, from events with ``location`` and ``ts``.

    Days on which no harbor has an event are outages and left out; other days
    without events count as 0.
    """
    ship_package(events.sparkSession)
    daily = events.groupBy("location", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    calendar = sorted(row["day"] for row in events.select(F.to_date("ts").alias("day")).distinct().collect())  # 365 a year

    def cut(counts: pd.DataFrame) -> pd.DataFrame:
        series = counts.set_index("day")["events"].reindex(calendar, fill_value=0).to_numpy()
        begins = cheapest_cut(series, price)
        rows = []
        for first, after in zip(begins, [*begins[1:], len(series)]):
            total = int(series[first:after].sum())
            rows.append((counts["location"].iloc[0], calendar[first], calendar[after - 1], after - first, total, total / (after - first)))
        return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in PERIOD_SCHEMA.split(", ")])

    return daily.groupBy("location").applyInPandas(cut, PERIOD_SCHEMA)
