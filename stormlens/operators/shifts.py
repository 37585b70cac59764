"""Lasting changes in a group's share of all events: optimal splits of its days into periods."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stormlens import presets

BREAK_COST = 25.0


def best_split(events: np.ndarray, total: np.ndarray, break_cost: float = BREAK_COST) -> list[int]:
    """The first days of the periods that explain ``events`` per day best, given ``total`` per day.

    A period of s events of t costs -2 * s * ln(s / t), each break ``break_cost``. The best split
    up to a day is the best over all starts of its last period, so every split is considered.
    Periods begin on days with events in ``total`` only.
    """
    starts = np.union1d([0], np.flatnonzero(total))
    bounds = np.append(starts, len(total))
    s, t = (np.append(0, np.cumsum(x, dtype=float))[bounds] for x in (events, total))
    best, origin = np.full(len(bounds), -float(break_cost)), np.zeros(len(bounds), int)
    for end in range(1, len(bounds)):
        own, others = s[end] - s[:end], t[end] - t[:end]
        share = np.divide(own, others, out=np.ones(end), where=own > 0)
        costs = best[:end] - 2 * own * np.log(share) + break_cost
        origin[end] = costs.argmin()
        best[end] = costs[origin[end]]
    found, end = [], len(bounds) - 1
    while end:
        end = origin[end]
        found.append(int(bounds[end]))
    return found[::-1]


def level_shifts(daily: DataFrame, group: str, years=presets.YEAR_RANGE, break_cost: float = BREAK_COST) -> DataFrame:
    """Periods of steady share per group: (group, first_day, last_day, incidents, all_incidents, share).

    ``daily`` holds (group, day, n). Days are bounded by ``years``, so the totals of all groups are
    a small table that every task gets, and a group's rows fit any task.
    """
    first, last = datetime.date(years[0], 1, 1), datetime.date(years[1], 12, 31)
    days = (last - first).days + 1
    placed = daily.select(group, F.datediff("day", F.lit(first)).alias("day"), "n").where(F.col("day").between(0, days - 1))
    total = np.zeros(days, np.int64)
    for row in placed.groupBy("day").agg(F.sum("n").alias("n")).collect():
        total[row.day] = row.n

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        events = np.zeros(days, np.int64)
        events[rows["day"]] = rows["n"]
        starts = best_split(events, total, break_cost)
        ends = [*starts[1:], days]
        sums = [(events[a:b].sum(), total[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({group: key[0], "first_day": [first + datetime.timedelta(a) for a in starts],
                             "last_day": [first + datetime.timedelta(b - 1) for b in ends],
                             "incidents": [s for s, _ in sums], "all_incidents": [t for _, t in sums]})

    # The groups are small tables but long computations: a fixed number keeps them on many tasks.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    periods = placed.repartition(tasks, group).groupBy(group).applyInPandas(split, f"{group} string, first_day date, last_day date, incidents long, all_incidents long")
    return periods.withColumn("share", F.try_divide("incidents", "all_incidents"))
