"""How many crashes a county has per month: forecasts, and months in which the level changed.

Each crash counts once, in the county and UTC month of its current report.  After
the first aggregation there is a row per county and month, however many crashes there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.time import utc_month
from crashlens.plans.crashes import current_crash_facts
from crashlens.sources.workspace import cut_lineage

Tables = Mapping[str, DataFrame]

MEMORIES = (0.25, 0.5, 0.75, 1.0)  # weight of a year against the one after it


def county_months(t: Tables) -> DataFrame:
    """Crashes per county and month, for months with any; crashes without a county or time are left out."""
    facts = current_crash_facts(t).select("CNTY_ID", utc_month("CRASH_TS").alias("month")).dropna()
    return facts.groupBy("CNTY_ID", "month").agg(F.count(F.lit(1)).alias("crashes"))


def _forecasts(months: DataFrame, year: int) -> DataFrame:
    """For each county and ``memory``, the months of ``year`` forecast from the years before it.

    A forecast is the county's crashes a year, recent years weighing more, times the share that all counties together
    have in that month of the year.  It smooths out chance, which a single month of a single county is full of.
    """
    before = months.where(F.year("month") < year).select("CNTY_ID", F.month("month").alias("number"), "crashes", F.year("month").alias("year"))
    before = before.withColumn("memory", F.explode(F.array(*map(F.lit, MEMORIES)))).withColumn("weight", F.pow("memory", F.lit(year - 1) - F.col("year")))
    years = before.select("memory", "year", "weight").distinct().groupBy("memory").agg(F.sum("weight").alias("years"))
    levels = (before.groupBy("memory", "CNTY_ID").agg(F.sum(F.col("weight") * F.col("crashes")).alias("level"))
              .join(years, "memory").withColumn("level", F.col("level") / F.col("years")).drop("years"))
    seasons = before.groupBy("memory", "number").agg(F.sum(F.col("weight") * F.col("crashes")).alias("sum"))
    whole = seasons.groupBy("memory").agg(F.sum("sum").alias("whole"))
    numbers = levels.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12))))
    shares = seasons.join(whole, "memory").select("memory", "number", (F.col("sum") / F.col("whole")).alias("share"))
    return numbers.join(shares, ["memory", "number"], "left").select(
        "memory", "CNTY_ID", F.make_date(F.lit(year), "number", F.lit(1)).alias("month"),
        (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("forecast"))


def county_crash_forecast(t: Tables, year: int = 2024) -> DataFrame:
    """The expected number of crashes of each county in each month of ``year``, learned from crashes before it.

    How much older years count is learned too: the last year before is forecast from those before it, and the memory
    with the smallest squared error is taken.
    """
    months = cut_lineage(county_months(t).where(F.col("month") < dt.date(year, 1, 1)))
    trial = _forecasts(months, year - 1).join(months, ["CNTY_ID", "month"], "left")
    errors = trial.groupBy("memory").agg(F.sum(F.pow(F.col("forecast") - F.coalesce("crashes", F.lit(0)), F.lit(2))).alias("error"))
    best = errors.orderBy("error", F.desc("memory")).first()
    return _forecasts(months, year).where(F.col("memory") == (best.memory if best else MEMORIES[-1])).select("CNTY_ID", "month", "forecast")


def cheapest_segments(crashes: np.ndarray) -> list[tuple[int, int]]:
    """(first month, number of months) of the segments that describe a series at the lowest cost.

    A segment costs twice its negative log-likelihood at its own mean, and every further one 2 ln(n).  Of equal
    costs the one with fewer segments is taken, then the one whose segments start earlier.
    """
    months = len(crashes)
    upto = np.concatenate([[0], np.cumsum(crashes)])
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())] * (months + 1)  # cost, segments and starts from a month on
    for first in reversed(range(months)):
        options = []
        for end in range(first + 1, months + 1):
            total = upto[end] - upto[first]
            cost = 2 * total * np.log((end - first) / total) if total else 0.0
            after, segments, starts = best[end]
            options.append((cost + after + (2 * np.log(months) if segments else 0.0), segments + 1, (first, *starts)))
        least = min(cost for cost, _, _ in options)
        best[first] = min((o for o in options if o[0] <= least + 1e-9), key=lambda o: o[1:])
    starts = best[0][2]
    return list(zip(starts, np.diff([*starts, months]).tolist()))


def county_change_points(t: Tables, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Spans of months in which a county's number of crashes kept its level, over whole years."""
    months = 12 * (last_year - first_year + 1)
    number = (F.year("month") - first_year) * 12 + F.month("month") - 1
    series = county_months(t).select("CNTY_ID", number.alias("number"), "crashes").where(F.col("number").between(0, months - 1))

    def cut(county: pd.DataFrame) -> pd.DataFrame:
        crashes = np.zeros(months, np.int64)
        crashes[county["number"]] = county["crashes"]
        rows = [(county["CNTY_ID"].iloc[0], dt.date(first_year + first // 12, first % 12 + 1, 1), length, crashes[first:first + length].sum())
                for first, length in cheapest_segments(crashes)]
        return pd.DataFrame(rows, columns=["CNTY_ID", "first_month", "months", "crashes"])

    return series.groupBy("CNTY_ID").applyInPandas(cut, "CNTY_ID int, first_month date, months int, crashes long")
