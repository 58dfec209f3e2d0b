"""Forecast of each neighborhood's monthly median price for a year ahead.

The log of a price is taken as the level of its neighborhood plus the trend of
its borough.  The trend compares sales within the same neighborhood, so a shift
of sales to dearer neighborhoods is no rise.  The level is the median of the
neighborhood's prices, carried forward to the forecast date along the trend.
Both lean on the larger area while there are few sales: a trend on no change,
a neighborhood's level on its borough's.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.operators.quantiles import exact_median

HOOD = ["borough_name", "neighborhood_name"]
# Years of sales that trend and level are learned from.
HISTORY_YEARS = 3
# A borough's level counts as much as this many sales of the neighborhood.
BOROUGH_SALES = 4.0
# The assumption of no trend counts as much as this many sales a year from the average date.
FLAT_SALES = 200.0


def _beside(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``; NULL keys are equal."""
    renamed = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"right_{key}")) for key in keys])
    return left.join(renamed, same, "left").drop(*[f"right_{key}" for key in keys])


def borough_trends(sales: DataFrame) -> DataFrame:
    """Per borough ``trend``, the yearly change of ``log_price`` within its neighborhoods."""
    x, y = F.col("years"), F.col("log_price")
    hoods = sales.groupBy(*HOOD).agg(
        (F.sum(x * y) - F.sum(x) * F.avg(y)).alias("together"), (F.sum(x * x) - F.sum(x) * F.avg(x)).alias("spread")
    )
    return hoods.groupBy("borough_name").agg((F.sum("together") / (F.sum("spread") + FLAT_SALES)).alias("trend"))


def price_forecast(market: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """One row per neighborhood with a sale before ``as_of`` and month from then on: ``predicted`` and ``actual`` median.

    ``market`` has one row per market sale.  Only sales before ``as_of`` are
    learned from.  ``actual`` is NULL for months without a sale.  A borough without
    sales in the last years uses its older ones.
    """
    start = F.lit(as_of)
    past = market.where(F.col("full_date") < start).select(
        *HOOD, (F.datediff("full_date", start) / 365.25).alias("years"), F.log(F.col("sale_price").cast("double")).alias("log_price")
    )
    recent = past.where(F.col("years") >= -HISTORY_YEARS)
    hoods = past.groupBy(*HOOD).agg(F.count_if(F.col("years") >= -HISTORY_YEARS).alias("sales"))
    trends = borough_trends(recent)

    def levels(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        moved = _beside(rows, trends, ["borough_name"])
        today = F.col("log_price") - F.coalesce("trend", F.lit(0.0)) * F.col("years")
        return exact_median(moved.withColumn("today", today), keys, "today", name)

    hoods = _beside(hoods, trends, ["borough_name"])
    hoods = _beside(hoods, levels(recent, HOOD, "own"), HOOD)
    hoods = _beside(hoods, levels(recent, ["borough_name"], "shared"), ["borough_name"])
    hoods = _beside(hoods, levels(past, ["borough_name"], "older"), ["borough_name"])
    shared = F.coalesce("shared", "older")
    level = (F.coalesce("own", F.lit(0.0)) * F.col("sales") + shared * BOROUGH_SALES) / (F.col("sales") + BOROUGH_SALES)
    ahead = (F.col("ahead") + 0.5) / 12
    month = F.add_months(start, F.col("ahead"))
    forecast = hoods.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).select(
        *HOOD, F.year(month).alias("year_num"), F.month(month).alias("month_num"),
        F.exp(level + F.coalesce("trend", F.lit(0.0)) * ahead).alias("predicted"),
    )
    later = market.where((F.col("full_date") >= start) & (F.col("full_date") < F.add_months(start, months)))
    keys = [*HOOD, "year_num", "month_num"]
    return _beside(forecast, exact_median(later, keys, "sale_price", "actual"), keys)
