"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.functions import dates as D


def date_spine(spark: SparkSession, start: dt.date = D.CALENDAR_START, end: dt.date = D.CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive (10,959 rows by default)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))


def dim_date(
    spark: SparkSession,
    start: dt.date = D.CALENDAR_START,
    end: dt.date = D.CALENDAR_END,
    pad_names: bool = False,
) -> DataFrame:
    """The 15-column calendar.

    Weekdays are ISO (Monday 1) and weeks are ISO weeks beside the calendar
    year.  ``pad_names`` right-pads day and month names to nine characters, as
    fixed-width database text columns store them.
    """
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        D.date_key(d).alias("date_key"),
        d,
        D.iso_weekday(d).alias("day_of_week_num"),
        D.day_name(d, pad_names).alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_in_month"),
        F.dayofyear(d).alias("day_in_year"),
        F.weekofyear(d).alias("week_in_year"),
        F.month(d).alias("month_num"),
        D.month_name(d, pad_names).alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year_num"),
        D.yes_no(F.weekday(d).isin(5, 6)).alias("is_weekend"),
        D.yes_no(d == F.trunc(d, "month")).alias("is_first_day_in_month"),
        D.yes_no(d == F.last_day(d)).alias("is_last_day_in_month"),
    )
