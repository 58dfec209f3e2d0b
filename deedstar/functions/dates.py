"""Date parsing and calendar attributes."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Range of the calendar dimension, both ends included.
CALENDAR_START = dt.date(2003, 1, 1)
CALENDAR_END = dt.date(2033, 1, 1)


def parse_sale_date(c: Column) -> Column:
    """Date of 'yyyy-mm-dd' or 'M/D/YYYY' text; fails the job on anything else."""
    t = F.trim(c)
    return F.when(t.contains("/"), F.to_date(t, "M/d/yyyy")).otherwise(F.to_date(t, "yyyy-MM-dd"))


def try_parse_sale_date(c: Column) -> Column:
    """Date of 'yyyy-mm-dd' or 'M/D/YYYY' text, NULL when it is not a valid date."""
    t = F.trim(c)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    )


def date_key(d: Column) -> Column:
    """Integer key such as 20240305."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of the week: Monday is 1, Sunday 7."""
    return F.weekday(d) + F.lit(1)


def day_name(d: Column, pad: bool = False) -> Column:
    name = F.date_format(d, "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def month_name(d: Column, pad: bool = False) -> Column:
    name = F.date_format(d, "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def in_calendar(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return d.between(F.lit(start), F.lit(end))
