"""The sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.operators.history import GROUP_KEY, VERSION_KEY, History, with_group_key
from deedstar.operators.keys import dense_keys
from deedstar.schemas import FACT_COLUMNS
from deedstar.session import shuffle_partitions

# Calendar attributes carried on analytic fact rows.
CALENDAR_ATTRIBUTES = ["year_num", "month_num", "quarter_num", "day_of_week_num", "day_of_week_name", "full_date"]
VERSION_ATTRIBUTES = ["property_id", "borough_name", "neighborhood_name"]
# Rows of the original fact that one task writes.
FACTS_PER_TASK = 2_000_000


def _calendar_side(calendar: DataFrame) -> DataFrame:
    # The calendar has a fixed size (one row per day of its range), so it is
    # always broadcast.
    return F.broadcast(calendar.select("date_key", *CALENDAR_ATTRIBUTES))


def fact_original(staged: DataFrame, dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """The keyed fact of each staged sale joined to every version of its parcel and to the calendar.

    A sale of a parcel with v versions appears v times.  Rows without a date
    or outside the calendar give none.  The fact grows with the square of a
    parcel's sales, so it is never sorted or shuffled: sales get their range of
    keys first and are then repeated.  The versions of a parcel have
    consecutive keys, so the first key and their number stand for all.
    """
    versions = dim.groupBy("property_id").agg(
        F.min("property_key").alias("first_version"), F.count(F.lit(1)).alias("versions")
    )
    dates = F.broadcast(calendar.select("date_key", "full_date"))
    copy = F.struct("date_key", "apartment_number", "sale_price", "is_valid_market_sale")
    # Staging may hold a sale several times; its copies take turns within each version.
    sales = (
        staged.join(dates, F.col("sale_date") == F.col("full_date"))
        .groupBy("sale_id", "property_id")
        .agg(F.sort_array(F.collect_list(copy)).alias("copies"))
        .join(versions, "property_id")
        .withColumn("facts", F.size("copies") * F.col("versions"))
    )
    keyed = dense_keys(sales, [F.col("sale_id"), F.col("property_id")], "first_key", width="facts")
    facts = keyed.agg(F.sum("facts")).first()[0] or 0
    tasks = max(shuffle_partitions(staged.sparkSession), facts // FACTS_PER_TASK + 1)
    repeated = keyed.repartition(tasks).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("versions") - 1)).alias("version")
    )
    return repeated.select("*", F.posexplode("copies").alias("turn", "copy")).select(
        (F.col("first_key") + F.col("version") * F.size("copies") + F.col("turn")).alias("sale_key"),
        (F.col("first_version") + F.col("version")).alias("property_key"),
        "copy.*",
        "sale_id",
    ).select(*FACT_COLUMNS)


def fact_rows_original(staged: DataFrame, dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """The original fact with the attributes of each row's version and day."""
    fact = fact_original(staged, dim, calendar)
    return fact.join(dim.select("property_key", *VERSION_ATTRIBUTES), "property_key").join(_calendar_side(calendar), "date_key")


def fact_rows_corrected(staged: DataFrame, history: History, calendar: DataFrame) -> DataFrame:
    """Each dated staged sale attached to the version valid on its date.

    The version valid on a day is precomputed per (parcel, day), so the join
    is an equi-join on (parcel, day) whose right side has one row per key.
    """
    version_keys = history.day_versions.join(
        history.dim.select(*VERSION_KEY, "property_key", "borough_name", "neighborhood_name"), VERSION_KEY
    ).select(*GROUP_KEY, "property_key", "borough_name", "neighborhood_name")
    sales = with_group_key(
        staged.where(F.col("sale_date").isNotNull()).select(
            "sale_id", "property_id", "sale_date", "apartment_number", "sale_price", "is_valid_market_sale"
        )
    )
    joined = sales.join(version_keys, GROUP_KEY).join(_calendar_side(calendar), F.col("sale_date") == F.col("full_date"))
    return joined.drop("sale_date", "_undated", "_day")


def with_sale_keys(fact_rows: DataFrame) -> DataFrame:
    """Number fact rows 1..m by (sale_id, property_key)."""
    return dense_keys(fact_rows, [F.col("sale_id"), F.col("property_key")], "sale_key")


def with_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with the attributes of their day."""
    return facts.join(_calendar_side(calendar), "date_key")


def facts_of_parcels(fact_rows: DataFrame) -> DataFrame:
    """What is stored of fact rows, without keys: the columns of the fact and the parcel."""
    return fact_rows.select(*[c for c in FACT_COLUMNS if c != "sale_key"], "property_id")


def fact_columns(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.select(*FACT_COLUMNS)
