"""Views over the property history: current state, point-in-time state, class changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.functions.dates import in_calendar

from deedstar.operators.segments import lag_across_segments

ATTRIBUTE_COLUMNS = [
    "property_id",
    "borough_name",
    "neighborhood_name",
    "zip_code",
    "building_class_category_description",
    "property_address",
    "building_class_specific",
    "valid_from",
]


def current_properties(dim: DataFrame) -> DataFrame:
    """Each parcel's current version and its number of versions, in one aggregation."""
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS[1:]])
    per = dim.groupBy("property_id").agg(
        F.max_by(attrs, F.col("is_current").cast("int")).alias("_cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per.select("property_id", *[F.col("_cur." + c).alias(c) for c in ATTRIBUTE_COLUMNS[1:]], "versions")


def property_as_of(dim: DataFrame, as_of: dt.date = dt.date(2022, 7, 1)) -> DataFrame:
    """Each parcel's version valid on ``as_of``; parcels first sold later are absent."""
    day = F.lit(as_of)
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return dim.where(valid).select(*ATTRIBUTE_COLUMNS)


def with_previous_version(dim: DataFrame, values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` from the parcel's previous version in history order.

    History order is valid_from, then key order, which follows the opening
    sale's order.  Versions are grouped by (parcel, valid_from), so a parcel
    with very many versions is still spread over tasks.
    """
    return lag_across_segments(dim, ["property_id"], ["valid_from"], [F.col("property_key").asc()], values)


def class_transitions(dim: DataFrame) -> DataFrame:
    """Counts of building-class changes between consecutive versions of a parcel."""
    lagged = with_previous_version(dim.where(F.col("valid_from").isNotNull()), ["property_key", "building_class_specific"])
    changes = lagged.where(
        F.col("prev_property_key").isNotNull()
        & ~F.col("prev_building_class_specific").eqNullSafe(F.col("building_class_specific"))
    )
    return changes.groupBy(
        F.col("prev_building_class_specific").alias("from_class"), F.col("building_class_specific").alias("to_class")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("property_id").alias("parcels"))


def neighborhood_turnover(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Per neighborhood and year with market sales: known parcels, those sold at market, and their share.

    A parcel belongs to the neighborhood of its current version, so a
    neighborhood has the same known parcels every year.
    """
    place = ["borough_name", "neighborhood_name"]
    parcels = dim.where("is_current").select("property_id", *place)
    known = parcels.groupBy(*place).agg(F.count(F.lit(1)).alias("known_parcels"))
    market = staged.where((F.col("is_valid_market_sale") == 1) & in_calendar(F.col("sale_date")))
    sold = market.select("property_id", F.year("sale_date").alias("year_num")).distinct()
    per_year = sold.join(parcels, "property_id").groupBy(*place, "year_num").agg(F.count(F.lit(1)).alias("sold_parcels"))
    # At most one value per calendar year.
    years = [r.year_num for r in sold.select("year_num").distinct().collect()]
    every = known.withColumn("year_num", F.explode(F.array(*map(F.lit, years)).cast("array<int>")))
    same = [every[c].eqNullSafe(per_year[c]) for c in [*place, "year_num"]]
    joined = every.join(per_year, same[0] & same[1] & same[2], "left")
    sold_parcels = F.coalesce(per_year["sold_parcels"], F.lit(0)).cast("long")
    return joined.select(
        *[every[c] for c in [*place, "year_num", "known_parcels"]],
        sold_parcels.alias("sold_parcels"),
        (sold_parcels / every["known_parcels"]).alias("turnover"),
    )
