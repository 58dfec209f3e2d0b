"""Parcel-to-label lookups built from saved enrichment results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.schemas import FAILURE_TEXTS


def address_lookup(results: DataFrame) -> DataFrame:
    """Distinct (property_id, standardized_address) pairs.

    A parcel saved with two labels keeps both, so staging repeats its sales.
    """
    return results.select("property_id", "standardized_address").distinct()


def address_lookup_corrected(results: DataFrame) -> DataFrame:
    """One row per parcel: its smallest saved label, ignoring failure texts (NULL if none)."""
    label = F.when(~F.col("standardized_address").isin(FAILURE_TEXTS), F.col("standardized_address"))
    return results.groupBy("property_id").agg(F.min(label).alias("standardized_address"))


def geocode_outcome_summary(results: DataFrame) -> DataFrame:
    """Saved outcomes per borough code: parcels and rows with a label, not found, missing or error.

    Each parcel is classed by its best saved outcome, in that order.
    """
    s = F.col("standardized_address")
    per_parcel = results.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(~s.isin(FAILURE_TEXTS), 1).otherwise(0)).alias("_label"),
        F.max(F.when(s == F.lit(FAILURE_TEXTS[1]), 1).otherwise(0)).alias("_not_found"),
        F.max(F.when(s == F.lit(FAILURE_TEXTS[0]), 1).otherwise(0)).alias("_missing"),
    )
    outcome = (
        F.when(F.col("_label") == 1, F.lit("label"))
        .when(F.col("_not_found") == 1, F.lit("not_found"))
        .when(F.col("_missing") == 1, F.lit("missing"))
        .otherwise(F.lit("error"))
    )
    return (
        per_parcel.select(
            F.substring_index("property_id", "-", 1).alias("borough_code"),
            outcome.alias("outcome"),
            "rows",
        )
        .groupBy("borough_code", "outcome")
        .agg(F.count(F.lit(1)).alias("parcels"), F.sum("rows").cast("long").alias("rows"))
    )
