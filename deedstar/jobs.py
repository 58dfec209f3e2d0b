"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

The folder holds one Parquet table per input (``sale_rows``,
``address_requests``, ``geocoder_replies``, ``address_results``,
``workbook_files``).  Jobs that write tables put them in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.

The corrected star is the base of most analytic jobs.  Each of its parts is
built once per session and input folder, when a job first reads it, and
materialized in the checkpoint folder.  Later jobs reuse it, as a warehouse
serves its mart to many queries.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.functions.dates import in_calendar, parse_sale_date
from deedstar.operators import analytics as A
from deedstar.operators import enrich as E
from deedstar.operators import history_views as H
from deedstar.operators import raw as R
from deedstar.operators.audit import constraint_audit as audit_star
from deedstar.operators.audit import history_invariant_audit as audit_history
from deedstar.operators.audit import load_counts as count_run
from deedstar.operators.calendar import dim_date as calendar
from deedstar.operators.clusters import address_building_clusters as cluster_parcels
from deedstar.operators.comparables import comparable_sales as find_comparables
from deedstar.operators.forecast import price_forecast as forecast_prices
from deedstar.operators.lookup import address_lookup as lookup_pairs
from deedstar.operators.lookup import address_lookup_corrected as lookup_one_label
from deedstar.operators.lookup import geocode_outcome_summary as outcome_summary
from deedstar.operators.repeat_sales import repeat_sales_index as quarterly_index
from deedstar.operators.sketches import sales_heavy_hitters as heavy_parcels
from deedstar.operators.staging import CORRECTED, ORIGINAL, address_clean as clean_addresses
from deedstar.operators.staging import revised_line_report as report_revisions
from deedstar.operators.staging import conflicting_lines, positive_price, stage_sales as stage
from deedstar.operators.staging import staging_rejects as rejects, sale_identity as identify_lines, typed_sales
from deedstar.operators.valuation import evaluate_price_model, fit_price_model, held_out_scores, model_rows
from deedstar.operators.valuation import model_undervalued_properties as undervalued_sales
from deedstar.plans.refresh import ingest_workbooks, new_parcel_counts
from deedstar.plans.refresh import workbook_yearly_refresh as refresh_star
from deedstar.plans.incremental import fact_versions, incremental_load
from deedstar.plans.star import Star, build_star
from deedstar.plans.warehouse import StoredStar, fact_for_storage, write_table
from deedstar.plans.warehouse import mart_publish as publish, publish_views
from deedstar.plans.warehouse import star_build as build_and_write
from deedstar.schemas import STAGING_COLUMNS
from deedstar.session import apply_recommended_conf, read_table, table_version, work_path
from deedstar.sources.csv_files import csv_sink, read_csv_folder
from deedstar.sources.workbooks import workbook_rows

HOT_AS_OF = dt.date(2025, 1, 1)
HISTORY_AS_OF = dt.date(2022, 7, 1)
FORECAST_AS_OF = dt.date(2024, 1, 1)

_stars: dict[tuple, Star] = {}
_warehouses: dict[tuple, str] = {}
_models: dict[tuple, object] = {}
_lock = threading.RLock()


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_rows")


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "address_results")


def _key(spark: SparkSession, folder: str, kind: str) -> tuple:
    """Identifies what a session builds from a folder; new data in the same folder gives another key."""
    inputs = [table_version(spark, folder, name) for name in ("sale_rows", "address_results")]
    return (spark.sparkContext.applicationId, folder.rstrip("/"), kind, *inputs)


def _star(spark: SparkSession, folder: str, mode: str) -> Star:
    apply_recommended_conf(spark)
    key = _key(spark, folder, mode)
    with _lock:
        if key not in _stars:
            _stars[key] = build_star(_raw(spark, folder), _results(spark, folder), mode)
        return _stars[key]


def corrected_star(spark: SparkSession, folder: str) -> Star:
    """The corrected star over ``folder``, built once per session."""
    return _star(spark, folder, CORRECTED)


def warehouse(spark: SparkSession, folder: str) -> StoredStar:
    """The written corrected warehouse over ``folder``; built by ``star_build`` if not yet written."""
    with _lock:
        key = _key(spark, folder, "warehouse")
        if key not in _warehouses:
            star_build(spark, folder).collect()
        return StoredStar(spark, _warehouses[key])


def _written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    return write_table(df, work_path(df.sparkSession, name), name, partition_by)


# Raw lines -----------------------------------------------------------------


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of next year's borough workbooks, also written as CSV files and a table."""
    rows = ingest_workbooks(read_table(spark, folder, "workbook_files"), work_path(spark, "workbooks"))
    return rows.drop("loaded_at")


def raw_file_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after replaying its file loads: each file's latest load only."""
    return _written(R.latest_file_loads(_raw(spark, folder)), "raw_sales")


def raw_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of raw rows whose typed columns do not parse."""
    return _written(R.raw_row_validation(_raw(spark, folder)), "raw_quarantine")


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_duplicate_rows(_raw(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_column_profile(_raw(spark, folder))


def sale_identity(spark: SparkSession, folder: str) -> DataFrame:
    return identify_lines(_raw(spark, folder))


def revised_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each extract year were corrected later, and what that did to the market value."""
    raw = _raw(spark, folder)
    return report_revisions(raw.unionByName(read_table(spark, folder, "sale_revisions").select(*raw.columns)))


def late_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_sale_rows(_raw(spark, folder))


# Enrichment ----------------------------------------------------------------


def address_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoder's input list, written as CSV with a header and read back."""
    typed = typed_sales(_raw(spark, folder), ORIGINAL)
    pairs = typed.select("property_id", "property_address").distinct()
    out = work_path(spark, "address_requests")
    csv_sink(pairs, out)
    return read_csv_folder(spark, out, "property_id string, property_address string")


def geocoder_reply_label(spark: SparkSession, folder: str) -> DataFrame:
    return E.geocoder_reply_label(read_table(spark, folder, "geocoder_replies"))


def address_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return E.address_enrich(read_table(spark, folder, "address_requests"), read_table(spark, folder, "geocoder_replies"))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    return E.pending_requests(read_table(spark, folder, "address_requests"), _results(spark, folder))


def address_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_pairs(_results(spark, folder))


def address_lookup_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_one_label(_results(spark, folder))


def geocode_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_summary(_results(spark, folder))


def address_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_addresses(_raw(spark, folder))


# Staging and the star --------------------------------------------------------


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staging exactly as the original warehouse builds it, written and read back."""
    apply_recommended_conf(spark)
    return _written(stage(_raw(spark, folder), _results(spark, folder), ORIGINAL), "stg_sales")


def stage_sales_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected staging (one row per line, one label per parcel, exact codes), written and read back.

    Lines whose latest copies differ are reported in a table of their own.
    """
    _written(conflicting_lines(_raw(spark, folder)), "stg_conflicting_lines")
    return _written(corrected_star(spark, folder).staged.select(*STAGING_COLUMNS), "stg_sales")


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _written(rejects(_raw(spark, folder)), "stg_rejects")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar, written with padded names; sale dates it lacks are reported in a table of their own."""
    sold = parse_sale_date(F.col("sale_date")).alias("sale_date")
    dates = _raw(spark, folder).where(positive_price()).select(sold).where(F.col("sale_date").isNotNull())
    outside = dates.where(~in_calendar(F.col("sale_date"))).groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
    _written(outside, "sale_dates_outside_calendar")
    return _written(calendar(spark, pad_names=True), "dim_date")


def _original_star(spark: SparkSession, folder: str) -> Star:
    return _star(spark, folder, ORIGINAL)


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """The property history as the original warehouse builds it, written and read back."""
    return _written(_original_star(spark, folder).dim_property, "dim_property")


def dim_property_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _written(corrected_star(spark, folder).dim_property, "dim_property")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact as the original warehouse loads it: one row per sale and version."""
    fact = _original_star(spark, folder).fact
    return _written(fact_for_storage(fact), "fct_property_sales", "sale_year").drop("sale_year")


def fact_sales_corrected(spark: SparkSession, folder: str) -> DataFrame:
    fact = corrected_star(spark, folder).fact
    return _written(fact_for_storage(fact), "fct_property_sales", "sale_year").drop("sale_year")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = corrected_star(spark, folder)
    return star.fact.join(star.dim_property.select("property_key", "property_id", "valid_from"), "property_key").select(
        "sale_id", "sale_key", "property_id", "valid_from", "property_key"
    )


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the corrected warehouse; row counts of the written tables.

    Every build writes a new folder; later jobs read it once its tables are
    complete.
    """
    apply_recommended_conf(spark)
    target = work_path(spark, "warehouse")
    counts = build_and_write(_raw(spark, folder), _results(spark, folder), target)
    with _lock:
        _warehouses[_key(spark, folder, "warehouse")] = target
    return counts


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    star = corrected_star(spark, folder)
    return _written(audit_star(star.dim_property, star.dim_date, star.fact), "constraint_audit")


def mart_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse's mart tables to a serving folder."""
    return publish(warehouse(spark, folder), work_path(spark, "serving"))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = corrected_star(spark, folder)
    results = _results(spark, folder)
    pending = E.pending_requests(read_table(spark, folder, "address_requests"), results)
    return count_run(spark, results, pending, star.staged, star.dim_property, star.dim_date, star.fact)


def workbook_yearly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge next year's workbooks into a warehouse built from the raw table."""
    existing = warehouse(spark, folder)
    snapshot = refresh_star(
        read_table(spark, folder, "workbook_files"),
        _raw(spark, folder),
        existing,
        _results(spark, folder),
        work_path(spark, "refresh"),
    )
    return fact_versions(snapshot)


def corrections_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge lines that were delivered again after corrections into a warehouse built from the raw table."""
    existing = warehouse(spark, folder)
    revisions = read_table(spark, folder, "sale_revisions")
    return fact_versions(incremental_load(existing, revisions, _results(spark, folder), work_path(spark, "corrected")))


def workbook_new_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return new_parcel_counts(workbook_rows(read_table(spark, folder, "workbook_files")), _raw(spark, folder))


# History views and audits ----------------------------------------------------


def history_invariant_audit(spark: SparkSession, folder: str) -> DataFrame:
    star = corrected_star(spark, folder)
    return audit_history(star.staged, star.dim_property, star.fact)


def property_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return H.property_as_of(corrected_star(spark, folder).dim_property, HISTORY_AS_OF)


def current_properties(spark: SparkSession, folder: str) -> DataFrame:
    return H.current_properties(corrected_star(spark, folder).dim_property)


def class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return H.class_transitions(corrected_star(spark, folder).dim_property)


def neighborhood_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each neighborhood's known parcels that sold at market, per year."""
    star = corrected_star(spark, folder)
    return H.neighborhood_turnover(star.dim_property, star.staged)


# Analytics -----------------------------------------------------------------


def _market(spark: SparkSession, folder: str) -> DataFrame:
    return corrected_star(spark, folder).market_sales()


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return corrected_star(spark, folder).staged


def average_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.average_price_trend(_market(spark, folder))


def neighborhood_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.neighborhood_price_trend(_market(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_volume(_market(spark, folder))


def hot_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    return A.hot_neighborhoods(_market(spark, folder), HOT_AS_OF)


def undervalued_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    return A.undervalued_neighborhoods(_market(spark, folder))


def price_per_square_foot(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_per_square_foot(_staged(spark, folder))


def year_over_year_borough(spark: SparkSession, folder: str) -> DataFrame:
    return A.year_over_year_borough(_market(spark, folder))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_sales(_market(spark, folder))


def quarterly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarterly_volume(_market(spark, folder))


def non_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.non_market_share(corrected_star(spark, folder).fact_rows)


def approx_distinct_properties(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_properties(_market(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_price_quantiles(_market(spark, folder))


def approx_neighborhood_median(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_neighborhood_median(_market(spark, folder))


def building_class_median_price(spark: SparkSession, folder: str) -> DataFrame:
    return A.building_class_median_price(_staged(spark, folder))


def borough_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    return A.borough_category_cube(_staged(spark, folder))


def rolling_price_median(spark: SparkSession, folder: str) -> DataFrame:
    return A.rolling_price_median(_market(spark, folder))


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Median price expected per neighborhood and month of a year, next to the median that was then paid."""
    return forecast_prices(_market(spark, folder), FORECAST_AS_OF)


def unit_sales_by_building(spark: SparkSession, folder: str) -> DataFrame:
    return A.unit_sales_by_building(_staged(spark, folder))


def untracked_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    return A.untracked_attribute_drift(_staged(spark, folder))


def same_day_repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.same_day_repeat_sales(_staged(spark, folder))


def top_traded_properties(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_traded_properties(_staged(spark, folder))


def resale_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return A.resale_intervals(_staged(spark, folder))


def quick_resales(spark: SparkSession, folder: str) -> DataFrame:
    return A.quick_resales(_staged(spark, folder))


def address_standardization_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.address_standardization_report(_staged(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_index(_staged(spark, folder))


def address_building_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_parcels(_staged(spark, folder))


def sales_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_parcels(_raw(spark, folder))


def _price_model(spark: SparkSession, folder: str):
    with _lock:
        key = _key(spark, folder, "price_model")
        if key not in _models:
            _models[key] = fit_price_model(model_rows(_staged(spark, folder)))
        return _models[key]


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_price_model(_price_model(spark, folder), _staged(spark, folder))


def model_undervalued_properties(spark: SparkSession, folder: str) -> DataFrame:
    return undervalued_sales(_price_model(spark, folder), _staged(spark, folder))


def price_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every market sale with the price expected by a model that never saw its parcel."""
    return held_out_scores(_staged(spark, folder))


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar earlier sales nearby of every market sale."""
    return find_comparables(_staged(spark, folder))


def borough_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.borough_market_summary(corrected_star(spark, folder).fact_rows)


def geocode_attempt_profile(spark: SparkSession, folder: str) -> DataFrame:
    return E.geocode_attempt_profile(read_table(spark, folder, "geocoder_replies"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write every view of the dashboard from one audited star; rows per view."""
    views = [average_price_trend, neighborhood_price_trend, monthly_volume, hot_neighborhoods, undervalued_neighborhoods]
    return publish_views(
        corrected_star(spark, folder),
        {view.__name__: view(spark, folder) for view in views},
        work_path(spark, "dashboard"),
    )
