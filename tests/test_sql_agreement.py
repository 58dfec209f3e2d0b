"""The Spark jobs against plain-SQL statements of the same results (DuckDB)."""

import pytest

from deedstar import jobs
from deedstar.operators import sql_statements as S
from tests.helpers import duck_rows, duck_views, spark_rows

CHECKED = [
    "stage_sales",
    "stage_sales_corrected",
    "dim_property",
    "dim_property_corrected",
    "fact_sales",
    "fact_sales_corrected",
    "average_price_trend",
    "neighborhood_price_trend",
    "monthly_volume",
    "weekday_sales",
    "non_market_share",
    "undervalued_neighborhoods",
    "hot_neighborhoods",
    "year_over_year_borough",
    "quarterly_volume",
    "borough_category_cube",
    "building_class_median_price",
    "top_traded_properties",
    "resale_intervals",
    "unit_sales_by_building",
    "rolling_price_median",
    "address_lookup",
    "address_lookup_corrected",
    "pending_requests",
    "geocode_outcome_summary",
    "raw_duplicate_rows",
    "sale_identity",
    "staging_rejects",
    "late_sale_rows",
    "address_standardization_report",
    "price_per_square_foot",
    "same_day_repeat_sales",
    "untracked_attribute_drift",
    "quick_resales",
    "current_properties",
    "property_as_of",
    "class_transitions",
    "surrogate_keys",
    "geocoder_reply_label",
    "address_enrich",
    "load_counts",
    "raw_column_profile",
    "raw_row_validation",
    "address_clean",
    "address_request_export",
    "raw_file_upsert",
    "constraint_audit",
    "history_invariant_audit",
    "borough_market_summary",
    "geocode_attempt_profile",
]


@pytest.fixture(scope="module")
def con(medium):
    return duck_views(medium)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, medium, con, name):
    df = getattr(jobs, name)(spark, medium)
    expected = duck_rows(con, getattr(S, name.upper() + "_SQL"), df.columns)
    assert spark_rows(df) == expected
