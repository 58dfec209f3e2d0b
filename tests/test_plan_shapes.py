"""Physical plans: no pairs-producing joins, Python only where needed, hot keys split."""

import pytest

import deedstar.jobs as jobs
from deedstar.operators.history import dated, sales_in_day_order

PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow"]
PAIR_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]

JVM_ONLY = [
    "average_price_trend",
    "neighborhood_price_trend",
    "monthly_volume",
    "hot_neighborhoods",
    "undervalued_neighborhoods",
    "price_per_square_foot",
    "year_over_year_borough",
    "weekday_sales",
    "quarterly_volume",
    "non_market_share",
    "approx_distinct_properties",
    "approx_price_quantiles",
    "approx_neighborhood_median",
    "building_class_median_price",
    "borough_category_cube",
    "rolling_price_median",
    "unit_sales_by_building",
    "untracked_attribute_drift",
    "same_day_repeat_sales",
    "top_traded_properties",
    "resale_intervals",
    "quick_resales",
    "current_properties",
    "property_as_of",
    "class_transitions",
    "address_standardization_report",
    "address_enrich",
    "geocoder_reply_label",
    "raw_column_profile",
    "raw_duplicate_rows",
    "raw_row_validation",
    "late_sale_rows",
    "sale_identity",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_jvm_only_and_no_pair_joins(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [op for op in PAIR_JOINS + PYTHON_OPERATORS if op in plan]


def test_history_rows_are_grouped_by_parcel_and_day(spark, small):
    staged = jobs.corrected_star(spark, small).staged
    plan = _plan(sales_in_day_order(dated(staged)))
    windows = [line for line in plan.split("\n") if "windowspecdefinition(" in line]
    assert windows and all("windowspecdefinition(property_id" in w and "_undated" in w and "_day" in w for w in windows)
