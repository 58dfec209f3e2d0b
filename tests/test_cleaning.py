"""Hand-derived cases for the cleaning, typing and calendar rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from deedstar.operators.calendar import dim_date
from deedstar.operators.staging import stage_sales, staging_rejects
from deedstar.schemas import ADDRESS_RESULT_SCHEMA, RAW_COLUMNS, SALE_ROWS_SCHEMA

# Raw addresses and apartments made up for the test, with their cleaned forms.
ADDRESS_CASES = [
    ("12 elm st.,, 4.b", None, "12 ELM ST", "4B"),
    ("12 ELM ST, 2F,, REAR", " ", "12 ELM ST", "2F"),
    ("12 ELM ST, 2F", " 7.c ", "12 ELM ST", "7.c"),
    ("12 ELM ST, , 2F", None, "12 ELM ST", None),
    ("N/A ELM ST", None, "ELM ST", None),
    ("N.A.", None, "", None),
    ("N.A. ELM ST", None, ". ELM ST", None),
    ("12 N A ST", None, "12  ST", None),
    ("5 NASSAU ST..", None, "5 NASSAU ST.", None),
    ("5 N AVE", None, "5 N AVE", None),
    ("ÑNA ST", None, "ÑNA ST", None),
    (None, None, None, None),
]


def _raw_row(**values):
    """An extract row made up for the test."""
    base = {c: None for c in RAW_COLUMNS}
    base.update(
        borough="1.0", block="412.0", lot="17.0", sale_price="950000.0", sale_date="2024-03-05",
        building_class_category="01 ONE FAMILY DWELLINGS", zip_code="10001.0", tax_class_at_time_of_sale="1.0",
    )
    base.update(values)
    return base


def _raw(spark, rows):
    stamped = [
        {"source_file": "2024_manhattan_000.csv", "source_row": i + 1, "loaded_at": dt.datetime(2025, 1, 5), **r}
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(stamped, SALE_ROWS_SCHEMA)


def _no_results(spark):
    return spark.createDataFrame([], ADDRESS_RESULT_SCHEMA)


@pytest.mark.parametrize(
    "mode,zips,boroughs",
    [
        ("original", ["10001", "1001", "103", ""], ["Manhattan", None, None]),
        ("corrected", ["10001", "10010", "10300", "0"], ["Manhattan", "Manhattan", None]),
    ],
)
def test_codes_by_mode(spark, mode, zips, boroughs):
    rows = [_raw_row(zip_code=z) for z in ["10001.0", "10010.0", "10300.0", "0.0"]]
    rows += [_raw_row(borough=b) for b in ["1.0", "1", "6.0"]]
    staged = stage_sales(_raw(spark, rows), _no_results(spark), mode).orderBy("sale_id").collect()
    by_row = {int(r.sale_id.split(":")[1]): r for r in staged}
    assert [by_row[i].zip_code for i in (1, 2, 3, 4)] == zips
    assert [by_row[i].borough_name for i in (5, 6, 7)] == boroughs


def test_casts_and_threshold(spark):
    rows = [
        _raw_row(total_units="2.4"),
        _raw_row(total_units="2.5"),
        _raw_row(total_units="-2.5"),
        _raw_row(block=None, lot="5.0"),
        _raw_row(sale_price="9999.0"),
        _raw_row(sale_price="10000.0"),
        _raw_row(sale_price=None),
        _raw_row(sale_price="-1.0"),
        _raw_row(sale_price="0.0", ease_ment="E", sale_date="junk"),
        _raw_row(building_class_category=" 01 ONE", sale_date="3/5/2024"),
    ]
    staged = {int(r.sale_id.split(":")[1]): r for r in stage_sales(_raw(spark, rows), _no_results(spark)).collect()}
    assert sorted(staged) == [1, 2, 3, 4, 5, 6, 10]
    assert [staged[i].total_number_of_units for i in (1, 2, 3)] == [2, 3, -3]
    assert staged[4].property_id == "1--5"
    assert (staged[5].is_valid_market_sale, staged[6].is_valid_market_sale) == (0, 1)
    assert staged[10].building_class_category_code == " 0"
    assert staged[10].building_class_category_description == "ONE"
    assert staged[10].sale_date == dt.date(2024, 3, 5)
    reasons = {r.source_row: r.reason for r in staging_rejects(_raw(spark, rows)).collect()}
    assert reasons == {7: "missing_price", 8: "not_positive", 9: "not_positive"}


@pytest.mark.parametrize("bad", [{"sale_price": "1,000"}, {"ease_ment": "E"}, {"sale_date": "2024-02-30"}])
def test_junk_in_kept_rows_fails(spark, bad):
    with pytest.raises(Exception):
        stage_sales(_raw(spark, [_raw_row(**bad)]), _no_results(spark)).collect()


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 10959
    rows = {r.date_key: r for r in cal.where(F.col("date_key").isin(20030101, 20240229, 20241229, 20241230, 20330101)).collect()}
    expect = {
        20030101: (3, "Wednesday", 1, 1, "January", "Q1", "N", "Y", "N"),
        20240229: (4, "Thursday", 60, 9, "February", "Q1", "N", "N", "Y"),
        20241229: (7, "Sunday", 364, 52, "December", "Q4", "Y", "N", "N"),
        20241230: (1, "Monday", 365, 1, "December", "Q4", "N", "N", "N"),
        20330101: (6, "Saturday", 1, 53, "January", "Q1", "Y", "Y", "N"),
    }
    for key, e in expect.items():
        r = rows[key]
        got = (r.day_of_week_num, r.day_of_week_name, r.day_in_year, r.week_in_year, r.month_name, r.quarter_name,
               r.is_weekend, r.is_first_day_in_month, r.is_last_day_in_month)
        assert got == e
    padded = dim_date(spark, pad_names=True).where("date_key = 20240229").first()
    assert padded.day_of_week_name == "Thursday " and padded.month_name == "February "
