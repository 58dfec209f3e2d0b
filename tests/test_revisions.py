"""Revised sale lines, late labels and broken stars: loads must agree with full builds, audits must notice."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from deedstar import jobs
from deedstar.operators.components import connected_components
from deedstar.operators.quantiles import exact_median
from deedstar.operators.staging import CORRECTED, revised_line_report, sale_id, stage_sales
from deedstar.plans.warehouse import star_build
from deedstar.schemas import SALE_ROWS_SCHEMA
from deedstar.session import read_table

CONTENT = ["sale_id", "property_id", "valid_from", "valid_to", "is_current", "date_key", "sale_price"]


def test_revised_lines_are_counted_once(spark):
    """Made-up deliveries: a price written otherwise, a restored price, a new date, a copy within one delivery, a withdrawal."""
    rows = [
        (1, 1, "5000", "2023-01-02"), (1, 2, "5000.0", "1/2/2023"),
        (2, 1, "20000", None), (2, 2, "30000", None), (2, 3, "20000", None),
        (3, 1, "40000", "2023-01-02"), (3, 2, "40000", "2023-01-03"), (3, 2, "40000", "2023-01-03"),
        (4, 1, "50000", None), (4, 2, "0.0", None),
        (5, 1, "UNKNOWN", None), (5, 2, None, None), (6, 1, "60000", None),
    ]
    values = [("2023_1_001.csv", row, dt.datetime(2024, day, 1), *[None] * 19, price, date) for row, day, price, date in rows]
    values.append(("2022_1_001.csv", 1, dt.datetime(2023, 1, 1), *[None] * 19, "70000", None))
    report = revised_line_report(spark.createDataFrame(values, SALE_ROWS_SCHEMA)).collect()
    assert {tuple(r) for r in report} == {(2023, 3, -50000), (2022, 0, 0)}


def test_latest_copy_with_fewest_nulls_is_staged(spark, small):
    line = read_table(spark, small, "sale_rows").where("try_cast(sale_price AS double) > 20000")
    line = line.orderBy("source_file", "source_row").limit(1)
    copies = line.unionByName(line.withColumn("neighborhood", F.lit(None).cast("string")))
    staged = stage_sales(copies, read_table(spark, small, "address_results"), CORRECTED).collect()
    assert len(staged) == 1 and staged[0].neighborhood_name is not None
    assert line.select(sale_id()).first()[0] == staged[0].sale_id


def test_chain_of_a_thousand_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    other = spark.createDataFrame([(5000, 5001), (7000, 7000)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(other)).collect()}
    assert got == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000, 7000: 7000}


def test_exact_median_over_many_partitions(spark):
    rows = spark.range(0, 200_001, 1, 300).select(F.lit("a").alias("g"), F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("v"))
    expected = statistics.median(r.v for r in rows.select("v").collect())
    assert exact_median(rows, ["g"], "v").first()["median"] == expected


def test_turnover_and_held_out_scores(spark, small):
    turnover = jobs.neighborhood_turnover(spark, small)
    assert turnover.where("turnover < 0 or turnover > 1").count() == 0
    market = jobs.corrected_star(spark, small).staged.where("is_valid_market_sale = 1")
    sold = market.where("sale_date >= '2003-01-01'").select("property_id", F.year("sale_date")).distinct().count()
    assert turnover.agg(F.sum("sold_parcels")).first()[0] == sold
    scores = jobs.price_model_scores(spark, small)
    assert scores.count() == market.count() and scores.where("predicted > 0").count() == market.count()
