"""The original fact: every sale with every version of its parcel."""

from decimal import Decimal

from pyspark.sql import functions as F

from deedstar.operators.calendar import dim_date
from deedstar.operators.facts import fact_original


def test_versions_are_never_joined_to_sales_of_a_hot_parcel(spark):
    sales = spark.range(400).select(
        F.format_string("a:%03d", F.col("id") % 390).alias("sale_id"),
        F.when(F.col("id") % 10 == 0, "2-1-1").otherwise("1-1-1").alias("property_id"),
        F.when(F.col("id") % 7 != 0, F.date_add(F.lit("2020-01-01"), (F.col("id") % 300).cast("int"))).alias("sale_date"),
        F.col("id").cast("string").alias("apartment_number"),
        F.lit(Decimal(5)).cast("decimal(20,2)").alias("sale_price"),
        F.lit(0).alias("is_valid_market_sale"),
    )
    dim = spark.range(1, 121).select(F.col("id").alias("property_key"), F.when(F.col("id") <= 100, "1-1-1").otherwise("2-1-1").alias("property_id"))
    fact = fact_original(sales, dim, dim_date(spark))
    # The plan repeats sales; it holds no join whose rows grow with a parcel's sales times its versions.
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(sequence(") == 1
    rows = fact.collect()
    expected = sales.where("sale_date is not null").join(dim, "property_id").select("sale_id", "property_key", "apartment_number").collect()
    assert sorted((r.sale_id, r.property_key, r.apartment_number) for r in rows) == sorted(map(tuple, expected))
    in_order = sorted(rows, key=lambda r: r.sale_key)
    assert [r.sale_key for r in in_order] == list(range(1, len(rows) + 1))
    places = [(r.sale_id, r.property_key) for r in in_order]
    assert places == sorted(places)
