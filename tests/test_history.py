"""The Type 2 history, the fact attachment and dense keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from deedstar.operators.calendar import dim_date
from deedstar.operators.facts import fact_rows_corrected, fact_rows_original
from deedstar.operators.history import build_history
from deedstar.operators.keys import dense_keys
from deedstar.schemas import STAGING_SCHEMA

D = dt.date


def _staged(spark, rows):
    full = []
    for sale_id, day, cls, zip_code, price in rows:
        r = {f.name: None for f in STAGING_SCHEMA.fields}
        r.update(sale_id=str(sale_id), property_id="1-1-1", sale_date=day, building_class_specific=cls,
                 zip_code=zip_code, sale_price=Decimal(price), building_class_category_description="ONE FAMILY",
                 standardized_address="12 ELM STREET", is_valid_market_sale=1, borough_name="Manhattan")
        full.append(r)
    return spark.createDataFrame(full, STAGING_SCHEMA)


# One parcel's sales, made up for the test.
SALES = [
    (1, D(2024, 1, 10), "A1", "10001", 100000),
    (2, D(2024, 2, 10), "A1", "10002", 200000),
    (3, D(2024, 3, 10), None, "10002", 5000),
    (4, D(2024, 4, 10), None, "10002", 400000),
    (5, D(2024, 5, 10), "A1", "10002", 500000),
]


def _versions(history):
    return [(r.valid_from, r.valid_to, r.is_current, r.zip_code) for r in history.dim.orderBy("property_key").collect()]


def test_versions_open_on_tracked_changes(spark):
    history = build_history(_staged(spark, SALES))
    assert _versions(history) == [
        (D(2024, 1, 10), D(2024, 3, 10), False, "10001"),
        (D(2024, 3, 10), D(2024, 5, 10), False, "10002"),
        (D(2024, 5, 10), None, True, "10002"),
    ]


def test_fact_modes(spark):
    staged = _staged(spark, SALES)
    history = build_history(staged)
    cal = dim_date(spark)
    ref = fact_rows_original(staged, history.dim, cal)
    cor = fact_rows_corrected(staged, history, cal)
    assert ref.count() == 15 and ref.agg(F.sum("sale_price")).first()[0] == 3615000
    assert cor.count() == 5 and cor.agg(F.sum("sale_price")).first()[0] == 1205000


def test_same_day_change_gives_empty_interval(spark):
    staged = _staged(spark, SALES + [(6, D(2024, 5, 10), "B2", "10002", 600000)])
    history = build_history(staged)
    versions = _versions(history)
    assert versions[2][:3] == (D(2024, 5, 10), D(2024, 5, 10), False)
    assert versions[3][:3] == (D(2024, 5, 10), None, True)
    fact = fact_rows_corrected(staged, history, dim_date(spark))
    keys = {r.sale_id: r.property_key for r in fact.collect()}
    last = history.dim.orderBy(F.col("property_key").desc()).first().property_key
    assert keys["5"] == keys["6"] == last


def test_history_does_not_depend_on_partitioning(spark, small):
    from deedstar.jobs import _raw, _results
    from deedstar.operators.staging import CORRECTED, stage_sales

    staged = stage_sales(_raw(spark, small), _results(spark, small), CORRECTED).where("sale_date is not null")
    first = {tuple(r) for r in build_history(staged.repartition(3)).dim.collect()}
    second = {tuple(r) for r in build_history(staged.repartition(11, "sale_id")).dim.collect()}
    assert first == second


def test_dense_keys_equal_a_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).cast("string").alias("a"), (F.col("id") * 7919 % 1000).alias("b"), "id"
    )
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "id")))
    for partitions in (5, None):
        keyed = dense_keys(df.repartition(7), [F.col("a"), F.col("b"), F.col("id")], "k", partitions=partitions)
        assert sorted(map(tuple, keyed.select("id", "k").collect())) == sorted(
            map(tuple, expected.select("id", "k").collect())
        )


def test_keys_do_not_depend_on_shuffle_partitions(spark, small):
    from deedstar.jobs import _raw, _results
    from deedstar.plans.star import build_star

    def keys():
        star = build_star(_raw(spark, small).repartition(5), _results(spark, small))
        return {(r.sale_id, r.sale_key, r.property_key) for r in star.fact.collect()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = keys()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        second = keys()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def test_history_job_builds_no_fact(spark, small, monkeypatch):
    from deedstar import jobs
    from deedstar.plans import star

    def fail(*_):
        raise AssertionError("the fact is not part of the history")

    monkeypatch.setattr(jobs, "_stars", {})
    monkeypatch.setattr(star, "with_sale_keys", fail)
    assert jobs.dim_property(spark, small).count() > 0
