"""The price forecast: what it learns from, its gain over last year's median, and neighborhoods with few sales."""

import datetime as dt
import math
import random
from statistics import median

from pyspark.sql import functions as F

from deedstar.operators.forecast import price_forecast

AS_OF = dt.date(2024, 1, 1)


def _market(spark):
    """Sales made up for the test: prices rise by a tenth a year, with much noise; one neighborhood has most sales."""
    draw = random.Random(5)
    rows = []
    for hood, level, sales in (("HOT", 13.0, 4000), ("SMALL", 12.0, 300), (None, 14.0, 300)):
        for _ in range(sales):
            day = dt.date(2020, 1, 1) + dt.timedelta(draw.randrange(5 * 365))
            price = math.exp(level + 0.1 * (day - AS_OF).days / 365.25 + draw.gauss(0, 0.5))
            rows.append(("Queens", hood, day, price))
    rows += [("Bronx", "OLD", dt.date(2005, 6, 1), 50000.0), ("Bronx", "LATER", dt.date(2024, 6, 1), 90000.0)]
    frame = spark.createDataFrame(rows, "borough_name string, neighborhood_name string, full_date date, sale_price double")
    frame = frame.withColumn("sale_price", F.col("sale_price").cast("decimal(20,2)"))
    return frame.withColumns({"year_num": F.year("full_date"), "month_num": F.month("full_date")})


def test_forecast(spark):
    market = _market(spark)
    found = price_forecast(market, AS_OF).collect()
    by_key = {tuple(r)[:4]: (r.predicted, r.actual) for r in found}
    assert len(found) == len(by_key) == 4 * 12 and {r.year_num for r in found} == {2024}
    assert by_key["Bronx", "OLD", 2024, 6] == (by_key["Bronx", "OLD", 2024, 1][0], None)
    assert abs(by_key["Bronx", "OLD", 2024, 6][0] - 50000) < 1

    prices = {}
    for r in market.collect():
        prices.setdefault((r.borough_name, r.neighborhood_name, r.year_num, r.month_num), []).append(float(r.sale_price))
    errors, naive = [], []
    for (borough, hood, year, month), (predicted, actual) in by_key.items():
        paid = prices.get((borough, hood, year, month))
        assert actual is None if paid is None else abs(actual - median(paid)) < 0.01
        if paid and (borough, hood, year - 1, month) in prices:
            errors.append(abs(math.log(predicted / actual)))
            naive.append(abs(math.log(median(prices[borough, hood, year - 1, month]) / actual)))
    assert len(errors) > 30 and median(errors) <= 0.9 * median(naive)
    # The level of each neighborhood is met, and the rise is noticed.
    assert abs(math.log(by_key["Queens", "HOT", 2024, 6][0]) - 13.05) < 0.05
    assert by_key["Queens", "HOT", 2024, 12][0] > 1.04 * by_key["Queens", "HOT", 2024, 1][0]

    earlier = price_forecast(market.where(F.col("full_date") < F.lit(AS_OF)), AS_OF).collect()
    assert {tuple(r)[:4]: round(r.predicted, 4) for r in earlier} == {k: round(v[0], 4) for k, v in by_key.items()}
    assert all(r.actual is None for r in earlier)
