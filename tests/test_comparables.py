"""Comparables against a search over all pairs."""

import datetime as dt
import random
from decimal import Decimal

from deedstar import jobs
from deedstar.operators.comparables import comparable_sales
from deedstar.schemas import STAGING_SCHEMA

COLUMNS = ["sale_id", "position", "comparable_sale_id", "comparable_price", "days_before", "area_difference"]
PLACE = ["borough_name", "neighborhood_name", "building_class_category_description"]


def all_pairs(rows):
    market = [r for r in rows if r.is_valid_market_sale == 1 and r.sale_date and all(r[c] is not None for c in PLACE)]
    places = {}
    for r in market:
        places.setdefault(tuple(r[c] for c in PLACE), []).append(r)
    out = set()
    for r in market:
        ranked = []
        for o in places[tuple(r[c] for c in PLACE)]:
            days = (r.sale_date - o.sale_date).days
            if o.property_id != r.property_id and 1 <= days <= 365:
                areas = r.gross_square_feet, o.gross_square_feet
                difference = None if None in areas else abs(areas[0] - areas[1])
                ranked.append((difference is None, difference or 0, days, o.sale_id, o.sale_price, difference))
        for i, (_, _, days, other, price, difference) in enumerate(sorted(ranked)[:5]):
            out.add((r.sale_id, i + 1, other, price, days, difference))
    return out


def rows_of(df):
    got = [tuple(r[c] for c in COLUMNS) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_comparables_of_staged_sales(spark, small):
    assert rows_of(jobs.comparable_sales(spark, small)) == all_pairs(jobs.corrected_star(spark, small).staged.collect())


def test_comparables_in_a_hot_neighborhood(spark):
    """Made-up sales, nearly all in one place and many of one parcel, with few distinct areas and days."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        values = {
            "sale_id": f"f:{i}",
            "borough_name": "Queens",
            "neighborhood_name": rng.choice(["HOT"] * 20 + ["COLD", None]),
            "building_class_category_description": "CONDO",
            "property_id": "big" if rng.random() < 0.5 else f"p{rng.randrange(40)}",
            "gross_square_feet": rng.choice([None, Decimal(rng.randrange(8) * 100), Decimal(rng.randrange(10_000)) / 4]),
            "sale_price": Decimal(20_000 + i),
            "sale_date": None if i % 100 == 0 else dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(60) * rng.choice([1, 1, 15])),
            "is_valid_market_sale": int(i % 50 > 0),
        }
        rows.append(tuple(values.get(f.name) for f in STAGING_SCHEMA.fields))
    staged = spark.createDataFrame(rows, STAGING_SCHEMA)
    assert rows_of(comparable_sales(staged)) == all_pairs(staged.collect())
    assert comparable_sales(staged.limit(0)).count() == 0
