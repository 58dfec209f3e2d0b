"""Analytic views over the corrected star and staging.

Market-sale views read fact rows that already carry the version's borough and
neighborhood and the calendar attributes (see ``Star.market_sales``).  Money
totals stay exact decimals; averages are the exact total divided by the count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstar.operators.quantiles import exact_median
from deedstar.operators.segments import lag_across_segments
from deedstar.schemas import MONEY_TOTAL

# Price bands of rolling medians: so many between a price and e times it.
BANDS_PER_E = 25


def total(c: str = "sale_price") -> Column:
    return F.sum(c).cast(MONEY_TOTAL)


def average(c: str = "sale_price") -> Column:
    return F.sum(c).cast("double") / F.count(F.lit(1))


def _positioned(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order``, numbered 1..k.

    ``limit`` after ``orderBy`` keeps a per-partition top-k, so only k rows per
    partition ever move; the numbering window sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def average_price_trend(market: DataFrame) -> DataFrame:
    return market.groupBy("year_num", "month_num", "borough_name").agg(
        F.count(F.lit(1)).alias("sales"), average().alias("avg_price")
    )


def neighborhood_price_trend(market: DataFrame) -> DataFrame:
    return market.groupBy("borough_name", "neighborhood_name", "year_num", "month_num").agg(
        F.count(F.lit(1)).alias("sales"), average().alias("avg_price")
    )


def monthly_volume(market: DataFrame) -> DataFrame:
    return market.groupBy("year_num", "month_num").agg(F.count(F.lit(1)).alias("sales"), total().alias("total_value"))


def hot_neighborhoods(market: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), k: int = 10, min_sales: int = 3) -> DataFrame:
    """Neighborhoods ranked by sales value of the last six months over the six before."""
    end = F.lit(as_of)
    mid = F.add_months(end, -6)
    start = F.add_months(end, -12)
    d = F.col("full_date")
    window_rows = market.where((d >= start) & (d < end))
    recent = d >= mid
    per = window_rows.groupBy("borough_name", "neighborhood_name").agg(
        F.sum(F.when(recent, F.col("sale_price"))).cast(MONEY_TOTAL).alias("recent_value"),
        F.sum(F.when(~recent, F.col("sale_price"))).cast(MONEY_TOTAL).alias("prior_value"),
        F.count_if(recent).alias("_recent_n"),
        F.count_if(~recent).alias("_prior_n"),
    )
    eligible = per.where((F.col("_recent_n") >= min_sales) & (F.col("_prior_n") >= min_sales)).withColumn(
        "growth", F.col("recent_value").cast("double") / F.col("prior_value").cast("double")
    )
    order = [F.col("growth").desc(), F.col("borough_name").asc_nulls_last(), F.col("neighborhood_name").asc_nulls_last()]
    return _positioned(eligible, order, k).select(
        F.col("position").cast("int"), "borough_name", "neighborhood_name", "recent_value", "prior_value", "growth"
    )


def undervalued_neighborhoods(market: DataFrame, ratio: float = 0.8, min_sales: int = 3) -> DataFrame:
    """Neighborhoods whose median price is below ``ratio`` times their borough's median."""
    keys = ["borough_name", "neighborhood_name"]
    hoods = exact_median(market, keys, "sale_price", "neighborhood_median")
    counts = market.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    # One row per borough: a handful of rows, safe to broadcast.
    boroughs = exact_median(market, ["borough_name"], "sale_price", "borough_median").withColumnRenamed(
        "borough_name", "_b"
    )
    joined = hoods.join(counts, _ns(hoods, counts, keys)).select(
        hoods["borough_name"], hoods["neighborhood_name"], "sales", "neighborhood_median"
    )
    joined = joined.join(F.broadcast(boroughs), joined["borough_name"].eqNullSafe(F.col("_b")))
    return joined.where(
        (F.col("sales") >= min_sales) & (F.col("neighborhood_median") < F.lit(ratio) * F.col("borough_median"))
    ).select(*keys, "sales", "neighborhood_median", "borough_median")


def _ns(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    cond = a[cols[0]].eqNullSafe(b[cols[0]])
    for c in cols[1:]:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def price_per_square_foot(staged: DataFrame) -> DataFrame:
    rows = staged.where(
        (F.col("is_valid_market_sale") == 1) & F.col("sale_date").isNotNull() & (F.col("gross_square_feet") > 0)
    )
    per = rows.groupBy("borough_name", "neighborhood_name", F.year("sale_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"),
        total("sale_price").alias("total_price"),
        total("gross_square_feet").alias("total_gross_square_feet"),
    )
    return per.withColumn(
        "price_per_sqft", F.col("total_price").cast("double") / F.col("total_gross_square_feet").cast("double")
    )


def year_over_year_borough(market: DataFrame) -> DataFrame:
    yearly = market.groupBy("borough_name", "year_num").agg(
        F.count(F.lit(1)).alias("sales"), average().alias("avg_price")
    )
    prev = yearly.select(F.col("borough_name").alias("_pb"), (F.col("year_num") + 1).alias("_py"), F.col("avg_price").alias("_pavg"))
    joined = yearly.join(
        prev, yearly["borough_name"].eqNullSafe(prev["_pb"]) & (yearly["year_num"] == prev["_py"]), "left"
    )
    return joined.select(
        "borough_name",
        "year_num",
        "sales",
        "avg_price",
        (F.col("avg_price") / F.col("_pavg") - F.lit(1.0)).alias("avg_price_change"),
    )


def weekday_sales(market: DataFrame) -> DataFrame:
    return market.groupBy("day_of_week_num").agg(
        F.first(F.trim(F.col("day_of_week_name"))).alias("day_name"),
        F.count(F.lit(1)).alias("sales"),
        average().alias("avg_price"),
    )


def quarterly_volume(market: DataFrame) -> DataFrame:
    """Sales per quarter and borough, plus an all-borough total per quarter, in one aggregation."""
    rolled = market.rollup("year_num", "quarter_num", "borough_name").agg(
        F.count(F.lit(1)).alias("sales"), total().alias("total_value"), F.grouping_id().alias("_gid")
    )
    return rolled.where(F.col("_gid") <= 1).select(
        "year_num", "quarter_num", "borough_name", (F.col("_gid") == 1).alias("is_total"), "sales", "total_value"
    )


def non_market_share(fact_rows: DataFrame) -> DataFrame:
    per = fact_rows.groupBy("borough_name", "year_num").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("is_valid_market_sale") == 0).alias("non_market")
    )
    return per.withColumn("non_market_share", F.col("non_market").cast("double") / F.col("sales").cast("double"))


def approx_distinct_properties(market: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct parcels per month from a HyperLogLog++ sketch merged map-side."""
    return market.groupBy("year_num", "month_num").agg(
        F.approx_count_distinct("property_id", rsd).cast("double").alias("est_parcels")
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_price_quantiles(market: DataFrame, accuracy: int = 10000) -> DataFrame:
    per = market.groupBy("borough_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(F.col("sale_price").cast("double"), QUANTILES, accuracy).alias("_q"),
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return per.select("borough_name", "sales", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def approx_neighborhood_median(market: DataFrame, accuracy: int = 10000) -> DataFrame:
    return market.groupBy("borough_name", "neighborhood_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(F.col("sale_price").cast("double"), 0.5, accuracy).alias("approx_median"),
    )


def market_staged(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("is_valid_market_sale") == 1)


def building_class_median_price(staged: DataFrame) -> DataFrame:
    rows = market_staged(staged)
    counts = rows.groupBy("building_class_specific").agg(F.count(F.lit(1)).alias("sales"))
    med = exact_median(rows, ["building_class_specific"], "sale_price", "median_price")
    return counts.join(med, _ns(counts, med, ["building_class_specific"])).select(
        counts["building_class_specific"], "sales", "median_price"
    )


def borough_category_cube(staged: DataFrame) -> DataFrame:
    """Sales and value per (borough, category code), per borough, and in total: one rollup."""
    rolled = market_staged(staged).rollup("borough_name", "building_class_category_code").agg(
        F.count(F.lit(1)).alias("sales"), total().alias("total_value"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "borough_name", "building_class_category_code", "sales", "total_value")


def rolling_price_median(market: DataFrame, months: int = 12) -> DataFrame:
    """Median price per neighborhood over each month with a sale and the months before it.

    Only months in which the neighborhood has a sale are kept.  Sales are
    counted once, by month and price.  Monthly counts of whole price bands, a
    bounded number, add up over every window and name the band that holds its
    median; only the prices of that band are then ranked, so the median is exact.
    """
    window = F.sequence(F.lit(0), F.lit(months - 1))
    prices = (
        market.where(F.col("sale_price").isNotNull())
        .groupBy(
            F.struct("borough_name", "neighborhood_name").alias("place"),
            (F.col("year_num") * 12 + F.col("month_num") - 1).alias("month"),
            F.floor(F.ln(F.greatest(F.col("sale_price").cast("double"), F.lit(1.0))) * BANDS_PER_E).alias("band"),
            "sale_price",
        )
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    bands = prices.groupBy("place", "month", "band").agg(F.sum("sales").alias("sales"))
    active = bands.select("place", F.col("month").alias("end")).distinct()
    summed = (
        bands.select("place", "band", "sales", F.explode(window).alias("ago"), (F.col("month") + F.col("ago")).alias("end"))
        .groupBy("place", "end", "band")
        .agg(F.sum("sales").alias("sales"))
        .join(active, ["place", "end"], "left_semi")
    )
    whole = Window.partitionBy("place", "end")
    below = F.sum("sales").over(whole.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)) - F.col("sales")
    # Ranks of the two middle sales, equal for an odd number.
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")

    def holds(rank: Column) -> Column:
        return (F.col("below") < rank) & (rank <= F.col("below") + F.col("sales"))

    middle = summed.withColumns({"total": F.sum("sales").over(whole), "below": below}).where(holds(lower) | holds(upper))
    wanted = middle.select(
        "place", "band", "end", "total", "below",
        F.explode(F.sequence(F.col("end") - (months - 1), F.col("end"))).alias("month"),
    )
    inside = (
        prices.join(wanted, ["place", "month", "band"])
        .groupBy("place", "end", "band", "sale_price")
        .agg(F.sum("sales").alias("sales"), F.first("total").alias("total"), F.first("below").alias("below"))
    )
    earlier = Window.partitionBy("place", "end", "band").orderBy("sale_price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("below", F.col("below") + F.sum("sales").over(earlier) - F.col("sales"))
    price = F.col("sale_price").cast("double")
    medians = ranked.groupBy("place", "end").agg(
        F.first("total").alias("sales"),
        ((F.max(F.when(holds(lower), price)) + F.max(F.when(holds(upper), price))) / 2).alias("median_price"),
    )
    return medians.select(
        "place.*",
        F.floor(F.col("end") / 12).cast("int").alias("year_num"),
        (F.col("end") % 12 + 1).cast("int").alias("month_num"),
        "sales",
        "median_price",
    )


def unit_sales_by_building(staged: DataFrame) -> DataFrame:
    rows = market_staged(staged).where(F.col("apartment_number").isNotNull())
    per = rows.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct(F.upper(F.col("apartment_number"))).alias("distinct_units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    med = exact_median(rows, ["property_id"], "sale_price", "median_price")
    return per.join(med, "property_id").select(
        "property_id", "sales", "distinct_units", "median_price", "first_sale", "last_sale"
    )


def untracked_attribute_drift(staged: DataFrame) -> DataFrame:
    per = staged.groupBy("property_id").agg(
        F.count_distinct("zip_code").alias("zip_codes"),
        F.count_distinct("neighborhood_name").alias("neighborhoods"),
        F.count(F.lit(1)).alias("sales"),
    )
    return per.where((F.col("zip_codes") > 1) | (F.col("neighborhoods") > 1))


def same_day_repeat_sales(staged: DataFrame) -> DataFrame:
    keys = ["property_id", "sale_date", "apartment_number", "sale_price"]
    per = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.min("sale_id").alias("first_sale_id"))
    return per.where(F.col("lines") >= 2)


def top_traded_properties(staged: DataFrame, k: int = 20) -> DataFrame:
    market = F.col("is_valid_market_sale") == 1
    per = staged.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(market).alias("market_sales"),
        F.coalesce(F.sum(F.when(market, F.col("sale_price"))), F.lit(0)).cast(MONEY_TOTAL).alias("market_value"),
    )
    order = [F.col("sales").desc(), F.col("property_id").asc()]
    return _positioned(per, order, k).select(
        F.col("position").cast("int"), "property_id", "sales", "market_sales", "market_value"
    )


def consecutive_market_sales(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Dated market sales with the parcel's previous one (``prev_`` columns; NULL for the first).

    Parcels are ordered by sale date, then sale_id, in (parcel, day) groups so a
    parcel with a huge share of sales is not sorted by one task.
    """
    extra = extra or []
    rows = market_staged(staged).where(F.col("sale_date").isNotNull()).select(
        "property_id", "sale_id", "sale_date", "sale_price", *extra
    )
    return lag_across_segments(
        rows, ["property_id"], ["sale_date"], [F.col("sale_id").asc()], ["sale_id", "sale_date", "sale_price"]
    )


def resale_intervals(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every repeat market sale of a parcel with the days since, and price ratio to, the previous one."""
    extra = extra or []
    lagged = consecutive_market_sales(staged, extra)
    return lagged.where(F.col("prev_sale_id").isNotNull()).select(
        "property_id",
        "sale_id",
        F.col("prev_sale_id").alias("previous_sale_id"),
        F.datediff("sale_date", "prev_sale_date").cast("int").alias("days_since_previous"),
        (F.col("sale_price").cast("double") / F.col("prev_sale_price").cast("double")).alias("price_ratio"),
        *extra,
    )


def quick_resales(staged: DataFrame, max_days: int = 365, min_ratio: float = 1.2) -> DataFrame:
    pairs = resale_intervals(staged, extra=["borough_name", "neighborhood_name"])
    return pairs.where(
        F.col("days_since_previous").between(1, max_days) & (F.col("price_ratio") >= F.lit(min_ratio))
    )


def address_standardization_report(staged: DataFrame) -> DataFrame:
    s = F.col("standardized_address")
    status = (
        F.when(s.isNull(), F.lit("no_label"))
        .when(s == F.col("property_address"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return staged.groupBy("borough_name", status.alias("status")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("property_id").alias("parcels")
    )


def borough_market_summary(fact_rows: DataFrame) -> DataFrame:
    """One row per borough for a dashboard landing page.

    Market sales and their exact median price, parcels with a market sale,
    and the share of recorded sales below the market threshold.
    """
    market = F.col("is_valid_market_sale") == 1
    per = fact_rows.groupBy("borough_name").agg(
        F.count_if(market).alias("market_sales"),
        F.count_distinct(F.when(market, F.col("property_id"))).alias("parcels"),
        (F.count_if(~market).cast("double") / F.count(F.lit(1)).cast("double")).alias("non_market_share"),
    )
    medians = exact_median(fact_rows.where(market), ["borough_name"], "sale_price", "median_price")
    # One row per borough on each side.
    return per.join(F.broadcast(medians), _ns(per, medians, ["borough_name"]), "left").select(
        per["borough_name"], "market_sales", "median_price", "parcels", "non_market_share"
    )
