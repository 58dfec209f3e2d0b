"""The comparables of every market sale: recent sales nearby of the same kind and a similar size.

All sales of one area and one day in a market (borough, neighborhood, building
category) have the same comparables, except that a sale never takes one of its own
parcel.  So the search runs once for every such point, not once a sale, and returns
twice as many as needed with at most half of them from one parcel: whatever parcel
a sale belongs to, enough remain.  Points are capped in the same way before they are
compared, so a market with a large share of all sales is no larger than its calendar
times its distinct areas.  It is also cut into periods of a year; each is searched
with the one before it, in order of date, with the sales of the last 365 days at hand
by area.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARABLES = 5
WINDOW_DAYS = 365
MARKET = ["borough_name", "neighborhood_name", "building_class_category_description"]

_POINT_SCHEMA = ", ".join(f"{c} string" for c in MARKET) + ", sale_date date, area decimal(20,2)"
_FOUND_SCHEMA = "array<struct<sale_id: string, property_id: string, sale_price: decimal(20,2), sale_date: date, area: decimal(20,2)>>"


class RecentSales:
    """Sales of the last ``WINDOW_DAYS`` days by area; entries are (-day, sale_id, parcel, row, area)."""

    def __init__(self) -> None:
        self.by_area: dict = defaultdict(deque)
        self.areas: list = []
        self.latest: deque = deque()

    def add_day(self, entries: list[tuple]) -> None:
        """Add a day's sales, later than all known ones."""
        for entry in sorted(entries, reverse=True):
            area = entry[4]
            if area is not None and not self.by_area[area]:
                insort(self.areas, area)
            self.by_area[area].appendleft(entry)
            self.latest.appendleft(entry)

    def forget_before(self, day: int) -> None:
        while self.latest and -self.latest[-1][0] < day:
            area = self.latest.pop()[4]
            self.by_area[area].pop()
            if area is not None and not self.by_area[area]:
                del self.areas[bisect_left(self.areas, area)]

    def _by_distance(self, area) -> Iterator[tuple]:
        """All sales, nearest area first, then latest date, then sale_id; unknown areas last."""
        high = bisect_left(self.areas, area)
        low = high - 1
        while low >= 0 or high < len(self.areas):
            below = area - self.areas[low] if low >= 0 else None
            above = self.areas[high] - area if high < len(self.areas) else None
            runs = []
            if above is None or (below is not None and below <= above):
                runs.append(self.by_area[self.areas[low]])
                low -= 1
            if below is None or (above is not None and above <= below):
                runs.append(self.by_area[self.areas[high]])
                high += 1
            yield from heapq.merge(*runs) if len(runs) > 1 else runs[0]
        yield from self.by_area[None]

    def nearest(self, area, count: int) -> list[tuple]:
        """The best ``2 * count`` sales for an area, at most ``count`` of one parcel."""
        found, parcels = [], Counter()
        for entry in self.latest if area is None else self._by_distance(area):
            if parcels[entry[2]] < count:
                parcels[entry[2]] += 1
                found.append(entry)
                if len(found) == 2 * count:
                    break
        return found


def _search_period(table: pa.Table) -> pa.Table:
    """For every point that is ``asked`` in a period of a market, the sales that its own can choose from."""
    columns = {name: table[name].to_pylist() for name in ("day", "sale_id", "property_id", "area", "asked")}
    rows = sorted(zip(columns["day"], columns["sale_id"], columns["property_id"], range(len(table)), columns["area"]))
    recent, asked, chosen, at = RecentSales(), [], [], 0
    while at < len(rows):
        day, today = rows[at][0], []
        while at < len(rows) and rows[at][0] == day:
            today.append((-day, *rows[at][1:]))
            at += 1
        recent.forget_before(day - WINDOW_DAYS)
        points = {entry[4]: entry[3] for entry in today if columns["asked"][entry[3]]}
        for area, row in points.items():
            asked.append(row)
            chosen.append([entry[3] for entry in recent.nearest(area, COMPARABLES)])
        recent.add_day(today)
    offsets = pa.array(accumulate(map(len, chosen), initial=0), pa.int32())
    picked = table.take(pa.array(list(chain.from_iterable(chosen)), pa.int64())).combine_chunks()
    names = ["sale_id", "property_id", "sale_price", "sale_date", "area"]
    values = pa.StructArray.from_arrays([_whole(picked[name]) for name in names], names)
    points = table.take(pa.array(asked, pa.int64())).select([*MARKET, "sale_date", "area"])
    return points.append_column("found", pa.ListArray.from_arrays(offsets, values))


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def comparable_sales(staged: DataFrame) -> DataFrame:
    """Up to five comparables of every dated market sale, ``position`` 1 being the best.

    A comparable belongs to another parcel, shares borough, neighborhood and
    building category (unknown values match nothing) and was sold 1 to 365 days
    earlier.  Smaller differences in gross area come first, unknown ones last; then
    later sales; then smaller ``sale_id``.
    """
    market = staged.where("is_valid_market_sale = 1").dropna(subset=["sale_date", *MARKET])
    sales = market.select(
        "sale_id", "property_id", "sale_price", "sale_date", *MARKET, F.col("gross_square_feet").alias("area")
    )
    point = [*MARKET, "sale_date", "area"]
    in_parcel = Window.partitionBy(*point, "property_id").orderBy("sale_id")
    capped = sales.withColumn("_n", F.row_number().over(in_parcel)).where(F.col("_n") <= COMPARABLES)
    capped = capped.withColumn("_n", F.row_number().over(Window.partitionBy(*point).orderBy("sale_id")))
    capped = capped.where(F.col("_n") <= 2 * COMPARABLES).drop("_n")

    day = F.unix_date("sale_date")
    period = F.floor(day / F.lit(WINDOW_DAYS)).cast("int")
    periods = F.array(F.struct(period.alias("period"), F.lit(True).alias("asked")),
                      F.struct((period + 1).alias("period"), F.lit(False).alias("asked")))
    rows = capped.withColumn("day", day).withColumn("_in", F.explode(periods)).select("*", "_in.*").drop("_in")
    found = rows.groupBy(*MARKET, "period").applyInArrow(_search_period, f"{_POINT_SCHEMA}, found {_FOUND_SCHEMA}")
    found = found.select(*[F.col(c).alias(f"_{c}") for c in point], "found")
    same = F.lit(True)
    for c in point:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = sales.join(found, same).drop(*[f"_{c}" for c in point])
    others = F.slice(F.filter("found", lambda s: s["property_id"] != F.col("property_id")), 1, COMPARABLES)
    placed = joined.select("sale_id", "sale_date", "area", F.posexplode(others).alias("_at", "other"))
    return placed.select(
        "sale_id",
        (F.col("_at") + 1).alias("position"),
        F.col("other.sale_id").alias("comparable_sale_id"),
        F.col("other.sale_price").alias("comparable_price"),
        F.date_diff("sale_date", "other.sale_date").alias("days_before"),
        F.abs(F.col("area") - F.col("other.area")).cast("decimal(20,2)").alias("area_difference"),
    )
