"""Ordered per-key computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
parcel holding a large share of all sales would then be sorted by a single
core.  Here rows are first windowed within (key, segment) groups, where a
segment is a sort-order prefix such as the sale date, and the groups are
stitched together through a small per-group table: one row per segment, so
a hot key contributes only its number of distinct segments.  With the sale
date as the segment that number is bounded by the calendar (a parcel has at
most one segment per day, about 11,000 over thirty years), not by the
volume of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_values(a: Column, b: Column, fields: list[str]) -> Column:
    """Field-wise null-safe equality of two structs with the given fields."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & a.getField(f).eqNullSafe(b.getField(f))
    return cond


def lag_across_segments(
    df: DataFrame,
    keys: list[str],
    segments: list[str],
    in_segment_order: list[Column],
    values: list[str],
    prefix: str = "prev_",
    descending: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` holding the previous row's ``v`` within ``keys``.

    Rows are ordered by ``segments`` (non-null columns, ascending, or
    descending when ``descending``), then by ``in_segment_order``.  The first
    row of a key gets NULLs.  With ``descending`` the result is the next row
    in ascending order.
    """
    seg_cols = [F.col(s).desc() if descending else F.col(s).asc() for s in segments]
    in_seg = Window.partitionBy(*keys, *segments).orderBy(*in_segment_order)
    vals = F.struct(*[F.col(v) for v in values])
    rows = df.withColumn("_seg_rn", F.row_number().over(in_seg)).withColumn("_seg_prev", F.lag(vals).over(in_seg))
    groups = rows.groupBy(*keys, *segments).agg(F.max_by(vals, F.col("_seg_rn")).alias("_seg_last"))
    across = Window.partitionBy(*keys).orderBy(*seg_cols)
    groups = groups.select(*keys, *segments, F.lag("_seg_last").over(across).alias("_seg_before"))
    joined = rows.join(groups, [*keys, *segments])
    prev = F.when(F.col("_seg_rn") == 1, F.col("_seg_before")).otherwise(F.col("_seg_prev"))
    out = joined.withColumn("_seg_p", prev)
    for v in values:
        out = out.withColumn(prefix + v, F.col("_seg_p").getField(v))
    return out.drop("_seg_rn", "_seg_prev", "_seg_before", "_seg_p")
