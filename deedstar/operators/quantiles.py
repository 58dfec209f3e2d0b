"""Exact medians that never gather a whole group into one task.

``percentile`` / ``median`` aggregates buffer every value of a group, so a
borough holding a third of all sales would be held by one task.  Here a
mergeable quantile sketch (``percentile_approx``, combined map-side) first
brackets the middle ranks of each group.  One more pass counts, per group,
the values below the bracket and the count of each distinct value inside it.
Only those in-bracket counts, a few per group, are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: the bracket spans about 6 / ACCURACY of a group's rows.  A
# sketch holds a few times ACCURACY values, and those of all tasks meet in one.
ACCURACY = 1000
_MARGIN = 3.0 / ACCURACY


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group: ``out``, the middle value or the mean of the two middle ones (as double).

    NULL values are ignored; groups keep their NULL keys.  Every group with a
    non-NULL value gets a row.
    """
    vals = df.select(*groups, F.col(value).cast("decimal(38,10)").alias("_v")).where(F.col("_v").isNotNull())
    null_safe = [vals[g].eqNullSafe(F.col("_s_" + g)) for g in groups]
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - _MARGIN), min(1.0, 0.5 + _MARGIN)], ACCURACY).alias("_b"),
    )
    stats = stats.select(
        *[F.col(g).alias("_s_" + g) for g in groups],
        "_n",
        F.get(F.col("_b"), 0).alias("_lo"),
        F.get(F.col("_b"), 1).alias("_hi"),
    )
    tagged = vals.join(stats, _all(null_safe)).drop(*["_s_" + g for g in groups])
    below = tagged.groupBy(*groups).agg(
        F.first("_n").alias("_n"),
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
    )
    inside = (
        tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*groups, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = inside.join(below, _all([inside[g].eqNullSafe(below[g]) for g in groups]))
    ranked = ranked.select(*[inside[g] for g in groups], "_v", "_c", "_n", "_below")
    w = Window.partitionBy(*groups).orderBy("_v")
    ranked = ranked.withColumn("_upto", F.col("_below") + F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_from", F.col("_upto") - F.col("_c") + F.lit(1))
    # 1-based ranks of the two middle values (equal for an odd count).
    k1 = F.floor((F.col("_n") - F.lit(1)) / F.lit(2)) + F.lit(1)
    k2 = F.floor(F.col("_n") / F.lit(2)) + F.lit(1)
    picked = ranked.groupBy(*groups).agg(
        F.first("_n").alias("_n"),
        F.first("_below").alias("_below"),
        F.max("_upto").alias("_top"),
        F.max(F.when((F.col("_from") <= k1) & (F.col("_upto") >= k1), F.col("_v"))).alias("_m1"),
        F.max(F.when((F.col("_from") <= k2) & (F.col("_upto") >= k2), F.col("_v"))).alias("_m2"),
    )
    bracketed = (F.col("_m1").isNotNull()) & (F.col("_m2").isNotNull())
    value_out = F.when(
        bracketed, (F.col("_m1").cast("double") + F.col("_m2").cast("double")) / F.lit(2.0)
    ).otherwise(F.raise_error(F.lit("median bracket missed the middle ranks")).cast("double"))
    return picked.select(*groups, value_out.alias(out))


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
