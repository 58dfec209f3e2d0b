"""Quarterly repeat-sales price index per borough.

Consecutive market sales of one parcel in different quarters form pairs.  Per
borough the quarter effects b minimize the sum over pairs of
(ln(p2/p1) - b[q2] + b[q1])^2 with b = 0 in the borough's first quarter.  The
pairs are reduced by Spark to the normal equations (X'X and X'y summed per
borough and quarter pair), whose size is bounded by quarters squared; only
that small system is solved per borough, in pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.operators.analytics import consecutive_market_sales

_OUT = "borough_name string, year_num int, quarter_num int, index double, pairs long"


def _quarter(d):
    return F.year(d) * F.lit(4) + F.quarter(d) - F.lit(1)


def repeat_sale_pairs(staged: DataFrame) -> DataFrame:
    """Pairs of consecutive market sales of a parcel in different quarters, with log price ratio."""
    lagged = consecutive_market_sales(staged, extra=["borough_name"]).where(
        F.col("prev_sale_id").isNotNull() & (F.col("prev_sale_price") > 0) & (F.col("sale_price") > 0)
    )
    pairs = lagged.select(
        "borough_name",
        _quarter(F.col("prev_sale_date")).alias("q1"),
        _quarter(F.col("sale_date")).alias("q2"),
        F.log(F.col("sale_price").cast("double") / F.col("prev_sale_price").cast("double")).alias("y"),
    )
    return pairs.where(F.col("q1") != F.col("q2"))


def _solve(pdf):
    import numpy as np
    import pandas as pd

    borough = pdf["borough_name"].iloc[0]
    xtx = pdf[pdf["kind"] == "xtx"]
    xty = pdf[pdf["kind"] == "xty"]
    touch = pdf[pdf["kind"] == "pairs"]
    quarters = sorted(set(touch["i"]))
    if not quarters:
        return pd.DataFrame(columns=["borough_name", "year_num", "quarter_num", "index", "pairs"])
    base = quarters[0]
    # Quarters reachable from the base quarter through pairs.
    links: dict[int, set] = {}
    for i, j, v in zip(xtx["i"], xtx["j"], xtx["v"]):
        if i != j and v != 0:
            links.setdefault(i, set()).add(j)
    seen, stack = {base}, [base]
    while stack:
        q = stack.pop()
        for nxt in links.get(q, ()):
            if nxt not in seen:
                seen.add(nxt)
                stack.append(nxt)
    kept = sorted(seen)
    free = [q for q in kept if q != base]
    pos = {q: n for n, q in enumerate(free)}
    b = {base: 0.0}
    if free:
        a = np.zeros((len(free), len(free)))
        rhs = np.zeros(len(free))
        for i, j, v in zip(xtx["i"], xtx["j"], xtx["v"]):
            if i in pos and j in pos:
                a[pos[i], pos[j]] += v
        for i, v in zip(xty["i"], xty["v"]):
            if i in pos:
                rhs[pos[i]] += v
        sol = np.linalg.lstsq(a, rhs, rcond=None)[0]
        b.update({q: float(sol[pos[q]]) for q in free})
    counts = dict(zip(touch["i"], touch["v"]))
    return pd.DataFrame(
        {
            "borough_name": [borough] * len(kept),
            "year_num": [q // 4 for q in kept],
            "quarter_num": [q % 4 + 1 for q in kept],
            "index": [100.0 * float(np.exp(b[q])) for q in kept],
            "pairs": [int(counts[q]) for q in kept],
        }
    )


def repeat_sales_index(staged: DataFrame) -> DataFrame:
    pairs = repeat_sale_pairs(staged)
    y = F.col("y")
    one = F.lit(1.0)
    entries = pairs.select(
        "borough_name",
        F.explode(
            F.array(
                F.struct(F.lit("xtx").alias("kind"), F.col("q2").alias("i"), F.col("q2").alias("j"), one.alias("v")),
                F.struct(F.lit("xtx").alias("kind"), F.col("q1").alias("i"), F.col("q1").alias("j"), one.alias("v")),
                F.struct(F.lit("xtx").alias("kind"), F.col("q1").alias("i"), F.col("q2").alias("j"), (-one).alias("v")),
                F.struct(F.lit("xtx").alias("kind"), F.col("q2").alias("i"), F.col("q1").alias("j"), (-one).alias("v")),
                F.struct(F.lit("xty").alias("kind"), F.col("q2").alias("i"), F.lit(0).alias("j"), y.alias("v")),
                F.struct(F.lit("xty").alias("kind"), F.col("q1").alias("i"), F.lit(0).alias("j"), (-y).alias("v")),
                F.struct(F.lit("pairs").alias("kind"), F.col("q1").alias("i"), F.lit(0).alias("j"), one.alias("v")),
                F.struct(F.lit("pairs").alias("kind"), F.col("q2").alias("i"), F.lit(0).alias("j"), one.alias("v")),
            )
        ).alias("e"),
    ).select("borough_name", "e.*")
    system = entries.groupBy("borough_name", "kind", "i", "j").agg(F.sum("v").alias("v"))
    return system.groupBy("borough_name").applyInPandas(_solve, _OUT)
