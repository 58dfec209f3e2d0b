"""One-pass heavy hitters with mergeable Misra-Gries summaries.

Each partition folds its rows into a summary of at most ``k`` counters; the
summaries, a bounded number of rows per partition, are merged by summing
counters.  Every count is under-estimated by at most n / (k + 1), so with
k = 2000 the error is below 0.05% of all rows, whatever the skew.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstar.functions.numbers import try_parse_number
from deedstar.session import reliable_checkpoint

SUMMARY_SIZE = 2000


def _rounded_int(c: Column) -> Column:
    return F.round(try_parse_number(c), 0).try_cast("int")


def _fold(k: int):
    def fold(batches: Iterator) -> Iterator:
        import pandas as pd

        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            batch = pdf["key"].dropna().value_counts()
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"key": [None], "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return fold


def heavy_hitters(keys: DataFrame, share: float = 0.01, k: int = SUMMARY_SIZE) -> DataFrame:
    """Keys (column ``key``, NULL for rows without one) holding at least ``share`` of all rows.

    Returns ``key``, ``estimated_rows``.  A key is reported when its estimate
    plus the error bound reaches the share, so no key at the share is missed.
    """
    summaries = keys.select(F.col("key").cast("string")).mapInPandas(_fold(k), "key string, count long")
    merged = reliable_checkpoint(summaries.groupBy("key").agg(F.sum("count").alias("estimated_rows")))
    # Each partition reports its row count under a NULL key; their sum is the
    # total, a single number.
    n = merged.where(F.col("key").isNull()).first()
    total = int(n["estimated_rows"]) if n else 0
    threshold = share * total - total / (k + 1)
    return merged.where(F.col("key").isNotNull() & (F.col("estimated_rows") >= F.lit(threshold))).select(
        "key", "estimated_rows"
    )


def sales_heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Parcels (borough, block, lot read as rounded numbers) with at least ``share`` of raw rows."""
    parts = [_rounded_int(F.col(c)) for c in ("borough", "block", "lot")]
    key = F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), F.concat_ws(":", *parts))
    hits = heavy_hitters(raw.select(key.alias("key")), share)
    split = F.split(F.col("key"), ":")
    return hits.select(
        split.getItem(0).cast("int").alias("borough_code"),
        split.getItem(1).cast("int").alias("block_number"),
        split.getItem(2).cast("int").alias("lot_number"),
        "estimated_rows",
    )
