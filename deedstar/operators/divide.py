"""Setting rows with certain keys apart without moving the others.

A join of a large table with millions of keys would shuffle the whole table.
Here every task gets the keys as 8-byte hashes and divides its rows itself.  A
row may share a hash with a key by chance, so the rows set apart still need an
exact join or window; the others are certain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.session import written_copy

# So many hashes take about 250 MB in every executor.
MOST_KEYS = 5_000_000


def divided(rows: DataFrame, key: str, numbers: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows whose ``xxhash64(key)`` is among ``numbers`` (distinct, one column ``number``), and all others.

    With more than ``MOST_KEYS`` numbers nothing is divided: all rows come first, and the others are None.
    """
    numbers = written_copy(numbers, "numbers")
    if numbers.count() > MOST_KEYS:
        return rows, None
    told, number = F.broadcast(numbers), F.xxhash64(key) == F.col("number")
    return rows.join(told, number, "left_semi"), rows.join(told, number, "left_anti")


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in ``keys``: an anti-join that moves only rows that may match."""
    some, others = divided(rows, key, keys.select(F.xxhash64(key).alias("number")).distinct())
    left = some.join(keys, key, "left_anti").select(*rows.columns)
    return left if others is None else others.unionByName(left)


def with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``keys``: a semi-join that moves only rows that may match."""
    some, _ = divided(rows, key, keys.select(F.xxhash64(key).alias("number")).distinct())
    return some.join(keys, key, "left_semi").select(*rows.columns)
