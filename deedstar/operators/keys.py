"""Dense, repeatable surrogate keys.

A global ``row_number()`` without a partition runs in a single task.  Instead
rows are range-partitioned on the ordering key, sorted within partitions and
checkpointed, so partition contents are fixed.  Each partition's row count is
a tiny table (one row per partition) whose running sum, broadcast, gives every
partition its offset; a row's key is its offset plus its position in the
partition.  Keys are 1..n in key order whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstar.session import reliable_checkpoint

_POSITION_BITS = 33


def dense_keys(
    df: DataFrame, order: list[Column], key_name: str, partitions: int | None = None, width: str | None = None
) -> DataFrame:
    """Add ``key_name`` numbering rows 1..n in ``order``; ties get distinct keys.

    With a column ``width``, every row takes that many numbers and gets the first of them.
    """
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions to a sensible size; merged partitions stay in key order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    fixed = reliable_checkpoint(ranged)
    # The id's upper bits are the partition index, the lower ones the row's
    # position within its partition; on checkpointed data both are stable.
    ids = F.monotonically_increasing_id()
    located = fixed.withColumn("_kid", ids)
    located = located.withColumn("_kpart", F.shiftright("_kid", _POSITION_BITS)).withColumn(
        "_kpos", F.col("_kid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    if width:
        before = Window.partitionBy("_kpart").orderBy("_kpos").rowsBetween(Window.unboundedPreceding, -1)
        counts = located.groupBy("_kpart").agg(F.sum(width).alias("_kn"))
        located = located.withColumn("_kpos", F.coalesce(F.sum(width).over(before), F.lit(0)))
    else:
        counts = located.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    # One row per partition: a single-task window over it is bounded by the
    # partition count, not by the data.
    offsets = counts.select(
        "_kpart",
        F.coalesce(
            F.sum("_kn").over(Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_koff"),
    )
    keyed = located.join(F.broadcast(offsets), "_kpart").withColumn(
        key_name, (F.col("_koff") + F.col("_kpos") + F.lit(1)).cast("long")
    )
    return keyed.drop("_kid", "_kpart", "_kpos", "_koff")
