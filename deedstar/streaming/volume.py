"""Live monthly sales volumes, and a log of how every landing date changed them.

Raw lines land again when they are corrected, so a month's figures cannot just
be added up.  The stream keeps the current copy of every line as keyed state.
A copy that replaces another one subtracts the old price from its old month and
adds the new price to the new month.  A micro-batch therefore only touches the
lines that it brings, however many were seen before.

State is kept per block of neighboring lines of a file, because whole extracts
land at once; it is split by line number, so a large file spreads over tasks.
Use the RocksDB state store for large tables (see ``RECOMMENDED_CONF``).

What follows the state is small: one row per month and landing date.  Every
micro-batch writes three folders named after its number, and replaces them if it
runs again after a stop:

- ``changes``: differences found in the micro-batch.
- ``log``: the new figures of landing dates that are complete.
- ``figures``: the figures before the landing date that is still open, and that
  date's differences so far.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from deedstar.functions.dates import in_calendar, parse_sale_date
from deedstar.functions.numbers import market_flag, parse_number
from deedstar.operators.staging import copy_rank, positive_price
from deedstar.schemas import MONEY, MONEY_TOTAL
from deedstar.streaming.ingest import raw_stream

LINES_PER_BLOCK = 250
MICROS_PER_DAY = 86_400_000_000

_CHANGE = "landed_day int, month int, sales long, total_value string"
_STATE = "lines string"


def _market_values(rows: DataFrame) -> DataFrame:
    """Per raw row what it adds to the volumes: ``month`` (months since year 0) and ``price``, NULL if it adds nothing."""
    price = parse_number(F.col("sale_price"))
    date = F.when(positive_price(), parse_sale_date(F.col("sale_date")))
    counts = (market_flag(price) == 1) & in_calendar(date)
    return rows.select(
        "source_file",
        F.floor(F.col("source_row") / LINES_PER_BLOCK).alias("block"),
        "source_row",
        F.unix_micros("loaded_at").alias("loaded"),
        copy_rank().alias("rank"),
        F.when(counts, F.year(date) * 12 + F.month(date) - 1).cast("string").alias("month"),
        F.when(counts, price.cast(MONEY)).cast("string").alias("price"),
    )


def _follow_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Replace the copies of a block's lines, and return the differences per landing day and month."""
    lines = json.loads(state.get[0]) if state.exists else {}
    changes: dict[tuple[int, str], list] = defaultdict(lambda: [0, Decimal(0)])
    columns = ["loaded", "rank", "source_row", "month", "price"]
    # Earlier loads first; within a load the copy that staging uses comes first.
    for loaded, rank, row, *value in sorted(r for b in batches for r in zip(*(b[c].tolist() for c in columns))):
        old = lines.get(str(row))
        if old and (loaded < old[0] or (loaded == old[0] and rank >= old[1])):
            continue
        lines[str(row)] = [loaded, rank, *value]
        for sign, (month, price) in ((-1, old[2:] if old else (None, None)), (1, value)):
            if month is not None:
                change = changes[loaded // MICROS_PER_DAY, month]
                change[0] += sign
                change[1] += sign * Decimal(price)
    state.update((json.dumps(lines),))
    rows = [(day, int(month), sales, str(value)) for (day, month), (sales, value) in changes.items() if sales or value]
    yield pd.DataFrame(rows, columns=["landed_day", "month", "sales", "total_value"])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("landed_on", "month").agg(
        F.sum("sales").alias("sales"), F.sum("total_value").cast(MONEY_TOTAL).alias("total_value")
    )


def one_file(rows: DataFrame) -> DataFrame:
    """A few summed rows in one partition.

    They are summed by tasks of their own first.  ``coalesce`` would have one task sum
    all partitions, and it would hold the memory of every one until its end.
    """
    return rows.repartition(1)


def _new_figures(rows: DataFrame) -> DataFrame:
    """The figures after every landing date that changed a month; rows without a date hold what was before."""
    upto = Window.partitionBy("month").orderBy(F.col("landed_on").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    changed = F.col("landed_on").isNotNull() & ((F.col("sales") != 0) | (F.col("total_value") != 0))
    running = _summed(rows).select(
        "landed_on", "month", changed.alias("changed"), *[F.sum(c).over(upto).alias(c) for c in ("sales", "total_value")]
    )
    return running.where("changed").select("landed_on", *_year_and_month(), "sales", F.col("total_value").cast(MONEY_TOTAL).alias("total_value"))


def _year_and_month() -> list:
    return [F.floor(F.col("month") / 12).cast("int").alias("year_num"), (F.col("month") % 12 + 1).cast("int").alias("month_num")]


def start_monthly_volume(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Follow the raw rows landing in ``landing`` until caught up; results are read with the two functions below.

    Rows must land in the order of ``loaded_at``.  A copy that lands later than
    it should never replaces a newer one; a line that does so for the first time
    counts from the landing date that is open by then.
    """
    target = target.rstrip("/")

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        landed = changes.select(
            F.date_from_unix_date("landed_day").alias("landed_on"), "month", "sales", F.col("total_value").cast(MONEY_TOTAL)
            .alias("total_value"),
        )
        # The state is computed by this one write.  At most one row per landing date and month is left.
        found = f"{target}/changes/batch={batch_id}"
        one_file(_summed(landed)).write.mode("overwrite").parquet(found)
        rows = session.read.parquet(found)
        if batch_id:
            before = session.read.parquet(f"{target}/figures/batch={batch_id - 1}")
            open_on = F.lit(before.agg(F.max("landed_on")).first()[0]).cast("date")
            rows = before.unionByName(rows.withColumn("landed_on", F.greatest("landed_on", open_on)))
        newest = F.lit(rows.agg(F.max("landed_on")).first()[0]).cast("date")
        complete = _new_figures(rows).where(F.col("landed_on") < newest)
        one_file(complete).write.mode("overwrite").parquet(f"{target}/log/batch={batch_id}")
        still_open = F.when(F.col("landed_on") == newest, F.col("landed_on"))
        figures = _summed(rows.withColumn("landed_on", still_open))
        one_file(figures).write.mode("overwrite").parquet(f"{target}/figures/batch={batch_id}")

    differences = _market_values(raw_stream(spark, landing, files_per_trigger)).groupBy("source_file", "block").applyInPandasWithState(
        _follow_lines, _CHANGE, _STATE, "update", "NoTimeout"
    )
    writer = differences.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write_batch).trigger(availableNow=True).start()


def _newest_figures(spark: SparkSession, target: str) -> DataFrame:
    figures = spark.read.parquet(f"{target.rstrip('/')}/figures")
    newest = figures.select(F.max("batch")).first()[0]
    return figures.where(F.col("batch") == F.lit(newest)).drop("batch")


def read_latest_months(spark: SparkSession, target: str) -> DataFrame:
    """The current number and value of market sales of every month that has one."""
    months = _newest_figures(spark, target).groupBy("month").agg(
        F.sum("sales").alias("sales"), F.sum("total_value").cast(MONEY_TOTAL).alias("total_value")
    )
    return months.where(F.col("sales") > 0).select(*_year_and_month(), "sales", "total_value")


def read_volume_changes(spark: SparkSession, target: str) -> DataFrame:
    """One row per landing date and month whose figures it changed, with the new figures.

    The last landing date is included as far as it has been read.
    """
    log = spark.read.parquet(f"{target.rstrip('/')}/log").drop("batch")
    return log.unionByName(_new_figures(_newest_figures(spark, target)))
