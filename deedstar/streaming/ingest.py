"""Streaming ingestion of raw sale lines into staging.

Landed raw rows are read as a stream of Parquet files with a fixed schema, in
landing order.  A line is identified by its sale_id.  Staging keeps every
line's latest load, so a line that is delivered again with another price is
revised.  Progress lives in the checkpoint folder and every micro-batch
replaces only its own output, so a restarted query neither loses nor repeats
rows.  No watermark is set: a sale that lands years after its month still
counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedstar.operators.staging import CORRECTED, latest_lines, line_order, sale_id, stage_sales
from deedstar.schemas import SALE_ROWS_SCHEMA

def raw_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SALE_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _line_writer(target: str, stage: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Writes one row per line of a micro-batch, with the place of that copy among all copies of the line.

    Lines that ``stage`` drops are written without content, because they may
    revise a staged one.  A replayed batch overwrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = latest_lines(batch.withColumn("sale_id", sale_id())).withColumn("_order", line_order())
        staged = stage(lines.drop("sale_id", "_order"))
        content = staged.select("sale_id", F.struct(*staged.columns).alias("staged"))
        placed = lines.select("sale_id", "_order").join(content, "sale_id", "left")
        placed.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    return write


def _run(spark: SparkSession, landing: str, checkpoint: str, files_per_trigger: int,
         write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    stream = raw_stream(spark, landing, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return stream.foreachBatch(write).trigger(availableNow=True).start()


def start_raw_ingest(
    spark: SparkSession, landing: str, results: DataFrame, target: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Start ingesting ``landing`` into the staging table at ``target`` until caught up."""
    write = _line_writer(target, lambda lines: stage_sales(lines, results, CORRECTED, collapse_reloads=False))
    return _run(spark, landing, checkpoint, files_per_trigger, write)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The staging table written by ``start_raw_ingest``: the first copy of every line, if it is staged."""
    rows = spark.read.parquet(target)
    # Moved before they are grouped, because grouping within the files would sort each of them whole.
    first = rows.repartition("sale_id").groupBy("sale_id").agg(F.min_by(F.struct("staged"), F.col("_order")).alias("_first"))
    return first.where(F.col("_first.staged").isNotNull()).select("_first.staged.*")
