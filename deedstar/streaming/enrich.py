"""Streaming address enrichment: requests arrive continuously, results are appended.

The parcels answered before the stream began are noted once, beside the
stream's checkpoint.  Each micro-batch skips their requests, resolves every
distinct address text once and appends a row for each other request, so the
saved output ends up as a batch run over the same requests leaves it.  A
micro-batch never reads what earlier ones saved.  One that is stopped between
its append and its checkpoint runs again and replaces its own rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedstar.operators.enrich import address_enrich, pending_requests
from deedstar.sources.saved_output import append_saved, read_saved

REQUEST_SCHEMA = "property_id string, property_address string, neighborhood_name string, zip_code string"


def start_address_enrich(
    spark: SparkSession,
    landing: str,
    replies: DataFrame,
    saved: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Enrich requests landing in ``landing`` into the saved output folder ``saved``."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    noted = f"{checkpoint.rstrip('/')}-answered"
    read_saved(spark, saved).select("property_id").distinct().write.mode("ignore").parquet(noted)
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        todo = pending_requests(batch, batch.sparkSession.read.parquet(noted))
        append_saved(address_enrich(todo, replies), saved, part=f"{stream}-{batch_id}")

    return (
        requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
