"""Resumable address enrichment over a saved output folder."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.operators.enrich import address_enrich, pending_requests, retry_pending_requests
from deedstar.session import reliable_checkpoint, work_path
from deedstar.sources.saved_output import append_in_batches, append_saved, read_saved

log = logging.getLogger(__name__)


class ResumeReport(NamedTuple):
    saved_parcels: int
    pending_parcels: int
    pending_rows: int
    batches: int


def resume_enrichment(
    spark: SparkSession,
    requests: DataFrame,
    replies: DataFrame,
    saved: str,
    retry_errors: bool = False,
    batch_rows: int = 500,
) -> ResumeReport:
    """Enrich the requests not yet answered in ``saved`` and append them in batches.

    A missing or empty ``saved`` folder counts as no rows.  With
    ``retry_errors`` a parcel whose saved rows are all request errors is
    processed again; its earlier rows stay.  Rerunning after completion
    appends nothing; rerunning after a stop continues with the unsaved
    parcels.
    """
    done = read_saved(spark, saved)
    todo = retry_pending_requests(requests, done) if retry_errors else pending_requests(requests, done)
    results = reliable_checkpoint(address_enrich(todo, replies))
    counts = results.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("property_id").alias("parcels")).first()
    saved_parcels = done.select("property_id").distinct().count()
    batches = append_in_batches(results, saved, work_path(spark, "enrichment-batches"), batch_rows)
    report = ResumeReport(saved_parcels, counts["parcels"], counts["rows"], batches)
    log.info("enrichment resumed: %s", report)
    return report


def seed_saved_output(results: DataFrame, saved: str) -> None:
    """Start a saved output folder from existing result rows."""
    append_saved(results, saved)
