"""The whole yearly chain: landed workbooks, addresses still unanswered, and the star.

Every stage is noted in a run record.  A run that stops, in whatever stage, is
started again with the same folder and goes on from its last finished stage; its
result is that of an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedstar.operators.enrich import address_enrich, retry_pending_requests
from deedstar.operators.staging import ORIGINAL, typed_sales
from deedstar.plans.run_record import RunRecord
from deedstar.plans.warehouse import StoredStar, star_build
from deedstar.schemas import SALE_ROWS_SCHEMA
from deedstar.sources.csv_files import csv_sink
from deedstar.sources.saved_output import append_saved, read_saved
from deedstar.sources.workbooks import workbook_rows


def landing_to_mart(files: DataFrame, raw: DataFrame, replies: DataFrame, saved: str, folder: str) -> StoredStar:
    """Build the star over ``raw`` and the landed workbooks ``files``; ``folder`` keeps the run and its star.

    Addresses of parcels without an answer in the saved output ``saved``, or
    with request errors only, are answered from ``replies`` and appended to it.
    A parcel without any label keeps its sales.  A star that fails its audit
    stops the run.
    """
    spark = raw.sparkSession
    run = RunRecord(spark, folder)
    columns = SALE_ROWS_SCHEMA.fieldNames()
    landed = run.table("workbook_lines", lambda: workbook_rows(files, whole_path=True))
    lines = raw.select(*columns).unionByName(landed.select(*columns))

    requests = run.table(
        "address_requests", lambda: typed_sales(lines, ORIGINAL).select("property_id", "property_address").distinct()
    )
    run.step("request_export", lambda: csv_sink(requests, f"{run.folder}/address_requests_csv"))
    answers = run.table(
        "answers", lambda: address_enrich(retry_pending_requests(requests, read_saved(spark, saved)), replies)
    )
    run.step("saved_answers", lambda: append_saved(answers, saved, part=f"run-{run.folder.rsplit('/', 1)[-1]}"))
    run.step("star", lambda: star_build(lines, read_saved(spark, saved), f"{run.folder}/star").collect())
    return StoredStar(spark, f"{run.folder}/star")
