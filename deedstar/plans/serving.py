"""A serving copy of the sales that is brought up to date with changes only.

The copy has one row per sale, joined to its property version, stored in buckets of
``sale_id``.  Instead of replacing it after a load, the new star is compared with it
and only new, changed and withdrawn sales are sent; buckets without a change keep
their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.plans.snapshots import BUCKETS, Snapshot, key_bucket, read_files, write_buckets, write_manifest
from deedstar.plans.warehouse import StoredStar, write_table
from deedstar.schemas import DIM_PROPERTY_COLUMNS, FACT_COLUMNS

SALES_TABLE = "published_sales"
CHANGES_TABLE = "changes"
INSERT, UPDATE, DELETE = "insert", "update", "delete"

# Keys are assigned anew when a parcel's history changes, so they are not published.
SALE_COLUMNS = ["sale_id", *[c for c in DIM_PROPERTY_COLUMNS if c != "property_key"],
                *[c for c in FACT_COLUMNS if c not in ("sale_id", "sale_key", "property_key")]]


def published_sales(star: StoredStar) -> DataFrame:
    """Every sale of a star with the property version that it belongs to."""
    return star.fact.join(star.dim_property, "property_key").select(*SALE_COLUMNS)


def publish_sales(star: StoredStar, folder: str, buckets: int = BUCKETS) -> Snapshot:
    """Write a serving copy of a whole star."""
    files = {SALES_TABLE: write_buckets(published_sales(star), folder, SALES_TABLE, buckets, key="sale_id")}
    write_manifest(star.spark, folder, files, buckets)
    return Snapshot(star.spark, folder)


def sale_changes(copy: DataFrame, sales: DataFrame) -> DataFrame:
    """What turns ``copy`` into ``sales``, by ``sale_id``: a row per difference with its ``change`` and the new values.

    Values are compared exactly, and NULL equals NULL.  A withdrawn sale has
    the change ``delete`` and no values.
    """
    columns = [c for c in SALE_COLUMNS if c != "sale_id"]
    old = copy.select("sale_id", F.struct(*columns).alias("old"))
    both = sales.select("sale_id", F.struct(*columns).alias("new")).join(old, "sale_id", "full")
    same = F.lit(True)
    for column in columns:
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    change = (
        F.when(F.col("old").isNull(), F.lit(INSERT)).when(F.col("new").isNull(), F.lit(DELETE)).when(~same, F.lit(UPDATE))
    )
    return both.select("sale_id", change.alias("change"), "new.*").where(F.col("change").isNotNull())


def apply_changes(copy: Snapshot, changes: DataFrame, folder: str) -> Snapshot:
    """Write the next snapshot of a serving copy; only buckets with a change are read and written."""
    spark, files = copy.spark, copy.files[SALES_TABLE]
    touched = [row[0] for row in changes.select(key_bucket("sale_id", copy.buckets)).distinct().collect()]
    kept = read_files(spark, files, touched).join(changes.select("sale_id"), "sale_id", "left_anti")
    rows = kept.select(*SALE_COLUMNS).unionByName(changes.where(F.col("change") != DELETE).select(*SALE_COLUMNS))
    written = write_buckets(rows, folder, SALES_TABLE, copy.buckets, key="sale_id")
    untouched = {bucket: path for bucket, path in files.paths.items() if bucket not in touched}
    write_manifest(spark, folder, {SALES_TABLE: written._replace(paths=untouched | written.paths)}, copy.buckets)
    return Snapshot(spark, folder)


def publish_changes(star: StoredStar, copy: Snapshot, folder: str) -> tuple[DataFrame, Snapshot]:
    """Bring a serving copy up to date with a star: the changes, as written beside the new copy, and that copy.

    Stops with an error if the new copy still differs from the star.
    """
    sales = published_sales(star)
    changes = write_table(sale_changes(copy.table(SALES_TABLE), sales), folder, CHANGES_TABLE)
    updated = apply_changes(copy, changes, folder)
    if not sale_changes(updated.table(SALES_TABLE), sales).isEmpty():
        raise RuntimeError("the serving copy differs from the star after its changes were applied")
    return changes, updated
