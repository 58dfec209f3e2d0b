"""Writing, auditing and publishing the star as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.operators.audit import constraint_audit, require_clean
from deedstar.operators.lookup import address_lookup_corrected
from deedstar.operators.staging import CORRECTED, sale_id, stage_sales
from deedstar.plans.snapshots import BUCKETS, Files, Snapshot, read_files, write_buckets, write_manifest, write_part
from deedstar.plans.star import Star
from deedstar.schemas import DIM_DATE_COLUMNS, DIM_PROPERTY_COLUMNS, FACT_COLUMNS, PUBLISHED_FACT_COLUMNS
from deedstar.session import table_path

STAGING_TABLE = "stg_sales"
DIM_PROPERTY_TABLE = "dim_property"
DIM_DATE_TABLE = "dim_date"
FACT_TABLE = "fct_property_sales"
AUDIT_TABLE = "constraint_audit"
# When each raw line was last delivered, and the address label of each parcel, for later loads.
LINES_TABLE = "line_loads"
LABELS_TABLE = "address_labels"
MART_TABLES = [FACT_TABLE, DIM_PROPERTY_TABLE, DIM_DATE_TABLE]


def write_table(df: DataFrame, folder: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Replace the Parquet table ``name`` in ``folder`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    path = table_path(folder, name)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_table(df: DataFrame, database: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Store a result as a catalog table in ``database``, creating the namespace if needed."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def insert_into(df: DataFrame, table: str) -> None:
    """Insert ``df`` into an existing table, casting each column to the target's type by name."""
    target = df.sparkSession.table(table).schema
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(table)


def fact_for_storage(fact: DataFrame) -> DataFrame:
    """Fact columns plus the ``sale_year`` partition column, for year pruning."""
    return fact.select(*FACT_COLUMNS, (F.col("date_key") / F.lit(10000)).cast("int").alias("sale_year"))


class StoredStar(Snapshot):
    """A star written as Parquet tables, read through the manifest of its folder."""

    @property
    def staged(self) -> DataFrame:
        return self.table(STAGING_TABLE)

    @property
    def dim_property(self) -> DataFrame:
        return self.table(DIM_PROPERTY_TABLE).select(*DIM_PROPERTY_COLUMNS)

    @property
    def dim_date(self) -> DataFrame:
        return self.table(DIM_DATE_TABLE).select(*DIM_DATE_COLUMNS)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE).select(*FACT_COLUMNS)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def line_loads(raw: DataFrame) -> DataFrame:
    """When the latest copy of every raw line was delivered, lines without a valid price included."""
    return raw.groupBy(sale_id().alias("sale_id")).agg(F.max("loaded_at").alias("loaded_at"))


def write_mart(
    folder: str, dim_property: DataFrame, fact: DataFrame, buckets: int, stored_dim: DataFrame | None = None, stored_fact: DataFrame | None = None
) -> dict[str, Files]:
    """Write versions and facts by parcel, facts in date order so that readers can skip other years.

    Rows that stay as an earlier snapshot stored them are given apart.
    """
    facts = fact.select(*FACT_COLUMNS, "property_id")
    return {
        DIM_PROPERTY_TABLE: write_buckets(
            dim_property.select(*DIM_PROPERTY_COLUMNS), folder, DIM_PROPERTY_TABLE, buckets, stored=stored_dim
        ),
        FACT_TABLE: write_buckets(facts, folder, FACT_TABLE, buckets, ["date_key"], stored=stored_fact),
    }


def audited(spark: SparkSession, folder: str, files: dict[str, Files], written: dict[str, Files], buckets: int) -> StoredStar:
    """Complete a snapshot of ``files`` after auditing its newly ``written`` tables.

    The audit result is written beside them; a violation stops here, before
    the snapshot can be read or published.
    """
    dim, dates, fact = (read_files(spark, written.get(n, files[n])) for n in (DIM_PROPERTY_TABLE, DIM_DATE_TABLE, FACT_TABLE))
    require_clean(write_table(constraint_audit(dim, dates, fact), folder, AUDIT_TABLE))
    write_manifest(spark, folder, files, buckets)
    return StoredStar(spark, folder)


def star_build(raw: DataFrame, results: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Build and write the corrected warehouse; one row per written table with its row count.

    Staging is written once and read back for the history and the fact.
    Rerunning replaces every table.
    """
    spark = raw.sparkSession
    files = {STAGING_TABLE: write_buckets(stage_sales(raw, results, CORRECTED), folder, STAGING_TABLE, buckets)}
    star = Star(read_files(spark, files[STAGING_TABLE]), CORRECTED)
    files |= write_mart(folder, star.dim_property, star.corrected_facts(), buckets)
    files[DIM_DATE_TABLE] = write_part(star.dim_date.select(*DIM_DATE_COLUMNS), folder, DIM_DATE_TABLE)
    files[LINES_TABLE] = write_part(line_loads(raw), folder, LINES_TABLE)
    files[LABELS_TABLE] = write_part(address_lookup_corrected(results), folder, LABELS_TABLE)
    stored = audited(spark, folder, files, files, buckets)
    return row_counts({name: stored.table(name) for name in (STAGING_TABLE, DIM_PROPERTY_TABLE, DIM_DATE_TABLE, FACT_TABLE)})


def mart_publish(source: StoredStar, target: str) -> DataFrame:
    """Copy the fact and both dimensions to ``target``, replacing each table.

    Publishing is refused unless the constraint audit of the source is clean.
    Each copy is read back and its row count compared with the source's;
    decimals and dates keep their types.
    """
    require_clean(constraint_audit(source.dim_property, source.dim_date, source.fact))
    spark = source.spark
    published = {
        FACT_TABLE: source.fact.select(*PUBLISHED_FACT_COLUMNS),
        DIM_PROPERTY_TABLE: source.dim_property,
        DIM_DATE_TABLE: source.dim_date,
    }
    for name, df in published.items():
        write_table(df, target, name)
    copies = {name: spark.read.parquet(table_path(target, name)) for name in published}
    copied = row_counts(copies)
    expected = row_counts(published).withColumnRenamed("row_count", "_expected")
    checked = copied.join(expected, "table_name")
    mismatch = checked.where(F.col("row_count") != F.col("_expected")).collect()
    if mismatch:
        raise RuntimeError("published row counts differ: " + ", ".join(r["table_name"] for r in mismatch))
    return checked.select("table_name", "row_count")


def publish_views(source: Star | StoredStar, views: dict[str, DataFrame], target: str) -> DataFrame:
    """Write named views of a star to ``target``, replacing earlier ones; the rows of each, counted after writing.

    A star that fails its constraint audit stops here and leaves the old views.
    """
    require_clean(constraint_audit(source.dim_property, source.dim_date, source.fact))
    written = {name: write_table(view, target, name) for name, view in views.items()}
    return row_counts(written).withColumnRenamed("table_name", "view_name")


def publish_jdbc(source: StoredStar, url: str, properties: dict, schema: str = "mart", batchsize: int = 10000) -> None:
    """Publish the mart tables to a database over JDBC, replacing each table."""
    require_clean(constraint_audit(source.dim_property, source.dim_date, source.fact))
    tables = {
        FACT_TABLE: source.fact.select(*PUBLISHED_FACT_COLUMNS),
        DIM_PROPERTY_TABLE: source.dim_property,
        DIM_DATE_TABLE: source.dim_date,
    }
    for name, df in tables.items():
        df.write.mode("overwrite").option("batchsize", batchsize).jdbc(url, f"{schema}.{name}", properties=properties)
