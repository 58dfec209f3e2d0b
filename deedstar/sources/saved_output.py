"""The saved output of address enrichment: a folder of CSV files that only grows.

Every append adds new files, each with its own header, and never rewrites
others' files, so rows saved before a failure stay readable; a reader sees
the union of all files.  An append that may be repeated after a stop names its
part, and replaces what it had written itself.  An absent or empty folder reads
as no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstar.schemas import ADDRESS_RESULT_COLUMNS, ADDRESS_RESULT_SCHEMA
from deedstar.sources.csv_files import WRITE_OPTIONS, read_csv_folder


def _filled(spark: SparkSession, pattern: str) -> bool:
    """Whether a file that matches has content."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return any(status.getLen() > 0 for status in found or [])


def read_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Saved results; absence or an empty folder gives an empty frame with the result schema."""
    patterns = [p for p in (f"{folder}/*.csv", f"{folder}/part=*/*.csv") if _filled(spark, p)]
    if not patterns:
        return spark.createDataFrame([], ADDRESS_RESULT_SCHEMA)
    return reduce(DataFrame.unionByName, [read_csv_folder(spark, p, ADDRESS_RESULT_SCHEMA) for p in patterns])


def append_saved(df: DataFrame, folder: str, rows_per_file: int = 0, part: str | None = None) -> None:
    """Append result rows as new files of at most ``rows_per_file`` rows (0: no limit).

    Each new file starts with the header line.  With ``part`` the rows replace
    those that an earlier, perhaps unfinished, append of the same part left.
    """
    writer = df.select(*ADDRESS_RESULT_COLUMNS).write.option("maxRecordsPerFile", rows_per_file).options(**WRITE_OPTIONS)
    if part is None:
        writer.mode("append").csv(folder)
    else:
        writer.mode("overwrite").csv(f"{folder}/part={part}")


def append_in_batches(
    df: DataFrame, folder: str, staging: str, batch_rows: int = 500, max_commits: int = 16, key: str = "property_id"
) -> int:
    """Append ``df`` to ``folder`` in files of at most ``batch_rows`` rows, over several commits.

    Few rows get a commit per batch; many share ``max_commits`` commits, so
    the number of Spark jobs does not grow with the rows.  All rows of a
    ``key`` are in one commit.  The rows are first written to ``staging``,
    partitioned by commit, and each commit reads its own partition.  A run
    stopped part-way keeps every finished commit.  Returns their number.
    """
    spark = df.sparkSession
    rows = df.count()
    if rows == 0:
        return 0
    commits = min(max_commits, -(-rows // batch_rows))
    df.withColumn("_commit", F.pmod(F.xxhash64(key), F.lit(commits))).write.partitionBy("_commit").parquet(staging)
    written = spark.read.parquet(staging)
    present = [r["_commit"] for r in written.select("_commit").distinct().orderBy("_commit").collect()]
    for number in present:
        append_saved(written.where(F.col("_commit") == number), folder, batch_rows)
    return len(present)
