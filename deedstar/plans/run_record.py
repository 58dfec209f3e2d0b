"""A record of the finished stages of a job, so that a stopped run goes on where it stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedstar.session import table_path


class RunRecord:
    """The stages of one run over one set of inputs, kept as tables in a folder.

    Spark marks a table as complete when its last file is in place.  A stage
    with a complete table is read instead of computed; any other is computed
    anew and replaces what a stop left behind.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def finished(self, stage: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path(self.folder, stage)}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """The result of a stage that gives a table."""
        if not self.finished(stage):
            compute().write.mode("overwrite").parquet(table_path(self.folder, stage))
        return self.spark.read.parquet(table_path(self.folder, stage))

    def step(self, stage: str, do: Callable[[], object]) -> None:
        """Do something outside the record; it must be safe to repeat, because a stop may come before it is noted."""
        if not self.finished(stage):
            do()
            self.spark.range(1).write.mode("overwrite").parquet(table_path(self.folder, stage))
