"""Reading a database table over JDBC in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A whole schema-qualified table; with a numeric partition column it is read by ``partitions`` tasks."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties,
    )
