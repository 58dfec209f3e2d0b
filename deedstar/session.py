"""Session helpers: shared work folders and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# measured sizes and splits skewed join partitions at run time.  Sales take about
# five times their shuffled size in memory: tasks of 64 MB sort them without
# spilling, also the part of a parcel that holds many of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    # Stored rows take some fifteen times their file size when they are sorted into new files.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
    # Streams with state then write only what a micro-batch changed.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used.  Only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedstar-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for job outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint folder and cut its lineage.

    Later stages read the written files, so a lost executor never forces a
    recomputation that could give different partition contents.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder under the checkpoint folder and read it back.

    Cuts the lineage as a checkpoint does.  A checkpoint keeps the planner's
    size estimate, which joins multiply; loops would let it grow without
    bound.  Written files have their true size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of landed tables."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple[int, int]:
    """When a table of a folder was last written, and its size in bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
