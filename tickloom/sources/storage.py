"""Storage helpers that complement Spark's I/O: scratch directories, table creation and clearing stale partitions.

Tables are directories of plain Parquet files. All operations use the Hadoop FileSystem API, so they work on
any file system the session can write to.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def get_table_fingerprint(spark: SparkSession, table: str) -> tuple[int, int, int]:
    """Return a fingerprint that changes whenever a file in ``table`` is added or replaced. Reads only metadata."""
    file_system, path = resolve_hadoop_path(spark, table)
    summary = file_system.getContentSummary(path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        file_system.getFileStatus(path).getModificationTime(),
    )


def prepare_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder in ``spark.checkpoint.dir``, and return that folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    scratch_dir = (
        f"{prepare_checkpoint_dir(spark)}/tickloom-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    divided_also_by: str | None = None,
) -> None:
    """Create a table partitioned by day if it does not exist. Existing rows are preserved.

    An empty file is written to the ``day=1970-01-01`` partition so that any Parquet reader can
    infer the schema and partitioning without a catalog.
    """
    create_partition(
        spark,
        f"{table}/day=1970-01-01"
        + (f"/{divided_also_by}=-1" if divided_also_by else ""),
        schema,
    )


def create_partition(
    spark: SparkSession, partition_dir: str, schema: StructType | str
) -> None:
    """Write an empty Parquet file to a partition directory, unless it already contains a Parquet file."""
    if not list_paths(spark, f"{partition_dir}/*.parquet"):
        spark.createDataFrame([], schema).limit(0).write.mode("append").parquet(
            partition_dir
        )


@contextmanager
def replacing_days(table: str, days: DataFrame) -> Iterator[None]:
    """Ensure the enclosed dynamic overwrite replaces every day partition in ``days``, a single column of dates.

    Spark overwrites only the partitions that receive rows, so a day that is now empty would keep its stale
    data. Such a partition is detected by an old file surviving the write, and is overwritten with an empty DataFrame.
    """
    spark = days.sparkSession
    partitions = {
        folder.rpartition("=")[2]: folder
        for folder in list_paths(spark, f"{table}/day=*")
    }
    target_days = (
        {str(row[0]) for row in days.distinct().collect()} if partitions else set()
    )
    old_files = {
        partitions[day]: list_paths(spark, f"{partitions[day]}/*.parquet")
        for day in target_days & partitions.keys()
    }
    yield
    for folder, files in old_files.items():
        if files and list_paths(spark, files[0]):
            empty_df = spark.createDataFrame(
                [], spark.read.parquet(files[0]).schema
            ).limit(0)
            empty_df.write.mode("overwrite").parquet(folder)
