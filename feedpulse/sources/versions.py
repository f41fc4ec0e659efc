"""Tables that are replaced whole while others read them.

A table's folder has room for two copies. One is current; a new version is written over
the other one and becomes current with its last step, a marker with the next version
number. Until then readers see the old rows, so a write that fails changes nothing for
them. The folder never holds more than two copies, and readers that are still busy with
the old one keep their files until the next but one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COPIES = ("_copy_a", "_copy_b")
#: Partitions that a task writes side by side; only with more of them, it sorts its other rows first.
OPEN_FILES = 100
MARKER = "_version_"


def _folder(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _version(spark: SparkSession, copy: str) -> int:
    """The version number of a published copy; 0 without one."""
    folder, files = _folder(spark, copy)
    if not files.exists(folder):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max((int(n.removeprefix(MARKER)) for n in names if n.startswith(MARKER)), default=0)


def current_copy(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table's rows, or None before the first version."""
    version, copy = max((_version(spark, f"{path}/{name}"), f"{path}/{name}") for name in COPIES)
    return copy if version else None


def write_copy(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new version beside the current one and return its folder, not yet published."""
    current = current_copy(df.sparkSession, path)
    copy = next(f"{path}/{name}" for name in COPIES if f"{path}/{name}" != current)
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_FILES)
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(copy))
    finally:
        conf.set(key, before)
    return copy


def publish(spark: SparkSession, copy: str) -> None:
    """Make a written copy the current version of its table."""
    path = copy.rpartition("/")[0]
    latest = max(_version(spark, f"{path}/{name}") for name in COPIES)
    marker, files = _folder(spark, f"{copy}/{MARKER}{latest + 1}")
    files.create(marker).close()


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` by the rows of ``df`` and return them as stored."""
    copy = write_copy(df, path, partition_by)
    publish(df.sparkSession, copy)
    return read_current(df.sparkSession, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table's current version."""
    copy = current_copy(spark, path)
    if copy is None:
        raise FileNotFoundError(f"{path} holds no published version")
    return spark.read.parquet(copy)
