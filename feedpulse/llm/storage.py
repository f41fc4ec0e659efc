"""Intermediate results on the storage that the whole cluster shares."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` evaluated once and read back from shared storage, free of its lineage.

    A lost executor loses none of it, and each later branch reads the stored rows.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def drop(*tables: DataFrame) -> None:
    """Delete the files of tables from ``written`` once everything made from them is stored itself."""
    for table in tables:
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def row_key() -> Column:
    """Identifies a row by its ``doc_id`` and ``text``, nulls included; repeated rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
