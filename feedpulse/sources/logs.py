"""Reading the event logs and the experiment registry.

Every reader applies the declared schema from :mod:`feedpulse.sources.schemas`
so that column types are fixed at the boundary, and column pruning and filter
pushdown reach the Parquet scan.

A table is ``<data_dir>/<name>.parquet``: one file, a folder of files, or a
folder partitioned by ``day=YYYY-MM-DD`` (the date of ``time``). Of a folder
written by the ingest job, the current version is read, which holds its clean
rows under ``status=valid/``. For a day-partitioned table the readers add the
``day`` partition column, and :func:`where_days` / :func:`where_ranges` filter
on it as well as on ``time``, so Spark lists and opens only the days a query
needs; on other tables they filter on ``time`` alone, which reaches the scan
as Parquet min/max filters.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.timecols import any_time_range, as_date, as_datetime, days_between
from feedpulse.sources import schemas, versions

DAY = "day"
CLEAN = "status=valid"
#: File footers read at the same time when schemas are checked.
FOOTER_READS = 32


class SchemaMismatch(ValueError):
    """Raised when a file's columns do not fit the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def _check_files(spark: SparkSession, declared: T.StructType, path: str) -> None:
    """Compare every file's own columns with the declared ones.

    A folder's schema is that of one of its files, so a file that lacks a column would read
    as NULLs. Executors read the footers; the driver only keeps many such reads going.
    """
    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            _check_schema(found, declared, file)


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (a metadata listing; empty for a file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isFile():
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def resolve_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, bool]:
    """The folder or file to read for table ``name``, and whether it is day-partitioned."""
    path = table_path(data_dir, name)
    folders = _subfolders(spark, path)
    if set(versions.COPIES) & set(folders):
        path = versions.current_copy(spark, path) or path
        folders = _subfolders(spark, path)
    if CLEAN in folders:
        path = f"{path}/{CLEAN}"
        folders = _subfolders(spark, path)
    return path, any(f.startswith(f"{DAY}=") for f in folders)


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read a known table with its declared schema (plus ``day`` when day-partitioned).

    With ``strict=True`` every file's footer is compared with the declared
    schema first (a metadata-only read), and a mismatch raises
    :class:`SchemaMismatch` instead of letting Spark coerce or null the column.
    """
    declared = schemas.TABLES[name]
    path, by_day = resolve_table(spark, data_dir, name)
    if strict:
        _check_files(spark, declared, path)
    if by_day:
        declared = T.StructType(declared.fields + [T.StructField(DAY, T.DateType())])
    return spark.read.schema(declared).parquet(path)


def where_days(df: DataFrame, first_day, last_day) -> DataFrame:
    """Rows whose date of ``time`` is in ``[first_day, last_day]``; prunes ``day`` partitions."""
    cond = days_between(first_day, last_day)
    if DAY in df.columns:
        cond = cond & F.col(DAY).between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))
    return df.where(cond)


def where_ranges(df: DataFrame, ranges) -> DataFrame:
    """Rows with ``time`` in any of the half-open ``[start, end)`` ranges; prunes ``day``
    partitions to the dates the ranges touch."""
    cond = any_time_range(ranges)
    if DAY in df.columns:
        days = set()
        for start, end in ranges:
            d, last = as_datetime(start).date(), (as_datetime(end) - dt.timedelta(microseconds=1)).date()
            while d <= last:
                days.add(d)
                d += dt.timedelta(days=1)
        cond = cond & F.col(DAY).isin(*sorted(days))
    return df.where(cond)


def read_feed(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions", strict)


def read_messages(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "message_actions", strict)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")
