"""Where the jobs write: the output folder, the outbox, CSV exports and the
date-partitioned slice table.

Every write is idempotent: partitions are replaced with dynamic partition
overwrite, so a retried or rerun job leaves each message or partition once.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.stage import materialize

log = logging.getLogger("feedpulse")

OUTPUT_DIR_CONF = "feedpulse.output.dir"


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """The folder the jobs write to.

    An explicit ``out_dir`` wins; otherwise the session setting
    ``feedpulse.output.dir``; otherwise a ``feedpulse`` folder in the session's
    warehouse directory (which a cluster configures as shared storage).
    """
    if out_dir:
        return out_dir.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/feedpulse"


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       fmt: str = "parquet") -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .format(fmt).save(path))


# ---------------------------------------------------------------- outbox

def outbox_path(root: str) -> str:
    return f"{root}/outbox"


OUTBOX_COLUMNS = {"key": "string", "day": "date", "slot_start": "timestamp_ntz",
                  "metric": "string", "text": "string"}


def post_messages(messages: DataFrame, root: str, group, kinds: Sequence[str] = (),
                  groups: Sequence[str] = ()) -> None:
    """Upsert messages into the outbox.

    ``messages`` has kind, key, text and optionally day, slot_start, metric and posted_at.
    ``group`` (a column or a literal) names the unit a run replaces: the outbox
    is partitioned by (kind, group), and posting replaces every earlier message
    of the same kind and group, such as a day's reports or a slot's alerts, so a
    rerun or a replayed batch never duplicates one.
    ``kinds`` lists the kinds that a run owns in ``groups``, or in its literal group: those
    without a message now lose their earlier ones.
    """
    owned = groups if isinstance(group, Column) else [str(group)]
    group = group if isinstance(group, Column) else F.lit(str(group))
    cols = [F.col("kind").cast("string"), group.cast("string").alias("group")]
    for name, dtype in OUTBOX_COLUMNS.items():
        src = F.col(name) if name in messages.columns else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    now = F.current_timestamp()
    out = messages.select(*cols, (F.coalesce("posted_at", now) if "posted_at" in messages.columns else now).alias("posted_at"))
    if kinds:
        posted = {tuple(r) for r in out.select("kind", "group").distinct().collect()}
        for kind, name in sorted({(kind, name) for kind in kinds for name in owned} - posted):
            (out.drop("kind", "group").limit(0).write.mode("overwrite")
             .parquet(f"{outbox_path(root)}/kind={kind}/group={name.replace(':', '%3A')}"))
    replace_partitions(out.repartition("kind", "group"), outbox_path(root), ["kind", "group"])


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(outbox_path(root))


def posted_messages(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """The messages of one kind, with their group; None before the first."""
    path = f"{outbox_path(root)}/kind={kind}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    columns = ", ".join(f"{name} {dtype}" for name, dtype in OUTBOX_COLUMNS.items())
    return spark.read.schema(f"{columns}, posted_at timestamp, group string").parquet(path)


# ---------------------------------------------------------------- CSV

def csv_files(spark: SparkSession, root: str) -> list[str]:
    """Names of the CSV files in a folder; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return [name for name in (status.getPath().getName() for status in found) if name.endswith(".csv")]


def write_csv(df: DataFrame, path: str) -> None:
    """A small result as one CSV file with a header at ``path``."""
    root, _, name = path.rpartition("/")
    write_csv_per_key(df.withColumn("_file", F.lit(name)), root, "_file", [name])


def write_csv_per_key(df: DataFrame, root: str, name_col: str, names: Sequence[str] = ()) -> None:
    """One CSV file ``<root>/<value>`` per value of ``name_col``, written in one job.

    ``names`` are files to write even without rows, with a header only. Spark names its files itself, so each
    is written to a new folder first and then moved over any earlier one.
    """
    spark = df.sparkSession
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    df.repartition(name_col).write.option("header", True).partitionBy(name_col).csv(staged)
    hadoop = spark._jvm.org.apache.hadoop
    files = hadoop.fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    written = set()
    for folder in files.util().listStatus(hadoop.fs.Path(staged)):
        if folder.isDirectory():
            name = folder.getPath().getName().partition("=")[2]
            for part in files.util().listStatus(folder.getPath()):
                if part.getPath().getName().startswith("part-"):
                    files.rename(part.getPath(), hadoop.fs.Path(f"{root}/{name}"), replace)
                    written.add(name)
    for name in set(names) - written:
        empty = f"{staged}/empty"
        df.drop(name_col).limit(0).coalesce(1).write.option("header", True).csv(empty)
        for part in files.util().listStatus(hadoop.fs.Path(empty)):
            if part.getPath().getName().startswith("part-"):
                files.rename(part.getPath(), hadoop.fs.Path(f"{root}/{name}"), replace)
    files.delete(hadoop.fs.Path(staged), True)


# ---------------------------------------------------------------- slice table

SLICE_TABLE = "feed_slices"


def ensure_slice_table(spark: SparkSession, root: str, table: str = SLICE_TABLE) -> str:
    """Create the slice table if missing: Parquet, partitioned by date, at ``<root>/slices``."""
    location = f"{root}/slices"
    if spark.catalog.tableExists(table):
        found = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                 .where("col_name = 'Location'").collect())
        if found and found[0]["data_type"].rstrip("/").split(":", 1)[-1] != location.split(":", 1)[-1]:
            # The name points at another folder: re-point it (an external table,
            # so dropping the catalog entry leaves every file in place).
            spark.sql(f"DROP TABLE {table}")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (
            variable STRING, value STRING, views BIGINT, likes BIGINT,
            messages_sent BIGINT, messages_received BIGINT, date DATE)
        USING parquet PARTITIONED BY (date) LOCATION '{location}'""")
    # The catalog may be newer than the files: a new session, or a return to this folder.
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def load_slices(spark: SparkSession, slices: DataFrame, root: str, mode: str = "replace_date",
                table: str = SLICE_TABLE, dates: Sequence[dt.date] = ()) -> str:
    """Write slice rows into the table.

    ``replace_date`` replaces the dates present, and empties those of ``dates`` that have
    no rows any more.
    """
    ensure_slice_table(spark, root, table)
    ordered = slices.select("variable", "value", "views", "likes",
                            "messages_sent", "messages_received", "date")
    if mode == "replace_date":
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            ordered = materialize(ordered)
            ordered.write.insertInto(table, overwrite=True)
            present = {r["date"] for r in ordered.select("date").distinct().collect()}
            stored = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
            for date in sorted({str(d) for d in set(dates) - present} & stored):
                spark.sql(f"""INSERT OVERWRITE {table} PARTITION (date = DATE '{date}')
                    SELECT CAST(NULL AS STRING), CAST(NULL AS STRING), 0L, 0L, 0L, 0L WHERE false""")
        finally:
            spark.conf.set(key, before)
    elif mode == "append":
        ordered.write.insertInto(table, overwrite=False)
    else:
        raise ValueError(f"mode must be 'replace_date' or 'append', not {mode!r}")
    spark.catalog.refreshTable(table)
    return table
