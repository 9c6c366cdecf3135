"""Writing results: date-partitioned tables whose re-runs replace only the
dates they carry, whole-table exports, and the job's shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def write_daily(df: DataFrame, path: str, partition_by: str = "game_date", whole: bool = False) -> None:
    """Write df partitioned by date. The rows are rebalanced on the date
    column: adaptive execution clusters each date into few files and splits a
    date whose rows outgrow the advisory partition size across several
    writers. The date span is fixed while the rows per date grow with the
    archive, so no date may be pinned to a single task.

    Dynamic partition overwrite replaces exactly the dates present in df and
    leaves every other date untouched, and the commit swaps whole date
    folders, so a re-run (or a run resumed after a stop) neither duplicates
    nor loses a slice: each date is rewritten whole or not at all.

    With ``whole`` df is all that the table has: dates without rows in df are
    emptied too. A run stopped midway is made good by the next one."""
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever storage it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def replace_date(df: DataFrame, path: str, date, partition_by: str = "game_date") -> None:
    """Make df all that the table at path has for one date; without rows the
    date is left empty. Other dates stay untouched."""
    df.drop(partition_by).write.mode("overwrite").parquet(f"{path}/{partition_by}={date}")


def archive_store(spark: SparkSession, folder: str) -> str:
    """The store that all jobs over one archive folder share, so that a later
    run replaces what an earlier one wrote."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/courtside/archive-{name}"


def stored_by_date(df: DataFrame, path: str, partition_by: str = "game_date", whole: bool = False) -> DataFrame:
    """Write df partitioned by date (see write_daily) and return its stored
    rows, read back with df's own schema and column order. Dates that only
    earlier runs wrote stay stored but are not returned."""
    write_daily(df, path, partition_by, whole)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    if whole:
        return rows
    dates = df.select(F.col(partition_by).alias("__date")).distinct()
    return rows.join(dates, rows[partition_by] == dates["__date"], "left_semi")


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite path with df as one table and return the stored rows."""
    export_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a whole table (a rating table, training set or sheet)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs keep their state in: the cluster's checkpoint
    folder, else the warehouse folder."""
    return (checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return os.path.join(work_root(spark), "courtside", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Use folder for reliable checkpoints only when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once into the session's reliable checkpoint folder and read
    it back, cutting its lineage: later branches reuse the stored rows, and a
    lost executor re-reads them instead of recomputing the whole history.
    A session that names no checkpoint folder gets one in the work folder."""
    ensure_checkpoint_dir(df.sparkSession, work_root(df.sparkSession))
    return df.checkpoint(eager=True)
