"""Importing and exporting the plain files that daily feeds arrive in.

Headered CSV tables (one file, or every file under per-team folders), daily
snapshot files whose date lives only in the file name, JSON lookup objects,
and headerless vendor CSVs come in; whole tables and lookups go out. Every
reader takes a declared schema and infers nothing: cells are read as text
and cast by name, so a stray index column or a malformed cell cannot shift
or break the other columns.
"""

from __future__ import annotations

import math
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, MapType, StringType, StructField, StructType

from courtside.functions.numeric import date_from_file_label

# Rows per JSON object file written by write_lookup; bounds the rows one task
# gathers into one object.
LOOKUP_ROWS_PER_FILE = 200_000

# The columns of a headerless vendor sheet, in file order.
VENDOR_COLUMNS = ("player", "salary", "team", "position", "opponent", "ceiling", "floor", "fp")


def _cast_to(df: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Select the ``keep`` columns as they are, then schema's fields by name,
    each cast from text (null when a cell does not parse); a field missing
    from the file is null."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """The CSV files below path, as one DataFrame for each header they have,
    so that files whose columns differ or come in another order can be stacked
    by name. Only file names and headers come to the driver."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path)
    lines = lines.select("value", F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("start"))
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return [spark.read.option("header", True).csv([unquote(f) for f in layout["files"]]) for layout in layouts]


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headered CSV file, or every CSV file below a folder (per-team
    subfolders included), as schema's columns. Columns go by their name in each
    file; others, such as an unnamed index column, are dropped."""
    tables = [_cast_to(raw, schema) for raw in _by_header(spark, path)]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], schema))


def read_snapshots(spark: SparkSession, path: str, schema: StructType, season: str) -> DataFrame:
    """Daily snapshot files of one season (``2021-22``) below path, each named
    ``MonDD_<anything>.csv``, stacked with a ``game_date`` column taken from
    the file name: the label before the first '_' placed in the season's
    first year for Aug-Dec and its second for Jan-Jul."""
    rest = StructType([f for f in schema.fields if f.name != "game_date"])
    label = F.substring_index(F.col("_metadata.file_name"), "_", 1)
    tables = [_cast_to(raw.withColumn("game_date", date_from_file_label(label, F.lit(season))), rest, "game_date")
              for raw in _by_header(spark, path)]
    dated = StructType([StructField("game_date", DateType()), *rest.fields])
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], dated))


def read_vendor_csv(spark: SparkSession, path: str, season: str) -> DataFrame:
    """Headerless eight-column vendor sheets, one file per day named
    ``MonDD_<anything>.csv``, as rows shaped like ``vendor_sheets``: dated
    from the file name, player lower case, numbers cast."""
    raw = (
        spark.read.option("header", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    named = raw.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(VENDOR_COLUMNS)],
                       F.col("_metadata.file_name").alias("__file"))
    label = F.substring_index(F.col("__file"), "_", 1)
    return named.select(
        date_from_file_label(label, F.lit(season)).alias("game_date"),
        F.lower(F.trim("player")).alias("player"),
        F.col("salary").try_cast("long").alias("salary"),
        F.trim("team").alias("team"),
        F.trim("position").alias("position"),
        F.trim("opponent").alias("opponent"),
        F.col("ceiling").try_cast("double").alias("ceiling"),
        F.col("floor").try_cast("double").alias("floor"),
        F.col("fp").try_cast("double").alias("fp"),
    )


def read_lookup(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """JSON lookup objects ``{"key": "value", ...}`` as (key, value) rows.
    Each line holds one object (as write_lookup writes them); with
    ``whole_file`` each file is one object, possibly spread over lines, and
    is parsed by its own task."""
    text = spark.read.text(path, wholetext=whole_file)
    entries = F.from_json(F.col("value"), MapType(StringType(), StringType()))
    return text.where(F.trim("value") != "").select(F.explode(entries).alias("key", "value"))


def write_lookup(df: DataFrame, key: str, value: str, path: str,
                 rows_per_file: int = LOOKUP_ROWS_PER_FILE) -> None:
    """Save a key -> value lookup (player -> team, position, form, ...) as JSON
    object files that read_lookup reads back. Keys are hashed into enough
    buckets that no object holds more than about rows_per_file entries; each
    object is one line of text. A key given twice keeps its greatest value."""
    pairs = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.col(value).cast("string")).alias("__v"))
    n = pairs.count()
    buckets = max(1, math.ceil(n / rows_per_file))
    entry = F.struct(F.col(key).cast("string").alias("k"), F.col("__v").alias("v"))
    objects = (
        pairs.groupBy(F.pmod(F.hash(key), F.lit(buckets)).alias("__bucket"))
        .agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("value"))
        .select("value")
    )
    objects.write.mode("overwrite").text(path)


def export_csv(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = False) -> None:
    """Overwrite path with df as headered CSV, sorted by order_by. single_file
    writes one file and is meant for small outputs such as the daily sheet."""
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
