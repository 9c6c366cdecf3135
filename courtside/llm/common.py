"""What the text operators share: reading tables, shared storage, word rules and chunks of documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of anything but a space and the control characters tab to carriage return.
# Python's bytes.split() without arguments cuts at exactly these six bytes.
WORD_GAPS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_rows(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, so that extra columns can't clash; a null text counts as empty."""
    return df.select(F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array joined with all before it: join(before, own), which must be associative.

    Each step joins elements twice as far apart as the one before, so n elements take n log n joins."""
    def step(done: Column, apart: Column) -> Column:
        return F.when(apart < F.size(done), F.transform(done, lambda own, i: F.when(i >= apart, join(F.get(done, i - apart), own)).otherwise(own))).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), values, step)


def free_name(df: DataFrame, name: str) -> str:
    """name, with as many underscores before it as it takes to differ from the start of all column names."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name = f"_{name}"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see: the session's checkpoint folder, or else one in the warehouse."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/courtside-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared folder and read it back. Later steps start from the stored rows, so
    a lost executor costs only the step it was in."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame, key: str = "_key") -> DataFrame:
    """docs with the column `key`: the doc_id, and for each row without one a number that no other row has.

    These numbers lie above all ids, or below them if there is no room above. The rows are stored with them,
    since a second run may number rows in another order."""
    part, first = f"{key}_part", f"{key}_first"
    keyed = docs.withColumn(key, F.col("doc_id").cast("long"))
    low, high, n = keyed.agg(F.min(key), F.max(key), F.count_if(F.col(key).isNull())).first()
    if not n:
        return keyed
    start = 0 if high is None else high + 1 if high + n < 1 << 63 else low - n
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row's
    rows = stored(keyed.where(F.col(key).isNull()).withColumns({key: place.bitwiseAND((1 << 33) - 1), part: F.shiftright(place, 33)}), "keys")
    starts = []
    for number, size in sorted(rows.groupBy(part).count().collect()):
        starts.append((number, start))
        start += size
    parts = F.broadcast(docs.sparkSession.createDataFrame(starts, f"{part} long, {first} long"))
    numbered = rows.join(parts, part).withColumn(key, F.col(first) + F.col(key)).select(keyed.columns)
    return keyed.where(F.col(key).isNotNull()).unionByName(numbered)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint, for the small tables of iterative steps."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def in_chunks(docs: DataFrame, key: str, text: str, chunk_bytes: int) -> DataFrame:
    """Add the column chunk: documents dealt by the hash of their key into groups of about
    chunk_bytes of text, whatever the size of the corpus. A chunk asks a corpus-wide table once
    for each key it needs, so the most frequent key costs one row per chunk and no more."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, ceil(total / chunk_bytes))
    return docs.withColumn("chunk", F.pmod(F.xxhash64(F.col(key), F.lit("chunk")), F.lit(n)).cast("int"))
