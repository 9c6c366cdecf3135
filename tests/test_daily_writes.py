"""Date-partitioned writes split a large date across writers and replace
only the dates they carry."""

import datetime as dt
import os

from pyspark.sql import functions as F

from courtside.sources.sinks import write_daily


def _files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_a_large_date_is_split_and_other_dates_stay(spark, scratch_dir):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        big = spark.range(0, 400_000, numPartitions=8).select(
            F.lit(dt.date(2024, 1, 5)).alias("game_date"), F.col("id"),
            F.sha2(F.col("id").cast("string"), 256).alias("payload"),
        )
        small = spark.createDataFrame([(dt.date(2024, 1, 6), 1, "x")], "game_date date, id long, payload string")
        path = os.path.join(scratch_dir, "facts")
        write_daily(big.unionByName(small), path)
        assert len(_files(os.path.join(path, "game_date=2024-01-05"))) > 1
        # A re-run that carries only the small date leaves the large date as it was.
        changed = spark.createDataFrame([(dt.date(2024, 1, 6), 2, "y")], "game_date date, id long, payload string")
        write_daily(changed, path)
    finally:
        spark.conf.set(key, old)
    back = spark.read.parquet(path)
    assert back.where(F.col("game_date") == dt.date(2024, 1, 5)).count() == 400_000
    assert [tuple(r) for r in back.where(F.col("game_date") == dt.date(2024, 1, 6)).select("id", "payload").collect()] \
        == [(2, "y")]
