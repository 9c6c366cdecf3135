"""The streaming ingest ends equal to the batch ingest whatever the arrival
order, and survives a restart; the nightly replay is idempotent."""

import os

from pyspark.sql import functions as F

from compare import rows_of
from courtside.plans import jobs
from courtside.sources.tables import Inputs
from courtside.streaming.player_games import run_player_games_stream, stored_player_games


def _rows(df):
    return rows_of(df.toPandas(), df.columns, 9)


def test_stream_in_scrambled_batches_equals_batch_ingest(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    inputs = Inputs(spark, folder)
    # Land the box lines as several files, newest fetches first, so late and
    # re-scraped lines arrive before the lines they replace.
    landing = os.path.join(scratch_dir, "landing")
    box = inputs.box_lines.withColumn("__part", F.abs(F.hash("game_id", "fetched_at")) % 4)
    for part in (3, 0, 2, 1):
        box.where(F.col("__part") == part).drop("__part").coalesce(1).write.mode("append").parquet(landing)
    store, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ckpt")
    run_player_games_stream(spark, landing, store, ckpt, inputs.rosters, inputs.position_aliases, inputs.name_aliases)
    streamed = stored_player_games(spark, store)
    batch = jobs.ingest_player_games(spark, folder).select(*streamed.columns)
    assert _rows(streamed) == _rows(batch)
    # A restart with the same checkpoint consumes nothing new and changes nothing.
    run_player_games_stream(spark, landing, store, ckpt, inputs.rosters, inputs.position_aliases, inputs.name_aliases)
    assert _rows(stored_player_games(spark, store)) == _rows(batch)
