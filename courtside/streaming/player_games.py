"""Keeping the player-game table current while box lines arrive as a stream.

Structured Streaming reads box lines as they land; each micro-batch is merged
into a date-partitioned table of kept lines (the latest fetch per game, team
and player key), and the player games of the dates it touched are re-scored
and rewritten. A late line, even weeks after its game, lands in its game's
date; a re-scrape with a later fetched_at replaces the earlier line; an exact
repeat changes nothing. Progress lives in the stream's checkpoint, and every
batch rewrites whole date slices from the merged state, so replaying a batch
after a restart gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.facts import checked_lines, kept_lines, score_player_lines
from courtside.operators.keys import with_player_key
from courtside.sources.sinks import is_file, path_exists, stored_table, write_daily

STREAM_COLUMNS = ["game_id", "game_date", "player", "team", "opp", "pos", "pts", "trb", "ast",
                  "mp", "usg", "fp", "fppm"]


def _read_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored table, or None before the first batch. Any failure to read a
    table that exists stops the batch, which is then repeated."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


class PlayerGamesUpsert:
    """foreachBatch handler merging box lines into the kept-lines and
    player-games tables under ``store``."""

    def __init__(self, store: str, rosters: DataFrame, position_aliases: DataFrame, name_aliases: DataFrame):
        self.lines_path = os.path.join(store, "kept_lines")
        self.merged_path = os.path.join(store, "merged_lines")
        self.games_path = os.path.join(store, "player_games")
        self.rosters = rosters
        self.position_aliases = position_aliases
        self.name_aliases = name_aliases

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = checked_lines(batch).where(F.col("reason").isNull()).drop("reason")
        fresh = with_player_key(fresh, "player", "player_key", self.name_aliases).withColumn("team_key", F.lower("team")).drop("player", "team")
        dates = fresh.select("game_date").distinct()
        merged = fresh
        existing = _read_table(spark, self.lines_path, fresh.schema)
        if existing is not None:
            old = existing.join(dates, "game_date", "left_semi").select(*fresh.columns)
            merged = fresh.unionByName(old)
        kept = kept_lines(merged)
        # Store the merged slices before their old files are replaced.
        kept = stored_table(kept, self.merged_path)
        write_daily(kept, self.lines_path)
        games = score_player_lines(kept, self.rosters, self.position_aliases, self.name_aliases)
        write_daily(games, self.games_path)


def stored_rows(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, in one batch unless files_per_batch limits it."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source watches folders or glob patterns; a single stored
        # file is watched as a one-file pattern.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_player_games_stream(spark: SparkSession, box_lines_path: str, store: str, checkpoint: str,
                            rosters: DataFrame, position_aliases: DataFrame, name_aliases: DataFrame,
                            files_per_batch: int | None = None) -> None:
    """Consume every box-line file available at box_lines_path and stop, in
    one batch unless files_per_batch limits it. Restarting with the same store and checkpoint resumes where it stopped."""
    stream = stored_rows(spark, box_lines_path, files_per_batch)
    handler = PlayerGamesUpsert(store, rosters, position_aliases, name_aliases)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_player_games(spark: SparkSession, store: str, schema=None) -> DataFrame:
    """The stored player games. With their schema given, a store that has no
    usable line yet reads as an empty table."""
    path = os.path.join(store, "player_games")
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*STREAM_COLUMNS)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).select(*STREAM_COLUMNS)
