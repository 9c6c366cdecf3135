"""Keeping the day's projection sheet current while betting lines and projected minutes arrive as streams.

Both streams become one, and a streaming aggregate keeps the latest fetch for each team and date, and for each feed,
player and date. So rows may arrive in any order and more than once. What a batch changes is stored under its number,
which a repeated batch overwrites; the kept rows are the latest of all batches. From them the sheet is
built as from the full tables, and replaces the one stored under its date. What rests on games alone is computed
once per run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.numeric import season_start
from courtside.operators.keys import with_player_key, with_team_keys
from courtside.plans.archive import Archive
from courtside.plans.daily import Day
from courtside.sources.sinks import materialize, path_exists, replace_date
from courtside.streaming.player_games import stored_rows

KEYS = ["kind", "game_date", "source", "key"]
# What is kept of a row. Of rows fetched at the same time the one with the greatest values wins, compared in this
# order, which is that of the single-day jobs.
VALUES = ["opp_key", "line", "moneyline", "overunder", "projected", "minutes", "projected_fp", "team", "opponent", "player"]
SHEET = "player string, dk_salary int, mp double, model_fp double, vendor_fp double, model_value double, blend_fp double, blend_value double, rank int"
# Features of a day that rest on games and salaries alone.
FROM_GAMES = ("games_hist", "offense_hist", "usage", "fppm", "allowances", "salaries")
STORED = ("games_hist", "allowances")  # those that a day stores itself


def latest(rows: DataFrame) -> DataFrame:
    """The latest fetch per key."""
    order = F.struct("fetched_at", *VALUES)
    return rows.groupBy(*KEYS).agg(F.max_by(F.struct("fetched_at", *VALUES), order).alias("w")).select(*KEYS, "w.*")


class SheetUpdates:
    """foreachBatch handler: stores what a batch changed and rebuilds the sheet of as_of under ``store``."""

    def __init__(self, archive: Archive, as_of: dt.date, store: str):
        self.archive, self.as_of = archive, as_of
        self.changes, self.sheets = os.path.join(store, f"kept-{as_of}"), os.path.join(store, "sheets")
        self.built = False
        day = Day(archive, as_of)
        day.salaries = archive.salaries.where(F.col("game_date") == F.lit(as_of))  # the sheet needs no earlier ones
        self.known = {name: getattr(day, name) if name in STORED else materialize(getattr(day, name)) for name in FROM_GAMES}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.changes}/batch={batch_id}")
        self.build(batch)

    def build(self, like: DataFrame) -> None:
        """Build the sheet from all rows kept so far; like has their columns."""
        spark = self.archive.spark
        if path_exists(spark, self.changes):
            kept = materialize(latest(spark.read.schema(like.schema).parquet(f"{self.changes}/batch=*")))
        else:
            kept = spark.createDataFrame([], like.schema)
        archive = Archive(spark, self.archive.folder)
        archive.inputs.line_snapshots = kept.where("kind = 'line'")
        archive.inputs.minutes_feeds = kept.where("kind = 'minutes'")
        day = Day(archive, self.as_of)
        for name, rows in self.known.items():
            setattr(day, name, rows)
        replace_date(day.blended, self.sheets, self.as_of)
        self.built = True


def run_sheet_stream(archive: Archive, as_of: dt.date, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Read all stored betting lines and projected minutes as streams, go on from where the last run with this store
    and date stopped, and return the sheet. Rows dated after as_of, and those of earlier seasons, change nothing."""
    spark, folder, aliases = archive.spark, archive.folder.rstrip("/"), archive.inputs.name_aliases
    until = F.col("game_date") <= F.lit(as_of)
    lines = stored_rows(spark, f"{folder}/line_snapshots.parquet", files_per_batch).where(until & (F.col("game_date") >= F.lit(season_start(as_of))))
    lines = with_team_keys(lines, [("team", "key"), ("opponent", "opp_key")], aliases).withColumn("kind", F.lit("line"))
    minutes = stored_rows(spark, f"{folder}/minutes_feeds.parquet", files_per_batch).where(F.col("game_date") == F.lit(as_of))
    minutes = with_player_key(minutes, "player", "key", aliases).withColumn("kind", F.lit("minutes"))
    kept = latest(lines.unionByName(minutes, allowMissingColumns=True))

    updates = SheetUpdates(archive, as_of, store)
    query = (kept.writeStream.outputMode("update").foreachBatch(updates)
             .option("checkpointLocation", os.path.join(store, f"progress-{as_of}")).trigger(availableNow=True).start())
    query.awaitTermination()
    if not updates.built:  # nothing new arrived; games or salaries may have changed
        updates.build(kept)
    return spark.read.schema(SHEET).parquet(f"{updates.sheets}/game_date={as_of}")
