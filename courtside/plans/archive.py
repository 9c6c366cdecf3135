"""An archive folder with its derived tables, each defined once and shared.

``Archive`` wires the operators to the stored inputs: player games, team
totals, salary history, lines and minutes are lazy DataFrames built on first
use, so a job that needs several of them plans them once and Spark reuses the
common exchanges.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.numeric import season_history, to_date
from courtside.operators import consensus, facts, keys, lines, pricing
from courtside.sources.tables import Inputs


class Archive:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.inputs = Inputs(spark, folder)

    # -- dimensions ---------------------------------------------------------
    @cached_property
    def roster_dim(self) -> DataFrame:
        i = self.inputs
        return keys.roster_positions(i.rosters, i.position_aliases, i.name_aliases)

    @cached_property
    def clusters(self) -> DataFrame:
        """Player clusters keyed like every other feed; one cluster per key."""
        i = self.inputs
        keyed = keys.with_player_key(i.player_clusters, "player", "player_key", i.name_aliases)
        return keyed.groupBy("player_key").agg(F.min("cluster").alias("cluster")).withColumnRenamed(
            "player_key", "player"
        )

    # -- facts --------------------------------------------------------------
    @cached_property
    def player_games(self) -> DataFrame:
        i = self.inputs
        return facts.player_games(i.box_lines, i.rosters, i.position_aliases, i.name_aliases)

    @cached_property
    def team_offense(self) -> DataFrame:
        return facts.team_offense(self.player_games)

    @cached_property
    def team_defense(self) -> DataFrame:
        return facts.team_defense(self.team_offense)

    # -- feeds --------------------------------------------------------------
    @cached_property
    def salaries(self) -> DataFrame:
        i = self.inputs
        return pricing.salary_history(i.salary_files, self.roster_dim, i.name_aliases)

    @cached_property
    def dk_salaries(self) -> DataFrame:
        return pricing.main_site(self.salaries)

    def game_lines(self, cutoff=None) -> DataFrame:
        i = self.inputs
        return lines.latest_game_lines(i.line_snapshots, i.name_aliases, cutoff)

    @cached_property
    def latest_lines(self) -> DataFrame:
        return self.game_lines()

    @cached_property
    def minutes(self) -> DataFrame:
        i = self.inputs
        return consensus.minutes_consensus(i.minutes_feeds, i.name_aliases)

    @cached_property
    def vendor_values(self) -> DataFrame:
        i = self.inputs
        return consensus.vendor_value(i.minutes_feeds, i.name_aliases, self.dk_salaries)

    @cached_property
    def priced_games(self) -> DataFrame:
        return pricing.priced_player_games(self.player_games, self.dk_salaries)

    # -- history windows ----------------------------------------------------
    def history(self, df: DataFrame, as_of: dt.date) -> DataFrame:
        return season_history(df, as_of)

    def slate_date(self, as_of=None) -> dt.date:
        """The slate date: as given, else the latest date that has main-site
        salaries, projected minutes and a betting line. The search reads date
        columns only: one grouped aggregate marks which of the three feeds
        each date has; one date returns to the driver."""
        if as_of is not None:
            return to_date(as_of)
        feeds = (
            pricing.main_site_dates(self.inputs.salary_files).select("game_date", F.lit(1).alias("__feed"))
            .unionByName(self.inputs.minutes_feeds.select("game_date", F.lit(2).alias("__feed")))
            .unionByName(self.inputs.line_snapshots.select("game_date", F.lit(4).alias("__feed")))
        )
        row = (
            feeds.groupBy("game_date").agg(F.bit_or("__feed").alias("__feeds"))
            .where(F.col("__feeds") == 7).agg(F.max("game_date")).first()
        )
        if row is None or row[0] is None:
            raise ValueError("no date has salaries, minutes and lines; pass as_of")
        return to_date(row[0])
