"""Betting lines: latest snapshot per team and date, opponents, and team games
joined to their line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.keys import with_team_keys

LINE_COLUMNS = ["game_date", "team", "opp", "spread", "moneyline", "game_total", "team_total"]


def latest_game_lines(line_snapshots: DataFrame, name_aliases: DataFrame, cutoff=None) -> DataFrame:
    """One row per (team key, game_date): the snapshot with the latest
    fetched_at at or before ``cutoff`` (all snapshots when cutoff is None).
    An intraday refresh therefore replaces earlier lines of the day."""
    snaps = line_snapshots
    if cutoff is not None:
        snaps = snaps.where(F.col("fetched_at") <= F.lit(str(cutoff)).cast("timestamp"))
    keyed = with_team_keys(snaps, [("team", "team_key"), ("opponent", "opp_key")], name_aliases)
    line = F.struct(
        F.col("opp_key").alias("opp"),
        F.col("line").alias("spread"),
        F.col("moneyline").cast("int").alias("moneyline"),
        F.col("overunder").alias("game_total"),
        F.col("projected").alias("team_total"),
    )
    # Ties on fetched_at (exact repeats) resolve by the row's own values, so
    # the winner does not depend on scan order.
    order = F.struct("fetched_at", "opp_key", "line", "moneyline", "overunder", "projected")
    best = keyed.groupBy("game_date", "team_key").agg(F.max_by(line, order).alias("w"))
    return best.select(
        "game_date", F.col("team_key").alias("team"),
        "w.opp", "w.spread", "w.moneyline", "w.game_total", "w.team_total",
    )


def matchups(lines: DataFrame) -> DataFrame:
    """One opponent per team and date, completing each pair in both
    directions. A reversed pair wins a conflict; among several reversed pairs
    the lowest opponent code wins."""
    direct = lines.select("game_date", "team", "opp", F.lit(1).alias("prio"))
    reverse = lines.select("game_date", F.col("opp").alias("team"), F.col("team").alias("opp"), F.lit(0).alias("prio"))
    both = direct.unionByName(reverse).where(F.col("team").isNotNull() & F.col("opp").isNotNull())
    best = both.groupBy("game_date", "team").agg(F.min_by("opp", F.struct("prio", "opp")).alias("opp"))
    return best.select("game_date", "team", "opp")


def team_games_with_lines(offense: DataFrame, lines: DataFrame) -> DataFrame:
    """Team games with the bookmaker's team and game totals for that team and
    date; games without a line drop out, null totals stay."""
    ln = lines.select(F.col("team").alias("__lt"), F.col("game_date").alias("__ld"), "team_total", "game_total")
    j = offense.join(ln, (offense["team"] == ln["__lt"]) & (offense["game_date"] == ln["__ld"]), "inner")
    return j.select("team", "game_date", "opp", "fp", "team_total", "game_total")
