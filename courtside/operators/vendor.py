"""Third-party vendor projection sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.common import rank_rows
from courtside.operators.keys import with_player_key, with_position, with_team_keys


def keyed_sheets(vendor_sheets: DataFrame, position_aliases: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Every vendor row with canonical player, team, opponent and position keys."""
    df = with_player_key(vendor_sheets, "player", "player_key", name_aliases)
    df = with_team_keys(df, [("team", "team_key"), ("opponent", "opp_key")], name_aliases)
    df = with_position(df, "position", "pos", position_aliases)
    return df.select(
        "game_date", F.col("player_key").alias("player"), F.col("team_key").alias("team"),
        F.col("opp_key").alias("opp"), "pos", F.col("salary").cast("int").alias("salary"),
        "ceiling", "floor", "fp",
    )


def vendor_projections(vendor_sheets: DataFrame, position_aliases: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """The keyed vendor rows, ranked within their date by projected fantasy
    points (nulls last, then player). A date's rows grow with the archive, so
    the numbering is a distributed sort rather than one window task per date."""
    rows = keyed_sheets(vendor_sheets, position_aliases, name_aliases)
    return rank_rows(rows, [F.col("fp").desc_nulls_last(), F.col("player")], within=["game_date"])
