"""How far forecasts of minutes and fantasy points were from what players did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forecasts_of(df: DataFrame, source: str | Column, **measures: str | Column) -> DataFrame:
    """The forecasts that df has, in the common shape: measures names the column of each measure. All
    measures are taken in one pass over df."""
    cells = [F.struct(F.lit(m).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("forecast")) for m, c in measures.items()]
    source = F.lit(source) if isinstance(source, str) else source
    return df.select(source.alias("source"), "game_date", "player", F.inline(F.array(*cells))).where("forecast IS NOT NULL").select(
        "source", "measure", "game_date", "player", "forecast")


def forecast_accuracy(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Errors per source, measure ('minutes' or 'fp') and month.

    A forecast is compared with the player's one game of its date. Without a
    game that day, or with several under one name, it counts as absent and
    stays out of the errors."""
    played = games.groupBy("game_date", "player").agg(
        F.count(F.lit(1)).alias("n_games"), F.max("mp").alias("minutes"), F.max("fp").alias("fp")
    ).where("n_games = 1").drop("n_games")
    actual = F.when(F.col("measure") == "minutes", F.col("minutes")).otherwise(F.col("fp"))
    scored = forecasts.join(played, ["game_date", "player"], "left").withColumn("error", F.col("forecast") - actual)
    month = F.trunc("game_date", "month").alias("month")
    return scored.groupBy("source", "measure", month).agg(
        F.count("error").alias("n"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("n_absent"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )
