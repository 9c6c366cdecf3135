"""Player form over a season's history: season usage, form over the first (or
latest) n games, and per-stat moments for the sampler."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import safe_ratio
from courtside.functions.scoring import SCORED_STATS


def season_usage(games_hist: DataFrame) -> DataFrame:
    """Plain mean of each player's non-null per-game usage, and its count."""
    return games_hist.groupBy("player").agg(
        F.avg("usg").alias("usg"), F.count("usg").alias("games")
    )


def first_n_games(games_hist: DataFrame, n: int = 10, order: str = "earliest", per: tuple = ()) -> DataFrame:
    """Each player's first n games by date (latest n with order='latest'), ties
    on a date broken by game_id; ``per`` names columns that keep several histories apart. The rank-limited window lets Spark apply the
    per-player limit before the sort completes (window group limit)."""
    if order not in ("earliest", "latest"):
        raise ValueError("order must be 'earliest' or 'latest'")
    by_date = F.col("game_date").asc() if order == "earliest" else F.col("game_date").desc()
    by_id = F.col("game_id").asc() if order == "earliest" else F.col("game_id").desc()
    w = Window.partitionBy(*per, "player").orderBy(by_date, by_id)
    return games_hist.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def form_fppm(games_hist: DataFrame, n: int = 10, order: str = "earliest") -> DataFrame:
    """sum(fp) / sum(mp) over each player's first n games of the season."""
    taken = first_n_games(games_hist, n, order)
    return taken.groupBy("player").agg(
        safe_ratio(F.sum("fp"), F.sum(F.col("mp").cast("decimal(20,1)")).cast("double")).alias("fppm"),
        F.count(F.lit(1)).cast("int").alias("games"),
    )


def form_usage(games_hist: DataFrame, n: int = 10, order: str = "earliest") -> DataFrame:
    """Mean non-null usage over each player's first n games of the season."""
    taken = first_n_games(games_hist, n, order)
    return taken.groupBy("player").agg(F.avg("usg").alias("usg"), F.count(F.lit(1)).cast("int").alias("games"))


def stat_moments(games_hist: DataFrame, min_minutes: float = 20.0, min_games: int = 5) -> DataFrame:
    """Per player over games of at least min_minutes: count, mean and
    population standard deviation of the seven scored stats; players with
    fewer than min_games such games drop out."""
    g = games_hist.where(F.col("mp") >= F.lit(min_minutes))
    aggs = [F.count(F.lit(1)).alias("games")]
    for s in SCORED_STATS:
        aggs += [F.avg(s).alias(f"{s}_mean"), F.stddev_pop(s).alias(f"{s}_sd")]
    return g.groupBy("player").agg(*aggs).where(F.col("games") >= min_games)
