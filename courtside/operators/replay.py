"""What was known before each past slate: ratings, form and models of every slate date, computed together.

A slate rests on its season's games before its date. Doing that date by date would read the history once per
slate. Here each game counts towards all later slates of its season in one pass:

- Running sums over each player's or team's days: between two games they stay the same, so one step of the sums
  serves all slates until the next game.
- Models: least squares needs sums of products only. A player's usage and form, and an opponent's allowance, differ from
  slate to slate, so each team's season is summed where its games lie, by slate, and what is exchanged between tasks is
  one row of sums per slate, however many games there are.

All dates come from the calendar, so tables with a row per date are small and may be broadcast.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import safe_ratio, season_year
from courtside.functions.scoring import RATE_STATS
from courtside.operators import facts, form, ratings
from courtside.operators.models import PLAYER_FEATURES, TEAM_FEATURES, product_sums, solve_by, with_shared_column


def _totals_at_slates(days: DataFrame, slates: DataFrame, key: str, sums) -> DataFrame:
    """Per slate (as_of), season and key with an earlier day that season: the totals of the columns ``sums`` over these
    days. days has one row per season, key and game_date."""
    own = Window.partitionBy("season", key).orderBy("game_date")
    steps = days.select("season", key, "game_date", F.lead("game_date").over(own).alias("next_game"),
                        *[F.sum(F.col(f"`{c}`")).over(own).alias(c) for c in sums])
    coming = F.broadcast(slates.select(F.col("game_date").alias("as_of"), season_year("game_date").alias("season")))
    known = steps.join(coming, "season").where("as_of > game_date AND (next_game IS NULL OR as_of <= next_game)")
    return known.select("as_of", "season", key, *[F.col(f"`{c}`") for c in sums])


def player_form(games: DataFrame, slates: DataFrame, n: int = 10) -> DataFrame:
    """Season usage and fantasy points per minute over the first n games, per slate (as_of) and player with an
    earlier game that season."""
    seasons, keys = games.withColumn("season", season_year("game_date")), ["season", "player", "game_date"]
    # Usage has three decimals and minutes one, so these sums are exact in any order.
    usage = seasons.groupBy(*keys).agg(F.sum(F.col("usg").cast("decimal(20,3)")).alias("usg"), F.count("usg").alias("n"))
    first = form.first_n_games(seasons, n, per=("season",)).groupBy(*keys).agg(
        F.sum("fp").alias("fp"), F.sum(F.col("mp").cast("decimal(20,1)")).alias("mp"))
    known = _totals_at_slates(usage.join(first, keys, "left"), slates, "player", ("usg", "n", "fp", "mp"))
    usg, fppm = (safe_ratio(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in (("usg", "n"), ("fp", "mp")))
    return known.select("as_of", "season", "player", usg.alias("usg"), fppm.alias("fppm"))


def team_ratings(offense: DataFrame, slates: DataFrame) -> DataFrame:
    """Per slate (as_of) and team: the allowances of defense_allowances over the season's earlier games."""
    seasons = offense.withColumn("season", season_year("game_date"))
    days = seasons.groupBy("season", "team", "game_date").agg(
        F.sum(F.col("mp").cast("decimal(20,1)")).alias("mp"), *[F.sum(c).alias(c) for c in RATE_STATS])
    rates = ratings.offense_per48(_totals_at_slates(days, slates, "team", ("mp", *RATE_STATS)), ("season", "as_of"))
    games = facts.team_defense(offense).withColumn("season", season_year("game_date"))
    return ratings.defense_allowances(games, rates, ("season", "as_of"), counted="as_of > game_date").drop("season")


def team_models(offense: DataFrame, lines: DataFrame, slates: DataFrame, allowances: DataFrame) -> DataFrame:
    """Per slate the model of team fantasy points, fitted on the season's earlier team games."""
    columns = ("team_total", "fp")
    totals = lines.where("team_total IS NOT NULL").select("team", "game_date", "team_total")
    rows = offense.join(totals, ["team", "game_date"]).withColumn("season", season_year("game_date"))
    products = product_sums(columns)
    days = rows.groupBy("season", "opp", "game_date").agg(*[c.alias(name) for name, c in products.items()])
    allowed = allowances.where("fp IS NOT NULL").select("as_of", F.col("team").alias("opp"), F.col("fp").alias("opp_fp_allowance"))
    sums = _totals_at_slates(days, slates, "opp", products).join(allowed, ["as_of", "opp"])
    return solve_by(with_shared_column(sums, columns, "opp_fp_allowance", "as_of"), "as_of", TEAM_FEATURES, "fp")


PLAYER_PRODUCTS = list(combinations_with_replacement(("one", *PLAYER_FEATURES, "fp"), 2))


def _team_products(games: pa.Table, known: pa.Table) -> pa.Table:
    """Product sums by slate of one team's season. known lists, per player (usage and form) and per opponent
    (allowance), the values before each slate; a game counts for the later slates at which it has all of them.

    A product of two columns is one of what the game, the player before the slate and the opponent before the slate
    bring to it. So the games are summed by player and night, then multiplied by the nights' and players' values."""
    lists = known["slates"].combine_chunks()
    of, flat = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    slates, at = np.unique(flat.field("as_of").cast(pa.int32()).to_numpy(), return_inverse=True)
    values = np.full((2, known.num_rows, len(slates)), np.nan)
    for i, name in enumerate(("first", "second")):
        values[i, of, at] = flat.field(name).to_numpy(zero_copy_only=False)

    found = {c: pc.fill_null(pc.index_in(games[c], value_set=known[c].combine_chunks()), -1).to_numpy() for c in ("player", "opp")}
    listed = (found["player"] >= 0) & (found["opp"] >= 0)
    players, player = np.unique(found["player"][listed], return_inverse=True)
    day = games["game_date"].cast(pa.int32()).to_numpy()[listed].astype("int64")
    nights, night = np.unique(day * known.num_rows + found["opp"][listed], return_inverse=True)
    place = player * len(nights) + night

    usg, fppm = values[:, players]
    day_of, allowance = nights // max(1, known.num_rows), values[0, nights % max(1, known.num_rows)]
    counted = (slates > day_of[:, None]) & ~np.isnan(allowance)
    by_game = {c: games[c].to_numpy()[listed] for c in ("mp", "team_total", "fp")}
    by_player = {"usg": np.nan_to_num(usg), "fppm": np.nan_to_num(fppm)}
    by_night = {"opp_fp_allowance": np.nan_to_num(allowance)}

    def product(parts: dict, pair: tuple, start: np.ndarray) -> np.ndarray:
        for c in pair:
            start = start * parts.get(c, 1.0)
        return start

    sums = {}
    for pair in PLAYER_PRODUCTS:
        own = np.bincount(place, product(by_game, pair, np.ones(len(place))), len(players) * len(nights))
        own = own.reshape(len(players), len(nights)) @ product(by_night, pair, counted.astype(float))
        sums["*".join(pair)] = (own * product(by_player, pair, (~np.isnan(usg + fppm)).astype(float))).sum(axis=0)
    some = sums["one*one"] > 0
    return pa.table({"as_of": pa.array(slates[some], pa.int32()).cast(pa.date32()), **{c: v[some] for c, v in sums.items()}})


def player_models(games: DataFrame, lines: DataFrame, known: DataFrame, allowances: DataFrame) -> DataFrame:
    """Per slate the pooled player model, fitted on the season's earlier player games of more than 5 minutes.

    Usage, form and allowance of a row are those before the slate, so they differ from slate to slate. They come as
    one list per player and opponent of a team's season, which is no longer than the calendar."""
    totals = lines.where("team_total IS NOT NULL").select("team", "game_date", "team_total")
    rows = games.where("mp > 5").join(totals, ["team", "game_date"]).select(
        season_year("game_date").alias("season"), "team", "player", "game_date", "opp", "mp", "team_total", "fp")

    def listed(values: DataFrame, name: str, first: str, second) -> DataFrame:
        """The values of each player or opponent (name), for every team that has games with them."""
        pair = F.struct("as_of", F.col(first).alias("first"), second.alias("second"))
        lists = values.groupBy("season", name).agg(F.collect_list(pair).alias("slates"))
        return rows.select("season", "team", name).distinct().join(lists, ["season", name])

    form_lists = listed(known.where("usg IS NOT NULL AND fppm IS NOT NULL"), "player", "usg", F.col("fppm"))
    allowed = allowances.where("fp IS NOT NULL").select(season_year("as_of").alias("season"), "as_of", F.col("team").alias("opp"), "fp")
    lists = form_lists.unionByName(listed(allowed, "opp", "fp", F.lit(None).cast("double")), allowMissingColumns=True)
    lists = lists.toDF(*lists.columns)  # columns of its own, not those of rows, which it is grouped with
    products = [f"{a}*{b}" for a, b in PLAYER_PRODUCTS]
    teams = rows.groupBy("season", "team").cogroup(lists.groupBy("season", "team")).applyInArrow(
        _team_products, "as_of date, " + ", ".join(f"`{c}` double" for c in products))
    sums = teams.groupBy("as_of").agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in products])
    return solve_by(sums, "as_of", PLAYER_FEATURES, "fp")
