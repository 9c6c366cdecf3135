"""Replaying the daily sheet for all past slates, and what is built on the replay."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.numeric import season_start
from courtside.operators import consensus, facts, lineups, lines, models, pricing, replay, slate
from courtside.operators.models import PLAYER_FEATURES, TEAM_FEATURES
from courtside.plans.archive import Archive
from courtside.sources.sinks import archive_store, materialize, stored_by_date

SHEET_COLUMNS = ["game_date", "player", "dk_salary", "mp", "model_fp", "vendor_fp", "blend_fp", "blend_value", "rank"]


def _by_date(df: DataFrame, store: str, name: str) -> DataFrame:
    """Store a table of slates under their dates and return it with the date as as_of."""
    return stored_by_date(df.withColumnRenamed("as_of", "game_date"), os.path.join(store, name), whole=True).withColumnRenamed("game_date", "as_of")


def past_sheets(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The projection sheet of every date with main-site salaries and projected minutes, each from games of its
    season before it, as stored under ``store`` by date. Beside the sheets lie what they rest on, also by
    date: player_form, team_ratings, player_models, and the team projections of the day."""
    return _sheets_and_games(spark, folder, store)[0]


def _sheets_and_games(spark: SparkSession, folder: str, store: str) -> tuple[DataFrame, DataFrame]:
    """The past sheets (see ``past_sheets``), and the stored player games from the first sheet's season on."""
    a = Archive(spark, folder)
    feeds = materialize(consensus.latest_feed_rows(a.inputs.minutes_feeds, a.inputs.name_aliases))
    # Minutes are projected for some dates only, and salaries of other dates are not needed.
    a.inputs.salary_files = pricing.files_of_dates(a.inputs.salary_files, F.broadcast(feeds.select("game_date").distinct()))
    priced = a.dk_salaries.select("game_date", "player", "team", F.col("salary").alias("dk_salary")).join(
        consensus.blended_minutes(feeds).where("mp > 5").select("game_date", "player", "mp"), ["game_date", "player"])
    priced = materialize(priced)
    slates = priced.select("game_date").distinct()
    first = slates.agg(F.min("game_date")).first()[0]
    since = F.lit(None) if first is None else F.lit(season_start(first))
    games = materialize(a.player_games.where(F.col("game_date") >= since))
    game_lines = materialize(a.latest_lines)
    offense = materialize(facts.team_offense(games))

    form = _by_date(replay.player_form(games, slates), store, "player_form")
    allowances = _by_date(replay.team_ratings(offense, slates), store, "team_ratings")
    player_models = _by_date(replay.player_models(games, game_lines, form, allowances), store, "player_models")
    allowed = allowances.select(F.col("as_of").alias("game_date"), F.col("team").alias("opp"), F.col("fp").alias("opp_fp_allowance"))

    teams = game_lines.join(F.broadcast(slates), "game_date").select("game_date", "team", "opp", "team_total").join(allowed, ["game_date", "opp"], "left")
    team_models = materialize(replay.team_models(offense, game_lines, slates, allowances)).withColumnRenamed("as_of", "game_date")
    projected = models.predict_by(teams, team_models, "game_date", TEAM_FEATURES, "team_fp_model")
    stored_by_date(projected, os.path.join(store, "team_projections"), whole=True)

    vendor = consensus.valued_points(feeds, priced.withColumnRenamed("dk_salary", "salary"))
    rows = priced.join(lines.matchups(game_lines), ["game_date", "team"], "left")
    rows = rows.join(game_lines.select("game_date", "team", "team_total"), ["game_date", "team"], "left")
    rows = rows.join(allowed, ["game_date", "opp"], "left")
    rows = rows.join(form.select(F.col("as_of").alias("game_date"), "player", "usg", "fppm"), ["game_date", "player"], "left")
    rows = rows.join(vendor.select("game_date", "player", "vendor_fp"), ["game_date", "player"], "left")
    rows = models.predict_by(rows, player_models.withColumnRenamed("as_of", "game_date"), "game_date", PLAYER_FEATURES, "model_fp")
    sheets = slate.ranked(slate.blend(rows), within=("game_date",)).select(*SHEET_COLUMNS)
    return stored_by_date(sheets, os.path.join(store, "sheets"), whole=True), games


def projection_backtest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every past sheet (see ``past_sheets``, by default in the archive's store) beside what the players did.

    actual_mp and actual_fp are null when the player has no game on the date, or several (namesakes); error is
    the blended projection minus the actual points. Games from a date on change only its actual columns."""
    sheets, games = _sheets_and_games(spark, folder, store or os.path.join(archive_store(spark, folder), "backtest"))
    once = games.groupBy("game_date", "player").agg(
        F.count(F.lit(1)).alias("n"), F.max("mp").alias("actual_mp"), F.max("fp").alias("actual_fp")).where("n = 1").drop("n")
    return sheets.join(once, ["game_date", "player"], "left").select(
        *SHEET_COLUMNS, "actual_mp", "actual_fp", (F.col("blend_fp") - F.col("actual_fp")).alias("error"))


def slate_lineups(spark: SparkSession, folder: str, salary_cap: int = 50_000, store: str | None = None) -> DataFrame:
    """For every past slate the eight players of most projected points under the salary cap, and what they scored."""
    players = projection_backtest(spark, folder, store).where("blend_fp IS NOT NULL AND dk_salary IS NOT NULL").select(
        "game_date", "player", F.col("dk_salary").alias("salary"), F.col("blend_fp").alias("fp"), "actual_fp")
    return lineups.best_lineups(players, salary_cap)
