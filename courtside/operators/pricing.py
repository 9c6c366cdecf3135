"""Salaries: dated history from daily salary files, price tiers, salary change,
and salary-joined player games (the base of every value rating)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.numeric import date_from_file_label, parse_money, round_half_even
from courtside.functions.scoring import value_per_1000
from courtside.operators.keys import with_player_key

# The main salary site, whose price every value is measured against.
MAIN_SITE = "dk"


def file_date(source_file: Column) -> Column:
    """The date of a salary file ``site/SEASON/MonDD_...``: the label before
    the first '_' placed in the season's first year for Aug-Dec and its
    second otherwise; null when it does not parse."""
    file_name = F.substring_index(source_file, "/", -1)
    season = F.substring_index(F.substring_index(source_file, "/", 2), "/", -1)
    return date_from_file_label(F.substring_index(file_name, "_", 1), season)


def files_of_dates(salary_files: DataFrame, dates: DataFrame) -> DataFrame:
    """The salary file rows of the given dates (game_date). Each file name is dated once, not each row; a file holds a
    whole price list, so the names are few beside the rows and are broadcast."""
    # As a generated row, the date is worked out after distinct; as a plain column a filter would ask it of every row.
    dated = F.inline(F.array(F.struct(file_date(F.col("source_file")).alias("game_date"))))
    names = salary_files.select("source_file").distinct().select("source_file", dated)
    wanted = names.join(dates, "game_date", "left_semi").select("source_file")
    return salary_files.join(F.broadcast(wanted), "source_file", "left_semi")


def dated_salary_rows(salary_files: DataFrame) -> DataFrame:
    """Salary file rows with the file's date and the parsed price; rows whose
    date or price does not parse are dropped."""
    # As a generated row, date and price are worked out once; as plain columns the filter would repeat the work.
    parsed = F.struct(file_date(F.col("source_file")).alias("game_date"), parse_money("salary").alias("salary"))
    rows = salary_files.select("site", "player", F.lower("team").alias("team_raw"), F.inline(F.array(parsed)))
    return rows.where(F.col("salary").isNotNull() & F.col("game_date").isNotNull()).select(
        "site", "game_date", "player", "team_raw", "salary")


def main_site_dates(salary_files: DataFrame) -> DataFrame:
    """The distinct dates that have a main-site salary. Only the file name,
    site and price columns are read and each distinct file name is dated
    once, so the search never touches player keys."""
    priced = salary_files.where((F.col("site") == MAIN_SITE) & parse_money("salary").isNotNull())
    dates = priced.select("source_file").distinct().select(file_date(F.col("source_file")).alias("game_date"))
    return dates.where(F.col("game_date").isNotNull()).distinct()


def salary_history(salary_files: DataFrame, roster_dim: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """One row per (site, game_date, player key).

    The date lives only in the file name: ``site/SEASON/MonDD_...``; the label
    before the first '_' is placed in the season's first year for Aug-Dec and
    its second otherwise. A player listed twice on one date keeps the lower
    price. A missing team falls back to the player's roster team."""
    rows = dated_salary_rows(salary_files)
    rows = with_player_key(rows, "player", "player_key", name_aliases)
    best = rows.groupBy("site", "game_date", "player_key").agg(
        F.min_by(F.struct("salary", "team_raw"), F.struct("salary", F.col("team_raw").isNull(), "team_raw")).alias("w")
    )
    rd = roster_dim.select(F.col("player").alias("__rp"), F.col("team").alias("__rteam"))
    out = best.join(rd, best["player_key"] == rd["__rp"], "left")
    return out.select(
        "site", "game_date", F.col("player_key").alias("player"),
        F.coalesce(F.col("w.team_raw"), F.col("__rteam")).alias("team"),
        F.col("w.salary").alias("salary"),
    )


def main_site(salaries: DataFrame) -> DataFrame:
    return salaries.where(F.col("site") == MAIN_SITE)


def salary_tiers(dk_salaries: DataFrame) -> DataFrame:
    """Low / Mid / High by the price rounded half-even to the nearest 1000."""
    rounded = round_half_even("salary", -3).cast("int")
    return dk_salaries.select("game_date", "player", "salary", rounded.alias("rounded")).withColumn(
        "tier", tier_of(F.col("rounded"))
    )


def tier_of(rounded: F.Column) -> F.Column:
    return F.when(rounded <= 5000, "Low").when(rounded >= 9000, "High").otherwise("Mid")


def salary_change(dk_salaries: DataFrame, as_of: dt.date) -> DataFrame:
    """For players priced above 3000 on as_of: as_of price minus the mean of
    their earlier prices (half-even to 100); null with no earlier date. One
    grouped pass over the player's dates up to as_of."""
    hist = dk_salaries.where(F.col("game_date") <= F.lit(as_of))
    agg = hist.groupBy("player").agg(
        F.max(F.when(F.col("game_date") == F.lit(as_of), F.col("salary"))).alias("salary"),
        F.avg(F.when(F.col("game_date") < F.lit(as_of), F.col("salary").cast("double"))).alias("past_avg"),
    )
    past_mean = round_half_even("past_avg", -2)
    return agg.where(F.col("salary") > 3000).select(
        "player", "salary", past_mean.alias("past_mean"),
        (F.col("salary").cast("double") - past_mean).alias("salary_change"),
    )


def priced_player_games(games: DataFrame, dk_salaries: DataFrame) -> DataFrame:
    """Player games with that day's main-site salary; unpriced games drop out."""
    s = dk_salaries.select(F.col("player").alias("__sp"), F.col("game_date").alias("__sd"), "salary")
    j = games.join(s, (games["player"] == s["__sp"]) & (games["game_date"] == s["__sd"]), "inner")
    return j.select(
        "game_id", "game_date", "player", "team", "opp", "pos", "mp", "fp", "salary",
        value_per_1000(F.col("fp"), F.col("salary")).alias("value"),
    )
