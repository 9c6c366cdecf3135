"""Runnable jobs: each takes a Spark session and an archive folder (plus its own
parameters) and returns the job's result as a lazy DataFrame.

``as_of`` is always a parameter, never the clock; when omitted it is the
archive's latest slate date (see ``Archive.slate_date``). History means the
as_of season's rows dated before as_of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scoring import SCORED_STATS
from courtside.operators import accuracy, aliases, consensus, facts, form, grouping, keys, lines, pricing, ratings, vendor
from courtside.operators.facts import PLAYER_GAME_COLUMNS
from courtside.plans import extraction
from courtside.plans.archive import Archive
from courtside.sources.sinks import archive_store, materialize, stored_by_date, stored_table


# -- ingest -----------------------------------------------------------------
def ingest_player_games(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Typed, scored, de-duplicated player games with canonical keys,
    written by game_date under ``store`` (by default the archive's own, which the
    nightly replay keeps current) and returned as stored. The table is replaced as
    a whole, so a date that has left the input is gone from it too."""
    path = f"{store or archive_store(spark, folder)}/player_games"
    return stored_by_date(Archive(spark, folder).player_games, path, whole=True)


def ingest_team_offense(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per team and game: offensive totals, possessions, team fantasy points;
    written by game_date and returned as stored."""
    path = f"{store or archive_store(spark, folder)}/team_offense"
    return stored_by_date(Archive(spark, folder).team_offense, path, whole=True)


def ingest_team_defense(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per team and game: the opponent's offensive totals (what was allowed);
    written by game_date and returned as stored."""
    path = f"{store or archive_store(spark, folder)}/team_defense"
    return stored_by_date(Archive(spark, folder).team_defense, path, whole=True)


def box_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw box lines not used as player lines, with the reason."""
    a = Archive(spark, folder)
    return facts.box_line_rejects(a.inputs.box_lines, a.inputs.name_aliases)


def late_box_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Team box lines first fetched after the end of the day after the game."""
    return facts.late_box_lines(Archive(spark, folder).inputs.box_lines)


# -- keys -------------------------------------------------------------------
def player_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw player spelling with its canonical key."""
    return keys.player_name_keys(Archive(spark, folder).inputs)


def team_code_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw team string with its canonical code."""
    return keys.team_code_keys(Archive(spark, folder).inputs)


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Player keys in the salary, minutes and vendor feeds that match nobody who
    ever played, each with the player it most likely means."""
    a = Archive(spark, folder)
    i = a.inputs
    listed = a.salaries.select("player", "game_date").unionByName(
        keys.with_player_key(i.minutes_feeds, "player", "key", i.name_aliases).select(F.col("key").alias("player"), "game_date")
    ).unionByName(vendor.keyed_sheets(i.vendor_sheets, i.position_aliases, i.name_aliases).select("player", "game_date"))
    played = materialize(a.player_games.select("player", "game_date").distinct())
    return aliases.suggest_aliases(materialize(listed.where("player IS NOT NULL").distinct()), played)


def roster_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One current team and position (g, wing, big) per player."""
    return Archive(spark, folder).roster_dim


# -- salaries, lines, minutes -------------------------------------------------
def salary_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Dated salaries of both sites, one row per site, date and player,
    written by game_date, replacing the table, and returned as stored."""
    return stored_by_date(Archive(spark, folder).salaries, store or f"{archive_store(spark, folder)}/salaries", whole=True)


def salary_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Low / Mid / High label of every main-site salary."""
    return pricing.salary_tiers(Archive(spark, folder).dk_salaries)


def salary_change(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Slate salary minus the player's earlier mean salary."""
    a = Archive(spark, folder)
    return pricing.salary_change(a.dk_salaries, a.slate_date(as_of))


def priced_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Player games with that day's main-site salary and value per $1,000."""
    return Archive(spark, folder).priced_games


def latest_game_lines(spark: SparkSession, folder: str, cutoff=None, store: str | None = None) -> DataFrame:
    """Latest bookmaker line per team and date (at or before cutoff), written by
    game_date and returned as stored. With a cutoff only the dates that have
    lines by then are overwritten and returned; without one the table is replaced."""
    path = store or f"{archive_store(spark, folder)}/game_lines"
    return stored_by_date(Archive(spark, folder).game_lines(cutoff), path, whole=cutoff is None)


def matchups(spark: SparkSession, folder: str) -> DataFrame:
    """One opponent per team and date from the day's lines."""
    return lines.matchups(Archive(spark, folder).latest_lines)


def team_games_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Team games with the bookmaker's team and game totals."""
    a = Archive(spark, folder)
    return lines.team_games_with_lines(a.team_offense, a.latest_lines)


def minutes_consensus(spark: SparkSession, folder: str, missing: str = "zero") -> DataFrame:
    """Mean and low projected minutes across the three feeds."""
    a = Archive(spark, folder)
    return consensus.minutes_consensus(a.inputs.minutes_feeds, a.inputs.name_aliases, missing)


def feed_disagreement(spark: SparkSession, folder: str, a: str = "dc", b: str = "nf") -> DataFrame:
    """Players in two minutes feeds ranked by how far the feeds disagree."""
    arc = Archive(spark, folder)
    return consensus.feed_disagreement(arc.inputs.minutes_feeds, arc.inputs.name_aliases, a, b)


def minutes_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per priced date and minutes feed: priced players, players the feed
    lists, priced players it covers, and the feed standing in when it is
    empty, so a failed feed is seen before the consensus hides it."""
    a = Archive(spark, folder)
    latest = consensus.latest_feed_rows(a.inputs.minutes_feeds, a.inputs.name_aliases)
    return consensus.feed_coverage(latest, a.dk_salaries)


def vendor_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor sheets with canonical keys, ranked by projection within a date."""
    i = Archive(spark, folder).inputs
    return vendor.vendor_projections(i.vendor_sheets, i.position_aliases, i.name_aliases)


def vendor_value(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor projected fantasy points per $1,000 of main-site salary."""
    return Archive(spark, folder).vendor_values


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and errors of every source of projected minutes and fantasy points
    (the minutes feeds, their consensus, the vendor sheets and the stored
    forecast pages) against what players did, month by month."""
    a = Archive(spark, folder)
    i = a.inputs
    latest = consensus.latest_feed_rows(i.minutes_feeds, i.name_aliases)
    pages = extraction.stat_projections(i)
    sheets = vendor.keyed_sheets(i.vendor_sheets, i.position_aliases, i.name_aliases)
    dc_points = F.when(F.col("source") == "dc", F.col("projected_fp"))
    forecasts = accuracy.forecasts_of(a.minutes, "consensus", minutes="mp")
    for rows in (
        accuracy.forecasts_of(latest.where(F.col("source").isin(*consensus.FEEDS)), F.col("source"), minutes="minutes", fp=dc_points),
        accuracy.forecasts_of(pages, "stat_pages", minutes="minutes", fp="fp"),
        accuracy.forecasts_of(sheets, "sheet", fp="fp"),
    ):
        forecasts = forecasts.unionByName(rows)
    return accuracy.forecast_accuracy(forecasts, a.player_games)


# -- ratings and form ---------------------------------------------------------
def offense_per48(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Season scoring rates per 48 team minutes."""
    a = Archive(spark, folder)
    return ratings.offense_per48(a.history(a.team_offense, a.slate_date(as_of)))


def _allowances(a: Archive, as_of) -> DataFrame:
    off = a.history(a.team_offense, as_of)
    return ratings.defense_allowances(a.history(a.team_defense, as_of), ratings.offense_per48(off))


def defense_allowances(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Opponent-adjusted per-48 allowances per team."""
    a = Archive(spark, folder)
    return _allowances(a, a.slate_date(as_of))


def defense_vs_position(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Fantasy points per minute conceded relative to the league, by position."""
    a = Archive(spark, folder)
    return ratings.defense_vs_position(a.history(a.player_games, a.slate_date(as_of)))


def _slate_teams(a: Archive, as_of) -> DataFrame:
    return (
        a.dk_salaries.where((F.col("game_date") == F.lit(as_of)) & F.col("team").isNotNull())
        .select("team").distinct()
    )


def value_by_position(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Mean value conceded by each slate team to each position."""
    a = Archive(spark, folder)
    d = a.slate_date(as_of)
    return ratings.value_by_position(a.history(a.priced_games, d), _slate_teams(a, d))


def value_by_cluster(spark: SparkSession, folder: str, as_of=None, clusters: str | None = None) -> DataFrame:
    """Mean value conceded by each slate team per salary tier and cluster.
    ``clusters`` is the path of a table that stands in for player_clusters,
    such as the one that group_players writes."""
    a = Archive(spark, folder)
    d = a.slate_date(as_of)
    if clusters is not None:
        a.inputs.player_clusters = spark.read.parquet(clusters)
    return ratings.value_by_cluster(a.history(a.priced_games, d), a.clusters, _slate_teams(a, d))


def _slate_matchups(a: Archive, as_of) -> DataFrame:
    return lines.matchups(a.latest_lines).where(F.col("game_date") == F.lit(as_of))


def team_projection_ratio(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Ratio projection of each slate team's fantasy points."""
    a = Archive(spark, folder)
    d = a.slate_date(as_of)
    return ratings.team_projection_ratio(
        a.history(a.team_offense, d), a.history(a.team_defense, d), _slate_matchups(a, d)
    )


def season_usage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each player's season mean usage."""
    a = Archive(spark, folder)
    return form.season_usage(a.history(a.player_games, a.slate_date(as_of)))


def form_fppm(spark: SparkSession, folder: str, as_of=None, n: int = 10, order: str = "earliest") -> DataFrame:
    """Fantasy points per minute over each player's first n games."""
    a = Archive(spark, folder)
    return form.form_fppm(a.history(a.player_games, a.slate_date(as_of)), n, order)


def form_usage(spark: SparkSession, folder: str, as_of=None, n: int = 10, order: str = "earliest") -> DataFrame:
    """Mean usage over each player's first n games."""
    a = Archive(spark, folder)
    return form.form_usage(a.history(a.player_games, a.slate_date(as_of)), n, order)


def stat_moments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per-player means and deviations of the scored stats (20+ minute games)."""
    a = Archive(spark, folder)
    return form.stat_moments(a.history(a.player_games, a.slate_date(as_of)))


def group_players(spark: SparkSession, folder: str, as_of=None, seed: int = 7, store: str | None = None) -> DataFrame:
    """The season's regular players in six groups of similar production, written
    as a table that can stand in for player_clusters."""
    means = [f"{s}_mean" for s in SCORED_STATS]
    groups = grouping.group_players(stat_moments(spark, folder, as_of).select("player", *means), means, seed)
    return stored_table(groups, store or f"{archive_store(spark, folder)}/player_groups")


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "DataFrame", "SparkSession", "F", "Archive", "annotations", "PLAYER_GAME_COLUMNS",
    "SCORED_STATS", "accuracy", "aliases", "extraction", "consensus", "facts", "form", "grouping", "keys", "lines", "pricing", "ratings", "vendor",
)]
