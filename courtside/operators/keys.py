"""Canonical player and team keys, and the roster dimension.

Feeds spell players and teams differently; every job joins on the keys built
here. Alias tables are dimension DataFrames joined on the executors, never
collected into a driver-side dict. Joins against them carry no broadcast hint:
the adaptive planner broadcasts them from their measured size and falls back to
a shuffle join when they outgrow the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.keys import clean_player_name, clean_team_code


def player_alias_map(name_aliases: DataFrame) -> DataFrame:
    """alias_key -> canonical_key for kind 'player', both sides keyed alike.
    A keyed alias with several canonicals maps to the smallest one, so the
    lookup stays one row per alias."""
    return (
        name_aliases.where(F.col("kind") == "player")
        .select(
            clean_player_name("alias").alias("alias_key"),
            clean_player_name("canonical").alias("canonical_key"),
        )
        .groupBy("alias_key")
        .agg(F.min("canonical_key").alias("canonical_key"))
    )


def team_alias_map(name_aliases: DataFrame) -> DataFrame:
    """lower(alias) -> lower(canonical) for kind 'team', one row per alias."""
    return (
        name_aliases.where(F.col("kind") == "team")
        .select(F.lower("alias").alias("alias_key"), F.lower("canonical").alias("canonical_key"))
        .groupBy("alias_key")
        .agg(F.min("canonical_key").alias("canonical_key"))
    )


def _apply_alias(df: DataFrame, key_col: str, aliases: DataFrame) -> DataFrame:
    """Replace key_col by its alias's canonical; a miss keeps the key. One
    step, never chained. The row count never changes (aliases are key-unique)."""
    tmp = f"__canon_{key_col}"
    a = aliases.select(F.col("alias_key").alias(f"__alias_{key_col}"), F.col("canonical_key").alias(tmp))
    return (
        df.join(a, df[key_col] == a[f"__alias_{key_col}"], "left")
        .withColumn(key_col, F.coalesce(F.col(tmp), F.col(key_col)))
        .drop(tmp, f"__alias_{key_col}")
    )


def with_player_key(df: DataFrame, raw_col: str, out_col: str, name_aliases: DataFrame) -> DataFrame:
    """Add out_col, the canonical player key of raw_col."""
    return _apply_alias(df.withColumn(out_col, clean_player_name(raw_col)), out_col, player_alias_map(name_aliases))


def with_team_key(df: DataFrame, raw_col: str, out_col: str, name_aliases: DataFrame) -> DataFrame:
    """Add out_col, the canonical lower-case team code of raw_col."""
    return _apply_alias(df.withColumn(out_col, clean_team_code(raw_col)), out_col, team_alias_map(name_aliases))


def with_team_keys(df: DataFrame, pairs: list[tuple[str, str]], name_aliases: DataFrame) -> DataFrame:
    """Key several team columns with one alias map (one join per column)."""
    amap = team_alias_map(name_aliases)
    for raw_col, out_col in pairs:
        df = _apply_alias(df.withColumn(out_col, clean_team_code(raw_col)), out_col, amap)
    return df


def position_map(position_aliases: DataFrame) -> DataFrame:
    """Raw position -> g, wing or big. The table is fixed in size (one row per
    raw spelling), so it is broadcast explicitly."""
    return F.broadcast(
        position_aliases.groupBy("alias").agg(F.min("canonical").alias("canonical"))
    )


def with_position(df: DataFrame, raw_col: str, out_col: str, position_aliases: DataFrame) -> DataFrame:
    """Add out_col, the canonical position of raw_col (exact match), null when
    raw_col is null or unmapped."""
    pm = position_map(position_aliases).select(
        F.col("alias").alias("__pos_alias"), F.col("canonical").alias("__pos_canon")
    )
    return (
        df.join(pm, df[raw_col] == pm["__pos_alias"], "left")
        .withColumn(out_col, F.col("__pos_canon"))
        .drop("__pos_alias", "__pos_canon")
    )


def _raw_player_strings(inputs) -> DataFrame:
    box = inputs.box_lines.where(F.col("player") != "Reserves").select("player")
    parts = [
        box,
        inputs.salary_files.select("player"),
        inputs.minutes_feeds.select("player"),
        inputs.vendor_sheets.select("player"),
        inputs.rosters.select("player"),
        inputs.player_clusters.select("player"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("player").isNotNull()).distinct()


def player_name_keys(inputs) -> DataFrame:
    """One row per distinct raw player string seen in any feed, with the
    canonical key used to join feeds. The distinct runs before the key is
    computed, so the alias join touches each spelling once."""
    raw = _raw_player_strings(inputs).withColumnRenamed("player", "raw_name")
    return with_player_key(raw, "raw_name", "player_key", inputs.name_aliases).select("raw_name", "player_key")


def team_code_keys(inputs) -> DataFrame:
    """One row per distinct raw team string seen in feeds, with its code."""
    cols = [
        inputs.box_lines.select(F.col("team").alias("raw_team")),
        inputs.box_lines.select(F.col("opp").alias("raw_team")),
        inputs.salary_files.select(F.col("team").alias("raw_team")),
        inputs.line_snapshots.select(F.col("team").alias("raw_team")),
        inputs.line_snapshots.select(F.col("opponent").alias("raw_team")),
        inputs.vendor_sheets.select(F.col("team").alias("raw_team")),
        inputs.vendor_sheets.select(F.col("opponent").alias("raw_team")),
        inputs.rosters.select(F.col("team").alias("raw_team")),
    ]
    raw = cols[0]
    for c in cols[1:]:
        raw = raw.unionByName(c)
    raw = raw.where(F.col("raw_team").isNotNull()).distinct()
    return with_team_key(raw, "raw_team", "team_key", inputs.name_aliases).select("raw_team", "team_key")


def roster_positions(rosters: DataFrame, position_aliases: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """One current team and canonical position per player key: the listing with
    the latest listed_at wins, a tie goes to the greatest team code."""
    keyed = with_player_key(rosters, "player", "player_key", name_aliases).withColumn("team_lc", F.lower("team"))
    keyed = with_position(keyed, "pos", "pos_key", position_aliases)
    return (
        keyed.groupBy("player_key")
        .agg(
            F.max_by(
                F.struct(F.col("team_lc").alias("team"), F.col("pos_key").alias("pos")),
                F.struct("listed_at", "team_lc"),
            ).alias("w")
        )
        .select(F.col("player_key").alias("player"), F.col("w.team").alias("team"), F.col("w.pos").alias("pos"))
    )
