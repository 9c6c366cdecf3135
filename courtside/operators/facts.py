"""Box-score ingest: raw scraped lines to the player-game and team fact tables.

Plan shape. The raw lines are checked and keyed with narrow expressions. The
re-scrape de-duplication is a grouped ``max_by`` per (game, team, date,
player key): a partial aggregate runs before the shuffle, so exact copies
collapse map-side and even a huge group of copies reaches the exchange as one
row per map task. The kept lines are then clustered once by (game_id, team,
game_date), which serves both the team sums behind usage and the team totals,
so those need no further exchange. The one hot raw value ('Reserves'
sub-headers) is filtered before any exchange.

A game is played on one date, so the grouping keys also carry game_date: it
names the same rows, and it lets a date filter on any fact (a season's
history, one night's replay) be pushed through the aggregates to the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.numeric import CLOCK, clock_minutes, int_cell, round_half_even, safe_ratio
from courtside.functions.scoring import COUNT_COLS, base_points, fantasy_points, shooting_pct
from courtside.operators.keys import roster_positions, with_player_key

HEADER_NAME = "Reserves"

# Counting cells that must hold a whole number; plus_minus may be blank (0).
STRICT_CELLS = [c for c in COUNT_COLS if c != "plus_minus"]

PLAYER_GAME_COLUMNS = [
    "game_id", "game_date", "player", "team", "opp", "pos",
    *COUNT_COLS,
    "mp", "fg_pct", "fg3_pct", "ft_pct", "usg", "fp", "fppm",
]

TEAM_TOTAL_COLUMNS = [
    "team", "game_date", "opp", *COUNT_COLS, "mp", "poss", "fg_pct", "fg3_pct", "ft_pct", "fp",
]


# The counting cells of nearly every player line, each followed by a comma.
WHOLE_CELLS = "^(?:[+-]?[0-9]{1,9},){%d}$" % len(COUNT_COLS)


def checked_lines(box_lines: DataFrame) -> DataFrame:
    """Each raw line with its typed cells and the first reason it cannot be a
    player line ('header', 'did_not_play', 'bad_cell'), or null.

    One pattern over all cells together clears a line; only where it fails are
    the cells looked at one by one."""
    blank = F.col("plus_minus").isNull() | (F.trim("plus_minus") == "")
    cells = {c: F.col(c) for c in STRICT_CELLS} | {"plus_minus": F.when(blank, F.lit("0")).otherwise(F.col("plus_minus"))}
    together = F.concat(*[part for c in COUNT_COLS for part in (cells[c], F.lit(","))])
    bad_cell = ~F.coalesce(together.rlike(WHOLE_CELLS), F.lit(False)) & F.exists(
        F.array(*cells.values()), lambda c: int_cell(c).isNull())
    reason = (
        F.when(F.col("player") == HEADER_NAME, F.lit("header"))
        .when(~F.col("clock").rlike(CLOCK), F.lit("did_not_play"))
        .when(bad_cell, F.lit("bad_cell"))
    )
    return box_lines.select(
        "game_id", "game_date", "team", "opp", "row_no", "player", "clock", "fetched_at",
        *[F.trim(cells[c]).try_cast("int").alias(f"{c}_n") for c in COUNT_COLS],
        reason.alias("reason"),
    )


LINE_KEY = ["game_id", "team_key", "game_date", "player_key"]


def _usable_lines(box_lines: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Lines that can be player lines, with their player and team keys."""
    lines = checked_lines(box_lines).where(F.col("reason").isNull()).drop("reason")
    return with_player_key(lines, "player", "player_key", name_aliases).withColumn("team_key", F.lower("team"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """One line per (game_id, team, game_date, player key): the latest fetch,
    then the lowest row_no. Rows that agree on both are copies, so the pick is
    unique up to copies."""
    rest = [c for c in lines.columns if c not in (*LINE_KEY, "fetched_at", "row_no")]
    # The order comes first in the row itself, so that nothing is exchanged twice.
    latest = F.max(F.struct("fetched_at", (-F.col("row_no")).alias("first_row"), *rest)).alias("__w")
    values = {"row_no": -F.col("__w.first_row")}
    return lines.groupBy(*LINE_KEY).agg(latest).select(
        *LINE_KEY, *[values.get(c, F.col(f"__w.{c}")).alias(c) for c in lines.columns if c not in LINE_KEY])


def player_games(box_lines: DataFrame, rosters: DataFrame, position_aliases: DataFrame,
                 name_aliases: DataFrame) -> DataFrame:
    """The player-game fact table: one row per (game_id, team, player key).

    The latest fetch of a line wins. Minutes are the clock half-even to 0.1;
    fp is the scoring formula with bonuses; usg = u * TM / (TU * mp * 5) with
    u = fga + 0.44 fta + tov and TM, TU the team's sums; fppm and usg are null
    for a zero-minute line. The position is the roster's."""
    kept = kept_lines(_usable_lines(box_lines, name_aliases).drop("player", "team"))
    return score_player_lines(kept, rosters, position_aliases, name_aliases)


def score_player_lines(kept: DataFrame, rosters: DataFrame, position_aliases: DataFrame,
                       name_aliases: DataFrame) -> DataFrame:
    """Type and score de-duplicated, keyed lines (see ``player_games``)."""
    stats = {c: F.col(f"{c}_n") for c in COUNT_COLS}
    df = kept.select(
        "game_id", "game_date",
        F.col("player_key").alias("player"),
        F.col("team_key").alias("team"),
        F.lower("opp").alias("opp"),
        *[stats[c].alias(c) for c in COUNT_COLS],
        clock_minutes("clock").alias("mp"),
    )
    # Exact decimal sums, so the team totals do not depend on summation order.
    u_dec = F.col("fga").cast("decimal(12,2)") + F.lit(Decimal("0.44")) * F.col("fta") + F.col("tov")
    team = Window.partitionBy("game_id", "team", "game_date")
    df = (
        df.withColumn("u", u_dec)
        .withColumn("team_mp", F.sum(F.col("mp").cast("decimal(12,1)")).over(team).cast("double"))
        .withColumn("team_u", F.sum("u").over(team).cast("double"))
    )
    usg = safe_ratio(F.col("u").cast("double") * F.col("team_mp"),
                     F.col("team_u") * F.col("mp") * F.lit(5.0))
    df = df.withColumns({
        "fg_pct": shooting_pct("fg", "fga"),
        "fg3_pct": shooting_pct("fg3", "fg3a"),
        "ft_pct": shooting_pct("ft", "fta"),
        "fp": fantasy_points(),
        "usg": F.when(F.col("mp") != 0, round_half_even(usg, 3)),
    })
    df = df.withColumn("fppm", safe_ratio(F.col("fp"), F.col("mp")))
    pos = roster_positions(rosters, position_aliases, name_aliases).select(
        F.col("player").alias("__rp"), F.col("pos")
    )
    df = df.join(pos, df["player"] == pos["__rp"], "left").drop("__rp")
    return df.select(*PLAYER_GAME_COLUMNS)


def team_offense(games: DataFrame) -> DataFrame:
    """Per team and game: sums of the counting stats and of the rounded
    minutes, shooting percentages from the sums (unrounded), possessions and
    bonus-free team fantasy points. Grouping by (game_id, team, ...) reuses the
    ingest's partitioning, so the totals need no extra exchange."""
    sums = [F.sum(c).cast("long").alias(c) for c in COUNT_COLS]
    agg = games.groupBy("game_id", "team", "game_date", "opp").agg(
        *sums, F.sum(F.col("mp").cast("decimal(14,1)")).cast("double").alias("mp")
    )
    poss_dec = (
        (F.col("fga") - F.col("orb") + F.col("tov")).cast("decimal(20,1)")
        + F.lit(Decimal("0.4")) * F.col("fta")
    )
    return agg.select(
        "team", "game_date", "opp", *COUNT_COLS, "mp",
        poss_dec.cast("double").alias("poss"),
        shooting_pct("fg", "fga", None).alias("fg_pct"),
        shooting_pct("fg3", "fg3a", None).alias("fg3_pct"),
        shooting_pct("ft", "fta", None).alias("ft_pct"),
        base_points().alias("fp"),
    )


def team_defense(offense: DataFrame) -> DataFrame:
    """A team's defensive row is its opponent's offensive row with team and opp
    swapped: a projection, no second aggregate and no join."""
    cols = [c for c in TEAM_TOTAL_COLUMNS if c not in ("team", "opp")]
    return offense.select(F.col("opp").alias("team"), "game_date", F.col("team").alias("opp"), *cols).select(
        *TEAM_TOTAL_COLUMNS
    )


REJECT_COLUMNS = ["game_id", "game_date", "team", "row_no", "player", "reason"]

# Superseded copies of one line are emitted in chunks of at most this many
# rows, each chunk expanded by its own task.
COPY_CHUNK = 10_000


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row of df repeated count_col times. Counts are split into chunks
    that are spread over the cluster before they are expanded, so a line
    copied a billion times does not expand in one task."""
    chunked = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / COPY_CHUNK).cast("int")))
    ).withColumn("__n", F.least(F.lit(COPY_CHUNK), F.col(count_col) - F.col("__chunk") * COPY_CHUNK))
    dealt = chunked.repartition("game_id", "team", "row_no", "__chunk")
    return dealt.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n")))).drop("__chunk", "__n", "__i")


def rejected_lines(box_lines: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Every raw line the ingest does not use as a player line, with the first
    reason that applies: header, did_not_play, bad_cell or superseded.

    Superseded lines are counted per stored line (game, team, row, fetch) with
    a partial aggregate, matched to the kept line of their player key, and
    emitted once per copy that is not the kept one."""
    checked = checked_lines(box_lines)
    failed = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    usable = _usable_lines(box_lines, name_aliases)
    copies = usable.groupBy(*LINE_KEY, "team", "row_no", "fetched_at", "player").agg(F.count(F.lit(1)).alias("__c"))
    kept = kept_lines(usable).select(*LINE_KEY, F.col("fetched_at").alias("__kf"), F.col("row_no").alias("__kr"))
    matched = copies.join(kept, LINE_KEY, "inner")
    is_kept = (F.col("fetched_at") == F.col("__kf")) & (F.col("row_no") == F.col("__kr"))
    surplus = matched.withColumn("__extra", F.col("__c") - F.when(is_kept, 1).otherwise(0)).where(F.col("__extra") > 0)
    superseded = _repeat_rows(surplus.select(*REJECT_COLUMNS[:-1], "__extra"), "__extra").select(
        *REJECT_COLUMNS[:-1], F.lit("superseded").alias("reason")
    )
    return failed.unionByName(superseded)


def box_line_rejects(box_lines: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """The rejected lines as a report, without their date."""
    return rejected_lines(box_lines, name_aliases).drop("game_date")


def late_box_lines(box_lines: DataFrame) -> DataFrame:
    """Per game and team, lines first fetched after the end of the day after
    the game: the rows a daily run would have missed."""
    lines = box_lines.where(F.col("player") != HEADER_NAME)
    agg = lines.groupBy("game_id", "team").agg(
        F.min("game_date").alias("game_date"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    cutoff = F.to_timestamp(F.date_add("game_date", 2))
    return agg.where(F.col("first_fetched_at") > cutoff).select(
        "game_id", "team", "game_date", F.col("first_fetched_at").cast("timestamp").alias("first_fetched_at"),
        F.datediff(F.to_date("first_fetched_at"), F.col("game_date")).cast("int").alias("lag_days"),
        "n_rows",
    )
