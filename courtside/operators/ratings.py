"""Team ratings over a season's history: per-48 scoring rates, opponent-adjusted
defensive allowances, fantasy points conceded by position, value conceded by
position and by salary tier and player cluster, and the ratio team projection.

Every rating is a ratio of sums or a mean computed as one grouped aggregate
(partial aggregation on the map side, one small exchange keyed by team); the
per-team rates that one rating feeds into another are joined back as a
team-keyed table rather than looked up row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.numeric import round_half_even, safe_ratio
from courtside.functions.scoring import RATE_STATS, value_per_1000
from courtside.operators.common import attach_totals, with_levels
from courtside.operators.pricing import tier_of

POSITIONS = ("g", "wing", "big")
TIERS = ("Low", "Mid", "High")
CLUSTERS = tuple(range(6))


def offense_per48(offense_hist: DataFrame, per: tuple = ()) -> DataFrame:
    """Per team: sum(stat) / (sum(mp) / 5) * 48 for the nine rate stats. ``per``
    names columns that keep several histories apart, such as their slate date."""
    agg = offense_hist.groupBy(*per, "team").agg(
        F.sum(F.col("mp").cast("decimal(20,1)")).cast("double").alias("__mp"),
        *[F.sum(c).cast("double").alias(f"__{c}") for c in RATE_STATS],
    )
    return agg.select(
        *per, "team",
        *[safe_ratio(F.col(f"__{c}"), F.col("__mp") / F.lit(5.0)).__mul__(F.lit(48.0)).alias(c) for c in RATE_STATS],
    )


def defense_allowances(defense_hist: DataFrame, offense_rates: DataFrame, per: tuple = (), counted: str = "true") -> DataFrame:
    """Per team: the unweighted mean over its games of (per-48 rate allowed in
    the game - that opponent's season rate), for each rate stat. Games whose
    opponent has no rate are skipped; positive means a generous defense.
    ``per`` is as in offense_per48. A game without one of these columns counts
    for all its values among the opponent's rates where ``counted`` holds."""
    others = [c for c in defense_hist.columns if c not in ("mp", *RATE_STATS)]
    allowed = [(safe_ratio(F.col(c).cast("double"), F.col("mp") / F.lit(5.0)) * F.lit(48.0)).alias(c) for c in RATE_STATS]
    rates = offense_rates.select(*per, F.col("team").alias("opp"), *[F.col(c).alias(f"__r_{c}") for c in RATE_STATS])
    shared = [c for c in per if c in others]
    j = defense_hist.select(*others, *allowed).join(rates, [*shared, "opp"], "inner").where(counted)
    return j.groupBy(*per, "team").agg(*[F.avg(F.col(c) - F.col(f"__r_{c}")).alias(c) for c in RATE_STATS])


def defense_vs_position(games_hist: DataFrame) -> DataFrame:
    """Per opponent: (r - L) / L, r its fp per minute conceded and L the
    league's, overall and for each position (using that position's league
    rate). Both levels come from one grouped pass: sums by (opp, pos) are
    rolled up to opp, and the league rows are the same sums rolled up again."""
    by_pos = games_hist.groupBy("opp", "pos").agg(
        F.sum("fp").alias("fp"), F.sum(F.col("mp").cast("decimal(20,1)")).alias("mp")
    )
    league = by_pos.groupBy("pos").agg(F.sum("fp").alias("lfp"), F.sum("mp").alias("lmp"))
    wide = by_pos.groupBy("opp").agg(
        F.sum("fp").alias("fp_all"), F.sum("mp").alias("mp_all"),
        *[F.sum(F.when(F.col("pos") == p, F.col("fp"))).alias(f"fp_{p}") for p in POSITIONS],
        *[F.sum(F.when(F.col("pos") == p, F.col("mp"))).alias(f"mp_{p}") for p in POSITIONS],
    )
    league_row = league.agg(
        *[F.max(F.when(F.col("pos") == p, safe_ratio(F.col("lfp"), F.col("lmp").cast("double")))).alias(f"L_{p}") for p in POSITIONS],
        safe_ratio(F.sum("lfp"), F.sum("lmp").cast("double")).alias("L_all"),
    )
    out = attach_totals(wide, league_row)

    def rel(fp, mp, lrate):
        r = F.when(F.col(mp) > 0, F.col(fp) / F.col(mp).cast("double"))
        return safe_ratio(r - F.col(lrate), F.col(lrate))

    return out.select(
        "opp",
        rel("fp_all", "mp_all", "L_all").alias("overall"),
        *[rel(f"fp_{p}", f"mp_{p}", f"L_{p}").alias(p) for p in POSITIONS],
    )


def value_by_position(priced_hist: DataFrame, slate_teams: DataFrame) -> DataFrame:
    """Mean value conceded by each slate team to each position, over games of
    more than 20 minutes, with value = fp / (salary half-even to 1000 / 1000).
    Every slate team gets all three positions; an empty cell is null."""
    rounded = round_half_even("salary", -3)
    hist = priced_hist.where((F.col("mp") > 20) & F.col("pos").isNotNull()).select(
        "opp", "pos", value_per_1000(F.col("fp"), rounded).alias("v")
    )
    cells = hist.groupBy("opp", "pos").agg(F.avg("v").alias("avg_value"))
    grid = with_levels(slate_teams.select(F.col("team").alias("opp")), {"pos": list(POSITIONS)})
    return grid.join(cells, ["opp", "pos"], "left").select("opp", "pos", "avg_value")


def value_by_cluster(priced_hist: DataFrame, clusters: DataFrame, slate_teams: DataFrame) -> DataFrame:
    """Mean value (unrounded salary) conceded by each slate team to each salary
    tier x player cluster, over games of more than 20 minutes by players with
    a cluster. All 18 cells per team; an empty cell is 0."""
    rounded = round_half_even("salary", -3).cast("int")
    hist = priced_hist.where(F.col("mp") > 20).select(
        "opp", "player", tier_of(rounded).alias("tier"), value_per_1000(F.col("fp"), F.col("salary")).alias("v")
    )
    cl = clusters.select(F.col("player").alias("__cp"), "cluster")
    hist = hist.join(cl, hist["player"] == cl["__cp"], "inner")
    cells = hist.groupBy("opp", "tier", "cluster").agg(F.avg("v").alias("avg_value"))
    grid = with_levels(slate_teams.select(F.col("team").alias("opp")), {"tier": list(TIERS), "cluster": list(CLUSTERS)})
    return grid.join(cells, ["opp", "tier", "cluster"], "left").select(
        "opp", "tier", "cluster", F.coalesce("avg_value", F.lit(0.0)).alias("avg_value")
    )


def team_projection_ratio(offense_hist: DataFrame, defense_hist: DataFrame, slate_matchups: DataFrame) -> DataFrame:
    """team_fp = team rate * (1 + (opponent's allowed rate - league rate) /
    league rate), every rate 240 * sum(fp) / sum(mp)."""

    def rate(df, label):
        return df.groupBy("team").agg(
            (F.lit(240.0) * safe_ratio(F.sum("fp"), F.sum(F.col("mp").cast("decimal(20,1)")).cast("double"))).alias(label)
        )

    own = rate(offense_hist, "own_rate")
    allowed = rate(defense_hist, "allowed_rate").withColumnRenamed("team", "__dt")
    league = offense_hist.agg(
        (F.lit(240.0) * safe_ratio(F.sum("fp"), F.sum(F.col("mp").cast("decimal(20,1)")).cast("double"))).alias("league_rate")
    )
    m = slate_matchups.select("team", "opp")
    j = (
        m.join(own, "team", "left")
        .join(allowed, m["opp"] == allowed["__dt"], "left")
    )
    j = attach_totals(j, league)
    team_fp = F.col("own_rate") * (
        F.lit(1.0) + safe_ratio(F.col("allowed_rate") - F.col("league_rate"), F.col("league_rate"))
    )
    return j.select("team", "opp", team_fp.alias("team_fp"))
