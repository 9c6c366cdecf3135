"""Projected minutes: the three feeds, their consensus and their disagreement,
and the vendor's projected fantasy points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.numeric import round_half_even
from courtside.functions.scoring import value_per_1000
from courtside.operators.common import rank_rows, with_levels
from courtside.operators.keys import with_player_key

# The three projected-minutes feeds. When one has no rows on a date, an empty
# dc takes nf's rows, an empty nf takes dc's, then an empty sl takes the
# resulting dc's.
FEEDS = ("dc", "nf", "sl")


def latest_feed_rows(minutes_feeds: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """One row per (source, game_date, player key): the latest fetched."""
    keyed = with_player_key(minutes_feeds, "player", "player_key", name_aliases)
    value = F.struct("minutes", "projected_fp")
    order = F.struct("fetched_at", "minutes", "projected_fp")
    best = keyed.groupBy("source", "game_date", "player_key").agg(F.max_by(value, order).alias("w"))
    return best.select(
        "source", "game_date", F.col("player_key").alias("player"),
        F.col("w.minutes").alias("minutes"), F.col("w.projected_fp").alias("projected_fp"),
    )


def fill_empty_feeds(latest: DataFrame) -> DataFrame:
    """Give a feed that has no rows on a date the rows of its stand-in.

    Works per date on the set of (date, source) pairs present, a tiny
    aggregate; the donor rows are then selected with a join on (date, source),
    so no feed is ever collected."""
    present = latest.select("game_date", "source").distinct()
    has = {
        s: F.max((F.col("source") == s).cast("int")).alias(f"has_{s}") for s in FEEDS
    }
    per_date = present.groupBy("game_date").agg(*has.values())
    # After the dc and nf substitutions a date has dc rows if it had dc or nf.
    dc_after = (F.col("has_dc") == 1) | (F.col("has_nf") == 1)
    donor_for = {
        "dc": F.when(F.col("has_dc") == 0, F.lit("nf")),
        "nf": F.when(F.col("has_nf") == 0, F.lit("dc")),
        # sl takes the resulting dc: original dc rows, or nf rows that stood in.
        "sl": F.when((F.col("has_sl") == 0) & dc_after,
                     F.when(F.col("has_dc") == 1, F.lit("dc")).otherwise(F.lit("nf"))),
    }
    plan = None
    for target in FEEDS:
        part = per_date.select(F.col("game_date").alias("plan_date"), F.lit(target).alias("target"),
                               donor_for[target].alias("donor"))
        plan = part if plan is None else plan.unionByName(part)
    plan = plan.where(F.col("donor").isNotNull())
    donated = latest.join(
        plan, (F.col("game_date") == F.col("plan_date")) & (F.col("source") == F.col("donor")), "inner"
    ).select(F.col("target").alias("source"), "game_date", "player", "minutes", "projected_fp")
    return latest.unionByName(donated)


def feed_coverage(latest: DataFrame, priced: DataFrame) -> DataFrame:
    """Per date with main-site prices and per minutes feed: how many priced
    players the day has, how many players the feed lists with minutes, how
    many of the priced players it covers, and which feed stands in for it
    when it has no rows that day (the rule of ``fill_empty_feeds``).

    ``latest`` holds the latest row per (source, date, player key) and
    ``priced`` one row per (date, player key). Every count is a grouped
    aggregate; the three feeds form a fixed grid per date."""
    listed = latest.where(F.col("minutes").isNotNull()).select("source", "game_date", "player")
    priced_keys = priced.select("game_date", "player")
    covered = listed.join(priced_keys, ["game_date", "player"], "inner").groupBy("game_date", "source").agg(
        F.count(F.lit(1)).alias("covered_players"))
    feed_rows = listed.groupBy("game_date", "source").agg(F.count(F.lit(1)).alias("feed_players"))
    any_rows = latest.groupBy("game_date").agg(
        *[F.max((F.col("source") == s).cast("int")).alias(f"has_{s}") for s in FEEDS])
    dates = priced_keys.groupBy("game_date").agg(F.count(F.lit(1)).alias("priced_players"))
    grid = with_levels(dates, {"source": list(FEEDS)})
    out = (
        grid.join(feed_rows, ["game_date", "source"], "left")
        .join(covered, ["game_date", "source"], "left")
        .join(any_rows, "game_date", "left")
    )
    has = {s: F.coalesce(F.col(f"has_{s}"), F.lit(0)) == 1 for s in FEEDS}
    stand_in = (
        F.when((F.col("source") == "dc") & ~has["dc"] & has["nf"], F.lit("nf"))
        .when((F.col("source") == "nf") & ~has["nf"] & has["dc"], F.lit("dc"))
        .when((F.col("source") == "sl") & ~has["sl"] & has["dc"], F.lit("dc"))
        .when((F.col("source") == "sl") & ~has["sl"] & has["nf"], F.lit("nf"))
    )
    return out.select(
        "game_date", "source", "priced_players",
        F.coalesce(F.col("feed_players"), F.lit(0)).alias("feed_players"),
        F.coalesce(F.col("covered_players"), F.lit(0)).alias("covered_players"),
        (F.coalesce(F.col("covered_players"), F.lit(0)) / F.col("priced_players")).alias("coverage"),
        stand_in.alias("stand_in"),
    )


def minutes_consensus(minutes_feeds: DataFrame, name_aliases: DataFrame, missing: str = "zero") -> DataFrame:
    """Per date and player: each feed's minutes (0 when absent or null), their
    mean (mp) and minimum (mp_low). With ``missing='skip'`` absent feeds are
    left out of the mean and minimum instead of counting as 0."""
    return blended_minutes(latest_feed_rows(minutes_feeds, name_aliases), missing)


def blended_minutes(latest: DataFrame, missing: str = "zero") -> DataFrame:
    """The consensus of minutes_consensus from one row per source, date and player."""
    filled = fill_empty_feeds(latest)
    wide = filled.groupBy("game_date", "player").agg(
        *[F.max(F.when(F.col("source") == s, F.col("minutes"))).alias(f"__{s}") for s in FEEDS],
        *[F.max((F.col("source") == s).cast("int")).alias(f"__in_{s}") for s in FEEDS],
    )
    cols = {s: F.coalesce(F.col(f"__{s}"), F.lit(0.0)) for s in FEEDS}
    if missing == "zero":
        mp = (cols["dc"] + cols["nf"] + cols["sl"]) / F.lit(3.0)
        mp_low = F.least(*cols.values())
    else:
        present = F.array_compact(F.array(*[F.col(f"__{s}") for s in FEEDS]))
        n = F.size(present)
        mp = F.when(n > 0, F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / n)
        mp_low = F.array_min(present)
    return wide.select("game_date", "player", *[cols[s].alias(s) for s in FEEDS],
                       mp.alias("mp"), mp_low.alias("mp_low"))


def feed_disagreement(minutes_feeds: DataFrame, name_aliases: DataFrame, a: str = "dc", b: str = "nf") -> DataFrame:
    """Players in both feeds a and b on a date, with the mean (half-even to a
    whole minute) and absolute gap, ranked within the date by gap."""
    latest = latest_feed_rows(minutes_feeds, name_aliases).where(F.col("minutes").isNotNull())
    pair = latest.where(F.col("source").isin(a, b)).groupBy("game_date", "player").agg(
        F.max(F.when(F.col("source") == a, F.col("minutes"))).alias("a_minutes"),
        F.max(F.when(F.col("source") == b, F.col("minutes"))).alias("b_minutes"),
    ).where(F.col("a_minutes").isNotNull() & F.col("b_minutes").isNotNull())
    scored = (
        pair.withColumn("mean_minutes", round_half_even((F.col("a_minutes") + F.col("b_minutes")) / F.lit(2.0), 0))
        .withColumn("gap", F.abs(F.col("a_minutes") - F.col("b_minutes")))
        .select("game_date", "player", "a_minutes", "b_minutes", "mean_minutes", "gap")
    )
    return rank_rows(scored, [F.col("gap").desc(), F.col("player")], within=["game_date"])


def vendor_value(minutes_feeds: DataFrame, name_aliases: DataFrame, dk_salaries: DataFrame) -> DataFrame:
    """The dc feed's projected fantasy points per $1,000 of that day's main-site
    salary; players without that salary drop out."""
    return valued_points(latest_feed_rows(minutes_feeds, name_aliases), dk_salaries)


def valued_points(latest: DataFrame, dk_salaries: DataFrame) -> DataFrame:
    """The rows of vendor_value from one row per source, date and player."""
    dc = latest.where((F.col("source") == "dc") & F.col("projected_fp").isNotNull()).select(
        "game_date", "player", F.col("projected_fp").alias("vendor_fp")
    )
    s = dk_salaries.select(F.col("game_date").alias("__d"), F.col("player").alias("__p"), F.col("salary").alias("dk_salary"))
    j = dc.join(s, (dc["game_date"] == s["__d"]) & (dc["player"] == s["__p"]), "inner")
    return j.select("game_date", "player", "vendor_fp", "dk_salary",
                    value_per_1000(F.col("vendor_fp"), F.col("dk_salary")).alias("vendor_value"))
