"""Suggestions for the alias lookup: whom an unknown spelling in a feed may mean.

Spellings within two edits of each other share a string that remains when up to two letters are deleted from each. So
names meet in an equi-join on these remainders, and only those that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Last words that feeds add or leave out.
SUFFIX = r"(^| )(jr|sr|ii|iii|iv)\.?$"


def _without_one(name: Column) -> Column:
    """Each string that is left when one letter is deleted."""
    each = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                       lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(each)


def remainders(name: Column) -> Column:
    """The name and every string that is left when up to EDITS letters are deleted."""
    found = last = F.array(name)
    for _ in range(EDITS):
        last = F.array_distinct(F.flatten(F.transform(last, _without_one)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def suggest_aliases(listed: DataFrame, played: DataFrame) -> DataFrame:
    """One row per player key that a feed lists and nobody of that key ever played: n_dates on which it is listed, and the
    player it most likely means. Both tables have distinct rows of player and game_date.

    A suggestion is a player at most EDITS edits away, suffixes aside, who played on a date on which the key is
    listed: the nearest, then the one with most such dates (shared_dates), then the lowest key. Without one,
    suggestion, distance and shared_dates are null."""
    unknown = listed.join(played.select("player").distinct(), "player", "left_anti")
    names = unknown.groupBy("player").agg(F.count(F.lit(1)).alias("n_dates"))
    short = F.regexp_replace("player", SUFFIX, "")

    def indexed(keys: DataFrame, side: str) -> DataFrame:
        rows = keys.select(F.col("player").alias(side), short.alias(f"{side}_short"))
        return rows.withColumn("left", F.explode(remainders(F.col(f"{side}_short"))))

    met = indexed(names, "player").join(indexed(played.select("player").distinct(), "suggestion"), "left").drop("left").distinct()
    near = met.withColumn("distance", F.levenshtein("player_short", "suggestion_short")).where(F.col("distance") <= EDITS)
    together = near.select("player", "suggestion", "distance").join(unknown, "player").join(
        played.select(F.col("player").alias("suggestion"), "game_date"), ["suggestion", "game_date"])
    shared = together.groupBy("player", "suggestion", "distance").agg(F.count(F.lit(1)).alias("shared_dates"))
    best = shared.groupBy("player").agg(F.min_by(
        F.struct("suggestion", "distance", "shared_dates"), F.struct("distance", -F.col("shared_dates"), "suggestion")).alias("w"))
    return names.join(best, "player", "left").select("player", "n_dates", "w.suggestion", "w.distance", "w.shared_dates")
