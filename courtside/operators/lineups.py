"""The best lineup of each date under a salary cap.

Of players at one price only the best few can be in the best lineup, and a player for whom enough others are both
cheaper and better can't be in it either. What is left of a date is small whatever the number of players, and dates
are solved side by side by dynamic programming over the money spent.
"""

from __future__ import annotations

from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINEUP = "game_date date, players string, total_salary int, projected_fp double, actual_fp double"


def _best_lineup(day: pd.DataFrame, size: int, cap: int) -> pd.DataFrame:
    """The lineup of one date, or no row if no lineup fits."""
    kept, best = [], [-np.inf] * size
    for row in day.sort_values(["salary", "fp"], ascending=[True, False]).itertuples():
        if row.fp > best[0]:  # fewer than size players are as cheap and as good
            kept.append(row)
            best = sorted([*best[1:], row.fp])
    unit = gcd(*[int(r.salary) for r in kept]) or 1
    room = min(cap, sum(sorted(int(r.salary) for r in kept)[-size:])) // unit
    points = np.full((size + 1, room + 1), -np.inf)  # by number of players and money spent at most
    points[0] = 0
    taken = np.zeros((len(kept), size + 1, room + 1), bool)
    for i, row in enumerate(kept):
        cost = int(row.salary) // unit
        if cost <= room:
            with_row = points[:-1, : room + 1 - cost] + row.fp
            taken[i, 1:, cost:] = with_row > points[1:, cost:]
            points[1:, cost:] = np.maximum(points[1:, cost:], with_row)
    names = ["game_date", "players", "total_salary", "projected_fp", "actual_fp"]
    if points[size, room] == -np.inf:
        return pd.DataFrame(columns=names)
    lineup, left, money = [], size, room
    for i in range(len(kept) - 1, -1, -1):
        if taken[i, left, money]:
            lineup.append(kept[i])
            left, money = left - 1, money - int(kept[i].salary) // unit
    row = (day["game_date"].iloc[0], ", ".join(sorted(r.player for r in lineup)), sum(int(r.salary) for r in lineup),
           float(sum(r.fp for r in lineup)), float(sum(r.actual_fp for r in lineup)))
    return pd.DataFrame([row], columns=names)


def best_lineups(players: DataFrame, cap: int, size: int = 8) -> DataFrame:
    """One row per game_date on which some ``size`` players cost at most cap together: those with the most points
    (fp), their total salary and their actual points. players has one row per date and player, none with a null
    salary or fp; a null actual_fp counts as 0."""
    at_price = Window.partitionBy("game_date", "salary").orderBy(F.desc("fp"), "player")
    rows = players.select("game_date", "player", "salary", "fp", F.coalesce("actual_fp", F.lit(0.0)).alias("actual_fp"))
    rows = rows.withColumn("place", F.row_number().over(at_price)).where(F.col("place") <= size).drop("place")
    return rows.groupBy("game_date").applyInPandas(lambda day: _best_lineup(day, size, cap), LINEUP)
