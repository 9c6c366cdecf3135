"""Groups of players with similar production: k-means from many random starts at once.

Every round reads the players once and moves the centres of all starts. What returns to the driver is one row of sums
per start and group, whatever the number of players.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.common import attach_totals
from courtside.sources.sinks import materialize

STARTS, ROUNDS = 100, 60
# The first centres are drawn from this many different players, who are picked by a hash of their features.
DRAWN_FROM = 2000
# Coordinates are whole multiples of 1 / GRID, so that sums don't depend on the order of rows.
GRID = 1 << 20


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centre and its squared distance, for each start and point."""
    squares = ((points[None, :, None, :] - centres[:, None, :, :]) ** 2).sum(3)
    return squares.argmin(2), squares.min(2)


def _sums(frames, centres: np.ndarray):
    """Per start and group the number of points, the sum of each coordinate and the squared distances."""
    starts, k, _ = centres.shape
    for frame in frames:
        for at in range(0, len(frame), 1000):
            whole = np.array(frame["x"].iloc[at : at + 1000].tolist(), np.int64)
            group, squares = _nearest(whole / GRID, centres)
            rows = []
            for start in range(starts):
                for g in range(k):
                    own = group[start] == g
                    rows.append((start, g, int(own.sum()), whole[own].sum(0).tolist(), int((squares[start][own] * GRID).astype(np.int64).sum())))
            yield pd.DataFrame(rows, columns=["start", "cluster", "n", "total", "error"])


def _labelled(frames, centres: np.ndarray):
    for frame in frames:
        if len(frame):
            group, _ = _nearest(np.array(frame["x"].tolist(), np.int64) / GRID, centres)
            yield pd.DataFrame({"player": frame["player"], "cluster": group[0]})


def group_players(players: DataFrame, features: list[str], seed: int, k: int = 6) -> DataFrame:
    """Deal players into k groups (cluster, from 0) so that the squared distances to the groups' means are small: the
    best of STARTS random starts. distance is a player's distance from their group's mean.

    Each feature is scaled to mean 0 and population standard deviation 1; a constant one becomes 0. With no more than k
    different players each has a group of their own kind and all distances are 0."""
    shape = players.agg(*[f(c).alias(f"__{name}_{c}") for c in features for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    scaled = attach_totals(players, shape).select("player", *[
        F.when(F.col(f"__sd_{c}") > 1e-9, (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}")).otherwise(F.lit(0.0)).alias(c) for c in features])
    points = materialize(scaled.withColumn("x", F.array(*[F.rint(F.col(c) * GRID).cast("long") for c in features])))

    drawn = points.select("x").distinct().orderBy(F.xxhash64("x", F.lit(seed)), "x").limit(DRAWN_FROM).collect()
    if not drawn:
        return points.select("player", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    choose, pool = np.random.default_rng(seed), np.array([r.x for r in drawn]) / GRID
    centres = np.array([pool[choose.choice(len(pool), min(k, len(pool)), replace=False)] for _ in range(STARTS)])
    error = np.zeros(STARTS)
    for _ in range(ROUNDS):
        sums = points.select("x").mapInPandas(partial(_sums, centres=centres), "start int, cluster int, n long, total array<long>, error long")
        totals = F.array(*[F.sum(F.col("total")[i]) for i in range(len(features))])
        moved, error = centres.copy(), np.zeros(STARTS)
        for start, cluster, n, total, squares in sums.groupBy("start", "cluster").agg(F.sum("n"), totals, F.sum("error")).collect():
            error[start] += squares
            if n:
                moved[start, cluster] = np.array(total) / (n * GRID)
        if np.array_equal(moved, centres):
            break
        centres = moved
    best = centres[[int(error.argmin())]]
    labelled = points.select("player", "x").mapInPandas(partial(_labelled, centres=best), "player string, cluster int")
    rows = materialize(labelled.join(points.drop("x"), "player"))
    means = F.broadcast(rows.groupBy("cluster").agg(*[F.avg(c).alias(f"__{c}") for c in features]))
    square = sum(((F.col(c) - F.col(f"__{c}")) ** 2 for c in features), F.lit(0.0))
    return rows.join(means, "cluster").select("player", "cluster", F.sqrt(square).alias("distance"))
