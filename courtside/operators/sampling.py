"""Sampled value: a Monte Carlo score per player from their stat moments.

Each candidate's row is expanded to one row per trial (a generator, not a
join); each trial draws the seven scored stats from independent normals and
scores them with the fantasy formula, bonuses included. The draws come from a
keyed hash of (seed, player, trial, stat), not from a stateful random stream,
so a given seed yields the same rows however the data is partitioned, and a
retried task recomputes exactly the same draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.scoring import SCORED_STATS, fantasy_points, value_per_1000

_TWO_53 = float(2**53)


def _uniform(seed: int, *parts: Column) -> Column:
    """A uniform draw in (0, 1) from the 53 high bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal_draw(seed: int, player: Column, trial: Column, stat_index: int) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = _uniform(seed, player, trial, F.lit(stat_index), F.lit(0))
    u2 = _uniform(seed, player, trial, F.lit(stat_index), F.lit(1))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def simulate_scores(moments: DataFrame, trials: int, seed: int) -> DataFrame:
    """Mean simulated fantasy score per player over ``trials`` trials."""
    expanded = moments.withColumn("__trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    draws = {
        s: F.col(f"{s}_mean") + F.col(f"{s}_sd") * normal_draw(seed, F.col("player"), F.col("__trial"), i)
        for i, s in enumerate(SCORED_STATS)
    }
    scored = expanded.select("player", fantasy_points(draws).alias("__score"))
    return scored.groupBy("player").agg(F.avg("__score").alias("sampled_fp"))


def sampled_value(moments: DataFrame, slate_salaries: DataFrame, slate_minutes: DataFrame,
                  trials: int = 1000, seed: int = 7, min_minutes: float = 20.0) -> DataFrame:
    """Candidates: players with moments, a main-site salary on the slate and
    projected minutes above min_minutes. Returns the mean simulated score and
    that score per $1,000 of salary."""
    sal = slate_salaries.select(F.col("player").alias("__sp"), "salary")
    mins = slate_minutes.where(F.col("mp") > F.lit(min_minutes)).select(F.col("player").alias("__mp"))
    cand = (
        moments.join(sal, moments["player"] == sal["__sp"], "inner")
        .join(mins, moments["player"] == mins["__mp"], "left_semi")
    )
    sims = simulate_scores(cand.drop("__sp", "salary"), trials, seed)
    out = sims.join(cand.select(F.col("player").alias("__cp"), "salary"), sims["player"] == F.col("__cp"), "inner")
    return out.select("player", "salary", "sampled_fp",
                      value_per_1000(F.col("sampled_fp"), F.col("salary")).alias("sampled_value"))


def expected_score(means: dict, sds: dict) -> float:
    """Exact expectation of one trial's score: the weighted means plus
    1.5 (ab + ac + bc), a, b, c the chances that pts, trb, ast exceed 9 (the
    triple-bonus terms cancel)."""
    from courtside.functions.scoring import BONUS_OVER, DOUBLE_BONUS, FP_WEIGHTS

    def p_over(m, s):
        if s == 0:
            return 1.0 if m > BONUS_OVER else 0.0
        return 0.5 * math.erfc((BONUS_OVER - m) / (s * math.sqrt(2.0)))

    base = sum(FP_WEIGHTS[k] * means[k] for k in FP_WEIGHTS)
    a, b, c = (p_over(means[k], sds[k]) for k in ("pts", "trb", "ast"))
    return base + DOUBLE_BONUS * (a * b + a * c + b * c)
