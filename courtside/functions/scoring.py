"""Fantasy scoring rules and the per-game rate formulas built on them.

The weights are those of the main salary site's classic scoring:
points 1, made three 0.5, rebound 1.25, assist 1.5, steal 2, block 2,
turnover -0.5; +1.5 when two of points, rebounds and assists exceed 9,
and a further +3 when all three do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numeric import round_half_even, safe_ratio

# Fantasy-point weight of each counting stat.
FP_WEIGHTS = {"pts": 1.0, "fg3": 0.5, "trb": 1.25, "ast": 1.5, "stl": 2.0, "blk": 2.0, "tov": -0.5}
# Bonus for a double-double and the extra bonus for a triple-double, and the
# threshold a stat must exceed to count towards them.
DOUBLE_BONUS = 1.5
TRIPLE_BONUS = 3.0
BONUS_OVER = 9
BONUS_STATS = ("pts", "trb", "ast")

# The 16 counting cells of a box-score line, in table order.
COUNT_COLS = [
    "fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb",
    "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus",
]
# The nine team stats that per-48 rates and defensive allowances cover.
RATE_STATS = ["poss", "fga", "fg3a", "trb", "ast", "stl", "blk", "pts", "fp"]
# The seven stats that scoring uses, in the order the sampler draws them.
SCORED_STATS = ["pts", "trb", "ast", "stl", "blk", "tov", "fg3"]


@dataclass(frozen=True)
class ScoringRules:
    weights: tuple = tuple(FP_WEIGHTS.items())
    double_bonus: float = DOUBLE_BONUS
    triple_bonus: float = TRIPLE_BONUS
    bonus_over: float = BONUS_OVER


RULES = ScoringRules()


def base_points(cols: dict[str, Column] | None = None, rules: ScoringRules = RULES) -> Column:
    """Weighted sum of the scored stats, no bonuses (team scoring)."""
    cols = cols or {}
    total = None
    for name, w in rules.weights:
        term = cols.get(name, F.col(name)).cast("double") * F.lit(w)
        total = term if total is None else total + term
    return total


def bonus_points(cols: dict[str, Column] | None = None, rules: ScoringRules = RULES) -> Column:
    """+1.5 when at least two of pts, trb, ast exceed the threshold, +3 more
    when all three do."""
    cols = cols or {}
    n_over = None
    for name in BONUS_STATS:
        hit = (cols.get(name, F.col(name)) > F.lit(rules.bonus_over)).cast("int")
        n_over = hit if n_over is None else n_over + hit
    return (
        F.when(n_over >= 2, F.lit(rules.double_bonus)).otherwise(F.lit(0.0))
        + F.when(n_over >= 3, F.lit(rules.triple_bonus)).otherwise(F.lit(0.0))
    )


def fantasy_points(cols: dict[str, Column] | None = None, rules: ScoringRules = RULES) -> Column:
    return base_points(cols, rules) + bonus_points(cols, rules)


def shooting_pct(made: str, att: str, places: int | None = 3) -> Column:
    """made / attempted, 0 when nothing was attempted."""
    pct = F.coalesce(safe_ratio(F.col(made).cast("double"), F.col(att).cast("double")), F.lit(0.0))
    return pct if places is None else round_half_even(pct, places)


def usage_load(fga: Column, fta: Column, tov: Column) -> Column:
    """Possessions a player used: fga + 0.44 fta + tov."""
    return fga + F.lit(0.44) * fta + tov


def possessions(fga: Column, orb: Column, tov: Column, fta: Column) -> Column:
    """Team possessions: fga - orb + tov + 0.4 fta."""
    return fga - orb + tov + F.lit(0.4) * fta


def value_per_1000(points: Column, salary: Column) -> Column:
    """Fantasy points per $1,000 of salary."""
    return safe_ratio(points, salary.cast("double") / F.lit(1000.0))
