"""The day's slate and the projection sheet.

The slate starts from the main site's price list for the day (one row per
player) and gains every feature with a left join on its key: player, team
or (opp, pos). All joined tables are one day's or one season's per-player or
per-team aggregates, so each join is keyed and bounded by the number of
players or teams, never by the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.numeric import safe_ratio
from courtside.functions.scoring import value_per_1000
from courtside.operators.common import rank_rows

SLATE_COLUMNS = [
    "player", "pos", "team", "opp", "team_fp_ratio", "team_fp_model", "dk_salary", "fd_salary",
    "salary_change", "mp", "mp_low", "fppm", "usg", "team_total", "opp_fp_allowance",
    "sampled_value", "opp_pos_value", "vendor_fp", "vendor_value",
]
MODEL_COLUMNS = ["model_fp", "model_value", "blend_fp", "blend_value"]


def _left(df: DataFrame, other: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Left join on df[k] == other[v] for each (k, v), dropping other's keys."""
    renamed = other
    for v in keys.values():
        renamed = renamed.withColumnRenamed(v, f"__k_{v}")
    cond = None
    for k, v in keys.items():
        c = df[k] == renamed[f"__k_{v}"]
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"__k_{v}" for v in keys.values()])


def assemble_slate(
    dk_today: DataFrame,
    fd_today: DataFrame,
    roster_dim: DataFrame,
    matchups_today: DataFrame,
    lines_today: DataFrame,
    minutes_today: DataFrame,
    ratio_proj: DataFrame,
    model_proj: DataFrame,
    salary_changes: DataFrame,
    usage: DataFrame,
    fppm: DataFrame,
    allowances: DataFrame,
    sampled: DataFrame,
    pos_values: DataFrame,
    vendor_today: DataFrame,
    min_minutes: float = 5.0,
) -> DataFrame:
    """One row per slate player with the 19 slate columns, keeping players
    with projected minutes above ``min_minutes`` and a position value for
    their opponent and position (an inner join, as in the daily sheet)."""
    s = dk_today.select("player", "team", F.col("salary").alias("dk_salary"))
    s = _left(s, roster_dim.select("player", "pos"), {"player": "player"})
    s = _left(s, matchups_today.select("team", "opp"), {"team": "team"})
    s = _left(s, ratio_proj.select("team", "team_fp"), {"team": "team"}).withColumnRenamed("team_fp", "team_fp_ratio")
    s = _left(s, model_proj.select("team", "team_fp_model"), {"team": "team"})
    s = _left(s, fd_today.select("player", F.col("salary").alias("fd_salary")), {"player": "player"})
    s = _left(s, salary_changes.select("player", "salary_change"), {"player": "player"})
    s = _left(s, minutes_today.select("player", "mp", "mp_low"), {"player": "player"})
    s = _left(s, fppm.select("player", "fppm"), {"player": "player"})
    s = _left(s, usage.select("player", "usg"), {"player": "player"})
    s = _left(s, lines_today.select("team", "team_total"), {"team": "team"})
    s = _left(s, allowances.select("team", F.col("fp").alias("opp_fp_allowance")), {"opp": "team"})
    s = _left(s, sampled.select("player", "sampled_value"), {"player": "player"})
    s = _left(s, vendor_today.select("player", "vendor_fp", "vendor_value"), {"player": "player"})
    pv = pos_values.select(F.col("opp").alias("__pv_opp"), F.col("pos").alias("__pv_pos"),
                           F.col("avg_value").alias("opp_pos_value"))
    s = s.join(pv, (s["opp"] == pv["__pv_opp"]) & (s["pos"] == pv["__pv_pos"]), "inner").drop("__pv_opp", "__pv_pos")
    return s.where(F.col("mp") > F.lit(min_minutes)).select(*SLATE_COLUMNS)


def blend(df: DataFrame, model_col: str = "model_fp", vendor_col: str = "vendor_fp",
          salary_col: str = "dk_salary") -> DataFrame:
    """Model value, the null-skipping mean of model and vendor projections, and
    that mean's value per $1,000."""
    m, v = F.col(model_col), F.col(vendor_col)
    n = m.isNotNull().cast("int") + v.isNotNull().cast("int")
    blend_fp = safe_ratio(F.coalesce(m, F.lit(0.0)) + F.coalesce(v, F.lit(0.0)), n.cast("double"))
    sal = F.col(salary_col)
    return df.withColumns({
        "model_value": value_per_1000(m, sal),
        "blend_fp": blend_fp,
    }).withColumn("blend_value", value_per_1000(F.col("blend_fp"), sal))


def ranked(df: DataFrame, by: str = "blend_value", within: tuple = ()) -> DataFrame:
    """A rank column: by descending, nulls last, then player. Numbered with a
    distributed sort, since a day's slate grows with the archive."""
    return rank_rows(df, [F.col(by).desc_nulls_last(), F.col("player")], within)
