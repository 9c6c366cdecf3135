"""Order-insensitive comparison of a Spark result with a DuckDB statement
over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("box_lines", "salary_files", "line_snapshots", "minutes_feeds", "vendor_sheets", "rosters",
          "player_clusters", "name_aliases", "position_aliases", "raw_pages")


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, cols, digits: int):
    return sorted(
        (tuple(_norm(v, digits) for v in row) for row in df[list(cols)].itertuples(index=False)),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def compare(spark_df, folder: str, sql: str, digits: int = 6, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the statement's, as text.
    Rows are matched after sorting on every column (floats rounded to
    ``digits`` places for the sort only); floats then compare within rel."""
    left = spark_df.toPandas()
    right = duck_frame(folder, sql)
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        return problems
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a, b = rows_of(left, left.columns, 15), rows_of(right, right.columns, 15)

    def sort_key(r):
        return tuple((x is None, str(round(x, digits)) if isinstance(x, float) else str(x)) for x in r)

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ; e.g. spark {bad[0][0]} vs sql {bad[0][1]}")
    return problems
