"""Small input archives built row by row for tests."""

from __future__ import annotations

import os

COUNT_CELLS = "fg string, fga string, fg3 string, fg3a string, ft string, fta string, orb string, drb string, " \
              "trb string, ast string, stl string, blk string, tov string, pf string, pts string, plus_minus string"

SCHEMAS = {
    "box_lines": f"game_id long, game_date date, team string, opp string, row_no int, player string, clock string, "
                 f"{COUNT_CELLS}, fetched_at timestamp_ntz",
    "salary_files": "source_file string, site string, row_no int, player string, team string, salary string",
    "line_snapshots": "fetched_at timestamp_ntz, game_date date, team string, opponent string, line double, "
                      "moneyline long, overunder double, projected double",
    "minutes_feeds": "source string, game_date date, player string, minutes double, projected_fp double, "
                     "fetched_at timestamp_ntz",
    "vendor_sheets": "game_date date, player string, salary long, team string, position string, opponent string, "
                     "ceiling double, floor double, fp double",
    "rosters": "player string, team string, pos string, listed_at timestamp_ntz",
    "player_clusters": "player string, cluster int",
    "name_aliases": "kind string, alias string, canonical string",
    "position_aliases": "alias string, canonical string",
    "raw_pages": "source string, url string, game_date date, fetched_at timestamp_ntz, body string",
}

# Raw position spellings and the position each one maps to.
POSITION_ALIASES = [
    ("PG", "g"), ("SG", "g"), ("G", "g"), ("SF", "wing"), ("F", "wing"), ("G-F", "wing"), ("F-G", "wing"),
    ("PF", "big"), ("C", "big"), ("F-C", "big"), ("C-F", "big"),
]


def write_archive(spark, folder: str, **tables) -> str:
    """Write every input table under folder; tables not given are empty
    (position aliases default to the standard spellings)."""
    tables.setdefault("position_aliases", POSITION_ALIASES)
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def box_row(game_id, game_date, team, opp, row_no, player, clock, cells, fetched_at, plus_minus=""):
    """One box line; cells are the 15 counting cells before plus_minus."""
    return (game_id, game_date, team, opp, row_no, player, clock, *[None if c is None else str(c) for c in cells],
            plus_minus, fetched_at)
