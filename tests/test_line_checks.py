"""Box lines are checked in few steps, with the same verdict on cells that are easy to misread."""

import datetime as dt

from builders import SCHEMAS, box_row
from courtside.operators.facts import checked_lines, kept_lines

DAY, NOON = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6, 12)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cells_that_are_no_whole_numbers(spark):
    cells = ["5", " 7 ", "+3", "0000000012", "5.0", "", "9999999999", "\t5", None]
    rows = [box_row(1, DAY, "ABC0", "XYZ0", n, "Ann Lee", "30:00", [c, *[1] * 14], NOON) for n, c in enumerate(cells)]
    lines = checked_lines(spark.createDataFrame(rows, SCHEMAS["box_lines"]))
    got = [(r.fg_n if r.reason is None else r.reason) for r in lines.orderBy("row_no").collect()]
    assert got == [5, 7, 3, 12, *["bad_cell"] * 5]
    assert _plan(lines.where("reason IS NULL")).count("RLIKE") < 10  # not one or more for each cell


def test_latest_line_is_exchanged_without_a_second_copy_of_its_order(spark):
    lines = spark.createDataFrame(
        [(1, "abc0", DAY, "ann", NOON, 4, "1:00"), (1, "abc0", DAY, "ann", NOON, 2, "2:00"), (1, "abc0", DAY, "ann", dt.datetime(2024, 1, 6), 1, "3:00")],
        "game_id long, team_key string, game_date date, player_key string, fetched_at timestamp_ntz, row_no int, clock string")
    kept = kept_lines(lines)
    assert kept.columns == lines.columns and [(r.row_no, r.clock) for r in kept.collect()] == [(2, "2:00")]
    assert "max_by" not in _plan(kept)
