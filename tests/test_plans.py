"""Plan shape: native expressions only, filters reaching the scan, and one
exchange for the whole box-score ingest."""

import os
import re

from courtside.plans import daily, jobs
from courtside.plans.archive import Archive


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_udfs_in_daily_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    frames = [Archive(spark, folder).player_games] + [
        job(spark, folder) for job in (jobs.defense_allowances, jobs.minutes_consensus, daily.build_slate)]
    for frame in frames:
        plan = _plan(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_season_filter_reaches_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.offense_per48(spark, folder))
    assert "PushedFilters: [IsNotNull(game_date), GreaterThanOrEqual(game_date" in plan


def test_rank_numbering_uses_no_row_number_window(spark, data_root):
    """Ranks within a date come from a distributed sort, not from a window
    task per date."""
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.feed_disagreement, jobs.vendor_projections):
        assert "row_number()" not in _plan(job(spark, folder))
