"""Jobs that keep their output: the stored rows are the job's rows, dated
tables are partitioned by date and re-runs replace what they carry, and the
player model can be loaded back."""

import datetime as dt
import os

from pyspark.ml import PipelineModel

from builders import box_row, write_archive
from compare import rows_of
from courtside.plans import daily, jobs
from courtside.plans.archive import Archive


def _rows(df):
    return rows_of(df.toPandas(), df.columns, 9)


def test_salary_history_is_stored_by_date_and_reruns_alike(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "salaries")
    first = _rows(jobs.salary_history(spark, folder, store=store))
    assert first == _rows(Archive(spark, folder).salaries)
    assert any(name.startswith("game_date=") for name in os.listdir(store))
    assert _rows(jobs.salary_history(spark, folder, store=store)) == first


def test_a_later_line_refresh_overwrites_earlier_lines(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "lines")
    a = Archive(spark, folder)
    last_day = a.inputs.line_snapshots.agg({"game_date": "max"}).first()[0]
    early = dt.datetime.combine(last_day, dt.time(0, 0))
    jobs.latest_game_lines(spark, folder, cutoff=early, store=store)
    final = jobs.latest_game_lines(spark, folder, store=store)
    assert _rows(final) == _rows(a.game_lines())


def test_training_set_and_player_model_are_stored(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    train_store = os.path.join(scratch_dir, "training_set")
    stored = daily.training_set(spark, folder, store=train_store)
    assert _rows(spark.read.parquet(train_store)) == _rows(stored)
    model_store = os.path.join(scratch_dir, "player_model")
    coefficients = daily.player_model_fit(spark, folder, store=model_store)
    loaded = PipelineModel.load(os.path.join(model_store, "model"))
    lr = loaded.stages[-1]
    got = {r["term"]: r["coefficient"] for r in coefficients.collect()}
    assert abs(got["intercept"] - lr.intercept) < 1e-9
    assert stored.count() >= coefficients.first()["n_rows"]


def test_an_early_cutoff_after_the_full_run_returns_only_lines_by_then(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "lines")
    a = Archive(spark, folder)
    first, last = a.inputs.line_snapshots.agg({"game_date": "min"}).first()[0], a.inputs.line_snapshots.agg({"game_date": "max"}).first()[0]
    middle = dt.datetime.combine(first + (last - first) / 2, dt.time(12, 0))
    full = _rows(jobs.latest_game_lines(spark, folder, store=store))
    early = _rows(jobs.latest_game_lines(spark, folder, cutoff=middle, store=store))
    assert early == _rows(a.game_lines(middle)) and 0 < len(early) < len(full)


def test_a_date_that_left_the_input_leaves_the_stored_games(spark, scratch_dir):
    cells = [1, 2, 0, 1, 1, 2, 0, 3, 3, 4, 1, 0, 2, 1, 3]
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    lines = [box_row(i, day, "AAA0", "BBB0", 1, "Ann Lee", "20:00", cells, dt.datetime.combine(day, dt.time(23))) for i, day in enumerate(days)]
    store, folder = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "archive")
    for kept in (lines, lines[1:]):
        write_archive(spark, folder, box_lines=kept)
        for job in (jobs.ingest_player_games, jobs.ingest_team_offense, jobs.ingest_team_defense):
            assert sorted(r.game_date for r in job(spark, folder, store=store).collect()) == days[-len(kept):]
