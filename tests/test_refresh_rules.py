"""Names, references, first nights, emptied nights and empty streams. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions.keys import fold_accents
from courtside.operators.lines import latest_game_lines
from courtside.operators.models import fit_ols
from courtside.sources.sinks import replace_date, write_daily
from courtside.streaming.player_games import _read_table


@pytest.mark.parametrize(("text", "plain"), [("Nguyễn", "Nguyen"), ("José", "Jose"), ("Łukasz", "Lukasz")])
def test_accents_never_change_a_name(spark, text, plain):
    assert spark.createDataFrame([(text,)], "c string").select(fold_accents(F.col("c"))).first()[0] == plain


def test_a_model_without_history_predicts_null(spark):
    empty = spark.createDataFrame([], "fp double, mp double")
    model = fit_ols(empty, ["mp"])
    assert [tuple(r) for r in model.coefficient_table(spark).collect()] == [("intercept", None, 0), ("mp", None, 0)]
    assert model.predict(spark.createDataFrame([(1.0,)], "mp double"), "out").first()["out"] is None


def test_a_night_that_became_empty_is_emptied(spark, scratch_dir):
    rows = spark.createDataFrame([(dt.date(2024, 1, 4), 1), (dt.date(2024, 1, 5), 2)], "game_date date, x int")
    write_daily(rows, f"{scratch_dir}/t")
    replace_date(rows.where("false"), f"{scratch_dir}/t", dt.date(2024, 1, 5))
    assert [r.x for r in spark.read.parquet(f"{scratch_dir}/t").collect()] == [1]


def test_a_broken_table_stops_the_batch(spark, scratch_dir):
    assert _read_table(spark, f"{scratch_dir}/none", "x int") is None
    with open(f"{scratch_dir}/part-0.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        _read_table(spark, scratch_dir, "x int").collect()


def test_the_cutoff_is_read_in_the_session_time_zone(spark):
    row = ("2024-01-05 15:00:00", "2024-01-05", "aaa0", "bbb0", 1.0, 100, 220.0, 110.0)
    lines = spark.createDataFrame([row], "f string, d string, team string, opponent string, line double, moneyline long, overunder double, projected double")
    lines = lines.withColumn("fetched_at", F.to_timestamp("f")).withColumn("game_date", F.to_date("d"))
    aliases = spark.createDataFrame([], "kind string, alias string, canonical string")
    assert latest_game_lines(lines, aliases, dt.datetime(2024, 1, 5, 12)).count() == 0
    assert latest_game_lines(lines, aliases, dt.datetime(2024, 1, 5, 15)).count() == 1
