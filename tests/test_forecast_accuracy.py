"""The accuracy report equals a plain count over the keyed forecasts and games,
and the fact store forgets dates whose lines are gone."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from courtside.operators.accuracy import forecast_accuracy, forecasts_of
from courtside.plans import jobs
from courtside.plans.archive import Archive


def test_errors_absent_players_and_namesakes(spark):
    d = dt.date(2024, 1, 5)
    forecasts = spark.createDataFrame(
        [("dc", "minutes", d, "ann", 30.0), ("dc", "minutes", d, "bo", 10.0), ("dc", "minutes", d, "cy", 5.0),
         ("dc", "minutes", d, "two", 5.0), ("dc", "fp", d, "ann", 20.0), ("nf", "minutes", d, "cy", 1.0)],
        "source string, measure string, game_date date, player string, forecast double")
    games = spark.createDataFrame(
        [(d, "ann", 33.0, 25.0), (d, "bo", 9.0, 1.0), (d, "two", 1.0, 1.0), (d, "two", 2.0, 2.0)],
        "game_date date, player string, mp double, fp double")
    got = {(r.source, r.measure): tuple(r)[2:] for r in forecast_accuracy(forecasts, games).collect()}
    month = dt.date(2024, 1, 1)
    assert got[("dc", "minutes")] == (month, 2, 2, -1.0, 2.0, math.sqrt(5))
    assert got[("dc", "fp")] == (month, 1, 0, -5.0, 5.0, 5.0)
    assert got[("nf", "minutes")] == (month, 0, 1, None, None, None)


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_consensus_and_sheet_match_a_plain_count(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    a = Archive(spark, folder)
    played = defaultdict(list)
    for r in a.player_games.select("game_date", "player", "mp", "fp").collect():
        played[r.game_date, r.player].append(r)
    want = defaultdict(lambda: [0, 0, 0.0])
    forecasts = [("consensus", "mp", r.game_date, r.player, r.mp) for r in a.minutes.collect()]
    forecasts += [("sheet", "fp", r.game_date, r.player, r.fp) for r in jobs.vendor_projections(spark, folder).collect()]
    for source, column, date, player, value in forecasts:
        if value is not None:
            games, cell = played[date, player], want[source, date.replace(day=1)]
            cell[len(games) != 1] += 1
            cell[2] += abs(value - games[0][column]) if len(games) == 1 else 0
    report = jobs.forecast_accuracy(spark, folder).collect()
    assert {(r.source, r.measure) for r in report} >= {("dc", "fp"), ("stat_pages", "fp"), ("stat_pages", "minutes")}
    got = {(r.source, r.month): [r.n, r.n_absent, (r.mae or 0) * r.n] for r in report if r.source in ("consensus", "sheet")}
    assert got == {k: [v[0], v[1], pytest.approx(v[2])] for k, v in want.items()}


def test_several_measures_take_one_pass(spark):
    d = dt.date(2024, 1, 5)
    rows = spark.createDataFrame([(d, "ann", 30.0, None), (d, "bo", 10.0, 8.0)], "game_date date, player string, minutes double, fp double")
    both = forecasts_of(rows, "pages", minutes="minutes", fp="fp")
    assert sorted(r[:2] + r[3:] for r in map(tuple, both.collect())) == [
        ("pages", "fp", "bo", 8.0), ("pages", "minutes", "ann", 30.0), ("pages", "minutes", "bo", 10.0)]
    assert "Union" not in both._jdf.queryExecution().optimizedPlan().toString()
