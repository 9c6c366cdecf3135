"""Past sheets equal the single day's sheets, and later games change nothing but the actual columns."""

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from courtside.operators import models, pricing, replay
from courtside.plans import backtest, daily

SHEET = ["player", "dk_salary", "mp", "model_fp", "vendor_fp", "blend_fp", "blend_value", "rank"]


@pytest.fixture(scope="module")
def replayed(spark, data_root, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("backtest"))
    return backtest.projection_backtest(spark, os.path.join(data_root, "sf0.001"), store), store


def test_past_sheets_equal_the_days_own(spark, data_root, replayed):
    rows, store = replayed
    dates = sorted(r[0] for r in rows.select("game_date").distinct().collect())
    modelled = rows.where("model_fp IS NOT NULL").select("game_date").distinct().collect()
    for day in {dates[0], modelled[0][0]}:
        want = daily.blend_projections(spark, os.path.join(data_root, "sf0.001"), day)
        assert rows_of(rows.where(F.col("game_date") == day).toPandas(), SHEET, 8) == rows_of(want.toPandas(), SHEET, 8)
    for name in ("sheets", "player_form", "team_ratings", "team_projections", "player_models"):
        assert any(f.startswith("game_date=") for f in os.listdir(os.path.join(store, name)))


def test_actuals_come_from_the_stored_games(replayed):
    assert not any("box_lines" in file for file in replayed[0].inputFiles())


def test_later_games_change_no_projection(spark, data_root, replayed, scratch_dir):
    rows, _ = replayed
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "archive")
    days = sorted(r[0] for r in rows.where("model_fp IS NOT NULL").select("game_date").distinct().collect())
    for name in os.listdir(source):
        if name != "box_lines.parquet":
            os.makedirs(folder, exist_ok=True)
            shutil.copy(os.path.join(source, name), folder)
    spark.read.parquet(f"{source}/box_lines.parquet").where(F.col("game_date") < F.lit(days[0])).write.parquet(f"{folder}/box_lines.parquet")
    cut = backtest.projection_backtest(spark, folder, os.path.join(scratch_dir, "store")).where(F.col("game_date") <= F.lit(days[0]))
    known = rows.where(F.col("game_date") <= F.lit(days[0]))
    assert rows_of(cut.toPandas(), ["game_date", *SHEET], 9) == rows_of(known.toPandas(), ["game_date", *SHEET], 9)


def test_models_from_product_sums(spark):
    own = np.random.default_rng(2)
    rows = [("full", *map(float, own.normal(5, 2, 3)), float(own.normal())) for _ in range(50)]
    rows += [("constant", 1.0, float(i), 1e-14 * i, float(i)) for i in range(9)] + [("few", 1.0, 2.0, 3.0, 4.0)]
    table = spark.createDataFrame(rows, "day string, a double, b double, c double, y double")
    sums = table.groupBy("day", "c").agg(*[v.alias(n) for n, v in models.product_sums(("a", "b", "y")).items()])
    got = {r.day: r for r in models.solve_by(models.with_shared_column(sums, ("a", "b", "y"), "c", "day"), "day", ("a", "b", "c"), "y").collect()}
    data = np.array([r[1:] for r in rows if r[0] == "full"])
    want = np.linalg.lstsq(np.c_[np.ones(50), data[:, :3]], data[:, 3], rcond=None)[0]
    assert np.allclose([got["full"][c] for c in ("intercept", "a", "b", "c")], want)
    assert got["constant"].intercept is got["few"].intercept is None and got["few"].n_rows == 1


def test_a_teams_season_gives_one_row_of_products_per_slate():
    days, draw = [dt.date(2023, 11, 1) + dt.timedelta(i) for i in range(6)], np.random.default_rng(3)
    games = [dict(player=p, opp=o, game_date=d, mp=float(draw.integers(6, 40)), team_total=110.5, fp=float(draw.normal(20, 5)))
             for d, o in zip(days[:5], "xyxzx") for p in "abc"]
    before = {("player", "a"): 1, ("player", "b"): 3, ("opp", "x"): 1, ("opp", "y"): 2}  # first slate; c and z have none
    values = {name: {d: (float(draw.normal()), float(draw.normal())) for d in days[first:]} for name, first in before.items()}
    known = [{"player": None, "opp": None, kind: name, "slates": [dict(as_of=d, first=v[0], second=v[1]) for d, v in lists.items()]}
             for (kind, name), lists in values.items()]
    slate = pa.struct([("as_of", pa.date32()), ("first", pa.float64()), ("second", pa.float64())])
    schema = pa.schema([("player", pa.string()), ("opp", pa.string()), ("slates", pa.list_(slate))])
    got = replay._team_products(pa.Table.from_pylist(games), pa.Table.from_pylist(known, schema)).to_pylist()
    assert [r["as_of"] for r in got] == days[1:]
    for sums in got:
        day, want = sums["as_of"], dict.fromkeys(replay.PLAYER_PRODUCTS, 0.0)
        for g in games:
            form, allowed = (values.get((c, g[c]), {}).get(day) for c in ("player", "opp"))
            if g["game_date"] < day and form and allowed:
                row = g | {"one": 1.0, "usg": form[0], "fppm": form[1], "opp_fp_allowance": allowed[0]}
                want = {(a, b): v + row[a] * row[b] for (a, b), v in want.items()}
        assert [sums[f"{a}*{b}"] for a, b in want] == pytest.approx(list(want.values()))


def test_salary_rows_of_some_dates(spark):
    files = ["dk/2023-24/Nov01_A.csv", "dk/2023-24/Nov01_B.csv", "fd/2023-24/Jan02_A.csv", "dk/2022-23/Nov01_A.csv", "dk/2023-24/none"]
    rows = spark.createDataFrame([(f, i) for f in files for i in range(2)], "source_file string, row_no int")
    dates = spark.createDataFrame([(dt.date(2023, 11, 1),), (dt.date(2024, 1, 2),)], "game_date date")
    got = sorted(tuple(r) for r in pricing.files_of_dates(rows, dates).select("source_file", "row_no").collect())
    assert got == sorted((f, i) for f in files[:3] for i in range(2))
