"""Hand-built cases for thresholds, rounding ties and key cleaning."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import box_row, write_archive
from courtside.functions.keys import clean_player_name, clean_team_code
from courtside.functions.numeric import clock_minutes, date_from_file_label, round_half_even
from courtside.functions.scoring import fantasy_points
from courtside.operators import consensus, form, pricing, ratings, slate
from courtside.plans import jobs

D = dt.date(2024, 1, 10)
T = dt.datetime(2024, 1, 11, 6, 0)

# One invented game: aaa against bbb (made up for the test).
GAME = [
    ("aaa", "ana", "40:00", [10, 20, 2, 5, 4, 5, 2, 8, 10, 10, 1, 1, 4, 0, 26]),
    ("aaa", "zar", "30:15", [5, 16, 0, 0, 0, 0, 3, 7, 10, 2, 0, 2, 1, 0, 10]),
    ("aaa", "cy", "20:03", [3, 6, 1, 3, 2, 2, 0, 9, 9, 9, 2, 0, 0, 0, 9]),
    ("bbb", "eli", "36:45", [8, 15, 3, 7, 1, 2, 1, 3, 4, 11, 2, 0, 3, 0, 20]),
    ("bbb", "fay", "25:30", [1, 16, 0, 4, 2, 4, 4, 6, 10, 10, 0, 1, 2, 0, 4]),
    ("bbb", "gus", "28:03", [5, 8, 0, 0, 0, 0, 1, 1, 2, 0, 10, 0, 1, 0, 10]),
]
EXPECTED = {
    "ana": (40.0, 0.5, 0.236, 61.0), "zar": (30.2, 0.312, 0.203, 30.5), "cy": (20.0, 0.5, 0.124, 38.25),
    "eli": (36.8, 0.533, 0.194, 47.0), "fay": (25.5, 0.062, 0.294, 34.0), "gus": (28.0, 0.625, 0.122, 32.0),
}


@pytest.fixture(scope="module")
def game_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("game"))
    rows = []
    for i, (team, player, clock, cells) in enumerate(GAME):
        opp = "bbb" if team == "aaa" else "aaa"
        rows.append(box_row(1, D, team.upper(), opp.upper(), i, player, clock, cells, T, plus_minus=""))
    # A sub-header, a did-not-play line, an exact repeat and a re-scrape.
    rows.append(box_row(1, D, "AAA", "BBB", 9, "Reserves", "MP", [None] * 15, T, plus_minus=None))
    rows.append(box_row(1, D, "AAA", "BBB", 10, "dee", "Did Not Play", [None] * 15, T, plus_minus=None))
    rows.append(rows[0])
    return write_archive(spark, folder, box_lines=rows)


def test_hand_game_player_rows(spark, game_folder):
    got = {r["player"]: r for r in jobs.ingest_player_games(spark, game_folder).collect()}
    assert set(got) == set(EXPECTED)
    for p, (mp, fg_pct, usg, fp) in EXPECTED.items():
        r = got[p]
        assert r["mp"] == mp and r["fg_pct"] == fg_pct and r["usg"] == usg and r["fp"] == fp, (p, r)
        assert r["plus_minus"] == 0


def test_hand_game_team_totals_and_mirror(spark, game_folder):
    off = {r["team"]: r for r in jobs.ingest_team_offense(spark, game_folder).collect()}
    assert off["aaa"]["mp"] == 90.2 and off["aaa"]["pts"] == 45 and off["aaa"]["fp"] == 123.75
    assert off["bbb"]["mp"] == 90.3 and off["bbb"]["pts"] == 34 and off["bbb"]["fp"] == 110.0
    assert abs(off["aaa"]["poss"] - 44.8) < 1e-9 and abs(off["bbb"]["poss"] - 41.4) < 1e-9
    de = {r["team"]: r for r in jobs.ingest_team_defense(spark, game_folder).collect()}
    assert de["bbb"]["opp"] == "aaa" and de["bbb"]["fp"] == off["aaa"]["fp"]


def test_rejects_give_one_reason_per_line(spark, game_folder):
    reasons = sorted(r["reason"] for r in jobs.box_line_rejects(spark, game_folder).collect())
    assert reasons == ["did_not_play", "header", "superseded"]


def test_usage_sums_to_team_share(spark, game_folder):
    # Before rounding, sum(usg * mp) over a team equals team minutes / 5.
    games = jobs.ingest_player_games(spark, game_folder)
    for r in games.groupBy("team").agg(F.sum(F.col("usg") * F.col("mp")).alias("s"), F.sum("mp").alias("m")).collect():
        assert abs(r["s"] - r["m"] / 5) < 0.01 * r["m"]


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_player_key_cleaning(spark):
    # An invented name with accents, a two-way tag and a trailing newline.
    assert _one(spark, clean_player_name("x"), "Žarko Ilić (TW)\n") == "zarko ilic"
    assert _one(spark, clean_player_name("x"), "  Đoko  Łoś Øra ") == "doko los ora"


def test_team_key_cleaning(spark):
    assert _one(spark, clean_team_code("x"), "@ BKN") == "bkn"
    assert _one(spark, clean_team_code("x"), "vs. CHA") == "cha"
    assert _one(spark, clean_team_code("x"), "ATL") == "atl"
    assert _one(spark, clean_team_code("x"), "VS xyz0") == "xyz0"


def test_short_stint_has_no_rates(spark):
    assert _one(spark, clock_minutes("x"), "0:03") == 0.0
    assert _one(spark, clock_minutes("x"), "MP") is None


def test_half_even_rounding(spark):
    assert _one(spark, round_half_even("x", -3), 5500.0, "x double") == 6000.0
    assert _one(spark, round_half_even("x", -3), 8500.0, "x double") == 8000.0
    assert _one(spark, round_half_even("x", 0), 30.5, "x double") == 30.0


def test_file_label_dates(spark):
    df = spark.createDataFrame([("Dec31", "2019-20"), ("Feb29", "2019-20"), ("Feb29", "2020-21")], "l string, s string")
    got = [r[0] for r in df.select(date_from_file_label(F.col("l"), F.col("s"))).collect()]
    assert got == [dt.date(2019, 12, 31), dt.date(2020, 2, 29), None]


def test_salary_rows_are_dated_once(spark):
    files = spark.createDataFrame([("dk/2019-20/Dec31_a", "dk", "p", "X", "$7,500"), ("dk/2019-20/Feb30_a", "dk", "p", "X", "$1")],
                                  "source_file string, site string, player string, team string, salary string")
    rows = pricing.dated_salary_rows(files)
    assert [tuple(r) for r in rows.collect()] == [("dk", dt.date(2019, 12, 31), "p", "x", 7500)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("yyyy-MMMdd") == 1


def test_bonus_threshold_is_strict(spark):
    df = spark.createDataFrame([(9.1, 9.1, 9.0, 0.0, 0.0, 0.0, 0.0), (10.0, 10.0, 10.0, 0.0, 0.0, 0.0, 0.0)],
                               "pts double, trb double, ast double, stl double, blk double, tov double, fg3 double")
    got = [r[0] for r in df.select(fantasy_points()).collect()]
    assert got == [9.1 + 1.25 * 9.1 + 1.5 * 9.0 + 1.5, 10 + 12.5 + 15 + 4.5]


def test_salary_tiers(spark):
    df = spark.createDataFrame([(D, "p", s) for s in (5400, 5500, 8500, 8600)], "game_date date, player string, salary int")
    assert [r["tier"] for r in pricing.salary_tiers(df).orderBy("salary").collect()] == ["Low", "Mid", "Mid", "High"]


def test_aliases_take_one_step(spark, tmp_path):
    folder = write_archive(spark, str(tmp_path), rosters=[("a", "x1", "PG", T), ("b", "x1", "C", T), ("z", "x1", "F", T)],
                           name_aliases=[("player", "a", "b"), ("player", "b", "c")])
    keys = {r["raw_name"]: r["player_key"] for r in jobs.player_name_keys(spark, folder).collect()}
    assert keys == {"a": "b", "b": "c", "z": "z"}


def test_allowance_example(spark):
    off = spark.createDataFrame([("t", D, "x", 200.0, 240.0), ("t", D + dt.timedelta(1), "y", 265.0, 265.0)],
                                "team string, game_date date, opp string, fp double, mp double")
    for c in ("poss", "fga", "fg3a", "trb", "ast", "stl", "blk", "pts"):
        off = off.withColumn(c, F.lit(1.0))
    rates = ratings.offense_per48(off)
    assert abs(rates.first()["fp"] - 220.990099) < 1e-6
    # x and y each allowed one of those games to t.
    de = off.select(F.col("opp").alias("team"), "game_date", F.col("team").alias("opp"), *[c for c in off.columns if c not in ("team", "opp", "game_date")])
    got = {r["team"]: r["fp"] for r in ratings.defense_allowances(de, rates).collect()}
    assert abs(got["x"] + 20.990099) < 1e-6 and abs(got["y"] - 19.009901) < 1e-6


def test_value_by_position_and_cluster_examples(spark):
    hist = spark.createDataFrame([(D, "p", "t", "o", "g", 30.0, 39.0, 6500)],
                                 "game_date date, player string, team string, opp string, pos string, mp double, fp double, salary int")
    teams = spark.createDataFrame([("o",)], "team string")
    vp = {r["pos"]: r["avg_value"] for r in ratings.value_by_position(hist, teams).collect()}
    assert vp == {"g": 6.5, "wing": None, "big": None}
    clusters = spark.createDataFrame([("p", 2)], "player string, cluster int")
    cells = ratings.value_by_cluster(hist, clusters, teams).collect()
    assert len(cells) == 18
    assert {(r["tier"], r["cluster"]): r["avg_value"] for r in cells if r["avg_value"]} == {("Mid", 2): 6.0}


def test_salary_change_examples(spark):
    rows = [(D - dt.timedelta(2), "a", 6200), (D - dt.timedelta(1), "a", 6300), (D, "a", 6500), (D, "b", 3000), (D, "c", 4000)]
    df = spark.createDataFrame(rows, "game_date date, player string, salary int")
    got = {r["player"]: r["salary_change"] for r in pricing.salary_change(df, D).collect()}
    assert got == {"a": 300.0, "c": None}


def test_ratio_projection_example(spark):
    off = spark.createDataFrame([("t", D, "u", 220.0, 240.0), ("u", D, "t", 180.0, 240.0)],
                                "team string, game_date date, opp string, fp double, mp double")
    de = spark.createDataFrame([("u", D, "t", 210.0, 240.0)], "team string, game_date date, opp string, fp double, mp double")
    m = spark.createDataFrame([("t", "u")], "team string, opp string")
    got = ratings.team_projection_ratio(off, de, m).first()["team_fp"]
    assert abs(got - 231.0) < 1e-9


def test_form_example(spark):
    start = dt.date(2019, 12, 22)
    rows = [(i, start + dt.timedelta(i), "p", 10.0, float(i + 1), 0.1) for i in range(12)]
    g = spark.createDataFrame(rows, "game_id long, game_date date, player string, mp double, fp double, usg double")
    assert abs(form.form_fppm(g).first()["fppm"] - 0.55) < 1e-12
    assert abs(form.form_fppm(g, order="latest").first()["fppm"] - 0.75) < 1e-12


def test_minutes_consensus_examples(spark):
    t = dt.datetime(2024, 1, 10, 9)
    feeds = spark.createDataFrame(
        [("dc", D, "p", 30.0, None, t), ("nf", D, "p", 33.0, None, t), ("sl", D, "q", 25.0, None, t)],
        "source string, game_date date, player string, minutes double, projected_fp double, fetched_at timestamp_ntz")
    aliases = spark.createDataFrame([], "kind string, alias string, canonical string")
    got = {r["player"]: (r["mp"], r["mp_low"]) for r in consensus.minutes_consensus(feeds, aliases).collect()}
    assert got["p"] == (21.0, 0.0)
    # An empty dc feed takes nf's rows; sl then takes the resulting dc's.
    feeds2 = spark.createDataFrame([("nf", D, "p", 33.0, None, t), ("sl", D, "p", 30.0, None, t)], feeds.schema)
    r = consensus.minutes_consensus(feeds2, aliases).first()
    assert (r["dc"], r["nf"], r["sl"], r["mp"], r["mp_low"]) == (33.0, 33.0, 30.0, 32.0, 30.0)


def test_blend_example(spark):
    df = spark.createDataFrame([("a", 8000, 44.0, 40.0), ("b", 8000, None, 40.0)],
                               "player string, dk_salary int, model_fp double, vendor_fp double")
    got = {r["player"]: (r["blend_fp"], r["blend_value"]) for r in slate.blend(df).collect()}
    assert got == {"a": (42.0, 5.25), "b": (40.0, 5.0)}
