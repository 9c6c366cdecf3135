"""Model fits against an exact least-squares solution, and the sampler
against the exact expectation of one trial."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from courtside.functions.scoring import SCORED_STATS
from courtside.operators import models, sampling


def test_ols_matches_pseudo_inverse(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=400)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows.append((None, 1.0, 1.0, 3.0))  # incomplete row, left out of the fit
    df = spark.createDataFrame(rows, "a double, b double, c double, fp double")
    fit = models.fit_ols(df, ("a", "b", "c"))
    design = np.column_stack([np.ones(400), x])
    beta = np.linalg.pinv(design) @ y
    assert fit.n_rows == 400
    assert np.allclose([fit.intercept, *fit.coefficients], beta, atol=1e-8)
    scored = fit.predict(df, "pred").collect()
    assert scored[-1]["pred"] is None


def test_sampler_matches_expectation(spark):
    # Five invented games: pts, trb, ast, stl, blk, tov, fg3.
    games = [(20, 8, 6, 1, 0, 2, 2), (24, 10, 8, 2, 1, 3, 3), (16, 12, 10, 0, 1, 1, 1),
             (28, 6, 12, 1, 2, 4, 4), (12, 9, 9, 1, 1, 0, 0)]
    arr = np.array(games, dtype=float)
    means = dict(zip(SCORED_STATS, arr.mean(axis=0)))
    sds = dict(zip(SCORED_STATS, arr.std(axis=0)))
    assert abs(sampling.expected_score(means, sds) - 50.586128) < 1e-5
    row = {"player": "p"}
    for s in SCORED_STATS:
        row[f"{s}_mean"], row[f"{s}_sd"] = float(means[s]), float(sds[s])
    moments = spark.createDataFrame([row])
    trials = 20000
    got = sampling.simulate_scores(moments, trials, seed=11).first()["sampled_fp"]
    # Variance of one trial, estimated by simulation in NumPy.
    rng = np.random.default_rng(0)
    draws = {s: rng.normal(means[s], sds[s], 200000) for s in SCORED_STATS}
    over = (draws["pts"] > 9).astype(int) + (draws["trb"] > 9) + (draws["ast"] > 9)
    score = (draws["pts"] + 0.5 * draws["fg3"] + 1.25 * draws["trb"] + 1.5 * draws["ast"] + 2 * draws["stl"]
             + 2 * draws["blk"] - 0.5 * draws["tov"] + 1.5 * (over >= 2) + 3 * (over >= 3))
    assert abs(got - 50.586128) <= 4 * np.sqrt(score.var() / trials)


def test_sampler_is_repeatable_across_partitionings(spark):
    row = {"player": "p"}
    for s in SCORED_STATS:
        row[f"{s}_mean"], row[f"{s}_sd"] = 10.0, 3.0
    m = spark.createDataFrame([row, {**row, "player": "q"}])
    a = {r["player"]: r["sampled_fp"] for r in sampling.simulate_scores(m, 500, 5).collect()}
    b = {r["player"]: r["sampled_fp"] for r in sampling.simulate_scores(m.repartition(7), 500, 5).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
