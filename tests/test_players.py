"""Lineups, player groups and alias suggestions against plain versions on small tables. All players are made up."""

import datetime as dt
import itertools
import random
import re

import numpy as np

from courtside.operators import aliases, grouping, lineups

DAYS = [dt.date(2024, 1, day) for day in range(1, 8)]


def test_lineups_equal_the_best_of_all(spark):
    own, rows = random.Random(4), []
    for day, n, step in zip(DAYS, (16, 14, 12, 8, 7, 13), (100, 100, 37, 100, 100, 1)):
        for i in range(n):
            rows.append((day, f"p{i:02}", own.randrange(3000 // step, 9000 // step) * step, own.randrange(-4, 160) / 4, own.choice([None, 10.5, 20.0])))
    rows += [(DAYS[6], f"q{i}", 9000, 10.0, None) for i in range(9)]
    players = spark.createDataFrame(rows, "game_date date, player string, salary int, fp double, actual_fp double").repartition(5)
    for cap in (44_000, 52_000):
        got = {r.game_date: r for r in lineups.best_lineups(players, cap).collect()}
        for day in DAYS:
            own_rows = {r[1]: r for r in rows if r[0] == day}
            fits = [c for c in itertools.combinations(own_rows.values(), 8) if sum(r[2] for r in c) <= cap]
            assert (day in got) == bool(fits)
            if fits:
                row, names = got[day], got[day].players.split(", ")
                chosen = [own_rows[n] for n in names]
                assert names == sorted(set(names)) and len(names) == 8
                assert row.projected_fp == sum(r[3] for r in chosen) == max(sum(r[3] for r in c) for c in fits)
                assert row.total_salary == sum(r[2] for r in chosen) <= cap and row.actual_fp == sum(r[4] or 0 for r in chosen)


def test_groups_are_as_tight_as_the_best_of_many_starts(spark):
    own = np.random.default_rng(9)
    data = np.concatenate([own.normal(c, 1.0, (40, 3)) for c in own.normal(0, 3, (8, 3))]) * [1, 10, 100]
    table = spark.createDataFrame([(f"p{i}", *map(float, x), 5.0) for i, x in enumerate(data)], "player string, a double, b double, c double, same double")
    rows = grouping.group_players(table.repartition(4), ["a", "b", "c", "same"], 3).collect()
    z, best = (data - data.mean(0)) / data.std(0), np.inf
    for _ in range(100):
        centres = z[own.choice(len(z), 6, replace=False)]
        for _ in range(50):
            near = ((z[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([z[near == g].mean(0) if (near == g).any() else centres[g] for g in range(6)])
        best = min(best, ((z - centres[near]) ** 2).sum())
    group = {r.player: r.cluster for r in rows}
    labels = np.array([group[f"p{i}"] for i in range(len(z))])
    distance = np.sqrt([((z[i] - z[labels == labels[i]].mean(0)) ** 2).sum() for i in range(len(z))])
    assert np.allclose([r.distance for r in sorted(rows, key=lambda r: int(r.player[1:]))], distance)
    assert (distance**2).sum() <= 1.05 * best and set(labels) <= set(range(6))
    again = grouping.group_players(table.repartition(7), ["a", "b", "c", "same"], 3).collect()
    assert {r.player: r.cluster for r in again} == group


def test_few_different_players_have_groups_of_their_own(spark):
    table = spark.createDataFrame([(f"p{i}", float(i % 3)) for i in range(9)], "player string, a double")
    rows = grouping.group_players(table, ["a"], 1).collect()
    assert len(rows) == 9 and all(r.distance < 1e-9 for r in rows) and len({r.cluster for r in rows}) == 3
    assert grouping.group_players(table.where("false"), ["a"], 1).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alias_suggestions(spark):
    own = random.Random(8)
    names = ["".join(own.choice("abc ") for _ in range(own.randrange(1, 7))).strip() or "a" for _ in range(60)] + ["karo mitale", "ii", "x"]
    played = {(n + own.choice(["", " jr.", " iii"]), own.choice(DAYS)) for n in names for _ in range(3)}
    listed = {("".join(c for c in n if own.random() > 0.15) or "b", own.choice(DAYS)) for n in names for _ in range(3)} | {("kar mitale jr.", d) for d in DAYS}
    known, want = {p for p, _ in played}, {}
    for name in {n for n, _ in listed} - known:
        dates, found = {d for n, d in listed if n == name}, []
        for other in known:
            gap = edits(*[re.sub(r"(^| )(jr|sr|ii|iii|iv)\.?$", "", n) for n in (name, other)])
            shared = len(dates & {d for n, d in played if n == other})
            if gap <= 2 and shared:
                found.append((gap, -shared, other))
        gap, shared, other = min(found, default=(None, None, None))
        want[name] = (len(dates), other, gap, None if shared is None else -shared)
    tables = [spark.createDataFrame(sorted(t), "player string, game_date date") for t in (listed, played)]
    assert {r.player: tuple(r)[1:] for r in aliases.suggest_aliases(*tables).collect()} == want
    assert want["kar mitale jr."][2] == 1
