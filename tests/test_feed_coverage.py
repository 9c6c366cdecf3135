"""The feed coverage report equals a plain-Python count over the same keyed
feed rows and priced players, stand-in feeds included."""

import os

import pytest

from courtside.operators import consensus
from courtside.plans import jobs
from courtside.plans.archive import Archive

FEEDS = ("dc", "nf", "sl")


def _expected(latest_rows, priced_rows):
    priced = {}
    for d, p in priced_rows:
        priced.setdefault(d, set()).add(p)
    listed, present = {}, {}
    for source, d, player, minutes in latest_rows:
        present.setdefault(d, set()).add(source)
        if minutes is not None:
            listed.setdefault((d, source), set()).add(player)
    out = {}
    for d, players in priced.items():
        has = present.get(d, set())
        for s in FEEDS:
            feed = listed.get((d, s), set())
            stand_in = None
            if s not in has:
                if s == "dc" and "nf" in has:
                    stand_in = "nf"
                elif s == "nf" and "dc" in has:
                    stand_in = "dc"
                elif s == "sl" and "dc" in has:
                    stand_in = "dc"
                elif s == "sl" and "nf" in has:
                    stand_in = "nf"
            covered = len(feed & players)
            out[(d, s)] = (len(players), len(feed), covered, covered / len(players), stand_in)
    return out


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_coverage_matches_a_plain_count(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    a = Archive(spark, folder)
    latest = consensus.latest_feed_rows(a.inputs.minutes_feeds, a.inputs.name_aliases)
    latest_rows = [tuple(r) for r in latest.select("source", "game_date", "player", "minutes").collect()]
    priced_rows = [tuple(r) for r in a.dk_salaries.select("game_date", "player").collect()]
    got = {(r["game_date"], r["source"]): (r["priced_players"], r["feed_players"], r["covered_players"],
                                            r["coverage"], r["stand_in"])
           for r in jobs.minutes_feed_coverage(spark, folder).collect()}
    assert got == _expected(latest_rows, priced_rows)
