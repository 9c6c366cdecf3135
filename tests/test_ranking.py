"""Distributed row numbering equals a brute-force ranking of the same rows,
across many sorted partitions, with a hot group, ties and nulls."""

import pytest
from pyspark.sql import functions as F

from courtside.operators.common import rank_rows


@pytest.fixture()
def many_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, old)


def _rows():
    rows = []
    for i in range(3000):
        # A third of the rows in one group; a null group; values with ties and nulls.
        group = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{i % 11}")
        value = None if i % 13 == 0 else float((i * 7919) % 50)
        rows.append((group, value, f"p{i:05d}"))
    return rows


def _brute(rows, within):
    def key(r):
        value = r[1]
        return (value is None, -(value or 0.0), r[2])
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if within else "all", []).append(r)
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=key), start=1):
            out[r[2]] = n
    return out


@pytest.mark.parametrize("within", [[], ["grp"]])
def test_rank_rows_matches_brute_force(many_partitions, within):
    spark = many_partitions
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, value double, player string").repartition(7)
    ranked = rank_rows(df, [F.col("value").desc_nulls_last(), F.col("player")], within=within)
    assert ranked.columns == ["grp", "value", "player", "rank"]
    got = {r["player"]: r["rank"] for r in ranked.collect()}
    assert got == _brute(rows, bool(within))


def test_rank_rows_without_a_checkpoint_folder(many_partitions, monkeypatch):
    spark = many_partitions
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, value double, player string").repartition(5)
    ranked = rank_rows(df, [F.col("value").desc_nulls_last(), F.col("player")], within=["grp"])
    assert {r["player"]: r["rank"] for r in ranked.collect()} == _brute(rows, True)


def test_rank_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "grp string, value double, player string")
    assert rank_rows(df, [F.col("value")], within=["grp"]).count() == 0
