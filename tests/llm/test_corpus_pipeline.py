"""The filters of the corpus pipeline on rows without an id and on repeated rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm.common import with_keys

RANDOM = random.Random(3)
A, B, C, LEAK = (" ".join(f"w{RANDOM.randrange(10**6)}" for _ in range(60)) for _ in range(4))


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(LEAK.split()[10:40]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_rows_without_id_and_repeated_rows(spark, folder):
    rows = [(1, A), (1, A), (2, A), (None, A), (None, B), (None, B), (None, C), (None, "too short"), (None, LEAK), (5, LEAK)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).withColumn("_key", F.lit(0)).repartition(3)

    def after(stage):
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in got.where("key = 'x'").collect()), key=str)

    assert after(corpus_pipeline.quality_rules) == sorted((r for r in rows if r[1] != "too short"), key=str)
    assert after(corpus_pipeline.near_duplicates) == sorted([(1, A), (None, B), (None, C), (None, "too short"), (5, LEAK)], key=str)
    assert after(corpus_pipeline.decontamination) == sorted((r for r in rows if r[1] != LEAK), key=str)


@pytest.mark.parametrize("ids", [[None, None, None], [3, None, None], [2**63 - 1, None, None]])
def test_keys_are_distinct(spark, ids):
    docs = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string").repartition(2)
    got = with_keys(docs).collect()
    assert len({r._key for r in got}) == 3 and all(r._key == r.doc_id for r in got if r.doc_id is not None)
