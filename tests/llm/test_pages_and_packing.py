"""Pages and texts that are easy to get wrong: names within an article, broken markup, long white space. All are made up
for the tests."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import main_text, packing, web_archive

PROSE = " ".join(["The home side kept the lead for most of the night."] * 5)


@pytest.mark.parametrize("part, text", [
    ("<div class='entry-header'><h1>A title</h1></div>", "A title"),
    ("<section class='social-impact'><p>What it did for the town.</p></section>", "What it did for the town."),
    ("<div id='notice-period'><p>It ends in May.</p></div>", "It ends in May."),
    ("<ul class='menu'><li>Soup</li><li>Fish</li></ul>", "Soup Fish"),
    ("<ul class='menu'><li><a href='/'>Start page</a></li><li><a href='/n'>News</a></li></ul>", ""),
    ("<div class='ad-slot'>Buy now</div>", ""),
    ("<div class='notice'>This page sets cookies.</div>", ""),
    ("<div class='reader-comments'><p>I was there!</p></div>", ""),
])
def test_names_within_an_article(part, text):
    html = f"<html><body><div class='site-header'>Daily</div><article><p>{PROSE}</p>{part}<p>{PROSE}</p></article></body></html>"
    assert main_text.extract(html) == " ".join(x for x in (PROSE, text, PROSE) if x)


def test_unmatched_end_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert main_text.extract("<b>" * n + PROSE + "</i>" * n) == PROSE
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * seconds(4_000)


def test_packages_are_read_by_several_tasks(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<p>"), "id").alias("html"))
    folder = web_archive.new_folder(spark, "packages")
    packages = web_archive.write_packages(pages.where("page_id < 100"), folder)
    for i in range(1, 6):
        packages = packages.unionByName(web_archive.write_packages(pages.where(F.col("page_id") % 6 == i), f"{folder}-{i}"))
    rows = web_archive.read_packages(packages)
    assert rows.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_the_program_places_most_pieces_of_a_large_corpus():
    own = np.random.default_rng(1)
    demand = np.bincount(np.minimum(own.lognormal(5.3, 1.0, 300_000).astype(int) + 1, 1024), minlength=1025)[1:]
    plan, least = packing.solve(demand, 1024), -(-int((demand * np.arange(1, 1025)).sum()) // 1024)
    placed = sum((np.bincount(config, minlength=1025)[1:] * times for config, times in plan), np.zeros(1024, np.int64))
    assert (placed == demand).all() and all(sum(config) <= 1024 for config, _ in plan)
    assert sum(times for _, times in plan) <= 1.001 * least
    alone = sum(times for _, times in packing.best_fit(demand.copy(), 1024))
    assert sum(times for _, times in plan) <= 1.001 * alone
    rest = demand.copy()
    for config, times in plan:
        if times > 1 and sum(config) == 1024:
            rest -= np.bincount(config, minlength=1025)[1:] * times
    assert 2 * rest.sum() < demand.sum()


def test_long_white_space_is_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.load_tokenizer(folder)(text) == ids
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder).collect()
    assert sum(r.length for r in rows) == len(ids) + 1
