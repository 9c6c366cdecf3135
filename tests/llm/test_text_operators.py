"""Each text operator against a plain version of it, on small tables with odd rows. All texts, credentials
and pages here are made up for the tests."""

import base64
import hashlib
import io
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import decontaminate, jaccard, licenses, main_text, packing, ppm, quality, secret_scan, substrings, web_archive

RANDOM = random.Random(5)
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "vu", "we", "x")]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE, PASSAGE = prose(200), prose(30)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "\n", 3), " ".join([*BASE.split()[:197], "one", "two", "three"]), prose(40) + " " + PASSAGE + " " + prose(40),
    PASSAGE + " tail", None, "", "  \t\n", "one", "one two", "ONE two", "é ü " * 40, prose(3000), "ka " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    """doc_id and text, with columns whose names the operators also use."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_similar_groups(docs, empty):
    sets = [jaccard.shingles(t or "", 3) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 90 * len(x | y):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, 3, 90).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_groups(empty).count() == 0


def test_short_similar_texts_are_linked(spark):
    own = random.Random(7)
    texts = []
    for i in range(600):  # pairs of a text and the same without its last word or two
        words = [f"w{own.randrange(10**6)}" for _ in range(22 + i % 60)]
        texts += [" ".join(words), " ".join(words[: -1 - i % 2])]
    sets = [jaccard.shingles(t, 3) for t in texts]
    want = {i: i - i % 2 if 100 * len(sets[i] & sets[i - i % 2]) >= 90 * len(sets[i] | sets[i - i % 2]) else i for i in range(len(sets))}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(rows, 3, 90).collect()} == want


def test_repeated_passages(docs, empty):
    words = [(t or "").encode().split() for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r.doc_id: (r.n_removed, r.kept) for r in substrings.remove_repeated_passages(docs, chunk_bytes=4000).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert got[i] == (len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_words_of_passages_have_codes_of_their_own(monkeypatch):
    monkeypatch.setattr(substrings, "BASE", 2)  # few words then need many digits
    words = [b"%d" % i for i in range(40)]
    passages = substrings.Passages([(words[:13], 1), (words[13:], 1)])
    assert passages.covered(2, words).all()
    assert not passages.covered(2, words[8:16] + words[:8]).any() and not passages.covered(2, words[32:] + words[:5]).any()
    assert len(set(passages.codes.values())) == len(words)


def test_packed_grams_come_back_and_take_little_room():
    own = np.random.default_rng(4)
    rows = {"chunk": own.integers(0, 3, 9000).astype(np.int32), "gram": own.permutation(1 << 20)[:9000] + (1 << 45), "value": own.normal(size=9000)}
    packed = pa.Table.from_batches(ppm._packed(pa.table(rows).to_batches(max_chunksize=1000)))
    assert packed["chunk"].to_pylist() == [0, 1, 2]
    for row in range(3):
        grams, values = ppm._unpacked(packed["grams"].slice(row, 1), packed["log_ps"].slice(row, 1))
        mine = rows["chunk"] == row
        assert dict(zip(grams.tolist(), values.tolist())) == dict(zip(rows["gram"][mine].tolist(), rows["value"][mine].tolist()))
    assert sum(len(pa.compress(g, "lz4", asbytes=True)) for g in packed["grams"].to_pylist()) < 3 * 9000


def test_ppm_is_a_distribution_and_learns(docs, empty):
    seen = ppm._summed(*np.unique(ppm.grams(ppm.encode(BASE)), return_counts=True))
    levels = {ppm.ORDER: seen}
    for k in range(ppm.ORDER, 0, -1):
        levels[k - 1] = ppm.shorter(levels[k], k)
    for context in (b"ka lo", b"zzzzz", b"\n\n\n\n\n"):
        after = (int.from_bytes(context) << 8) + np.arange(256)
        assert 0.5 < (10 ** ppm.log_probabilities(after, levels)).sum() <= 1 + 1e-9
    got = {r.doc_id: r for r in ppm.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 3), chunk_bytes=4000).collect()}
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 5 != 3 for w in [*(t or "").lower().split(" "), "\n"] if w.strip() or w == "\n")
    assert len(got) == len(TEXTS) and got[6].n_tokens == 1 and got[0].n_tokens == 201 and counts["\n"] == 12
    assert got[3].score > got[13].score / 10 and all(r.score < 0 for r in got.values())
    assert ppm.score_texts(empty).count() == 0


def test_quality_rules(spark, docs, empty):
    x = {"a": np.arange(300.0), "b": np.random.default_rng(0).integers(0, 3, 300).astype(float)}
    rules = quality.learn_rules(x, (x["a"] > 200) & (x["b"] > 0.5))
    hit = np.any([r.covers(x) for r in rules], axis=0)
    assert (hit == ((x["a"] > 200) & (x["b"] > 0.5))).mean() > 0.98
    for n in (8, 9, 40):
        words = [RANDOM.choice([b"a", b"b"]) for _ in range(n)]
        runs = [tuple(words[i : i + 8]) for i in range(n - 7)]
        assert quality.repeated_words(words) == len({k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 8)})
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert got[0].kept and got[6].base_failed and got[14].base_failed and not got[9].kept
    assert quality.judge_quality(empty, labels).count() == 0


def test_benchmark_items(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(30)), (3, None), (4, "one two"), (1, PASSAGE)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == {(4, 1), (5, 1)}
    assert decontaminate.find_items(empty, items).count() == decontaminate.find_items(docs, items.where("false")).count() == 0


def test_secrets(spark, empty):
    half = "abcDEF0123" * 4
    texts = ["é password = 'hunter22' x", "secret: token: abcdefgh", "AKIA" + "A1" * 8 + " " + half, half, "0a" * 12, "0a" * 11, None, "token=abcdef token=ghijkl"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(secret_scan.KINDS[s.rank], s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(rows).collect()}
    assert got == {0: [("assign", 2, 22)], 1: [], 2: [("access", 0, 20), ("key_half", 21, 61)], 3: [], 4: [("hex", 0, 24)], 5: [], 6: [], 7: [("assign", 0, 12), ("assign", 13, 25)]}
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows).collect()}
    assert clean[0] == "é [secret]' x" and clean[2] == "[secret] [secret]" and clean[3] == half and clean[6] is None
    assert secret_scan.redact(empty).columns == empty.columns


def test_secret_half_after_equals_sign(spark):
    key, half = "AKIA" + "B2" * 8, "abcDEF0123" * 4  # made up for the test
    text = f"export AWS_ACCESS_KEY_ID={key}\nexport AWS_SECRET_ACCESS_KEY={half}\n"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secret_scan.redact(rows).first().text == "export AWS_ACCESS_KEY_ID=[secret]\nexport AWS_SECRET_ACCESS_KEY=[secret]\n"


def test_licenses(spark, empty):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0 and CC BY-NC 4.0", "GNU General Public License, version 3", "committed", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_report(rows).collect()}
    assert got[0] == (5, 1, 1, 1, "mit", "mit") and got[1][:5] == (11, 2, 0, 6, "apache-2,cc-by-nc")
    assert got[2] == (6, 0, None, None, "", "gpl-3") and got[3][5] == "" and got[4] == (0, 0, None, None, "", "")
    assert licenses.license_report(empty).count() == 0


def test_rights_reserved_without_copyright(spark):
    texts = ["Some text. All rights reserved.", "Copyright 2020 " + "A. Holder, " * 20 + "all rights reserved", "Copyright 2020 A. Holder. All rights reserved."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.label, r.priority) for r in licenses.find_licenses(rows).collect()}
    assert found == {0: ("proprietary", 3), 1: ("proprietary", 3), 2: ("proprietary", 5)}


def test_each_license_rule_finds_its_wording(spark):
    rules = licenses.rules()
    def wordings(pattern):
        """The shortest wording, and one that takes every optional part, by the first of all alternatives."""
        pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace(".{1,80}?", "2020 a holder"))
        for optional in ("", r"\1"):
            text = pattern
            while "(" in text:
                text = re.sub(r"\(\?:([^()|]*)[^()]*\)(?!\?)", r"\1", re.sub(r"\(\?:([^()|]*)[^()]*\)\?", optional, text))
            yield text.replace(" ?", " ")

    rules = [(*rule[:1], text, *rule[2:]) for rule in rules for text in wordings(rule[1])]
    texts = [text for _, text, _, _ in rules]
    texts += ["LGPLv3", "AGPL-3.0-only", "LGPL-2.1-or-later", "LGPLv2.1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.label) for r in licenses.find_licenses(rows).collect()}
    labels = [label for _, _, label, _ in rules] + ["lgpl-3", "agpl-3", "lgpl-2-1", "lgpl-2-1"]
    assert [(texts[i], label) for i, label in enumerate(labels) if (i, label) not in found] == []


def test_main_text(spark):
    article = "<h1>Title &amp; more</h1><p>" + prose(60) + "<p>second<br>line " + prose(50)
    around = "<nav><a href=x>Menu</a></nav><div class='ad'>Buy</div>{}<div class='comments'><p>" + prose(30) + "</p></div><footer>End</footer>"
    want = " ".join(article.replace("<h1>", "").replace("</h1><p>", " ").replace("<p>", " ").replace("<br>", " ").replace("&amp;", "&").split())
    for tag in ("article", "div"):
        assert main_text.extract("<html><body>" + around.format(f"<{tag}>{article}</{tag}>") + "</body></html>") == want
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<<p"), (2, "u", "")], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == 3


def test_main_text_inside_a_wrapper_named_after_what_is_around():
    text, other = prose(80), prose(20)
    side = f"<div class='sidebar'><p>{other}</p></div>"
    for page in (f"<div class='layout has-sidebar'><article><p>{text}</p></article>{side}</div>",
                 f"<div class='content-with-sidebar'><div><p>{text}</p></div>{side}</div>",
                 f"<main><div class='with-sidebar'><article><p>{text}</p></article></div><div class='comments'><p>{text} {text}</p></div></main>",
                 f"<article><p>{text}</p><div class='related'><article><p>{other}</p></article></div></article>",
                 f"<article><p>{text}</p></article><div id='comments'><p>{text} {text}</p></div>"):
        assert main_text.extract(f"<html><body>{page}</body></html>") == text


def test_main_text_of_pages_that_leave_the_head_open():
    text = prose(80)
    for start in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<head><noscript><p>Off</p></noscript><title>T</title></head>"):
        assert main_text.extract(f"<!doctype html><html>{start}<div><p>{text}</p></div>") == text
    assert main_text.extract(f"<head><title>T</title>{text}") == text


def test_web_archive_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/é b\r\n", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", "x" * 100_000)], "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.read_packages(web_archive.write_packages(pages, f"{scratch_dir}/a")).collect()}
    assert [got[i].record_type for i in (1, 2, 3, 4)] == ["response", "revisit", "response", "response"] and got[2].refers_to == 1
    assert got[1].html == "<p>é" and got[2].payload_bytes == 5 and got[4].payload_bytes == 100_000
    assert got[3].payload_digest == base64.b32encode(hashlib.sha1(b"").digest()).decode()
    assert web_archive.read_packages(web_archive.write_packages(pages.where("false"), f"{scratch_dir}/b")).count() == 0


def test_zip64_directory():
    class Bytes(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    out = Bytes()
    with zipfile.ZipFile(out, "w") as file:
        for i in range(66_000):  # more members than the short directory can count
            file.writestr(f"m{i}", str(i))
    package = web_archive.Package(out)
    assert len(package.members) == 66_000 and package.range(*package.locate("m65999")) == b"65999"


def test_packing(docs, empty):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    rows = packing.pack(docs, folder).collect()
    length = Counter()
    for r in rows:
        length[r.doc_id] += r.length
    assert length == {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert len({r.sequence_id for r in rows}) <= -(-sum(length.values()) // packing.CAPACITY) + 1
    assert packing.pack(empty, folder).count() == 0
