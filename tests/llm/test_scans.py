"""Secret, licence and benchmark scans against plain Python versions. All texts and credentials are made up for the tests."""

import random
import re
import time

import pytest

from courtside.llm import decontaminate, licenses, secret_scan

RANDOM = random.Random(11)
HALF = "abcDEF0123" * 4
PARTS = ["password = 'hunter22'", "Token:abc", "api_key=" + "0a" * 13, "AKIA" + "Z9" * 8, HALF, "0f" * 12, "user: someone", "https://host.example/x", "é ü", "\n", "plain words here", "x" * 90]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank, end) of every secret, weak ones linked by comparing all pairs."""
    found = lambda pattern: [m.span() for m in re.finditer(pattern, text, re.ASCII)]
    assign = [m.span() for m in re.finditer(secret_scan.ASSIGN, text, re.ASCII) if len(m[2]) >= 6]
    access = [s for s in found(secret_scan.ACCESS) if s[1] - s[0] >= 20]
    near = lambda spans, others: [s for s in spans if any(o[0] <= s[1] + secret_scan.SCOPE and o[1] >= s[0] - secret_scan.SCOPE for o in others)]
    halves = near(found(secret_scan.KEY_HALF), access)
    users = near(near(found(secret_scan.USER), assign), found(secret_scan.ADDRESS))
    return sorted((s, rank, e) for rank, spans in enumerate((assign, access, found(secret_scan.HEX), halves, users)) for s, e in spans)


def plain_redaction(text: str) -> str:
    out, at = "", 0
    for start, _, end in plain_spans(text):
        if start >= at:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return out + text[at:]


def test_secrets_equal_a_plain_version(spark):
    texts = [" ".join(RANDOM.choices(PARTS, k=RANDOM.choice([3, 10, 60, 300]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.found] for r in secret_scan.find_secrets(docs, "found").collect()}
    got = {i: [(start, rank, end) for start, rank, end in spans] for i, spans in got.items()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert sum(rank == 3 for spans in got.values() for _, rank, _ in spans) > 50 and sum(rank == 4 for spans in got.values() for _, rank, _ in spans) > 50
    clean = secret_scan.redact(docs).collect()
    assert {r.doc_id: r.text for r in clean} == {i: plain_redaction(t) for i, t in enumerate(texts)}
    assert all(r.secrets == "kept" for r in clean)


@pytest.mark.parametrize("scan, part", [
    (lambda docs: secret_scan.redact(docs), f"AKIA{'Q7' * 8} {HALF} password=hunter22 "),
    (lambda docs: licenses.license_report(docs), "under the MIT license, "),
])
def test_time_grows_with_the_number_of_matches(spark, scan, part):
    def seconds(n: int) -> float:
        docs = spark.createDataFrame([(1, part * n)], "doc_id long, text string")
        start = time.monotonic()
        assert len(scan(docs).collect()) == 1
        return time.monotonic() - start

    seconds(2_000)
    assert seconds(40_000) < 12 * max(1, seconds(10_000))  # the square would take 16 times as long


def test_benchmark_items_equal_a_plain_version(spark, monkeypatch):
    common = "which of the following statements is true about"
    word = lambda: f"w{RANDOM.randrange(400)}"
    items = [f"{common} {' '.join(word() for _ in range(RANDOM.choice([1, 4, 12, 40])))}" for _ in range(80)] + [common]
    docs = []
    for i in range(240):
        part = RANDOM.choice(items).split()
        part[RANDOM.randrange(len(part))] = RANDOM.choice([word(), part[0]])
        docs.append(" ".join([word() for _ in range(30)] + part + [word() for _ in range(30)]) + (f" {common} this" if i % 2 else ""))
    runs = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if 100 * len(runs(item) & runs(text)) >= 80 * len(runs(item))}
    sizes, store = {}, decontaminate.stored

    def counted(df, name):
        out = store(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(decontaminate, "stored", counted)
    table = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_items(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == expected and len(expected) > 100
    # Beyond the true pairs, the wording that all items share opens few.
    assert sizes["candidates"] - len(expected) < len(docs) * len(items) / 20
