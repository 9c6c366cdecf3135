"""Quality rules learnt from labelled documents: an ordered decision list of threshold conjunctions.

Each rule says "reject if A <= a and B > b ...". Sequential covering learns them one after the other:
a rule grows by the condition that gains most on two thirds of the labelled rows, is then cut back as
long as that makes it no less precise on the last third, and the documents it covers are set aside before
the next one is sought. Learning ends when no rule is precise enough. The list becomes one Spark
conditional expression, so that applying it costs no more than reading the statistics.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored, text_rows

SYMBOLS = re.compile(r"[#*$%&|<>]")
RUN = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_upper", "n_lines")
# What rules may test: counts per word or line, so that length alone doesn't decide.
MEASURES = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"), "distinct_words": ("n_distinct", "n_words"), "upper_case": ("n_upper", "word_chars"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects what meets all conditions: measure, whether above the threshold, threshold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(x.values()))), bool)
        for name, above, limit in self.conditions:
            hit &= (x[name] > limit) if above else (x[name] <= limit)
        return hit

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.conditions:
            out = out & ((F.col(name) > limit) if above else (F.col(name) <= limit))
        return out


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in runs of RUN words that occur at least twice in the text."""
    if len(words) <= RUN:
        return 0
    ids: dict[bytes, int] = {}
    w = np.array([ids.setdefault(x, len(ids)) for x in words], np.int64)
    runs = np.zeros(len(w) - RUN + 1, np.int64)
    for i in range(RUN):  # ranks of longer and longer runs: equal numbers stand for equal runs
        runs = runs * len(ids) + w[i : len(w) - RUN + 1 + i]
        if i < RUN - 1:
            runs = np.unique(runs, return_inverse=True)[1] if (int(runs.max()) + 1) * len(ids) >= 1 << 62 else runs
    _, where, n = np.unique(runs, return_inverse=True, return_counts=True)
    change = np.zeros(len(w) + 1, np.int64)
    starts = np.flatnonzero(n[where] > 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + RUN, -1)
    return int((np.cumsum(change)[:-1] > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts of COUNTS. Words are runs of anything but a space and tab to carriage return; lines end
    at a line feed and count if they have a word."""
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.encode().split())
    n_lines = lines.total()
    chars = b"".join(words).decode()
    return (len(words), len(chars), len(SYMBOLS.findall(text)), n_lines - len(lines), repeated_words(words), len(set(words)), sum(map(str.isupper, chars)) if not chars.islower() else 0, n_lines)


def _counted(batches):
    for batch in batches:
        rows = [text_counts(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS)))], ["doc_id", *COUNTS])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of COUNTS and the measures that rules test."""
    counts = text_rows(docs).mapInArrow(_counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
    return counts.withColumns({k: F.col(a) / F.greatest(F.col(b), F.lit(1)) for k, (a, b) in MEASURES.items()})


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray):
    """The condition that most raises the information about bad rows among those inside (FOIL gain)."""
    p0, n0 = (inside & bad).sum(), inside.sum()
    best = (0.0, None)
    for name, values in x.items():
        order = np.argsort(v := values[inside], kind="stable")
        v, b = v[order], bad[inside][order]
        ends = np.flatnonzero(v[1:] != v[:-1])  # thresholds lie between different values
        below = np.cumsum(b)[ends] if len(ends) else np.zeros(0)
        for above, p, n in ((False, below, ends + 1), (True, p0 - below, n0 - ends - 1)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - np.log2(p0 / n0)), 0)
            if len(gain) and gain.max() > best[0] + 1e-9:
                at = ends[int(gain.argmax())]
                best = (float(gain.max()), (name, above, float((v[at] + v[at + 1]) / 2)))
    return best[1]


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 5, most_conditions: int = 4) -> list[Rule]:
    """Rules in the order learnt. A rule must cover at least `least` bad rows, and of the rows it covers
    at least the share `precision` must be bad, both in the growing and in the pruning rows."""
    test = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []

    def quality(rule: Rule, rows: np.ndarray) -> float:
        hit = rule.covers(x) & rows
        return (hit & bad).sum() / hit.sum() if hit.sum() else 0.0

    while (left & bad & ~test).any():
        conditions: tuple = ()
        inside = left & ~test
        while len(conditions) < most_conditions and (inside & ~bad).any() and (found := _best_condition(x, bad, inside)):
            conditions += (found,)
            inside &= Rule((found,)).covers(x)
        while len(conditions) > 1 and quality(Rule(conditions[:-1]), left & test) >= quality(Rule(conditions), left & test):
            conditions = conditions[:-1]
        rule = Rule(conditions)
        hit = rule.covers(x) & left
        if not conditions or (hit & bad).sum() < least or min(quality(rule, left & ~test), quality(rule, left & test)) < precision:
            return rules
        rules.append(rule)
        left &= ~hit
    return rules


def rejects(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of statistics meets, null if none."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        out = F.when(rule.column(), F.lit(i + 1)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> DataFrame:
    """Per document its counts, base_failed (fewer than 20 words, or over 30 % of them in repeated runs),
    the number of the learnt rule that rejects it, and kept.

    labels: doc_id and quality (0 is bad). Rules are learnt from at most sample_rows labelled documents,
    those whose ids hash lowest; null labels are left out, and without labels only the fixed limits hold.
    A null or empty text has no words and fails. Repeated rows are judged each; an empty table gives an
    empty one."""
    statistics = stored(document_statistics(docs), "statistics")
    labelled = statistics.join(labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("quality IS NOT NULL").dropDuplicates(["doc_id"]), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("quality", *MEASURES).toPandas()
    rules = learn_rules({m: sample[m].to_numpy(float) for m in MEASURES}, sample["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("rule", rejects(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark, folder: str) -> DataFrame:
    """Judge all documents by the fixed limits and by rules learnt from the labels."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
