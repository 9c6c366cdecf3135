"""Remove passages that an earlier document already has.

A passage is made of runs of 13 words that start in documents of different ids. The work has three steps, and
documents go through it in chunks:

1. Find where runs may recur. From the five-word phrases of each run the one of lowest hash is taken as its
   anchor. Equal runs have equal anchors, and neighbouring runs mostly share one, so there are far fewer
   anchors than runs. An anchor that occurs in one document only rules out all runs around it.
2. Confirm recurring passages: runs with a recurring anchor are looked up over the whole corpus, by a 63-bit
   hash, for the smallest id of a document that has them. A chunk learns of those it must look for.
3. Join the chunk's recurring runs to passages as long as possible, compile these into an Aho-Corasick automaton
   and stream the documents through it once, which locates every occurrence. The automaton reads a few characters per word, whatever its length, so
   that a node has few branches. Each chunk is a shard with an automaton of its own; a document meets only one.
"""

from __future__ import annotations

import hashlib
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import in_chunks, read_table, stored, text_rows

RUN = 13
PHRASE = 5
CHUNK_BYTES = 8 << 20
# A word is written as digits of this base, those of each place from characters of their own, so that a
# passage is found only where words begin. All words of a chunk have as many digits as its last number needs.
BASE = 128
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of size words."""
    out = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + len(out)]) * _STEP
        out ^= out >> np.uint64(32)
    return out >> np.uint64(1)


def anchors(words: np.ndarray) -> np.ndarray:
    """For each run of RUN words the lowest hash of its phrases."""
    phrases = _rolled(words, PHRASE)
    return np.lib.stride_tricks.sliding_window_view(phrases, RUN - PHRASE + 1).min(axis=1).astype(np.int64) if len(words) >= RUN else np.zeros(0, np.int64)


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _by_key(keys: list[np.ndarray], ids: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest and largest id of a document that has them."""
    if not keys:
        return (np.zeros(0, np.int64),) * 3
    key, doc = np.concatenate(keys), np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
    return key[new], doc[new], doc[np.r_[new[1:], True]] if len(key) else doc


def _anchor_rows(batches):
    """The anchors of each batch, by the chunk of their documents."""
    for batch in batches:
        found = [np.unique(anchors(_hashed(t.encode().split()))) for t in batch["text"].to_pylist()]
        ids, chunks = batch["doc_id"].to_pylist(), np.array(batch["chunk"].to_pylist())
        for chunk in np.unique(chunks).tolist():
            own = np.flatnonzero(chunks == chunk)
            anchor, low, high = _by_key([found[i] for i in own], [ids[i] for i in own])
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(np.full(len(anchor), chunk, np.int32)), "anchor": anchor, "low": low, "high": high})


def _runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the anchor of each run."""
    hashed = _hashed(words)
    return _rolled(hashed, RUN).astype(np.int64), anchors(hashed)


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among known, which is in order."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _run_rows(docs: pa.Table, recurring: pa.Table) -> pa.Table:
    """The runs of a chunk that have a recurring anchor, each once."""
    known, runs = np.sort(recurring["anchor"].to_numpy()), []
    for text in docs["text"].to_pylist():
        run, anchor = _runs(text.encode().split())
        runs.append(run[_is_in(anchor, known)])
    run, low, high = _by_key(runs, docs["doc_id"].to_pylist())
    return pa.table({"chunk": pa.array(np.full(len(run), docs["chunk"][0].as_py(), np.int32)), "run": run, "low": low, "high": high})


class Passages:
    """An automaton over words: each word that a passage has is a number, all others are alike."""

    def __init__(self, passages):
        """passages: pairs of words and the smallest id of a document that has them."""
        numbers: dict[bytes, int] = {}
        numbered = [(array("q", [numbers.setdefault(w, len(numbers)) for w in words]), first) for words, first in passages]
        self.digits = 1
        while BASE**self.digits < len(numbers):
            self.digits += 1
        codes = ["".join(chr(1 + place * BASE + number // BASE**place % BASE) for place in range(self.digits)) for number in range(len(numbers))]
        self.codes = dict(zip(numbers, codes))
        self.find = ahocorasick.Automaton()
        for words, first in numbered:
            self.find.add_word("".join([codes[number] for number in words]), (len(words), first))
        if len(self.find):
            self.find.make_automaton()

    def covered(self, doc_id: int, words: list[bytes]) -> np.ndarray:
        """Which words lie in a passage that a document of a smaller id has."""
        change = np.zeros(len(words) + 1, np.int64)
        if len(self.find):
            other = "\0" * self.digits
            for end, (length, first) in self.find.iter("".join([self.codes.get(w, other) for w in words])):
                if first < doc_id:
                    end //= self.digits
                    change[end - length + 1] += 1
                    change[end + 1] -= 1
        return np.cumsum(change[:-1]) > 0


def _only(at: np.ndarray, beside: np.ndarray, n: int) -> np.ndarray:
    """For each of n runs the run that is beside it at all of its places, or -1."""
    one = np.full(n, -1)
    one[at] = beside
    one[at[one[at] != beside]] = -1
    return one


def _passages(texts: list[str], known: np.ndarray, first: np.ndarray):
    """The recurring passages of a chunk, each once, as pairs of words and first.

    known are the hashes of its recurring runs, in order, and first the smallest id for each. Runs that
    follow each other wherever the chunk has either of them, and have the same first, make one passage.
    So a passage is in a text as a whole or not at all, and long copies need few passages."""
    if not len(known):
        return
    places = [np.full(1, -1)]
    for text in texts:
        run = _rolled(_hashed(text.encode().split()), RUN).astype(np.int64)
        place = np.minimum(np.searchsorted(known, run), len(known) - 1)
        places += [np.where(known[place] == run, place, -1), np.full(1, -1)]
    run = np.concatenate(places)
    at = np.flatnonzero(run >= 0)
    after, before = _only(run[at], run[at + 1], len(known)), _only(run[at], run[at - 1], len(known))
    goes_on = (after >= 0) & (before[after] == np.arange(len(known))) & (first[after] == first)
    is_start = (run >= 0) & ~((np.roll(run, 1) >= 0) & goes_on[np.roll(run, 1)])
    starts, ends = np.flatnonzero(is_start), np.flatnonzero((run >= 0) & ~goes_on[run])
    _, once = np.unique(run[starts], return_index=True)
    once.sort()
    starts, ends, offset, i = starts[once].tolist(), ends[once].tolist(), 1, 0
    for text, place in zip(texts, places[1::2]):
        if i < len(starts) and starts[i] < offset + len(place):
            words = text.encode().split()
            while i < len(starts) and starts[i] < offset + len(place):
                yield words[starts[i] - offset : ends[i] - offset + RUN], int(first[run[starts[i]]])
                i += 1
        offset += len(place) + 1


def _cleaned(docs: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("run")
    texts = docs["text"].to_pylist()
    passages = Passages(_passages(texts, known["run"].to_numpy(), known["first"].to_numpy()))
    rows = []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), texts):
        words = text.encode().split()
        gone = passages.covered(doc_id, words)
        kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
        rows.append((doc_id, len(words), int(gone.sum()), kept.decode()))
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate((("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())))})


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return doc_id, n_words, n_removed and kept: the text without every word that lies in a run of RUN
    words which also starts in a document of a smaller id; the words left are joined by one space. Runs are
    judged on the texts as given.

    A null or empty text has no words. Rows with the same doc_id remove nothing from each other, and an
    empty table gives an empty one."""
    rows = in_chunks(text_rows(docs), "doc_id", "text", chunk_bytes)
    chunks = rows.groupBy("chunk")
    same = Window.partitionBy("anchor")
    recurring = stored(rows.mapInArrow(_anchor_rows, "chunk int, anchor long, low long, high long")
                       .select("chunk", "anchor", F.min("low").over(same).alias("low"), F.max("high").over(same).alias("high")).where("low < high").select("chunk", "anchor").distinct(), "anchors")
    same = Window.partitionBy("run")
    passages = stored(chunks.cogroup(recurring.groupBy("chunk")).applyInArrow(_run_rows, "chunk int, run long, low long, high long")
                      .withColumn("first", F.min("low").over(same)).where("first < high").select("chunk", "run", "first"), "passages")
    return chunks.cogroup(passages.groupBy("chunk")).applyInArrow(_cleaned, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Clean all documents; the text that is kept is returned as its SHA-256."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
