"""Language-model scoring by prediction by partial matching (PPM).

A trie of byte contexts is learnt from the training documents. A byte is predicted from its five
preceding bytes; when it never followed them, the model escapes to the last four, and so on down to
a uniform choice. Two standard refinements are used. Symbols that a longer context has already ruled
out are excluded from the shorter ones, so that no probability is spent on them twice. Shorter
contexts count in how many longer contexts a symbol was seen, not how often. Escapes are estimated by
method D: half a count is taken from each symbol seen.

A document is modelled as its words, lower-cased in A-Z, joined by one space and ended by a line
feed. The trie is never gathered in one place: it is a table of six-byte strings, and each chunk of
documents asks that table only for the strings that occur in it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import in_chunks, read_table, stored, text_rows

ORDER = 5
END = b"\n"
CHUNK_BYTES = 11 << 20
PIECE_BYTES = 2 << 20
PACKED_ROWS = 1 << 20


def _mask(n_bytes: int) -> int:
    return (1 << (8 * n_bytes)) - 1


def encode(text: str) -> bytes:
    """The bytes the model sees, behind as many line feeds as a context is long."""
    return END * ORDER + b" ".join(text.encode().lower().split()) + END


def grams(data: bytes) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one integer with the byte itself lowest."""
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    out = np.zeros(len(b) - ORDER, np.int64)
    for i in range(ORDER + 1):
        out = (out << 8) | b[i : len(b) - ORDER + i]
    return out


def _pieces(texts: list[str]):
    """The grams of several texts at a time with the number of grams of each text."""
    held, size = [], 0
    for text in texts:
        held.append(g := grams(encode(text)))
        size += len(g)
        if size >= PIECE_BYTES:
            yield np.concatenate(held), [len(x) for x in held]
            held, size = [], 0
    if held:
        yield np.concatenate(held), [len(x) for x in held]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is missing. keys are in order."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def shorter(seen: tuple[np.ndarray, np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts for contexts one byte shorter than order: in how many longer contexts each was seen."""
    return _summed(seen[0] & _mask(order), np.ones(len(seen[0]), np.int64))


def log_probabilities(wanted: np.ndarray, levels: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 of the model's probability of each wanted gram. levels: by context length the strings
    seen in training and their counts; it must hold all that share a context with a wanted gram."""
    out, is_open = np.zeros(len(wanted)), np.ones(len(wanted), bool)
    gone, gone_kinds = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
    for k in range(ORDER, -1, -1):
        keys, counts = levels[k]
        context = wanted & _mask(k + 1)
        n = _found(keys, counts, context)
        context >>= 8
        nodes, total = _summed(keys >> 8, counts)
        kinds = _found(nodes, _summed(keys >> 8, np.ones(len(keys), np.int64))[1], context)
        left, kinds_left = _found(nodes, total, context) - gone, kinds - gone_kinds
        hit = is_open & (n > 0)
        out[hit] += np.log10((2 * n[hit] - 1) / (2 * left[hit]))
        is_open &= ~hit
        missed = is_open & (kinds_left > 0)
        out[missed] += np.log10(kinds_left[missed] / (2 * left[missed]))
        if k:
            below = _summed(keys >> 8, _found(*levels[k - 1], keys & _mask(k)))[1]
            gone, gone_kinds = _found(nodes, below, context), kinds
    out[is_open] -= np.log10(256 - len(levels[0][0]))
    return out


def _word_counts(key: tuple, docs: pa.Table) -> pa.Table:
    """The chunk's words with their counts in its training documents (0 if only others have them)."""
    counts: Counter = Counter()
    for text, held_out in zip(docs["text"].to_pylist(), docs["held_out"].to_pylist()):
        words = text.encode().lower().split()
        if held_out:
            counts.update(dict.fromkeys(words, 0))
        else:
            counts.update(words)
            counts[END] += 1
    counts[END] += 0
    return pa.table({"chunk": pa.array([key[0].as_py()] * len(counts), pa.int32()), "word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})


def _gram_counts(key: tuple, docs: pa.Table) -> pa.Table:
    """The chunk's grams with their counts in its training documents (0 if only others have them)."""
    found = []
    for held_out in (False, True):
        texts = docs.filter(pc.equal(docs["held_out"], held_out))["text"].to_pylist()
        for g, _ in _pieces(texts):
            keys, n = np.unique(g, return_counts=True)
            found.append((keys, n * (not held_out)))
    keys, n = _summed(*(np.concatenate(x) for x in zip(*found)))
    return pa.table({"chunk": pa.array(np.full(len(keys), key[0].as_py(), np.int32)), "gram": keys, "n": n.astype(np.int64)})


def _low_levels(counts: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Counts for contexts of one byte and of none: at most 65,792 rows, whatever the corpus."""
    longer = counts.where("n > 0").select(F.col("gram").bitwiseAND(_mask(3)).alias("g")).distinct()
    pairs = longer.groupBy(F.col("g").bitwiseAND(_mask(2)).alias("g")).count().toPandas()
    one = _summed(pairs["g"].to_numpy(np.int64), pairs["count"].to_numpy(np.int64))
    return {1: one, 0: shorter(one, 1)}


def _levels(g: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    levels = {ORDER: (g[n > 0], n[n > 0])}
    for k in range(ORDER, 2, -1):
        levels[k - 1] = shorter(levels[k], k)
    return levels


def _scored_grams(counts: DataFrame) -> DataFrame:
    """gram and its log10 probability. Grams are grouped by the last two bytes of their context: a
    group holds all that contexts of two to five bytes need, and shorter ones are small tables."""
    low = _low_levels(counts)

    def score(key: tuple, group: pa.Table) -> pa.Table:
        g, n = _summed(group["gram"].to_numpy(), group["n"].to_numpy())
        return pa.table({"gram": g, "log_p": log_probabilities(g, low | _levels(g, n))})

    last_two = F.shiftright("gram", 8).bitwiseAND(0xFFFF).alias("last")
    return counts.groupBy(last_two).applyInArrow(score, "gram long, log_p double")


def _packed_rows(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each chunk that has rows in tables: all its grams, and all their values."""
    table = pa.Table.from_batches(tables)
    chunk, gram, value = (table[c].to_numpy() for c in ("chunk", "gram", "value"))
    order = np.lexsort((gram, chunk))
    chunk, gram, value = chunk[order], gram[order], value[order]
    starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
    own = [slice(i, j) for i, j in zip(starts, [*starts[1:], len(chunk)])]
    # All lowest bytes come first and all highest last: those of grams in order hardly differ, and so take little room.
    grams = [np.ascontiguousarray(gram[i]).view(np.uint8).reshape(-1, 8).T.tobytes() for i in own]
    return pa.RecordBatch.from_arrays([pa.array(chunk[starts], pa.int32()), pa.array(grams, pa.binary()), pa.array([value[i].tobytes() for i in own], pa.binary())], ["chunk", "grams", "log_ps"])


def _packed(batches):
    """Rows of chunk, gram and value, packed by chunk."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= PACKED_ROWS:
            yield _packed_rows(held)
            held, size = [], 0
    if size:
        yield _packed_rows(held)


def _unpacked(grams: pa.ChunkedArray, values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of packed rows and their values."""
    keys = [np.frombuffer(g, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for g in grams.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *keys]), np.frombuffer(b"".join(values.to_pylist()), np.float64)


def score_texts(docs: DataFrame, held_out: str = "held_out", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every document with a model learnt from those where held_out is false.

    docs: doc_id, text and the boolean column held_out. Returns for each row doc_id, held_out, n_tokens
    (words and one end), n_known (tokens seen in training), train_tokens, base_score (add-one unigram
    model of the tokens) and score (the PPM model), both log10 probabilities of the whole text.

    A null or empty text is a lone end token; a null held_out counts as held out, a repeated row is
    scored and counted each time it occurs, and an empty table gives an empty one. Without training
    documents every byte is equally likely."""
    rows = text_rows(docs).withColumn("held_out", F.lit(True)) if held_out not in docs.columns else docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(held_out), F.lit(True)).alias("held_out"))
    rows = in_chunks(rows, "doc_id", "text", chunk_bytes)

    everywhere = Window.partitionBy("word")
    words = stored(
        rows.groupBy("chunk").applyInArrow(_word_counts, "chunk int, word binary, n long")
        .select("chunk", "word", F.sum("n").over(everywhere).alias("n"), (F.col("chunk") == F.min("chunk").over(everywhere)).alias("once")), "words")
    n_train, n_distinct = words.where("once AND n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    found = stored(rows.groupBy("chunk").applyInArrow(_gram_counts, "chunk int, gram long, n long"), "grams")
    model = _scored_grams(stored(found.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"))
    known = found.join(model, "gram").select("chunk", "gram", F.col("log_p").alias("value")).mapInArrow(_packed, "chunk int, grams binary, log_ps binary")
    answers = words.select("chunk", "word", "n").unionByName(known, allowMissingColumns=True)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(texts: pa.Table, asked: pa.Table) -> pa.Table:
        is_word = pc.is_valid(asked["word"])
        own = asked.filter(is_word)
        count = dict(zip(own["word"].to_pylist(), own["n"].to_pylist()))
        own = asked.filter(pc.invert(is_word))
        keys, values = _unpacked(own["grams"], own["log_ps"])
        place = pd.Index(keys)
        all_texts, tokens = texts["text"].to_pylist(), []
        for text in all_texts:
            c = np.array([*map(count.__getitem__, text.encode().lower().split()), count[END]])
            tokens.append((len(c), int((c > 0).sum()), n_train, float(np.log10((c + 1) / (n_train + n_distinct + 1)).sum())))
        scores = [s for g, sizes in _pieces(all_texts) for s in np.add.reduceat(values[place.get_indexer(g)], np.r_[0, np.cumsum(sizes)[:-1]])]
        columns = [pa.array(x, pa.int64() if i < 3 else pa.float64()) for i, x in enumerate(zip(*tokens))]
        return pa.table([texts["doc_id"], texts["held_out"], *columns, pa.array(scores, pa.float64())], [c.split()[0] for c in schema.split(", ")])

    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def ppm_document_scores(spark, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them: those whose CRC-32 of the id has
    another remainder than 2 by 7."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))
