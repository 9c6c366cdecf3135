"""Rank all documents for each of a set of queries by their words, term at a time with a limit on accumulators.

Queries are taken in blocks, and the documents are indexed for the words of a block. Each task scores the documents
of its part of the index, with word statistics of the whole corpus, and gives the best few for each query.

For a query its words are taken from the rarest on, and each document that has one gets an accumulator. Once all words that are
left together can't lift a new document to the k-th partial score, no accumulator is added any more. Those
that can still get there are brought up to date exactly, word by word. So long lists of frequent words are only
looked up for a few documents, and the result is that of full scoring.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.byte_bpe import parts
from courtside.llm.common import read_table, stored, text_rows

TOP = 10
BLOCK_BYTES = 4 << 20  # of query texts in a block; a longer one is a block of its own
PART_POSTINGS = 4_000_000  # scored together, with one accumulator per document and query at a time
# Words are runs of ASCII letters and digits and of all other bytes than ASCII; A-Z become lower-case.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def _indexed(batches, numbers: dict[bytes, int]):
    """The length of each document that has words, and its words that are in numbers with their counts."""
    for batch in parts(batches, "text", pc.binary_length):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            own = words(text)
            if own:
                counts = Counter(own)
                found = counts.keys() & numbers.keys()
                rows.append((doc_id, len(own), [numbers[w] for w in found], [counts[w] for w in found]))
        if rows:
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "n", "terms", "counts"])


class Postings:
    """The documents of a part of the index by word, with what each adds to a query's score."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_words: int):
        self.doc_ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
        sizes = pc.list_value_length(rows["terms"]).to_numpy()
        terms, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(n)), sizes)[order]
        terms, counts = terms[order], counts[order]
        spread = 10 + 90 * n * n_docs // n_words
        self.adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[self.docs]))
        self.bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.scores = np.zeros(len(n), np.int64)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[own], self.adds[own]

    def best(self, terms: list[int], top: int) -> list[tuple[int, int]]:
        """doc_id and score of the top documents, given a query's words from the rarest on."""
        lists = [p for p in map(self.of, terms) if len(p[0])]
        left = np.append(np.cumsum([adds.max() for _, adds in lists][::-1])[::-1], 0).tolist()
        scores, held, i = self.scores, np.zeros(0, np.int64), 0
        while i < len(lists):  # accumulators may still be added
            if len(held) >= top:
                least = np.partition(scores[held], -top)[-top]
                if left[i] < least:
                    break
            docs, adds = lists[i]
            new = docs[scores[docs] == 0]
            scores[docs] += adds
            held = np.concatenate([held, new[scores[new] > 0]])
            i += 1
        sums = scores[held]
        scores[held] = 0
        for i in range(i, len(lists)):  # only those that can still get to the top are brought up to date
            least = np.partition(sums, -top)[-top]
            able = sums + left[i] >= least
            held, sums = held[able], sums[able]
            docs, adds = lists[i]
            at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
            sums = sums + np.where(docs[at] == held, adds[at], 0)
        order = np.lexsort((self.doc_ids[held], -sums))[:top]
        return list(zip(self.doc_ids[held[order]].tolist(), sums[order].tolist()))


def _scored(batches, queries: list[list[int]], weights: np.ndarray, n_docs: int, n_words: int, top: int, part_postings: int):
    """The best documents of this task for each query."""

    def score(rows):
        postings = Postings(pa.Table.from_batches(rows), weights, n_docs, n_words)
        found = [(query, *hit) for query, terms in enumerate(queries) for hit in postings.best(terms, top)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["query", "doc_id", "score"])

    held, size = [], 0
    for batch in parts(batches, "terms", pc.list_value_length):
        held.append(batch)
        size += pc.sum(pc.list_value_length(batch["terms"])).as_py() or 0
        if size >= part_postings:
            yield from score(held)
            held, size = [], 0
    if held:
        yield from score(held)


def _blocks(items: DataFrame, block_bytes: int):
    """Blocks of queries as pairs of an id and words, each word once."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        own = list(dict.fromkeys(words(text)))
        if block and size + sum(map(len, own)) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, own))
        size += sum(map(len, own))
    if block:
        yield block


def _search_block(texts: DataFrame, block: list[tuple[int, list[bytes]]], top: int, part_postings: int) -> DataFrame:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(own for _, own in block)))}
    index = stored(texts.mapInArrow(partial(_indexed, numbers=numbers), "doc_id long, n long, terms array<int>, counts array<long>"), "index")
    n_docs, n_words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the words of the block at most
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [sorted(map(numbers.__getitem__, own), key=holding.__getitem__) for _, own in block]
    scored = partial(_scored, queries=queries, weights=weights, n_docs=n_docs, n_words=n_words, top=top, part_postings=part_postings)
    found = index.mapInArrow(scored, "query long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    ids = texts.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "query long, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES, part_postings: int = PART_POSTINGS) -> DataFrame:
    """Return item_id, rank, doc_id and score: for each row of items (item_id, text) the top rows of docs with a
    score above 0; of equal scores the lower doc_id comes first.

    A null or empty text has no words: as a document it is never found and counts for no statistic, as a query it
    finds nothing. Each of repeated rows is a document or query of its own. Without documents or queries the
    result is empty."""
    texts, result = text_rows(docs), None
    for block in _blocks(text_rows(items, "item_id"), block_bytes):
        found = _search_block(texts, block, top, part_postings)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def ranked_documents(spark, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
