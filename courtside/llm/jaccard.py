"""Groups of documents whose word n-grams are similar, found by a similarity join.

Take any order of all n-grams. Two documents whose sets are similar enough must then share one of the
first few n-grams ("prefix") of each. The join uses two orders: the pairs that share a prefix n-gram
under the first are kept only if they also do so under the second, and only these are verified, on the
words themselves. Both orders put rare n-grams first, so that passages which many documents share come
last and open no pairs; n-grams of like frequency are ordered by their hash, in opposite directions.

To know frequencies without counting every n-gram of the corpus, the orders start with those whose hash
is low: a share of all n-grams a little larger than the longest prefix. The frequencies of these are
exact. All others come last, by hash alone: their frequencies aren't known, so none of them counts as rare.
A document that has too few of the first adds its next ones by hash, so no pair is lost.

Texts with equal sets are joined as one. N-grams in at most SHORT prefixes give their pairs at once. The
documents under more common ones are joined a second time, among themselves, with all of their n-grams
counted; passages that many of them share then no longer reach the prefixes. What still meets in large
numbers is mostly alike, so each document is first compared with the one of fewest rare n-grams, and only
documents that are then still in different groups are compared with each other.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored, text_rows
from courtside.llm.components import components

SHORT = 24
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def shingles(text: str, n: int) -> set[tuple]:
    """The distinct runs of n words; with fewer words the whole sequence, and nothing without words."""
    words = text.encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def hashes(text: str, n: int) -> np.ndarray:
    """The distinct 63-bit hashes of a text's n-grams, in order."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = (h ^ w[i : len(w) - size + 1 + i]) * np.uint64(_MIX[i % 3])
        h ^= h >> np.uint64(29)
    return np.unique((h >> np.uint64(1)).astype(np.int64))


def prefix_length(size: int, percent: int) -> int:
    """Among how many of its n-grams, first in any common order, a set must share one with each similar set."""
    return size + (-percent * size // 100) + 1


def _sketches(batches, n: int, percent: int, share: float):
    """Per document the size of its set, a fingerprint of it, and the n-grams its prefix is taken from, by
    hash: the n_low that lie in this share of all, and as many more as the prefix may need."""
    low = min((1 << 63) - 1, int((1 << 63) * share))
    for batch in batches:
        sets = [hashes(text, n) for text in batch["text"].to_pylist()]
        n_low = [int(np.searchsorted(h, low)) for h in sets]
        first = [h[: max(prefix_length(len(h), percent), k)] if len(h) else h for h, k in zip(sets, n_low)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array([xxhash.xxh3_128_digest(h.tobytes()) for h in sets], pa.binary()),
            "n_low": pa.array(n_low, pa.int64()), "first": pa.array(first, pa.list_(pa.int64()))})


def _linked(batches, n: int, percent: int):
    """The pairs whose n-grams, compared as words, are similar. Pairs come ordered by their first text."""
    text_a, set_a = None, set()
    for batch in batches:
        keep = []
        for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
            if a != text_a:
                text_a, set_a = a, shingles(a, n)
            set_b = shingles(b, n)
            common = len(set_a & set_b)
            keep.append(100 * common >= percent * (len(set_a) + len(set_b) - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, prefixes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Of pairs a, b those that fit in size, share a prefix n-gram under the second order and are similar."""
    side = lambda x: prefixes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("second").alias(f"second_{x}"))
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    fit = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & F.arrays_overlap("second_a", "second_b")
    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(fit).select("a", "b"), "pairs")
    both = pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(partial(_linked, n=n, percent=percent), "a long, b long"), "links")


def _sketched(texts: DataFrame, n: int, percent: int, share: float) -> DataFrame:
    work = partial(_sketches, n=n, percent=percent, share=share)
    return texts.mapInArrow(work, "doc_id long, n_shingles long, fingerprint binary, n_low long, first array<long>")


def _prefixes(sketches: DataFrame, percent: int) -> DataFrame:
    """Per document its prefix n-grams under either order, as far as other documents have them too, and how
    many of its n_low first n-grams no other has (rare)."""
    grams = stored(sketches.select("doc_id", "n_shingles", "n_low", F.posexplode("first").alias("by_hash", "gram")), "grams")
    shared = grams.groupBy("gram").count().where("count > 1").select("gram", F.floor(F.log2("count")).alias("often"))
    of_doc = Window.partitionBy("doc_id")
    length = F.expr(f"n_shingles - CAST(ceil({percent} * n_shingles / 100) AS LONG) + 1")
    late = F.col("by_hash") >= F.col("n_low")  # the same place in both orders, whether others list them or not
    place = lambda *order: F.when(late, F.col("by_hash") + 1).otherwise(F.col("rare") + F.row_number().over(of_doc.orderBy(late, "often", *order)))
    ranked = (
        grams.join(shared, "gram").withColumn("rare", F.col("n_low") - F.count(F.when(~late, 1)).over(of_doc))  # these come first in both orders
        .withColumn("at", place("gram")).withColumn("at_2", place(F.desc("gram"))))
    return stored(ranked.where(F.least("at", "at_2") <= length).groupBy("doc_id", "n_shingles", "rare").agg(
        F.collect_list(F.when(F.col("at") <= length, F.struct("gram", "at"))).alias("grams"), F.collect_list(F.when(F.col("at_2") <= length, F.col("gram"))).alias("second")), "prefixes")


def _meeting(postings: DataFrame, percent: int) -> DataFrame:
    """The pairs of documents, of different parts, under the same n-gram, that may be similar. The first
    n-gram they share has a place (at) in the order of each; what comes before it, they don't share."""
    side = lambda x: postings.select("gram", F.col("doc_id").alias(x), F.col("part").alias(f"part_{x}"), F.col("n_shingles").alias(f"n_{x}"), (F.col("n_shingles") - F.col("at") + 1).alias(f"common_{x}"))
    enough = f"(100 + {percent}) * least(common_a, common_b) >= {percent} * (n_a + n_b)"
    return side("a").join(side("b"), "gram").where(f"a < b AND part_a != part_b AND {enough}").select("a", "b").distinct()


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Return per document doc_id, n_shingles (size of its set of word n-grams) and component_id (the
    smallest doc_id that links reach). Documents link when the common n-grams of their sets are at least
    percent of all n-grams of both. Words are lower-cased in A-Z. doc_id names a document: rows that
    repeat it with the same text come back as often as they occur.

    A null or empty text has no n-gram and links with nothing. A text of fewer than n words is one n-gram.
    An empty table gives an empty one."""
    texts = text_rows(docs)
    sketches = stored(_sketched(texts, n, percent, 1.3 * (100 - percent) / 100), "sketches")
    kept = sketches.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    prefixes = _prefixes(sketches.join(kept, ["fingerprint", "doc_id"]).dropDuplicates(["doc_id"]), percent)
    postings = prefixes.select("doc_id", "n_shingles", F.col("doc_id").alias("part"), F.inline("grams"))
    sizes = postings.groupBy("gram").count()
    links = _verified(_meeting(postings.join(sizes.where(f"count <= {SHORT}"), "gram"), percent), prefixes, texts, n, percent)

    crowded = stored(postings.join(sizes.where(f"count > {SHORT}"), "gram").select("doc_id").distinct(), "crowded")
    prefixes = _prefixes(_sketched(texts.join(crowded, "doc_id").dropDuplicates(["doc_id"]), n, percent, 1.0), percent)
    postings = prefixes.select("doc_id", "n_shingles", "rare", F.inline("grams"))
    centre = postings.groupBy("gram").agg(F.min(F.struct("rare", "doc_id")).alias("centre")).select("gram", F.col("centre.doc_id").alias("a"))
    star = postings.join(centre, "gram").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = links.unionByName(_verified(star, prefixes, texts, n, percent))

    groups = components(links).withColumnRenamed("key", "doc_id")
    placed = postings.join(groups, "doc_id", "left").select("gram", "doc_id", "n_shingles", "at", F.coalesce("component", "doc_id").alias("part"))
    apart = placed.groupBy("gram").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y").select("gram")
    links = links.unionByName(_verified(_meeting(stored(placed.join(apart, "gram"), "apart"), percent), prefixes, texts, n, percent))

    alike = kept.withColumnRenamed("doc_id", "same")
    groups = components(links).select(F.col("key").alias("same"), "component")
    rows = sketches.select("doc_id", "n_shingles", "fingerprint").join(alike, "fingerprint", "left").join(groups, "same", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "same", "doc_id").alias("component_id"))


def near_copy_components(spark, folder: str) -> DataFrame:
    """Group all documents by runs of three words at a similarity of nine tenths."""
    return similar_groups(read_table(spark, folder, "documents"), n=3, percent=90)
