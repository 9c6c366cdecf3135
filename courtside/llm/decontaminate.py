"""Find benchmark items inside documents: a containment search by MinHash, verified exactly.

A document that holds a short item has many more word runs than the item, so their similarity says
nothing; what counts is the share of the item's runs that the document contains. Whatever the order of an
item's runs, a document that contains enough of them must contain one of the first few (the item's sketch). The
runs that the fewest documents have come first, those of like frequency by their hash, so that wording which
many documents and items share opens no candidates as long as an item has something of its own. How many runs are
needed grows with the item's size, so items are partitioned by size, and each partition gets the
sketch length that its largest member needs: no item is missed. Documents that share a sketch run are
then compared with the item run by run. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored, text_rows

RUN = 5
# A table of runs of up to this many rows (16 bytes each) is sent to every executor, a larger one is shuffled.
BROADCAST_ROWS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and layout don't hide a copy."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(make) -> Column:
    """make(i) for the start of each run of RUN words in the column words."""
    return F.when(F.size("words") >= RUN, F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - RUN, F.lit(0))), make)).otherwise(F.array())


def _hashed_runs() -> Column:
    return F.array_distinct(_runs(lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(RUN)])))


def _written_runs() -> Column:
    return F.array_distinct(_runs(lambda i: F.concat_ws(" ", *[F.get(F.col("words"), i + k) for k in range(RUN)])))


def _sent(table: DataFrame) -> DataFrame:
    """table, to be broadcast in a join if its size allows it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs doc_id, item_id in which the document contains at least percent of the item's distinct runs
    of five words, with n_runs (the item's) and n_found.

    items: item_id and text. Null and empty texts have no runs and match nothing, nor do items of fewer
    than five words. Repeated rows give one pair. Without items or documents the result is empty."""
    texts = text_rows(docs)
    tests = stored(text_rows(items, "item_id").withColumn("words", plain_words(F.col("text"))).select("item_id", _written_runs().alias("runs"), F.array_sort(_hashed_runs()).alias("hashes"))
                   .where(F.size("runs") > 0).dropDuplicates(["item_id", "runs"]), "items")
    largest = F.pow(2, F.ceil(F.log2(F.size("hashes"))))
    needed = F.least(F.size("hashes"), (largest - F.ceil(largest * percent / 100) + 1).cast("int"))
    runs = stored(tests.select("item_id", F.sha2(F.concat_ws("\n", "runs"), 256).alias("wording"), needed.alias("needed"), F.explode("hashes").alias("hash")), "item_runs")
    hashed = texts.withColumn("words", plain_words(F.col("text"))).select("doc_id", F.explode(_hashed_runs()).alias("hash"))
    hits = stored(hashed.join(_sent(runs.select("hash").distinct()), "hash"), "hits")
    rarest = Window.partitionBy("item_id", "wording").orderBy(F.coalesce("n_docs", F.lit(0)), "hash")
    ranked = runs.join(hits.groupBy("hash").agg(F.count("*").alias("n_docs")), "hash", "left").withColumn("place", F.row_number().over(rarest))
    sketches = stored(ranked.where("place <= needed AND n_docs > 0").select("item_id", "hash").distinct(), "sketches")
    candidates = stored(hits.join(_sent(sketches), "hash").select("doc_id", "item_id").distinct(), "candidates")

    # The words of a document are cut once, however many items it may hold.
    wanted = candidates.join(tests.select("item_id", "runs"), "item_id")
    found = texts.join(candidates.select("doc_id").distinct(), "doc_id").withColumn("words", plain_words(F.col("text"))).select("doc_id", _written_runs().alias("own"))
    n_found = F.size(F.array_intersect("own", "runs"))
    return (found.join(wanted, "doc_id").select("doc_id", "item_id", F.size("runs").cast("long").alias("n_runs"), n_found.cast("long").alias("n_found"))
            .where(f"100 * n_found >= {percent} * n_runs").groupBy("doc_id", "item_id").agg(F.max("n_runs").alias("n_runs"), F.max("n_found").alias("n_found")))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Which benchmark items occur in which of all documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
