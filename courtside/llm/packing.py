"""Pack tokenized documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all that packing depends on, and that histogram has at most
1024 bins, whatever the corpus. Over it the configuration linear program is solved: a configuration is a
multiset of lengths that fits one sequence, and the program asks how often to use each so that all pieces
have a place in the fewest sequences. Multiplicative weights solve it: lengths that are covered poorly so
far weigh more, a knapsack dynamic program finds the configuration of most weight, and that one is used
more. Of the solution a part is rounded down to whole sequences without any room left, so that none is wasted and
pieces of all lengths remain; then the program is solved again for these. What is left in the end goes where it
fits best. Every piece then looks up its place by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import read_table, stored, text_rows

CAPACITY = 1024
END_ID = 2
# The program is solved so many times, in so many steps each, and this share of each solution is used.
ROUNDS, STEPS, SHARE = 4, 400, 0.5
# How much a full sequence counts beside the weights of lengths when configurations are chosen.
FULLNESS = 10.0
# The rule by which the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000}")
SPECIAL = {"<|endoftext|>": 50256}


def load_tokenizer(folder: str):
    """text -> ids of the vocabulary in byte_bpe_50k.json, read from its rank file: the same ids, sooner. Long runs of
    white space are more than that library's split can take, so texts with one go to the tokenizer file itself."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: only the first may be shorter than capacity if cut."""
    first = n_ids % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


def _pieces(batches, folder: str, capacity: int):
    """One row per piece, with its number among the pieces of its length in this task."""
    encode, task, seen = load_tokenizer(folder), TaskContext.get().partitionId(), Counter()
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.array([*encode(text), END_ID], "<u4")
            for i, (start, length) in enumerate(cut(len(ids), capacity)):
                rows.append((doc_id, i, start, length, zlib.crc32(ids[start : start + length].tobytes()), task, seen[length]))
                seen[length] += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if n in ("piece", "task") else pa.int64()) for n, x in zip(names, zip(*rows))], list(names))


def best_configuration(weights: np.ndarray, capacity: int) -> list[int]:
    """The multiset of lengths of most total weight that fits; weights[i] is that of length i + 1."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(weights))
        worth = weights[:n] + best[room - n : room][::-1]
        at = int(worth.argmax())
        best[room], choice[room] = (worth[at], at + 1) if worth[at] > best[room - 1] else (best[room - 1], 0)
    out, room = [], capacity
    while room:
        if choice[room]:
            out.append(int(choice[room]))
            room -= out[-1]
        else:
            room -= 1
    return out


def fractions(demand: np.ndarray, capacity: int, steps: int = STEPS) -> list[tuple[tuple[int, ...], float]]:
    """Configurations and how often to use each, in fractions, so that all lengths are covered about equally often."""
    wanted, use = demand > 0, Counter()
    need, covered = np.maximum(demand, 1).astype(float), np.zeros(len(demand))
    rate, fullness = 2 * np.log(wanted.sum() + 1) + 8, FULLNESS * np.arange(1, len(demand) + 1) / capacity
    for _ in range(steps):
        behind = np.where(wanted, np.exp(-rate * (covered - covered[wanted].min())) / need, 0)
        config = best_configuration(np.where(wanted, behind / behind.max() + fullness, 0), capacity)
        amount = np.bincount(config, minlength=len(demand) + 1)[1:]
        part = amount > 0
        times = (need[part] / amount[part]).min() / 4
        use[tuple(config)] += times
        covered += times * amount / need
        if covered[wanted].min() >= 8:
            break
    return [(config, times / covered[wanted].mean()) for config, times in use.most_common()]


def solve(demand: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how often to use each, so that demand[i] pieces of length i + 1 have a place."""
    left, out = demand.astype(np.int64), []
    for _ in range(ROUNDS):
        if not left.any():
            break
        for config, times in fractions(left, capacity):
            amount = np.bincount(config, minlength=len(left) + 1)[1:]
            part = amount > 0
            whole = int(min(SHARE * times, (left[part] // amount[part]).min()))
            if whole and sum(config) == capacity:
                left = left - whole * amount
                out.append((config, whole))
    return out + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack counts by length, longest first, each where the least room remains; like sequences are kept as one."""
    by_room: dict[int, list] = {}
    for length in range(len(left), 0, -1):
        n = int(left[length - 1])
        while n:
            room = next((r for r in range(length, capacity + 1) if by_room.get(r)), None)
            if room is None:
                each = capacity // length
                config, times = ((length,) * each, n // each) if n >= each else ((length,) * n, 1)
                n -= len(config) * times
                by_room.setdefault(capacity - sum(config), []).append((config, times))
                continue
            config, times = by_room[room].pop()
            each = min(room // length, n)
            used = min(times, n // each)
            n -= used * each
            by_room.setdefault(room - each * length, []).append((config + (length,) * each, used))
            if times > used:
                by_room[room].append((config, times - used))
    return [x for held in by_room.values() for x in held]


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of equal pieces, in the order of length and number: where the run starts, the sequence of
    its first piece (the next piece is in the next sequence) and the offset there."""
    rows, first, numbered = [], 0, Counter()
    for config, times in plan:
        offset = 0
        for length in config:
            rows.append((length << 44 | numbered[length], first, offset))
            numbered[length] += times
            offset += length
        first += times
    rows = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return {"from": rows[:, 0], "sequence": rows[:, 1], "offset": rows[:, 2]}


def _placed(batches, runs: dict[str, np.ndarray]):
    for batch in batches:
        key = (batch["length"].to_numpy() << 44) + batch["number"].to_numpy()
        at = np.searchsorted(runs["from"], key, "right") - 1
        columns = [batch[n] for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(runs["sequence"][at] + key - runs["from"][at]), pa.array(runs["offset"][at])],
                                         ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and END_ID. It stays whole if it fits one sequence; a longer one is cut.
    A null or empty text is the lone END_ID. Repeated rows are packed each; an empty table gives an empty one."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    pieces = stored(text_rows(docs).mapInArrow(partial(_pieces, folder=tokenizer_folder, capacity=capacity), schema), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")

    demand = np.zeros(capacity, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most capacity rows
        demand[length - 1] = n
    runs = places(solve(demand, capacity))
    numbered = pieces.join(by_task.drop("n"), ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    return numbered.mapInArrow(partial(_placed, runs=runs), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """Pack all documents with the tokenizer files of the folder that TOKENIZER_DIR names."""
    return pack(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
