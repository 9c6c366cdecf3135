"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Both tokenizers split a text into pieces of the same bytes. Neither has a token that goes on from a letter or sign into
the space or line feed after it, so texts are cut there into windows: mostly a word with the space before it. Windows recur
throughout a corpus, so each is encoded and aligned once, and what it gives is kept.

How often two ids are linked is known only after all texts are read. Texts are therefore read in chunks. A chunk
keeps for each text the numbers of its windows, gives its own counts of linked ids, and gets back the counts of
the corpus for the pairs that it has.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from courtside.llm.byte_bpe import ByteEncoder, build_model, parts
from courtside.llm.common import read_table, stored, text_rows

# A chunk ends with the batch in which it reaches this many different windows or letters of text.
CHUNK_WINDOWS, CHUNK_SIZE = 200_000, 32 << 20
BATCH_BYTES = 2 << 20
DOC, WINDOWS, PAIR = 0, 1, 2
# A window begins with white space and ends before the next space or line feed that follows something else.
WINDOW = r"\s+\S*(?:[^\S \n]\s*\S*)*"
SCHEMA = pa.schema([("kind", pa.int32()), ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("windows", pa.binary()), ("pair", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
TYPES = ("kind int, chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, windows binary, pair int, a int, b int, n long")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabulary files write each byte: printable Latin-1 letters stand for
    themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_byte_vocabulary(path: str) -> list[bytes]:
    """The tokens of a byte-level tokenizer file by id, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    special, letters = {t["id"] for t in rules["added_tokens"]}, byte_letters()
    tokens = sorted((i, bytes(map(letters.__getitem__, token))) for token, i in rules["model"]["vocab"].items() if i not in special)
    if [i for i, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ids of {path} are not 0, 1, 2, ...")
    return [token for _, token in tokens]


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model with a piece for each byte."""
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def window_model(model: bytes) -> bytes | None:
    """The sentencepiece model for windows with their own white space before them, or None if it can encode whole texts
    only: if it changes texts, or has a piece that goes on into the next window."""
    own = model_format.ModelProto.FromString(model)
    rules, trainer = own.normalizer_spec, own.trainer_spec
    as_written = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    crosses = regex.compile(r"[^\s▁][\n▁]").search
    if not as_written or trainer.model_type != trainer.BPE or trainer.treat_whitespace_as_suffix or any(crosses(p.piece) for p in own.pieces):
        return None
    rules.add_dummy_prefix = False
    return own.SerializeToString()


class Aligned:
    """The tokens of some windows in a row, a and b, by groups. Both cover the same bytes; ends hold the byte at
    which each token ends."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, n_ids: int):
        size = int(ends_a[-1]) + 1 if len(a) else 1
        in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
        in_a[ends_a] = in_b[ends_b] = True
        last_a, last_b = in_b[ends_a], in_a[ends_b]  # tokens that end a group
        self.tokens_a, tokens_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # up to the end of each group

        # Any stretch of bytes without an end lies in one token of each side: a link.
        stretch = np.flatnonzero(in_a | in_b)
        of_a, of_b = (np.cumsum(own, dtype=np.int32)[stretch] - own[stretch] for own in (in_a, in_b))
        self.links = a[of_a].astype(np.int64) << 32 | b[of_b]
        self.links_to = np.flatnonzero((in_a & in_b)[stretch]) + 1

        # Both sides' ids in the order in which groups are written. The lowest bit tells whether a side of a group ends.
        self.written = np.empty(len(a) + len(b), np.int32)
        self.written[np.arange(len(a)) + np.append(0, tokens_b)[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        self.written[np.arange(len(b)) + self.tokens_a[np.cumsum(last_b) - last_b]] = 2 * (b + n_ids) + last_b

    def up_to(self, n_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Groups and links among the first n_a tokens of a, which end a group."""
        groups = np.searchsorted(self.tokens_a, n_a, "right")
        return groups, np.append(0, self.links_to)[groups]


class WindowAligner:
    """Encodes windows by both tokenizers and aligns their tokens."""

    def __init__(self, byte_model: bytes, byte_tokens: list[bytes], piece_model: bytes):
        by_window = window_model(piece_model)
        self.split = regex.compile(WINDOW if by_window else r"(?s).+").findall
        self.first = 0 if by_window else 1  # a model for whole texts adds the first space itself
        self.bytes, self.pieces = ByteEncoder(byte_model), sentencepiece.SentencePieceProcessor(model_proto=by_window or piece_model)
        self.piece_tokens, self.n_ids = piece_bytes(self.pieces), len(byte_tokens)
        self.lengths = [np.array(list(map(len, tokens))) for tokens in (byte_tokens, self.piece_tokens)]
        self.written = [f"{i}{end}" for i in range(self.n_ids) for end in ",|"] + [f"{i}{end}" for i in range(len(self.piece_tokens)) for end in ",;"]

    def __call__(self, windows: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each window its numbers of tokens a and b, groups and links, and its groups as written; and all links in a row.
        A window whose bytes the pieces don't keep has no tokens."""
        ids, token = (self.bytes(windows), self.pieces.encode([u[self.first :] for u in windows], num_threads=1)), self.piece_tokens.__getitem__
        for i, window in enumerate(windows):  # the byte-level ids keep all bytes
            if b"".join(map(token, ids[1][i])) != window.encode():
                ids[0][i] = ids[1][i] = []
        a, b = (np.fromiter(chain.from_iterable(own), np.int32) for own in ids)
        aligned = Aligned(a, b, *(np.cumsum(length[own]) for own, length in zip((a, b), self.lengths)), self.n_ids)
        n_a, n_b = (np.cumsum(np.fromiter(map(len, own), np.int64, len(windows))) for own in ids)
        sizes = np.diff(np.stack([n_a, n_b, *aligned.up_to(n_a)], 1), axis=0, prepend=0)
        ends, written, text = (n_a + n_b).tolist(), aligned.written.tolist(), self.written.__getitem__
        return sizes, ["".join(map(text, written[i:j])) for i, j in zip([0, *ends], ends)], aligned.links


class Chunk:
    """The windows of some texts, each kept once, and the pairs of ids that they link."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.seen: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # of each window: tokens a and b, groups, links
        self.links: list[np.ndarray] = []
        self.times = np.zeros(0, np.int64)

    def find(self, texts: list[list[str]], align: WindowAligner) -> tuple[list[np.ndarray], np.ndarray]:
        """The numbers of each text's windows, and its tokens a and b, groups and links. A text with a window without
        tokens has none."""
        seen = self.seen
        new = [window for window in dict.fromkeys(chain.from_iterable(texts)) if window not in seen]
        if new:
            seen.update(zip(new, range(len(seen), len(seen) + len(new))))
            sizes, groups, links = align(new)
            self.sizes = np.concatenate([self.sizes, sizes])
            self.groups += groups
            self.links.append(links)
        numbers = np.fromiter(map(seen.__getitem__, chain.from_iterable(texts)), np.int32)
        n_windows = np.fromiter(map(len, texts), np.int64, len(texts))
        ends, sizes = np.cumsum(n_windows), self.sizes[numbers]
        totals = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(np.column_stack([sizes, sizes[:, 0] == 0]), axis=0)])
        totals = totals[ends] - totals[ends - n_windows]
        kept = totals[:, 4] == 0
        times = np.bincount(numbers[np.repeat(kept, n_windows)], minlength=len(seen))
        times[: len(self.times)] += self.times
        self.times = times
        own = [numbers[i:j] if k else numbers[:0] for i, j, k in zip((ends - n_windows).tolist(), ends.tolist(), kept.tolist())]
        return own, totals[:, :4] * kept[:, None]

    def tables(self):
        """Which pairs each window links, in one row, and the pairs with their counts."""
        used, n_links = self.times > 0, self.sizes[:, 3].astype(np.int32)
        links = np.concatenate([np.zeros(0, np.int64), *self.links])[np.repeat(used, n_links)]
        n_links = n_links * used
        pairs, links = np.unique(links, return_inverse=True)
        counts = np.bincount(links, np.repeat(self.times, n_links), len(pairs)).astype(np.int64)
        yield _rows(kind=[WINDOWS], chunk=[self.number], n_links=[len(n_links)], windows=[n_links.tobytes() + links.astype(np.int32).tobytes()])
        if len(pairs):
            yield _rows(kind=np.full(len(pairs), PAIR), chunk=np.full(len(pairs), self.number), pair=np.arange(len(pairs)),
                        a=pairs >> 32, b=pairs & 0xFFFFFFFF, n=counts)


def _rows(**columns) -> pa.RecordBatch:
    n = len(columns["kind"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in SCHEMA], schema=SCHEMA)


def _aligned(batches, byte_model: bytes, byte_tokens: list[bytes], piece_model: bytes, chunk_windows: int):
    """One row for each text, and for each chunk its tables."""
    align, chunk = WindowAligner(byte_model, byte_tokens, piece_model), Chunk(TaskContext.get().partitionId() << 32)
    for part in parts(batches, "text", pc.binary_length, BATCH_BYTES):
        texts = part["text"].to_pylist()
        own, sizes = chunk.find([align.split(f" {t}") if t else [] for t in texts], align)
        digests = [hashlib.sha256("".join(map(chunk.groups.__getitem__, u.tolist()))[:-1].encode()).hexdigest() if len(u) else "" for u in own]
        yield _rows(kind=np.full(len(texts), DOC), chunk=np.full(len(texts), chunk.number), doc_id=part["doc_id"], n_a=sizes[:, 0], n_b=sizes[:, 1],
                    n_groups=sizes[:, 2], n_links=sizes[:, 3], groups_sha256=digests, windows=[u.tobytes() for u in own])
        chunk.size += sum(map(len, texts))
        if len(chunk.seen) >= chunk_windows or chunk.size >= CHUNK_SIZE:
            yield from chunk.tables()
            chunk = Chunk(chunk.number + 1)
    yield from chunk.tables()


def _counted(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up what the windows of each text link, by the counts of the corpus."""
    is_table = pc.equal(rows["kind"], WINDOWS)
    table, docs = rows.filter(is_table), rows.filter(pc.invert(is_table))
    data, n = np.frombuffer(table["windows"][0].as_py(), np.int32), table["n_links"][0].as_py()
    window, links = np.repeat(np.arange(n), data[:n]), data[n:]
    sums = []
    for name in ("is_best", "count"):
        value = np.zeros(len(pairs), np.int64)
        value[pairs["pair"].to_numpy()] = pairs[name].to_numpy()
        by_link = np.append(0, np.cumsum(value[links]))
        ends = np.cumsum(data[:n])
        by_window = by_link[ends] - by_link[ends - data[:n]]
        sums.append([int(by_window[np.frombuffer(w, np.int32)].sum()) for w in docs["windows"].to_pylist()])
    return pa.table([docs["doc_id"], docs["n_a"], docs["n_b"], docs["n_groups"], docs["n_links"], pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), docs["groups_sha256"]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, chunk_windows: int = CHUNK_WINDOWS) -> tuple[DataFrame, DataFrame]:
    """Align the byte-level tokenizer and the sentencepiece model in two files over the texts of docs, each text with a space before it.

    The first table has one row per row of docs: doc_id, n_a and n_b tokens, n_groups of tokens that end
    together, n_links between tokens that share bytes, n_best of them to the id most often linked with the
    second tokenizer's, count_sum of how often the linked ids are linked in the corpus, and the groups' SHA-256.
    The second has the linked ids a and b and their count.

    A null or empty text, or one whose bytes a tokenizer doesn't keep, has no tokens: its numbers are 0 and its
    hash is ''. Repeated rows count each; an empty table gives empty ones."""
    tokens = read_byte_vocabulary(byte_vocabulary)
    with open(piece_model, "rb") as file:
        pieces = file.read()
    aligned = partial(_aligned, byte_model=build_model(tokens), byte_tokens=tokens, piece_model=pieces, chunk_windows=chunk_windows)
    rows = stored(text_rows(docs).mapInArrow(aligned, TYPES), "windows")
    pairs = rows.where(F.col("kind") == PAIR).select("chunk", "pair", "a", "b", "n")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "links")
    best = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("best")))  # as many rows as the second vocabulary at most
    known = counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("best")).cast("long").alias("is_best"))
    asked = pairs.join(known, ["a", "b"]).select(F.col("chunk").alias("asked"), "pair", "count", "is_best")
    texts = rows.where(F.col("kind") != PAIR).select("kind", "chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "windows")
    return texts.groupBy("chunk").cogroup(asked.groupBy("asked")).applyInArrow(_counted, RESULT), counts


def aligned_documents(spark, folder: str) -> DataFrame:
    """Align two tokenizers of the folder that TOKENIZER_DIR names over all documents."""
    path = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))[0]
