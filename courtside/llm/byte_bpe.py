"""Encode texts by a byte-level BPE vocabulary and decode the ids, with sentencepiece doing the merges.

A byte-level vocabulary is a list of byte strings in the order in which they were learnt. It becomes a
sentencepiece model as it stands: each token's bytes are written as letters, one letter for each of the 256
bytes, and its score is its negative rank, so that the earliest learnt merge wins. Nothing is normalised.
Texts are first split into words by the vocabulary's pattern, and no merge crosses from one to the next.
Decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from courtside.llm.common import read_table, text_rows

# The rule by which the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes are written as the letters from here on: no white space and no sign that sentencepiece treats apart.
FIRST_LETTER = 0x100
# No UTF-8 text has this byte, so it can stand between words.
GAP = 0xFF
# Words remembered with their ids from batch to batch, and the length up to which they are.
REMEMBERED, LONGEST = 200_000, 64
# Texts are encoded and given out in batches of about this size.
BATCH_BYTES = 4 << 20


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (lines of a base64 token and its rank) by rank."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks of {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


def as_letters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u4") + FIRST_LETTER).tobytes().decode("utf-32-le")


def build_model(tokens: list[bytes]) -> bytes:
    """The sentencepiece model of a byte-level vocabulary, serialised. A token's id is its rank."""
    if not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError("a byte-level vocabulary has a token for each byte")
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_letters(token), score=-float(rank), type=model_format.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_format.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteEncoder:
    """texts -> the ids of each, given the model and the pattern that splits texts."""

    def __init__(self, model: bytes, split: str = SPLIT):
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = regex.compile(split).findall
        # A word that is a token is that token, whatever merges would give. Bytes within a letter are no word.
        self.tokens = {token.decode(): [i] for i, token in enumerate(decoding_table(model)) if is_text(token)}
        self.known = dict(self.tokens)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > len(self.tokens) + REMEMBERED:
            self.known = dict(self.tokens)
        known = self.known
        split = [self.words(text) for text in texts]
        new = list({word for words in split for word in words} - known.keys())
        if new:
            letters = as_letters(bytes([GAP]).join([word.encode() for word in new])).split(as_letters(bytes([GAP])))
            known.update(zip(new, self.merges.encode(letters, num_threads=1)))
        ids = [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return ids


def is_text(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def decoding_table(model: bytes) -> list[bytes]:
    """The bytes of each id."""
    pieces = model_format.ModelProto.FromString(model).pieces
    return [(np.frombuffer(p.piece.encode("utf-32-le"), "<u4") - FIRST_LETTER).astype(np.uint8).tobytes() for p in pieces if p.type == p.NORMAL]


def parts(batches, column: str, size, limit: int = BATCH_BYTES):
    """Slices of the batches that hold about limit by the sizes of a column, or one row of more."""
    for batch in batches:
        ends = np.cumsum([0, *size(batch[column]).to_pylist()])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])))


def _encoded(batches, model: bytes, split: str):
    encode = ByteEncoder(model, split)
    for part in parts(batches, "text", pc.binary_length):
        yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(encode(part["text"].to_pylist()))], ["doc_id", "ids"])


def _decoded(batches, model: bytes):
    token = decoding_table(model).__getitem__
    for part in parts(batches, "ids", pc.list_value_length):
        texts = [b"".join(map(token, ids)) for ids in part["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, model: bytes, split: str = SPLIT) -> DataFrame:
    """Return doc_id and ids, one row per row of docs: its text's token ids without special tokens; their
    strings in a text are plain text.

    A null or empty text has no ids. Repeated rows give repeated rows, an empty table an empty one."""
    return text_rows(docs).mapInArrow(partial(_encoded, model=model, split=split), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add decoded, the bytes of the ids, to doc_id and ids. Null ids count as none."""
    ids = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return ids.mapInArrow(partial(_decoded, model=model), "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Encode all documents by the vocabulary for many languages, in the folder that TOKENIZER_DIR names, and
    decode them again; ids and bytes are returned as SHA-256."""
    model = build_model(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
