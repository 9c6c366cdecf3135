"""Encoding, tokenizer alignment and ranked search against plain versions of them, on small tables with odd rows.
All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from courtside.llm import alignment, byte_bpe, ranked_search

FOLDER = os.environ["TOKENIZER_DIR"]
OWN = random.Random(11)
PROSE = [" ".join(OWN.choice(("the", "player", "scored", "It's", "naïve", "12", "rebounds,", "été", "日本", "x_y")) for _ in range(n)) for n in (3, 40, 400)]
TEXTS = [None, "", " ", "\n\n  \t", "a", "<|endoftext|> and <s>", "tab\tand  two spaces ", "no\x00break space", "▁ written out", "𐍈" * 50, "word " * 3000, "=" * 5000, *PROSE, PROSE[1]]


@pytest.fixture(scope="module")
def docs(spark):
    """doc_id and text, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk string, n int").repartition(3)


def test_ids_are_those_of_the_tokenizer_and_decode_to_the_text(docs):
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    model = byte_bpe.build_model(alignment.read_byte_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json")))
    assert model == byte_bpe.build_model(byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, model), model).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in rows} == {
        i: (plain.encode(t or "", add_special_tokens=False).ids, (t or "").encode()) for i, t in enumerate(TEXTS)}
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.where("false"), model), model).count() == 0


def test_very_long_words_are_encoded():
    model = byte_bpe.build_model(byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")))
    table, texts = byte_bpe.decoding_table(model), [" " * 300_000, "ab" * 100_000]
    for text, ids in zip(texts, byte_bpe.ByteEncoder(model)(texts)):
        assert b"".join(table[i] for i in ids) == text.encode()


def plain_alignment(texts):
    """Per text its tokens, groups and links, found by comparing the byte ranges of tokens."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters, of_piece, found = alignment.byte_letters(), alignment.piece_bytes(pieces), []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        parts = [[bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a], [of_piece[i] for i in b]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            found.append(([], [], [], []))
            continue
        ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        groups, at = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, own) if at < e <= end) for ids, own in zip((a, b), ends)))
            at = end
        starts = [[0, *own[:-1]] for own in ends]
        links = [(x, y) for x, s, e in zip(a, starts[0], ends[0]) for y, t, f in zip(b, starts[1], ends[1]) if s < f and t < e]
        found.append((a, b, groups, links))
    return found


def test_alignment(spark):
    texts = [t if t is None or len(t) < 4000 else t[:600] for t in TEXTS]
    rows = plain_alignment(texts)
    count, best = Counter(link for *_, links in rows for link in links), defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = {i: (len(a), len(b), len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for i, (a, b, groups, links) in enumerate(rows)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    paths = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    got, links = alignment.align_tokenizers(docs, *paths, chunk_windows=5)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
    assert {(r.a, r.b): r["count"] for r in links.collect()} == count
    assert alignment.align_tokenizers(docs.where("false"), *paths)[0].count() == 0


def test_recurring_words_are_encoded_once():
    tokens = alignment.read_byte_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    align, encoded, chunk = alignment.WindowAligner(byte_bpe.build_model(tokens), tokens, pieces), [], alignment.Chunk(0)
    for text in (" the player scored", " scored the\r\n  player"):
        chunk.find([align.split(text)], lambda new: encoded.extend(new) or align(new))
    assert encoded == [" the", " player", " scored", " the\r\n  player"]

    # A piece that goes on after a space: the texts can't be cut there.
    model = model_format.ModelProto.FromString(pieces)
    model.pieces[-1].piece = "e▁p"
    assert alignment.window_model(model.SerializeToString()) is None
    whole = alignment.WindowAligner(byte_bpe.build_model(tokens), tokens, model.SerializeToString())
    assert whole.split(" the player") == [" the player"] and whole([" the player"])[0][0, 1] == len(whole.pieces.encode("the player"))


def plain_search(texts, items, top):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [(i, Counter(words(t)), len(words(t))) for i, t in texts if words(t)]
    n_docs, n_words, holding = len(docs), sum(n for *_, n in docs), Counter(w for _, c, _ in docs for w in c)
    out = []
    for item_id, text in items:
        hits = []
        for i, counts, n in docs:
            spread = 10 + 90 * n * n_docs // n_words
            hits.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * spread))
                              for w in set(words(text)) if w in counts), i))
        out += [(item_id, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(h for h in hits if h[0])[:top])]
    return sorted(out)


def test_ranked_search(spark):
    own, common = random.Random(3), ["the", "of", "Été", "on", "a"]
    rare = [f"w{i}" for i in range(300)]
    texts = [(100 + i, " ".join(own.choice(common if own.random() < 0.7 else rare) for _ in range(own.randrange(1, 60)))) for i in range(500)]
    texts += [(i, t) for i, t in enumerate(TEXTS)]
    items = [(1, "w1 w2, w3! the of a"), (2, "THE of"), (3, None), (4, ""), (5, "unheard"), (6, "w1 w2, w3! the of a"), (7, texts[9][1])]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    tests = spark.createDataFrame(items, "item_id long, text string")
    for postings, block_bytes in ((4_000_000, 1 << 20), (50, 10)):
        assert sorted(map(tuple, ranked_search.search(table, tests, 10, block_bytes, postings).collect())) == plain_search(texts, items, 10)
    assert ranked_search.search(table, tests.where("false")).count() == ranked_search.search(table.where("false"), tests).count() == 0


def test_no_accumulator_is_added_once_none_could_rank(monkeypatch):
    n = 2000  # all have the frequent word 1, only the first five the rare word 0
    terms = [[0, 1] if i < 5 else [1] for i in range(n)]
    rows = pa.table({"doc_id": pa.array(range(n), pa.int64()), "n": pa.array([10] * n, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())),
                     "counts": pa.array([[1] * len(t) for t in terms], pa.list_(pa.int64()))})
    postings, added, join = ranked_search.Postings(rows, np.array([6000, 3]), n, 10 * n), [], np.concatenate
    monkeypatch.setattr(np, "concatenate", lambda parts: added.append(len(parts[1])) or join(parts))
    assert [i for i, _ in postings.best([0, 1], 5)] == [0, 1, 2, 3, 4]
    assert added == [5]
