"""Tokens, packing, chat windows and vector search, by round trips and plain Python; all inputs are made up."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegraph.llm import vector_search
from tastegraph.llm.bpe import encode_documents
from tastegraph.llm.chat_windows import chat_windows, read_back
from tastegraph.llm.packing import pack_documents
from tastegraph.llm.suffix_array import suffix_array
from tastegraph.llm.vector_search import top_inner_products

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "a", "the", "The", "é", " ", "日本", "😀", "12", "²", "'s", "'S", "<|endoftext|>", "_", "...", "\r\n", "istic"]


def test_codec_and_packing_equal_the_library(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 40))) for _ in range(300)] + [None, "a" * 9000, "ab" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(VOCABULARY)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids = lambda b: np.frombuffer(b, dtype="<u4").tolist()
    got = {r.doc_id: r for r in encode_documents(docs, VOCABULARY).collect()}
    assert [ids(got[i].ids) for i in range(len(texts))] == want
    assert [bytes(got[i].decoded).decode() for i in range(len(texts))] == [t or "" for t in texts]
    pieces = pack_documents(docs, VOCABULARY).orderBy("doc_id", "start").collect()
    joined = {}
    for p in pieces:
        assert p.start == len(joined.get(p.doc_id, [])) and p.length & (p.length - 1) == 0 and p.length <= 1024
        joined.setdefault(p.doc_id, []).extend(ids(p.ids))
    assert [joined[i] for i in range(len(texts))] == [w + [0] for w in want]
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_suffix_array_sorts_all_suffixes():
    rnd = random.Random(1)
    for letters in (b"a", b"ab", b"abc d"):
        data = bytes(rnd.choices(letters, k=200))
        assert suffix_array(np.frombuffer(data, np.uint8), 300).tolist() == sorted(range(200), key=lambda i: data[i:])


def test_chat_windows_read_back_and_mask_repeats(spark):
    rnd = random.Random(4)
    rows = [(0, None, None, "first"), (0, 1, "assistant", None), (0, 1, "assistant", "<|end|>&lt; <|user|> &"), (0, 2, "us|er", "x")]
    rows += [(1, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"{t} " + "w<|> " * rnd.randint(0, 120)) for t in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(turns, budget=400, history=80)
    cut = [r for r in windows.orderBy("window").collect() if r.conv_id == 1]
    assert len(cut) > 5 and all(r.text.startswith("<|system|>0 ") for r in cut) and any(r.fresh_start > 200 for r in cut[1:])
    got = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (0, 1):
        mine = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[3] or ""))]
        assert [tuple(t) for t in got[conv].turns] == mine
        assert got[conv].loss_text == "".join(t for role, t in mine if role == "assistant")


def test_chat_windows_keep_an_answer_with_its_question(spark):
    # Made-up turns, by their tokens: a long question, one after a long gap, and one that leaves little room.
    sizes = {1: [1400, 100, 50, 900, 30], 2: [20, 5000, 40, 60, 30], 3: [100, 900, 300, 1700, 200, 700, 1500, 1500], 4: [1900, 100, 600, 1000]}
    rows = [(c, i, ("user", "assistant")[i % 2], f"{i}:" + "x" * (4 * (n - 4) - 2)) for c, s in sizes.items() for i, n in enumerate(s)]
    rows += [(c + 10, i + 1, role, text) for c, i, role, text in rows] + [(c + 10, 0, "system", "s" * 24) for c in sizes]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for w in windows:
        fixed, own = (10, sizes[w.conv_id - 10]) if w.conv_id > 10 else (0, sizes[w.conv_id])
        seen = [int(part.split("|>")[1].split(":")[0]) for part in w.text.split("<|end|>")[:-1] if not part.startswith("<|system")]
        first = max(w.window - 1 - (fixed > 0), 0)
        assert w.text.startswith("<|system|>") == (fixed > 0) and seen == list(range(seen[0], seen[-1] + 1)) and first in seen
        assert first == 0 or first - 1 in seen or fixed + own[first - 1] + own[first] > 2048
        assert fixed + sum(own[i] for i in seen) <= 2048 or len(seen) == 1


def test_vector_search_equals_all_products(spark):
    rnd = np.random.default_rng(3)
    data = rnd.normal(size=(500, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (700, [1.0, None]), (800, [float("nan")] * 8), (900, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scores = np.floor(data * 1024) @ np.floor(data * 1024).T
    want = {(q, k + 1, int(i), int(scores[q, i])) for q in range(0, 500, 100)
            for k, i in enumerate([i for i in np.lexsort((np.arange(500), -scores[q])) if i != q][:10])}
    assert {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 100 == 0).collect()} == want


def test_vector_search_sends_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 100)
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    search = vector_search._search

    def bounded(k):
        run = search(k)

        def checked(key, shard, queries):
            assert queries.num_rows < 200, "all 400 queries came at once"
            return run(key, shard, queries)
        return checked
    monkeypatch.setattr(vector_search, "_search", bounded)
    data = np.random.default_rng(6).integers(-9, 9, size=(400, 4)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    scores = data @ data.T
    want = {(q, k + 1, int(i), int(scores[q, i])) for q in range(400)
            for k, i in enumerate([i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:3])}
    assert {tuple(r) for r in top_inner_products(vectors, F.lit(True), k=3, scale=1).collect()} == want
