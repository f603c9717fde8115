"""Dense packing, the manifest and ranked search, against plain Python; all texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegraph.llm.best_fit_packing import pack_best_fit, pack_lengths
from tastegraph.llm.manifest import build_manifest, folded, places, record_digest
from tastegraph.llm.ranked_search import rank_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree string, position int, ids int"


def frame(spark, rows):
    """Documents from ``(doc_id, text, source)``, with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, None, 3, "t", 1, 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 5))) for _ in range(200)]
    out = [" ".join(rnd.choices(words, k=rnd.choice([3, 40, 300]))) + rnd.choice([".", "\nEnd", ""]) for _ in range(300)]
    return [*out, None, "", " \n", "--", "One one ONE", " ".join(words) * 40, *out[:20]]


@pytest.mark.parametrize("lengths", [[5], [1024] * 3, [300] * 100, [1023, 1, 1, 1023], [700, 324, 324, 700, 400, 400, 224], list(range(1, 1025))])
def test_pieces_lie_side_by_side_within_few_sequences(lengths):
    lengths = np.array(lengths)
    sequence, offset = pack_lengths(lengths, 1024)
    held = defaultdict(list)
    for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist()):
        held[s].append((o, n))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    longest_first = []
    for n in sorted(lengths.tolist(), reverse=True):
        fit = [i for i, room in enumerate(longest_first) if room >= n]
        if fit:
            longest_first[min(fit, key=lambda i: longest_first[i])] -= n
        else:
            longest_first.append(1024 - n)
    assert len(held) <= len(longest_first)


def test_packed_pieces_are_the_whole_documents(spark, texts):
    library = Tokenizer.from_file(VOCABULARY)
    got = defaultdict(list)
    for r in pack_best_fit(frame(spark, [(i, t, "s") for i, t in enumerate(texts)]), VOCABULARY).collect():
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(got[i])
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == ids
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(p[2] == 1024 for p in pieces[1:]) and (len(ids) > 1024) == (len(pieces) > 1)
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:n]) for n in range(len(pieces))]


def test_tree_layout_has_one_place_for_each_node():
    for levels in range(1, 7):
        assert sorted(np.concatenate(places(levels)).tolist()) == list(range((3 ** levels - 1) // 2))
    assert [p.tolist() for p in places(3)] == [[0], [1, 5, 9], [2, 3, 4, 6, 7, 8, 10, 11, 12]]


def merkle(leaves):
    """Root and proofs, level by level over the whole list."""
    proofs, index = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(index):
            run = leaves[at // 3 * 3: at // 3 * 3 + 3]
            proofs[i].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1:])))
        index = [at // 3 for at in index]
        leaves = [sha256("".join(leaves[i: i + 3]).encode()).hexdigest() for i in range(0, len(leaves), 3)]
    return leaves[0], proofs


def test_manifest_equals_a_tree_built_level_by_level(spark, texts):
    sources = ["big"] * 245 + [None] * 3 + ["é", "a"] * 30
    rows = [(i, t, sources[i % len(sources)]) for i, t in enumerate(texts * 3)] + [(7, "again", "one"), (7, "again", "one"), (None, "x", "a")]
    docs = frame(spark, rows)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, t, s in rows:
        groups[s].append((i is not None, i or 0, sha256("".join(map(part, (i, s, None, 3, t))).encode()).hexdigest()))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: merkle([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, tops = merkle([trees[s][0] for s in names])
    want = Counter()
    for s, top in zip(names, tops):
        for (has_id, i, leaf), proof in zip(sorted(groups[s]), trees[s][1]):
            want[i if has_id else None, s, leaf, trees[s][0], root, tuple(proof + top)] += 1
    manifest = build_manifest(docs, carry=["text", "n_chars"]).withColumn("folded", folded("leaf")).collect()
    assert Counter((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in manifest) == want
    assert all(r.folded == root and r.row.n_chars == 3 for r in manifest)


def test_manifest_notices_a_changed_record(spark):
    docs = frame(spark, [(1, "a\nb", "s"), (2, "c", "s"), (3, None, None)])
    changed = docs.withColumn("other", record_digest("doc_id", "source", "lang", "n_chars", F.translate("text", "\n", "")))
    rows = build_manifest(changed, carry=["other"]).withColumn("same", folded("row.other") == F.col("root")).collect()
    assert {r.doc_id: r.same for r in rows} == {1: False, 2: True, 3: True}


@pytest.mark.parametrize("short, stretch, queries", [(2_048, 2_048, 5_000), (20, 16, 7), (0, 50, 5_000)])
def test_search_equals_scoring_every_document(spark, texts, monkeypatch, short, stretch, queries):
    from tastegraph.llm import ranked_search
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(terms(t))) for i, t in enumerate(texts)]
    n_docs, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    items = [(i, " ".join((t or "").split(" ")[:25])) for i, t in enumerate(texts[::17])] + [(900, None), (901, "zzz"), (902, "one"), (902, "One end")]
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    want = []
    for item, words in asked.items():
        scores = []
        for i, c in docs:
            m = 10 + 90 * c.total() * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            if s > 0:
                scores.append((-s, i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    monkeypatch.setattr(ranked_search, "SHORT", short)
    monkeypatch.setattr(ranked_search, "STRETCH", stretch)
    got = rank_documents(frame(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(None, "one", "s")]).repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables(spark):
    none = frame(spark, [(1, "x", "s")]).where("doc_id > 1")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    for result in (pack_best_fit(none, VOCABULARY), build_manifest(none), rank_documents(none, items), rank_documents(none, items.where("item_id > 1"))):
        assert result.count() == 0
