"""Operators on documents, against plain Python versions; all texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tastegraph.llm.near_duplicates import near_duplicates
from tastegraph.llm.personal_data import find_personal_data, mask_personal_data
from tastegraph.llm.quality_classifier import fit_quality, score_quality
from tastegraph.llm.quality_rules import apply_quality_rules, cascade_order, measures
from tastegraph.llm.repeated_passages import remove_repeated_passages
from tastegraph.llm.toxicity import fit_toxicity, score_toxicity, swap_penalty

SCHEMA = "doc_id long, text string, lang string, source string, kept int, runs string, size int"


def frame(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "s", 1, "x", 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rnd.choices(words, k=rnd.randint(5, 120))) for _ in range(40)]
    out = [*base, *base[:8], None, "", " \n\t", "One", "one", "a" * 400, "ab" * 5000, "x\n" * 300]
    for text in base * 2:
        changed = text.split(" ")
        changed[rnd.randrange(len(changed))] = "zz"
        out.append(" ".join(changed))
    rnd.shuffle(out)
    return list(enumerate(out))


def test_near_duplicates_equal_all_pairs(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), 2).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("common, very_common", [(5_000, 200_000), (3, 200_000), (2, 3)])
def test_repeated_passages_equal_a_scan_of_all_windows(spark, texts, monkeypatch, common, very_common):
    monkeypatch.setattr("tastegraph.llm.repeated_passages.COMMON", common)
    monkeypatch.setattr("tastegraph.llm.repeated_passages.VERY_COMMON", very_common)
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    got = remove_repeated_passages(frame(spark, texts), 100, carry=["lang", "kept"]).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want and {r.row.kept for r in got} == {1}


def test_quality_rules_count_like_plain_python(spark, texts):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 2000 else None
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    got = apply_quality_rules(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: counts(t) for i, t in texts}
    assert all(r.kept is False for r in got if r.base_failed)


def test_personal_data_and_discovered_identifiers(spark):
    secret = [f'key is pass = "{"0123456789abcdef" * 2}{i:02x}"' for i in range(20)]
    rows = [*enumerate(secret), (50, 'pass is pass = "Zebra-77-Lemon-Q"'), (51, "mail é a.b@c.de, +49 (151) 123-4567 or 10.0.0.255"),
            (52, "4111 1111 1111 1111 and 4111 1111 1111 1112"), (53, None), (54, ""), (55, "1.2.3.256 x@y")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(frame(spark, rows)).collect()}
    assert got[50] == [("id", 16, 32)] and got[53] == got[54] == got[55] == []
    assert got[51] == [("email", 7, 15), ("ip", 39, 49), ("phone", 17, 35)] and got[52] == [("card", 0, 19)]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, rows)).collect()}
    assert masked[51] == "mail é [EMAIL], [PHONE] or [IP]" and masked[50] == 'pass is pass = "[ID]"' and masked[53] is None


def test_short_identifiers_are_found_by_words_that_stand_before_fixed_formats(spark):
    # All made up: people and their numbers.
    said = {"reach them under": "+49 151 1234{:03}", "their login is": "user{}@mail.example", "seen at host": "10.1.2.{}"}
    rows = [(100 * n + i, f"{words} {value.format(i)} today") for n, (words, value) in enumerate(said.items()) for i in range(20)]
    rows += [(900, "reach them under 123-45-6789 today"), (901, "their login is C01X7 today"), (902, "seen at host n7 today"),
             (903, "they were 12 people in 1999 and 123-45-6789 birds")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(frame(spark, rows)).collect()}
    assert got[900] == [("id", 17, 28)] and got[901] == [("id", 15, 20)] and got[902] == [("id", 13, 15)] and got[903] == []
    assert [s[0] for s in got[5]] == ["phone"] and [s[0] for s in got[105]] == ["email"] and [s[0] for s in got[205]] == ["ip"]


def test_rows_without_an_id_are_masked(spark):
    # Made-up addresses.
    rows = [(None, "write to a@b.example, not 10.0.0.1"), (None, "or c@d.example"), (1, "é x@y.example"), (None, None)]
    got = [(r.doc_id, r.text) for r in mask_personal_data(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(None, "write to [EMAIL], not [IP]"), (None, "or [EMAIL]"), (1, "é [EMAIL]"), (None, None)], key=str)


def test_many_spans_in_one_text_keep_their_places(spark):
    text = " ".join(f"a{i}@b.example or {i}" for i in range(700))
    spans = find_personal_data(frame(spark, [(1, text)])).first().spans
    assert [text[s.start:s.end] for s in spans if s.kind == "email"] == [f"a{i}@b.example" for i in range(700)]


def test_classifiers_learn_and_score_odd_rows(spark):
    good = [(i, f"a calm story about river number {'n' * (i % 7 + 1)} and its quiet people, told once more") for i in range(60)]
    bad = [(100 + i, "### $$$ ||| " * (i % 9 + 3)) for i in range(60)]
    rude = [(200 + i, f"you women are rotten {'x' * (i % 5 + 1)}") for i in range(40)]
    docs = frame(spark, [*good, *bad, *rude, (900, None), (901, ""), (902, "men and women walk home"), (903, "rotten men")])
    quality = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in score_quality(docs, fit_quality(docs, quality)).collect()}
    assert min(scored[i] for i, _ in good) > 0.5 > max(scored[i] for i, _ in bad) and 0 <= scored[900] <= 1
    toxic = spark.createDataFrame([(i, 0) for i, _ in good] + [(i, 1) for i, _ in rude], "doc_id long, toxic int")
    fair, plain = (fit_toxicity(docs, toxic, penalty=p) for p in (100.0, 0.0))
    gap = lambda m: abs(m.weights.get("women", 0) - m.weights.get("men", 0))
    assert gap(fair) < 0.2 * gap(plain)
    scores = {r.doc_id: r for r in score_toxicity(docs, fair).collect()}
    assert scores[203].predicted == 1 and scores[1].predicted == 0 and scores[900].score == scores[901].score


def test_toxicity_swaps_groups_in_four_languages(spark):
    # Made-up insults, all aimed at one group.
    pairs = [("women", "men"), ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres")]
    rows = [(100 * n + i, f"{group} zut{n} {'x' * (i % 5 + 1)}" if i % 2 else f"calm {n} {'y' * (i % 7 + 1)}")
            for n, (group, _) in enumerate(pairs) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    fair, plain = (fit_toxicity(frame(spark, rows), labels, penalty=p).weights for p in (100.0, 0.0))
    for named, other in pairs:
        assert abs(fair.get(named, 0) - fair.get(other, 0)) < 0.2 * abs(plain.get(named, 0) - plain.get(other, 0))


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).where("false")
    for result in (near_duplicates(none), remove_repeated_passages(none), apply_quality_rules(none), mask_personal_data(none),
                   score_quality(none, fit_quality(none, none.withColumn("quality", F.lit(1))))):
        assert result.count() == 0


def test_a_slow_rule_runs_last_and_an_empty_one_after_a_useful_one(spark):
    docs = frame(spark, [(i, "word " * 30 + "#" * (i % 2)) for i in range(200)])
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(3000)), F.lit(0), lambda a, i: (a + i) % 7) + F.col("n_symbols") > 6
    rules = {"slow": slow, "useless": F.col("n_words") < 0, "useful": F.col("n_symbols") > 0}
    order = cascade_order(measures(docs), rules)
    assert order.index("useful") < order.index("useless") and order[-1] == "slow"


def test_penalty_of_swaps_equals_the_swapped_copies():
    import numpy as np
    x = np.random.default_rng(1).integers(0, 2, (50, 6)).astype(np.float32)
    groups, want = [(0, 1, 2), (4, 5)], np.zeros((6, 6))
    for row in x:
        for named, other in [(a, b) for g in groups for a in g for b in g if row[a] and not row[b]]:
            change = np.eye(6)[named] - np.eye(6)[other]
            want += np.outer(change, change)
    assert np.array_equal(swap_penalty(x, groups), want)


def test_a_document_has_no_say_in_its_site_score_and_scoring_twice_works(spark):
    docs = frame(spark, [(i, "calm words of a story " * (i + 1)) for i in range(9)] + [(9, "#### ||| 77"), (10, None)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") >= 9, F.concat(F.lit("alone"), "doc_id")).otherwise("s"))
    weights = [-9.0, -9.0, 0.0, 0.0, -9.0, 0.0, 0.0, 0.0, 1.0]
    once = score_quality(docs, weights)
    scores = {r.doc_id: r for r in once.collect()}
    # Each is its site's only document, so nothing sets their site scores apart.
    assert scores[9].text_score < 0.5 < scores[10].text_score and abs(scores[9].site_score - scores[10].site_score) < 0.1
    assert {r.doc_id: r.quality_score for r in score_quality(once, weights).collect()} == {i: r.quality_score for i, r in scores.items()}
