"""Personal data in texts: fixed formats, and identifiers found by the words around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.session import stored

# The patterns match from the left without overlaps.  Possessive parts and the looks back keep long runs linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single separators, if it has 13 to 19 of them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with a digit: what a key, an account or a passport number may look like.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9_-]++"
#: Candidates that are taken for identifiers to begin with, besides matches of the fixed formats and words that hold one.
SEED = r"^[0-9a-f]{32,64}$"
#: From this length on, a candidate counts even if no word stands before it.
LONG = 12
#: Arrays are worked through in slices of this size, as long ones would be copied for every element.
SLICE = 256
KINDS = [*PATTERNS, "id"]


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + value(i))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return luhn_valid(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _walk(size: Column, empty: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Call ``step(at, i)`` for each ``i`` below ``size``, which must not be 0; it gives the next ``at`` and an element of ``out``."""
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def one(before: Column, i: Column) -> Column:
        at, element = step(before["at"], i)
        return state(at, F.concat(before["out"], F.array(element)))

    def part(before: Column, first: Column) -> Column:
        mine = F.aggregate(F.sequence(first, F.least(first + SLICE, size) - 1), state(before["at"], empty), one)
        return F.get(F.transform(F.array(mine), lambda new: state(new["at"], F.concat(before["out"], new["out"]))), F.lit(0))
    return F.aggregate(F.sequence(F.lit(0), size - 1, F.lit(SLICE)), state(F.lit(0), empty), part)


def _with_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add a column for each pattern: its matches, with ``start`` and ``end`` in characters and the ``found`` text."""
    kinds = list(patterns)
    may = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    none = F.array().cast("array<string>")
    docs = docs.withColumns({k: F.when(may.get(k, F.lit(True)), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
                             for k, p in patterns.items()})
    docs = docs.withColumns({f"{k}_gaps": F.when(F.size(k) > 0, F.split("text", p, -1)) for k, p in patterns.items()})

    def place(kind: str) -> Column:
        def step(at: Column, i: Column) -> tuple[Column, Column]:
            start = at + F.length(F.get(F.col(f"{kind}_gaps"), i))
            found = F.get(F.col(kind), i)
            end = start + F.length(found)
            return end, F.struct(start.alias("start"), end.alias("end"), found.alias("found"))
        empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
        placed = _walk(F.size(kind), empty, step)["out"]
        return F.when(F.size(kind) > 0, placed).otherwise(empty)
    return docs.withColumns({k: place(k) for k in kinds}).drop(*[f"{k}_gaps" for k in kinds])


def confident_patterns(candidates: DataFrame, rounds: int = 3, support: int = 3, confidence: float = 0.8) -> DataFrame:
    """Word patterns that mostly stand before identifiers.

    ``candidates`` has one row per occurrence: ``pattern``, ``instance`` and
    ``seed`` (0 or 1).  Patterns and instances form a graph.  In each round a
    pattern takes the mean score of its instances, shrunk by one doubtful one,
    and an instance that is no seed takes the mean of its patterns.  Returns
    ``pattern`` for those with ``support`` instances and the ``confidence``.
    """
    edges = stored(candidates.groupBy("pattern", "instance").agg(F.max("seed").cast("double").alias("seed")))
    scores = edges.groupBy("instance").agg(F.max("seed").alias("score"))
    for i in range(rounds):
        patterns = (edges.join(scores, "instance").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 0.5)).alias("belief"), F.count("*").alias("n")))
        patterns = stored(patterns)
        if i + 1 < rounds:
            scores = stored(edges.join(patterns, "pattern").groupBy("instance").agg(
                F.greatest(F.max("seed"), F.avg("belief")).alias("score")))
    return patterns.where((F.col("n") >= support) & (F.col("belief") >= confidence)).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    The fixed formats are e-mail and IP addresses, card numbers and phone
    numbers.  Other words with digits are candidates.  Matches of the fixed
    formats, and candidates that contain one or look like a key, are seeds; the
    words before seeds become patterns, and patterns that prove reliable over
    the corpus mark the candidates behind them as kind ``id``, however short
    and also where they look like none of the seeds.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and
    ``end`` in characters, ordered by kind (as in ``KINDS``) and start.  Spans
    of different kinds may overlap.  A null text has none.  Repeated doc_ids
    share the spans of kind ``id``; rows without one have none of that kind.
    Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = _with_spans(source, PATTERNS | {"id": CANDIDATE})
    found = found.withColumn("fixed", F.concat(*[F.transform(_kept(k), _named(n)) for n, k in enumerate(PATTERNS)]))
    before = lambda s: F.substring(F.col("text"), F.greatest(s["start"] - 40, F.lit(0)) + 1, F.least(s["start"], F.lit(40)))
    context = lambda s: F.regexp_replace(F.lower(F.regexp_extract(before(s), r"(?:\S+\s+){0,2}\S*$", 0)), "[0-9]+", "0")
    # Patterns and instances are only compared, so hashes of them do.
    entry = lambda s, seed, word: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["found"]).alias("instance"), seed.cast("int").alias("seed"),
        F.lit(word).alias("word"), context(s).alias("pattern"), (s["end"] - s["start"] >= LONG).alias("long"))
    around = lambda s, b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])
    held = lambda s, near: s["found"].rlike(SEED) | F.exists(near, lambda b: around(b, s))
    # Each slice of the words is compared with the fixed formats that stand among them.
    slices = F.transform(F.sequence(F.lit(0), F.size("id") - 1, F.lit(SLICE)), lambda i: F.slice("id", i + 1, F.lit(SLICE)))
    slices = F.transform(slices, lambda w: F.struct(w.alias("words"), F.filter("fixed", lambda b: (
        b["end"] > F.get(w, F.lit(0))["start"]) & (b["start"] < F.element_at(w, -1)["end"])).alias("near")))
    words = F.flatten(F.transform(slices, lambda p: F.transform(
        F.filter(p["words"], lambda s: ~F.exists(p["near"], lambda b: around(s, b))), lambda s: entry(s, held(s, p["near"]), True))))
    seeds = F.transform("fixed", lambda s: entry(s, F.lit(1), False))
    entries = F.when(F.size("id") > 0, F.concat(words, seeds)).otherwise(seeds)
    # Without a word before it, nothing tells what a short word is.
    entries = F.transform(F.filter(entries, lambda e: e["pattern"].rlike(r"\p{L}") | (e["word"] & e["long"])), lambda e: F.struct(
        e["start"], e["end"], e["instance"], e["seed"], e["word"], F.xxhash64(e["pattern"]).alias("pattern")))
    base = F.transform("fixed", lambda s: F.struct(s["n"], s["start"], s["end"]))
    scanned = stored(found.select("doc_id", base.alias("base"), entries.alias("id")))

    candidates = scanned.where("size(id) > 0 and doc_id is not null").select("doc_id", F.inline("id"))
    trusted = confident_patterns(candidates)
    more = (candidates.where("word").join(trusted, "pattern").groupBy("doc_id")
            .agg(F.array_sort(F.collect_set(F.struct(F.lit(len(PATTERNS)).alias("n"), "start", "end"))).alias("more")))
    every = F.concat("base", F.coalesce("more", F.array().cast("array<struct<n:int,start:int,end:int>>")))
    names = F.array(*map(F.lit, KINDS))
    return scanned.join(more, "doc_id", "left").select("doc_id", F.transform(every, lambda s: F.struct(
        F.get(names, s["n"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def _kept(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["found"]))


def _named(number: int):
    return lambda s: F.struct(F.lit(number).alias("n"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span of its texts replaced by its kind in brackets.

    Keeps all columns.  Spans that overlap become one, named after the first.
    Fixed formats are cut in every row, also without a doc_id; identifiers known
    by their context are joined by doc_id, so repeated doc_ids must repeat the
    text for them.  Null texts stay null.
    """
    learnt = (find_personal_data(docs).select("doc_id", F.transform(F.filter("spans", lambda s: s["kind"] == "id"), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), F.lit(len(PATTERNS)).alias("n"))).alias("learnt"))
              .where("size(learnt) > 0 and doc_id is not null").dropDuplicates(["doc_id"]))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fixed = F.transform(F.concat(*[F.transform(_kept(k), _named(n)) for n, k in enumerate(PATTERNS)]), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["n"].alias("n")))
    found = _with_spans(rows, PATTERNS).select("row", "doc_id", "text", fixed.alias("fixed")).join(learnt, "doc_id", "left")
    found = found.withColumn("spans", F.sort_array(F.concat("fixed", F.coalesce("learnt", F.array().cast("array<struct<start:int,back:int,n:int>>")))))
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(free: Column, i: Column) -> tuple[Column, Column]:
        span = F.get("spans", i)
        piece = F.concat(F.substring(F.col("text"), free + 1, span["start"] - free), F.get(marks, span["n"]))
        return F.greatest(free, -span["back"]), F.when(span["start"] >= free, piece).otherwise("")
    found = found.withColumn("cuts", F.when(F.size("spans") > 0, _walk(F.size("spans"), F.array().cast("array<string>"), cut)))
    rest = F.substring(F.col("text"), F.col("cuts.at") + 1, F.lit(1 << 30))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join("cuts.out", ""), rest))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
