"""Rule-based quality filter that runs its cheapest, most selective rules first."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.session import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def _joined_with_later(column: str, span: int) -> Column:
    """Each hash of an array combined with the one ``span`` places on."""
    return F.transform(column, lambda x, i: F.xxhash64(x, F.get(F.col(column), i + span)))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that the base rules need.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside 8-word windows that the text has twice or
    more, the first time included).  A null text counts as empty.
    """
    zero = F.lit(0).cast("long")
    long = lambda c: c.cast("long")
    step = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    step = step.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    step = step.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    step = step.select(
        "doc_id", "text", "words", long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.regexp_count("text", F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    # One number for each window of words, at the place where it starts: those of 2, 4 and 8 words build on each other.
    step = step.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    for span in (1, 2, 4):
        step = step.withColumn("windows", _joined_with_later("windows", span))
    step = step.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("windows") - (WINDOW - 1), F.lit(0))))
    step = step.withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
    # Only texts that repeat a window sort them; equal ones are then neighbours.
    placed = F.when(F.col("repeats"), F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    step = step.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", placed.alias("placed"))
    same = lambda i, j: F.get(F.col("placed"), i)["w"] == F.get(F.col("placed"), j)["w"]
    starts = F.sort_array(F.transform(
        F.filter("placed", lambda p, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))),
        lambda p: p["i"]))
    step = step.withColumn("starts", starts).drop("placed")
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - s, F.lit(WINDOW)))), zero, lambda a, x: a + x)
    return step.withColumn("n_repeat_words", F.coalesce(covered, zero)).drop("starts")


def default_rules() -> dict[str, Column]:
    """Rules over the columns of :func:`measures`; a document that meets one is rejected."""
    return {
        "symbols": 10 * F.col("n_symbols") > 3 * F.col("n_words"),
        "long_words": F.col("word_chars") > 40 * F.col("n_words"),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
        "mostly_digits": 2 * F.regexp_count("text", F.lit("[0-9]")) > F.col("word_chars"),
    }


def cascade_order(measured: DataFrame, rules: Mapping[str, Column], sample_rows: int = 500, repeats: int = 10) -> list[str]:
    """Names of the rules, by rejected documents per second of work on a sample of ``sample_rows``.

    Each rule judges the sample ``repeats`` times over, and the time of a job
    that judges nothing is taken off, so that a rule's own work counts and not
    the start of its job.  Rules within a factor of two keep their given order.
    The order decides only how much work is done, never which documents pass.
    """
    sample = stored(measured.limit(sample_rows)).withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, rejected

    nothing = F.col("again") < 0
    run(nothing)
    start = min(run(nothing)[0] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = min(run(rule) for _ in range(2))
        worth[name] = round(math.log2((rejected + 1) / max(seconds - start, 1e-3)))
    return sorted(rules, key=lambda name: -worth[name])


def apply_quality_rules(docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_rows: int = 500) -> DataFrame:
    """Measure every whole text and decide whether to keep the document.

    The base rule rejects texts of under 20 words and those with over 30 % of
    their words in repeated windows.  The others form a cascade: a rule is only
    evaluated on documents that all rules before it let pass, and the order
    comes from their cost and selectivity on a sample.  Returns the columns of
    :func:`measures` without the text, ``base_failed``, ``rejected_by`` (null
    if kept) and ``kept``.

    Null texts count as empty and fail the base rule.  Repeated rows are judged
    each; other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    measured = measures(docs)
    verdict = F.when(F.col("base_failed"), "base")
    for name in cascade_order(measured, rules, sample_rows) if len(rules) > 1 else rules:
        verdict = verdict.when(rules[name], name)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("rejected_by", verdict)
            .withColumn("kept", F.col("rejected_by").isNull()).drop("text"))
