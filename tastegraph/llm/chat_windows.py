"""Chat training windows: conversations cut at turns, under a token budget, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<``, so that no part of it can be taken for a mark."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Format conversations, given as one row per turn, into windows of whole turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A turn reads
    ``<|role|>text<|end|>``, with control strings in the text escaped.  A window
    ends where half of ``budget`` is full, or before a turn that no longer fits.
    Later windows begin with the system turn, if the conversation opens with
    one, and repeat the turn before their first new one, so that an answer
    stands with its question, and turns that started up to ``history`` tokens
    earlier; as many of them as fit the budget together with the first new turn.
    Only a single turn, or one with the system turn, may exceed the budget, as
    turns are never cut.  ``tokens`` counts a turn's tokens; by default, one for
    four bytes.

    Returns ``conv_id``, ``window`` (the place of its first new turn in the
    conversation, from 1), ``text``, ``loss`` (an array of ``start`` and
    ``length`` in characters: assistant texts, each in one window only) and
    ``fresh_start`` (where the repeated turns end).

    A null text or role counts as empty.  Turns without a number come first,
    and turns with equal numbers follow each other by role and text.  Repeated
    rows are turns of their own; rows with a null conv_id form one
    conversation.  Other columns are ignored.
    """
    room = budget // 2
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    size = (F.ceil(F.octet_length("text") / 4) + 4) if tokens is None else tokens
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    stretch = Window.partitionBy("conv_id", "own")
    # The system turn stands in every window, so it takes no part in the sum that deals out the others.
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    placed = (given.withColumn("tokens", size.cast("long")).withColumn("n", F.count(F.lit(1)).over(so_far))
              .withColumn("system", (F.col("n") == 1) & (F.col("role") == "system"))
              .withColumn("before", F.sum(counted).over(so_far) - counted)
              .withColumn("own", F.floor(F.col("before") / room)).withColumn("last", F.max("own").over(conversation))
              .withColumn("next", F.lead("own").over(ordered))
              .withColumn("next", F.max("next").over(stretch)).withColumn("end", F.max("before").over(stretch)))
    own = F.col("own")
    again = F.when(F.col("system"), F.sequence(own, F.col("last")))
    again = again.when((F.col("before") >= F.col("end") - history) & (F.col("next") > own), F.array(own, F.col("next")))
    mark = F.concat(F.lit("<|"), F.replace(escape(F.col("role")), F.lit("|"), F.lit("&bar;")), F.lit("|>"))
    shown = placed.withColumn("at", F.explode(again.otherwise(F.array(own)))).select(
        "conv_id", "at", "n", (F.col("at") == own).alias("fresh"), "system", "before", "tokens",
        (F.col("role") == "assistant").alias("answer"), mark.alias("mark"), escape(F.col("text")).alias("body"))
    turn = F.struct("n", "fresh", "system", "before", "tokens", "answer", F.length("mark").cast("long").alias("head"),
                    F.length("body").cast("long").alias("length"), F.concat("mark", "body", F.lit(END)).alias("text"))
    cut = (shown.groupBy("conv_id", "at").agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                                              F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))), F.lit(0)).alias("fixed"))
           .where(F.exists("turns", lambda t: t["fresh"])).withColumn("cuts", _cuts(budget, history)))
    following = lambda i: F.coalesce(F.get("cuts", i + 1)["first"], F.lit((1 << 63) - 1))
    windows = F.transform("cuts", lambda c, i: F.struct(c["first"].alias("window"), F.filter(
        "turns", lambda t: (t["n"] < following(i)) & (t["system"] | (t["before"] >= c["low"]))).alias("turns")))
    return cut.select("conv_id", F.inline(windows)).select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"), _loss().alias("loss"),
        F.aggregate(F.filter("turns", lambda t: t["n"] < F.col("window")), F.lit(0).cast("long"),
                    lambda a, t: a + t["head"] + t["length"] + len(END)).alias("fresh_start"))


def _cuts(budget: int, history: int) -> Column:
    """Where windows begin among ``turns``: the ``first`` new turn, and ``low``, the tokens before the first repeated one."""
    fixed = F.col("fixed")

    def step(state: Column, t: Column) -> Column:
        # With the system turn alone there is nothing to gain from another window.
        fits = (t["before"] + t["tokens"] + fixed - F.get(state["cuts"], F.size(state["cuts"]) - 1)["low"] <= budget) | ((t["n"] == 2) & (fixed > 0))
        least = F.greatest(state["previous"] - history, t["before"] + t["tokens"] + fixed - budget)
        earlier = F.filter("turns", lambda e: (e["n"] < t["n"]) & ~e["system"] & (e["before"] >= least))
        low = F.when(state["previous"].isNull(), t["before"]).otherwise(F.coalesce(F.get(earlier, F.lit(0))["before"], t["before"]))
        opened = F.concat(state["cuts"], F.array(F.struct(t["n"].alias("first"), low.alias("low"))))
        stays = ~t["fresh"] | ((F.size(state["cuts"]) > 0) & fits)
        return F.struct(F.when(t["system"], state["previous"]).otherwise(t["before"]).alias("previous"),
                        F.when(stays, state["cuts"]).otherwise(opened).alias("cuts"))
    none = F.struct(F.lit(None).cast("long").alias("previous"), F.array().cast("array<struct<first:long,low:long>>").alias("cuts"))
    return F.aggregate("turns", none, step, lambda s: s["cuts"])


def _loss() -> Column:
    """The places of the new assistant texts in a window's text."""
    def step(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + t["head"]).alias("start"), t["length"].alias("length"))
        mine = t["answer"] & (t["n"] >= F.col("window"))
        return F.struct((state["at"] + t["head"] + t["length"] + len(END)).alias("at"),
                        F.when(mine, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))
    return F.aggregate("turns", none, step, lambda s: s["spans"])


def read_back(windows: DataFrame) -> DataFrame:
    """What windows say, by conversation: its turns, and all text under the loss mask.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text``, each turn
    once), ``loss_text`` and ``formatted_chars`` (of all windows).
    """
    fresh = F.expr("substring(text, cast(fresh_start as int) + 1)")
    turn = lambda part: F.struct(
        unescape(F.replace(F.substring_index(F.substring(part, 3, 1 << 30), "|>", 1), F.lit("&bar;"), F.lit("|"))).alias("role"),
        unescape(F.substring(part, F.instr(part, "|>") + 2, F.lit(1 << 30))).alias("text"))
    parts = F.filter(F.split(fresh, r"<\|end\|>"), lambda p: p != "")
    under = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"),
                          F.array_join(under, "").alias("loss_text"), F.length("text").alias("chars"))
    whole = F.sort_array(F.collect_list(F.struct("window", "turns", "loss_text")))
    return (read.groupBy("conv_id").agg(whole.alias("w"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.loss_text", "").alias("loss_text"), "formatted_chars"))
