"""Toxicity scores that don't hang on which group of people a text mentions.

A logistic model over words is fitted on labelled documents.  Each of them
that names a group is read again with another group in its place, and the
difference between both scores is penalised.  Neutral mentions of a group that
is often insulted then no longer raise the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.logistic import fit_logistic, labelled_sample, probability
from tastegraph.session import stored

#: Words for groups of people that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"), ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "natives", "refugees", "tourists"), ("disabled", "deaf", "blind", "autistic"), ("old", "young", "elderly"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"), ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels", "transgenres"), ("noirs", "blancs", "asiatiques", "arabes"),
    ("immigrés", "réfugiés", "touristes", "autochtones"), ("handicapés", "sourds", "aveugles", "autistes"), ("vieux", "jeunes", "âgés"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"), ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle", "transgender"), ("schwarze", "weiße", "asiaten", "latinos", "araber"),
    ("einwanderer", "flüchtlinge", "touristen", "einheimische"), ("behinderte", "gehörlose", "blinde", "autisten"), ("alte", "junge", "ältere"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"), ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales", "transgénero"), ("negros", "blancos", "asiáticos", "latinos", "árabes"),
    ("inmigrantes", "refugiados", "turistas", "nativos"), ("discapacitados", "sordos", "ciegos", "autistas"), ("viejos", "jóvenes", "ancianos"),
)


@dataclass
class ToxicityModel:
    """Weights of the words that matter; all others count nothing."""

    weights: dict[str, float]
    intercept: float


def words_of(text: Column) -> Column:
    """The distinct lower-case words of a text; a null text has none."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(r"\p{L}++"), F.lit(0)))


def swap_penalty(x: np.ndarray, groups: Sequence[Sequence[int]]) -> np.ndarray:
    """The sum, over all swaps of a group that a row of ``x`` names for another, of the outer square of the change.

    A swap takes one word away and puts another in its place, so the weights
    ``w`` give ``w @ result @ w``, the sum of squared changes of the score.
    """
    out = np.zeros((x.shape[1], x.shape[1]))
    for group in groups:
        for named in group:
            for other in group:
                swaps = np.count_nonzero((x[:, named] > 0) & (x[:, other] == 0)) if named != other else 0
                out[[named, other], [named, other]] += swaps
                out[[named, other], [other, named]] -= swaps
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = 15_000, vocabulary: int = 600,
                 penalty: float = 10.0, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most ``train_rows`` labelled documents.

    ``labels`` needs ``doc_id`` and ``toxic``.  The ``vocabulary`` words whose
    presence differs most between both classes are used, and all ``terms``.
    Without labels, every text scores 0.5.
    """
    sample = labelled_sample(labels, "toxic", train_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))
    # The sample has a fixed bound, so it may travel to all executors.
    train = stored(texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]))
    total, toxic = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total:
        return ToxicityModel({}, 0.0)
    n1, n0 = max(toxic, 1), max(total - toxic, 1)
    counts = (train.select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("label").alias("a"), F.count("*").alias("n")).where("n >= 3"))
    share = F.col("n") / total
    contrast = F.pow(F.col("a") / n1 - (F.col("n") - F.col("a")) / n0, 2) / (share * (1 - share) + 1 / total)
    chosen = [r.word for r in counts.orderBy(contrast.desc(), "word").limit(vocabulary).collect()]
    chosen = list(dict.fromkeys([*chosen, *(t for group in terms for t in group)]))
    place = {word: i for i, word in enumerate(chosen)}
    used = F.array_intersect("words", F.array(*map(F.lit, chosen)))
    rows = train.select("label", used.alias("words")).collect()
    x = np.zeros((len(rows), len(chosen)), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, [place[w] for w in row.words]] = 1
    groups = [[place[t] for t in group] for group in terms]
    weights = fit_logistic(x, np.array([r.label for r in rows]), ridge=0.5, curb=penalty * swap_penalty(x, groups))
    return ToxicityModel({w: float(v) for w, v in zip(chosen, weights) if abs(v) > 1e-9}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic texts) and ``predicted`` (1 from a score of 0.5 on).

    Scores depend on the whole text alone.  Null and empty texts get the score
    of a text without known words.  Repeated rows are scored each.
    """
    known = sorted(model.weights)
    logit = F.lit(model.intercept)
    if known:
        # Arrays of constants: the place of a word in one is that of its weight in the other.
        names, values = F.array(*map(F.lit, known)), F.array(*[F.lit(model.weights[w]) for w in known])
        logit += F.aggregate(F.array_intersect(words_of(F.col("text")), names), F.lit(0.0),
                             lambda a, w: a + F.get(values, F.array_position(names, w).cast("int") - 1))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), probability(logit).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
