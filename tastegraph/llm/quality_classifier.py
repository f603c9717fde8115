"""Document quality from the text and from its site, by hierarchical empirical Bayes.

A logistic model judges each text alone.  The mean judgement of a site's
documents, and of each section of the site, then shifts the verdict.  Sections
with few documents are drawn towards their site, and small sites towards the
whole corpus; how strongly is estimated from the spread between sites.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.logistic import fit_logistic, labelled_sample, probability
from tastegraph.session import stored, work_dir


def text_features(text: Column) -> list[Column]:
    """Simple shares and sizes of a text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    length = F.length(text) + 1
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    lines = F.split(text, "\n")
    words = F.split(text, " ")
    return [share(r"[#*$%&|<>]"), share(r"[|]"), share(r"[!]"), share(r"[A-ZÀ-Þ]"), share("[0-9]"),
            1 - F.size(F.array_distinct(lines)) / F.size(lines), 1 - F.size(F.array_distinct(words)) / F.size(words),
            F.log(length.cast("double")) / 10]


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: int = 10_000) -> list[float]:
    """Weights of :func:`text_features`, the intercept last, from at most ``train_rows`` labels ``quality``."""
    sample = labelled_sample(labels, "quality", train_rows)
    # The sample has a fixed bound, so it may travel to all executors.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array(*text_features(F.col("text"))).alias("x"))
            .join(F.broadcast(sample), "doc_id").select("x", "label").collect())
    if not rows:
        return [0.0] * (len(text_features(F.lit(""))) + 1)
    return fit_logistic(np.array([r.x for r in rows]), np.array([r.label for r in rows]), ridge=0.01).tolist()


def _prior_weight(groups: DataFrame) -> float:
    """How many documents the prior of a group weighs as much as, 1 to 1000.

    That is how far the spread within groups, of ``n`` judgements with the sum
    ``s`` and the sum of squares ``q``, outweighs that between them.
    """
    mean = F.col("s") / F.col("n")
    within, between, mean_n = groups.agg(F.avg(F.col("q") / F.col("n") - mean * mean), F.var_pop(mean), 1 / F.avg(1 / F.col("n"))).first()
    spread = max((between or 0) - (within or 0) / (mean_n or 1), 1e-6)
    return min(max((within or 0) / spread, 1.0), 1000.0)


def score_quality(docs: DataFrame, weights: list[float], site: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with ``text_score``, ``site_score`` and ``quality_score``, all 0 to 1.

    ``site`` and ``section`` name the columns that say where a document comes
    from; nulls form a group of their own.  The site score rests on all other
    documents of its section, drawn towards those of its site, and these towards
    the corpus; a document has no say in its own.  The table of sections is
    written first, so it is only sent to all executors if it is small.

    A null text counts as empty.  Repeated rows are judged each, and count as
    often for their site.  Earlier scores in ``docs`` are replaced.
    """
    docs = docs.drop("text_score", "site_score", "quality_score")
    x = text_features(F.col("text"))
    logit = sum((w * c for w, c in zip(weights, x)), F.lit(weights[-1]))
    judged = docs.select(F.col(site).alias("site"), F.col(section).alias("section"), probability(logit).alias("p"))
    sections = stored(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")))
    sites = stored(sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "s", "q")]))
    total = sites.agg(F.sum("s") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else total
    site_weight, section_weight = _prior_weight(sites), _prior_weight(sections)
    path = work_dir(docs.sparkSession, "site-quality")
    (sections.select("site", "section", "n", "s").join(sites.select(F.col("site").alias("of"), F.struct("n", "s").alias("whole")), F.col("site").eqNullSafe(F.col("of")))
     .select(F.struct("site", "section", "n", "s", "whole").alias("_place")).write.parquet(path))
    joined = docs.join(docs.sparkSession.read.parquet(path),
                       docs[site].eqNullSafe(F.col("_place.site")) & docs[section].eqNullSafe(F.col("_place.section")), "left")
    others = lambda group, prior, weight: (group["s"] - F.col("text_score") + weight * prior) / (group["n"] - 1 + weight)
    place = F.col("_place")
    log_odds = lambda p: F.log((p + 1e-3) / (1 - p + 1e-3))
    return (joined.select(*[docs[c] for c in docs.columns], "_place", probability(logit).alias("text_score"))
            .withColumn("site_score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), others(place, others(place["whole"], overall, site_weight), section_weight))))
            .withColumn("quality_score", probability(log_odds(F.col("site_score")) - log_odds(F.lit(overall))
                                                     + F.log(F.col("text_score") / (1 - F.col("text_score")))))
            .drop("_place"))
