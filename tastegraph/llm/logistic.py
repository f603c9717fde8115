"""Small logistic models, fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, curb: np.ndarray | None = None) -> np.ndarray:
    """Weights, with the intercept last, by Newton's method.

    Half of ``w @ curb @ w``, for weights ``w`` without the intercept, is added
    to the loss.  With a single class, or no rows, all weights but the intercept
    are 0.
    """
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float64)
    w = np.zeros(x.shape[1])
    share = (y.sum() + 0.5) / (len(y) + 1)
    w[-1] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return w
    fixed = ridge * np.eye(len(w))
    fixed[-1, -1] = 1e-6
    if curb is not None:
        fixed[:-1, :-1] += curb
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + fixed @ w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + fixed, gradient)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return w


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as ``doc_id`` and ``label``, picked by a hash of the id."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return (known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"]))


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0))))
