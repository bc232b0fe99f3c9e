"""Logistic regression over sparse features, trained by FTRL-proximal updates.

The training rows are a bounded sample of labelled documents
(``sample_labelled``), so one process can fit the model in seconds; scoring
runs distributed over every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is trained on, at most.
TRAINING_ROWS = 12_000


def sample_labelled(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text as bytes, label) of about ``rows`` labelled documents.

    ``labels`` has doc_id and label; rows with a null in either are ignored.
    The sample goes by the hash of doc_id, so reruns train on the same rows,
    and it is all labelled rows where there are no more than ``rows``.  Its
    ids are few enough to broadcast whatever the size of ``labels``.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * rows / total))
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(
    rows: list[np.ndarray],
    targets: np.ndarray,
    size: int,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 1.0,
    passes: int = 3,
) -> np.ndarray:
    """Weights of ``size`` features; feature 0 is the bias, present in every row.

    ``rows`` lists the distinct features present in each row, ``targets`` the
    label or its probability.  Per-coordinate learning rates follow the
    gradients seen so far; L1 keeps features without clear evidence at zero.
    """
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        zi = z[i]
        shrunk = np.where(i == 0, zi, np.sign(zi) * np.maximum(np.abs(zi) - l1, 0))
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2 * (i != 0))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            i = np.append(rows[k], 0)
            w = weights(i)
            g = sigmoid(w.sum()) - targets[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(size))
