"""What the learned operators share: which documents train, and a bounded sample of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo `parts`: splits documents into fixed folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % parts


def training_sample(examples: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most about `per_label` rows of each value of `label`, chosen by a hash of doc_id.

    The share kept follows from one count per label, so no rows are gathered or sorted.
    """
    counts = examples.groupBy(label).agg(F.count("*").alias("n_label"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    return examples.join(counts, label).where(place * F.col("n_label") < per_label).drop("n_label")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-6))
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curvature, x.T @ (y - p) - ridge @ weights)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
