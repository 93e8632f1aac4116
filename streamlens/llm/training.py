"""Bounded training samples of labelled documents, and small linear models for the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns id, text and those of `labels` for at most `rows` documents, picked by a hash of their id.

    The picked labels are few enough to broadcast, so texts are filtered where they are read.
    """
    named = labels.withColumnRenamed(id_column, "id").where("id is not null").dropDuplicates(["id"])
    picked = named.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def fit_logistic(features: np.ndarray, truth: np.ndarray, penalty: float = 1e-5, steps: int = 30) -> np.ndarray:
    """Weights and intercept (last) of a logistic regression, by Newton's method with a ridge penalty."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    ridge = np.full(len(weights), penalty * max(1, len(rows)))
    ridge[-1] = 1e-6
    for _ in range(steps):
        chance = sigmoid(rows @ weights)
        slope = rows.T @ (chance - truth) + ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
