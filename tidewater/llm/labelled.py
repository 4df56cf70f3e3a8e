"""Bounded samples of labelled texts and one-feature calibration, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """``crc32`` of the document id as text, modulo ``divisor``; null ids have none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> dict[int, list[str]]:
    """At most ``per_class`` whole texts of each class, the same ones on every run.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows with nulls are left out. The
    bound holds for what a classifier is fitted on, never for what it is applied to.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").distinct()
    draw = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (known.where("label = 0").orderBy(*draw).limit(per_class)
              .union(known.where("label = 1").orderBy(*draw).limit(per_class)))
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in rows.orderBy(*draw).collect():
        texts[row.label].append(row.text)
    return texts


def fit_logistic(feature: np.ndarray, label: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one feature, by damped Newton steps.

    Both classes weigh the same, however few texts one of them has. Without both classes the slope is 0, so every score is the share of label 1 (a half without rows).
    """
    if len(np.unique(label)) < 2:
        share = (label.sum() + 0.5) / (len(label) + 1)
        return 0.0, float(np.log(share / (1 - share)))
    centre, spread = float(np.median(feature)), float(np.std(feature)) or 1.0
    x = np.stack([(feature - centre) / spread, np.ones(len(feature))], axis=1)
    beta, weight = np.zeros(2), np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (label - p)) - ridge * beta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)


def logistic(feature: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * feature + intercept, -40, 40)))
