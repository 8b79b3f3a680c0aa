"""A classifier of text quality: naive Bayes features in a support vector machine.

A text is the set of its byte n-grams and of its word-shape n-grams (letter case,
symbols, repetition).  Every indicator is scaled by the log ratio of its smoothed
frequencies in good and bad texts; a linear hinge-loss model on the scaled
indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.llm.grams import gram_rows, packed_rows, unpack
from webtide.llm.languages import held_out
from webtide.session import ship_package


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float  # of the logistic curve from margins to scores
    offset: float


def log_count_ratios(rows: np.ndarray, good: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """Log ratio of each indicator's share in good and in bad rows."""
    p = smooth + rows[good].sum(axis=0, dtype=np.float64)
    q = smooth + rows[~good].sum(axis=0, dtype=np.float64)
    return np.log((p / p.sum()) / (q / q.sum()))


def dual_coordinate_descent(
    columns: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, width: int, cost: float = 1.0, rounds: int = 200, tol: float = 1e-3
) -> np.ndarray:
    """Weights of the linear support vector machine with hinge loss.

    One dual variable per row is solved for at a time while the weights are kept
    up to date; it ends when no variable's projected gradient exceeds ``tol``.
    """
    weights, alpha = np.zeros(width), np.zeros(len(sign))
    squares = np.array([v @ v for v in values])
    order = np.random.default_rng(5)
    for _ in range(rounds):
        worst = 0.0
        for i in order.permutation(len(sign)):
            c, v = columns[i], values[i]
            gradient = sign[i] * (weights[c] @ v) - 1
            projected = min(gradient, 0) if alpha[i] == 0 else max(gradient, 0) if alpha[i] == cost else gradient
            worst = max(worst, abs(projected))
            if projected and squares[i]:
                new = min(max(alpha[i] - gradient / squares[i], 0), cost)
                weights[c] += (new - alpha[i]) * sign[i] * v
                alpha[i] = new
        if worst < tol:
            break
    return weights


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities (Newton steps)."""
    x, target = np.stack([margins, np.ones(len(margins))], axis=1), np.where(good, 0.98, 0.02)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
        theta = theta - step
        if abs(step).max() < 1e-8:
            break
    return float(theta[0]), float(theta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each quality.

    The sample is taken by a hash of doc_id.  Held-out ids and null labels are
    not used; a doc_id with both labels counts for neither.  A fifth of the
    sample sets the curve from margins to scores.  Without both classes every
    score is 0.5.
    """
    ship_package(docs.sparkSession)
    usable = (
        labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most").drop("_most")
    )
    draw = F.xxhash64("doc_id", F.lit("quality sample"))
    chosen = [usable.where(F.col("quality") == q).orderBy(draw, "doc_id").limit(per_class) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").limit(4 * per_class)

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("quality"), packed_rows(b.column("text"), shapes=True)], ["doc_id", "quality", "grams"])

    rows = sample.select("doc_id", F.col("quality").cast("long").alias("quality"), "text").mapInArrow(run, "doc_id long, quality long, grams binary").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.grams)))
    good = np.array([r.quality == 1 for r in rows], bool)
    if len(rows) == 0 or good.all() or not good.any():
        return QualityModel(np.zeros(0, np.float32), 0.0, 0.0, 0.0)
    bits = unpack([bytes(r.grams) for r in rows])
    fitted = np.arange(len(rows)) % 5 != 4
    if good[fitted].all() or not good[fitted].any() or good[~fitted].all() or not good[~fitted].any():
        fitted[:] = True
    ratios = log_count_ratios(bits[fitted], good[fitted])
    width = len(ratios)
    columns, values = [], []
    for row in bits:
        c = np.flatnonzero(row)
        v = np.append(ratios[c], 1.0)  # the last value is the bias
        columns.append(np.append(c, width))
        values.append(v / np.sqrt(v @ v))
    chosen_rows = np.flatnonzero(fitted)
    weights = dual_coordinate_descent([columns[i] for i in chosen_rows], [values[i] for i in chosen_rows], np.where(good[fitted], 1.0, -1.0), width + 1)
    rest = np.flatnonzero(~fitted) if not fitted.all() else chosen_rows
    margins = np.array([weights[columns[i]] @ values[i] for i in rest])
    slope, offset = _logistic(margins, good[rest])
    return QualityModel(np.stack([weights[:-1] * ratios, ratios**2], axis=1).astype(np.float32), float(weights[-1]), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """score (0 to 1, higher: more likely good) of every text, one row per row of ``docs``, with doc_id.

    Only ``text`` is looked at; a null text scores as an empty one.
    """
    ship_package(docs.sparkSession)
    weights, bias, slope, offset = model

    def run(batches):
        for b in batches:
            scores = [np.zeros(0)]
            for table in gram_rows(b.column("text"), shapes=True) if len(weights) else ():
                out = table.astype(np.float32) @ weights
                margin = (out[:, 0] + bias) / np.sqrt(out[:, 1] + 1)
                scores.append(1 / (1 + np.exp(-np.clip(slope * margin.astype(float) + offset, -30, 30))))
            scores = np.concatenate(scores) if len(weights) else np.full(len(b), 0.5)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
