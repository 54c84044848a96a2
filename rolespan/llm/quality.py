"""A quality classifier: naive Bayes scaling of n-grams, then a linear support vector machine.

A text is the set of its byte 4-grams, hashed, and of the shares of words that repeat the word
before. Each feature is scaled by the log ratio of its smoothed counts in good and bad texts.
A linear model with hinge loss is then fitted by dual coordinate descent, and its margins are
turned into probabilities on labelled texts that were kept out of the fit.

The model is fitted on at most ``max_texts`` labelled texts, picked by a hash of their ids;
scoring covers every text as a whole.

Edge cases: null and empty texts have no features and get the model's constant score. Labels
that are null or have no document are ignored. If only one class is labelled, every text gets
that class's smoothed share. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import texts

FEATURES = 1 << 18
# The last features of the range stand for the share of repeated words, in sixteenths.
REPEAT_STEPS = 17
MAX_TEXTS = 6000
THRESHOLD = 0.3
COST = 1.0
EPOCHS = 12


def features(text: str) -> np.ndarray:
    """Sorted feature numbers of a text."""
    raw = text.encode()
    if not raw.strip():
        return np.empty(0, np.uint32)
    padded = np.frombuffer(b"\n" + raw + b"\n\n\n", np.uint8)
    grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    hashed = (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)
    hashed = np.unique((hashed % np.uint64(FEATURES - REPEAT_STEPS)).astype(np.uint32))
    words = raw.split()
    repeats = sum(map(bytes.__eq__, words, words[1:])) * (REPEAT_STEPS - 1) // max(1, len(words) - 1)
    return np.append(hashed, np.uint32(FEATURES - REPEAT_STEPS + repeats))


def scales(found: np.ndarray) -> np.ndarray:
    """Value of each feature of a text: its 4-grams have length 1 together, its repeat share alone."""
    values = np.full(len(found), 1 / math.sqrt(max(1, len(found) - 1)))
    values[-1:] = 1.0
    return values


@dataclass(frozen=True)
class Model:
    """Weights per feature and the calibration of the margin; ``weights`` includes the scaling."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        if not len(found):
            return self.bias
        grams = self.weights[found]
        return float(grams[:-1].sum() / math.sqrt(max(1, len(grams) - 1)) + grams[-1]) + self.bias

    def score(self, text: str) -> float:
        """Probability of a good text, from 0 to 1."""
        z = self.slope * self.margin(features(text)) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float = COST, epochs: int = EPOCHS
) -> tuple[np.ndarray, float]:
    """Weights on the scaled features, and the bias, of a hinge-loss model.

    Both classes weigh the same in total, however unequal their numbers.
    """
    values = [ratios[r] * scales(r) for r in rows]
    squares = [float(v @ v) + 1.0 for v in values]
    signs = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost / max(1, good.sum()), cost / max(1, (~good).sum())) * len(rows) / 2
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            step = min(max(alpha[i] - slack / squares[i], 0.0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (target - p) - 1e-3 * fit
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(fit[0]), float(fit[1])


def fit(bodies: list[str], good: np.ndarray) -> Model:
    rows = [features(t) for t in bodies]
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES, np.float32), 0.0, 0.0, math.log(share / (1 - share)))
    aside = np.arange(len(rows)) % 4 == 0
    if len({*good[aside]}) < 2 or len({*good[~aside]}) < 2:
        aside = np.zeros(len(rows), bool)
    used = [r for r, a in zip(rows, aside) if not a]
    ratios = log_count_ratios(used, good[~aside])
    weights, bias = dual_coordinate_descent(used, ratios, good[~aside])
    model = Model((weights * ratios).astype(np.float32), bias, 1.0, 0.0)
    judged = aside if aside.any() else ~aside
    margins = np.array([model.margin(r) for r, a in zip(rows, judged) if a])
    return Model(model.weights, bias, *calibrate(margins, good[judged]))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = MAX_TEXTS
) -> Model:
    """Fits the model on labelled texts; ``labels`` has (id, good), good being 0 or 1."""
    picked = (
        labels.toDF("labelled_id", "good")
        .where("labelled_id is not null and good is not null")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "good")
        .limit(max_texts)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
        .join(F.broadcast(picked), F.col("id") == F.col("labelled_id"))
        .select("id", "body", F.col("good").cast("int").alias("good"))
        .toArrow()  # at most max_texts rows
        .sort_by([("id", "ascending"), ("body", "ascending"), ("good", "ascending")])
    )
    return fit(rows["body"].to_pylist(), rows["good"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, score)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bodies in texts(batches):
            yield pa.RecordBatch.from_pydict({id_col: keys, "score": [shared.value.score(t) for t in bodies]})

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    return docs.select(id_col, text_col).mapInArrow(score, schema)


def drop_rejected(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score of at least ``threshold``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.score(t or "") >= threshold for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
