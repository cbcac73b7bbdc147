"""Toxicity scores from logistic regression trained by FTRL-proximal over hashed word features.

A text's features are its words, word pairs and pairs with one word between (skip-grams), hashed into a
fixed number of weights. Each weight learns at its own rate, and the L1 penalty leaves most of them at
exactly zero, so the model is small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.sampling import bounded_sample
from rowferry.llm.texts import blocks, bound_batches, hashed_words, mix

BITS = 22  # 2 ** BITS weights
# Words are letters, digits and everything outside ASCII.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


@dataclass
class ToxicityModel:
    """The features whose weight is not zero, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts (repeats kept) and the text that each belongs to."""
    words, sizes = hashed_words([text.lower() for text in texts], WORD_BYTES)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    found, owners = [words], [text_of]
    for gap, salt in ((1, 0xA5A5A5A5), (2, 0x5A5A5A5A5A)):
        same = text_of[:-gap] == text_of[gap:]
        found.append(mix(words[:-gap][same] * np.uint64(3) + words[gap:][same] + np.uint64(salt)))
        owners.append(text_of[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def train(texts: list[str], labels: np.ndarray, epochs: int = 6, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 4.0, l2: float = 0.1, least_texts: int = 4, seed: int = 7) -> ToxicityModel:
    """FTRL-proximal over the texts in a shuffled order, one text a step.

    Features found in fewer than ``least_texts`` texts tell nothing about other texts and get no weight.
    """
    sets = []
    for block in blocks(texts):
        features, owners = features_of(block)
        pairs = np.unique((owners << BITS) | features)
        sets += np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, len(block))))
    support = np.bincount(np.concatenate(sets), minlength=1 << BITS)
    sets = [features[support[features] >= least_texts] for features in sets]
    z, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last is the intercept

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    sets = [np.append(features, 1 << BITS) for features in sets]
    for _ in range(epochs):
        for k in random.permutation(len(sets)):
            w = weights(sets[k])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            old = squares[sets[k]]
            z[sets[k]] += gradient - (np.sqrt(old + gradient ** 2) - np.sqrt(old)) / alpha * w
            squares[sets[k]] = old + gradient ** 2
    every = weights(slice(None))
    used = np.flatnonzero(every[:-1])
    return ToxicityModel(used, every[used], float(every[-1]))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", samples: int = 4000) -> ToxicityModel:
    """Train on at most ``samples`` distinct texts of each label (0 or 1), in one task on an executor.

    Only the non-zero weights pass through the driver. If no row has a text and a label, every text will score 0.
    """
    bound_batches(labelled.sparkSession)
    rows = bounded_sample(labelled.select(text, toxic), toxic, text, samples)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([toxic, text], kind="stable")
        model = train(rows[text].tolist(), rows[toxic].to_numpy(float))
        return pd.DataFrame({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.intercept)})

    found = rows.groupBy().applyInPandas(fit, "feature long, weight double").toPandas().sort_values("feature")
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    return ToxicityModel(found.feature.to_numpy()[1:], found.weight.to_numpy()[1:], float(found.weight.iloc[0]))


def scorer(model: ToxicityModel) -> Callable[[list[str]], np.ndarray]:
    weights = np.zeros(1 << BITS)
    weights[model.features] = model.weights

    def score(texts: list[str]) -> np.ndarray:
        features, owners = features_of(texts)
        used = weights[features] != 0
        pairs = np.unique((owners[used] << BITS) | features[used])  # a feature counts once in a text
        sums = np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500)))

    return score


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability, from 0 to 1, that a text is toxic. Null and empty texts get the intercept's."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    score: list[Callable[[list[str]], np.ndarray]] = []

    def probability(texts: pd.Series) -> pd.Series:
        if not score:
            score.append(scorer(shared.value))
        return pd.Series(np.concatenate([score[0](block) for block in blocks(texts)]) if len(texts) else [], dtype=float)

    return F.pandas_udf(probability, "double")(text)
