"""Text quality: a linear model over n-grams of word forms (Naive Bayes support vectors).

What tells prose from junk in any language is the form of its words and how
they follow each other, not the words themselves. Each word becomes its form
(capitals, small letters, digits and signs), and each n-gram of forms that makes
up a good part of a text is an indicator. Indicators are scaled by the log ratio
of their frequency in good and in poor texts; dual coordinate descent then fits
a linear model with hinge loss to them.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import label_sample

#: Labelled documents the model is fitted on at most.
SAMPLE_DOCS = 10_000
#: Shares of a text's words from which an n-gram counts as an indicator of that level.
LEVELS = (0.02, 0.1, 0.3, 0.6)
#: Characters from which an n-gram goes by its digest.
LONG_NAME = 100
#: Penalty of a margin error, and passes over the sample.
COST, PASSES = 1.0, 30

_SMALL = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_DIGITS = re.compile(r"\d+")


def indicators(text: str | None) -> list[str]:
    """N-grams of word forms that a text holds, each with the highest level it reaches and those below.

    `=` stands for a word that repeats the one before. A text without words has none.
    """
    words = (text or "").split()
    if not words:
        return []
    forms = _DIGITS.sub("9", _CAPITALS.sub("X", _SMALL.sub("x", " ".join(words)))).split(" ")
    counts = Counter(forms)
    counts.update(zip(forms, forms[1:], strict=False))
    counts["="] = sum(map(operator.eq, words, words[1:]))
    out = []
    for gram, n in counts.most_common():
        if n < max(2, LEVELS[0] * len(words)):
            break
        name = " ".join(gram) if isinstance(gram, tuple) else gram
        if len(name) > LONG_NAME:  # as forms of whole encoded files are
            name = hashlib.sha256(name.encode("utf-8", "replace")).hexdigest()
        out += [f"{name}\t{k}" for k, level in enumerate(LEVELS) if n >= level * len(words)]
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weight of each indicator, a bias, and the logistic curve over the margin."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def score(self, text: str | None) -> float:
        margin = self.bias + sum(self.weights.get(i, 0.0) for i in indicators(text))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, n: int) -> np.ndarray:
    """Log ratio of how frequent each indicator is in good and in poor texts, with one made-up text each."""
    counts = np.ones((2, n))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    rates = counts / counts.sum(axis=1, keepdims=True)
    return np.log(rates[1] / rates[0])


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a linear model with hinge loss; the last one belongs to a constant.

    Each step solves the dual problem for one text exactly and moves the
    weights by as much. The rarer class counts for more, so that both weigh alike.
    """
    weights, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    cost = np.where(good, COST / (2 * share[0]), COST / (2 * share[1]))
    length = np.array([(scale[r] ** 2).sum() + 1 for r in rows])
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            row, sign = rows[i], 1.0 if good[i] else -1.0
            margin = sign * ((weights[row] * scale[row]).sum() + weights[-1])
            new = min(max(dual[i] + (1 - margin) / length[i], 0.0), cost[i])
            if (step := (new - dual[i]) * sign) != 0:
                weights[row] += step * scale[row]
                weights[-1] += step
                dual[i] = new
    return weights


def fit(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the model on at most `sample_docs` labelled documents.

    With labels of one class only, or none, every text gets the share of good labels (0.5 for none).
    """
    sample = documents.select("doc_id", "text").join(F.broadcast(label_sample(labels, "quality", sample_docs)), "doc_id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "found": [indicators(t) for t in rows["text"]]})

    found = sample.select("label", "text").mapInPandas(read, "label int, found array<string>").collect()
    good = np.array([r["label"] == 1 for r in found], dtype=bool)
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(offset=float(np.log(share / (1 - share))))
    names = sorted({i for r in found for i in r["found"]})
    number = {name: k for k, name in enumerate(names)}
    rows = [np.array([number[i] for i in r["found"]], dtype=np.int64) for r in found]
    scale = log_count_ratios(rows, good, len(names))
    weights = dual_coordinate_descent(rows, scale, good)
    return QualityModel(dict(zip(names, (weights[:-1] * scale).tolist(), strict=True)), float(weights[-1]), 2.0, 0.0)


def quality(model: QualityModel, text: str | Column = "text") -> Column:
    """Score of a whole text from 0 (junk) to 1 (prose); null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64") if len(texts) else texts.astype("float64")

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
