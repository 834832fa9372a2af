"""Toxic passages: maximum-scoring segments of token log-odds.

Labelled documents give every word, and every word beginning, a log-odds of
toxic against clean text under a Dirichlet prior. A linear scan over the token
scores of a text finds all maximal passages whose scores sum highest. Such
maxima follow an extreme-value law: clean text of m words holds about
m * rate * exp(-score) passages of a given score by chance. The labelled
documents fix the rate, and how the surprise of a text's strongest passage
turns into the probability that the text is toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import label_sample, saved, shingles

#: Labelled documents the model is fitted on at most.
SAMPLE_DOCS = 20_000
#: Likelihood-ratio statistic from which a term tells toxic from clean text, either way (20: five in a million by chance).
MIN_EVIDENCE = 20.0
#: Score of a token that tells nothing: a passage ends after a stretch of these.
NEUTRAL = -0.2
#: Pseudo-tokens that the prior adds to either class, spread as in the whole sample.
PRIOR_TOKENS = 1_000.0
#: Word beginnings that count as terms besides whole words: they catch inflected forms.
STEMS = (6, 5, 4)

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds by term, the rate of chance passages, and the logistic curve over surprise."""

    terms: dict[str, float]
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -20.0

    def token_score(self, word: str) -> float:
        """Log-odds of the longest known form of a word."""
        found = self.terms.get(word + "$")
        if found is None and len(word) >= STEMS[-1]:
            found = next((s for n in STEMS if (s := self.terms.get(word[:n])) is not None), None)
        return NEUTRAL if found is None else found


def terms_of(word: str) -> list[str]:
    """The whole word, marked by a dollar sign, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def passages(scores: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (start, end, score) in one pass.

    `scores` lists the positions of tokens that differ from `neutral`, in
    order. Each passage is kept with the sums to its left and right end; a new
    one is merged with the last earlier one whose left sum is lower, provided
    that its own right sum is higher. Every passage remembers that earlier one,
    so that no search looks at a passage twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum up to end, earlier one
    total, at = 0.0, 0
    for position, score in scores:
        before = total + neutral * (position - at)
        total, at = before + score, position + 1
        if score <= 0:
            continue
        start, end, left, right = position, position + 1, before, total
        k = len(found) - 1
        while k >= 0:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            start, _, left, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((start, end, left, right, k))
    return [(s, e, right - left) for s, e, left, right, _ in found]


def text_passages(model: ToxicityModel, text: str | None) -> tuple[list[str], list[tuple[int, int, float]]]:
    """Words of a text and its passages as word positions."""
    words = _WORD.findall((text or "").lower())
    score = model.token_score
    known: dict[str, float] = {w: s for w in set(words) if (s := score(w)) != NEUTRAL}
    if not known:
        return words, []
    return words, passages([(i, known[w]) for i, w in enumerate(words) if w in known])


def chance(model: ToxicityModel, n_words: int, score: float) -> float:
    """Expected number of passages this strong in clean text of this length."""
    return n_words * model.rate * math.exp(-score)


def surprise(model: ToxicityModel, n_words: int, found: list[tuple[int, int, float]]) -> float:
    """How far the strongest passage lies above chance, as a logarithm; 0 without passages."""
    if not found:
        return 0.0
    return max(0.0, max(p[2] for p in found) - math.log(n_words * model.rate))


def fit(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the model on at most `sample_docs` labelled documents, half of them toxic.

    Copies in the sample count about once: of the documents that share their
    smallest shingle hash and label, one is used. Without toxic or without
    clean documents no term is known, and every text scores about 0.
    """
    parts = [label_sample(labels.filter(F.col("toxic") == k), "toxic", sample_docs // 2) for k in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: int(h[0].view("int64")) if len(h := shingles(t)) else 0)

    distinct = (
        sample.filter(F.length("text") > 0)
        .withColumn("sketch", sketch("text"))
        .dropDuplicates(["label", "sketch"])
        .select("label", "text")
    )
    distinct = saved(distinct, "labelled-texts")  # read three times
    counts = distinct.mapInPandas(_count_terms, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = distinct.mapInPandas(_count_tokens, "label int, tokens long").groupBy("label").sum("tokens").collect()
    tokens = {r[0]: r[1] for r in totals}
    if not tokens.get(0) or not tokens.get(1):
        return ToxicityModel({})
    prior = PRIOR_TOKENS * (F.col("toxic") + F.col("clean")) / (tokens[0] + tokens[1])
    odds = [
        F.log((F.col(c) + prior) / (F.lit(tokens[k] + PRIOR_TOKENS) - F.col(c) - prior))
        for c, k in (("toxic", 1), ("clean", 0))
    ]
    share = tokens[1] / (tokens[0] + tokens[1])
    seen = F.col("toxic") + F.col("clean")
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (seen * s))).otherwise(0.0) for c, s in (("toxic", share), ("clean", 1 - share))]
    scored = counts.filter(2 * (parts[0] + parts[1]) >= MIN_EVIDENCE).select("term", (odds[0] - odds[1]).alias("score")).collect()
    return _calibrated(ToxicityModel({r["term"]: r["score"] for r in scored}), distinct)


def _calibrated(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """The model with its rate and curve, from three numbers for each document of the sample."""

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [text_passages(model, t) for t in rows["text"]]
            best = [max((p[2] for p in passages), default=0.0) for _, passages in found]
            yield pd.DataFrame({"label": rows["label"], "words": [len(w) for w, _ in found], "best": best})

    rows = sample.mapInPandas(strongest, "label int, words long, best double").collect()
    label, words, best = np.array(rows, dtype=float).T
    by_chance = best[(label == 0) & (best > 0)]
    level = by_chance.mean() if len(by_chance) else 0.0
    rate = (len(by_chance) + 0.5) * math.exp(level) / words[label == 0].sum()
    held = best > 0
    x = np.where(held, np.maximum(0, best - np.log(np.maximum(words, 1) * rate)), 0)
    slope, offset = _logistic(x, label)
    return ToxicityModel(model.terms, rate, slope, offset)


def _logistic(x: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    features, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (label - p) - ridge * weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean texts hold each term."""
    for rows in batches:
        counts = {0: Counter(), 1: Counter()}
        for label, text in zip(rows["label"], rows["text"], strict=True):
            counts[label].update({term for word in _WORD.findall(text.lower()) for term in terms_of(word)})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words of each text."""
    for rows in batches:
        yield pd.DataFrame({"label": rows["label"], "tokens": [len(set(_WORD.findall(t.lower()))) for t in rows["text"]]})


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability that a whole text is toxic, with its significant passages.

    Null and empty texts score as clean text without passages does. Returns a
    struct: `score`, and `passages` as an array of (start word, end
    word, score), in text order, of those that clean text of the same length
    would hold less than once in ten texts.
    """

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores, spans = [], []
            for text in texts:
                words, found = text_passages(model, text)
                x = model.offset + model.slope * surprise(model, len(words), found)
                scores.append(1 / (1 + math.exp(-min(max(x, -30), 30))))
                spans.append(
                    [{"start": s, "end": e, "score": x} for s, e, x in found if chance(model, len(words), x) < 0.1]
                )
            yield pd.DataFrame({"score": scores, "passages": spans})

    return judge(F.col(text) if isinstance(text, str) else text)
