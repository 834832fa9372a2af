"""Whitening of vectors by shifted CholeskyQR.

The distinct vectors, centred, are the rows of a tall matrix. Each pass over
them sums a small Gram matrix in all tasks; its Cholesky factor makes the rows
more orthogonal in the next pass, and the factors multiplied give the R of a QR
decomposition. A shift keeps the first factor stable however the vectors lie. The
singular values and vectors of R are those of the tall matrix, whose covariance
is never formed from large numbers.

Vectors are held as whole numbers (fixed point), so that sums and means are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.corpus import saved

#: Gram passes at most; three do unless the vectors lie in fewer dimensions than they have.
PASSES = 5
#: Variances below this share of the largest count as zero: their directions have no scale.
LEAST_SHARE = 1e-12


def fixed_point(vectors: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x): vectors as whole numbers, `steps` to a unit, moved by `offset`.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out, and so are those of another length than most have.
    """
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = vectors.filter((F.size("embedding") > 0) & ~odd)
    most = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.filter(F.size("embedding") == (most.n if most else 0))
    return whole.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + offset).alias("x"))


@dataclass(frozen=True)
class Whitening:
    """Mean (as sums over n vectors), components as columns, and variances, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    #: Largest distance of an entry of the whitened vectors' covariance from the identity, measured after the fit.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; exact up to the division."""
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors along the components, in units of their standard deviation."""
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum, over blocks of the vectors in column x, of an array whose size depends on their length alone."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(np.stack(batch["x"].to_numpy()))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("x").mapInPandas(read, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("cell").collect()])


def fit(rows: DataFrame, components: int = 16) -> Whitening:
    """Fit to the distinct vectors in column x (array of long), read several times.

    At most `components` are found, fewer where the vectors vary in fewer
    directions, and none without vectors.
    """
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    sums = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(sums[-1]), sums[:-1]
    size = len(sums)
    plain = Whitening(n, sums, np.eye(size), np.ones(size), 1.0)

    upper, identity = np.eye(size), np.eye(size)
    for k in range(PASSES):
        product = _summed(distinct, partial(_gram, plain, upper), "double").reshape(size, size)
        if np.abs(product - identity).max() < 1e-10 or k == PASSES - 1:
            break
        upper = _factor(product, n, shifted=k == 0) @ upper
    # What is left between the product and the identity goes into R as well.
    values, vectors = np.linalg.eigh(product)
    _, singular, right = np.linalg.svd(vectors * np.sqrt(np.maximum(values, 0)) @ vectors.T @ upper)
    variances = singular**2 / n
    kept = np.flatnonzero(variances > LEAST_SHARE * variances[0])[:components]
    found = right[kept].T
    # Of the two signs, the one that makes the largest entry positive.
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(kept))])
    model = Whitening(n, sums, found, variances[kept], float(variances.sum()))
    if not len(kept):
        return model
    covariance = _summed(distinct, lambda x: (w := model.apply(x)).T @ w, "double").reshape(len(kept), -1) / n
    return replace(model, identity_error=float(np.abs(covariance - np.eye(len(kept))).max()))


def _gram(plain: Whitening, upper: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Gram matrix of centred vectors after a triangular solve."""
    q = np.linalg.solve(upper.T, plain.centred(x).T)
    return q @ q.T


def _factor(product: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix of n rows, shifted if asked or where it has none otherwise."""
    if not shifted:
        try:
            return np.linalg.cholesky(product).T
        except np.linalg.LinAlgError:
            pass
    size, norm = len(product), np.linalg.norm(product, 2) or 1.0
    shift = 11 * size * (n + size + 1) * np.finfo(float).eps * norm
    return np.linalg.cholesky(product + shift * np.eye(size)).T


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """The rows with each vector's place along the components, as column `whitened`."""

    @F.pandas_udf("array<double>")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(x.to_numpy()))) if len(x) else [], dtype=object)

    return rows.withColumn("whitened", apply("x"))
