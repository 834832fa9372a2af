"""Whitening against the eigenvectors of the covariance, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlens.llm import whitening


def table_of(spark, vectors, ids=None):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(3)


def test_components_are_those_of_the_covariance(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6)) * [9, 5, 3, 1, 1, 0.5]).round(3)
    table = table_of(spark, [*vectors, *vectors[:200], vectors[0], None, [1, None, 2, 3, 4, 5], [np.nan] * 6, [np.inf] * 6, [], [1, 2]])
    rows = whitening.fixed_point(table)
    model = whitening.fit(rows, components=4)

    x = np.floor(vectors.astype("float32").astype(float) * 64) + 1_000_000
    x = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(x) and model.sums.tolist() == x.sum(axis=0).astype(int).tolist()
    assert model.variances == pytest.approx(values[::-1][:4], rel=1e-9)
    assert model.total == pytest.approx(values.sum(), rel=1e-9)
    assert np.abs((model.components * directions[:, ::-1][:, :4]).sum(axis=0)) == pytest.approx(1, abs=1e-12)
    assert model.identity_error < 1e-9

    found = whitening.whitened(rows, model).select("vec_id", "whitened").collect()
    assert len(found) == 601
    white = np.array([r.whitened for r in found if r.vec_id < 400])
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=0.05)


@pytest.mark.parametrize(("vectors", "kept"), [([], 0), ([[1, 2]], 0), ([[1, 2], [1, 2]], 0), ([[1, 2], [2, 4], [3, 6]], 1), ([[0, 1], [5, 1]], 1)])
def test_few_directions(spark, vectors, kept):
    rows = whitening.fixed_point(table_of(spark, vectors))
    model = whitening.fit(rows)
    assert len(model.variances) == kept and model.identity_error < 1e-9
    assert whitening.whitened(rows, model).filter(F.size("whitened") == kept).count() == len(vectors)


def test_nearly_dependent_directions(spark):
    draw = np.random.default_rng(6)
    first = draw.standard_normal(3_000) * 10_000
    rows = whitening.fixed_point(table_of(spark, np.stack([first, first + draw.standard_normal(3_000) * 0.05], axis=1)))
    model = whitening.fit(rows)
    assert len(model.variances) == 2 and model.identity_error < 1e-4
