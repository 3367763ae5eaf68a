"""Whitening against numpy's own solvers, and rows that cannot take part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import whitening


def _table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    plain = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("inf")]]
    table = _table(spark, plain + plain[:50] + odd).repartition(20)
    rows = whitening.whole_vectors(table.withColumn("pos", F.lit(1)), scale=256)
    distinct = rows.select("whole").distinct().repartition(20)
    model = whitening.fit(distinct, components=4)
    x = np.unique(np.floor(256 * np.array(plain)), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (model.count, model.sums) == (len(x), x.sum(axis=0).astype(int).tolist())
    assert model.shares == pytest.approx(values[::-1][:4] / values.sum())
    assert whitening.identity_error(distinct, model) < 1e-9
    scored = rows.select("vec_id", whitening.whitened("whole", model).alias("y")).collect()
    assert len(scored) == 350
    expected = (np.floor(256 * np.array(plain + plain[:50])) - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["y"] for r in sorted(scored)])
    assert np.abs(got) == pytest.approx(np.abs(expected), abs=1e-9)


def test_directions_without_variance_and_empty_tables(spark):
    flat = whitening.whole_vectors(_table(spark, [[1.0, 2.0], [2.0, 2.0], [2.0, 2.0]]), scale=1)
    distinct = flat.select("whole").distinct()
    model = whitening.fit(distinct, components=4)
    assert sorted(r["y"][0] for r in flat.select(whitening.whitened("whole", model).alias("y")).collect()) in ([-1, 1, 1], [-1, -1, 1])
    assert all(r["y"][1] is None for r in flat.select(whitening.whitened("whole", model).alias("y")).collect())
    empty = whitening.whole_vectors(_table(spark, [[1.0]]).limit(0), scale=1)
    nothing = whitening.fit(empty.select("whole"), components=4)
    assert nothing.count == 0 and whitening.identity_error(empty.select("whole"), nothing) is None
    assert empty.select(whitening.whitened("whole", nothing)).count() == 0
