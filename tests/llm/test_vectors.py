"""Vector joins and searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.epsilon_join import near_vectors
from salesmart.llm.topk import exact_top_k


def _vectors(seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    near = [c + 0.25 * rng.normal(size=16) for c in centres for _ in range(40)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return [*odd, *[v.tolist() for v in near], *[near[3].tolist()] * 30, (2 * near[3]).tolist(), *rng.normal(size=(300, 16)).tolist()]


def test_links_and_components_match_brute_force(spark):
    vectors = _vectors()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows, interval=100).collect()}
    unit = np.zeros((len(vectors), 16))
    unit[5:] = np.array(vectors[5:])
    unit[5:] /= np.linalg.norm(unit[5:], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in range(50):
        label = np.minimum(label, np.where(near, label, len(label)).min(1))
    assert found == {i: (int(near[i].sum()), int(label[i])) for i in range(len(vectors))}
    assert near_vectors(rows.limit(0)).count() == 0
    assert {r["n_links"] for r in near_vectors(rows.limit(4)).collect()} == {0}


def test_very_long_and_very_short_vectors_keep_their_links(spark):
    vectors = [[scale, 2 * scale] for scale in (1e-310, 1e-200, 1.0, 1e200, 8e307)] + [[2.0, -1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()}
    assert found == {**{i: (4, 0) for i in range(5)}, 5: (0, 5)}


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.integers(-3, 4, size=rng.integers(0, 9)).tolist() for _ in range(400)] + [None, [1, None]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = {}
    for r in exact_top_k(rows, F.col("vec_id") % 20 == 0, k=7, block=9).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    full = np.array([v + [0] * (8 - len(v)) for v in vectors[:400]])
    for q in range(0, 400, 20):
        scores = full @ full[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert sorted(found.pop(q)) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert not found
    assert exact_top_k(rows.limit(0), F.lit(True)).count() == 0
    assert exact_top_k(rows.where("vec_id < 3"), F.lit(True)).count() == 6
