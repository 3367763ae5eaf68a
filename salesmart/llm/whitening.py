"""Whitens embeddings: uncorrelated components of equal variance.

The vectors are scaled to whole numbers, so that sums are exact and copies are found
by equality. Every task reduces its centred vectors to a triangular factor by blockwise
QR. The factors are reduced further in groups until a few are left, and the singular
values and vectors of the last one give the whitening directions. The covariance matrix
itself is never formed, which would square the rounding errors.

Vectors that are null or empty, or that hold null or non-finite entries, take no part;
neither do vectors of another length than the most frequent one. Copies count once when
the directions are found. Along a direction without variance the result is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.singular_values import right_singular
from salesmart.llm.storage import saved

_FAN_IN = 8


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` different vectors: per-dimension ``sums``, and per component
    its direction (a row), its variance and its share of the total variance."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def whole_vectors(vectors: DataFrame, scale: int, vector_col: str = "embedding") -> DataFrame:
    """The usable rows with ``whole``, an array of ``floor(scale * entry)``."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size(vector_col) > 0) & finite)
    length = usable.agg(F.mode(F.size(vector_col), deterministic=True)).first()[0]
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return usable.where(F.size(vector_col) == F.lit(length)).withColumn("whole", whole)


def _rows(column: pa.Array) -> np.ndarray:
    """An array column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """The triangular factor of all blocks on top of one another, one block in memory at a time."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    return r


def _factors(distinct: DataFrame, mean: np.ndarray) -> DataFrame:
    """``part, factor``: one triangular factor for each task's centred vectors."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, r = 0, None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
                r = _triangle(b for b in (r, _rows(batch.column("whole")) - mean) if b is not None)
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([r.ravel()])], ["part", "factor"])

    return distinct.select(F.spark_partition_id().alias("part"), "whole").mapInArrow(reduce, "part int, factor array<double>")


def _merged_factors(group: pd.DataFrame, width: int) -> pd.DataFrame:
    r = _triangle(np.asarray(f).reshape(-1, width) for f in group["factor"])
    return pd.DataFrame({"part": [int(group["part"].min()) // _FAN_IN], "factor": [r.ravel()]})


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Learn the first ``components`` whitening directions of a table of different ``whole`` vectors."""
    per_dimension = distinct.select(F.posexplode("whole")).groupBy("pos").agg(F.count("*"), F.sum("col")).orderBy("pos").collect()
    if not per_dimension:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    count, sums = per_dimension[0][1], [r[2] for r in per_dimension]
    width = len(sums)
    factors = saved(_factors(distinct, np.array([s / count for s in sums])), "whitening-factors")
    while factors.count() > _FAN_IN:
        merge = lambda group: _merged_factors(group, width)
        factors = saved(factors.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInPandas(merge, factors.schema), "whitening-factors")
    last = _triangle(np.array(r["factor"]).reshape(-1, width) for r in factors.orderBy("part").collect())
    square = np.zeros((width, width))
    square[: len(last)] = last
    squares, directions = right_singular(square, components)
    variances = squares / count
    total = variances.sum()
    kept = variances[: directions.shape[1]]
    return Whitening(count, sums, directions.T, kept, kept / total if total else np.zeros(len(kept)))


def whitened(whole: str, model: Whitening) -> Column:
    """The whitened components of a ``whole`` vector, as an array."""
    mean = np.array([s / model.count for s in model.sums])
    floor = np.finfo(float).eps * max(model.variances.max(initial=0), np.finfo(float).tiny)
    flat = model.variances <= floor
    weights = (model.directions / np.sqrt(np.where(flat, 1, model.variances))[:, None]).T

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        values = (_rows(column) - mean) @ weights if len(column) else np.zeros((0, len(flat)))
        entries = pa.array(values.ravel(), mask=np.tile(flat, len(values)))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(flat), entries)

    return project(whole)


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    used = [i for i, v in enumerate(model.variances) if v > np.finfo(float).eps * model.variances.max()]
    pairs = [(i, j) for i in used for j in used if i <= j]
    if not pairs:
        return None
    y = F.col("y")
    scored = distinct.select(whitened("whole", model).alias("y"))
    worst = F.greatest(*[F.abs(F.covar_pop(y[i], y[j]) - float(i == j)) for i, j in pairs], F.lit(0.0))
    return scored.agg(worst).first()[0]
