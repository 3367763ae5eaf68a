"""Near-duplicate vectors by an epsilon grid order join.

For unit vectors a cosine of at least c means a distance of at most
eps = sqrt(2 - 2c). All vectors are sorted by the cells of a grid of width eps on
their leading principal dimensions. The sequence is cut into intervals, pairs of
intervals whose bounding boxes are further apart than eps are skipped, and the
others are joined recursively: each half is tested again before the vectors of
two short intervals are compared one by one, in double precision. Equal vectors
are merged before the join. The join reports counts and connections, never pairs,
so a dense group costs no more output than a sparse one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import saved
from salesmart.operators.keys import number_rows

_DIMENSIONS = 4
_LEAF = 1024
_SLACK = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1 in double precision; shorter ones are filled with 0."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The leading principal directions of all unit vectors, as columns."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((0, 0))
        for batch in batches:
            rows = unit_rows(batch["vector"])
            rows = np.c_[np.ones(len(rows)), rows]
            size = max(len(total), rows.shape[1])
            total = np.pad(total, (0, size - len(total)))
            total[: rows.shape[1], : rows.shape[1]] += rows.T @ rows
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    sums = vectors.select("vector").mapInPandas(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = sums.toPandas()
    if found.empty:
        return np.zeros((0, dimensions))
    total = np.zeros((found[["i", "j"]].to_numpy().max() + 1,) * 2)
    total[found["i"], found["j"]] = found["value"]
    mean = total[0, 1:] / total[0, 0]
    directions = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :dimensions]
    return np.pad(directions, ((0, 0), (0, dimensions - directions.shape[1])))


def _apart(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """True when the bounding boxes of two sets of points are further apart than ``eps``."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > eps * eps + _SLACK


class _Join:
    """Joins intervals of two sequences, adding up links and connections."""

    def __init__(self, left: tuple, right: tuple, cosine: float):
        (self.ids_a, self.a, self.at_a, self.weight_a) = left
        (self.ids_b, self.b, self.at_b, self.weight_b) = right
        self.same, self.cosine, self.eps = left is right, cosine, np.sqrt(2 - 2 * cosine)
        self.links_a, self.links_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        self.connections: list[tuple[np.ndarray, np.ndarray]] = []

    def run(self, a: slice, b: slice) -> None:
        if a.start == a.stop or b.start == b.stop or (self.same and a.start > b.start) or _apart(self.at_a[a], self.at_b[b], self.eps):
            return
        if max(a.stop - a.start, b.stop - b.start) <= _LEAF:
            return self.compare(a, b)
        middle_a, middle_b = (a.start + a.stop + 1) // 2, (b.start + b.stop + 1) // 2
        for part_a in (slice(a.start, middle_a), slice(middle_a, a.stop)):
            for part_b in (slice(b.start, middle_b), slice(middle_b, b.stop)):
                self.run(part_a, part_b)

    def compare(self, a: slice, b: slice) -> None:
        near = self.a[a] @ self.b[b].T >= self.cosine
        if self.same and a == b:
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            return
        near = near[np.ix_(rows, columns)]
        rows, columns = rows + a.start, columns + b.start
        self.links_a[rows] += near @ self.weight_b[columns]
        if not (self.same and a == b):
            self.links_b[columns] += near.T @ self.weight_a[rows]
        low_a, low_b, none = self.ids_a[rows], self.ids_b[columns], np.iinfo(np.int64).max
        while True:
            new_a = np.minimum(low_a, np.where(near, low_b, none).min(1))
            new_b = np.minimum(low_b, np.where(near, new_a[:, None], none).min(0))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        self.connections += [(self.ids_a[rows], low_a), (self.ids_b[columns], low_b)]

    def result(self) -> pd.DataFrame:
        """Links of each vector, and connections ``id, low`` that add no links."""
        ids = [self.ids_a, self.ids_b, *(i for i, _ in self.connections)]
        lows = [self.ids_a, self.ids_b, *(low for _, low in self.connections)]
        links = [self.links_a, self.links_b, *(np.zeros(len(i), np.int64) for i, _ in self.connections)]
        found = pd.DataFrame({"id": np.concatenate(ids), "low": np.concatenate(lows), "links": np.concatenate(links)})
        return found[(found["links"] > 0) | (found["id"] != found["low"])]


def _interval_pairs(ordered: DataFrame, eps: float) -> DataFrame:
    """Pairs ``left <= right`` of intervals that may hold a link.

    Intervals meet on the cells of the first dimension that they or their
    neighbours cover; the distance of their boxes then rules out most others.
    """
    boxes = ordered.groupBy("interval").agg(
        F.array(*[F.min(F.col("at")[d]) for d in range(_DIMENSIONS)]).alias("lo"),
        F.array(*[F.max(F.col("at")[d]) for d in range(_DIMENSIONS)]).alias("hi"),
    )
    cell = lambda x: F.floor(x / eps)
    left = boxes.select(F.col("interval").alias("left"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"), F.explode(F.sequence(cell(F.col("lo")[0]), cell(F.col("hi")[0]))).alias("cell"))
    right = boxes.select(F.col("interval").alias("right"), "lo", "hi", F.explode(F.sequence(cell(F.col("lo")[0]) - 1, cell(F.col("hi")[0]) + 1)).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col("lo_a")[d] - F.col("hi")[d], F.col("lo")[d] - F.col("hi_a")[d]) for d in range(_DIMENSIONS)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps + _SLACK
    return left.join(right, "cell").where((F.col("left") <= F.col("right")) & near).select("left", "right").distinct()


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "vector", interval: int = 8192
) -> DataFrame:
    """Return ``id_col, n_links, component_id``: one row for each row of ``vectors``.

    ``n_links`` counts the other vectors with at least this ``cosine`` (above 0) and
    ``component_id`` is the smallest id reachable over such links. Vectors that are
    null, all zero, or hold null or non-finite values link with nothing. Ids must be unique.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("vector"))
    distinct = saved(rows.where(usable).groupBy("vector").agg(F.min("vec").alias("id"), F.count("*").alias("weight")), "vectors")
    eps = float(np.sqrt(2 - 2 * cosine))
    directions = _principal(distinct, _DIMENSIONS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = unit_rows(batch["vector"])
            yield batch.assign(at=list(unit @ directions[: unit.shape[1]]))

    placed = distinct.mapInPandas(place, distinct._jdf.schema().toDDL() + ", at array<double>")
    order = [F.floor(F.col("at")[d] / eps) for d in range(_DIMENSIONS)]
    ordered = number_rows(placed, [*order, F.col("id")], "number").withColumn("interval", F.floor(F.col("number") / interval))
    pairs = _interval_pairs(ordered, eps)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        left, right = group["left"].iat[0], group["right"].iat[0]

        def side(number: int) -> tuple:
            part = group[group["interval"] == number]
            return part["id"].to_numpy(), unit_rows(part["vector"]), np.stack(part["at"].to_numpy()), part["weight"].to_numpy()

        a = side(left)
        b = a if left == right else side(right)
        work = _Join(a, b, cosine)
        work.run(slice(0, len(a[0])), slice(0, len(b[0])))
        return work.result()

    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("left", "right"))))
    found = saved(ordered.join(sides, "interval").groupBy("left", "right").applyInPandas(join, "id long, low long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "low").withColumnRenamed("node", "id")
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("vector"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where(usable).join(classes, "vector").select("vec", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec", F.lit(0).cast("long"), "vec")
    return linked.union(alone).withColumnRenamed("vec", id_col)
