"""Exact nearest vectors by inner product, term at a time.

Each task turns its vectors into postings: for every dimension, the vectors that
have a value there. A query adds its weighted postings, dimension by dimension,
into one dense array of scores; the best of it are selected and merged with what
the task has so far, and the tasks' best are merged at the end. Nothing is
skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

_CHUNK = 4096


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = scores >= least
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _postings(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For every dimension with a value: the places of its vectors, and the values."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    rows = np.repeat(np.arange(len(vectors)), lengths)
    dimensions = np.arange(len(rows)) - np.repeat(lengths.cumsum() - lengths, lengths)
    values = np.concatenate(vectors) if len(rows) else np.zeros(0, np.int64)
    rows, dimensions, values = rows[values != 0], dimensions[values != 0], values[values != 0]
    order = np.argsort(dimensions, kind="stable")
    terms, starts = np.unique(dimensions[order], return_index=True)
    return {int(t): (r, v) for t, r, v in zip(terms, np.split(rows[order], starts[1:]), np.split(values[order], starts[1:]))}


def _search(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The best ``k`` of every task for each of ``queries``, written down so that the queries can be let go."""
    sent = vectors.sparkSession.sparkContext.broadcast(queries)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.iloc[start : start + _CHUNK]
                ids, postings = part["id"].to_numpy(), _postings(part["vector"].tolist())
                for query, weights in sent.value:
                    scores = np.zeros(len(ids), np.int64)
                    for term in np.flatnonzero(weights).tolist():
                        if term in postings:
                            rows, values = postings[term]
                            scores[rows] += weights[term] * values
                    other = ids != query
                    scores, rest = best(scores[other], ids[other], k)
                    if query in found:
                        scores, rest = best(np.r_[found[query][0], scores], np.r_[found[query][1], rest], k)
                    found[query] = scores, rest
        rows = [(query, i, s) for query, (scores, ids) in found.items() for s, i in zip(scores.tolist(), ids.tolist())]
        yield pd.DataFrame(rows, columns=["query_id", "id", "score"], dtype="int64")

    found = saved(vectors.mapInPandas(scan, "query_id long, id long, score long"), "best-vectors")
    sent.destroy()
    return found


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector", block: int = 8192) -> DataFrame:
    """Return ``query_id, rank, id_col, score``: the ``k`` best other vectors for every query.

    ``vector_col`` holds arrays of longs, where missing trailing values count as 0;
    ``is_query`` selects the queries, which are compared with every row but those
    with their own id. Rows with a null id, a null vector or a null inside take no part.
    Queries are sent to the tasks in blocks of about ``block``, one scan each; the
    driver holds one block at a time.
    """
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, F.isnull)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    asking = rows.where("asks").select("id", "vector")
    blocks = asking.count() // block + 1
    parts = []
    for number in range(blocks):
        queries = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        parts.append(_search(rows.select("id", "vector"), [(r["id"], np.array(r["vector"], np.int64)) for r in queries], k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
