"""Text quality by supervised subword embeddings.

A document is the average of learned vectors, one for each word and each of its
character n-grams, which are hashed into a fixed number of buckets. A softmax
layer on top gives the probability of good quality. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import checkpointed, saved
from salesmart.llm.words import WordTable

_BUCKETS = 1 << 17
_GRAMS = (3, 4)

#: Labelled texts that a model learns from at most.
SAMPLE = 4000


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with marks at both ends."""
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    return [crc32(marked) % _BUCKETS] + [crc32(marked[i : i + n]) % _BUCKETS for n in _GRAMS for i in range(len(marked) - n + 1)]


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of good quality, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def _word_values(self, words: list[str]) -> np.ndarray:
        buckets = [word_buckets(w) for w in words]
        sizes = np.fromiter(map(len, buckets), np.int64, len(buckets))
        flat = np.fromiter((b for word in buckets for b in word), np.int64, int(sizes.sum()))
        sums = np.add.reduceat(self.weights[flat], sizes.cumsum() - sizes) if len(words) else np.zeros(0)
        return np.stack([sums, sizes], axis=1).astype(np.float64)

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """Probability of good quality for every text; null counts as empty."""
        table = WordTable(self._word_values)
        for texts in batches:
            margins = []
            for start in range(0, len(texts), 500):
                words = [(t or "").lower().split() for t in texts.iloc[start : start + 500]]
                for rows in table.look_up(words):
                    total, count = rows.sum(0)
                    margins.append(self.bias + (total / count if count else 0.0))
            yield 1 / (1 + np.exp(-np.array(margins, dtype=np.float64)))


def labelled_sample(texts: DataFrame, size: int, seed: int) -> DataFrame:
    """The ``size`` labelled texts with the smallest hashes, copies once, as ``text, label``.

    The hashes alone are sorted first, so only the texts of the sample are shuffled.
    """
    labelled = texts.where("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    hashed = labelled.withColumn("_hash", F.xxhash64("text", F.lit(seed)))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(size).agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last)).dropDuplicates(["_hash"]).orderBy("_hash").select("text", "label")


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sample that ``labelled_sample`` takes of ``docs`` with their ``labels`` (``id_col, label``).

    It is chosen by ids and hashes alone. Only the chosen texts are then fetched, so a
    large table of labels never makes the texts of the corpus move.
    """
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.lit(seed)).alias("hash"), F.col(text_col).alias("text"))
    known = labels.where("label is not null").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    chosen = hashed.select("id", "hash").join(known, "id").groupBy("hash").agg(F.min(F.struct("id", "label")).alias("row")).orderBy("hash").limit(size)
    picked = hashed.join(F.broadcast(checkpointed(chosen.select("hash", "row.id", "row.label"))), ["id", "hash"])
    return saved(picked.dropDuplicates(["hash"]).select("text", "label"), "labelled-texts")


def fit(texts: DataFrame, sample: int = SAMPLE, size: int = 10, epochs: int = 8, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Train on ``texts`` (``text, label`` with label 0 or 1).

    ``sample`` bounds the labelled rows used; they are picked by a hash of the text,
    copies once. Rows with a null label are left out. Without rows, or with only
    one label among them, every text scores the share of label 1 (0.5 without rows).
    """
    chosen = labelled_sample(texts, sample, seed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique([b for w in t.lower().split() for b in word_buckets(w)], return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "buckets": [b.astype(np.int32).tobytes() for b, _ in found], "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found]})

    rows = chosen.mapInPandas(count, "label int, buckets binary, shares binary").toPandas()
    labels = rows["label"].to_numpy()
    counted = [(np.frombuffer(b, np.int32), np.frombuffer(n, np.float32)) for b, n in zip(rows["buckets"], rows["shares"])]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (_BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(_BUCKETS, np.float32), float(np.log(share / (1 - share))))
    for step, row in enumerate(at for _ in range(epochs) for at in random.permutation(len(rows))):
        buckets, shares = counted[row]
        pace = rate * (1 - step / (epochs * len(rows)))
        hidden = shares @ vectors[buckets] if len(buckets) else np.zeros(size, np.float32)
        odds = np.exp(layer @ hidden + bias - (layer @ hidden + bias).max())
        error = odds / odds.sum()
        error[labels[row]] -= 1
        if len(buckets):
            vectors[buckets] -= pace * np.outer(shares * len(buckets) ** 0.5, error @ layer)
        layer -= pace * np.outer(error, hidden)
        bias -= pace * error
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def scored(docs: DataFrame, model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the model's probability for ``text_col``; never null."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return map(pd.Series, model.scores(batches))

    return docs.withColumn(score_col, score(F.col(text_col)))
