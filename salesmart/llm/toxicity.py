"""Toxic texts by a string-kernel support vector machine.

Two words are alike when they share subsequences of four characters, where each
skipped character lowers the weight. Insults therefore stay recognisable with
characters inserted, dropped or set apart by punctuation or blanks. The kernel is
approximated from landmark words (Nyström): a support vector machine is trained on
the words that set toxic texts apart from clean ones. As its decision is a sum
over shared subsequences, it is stored as one weight for each subsequence, so
scoring a word takes no comparison with landmarks. A text is as toxic as its
worst word; a logistic curve fitted to whole labelled texts gives the probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.quality import labelled_sample
from salesmart.llm.words import WordTable

_ORDER = 4
_REACH = 6
_DECAY = 0.5
_CLASSES = 32
_STEPS = [(d, _DECAY ** (d[-1] + 1 - _ORDER)) for d in combinations(range(1, _REACH + 1), _ORDER - 1)]
_OTHER = re.compile(r"[\W_]+")
_SPELT = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_LOOKALIKE = str.maketrans("013457", "oieast")
_PIECE = 40
_LETTERS_AT_ONCE = 200_000

#: Labelled texts that a model learns from at most.
SAMPLE = 20_000


def _fold(word: str) -> str:
    """The letters of a word in lower case, with digits read as the letters they resemble."""
    return _OTHER.sub("", word).lower().translate(_LOOKALIKE)


def words_of(text: str | None) -> list[str]:
    """The distinct words of a text, and those spelt out with blanks between letters.

    Longer stretches without blanks are cut into overlapping pieces, so that an insult
    weighs as much in a script or text that has none.
    """
    text = text or ""
    words = dict.fromkeys(text.split())
    if any(len(w) > _PIECE for w in words):
        words = dict.fromkeys(w[i : i + _PIECE] for w in words for i in range(0, max(1, len(w) - _PIECE // 2), _PIECE // 2))
    return [*words, *(m[0].replace(" ", "")[:_PIECE] for m in _SPELT.finditer(text))]


def _portions(words: list[str]) -> Iterator[slice]:
    """Slices of ``words`` with a bounded number of letters."""
    ends = np.cumsum([len(w) + 2 for w in words])
    cuts = np.flatnonzero(np.diff(ends // _LETTERS_AT_ONCE)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(words)]))


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence code and weight of every occurrence, and each word's norm."""
    marked = [f"\0{_fold(w)}\0" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letters = np.where(points == 0, 0, np.where((points >= 97) & (points <= 122), points - 96, 27 + points % 5))
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, codes, weights = [], [], []
    norms = np.zeros(len(words))
    for steps, weight in _STEPS:
        last = len(letters) - steps[-1]
        if last > 0:
            inside = np.flatnonzero(owner[:last] == owner[steps[-1] :])
            code = letters[inside]
            for step in steps:
                code = code * _CLASSES + letters[inside + step]
            owners.append(owner[inside])
            codes.append(code)
            weights.append(np.full(len(inside), weight))
        norms += np.maximum(0, sizes - steps[-1]) * weight * weight
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owners, codes, weights)]
    return *joined, np.sqrt(np.maximum(norms, 1e-9))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Weighted common subsequences of every word with every landmark, between 0 and about 1."""
    owner, code, weight, norm = _subsequences(landmarks)
    known, column = np.unique(code, return_inverse=True)
    features = np.zeros((len(known), len(landmarks)))
    np.add.at(features, (column, owner), weight)
    found = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 500):
        owner, code, weight, norms = _subsequences(words[start : start + 500])
        place = np.minimum(np.searchsorted(known, code), len(known) - 1)
        shared = known[place] == code
        rows = np.zeros((len(norms), len(known)))
        np.add.at(rows, (owner[shared], place[shared]), weight[shared])
        found[start : start + 500] = rows @ features / norms[:, None] / norm
    return found


@dataclass
class ToxicityModel:
    """One weight per subsequence; ``slope`` and ``level`` turn a text's worst word into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    level: float = 0.0

    def word_values(self, words: list[str]) -> np.ndarray:
        """The decision value of every word; toxic ones are above 0."""
        values = np.zeros(len(words))
        for part in _portions(words):
            owner, code, weight, norms = _subsequences(words[part])
            values[part] = np.bincount(owner, self.weights[code] * weight, len(norms)) / norms
        return values + self.bias

    def worst_words(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """The highest decision value among each text's words, cut to -1 to 1; -1 for a text without words."""
        table = WordTable(self.word_values)
        for texts in batches:
            worst = []
            for start in range(0, len(texts), 500):
                rows = table.look_up([words_of(t) for t in texts.iloc[start : start + 500]])
                worst += [min(1.0, max(-1.0, float(r.max()))) if len(r) else -1.0 for r in rows]
            yield np.array(worst, dtype=np.float64)

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """Probability of toxicity for every text; null counts as empty."""
        for worst in self.worst_words(batches):
            yield 1 / (1 + np.exp(-(self.slope * worst + self.level)))


def _word_counts(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """``word, clean, toxic, gain, harmless``: how many texts of either kind hold each word.

    ``gain`` is the log-likelihood gained by the claim that the word marks toxic
    texts over the claim that it is spread by chance, and 0 for words that don't.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found[label].update({_fold(w) for w in words_of(text)})
            both = found[0] | found[1]
            yield pd.DataFrame({"word": list(both), "clean": [found[0][w] for w in both], "toxic": [found[1][w] for w in both]})

    counts = sample.mapInPandas(count, "word string, clean long, toxic long").where(F.length("word") > 1)
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = toxic / (toxic + clean)
    part = (F.col("toxic") + 0.01) / (F.col("toxic") + F.col("clean") + 0.02)
    gain = F.col("toxic") * F.log(part / share) + F.col("clean") * F.log((1 - part) / (1 - share))
    # Four times the usual share marks a word as telling; where toxic texts are common, half the way from their share to 1 does.
    telling, harmless = part > min(4 * share, (1 + share) / 2), part < min(1.5 * share, (1 + 3 * share) / 4)
    return counts.withColumns({"gain": F.when(telling, gain).otherwise(0.0), "harmless": (F.col("toxic") == 0) | harmless})


def _separate(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    rows = np.c_[features, np.ones(len(features))]
    plane = np.zeros(rows.shape[1])
    ridge = np.eye(len(plane))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        wrong = labels * (rows @ plane) < 1
        active, pull = rows[wrong], cost * weight[wrong]
        new = np.linalg.solve(ridge + (active.T * pull) @ active, (active.T * pull) @ labels[wrong])
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


def _causes(sample: DataFrame, gains: dict[str, float]) -> dict[str, int]:
    """How many toxic texts each word explains.

    Copies of a toxic text share all of its words, harmless ones too. Only the words
    with the highest gain, or nearly so, count as reasons for a text's label.
    """

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [{w for w in map(_fold, words_of(t)) if w in gains} for t in batch["text"]]
            best = [max(map(gains.__getitem__, words), default=0) for words in known]
            yield pd.DataFrame({"word": [w for words, top in zip(known, best) for w in words if gains[w] >= 0.75 * top]}, dtype=object)

    causes = sample.where("label = 1").select("text").mapInPandas(explain, "word string").groupBy("word").count()
    return {r["word"]: r["count"] for r in causes.where("count > 1").collect()}


def _word_model(sample: DataFrame, counts: DataFrame, landmarks: int, contrast: int, seed: int) -> ToxicityModel | None:
    """Tell the words that mark toxic texts from those of clean texts; None if there are none.

    A first model is trained against frequent and random clean words. The clean
    words that it takes for toxic are then added, and the final model is trained.
    """
    telling = counts.where("gain > 8").select("word", "gain").collect()
    causes = sorted(_causes(sample, {r["word"]: r["gain"] for r in telling}).items(), key=lambda c: (-c[1], c[0]))
    if not causes:
        return None
    toxic_words, texts = [w for w, _ in causes], np.array([n for _, n in causes], float)
    harmless = counts.where("harmless")
    common = harmless.orderBy(F.desc("clean"), "word").limit(2 * contrast)
    spread = harmless.orderBy(F.xxhash64("word", F.lit(seed)), "word").limit(4 * contrast)
    clean_words = sorted(r["word"] for r in common.union(spread).distinct().collect())
    if not clean_words:
        return None
    model = _trained(toxic_words, texts, clean_words, landmarks, seed)

    @F.pandas_udf("double")
    def value(words: pd.Series) -> pd.Series:
        return pd.Series(model.word_values(words.tolist()))

    mistaken = harmless.select("word", value("word").alias("value")).orderBy(F.desc("value"), "word").limit(6 * contrast)
    clean_words = sorted({*clean_words, *(r["word"] for r in mistaken.collect())})
    return _trained(toxic_words, texts, clean_words, landmarks, seed)


def _trained(toxic: list[str], texts: np.ndarray, clean: list[str], landmarks: int, seed: int) -> ToxicityModel:
    """A support vector machine over the Nyström features of words, as subsequence weights."""
    pick = np.random.default_rng(seed).permutation(len(clean))[: landmarks // 2]
    marks = [*toxic[: landmarks // 2], *(clean[i] for i in pick)]
    value, vector = np.linalg.eigh(_kernel(marks, marks))
    keep = value > 1e-6 * value[-1]
    project = vector[:, keep] / np.sqrt(value[keep])
    labels = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    weight = np.r_[texts / texts.mean() * len(clean) / len(toxic), np.ones(len(clean))]
    plane = _separate(_kernel([*toxic, *clean], marks) @ project, labels, weight)
    owner, code, part, norm = _subsequences(marks)
    weights = np.bincount(code, part * (project @ plane[:-1] / norm)[owner], _CLASSES**_ORDER).astype(np.float32)
    return ToxicityModel(weights, float(plane[-1]))


def fit(texts: DataFrame, sample: int = SAMPLE, landmarks: int = 200, contrast: int = 400, seed: int = 0) -> ToxicityModel:
    """Train on ``texts`` (``text, label``; label 1 for toxic).

    ``sample`` bounds the labelled rows used; they are picked by a hash of the text,
    copies once. All words that mark toxic texts of the sample are learned, against up to
    twelve times ``contrast`` clean words. Rows with a null label are left out. Without telling words among
    them, every text scores about the share of toxic rows (0.5 without rows).
    """
    chosen = labelled_sample(texts, sample, seed)
    chosen = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
        flat = ToxicityModel(np.zeros(_CLASSES**_ORDER, np.float32), 0.0, 0.0, prior)
        if not toxic or not clean:
            return flat
        counts = _word_counts(chosen, toxic, clean).persist()
        try:
            model = _word_model(chosen, counts, landmarks, contrast, seed)
        finally:
            counts.unpersist()
        return _calibrated(model, chosen, prior) if model else flat
    finally:
        chosen.unpersist()


def _calibrated(model: ToxicityModel, sample: DataFrame, prior: float) -> ToxicityModel:
    """Fit the logistic curve from each text's worst word to its label."""

    @F.pandas_udf("double")
    def worst(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return map(pd.Series, model.worst_words(batches))

    rows = sample.select(worst("text").alias("worst"), "label").toPandas()
    points, labels = np.c_[rows["worst"], np.ones(len(rows))], rows["label"].to_numpy()
    loss = lambda c: np.logaddexp(0, points @ c).sum() - labels @ (points @ c) + 0.01 * (c @ c)
    curve = np.array([0.0, prior])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-points @ curve))
        bend = (points.T * (chance * (1 - chance))) @ points + 0.02 * np.eye(2)
        step = np.linalg.solve(bend, points.T @ (labels - chance) - 0.02 * curve)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-6:
            step = step / 2
        curve = curve + step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(model.weights, model.bias, *map(float, curve))
