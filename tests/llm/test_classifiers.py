"""Quality and toxicity models on held-out texts. Labels and insults are made up for the test."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from corpus import documents, odd_texts, sentence
from pyspark.sql import functions as F

from salesmart.llm import quality, toxicity
from salesmart.llm.words import WordTable

INSULTS = ["numbskull", "blockhead", "nitwit", "dimwit"]


def _toxic_texts(rng, rows):
    for i in range(rows):
        words = sentence(rng, rng.randrange(5, 60)).split()
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(i % 5 == 0)


def _labelled(spark, rows):
    return spark.createDataFrame(list(rows), "text string, label int")


def test_toxicity_finds_plain_gapped_and_spelt_insults(spark):
    model = toxicity.fit(_labelled(spark, _toxic_texts(random.Random(1), 1500)), sample=1500)
    held_out = _labelled(spark, _toxic_texts(random.Random(2), 500))
    wrong = quality.scored(held_out, model).where((F.col("score") >= 0.5) != (F.col("label") == 1)).count()
    assert wrong <= 5
    disguised = ["you num-bskull!", "such a b.l.o.c.k.h.e.a.d here", "a n i t w i t indeed", "DIMWXIT", "blockheads"]
    found = [r["score"] for r in quality.scored(_labelled(spark, [(t, 1) for t in disguised]), model).collect()]
    assert sum(s >= 0.5 for s in found) >= 4
    rows = quality.scored(documents(spark, odd_texts()), model).collect()
    assert all(0 <= r["score"] < 0.5 for r in rows)


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(3)

    def texts(rows):
        for i in range(rows):
            words = sentence(rng, rng.randrange(5, 60)).split()
            yield " ".join(w + "$$#" if i % 4 == 0 else w for w in words), int(i % 4 != 0)

    model = quality.fit(_labelled(spark, texts(800)), epochs=3)
    wrong = quality.scored(_labelled(spark, texts(300)), model).where((F.col("score") >= 0.7) != (F.col("label") == 1)).count()
    assert wrong <= 6
    rows = quality.scored(documents(spark, odd_texts()), model).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("fit", [toxicity.fit, quality.fit])
def test_labels_that_teach_nothing(spark, fit):
    docs = documents(spark, odd_texts())
    for rows, share in (([], 0.5), ([("a b c", 0), (None, 0), ("d", None)], 0.25)):
        scores = {round(r["score"], 6) for r in quality.scored(docs, fit(_labelled(spark, rows))).collect()}
        assert len(scores) == 1 and scores.pop() <= share


def test_long_texts_without_blanks_stay_small():
    # Made-up letters; one word of a million would take gigabytes if its subsequences were listed at once.
    rng = random.Random(7)
    model = toxicity.ToxicityModel(np.zeros(toxicity._CLASSES**toxicity._ORDER, np.float32), -1.0)
    texts = pd.Series(["".join(rng.choices("abcdefgh\u6f22", k=20_000)) for _ in range(100)])
    tracemalloc.start()
    worst = next(model.worst_words(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (worst == -1).all() and peak < 400 << 20


def test_words_are_looked_up_alike_whatever_was_kept():
    table = WordTable(lambda words: np.array([[len(w), len(set(w))] for w in words], float).reshape(-1, 2))
    for texts in ([["ab", "aab"], []], [["x" * 70, "ab", "y" * 80]], [["x" * 70, "abc"], ["aab", "aab"]], [["ab"]]):
        for words, rows in zip(texts, table.look_up(texts)):
            assert rows.tolist() == [[len(w), len(set(w))] for w in words]


def test_sample_is_fetched_by_id(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(100)] + [(3, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(90, None)], "doc_id long, label int")
    rows = quality.labelled_texts(docs, labels, 1000).collect()
    assert sorted(r["text"] or "" for r in rows) == sorted(["", *(f"text {i}" for i in range(50))])
    assert all(r["label"] == int(r["text"].split()[1]) % 2 for r in rows if r["text"])
    assert quality.labelled_texts(docs, labels, 7).count() == 7
