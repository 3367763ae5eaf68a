"""Benchmark passages are found exactly and cut out, whatever the rows look like."""

import random
import re

import pytest
from corpus import documents, odd_texts, sentence
from pyspark.sql import functions as F

from salesmart.llm import decontamination

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _lowered(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]


def _cases(rng):
    passages = [sentence(rng, n) for n in (4, 9, 10, 12, 40)]
    items = [(1, passages[4]), (2, passages[3]), (3, passages[3]), (4, passages[1]), (5, ""), (6, None), (7, "Ünï"), (None, passages[2])]
    texts = odd_texts() + [
        f"before {passages[4].upper()}! after",
        ", ".join(passages[4].split()[5:17]) + " tail",
        " ".join(passages[4].split()[:9]),
        f"{passages[3]} {passages[1]}\n{passages[3]}",
        passages[2],
        passages[1] * 2,
    ]
    return items, texts


def _brute(items, texts, window):
    grams = {}
    for item, text in items:
        words = _lowered(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            grams.setdefault(tuple(words[i : i + size]), set()).add(item)
    for text in texts:
        words, hit, found = _lowered(text), set(), set()
        for gram, ids in grams.items():
            for i in range(len(words) - len(gram) + 1):
                if tuple(words[i : i + len(gram)]) == gram:
                    hit.update(range(i, i + len(gram)))
                    found |= ids
        yield len(words), sorted(hit), sorted(i for i in found if i is not None)


@pytest.mark.parametrize("set_bytes", [1 << 26, 900])
def test_matches_equal_brute_force(spark, monkeypatch, set_bytes):
    monkeypatch.setattr(decontamination, "_SET_BYTES", set_bytes)
    items, texts = _cases(random.Random(5))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumns({"key": F.lit("k"), "spans": F.lit(1), "words": F.lit(2)})
    found = decontamination.contamination(docs, benchmark)
    assert found.columns[: len(docs.columns)] == docs.columns
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, (n_words, hit, ids) in enumerate(_brute(items, texts, 10)):
        spans = [(s["start"], s["end"]) for s in rows[i]["benchmark_spans"]]
        assert rows[i]["n_words"] == n_words and rows[i]["key"] == "k"
        assert [w for a, b in spans for w in range(a, b)] == hit and rows[i]["benchmark_items"] == ids
        assert all(b < a for (_, b), (a, _) in zip(spans, spans[1:]))


def test_passages_or_documents_go(spark):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    texts = [f"Keep  this, {passage.title()}; and this.\n", passage, "clean", None, ""]
    docs = documents(spark, texts).withColumn("n_words", F.lit("mine"))
    cut = decontamination.without_benchmark(docs, benchmark)
    assert cut.columns == docs.columns
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert [rows[i]["text"] for i in range(5)] == ["Keep  this; and this.\n", "", "clean", None, ""]
    assert {r["n_words"] for r in rows.values()} == {"mine"}
    left = decontamination.without_benchmark(docs, benchmark, whole_documents=True)
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4]


def test_repeated_and_missing_ids_and_empty_tables(spark):
    passage = " ".join("abcdefghij")
    rows = [(None, passage), (None, "clean"), (7, passage), (7, passage), (7, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    assert len(found) == 5 and all(bool(r["benchmark_spans"]) == (r["text"] == passage) for r in found)
    assert all(r["benchmark_spans"] == [] for r in decontamination.contamination(docs, benchmark.limit(0)).collect())
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
