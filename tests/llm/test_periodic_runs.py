"""Runs of repeated words against a search over all periods."""

import random

import pytest

from salesmart.llm import periodic_runs


def _brute(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(i, j) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _documents(rng):
    yield from (None, [], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 500, ["a", "b"] * 9, [None] * 14, ["x", None] * 8)
    for _ in range(120):
        words = [rng.choice("abc") for _ in range(rng.randrange(1, 90))]
        if rng.random() < 0.5:
            unit = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40))]
            words += (unit * 9)[: rng.randrange(1, 3 * len(unit) + 1)] + words[:7]
        yield words


@pytest.mark.parametrize("least, at_once", [(12, 500_000), (2, 100), (5, 1)])
def test_runs_equal_brute_force(spark, monkeypatch, least, at_once):
    monkeypatch.setattr(periodic_runs, "_WORDS_AT_ONCE", at_once)
    texts = list(_documents(random.Random(least)))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, words array<string>, kept string").repartition(3)
    rows = periodic_runs.with_runs(docs, least=least).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w or "\0null" for w in texts[row["doc_id"]] or []]
        runs = _brute(words, least)
        assert [tuple(r) for r in row["runs"]] == runs and row["kept"] == "mine"
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [w or "\0null" for w in row["collapsed"]] == [w for i, w in enumerate(words) if i not in dropped]


def test_words_and_empty_tables(spark):
    docs = spark.createDataFrame([("a b\tc \x0b\x1cd\n",), (None,), ("",)], "text string").select(periodic_runs.words("text").alias("words"))
    assert [r["words"] for r in docs.collect()] == [["a b", "c", "\x1cd"], [], []]
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
