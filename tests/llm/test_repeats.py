"""Repeated passages against a comparison of every window."""

import random

import pytest
from corpus import documents, odd_texts, sentence

from salesmart.llm import repeats

LENGTH = 80


def _brute_force(texts, keep_first):
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, d in enumerate(data):
        for at in range(len(d) - LENGTH + 1):
            places.setdefault(d[at : at + LENGTH], []).append((i, at))
    gone = [bytearray(len(d)) for d in data]
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[i][at : at + LENGTH] = b"\1" * LENGTH
    return {i: bytes(b for b, g in zip(d, gone[i]) if not g) for i, d in enumerate(data)}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("runs_per_task", [1024, 3])
def test_same_bytes_as_brute_force(spark, monkeypatch, keep_first, runs_per_task):
    monkeypatch.setattr(repeats, "_RUNS_PER_TASK", runs_per_task)
    rng = random.Random(4)
    passage, short = sentence(rng, 25), sentence(rng, 9)
    texts = [t if t is None else t[:3000] for t in odd_texts()]
    texts += [f"{sentence(rng, 12)} {passage} {sentence(rng, 12)}" for _ in range(12)]
    texts += [f"{sentence(rng, 12)} {short} {sentence(rng, 12)}" for _ in range(12)]
    texts += ["ab" * 400, "é" * 100, "x" * 79, "x" * 80, texts[-1].replace("a", "e", 1), passage[5:130]]
    line = sentence(rng, 6)[:35]
    texts += ["z" * 100, f"{line}\n" * 4, "q" * 81]
    found = {r["doc_id"]: r for r in repeats.without_repeats(documents(spark, texts), LENGTH, keep_first).collect()}
    assert {i: bytes(r["kept"]) for i, r in found.items()} == _brute_force(texts, keep_first)
    for i, r in found.items():
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["spans"])


@pytest.mark.parametrize("keep_first", [True, False])
def test_rows_without_id_are_documents_of_their_own(spark, keep_first):
    rng = random.Random(8)
    passage = sentence(rng, 25)
    texts = [f"{i} {sentence(rng, 12)} {passage[i:]}" for i in range(4)]
    docs = documents(spark, texts).selectExpr("if(doc_id < 2, doc_id + 9007199254740993, null) as doc_id", "text")
    found = repeats.without_repeats(docs, LENGTH, keep_first).collect()
    kept = {(r["doc_id"], bytes(r["kept"])[:1]): bytes(r["kept"]) for r in found}
    # Of the last two rows neither is named, so either may come first; both follow the named ones.
    expected = _brute_force(texts, keep_first)
    assert kept == {(9007199254740993 + i if i < 2 else None, b"%d" % i): expected[i] for i in range(4)}


def test_empty_table(spark):
    assert repeats.without_repeats(documents(spark, ["x"]).limit(0)).count() == 0
