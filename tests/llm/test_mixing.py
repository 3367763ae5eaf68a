"""Replication follows the target weights and repeats exactly for the same seed."""

from collections import Counter

import pytest
from corpus import documents, odd_texts

from salesmart.llm.mixing import mixed, repetition_rates


def test_sources_reach_their_target_shares(spark):
    docs = documents(spark, ["ten bytes."] * 6000, source=lambda i: "big" if i % 10 else "small")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    rates = {r["source"]: r["rate"] for r in repetition_rates(docs, weights).collect()}
    assert rates == pytest.approx({"big": 0.25 / 0.9, "small": 7.5})
    rows = mixed(docs, weights, seed=3).collect()
    shares = Counter(r["source"] for r in rows)
    assert len(rows) == pytest.approx(6000, rel=0.05)
    assert shares["small"] / len(rows) == pytest.approx(0.75, abs=0.02)
    copies = Counter(r["copies"] for r in rows if r["copy"] == 1 and r["source"] == "small")
    mean = sum(k * n for k, n in copies.items()) / 600
    variance = sum(k * k * n for k, n in copies.items()) / 600 - mean**2
    assert variance == pytest.approx(mean, rel=0.25)  # as for a Poisson distribution


def test_same_seed_same_corpus_and_high_rates(spark):
    docs = documents(spark, odd_texts(), source=lambda i: None if i % 7 == 0 else "tiny" if i == 8 else "s")
    weights = spark.createDataFrame([("tiny", 5.0), (None, 1.0), ("s", 1.0)], "source string, weight double")
    draw = lambda seed: sorted((r["doc_id"], r["copy"], r["copies"]) for r in mixed(docs, weights, seed).collect())
    assert draw(1) == draw(1) != draw(2)
    copies = [c for d, _, c in draw(1) if d == 8]
    assert len(copies) == copies[0] > 50


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_the_same_id_are_drawn_apart(spark, doc_id):
    rows = [(doc_id, "same text" if i % 2 else f"text {i:04}", "big" if i % 4 < 3 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    draw = lambda parts: Counter(map(tuple, mixed(docs.repartition(parts), weights).collect()))
    found = draw(3)
    assert found == draw(5)
    shares = Counter()
    for row, n in found.items():
        shares[row[2]] += n
    assert shares["big"] == pytest.approx(2000, rel=0.1) and shares["small"] == pytest.approx(2000, rel=0.1)


def test_sources_without_weight_and_empty_tables_vanish(spark):
    docs = documents(spark, odd_texts())
    weights = spark.createDataFrame([("s0", 1.0), ("s1", -1.0)], "source string, weight double")
    assert {r["source"] for r in mixed(docs, weights).collect()} == {"s0"}
    assert mixed(docs.limit(0), 0.5).count() == 0


def test_columns_of_any_name_keep_their_values(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "'a' AS _source", "'b' AS _key", "'c' AS _place", "'d' AS copy", "'e' AS _row", "'f' AS `x.y`")
    rows = mixed(docs, 0.5, numbered=False)
    assert rows.columns == docs.columns
    assert {(r["_source"], r["_key"], r["_place"], r["copy"], r["_row"], r["x.y"]) for r in rows.collect()} == {tuple("abcdef")}
