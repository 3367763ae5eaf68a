"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean prairie quarry ridge shore tundra".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def odd_texts(seed: int = 0) -> list[str | None]:
    """Texts with nulls, blanks, copies, one very long text and non-ASCII letters."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    return [None, "", " \n\t", "x", "a b", "Ünï cödé 漢字 \U0001f600 text", sentence(rng, 5000), *plain, *plain[:7], plain[0], plain[0]]


def documents(spark: SparkSession, texts: list[str | None], source=lambda i: f"s{i % 3}") -> DataFrame:
    rows = [(i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
