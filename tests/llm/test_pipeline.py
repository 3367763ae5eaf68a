"""The pipeline's stages on odd rows. The insult and the mail address are made up for the test."""

import os
import random

import corpus_pipeline
import pytest
from corpus import documents, odd_texts, sentence


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(6)
    texts = odd_texts()
    clean = len(texts)
    for i in range(900):
        words = sentence(rng, 40).split()
        if i % 5 == 0:
            words[rng.randrange(40)] = "numbskull"
        texts.append(" ".join(words))
    texts[clean + 1] += " write to some.body@example.org"
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int("numbskull" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch, texts


def test_stages(spark, folder):
    path, texts = folder
    docs, columns = spark.read.parquet(f"{path}/documents.parquet"), None
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = columns or docs.columns
        assert docs.columns == columns
        docs = stage(spark, docs, path).cache()
        kept[name] = docs.collect()
    toxic = {i for i, t in enumerate(texts) if "numbskull" in (t or "")}
    assert not {r["doc_id"] for r in kept["toxicity"]} & toxic
    assert len(kept["toxicity"]) == len(texts) - len(toxic)
    ids = [r["doc_id"] for r in kept["near_duplicates"]]
    assert len({texts[i] for i in ids}) == len(ids)
    assert any("[EMAIL]" in (r["text"] or "") for r in kept["personal_data"]) and len(kept["personal_data"]) == len(ids)
    assert {r["doc_id"] for r in kept["packing"]} == {r["doc_id"] for r in kept["mixing"]} <= set(ids)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two, three, four = (sentence(random.Random(i), 60) for i in range(4))
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (3, three), (4, three), (4, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two), (3, three), (4, four)], key=str)


def test_run(spark, folder):
    assert corpus_pipeline.run(spark, folder[0]).count() > 0
