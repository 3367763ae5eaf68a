"""Packed pieces restore every document's tokens exactly."""

import os

import numpy as np
from corpus import documents, odd_texts
from tokenizers import Tokenizer

from salesmart.llm.packing import packed

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    texts = [*odd_texts(), "don't  stop\x1cnow or never", "a<|endoftext|>b", "é ́x", "ΑΣ ΑΣ. x².", "The<|ENDOFTEXT|> END. don'T, a1.", "a&&& b$$$,\tc! e&& ǅ.", "A.B.C. x́. I'M."]
    rows = packed(documents(spark, texts), FILE, length=64).collect()
    tokenizer = Tokenizer.from_file(FILE)
    pieces, filled = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids and len(ids) <= 64
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids, r["doc_tokens"]))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    for i, text in enumerate(texts):
        joined = []
        for start, ids, total in sorted(pieces[i]):
            assert start == len(joined)
            joined += ids
        assert len(joined) == total
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(filled) == list(range(len(filled)))
    for number, parts in filled.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or number == len(filled) - 1


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["amber basin"])
    assert packed(docs.union(docs), FILE).count() == 2
    assert packed(docs.limit(0), FILE).count() == 0


def test_other_kinds_of_tokenizers(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["The  quick\nBrown fox's den.", " x", None, "Ünï 漢字"]
    tokenizer = Tokenizer.from_file(file)
    rows = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packed(documents(spark, texts), file, length=64).where("start = 0").collect()}
    assert all(rows[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1][: len(rows[i])] for i, t in enumerate(texts))
