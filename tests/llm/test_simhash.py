"""Fingerprints and their groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_texts, sentence

from salesmart.llm import simhash
from salesmart.llm.components import connected_components
from salesmart.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def _components(ids, linked):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_counts_every_shingle():
    text = "One two\tTHREE four  one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("part", [8192, 20])
def test_links_connect_the_same_fingerprints_as_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "_PART", part)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    bits = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (1 << 64) - 1 for c in centres for _ in range(60)}
    bits = sorted(b & (1 << 64) - 1 for b in bits)
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(enumerate(signed)), "id long, bits long")
    found = [(r["a"], r["b"]) for r in fingerprint_links(prints, 3).collect()]
    near = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3]
    ids = range(len(bits))
    assert _components(ids, found) == _components(ids, near)


def test_documents_with_copies_and_odd_rows(spark):
    rng = random.Random(2)
    long = sentence(rng, 900)
    texts = [*odd_texts(), long, long + " end", long.upper(), *["same"] * 40]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r["component_id"] for i, r in rows.items()} == _components(range(len(texts)), near)
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 900)] + [(7, 899), (7, 7), (3, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(path + star, "a long, b long"), "a", "b").collect()}
    assert all(found[i] == 100 for i in range(101, 181)) and all(found[i] == 7 for i in range(500, 900))
    assert not found.keys() & {3, 100 - 1}
