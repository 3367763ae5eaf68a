"""The queries over a folder of tables, against plain versions that look at every row. All rows are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_texts, sentence
from tokenizers import Tokenizer

from salesmart.llm import queries

PERSONAL = [
    "write to ann.lee+x@mail.example.org, or ann@localhost, or call +44 (20) 7946-0958 now",
    "hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5, cards 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "é +1 202 555 0143 漢 a@b.c-d.e 5500005555555559, +123 and 000.000.000.000",
    "a@b.c@d.e 9" + "0" * 40 + " +" + "1" * 30,
]
PASSAGE = "Every lamp along the quay went dark before the last boat had turned for home and nobody on the pier said a single word about it until morning came, when the baker opened early and asked who had been singing there."


def _sha(parts):
    return hashlib.sha256(parts if isinstance(parts, bytes) else parts.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    near = sentence(rng, 300)
    shared = [f"{sentence(rng, 9)} {PASSAGE} {sentence(rng, 9)}" for _ in range(3)]
    return [*odd_texts(), *PERSONAL, *shared, PASSAGE[3:], near, near + " more", near.upper(), "z" * 300, "Tiny ITEM here", "a tiny item, here!"]


@pytest.fixture(scope="module")
def items():
    return [(0, PASSAGE[20:150]), (1, "tiny item"), (2, None), (10, "... !"), (11, PASSAGE), (12, "no such words in any of the texts of this corpus at all")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(400, 8)) * np.arange(9, 1, -1) / 9
    rows[350:] = rows[:50]
    odd = [None, [math.nan] * 8, [None] + [1.0] * 7, [math.inf] + [0.0] * 7]
    return [*np.float32(rows).tolist(), [0.0] * 8, *odd]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items, vectors):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_document_shards(spark, folder, texts):
    found = _by_id(queries.document_shards(spark, folder))
    data = [(t or "").encode() for t in texts]
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {i: (len(d) + 1, zlib.crc32(d)) for i, d in enumerate(data)}
    slots, sizes = {}, Counter()
    for r in found.values():
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 16 + 2 * max(map(len, data))


def test_repeated_passages(spark, folder, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = _by_id(queries.repeated_passages(spark, folder))
    assert len(found) == len(data)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - 199):
            if counts[d[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i])[:5] == (i, len(d), len(d) - len(kept), runs, _sha(kept))


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    pieces, sequences = {}, {}
    for r in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, end = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (end, len(ids))
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : end].tobytes())
        assert end == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder, texts):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = _by_id(queries.personal_data(spark, folder))
    for i, text in enumerate(texts):
        spans = [(m.start(), n, k, m.end()) for n, (k, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if valid(m[0])]
        listed = [f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)]
        counts = Counter(k for _, _, k, _ in spans)
        assert tuple(found[i])[:6] == (i, *(counts[k] for k in kinds), _sha(",".join(listed)))
        assert set(listed) <= set(found[i]["spans"].split(","))


def test_nearest_embeddings(spark, folder, vectors):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert {tuple(r)[:4] for r in queries.nearest_embeddings(spark, folder).collect()} == expected


def _smallest_reachable(near):
    label = np.arange(len(near))
    while (lower := np.minimum(label, np.where(near, label, len(label)).min(1))).tolist() != label.tolist():
        label = lower
    return label.tolist()


def test_near_embeddings(spark, folder, vectors):
    usable = [i for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = np.zeros((len(vectors), 8))
    unit[usable] = [np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = _smallest_reachable(near)
    found = _by_id(queries.near_embeddings(spark, folder), "vec_id")
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: (int(near[i].sum()), c, c == i) for i, c in enumerate(component)}


def test_simhash_duplicates(spark, folder, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = np.array([[(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    component = _smallest_reachable(near)
    found = _by_id(queries.simhash_duplicates(spark, folder))
    assert {i: tuple(r)[1:3] for i, r in found.items()} == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_benchmark_contamination(spark, folder, texts, items):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = _by_id(queries.benchmark_contamination(spark, folder))
    assert sum(r["contaminated"] for r in found.values()) >= 6
    for i, text in enumerate(texts):
        w, hit, ids = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    ids |= owners
        assert tuple(found[i])[:6] == (i, len(w), len(hit), len(ids), _sha(",".join(sorted(map(str, ids)))), bool(hit))


def test_whitened_embeddings(spark, folder, vectors):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    fitted = sorted(set(map(tuple, whole.values())))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array(fitted) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for r in queries.whitened_embeddings(spark, folder).collect():
        found[r["vec_id"], r["component"]] = r
    assert set(found) == {(i, c) for i in whole for c in range(1, 5)}
    for c in range(1, 5):
        expected = {i: (np.array(x) - np.array(sums) / n) @ directions[:, -c] / math.sqrt(values[-c]) for i, x in whole.items()}
        sign = np.sign(expected[0] * found[0, c]["whitened"])
        for i, x in whole.items():
            r = found[i, c]
            assert (r["n"], r["deviation"]) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
            assert abs(sign * expected[i] - r["whitened"]) < 1e-8
            assert math.isclose(r["explained"], values[-c] / values.sum(), rel_tol=1e-6) and r["identity_error"] < 1e-6


@pytest.mark.parametrize("label, query, parts, part, limit", [
    ("quality", queries.document_quality, 4, 2, 0.7),
    ("toxic", queries.document_toxicity, 5, 0, 0.5),
])
def test_scores_never_depend_on_held_out_labels(spark, tmp_path, label, query, parts, part, limit):
    rng = random.Random(7)
    marked = [i % 3 == 0 for i in range(240)]
    texts = [sentence(rng, 20) + (" you wretched nitwit" if m else " as agreed") for m in marked]
    held_out = [zlib.crc32(str(i).encode()) % parts == part for i in range(240)]
    scores = []
    for flipped in (False, True):
        path = str(tmp_path / str(flipped))
        documents(spark, [*texts, None, ""]).coalesce(1).write.parquet(f"{path}/documents.parquet")
        rows = [(i, *[int(m != (flipped and h))] * 2) for i, (m, h) in enumerate(zip(marked, held_out))]
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{path}/labels.parquet")
        scores.append(_by_id(query(spark, path)))
    assert scores[0] == scores[1] and len(scores[0]) == 242
    for i, r in scores[0].items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % parts == part)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)
    assert sum(scores[0][i]["predicted"] == m for i, m in enumerate(marked)) >= 220
