"""Removal of long passages that occur more than once, by suffix order.

Texts are compared as bytes. A window is a string of ``length`` bytes; a byte is
removed when a repeated window covers it.

Comparing all suffixes of a large corpus at once would mean sorting all of it. So
texts are first cut into runs of neighbouring windows that have the same smallest
hash among their short grams. Equal windows lie in runs with the same gram,
whatever surrounds them, and most runs of a corpus share their gram with no other:

1. Runs that occur as a whole more than once are found by counting.
2. Different runs with the same gram are gathered, with runs that repeat a window
   inside themselves, as periodic texts do, and their suffixes sorted. Among
   suffixes that share their first ``length`` bytes, the previous smaller position in
   suffix order is the earlier match, and the next one the later match.
3. A gram with very many different runs is dealt out over several tasks. Each sorts
   its own suffixes. The windows left unmatched are cut into runs again, this time by
   a gram nearly as long as a window, and only those that share one are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

_GRAM = 32
_RUNS_PER_TASK = 1024
_BATCH_BYTES = 4 << 20

_random = np.random.default_rng(20)
_BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 2 * int(_random.integers(0, 1 << 62)) + 1
_MIX = 2 * int(_random.integers(0, 1 << 62)) + 1


def _joined(hashes: np.ndarray, size: int, step: int) -> np.ndarray:
    """Hashes of strings of ``size + step`` bytes from those of ``size`` bytes (``step`` at most ``size``)."""
    factor = np.uint64(pow(_BASE, 2 * size + step, 1 << 64))
    mixed = hashes[: len(hashes) - step] * factor + hashes[step:]
    return mixed ^ (mixed >> np.uint64(31))


def _hashes(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every string of ``gram`` bytes and of every window of ``data``."""
    hashes, size, grams = _BYTES[data], 1, None
    for end in (gram, length):
        while size < end:
            step = min(size, end - size)
            hashes, size = _joined(hashes, size, step), size + step
        grams = hashes * np.uint64(_MIX) if grams is None else grams
    return grams, hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[: len(values) - step], values[step:]), size + step
    return values


def _repeating(grams: np.ndarray, windows: np.ndarray, least: np.ndarray, first: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Whether a run holds some window twice. Its smallest gram then occurs twice too, which is rare."""
    sizes = count + width - 1
    begins = sizes.cumsum() - sizes
    smallest = grams[np.repeat(first - begins, sizes) + np.arange(sizes.sum())] == np.repeat(least[first], sizes)
    again = np.add.reduceat(smallest, begins, dtype=np.int64) > 1 if len(first) else np.zeros(0, bool)
    for i in np.flatnonzero(again):
        again[i] = len(np.unique(windows[first[i] : first[i] + count[i]])) < count[i]
    return again


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of windows, gram and hash of every run, and whether it repeats a window."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return *(np.zeros(0, np.int64),) * 5, np.zeros(0, bool)
    grams, windows = _hashes(data, length, _GRAM)
    least = _smallest(grams, length - _GRAM + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[: len(windows)] == owner[length - 1 :]
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1] | (owner[1 : len(windows)] != owner[: len(windows) - 1])]
    starts = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    # Periodic texts give endless runs; cut, their two outer windows cover them again.
    parts = -(-(ends - starts) // length)
    first = np.repeat(starts, parts) + length * (np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts))
    count = np.minimum(length, np.repeat(ends, parts) - first)
    outline = (windows[first] * np.uint64(_MIX) + windows[first + count - 1]) * np.uint64(_BASE) + count.astype(np.uint64)
    number = owner[first]
    again = _repeating(grams, windows, least, first, count, length - _GRAM + 1)
    return number, first - (sizes.cumsum() - sizes)[number], count, least[first].view(np.int64), outline.view(np.int64), again


def _in_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows and their encoded texts in portions of a few megabytes."""
    for frame in frames:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in frame["text"]]
        ends = np.cumsum([len(t) for t in texts])
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // _BATCH_BYTES)) + 1):
            yield frame.iloc[part], [texts[i] for i in part]


def suffix_classes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` ordered by their first ``length`` bytes, and each suffix's rank.

    Suffixes that share those bytes have one rank and stand in order of position.
    Sorts by 8 bytes, then doubles the sorted length by comparing pairs of ranks.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    key = sum((padded[i : i + len(data)] << np.uint64(56 - 8 * i) for i in range(8)), np.uint64(0))
    size = 8
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])] if len(data) else 0
        if size >= length:
            return order, rank
        step = min(size, length - size)
        later = np.r_[rank[step:] + np.uint64(1), np.zeros(min(step, len(data)), np.uint64)]
        key, size = rank << np.uint64(32) | later, size + step


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges covered by windows at ``starts``, joined where the starts are neighbours."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]] + length


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``nameless, id, text``: both first columns together tell documents apart.

    Rows with a null id are ``nameless`` and numbered. They are written down, so that
    every later step sees the same numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    nameless = texts.where("id is null").select(F.lit(True).alias("nameless"), F.monotonically_increasing_id().alias("id"), "text")
    return texts.where("id is not null").select(F.lit(False).alias("nameless"), "id", "text").union(saved(nameless, "nameless-texts"))


def _not_first() -> Column:
    """Whether a row lies elsewhere than the first occurrence."""
    return F.struct("nameless", "id", "start") != F.struct("first.nameless", "first.id", "first.start")


def _recurring(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _matches(data: np.ndarray, candidates: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows at ``candidates`` have an earlier match there, and which a later one, by suffix order."""
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    if len(candidates):
        # Only the bytes under candidates are sorted; each stretch of them stays in one piece.
        cut = np.flatnonzero(np.diff(candidates) >= length) + 1
        begins, ends = candidates[np.r_[0, cut]], candidates[np.r_[cut - 1, len(candidates) - 1]] + length
        sizes = ends - begins
        places = np.repeat(begins - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
        wanted = np.zeros(len(data), bool)
        wanted[candidates] = True
        order, rank = suffix_classes(data[places], length)
        order = order[wanted[places[order]]]
        same = rank[order][1:] == rank[order][:-1]
        earlier[places[order[1:][same]]] = True
        later[places[order[:-1][same]]] = True
    return earlier, later


def _compare(rows: pd.DataFrame, length: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Repeated windows among different runs; for divided grams also the windows left to compare."""
    rows = rows.sort_values(["nameless", "id", "start"])
    sizes = rows["piece"].map(len).to_numpy()
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    owner = np.repeat(np.arange(len(rows)), sizes)
    begins = sizes.cumsum() - sizes
    whole = np.arange(len(data)) - begins[owner] <= sizes[owner] - length
    core = length * 9 // 10
    cores, windows = _hashes(data, length, core)
    # Equal windows have equal hashes, so a window whose hash occurs once needs no sorting.
    candidates = np.flatnonzero(whole)
    earlier, later = _matches(data, candidates[_recurring(windows[candidates])], length)
    nameless, ids, starts = (rows[c].to_numpy() for c in ("nameless", "id", "start"))
    found = np.flatnonzero(earlier if keep_first else earlier | later)
    # Windows of neighbouring rows must not be joined: their places differ by at least the length.
    if len(found):
        begin, end = _spans(found, length)
        of = owner[begin]
        yield pd.DataFrame({"nameless": nameless[of], "id": ids[of], "start": starts[of] + begin - begins[of], "end": starts[of] + end - begins[of], "gram": 0, "windows": None})
    left = np.flatnonzero(whole & ~earlier & (rows["tasks"].to_numpy() > 1)[owner])
    if len(left):
        least = _smallest(cores, length - core + 1)[left].view(np.int64)
        cut = np.flatnonzero((np.diff(left) != 1) | (least[1:] != least[:-1])) + 1
        first = np.r_[0, cut]
        of = owner[left[first]]
        start = starts[of] + left[first] - begins[of]
        yield pd.DataFrame({"nameless": nameless[of], "id": ids[of], "start": start, "end": -1, "gram": least[first], "windows": np.split(windows[left].view(np.int64), cut)})


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, start, end``: byte ranges covered by repeated windows. Ranges may overlap.

    With ``keep_first`` the first occurrence of a window, by id and place, stays out.
    ``length`` is at least 64. Ids are longs; rows that share an id are taken as copies
    of one document, but each row with a null id as a document of its own, after all
    others. Null texts count as empty.
    """
    spans = _keyed_spans(_keyed(docs, id_col, text_col), length, keep_first)
    return spans.select(F.when(~F.col("nameless"), F.col("id")).alias("id"), "start", "end")


def _keyed_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``nameless, id, start, end``: the ranges of ``repeated_spans`` for the rows of ``_keyed``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, part in _in_batches(frames):
            number, start, windows, gram, outline, again = _runs(part, length)
            yield pd.DataFrame({"nameless": rows["nameless"].to_numpy()[number], "id": rows["id"].to_numpy()[number], "start": start, "windows": windows, "gram": gram, "outline": outline, "again": again})

    runs = saved(texts.mapInPandas(cut, "nameless boolean, id long, start int, windows int, gram long, outline long, again boolean"), "runs")
    distinct = runs.groupBy("gram", "outline").agg(
        F.min(F.struct("nameless", "id", "start", "windows")).alias("first"), F.count("*").alias("copies"), F.max("again").alias("again")
    )
    distinct = saved(distinct, "runs-distinct")
    several = distinct.where("copies > 1").select("gram", "outline", "first")
    copied = runs.join(several, ["gram", "outline"])
    if keep_first:
        copied = copied.where(_not_first())
    copied = copied.select("nameless", "id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    shared = distinct.groupBy("gram").agg(F.count("*").alias("different"), F.max("again").alias("any")).where("different > 1 or any").drop("any")
    tasks = F.ceil(F.col("different") / _RUNS_PER_TASK).cast("int")
    pieces = (
        distinct.join(shared, "gram")
        .select("gram", "first.*", tasks.alias("tasks"), F.pmod("outline", tasks).alias("task"))
        .join(texts.where(F.octet_length("text") >= length), ["nameless", "id"])
        .select("gram", "task", "tasks", "nameless", "id", "start", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + length - 1).alias("piece"))
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = (frame["gram"] == frame["gram"].iat[-1]) & (frame["task"] == frame["task"].iat[-1]) if len(frame) else slice(0)
            held = frame[last]
            if len(held) < len(frame):
                yield from _compare(frame[~last], length, keep_first)
        if held is not None and len(held):
            yield from _compare(held, length, keep_first)

    compared = saved(
        pieces.repartition("gram", "task").sortWithinPartitions("gram", "task").mapInPandas(compare, "nameless boolean, id long, start long, end long, gram long, windows array<long>"),
        "runs-compared",
    )
    left = compared.where("end < 0")
    shared = left.groupBy("gram").agg(F.count("*").alias("runs")).where("runs > 1").select("gram")
    left = left.join(shared, "gram").select("nameless", "id", "gram", "start", F.posexplode("windows").alias("place", "window"))
    left = left.withColumn("start", F.col("start") + F.col("place"))
    counts = left.groupBy("gram", "window").agg(F.count("*").alias("places"), F.min(F.struct("nameless", "id", "start")).alias("first")).where("places > 1")
    across = left.join(counts, ["gram", "window"])
    if keep_first:
        across = across.where(_not_first())
    found = compared.where("end >= 0").select("nameless", "id", "start", "end")
    return copied.union(found).union(across.select("nameless", "id", "start", F.col("start") + length))


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, kept, n_bytes, spans``: each document's remaining bytes and its removed byte ranges.

    ``kept`` is binary, since a cut may fall inside a character. See ``repeated_spans``.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, sizes, removed = [], [], []
            for text, spans in zip(frame["text"], frame["spans"]):
                data, done, pieces, joined = (text or "").encode("utf-8", "surrogatepass"), 0, [], []
                for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                    if joined and start <= joined[-1]["end"]:
                        joined[-1]["end"] = max(end, joined[-1]["end"])
                    else:
                        joined.append({"start": start, "end": end})
                for span in joined:
                    pieces.append(data[done : span["start"]])
                    done = span["end"]
                kept.append(b"".join([*pieces, data[done:]]))
                sizes.append(len(data))
                removed.append(joined)
            yield pd.DataFrame({"nameless": frame["nameless"], "id": frame["id"], "kept": kept, "n_bytes": sizes, "spans": pd.Series(removed, dtype=object)})

    texts = _keyed(docs, id_col, text_col)
    spans = _keyed_spans(texts, length, keep_first).distinct()
    spans = spans.groupBy("nameless", "id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = texts.join(spans, ["nameless", "id"], "left").mapInPandas(
        cut, "nameless boolean, id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>"
    )
    return rows.select(F.when(~F.col("nameless"), F.col("id")).alias(id_col), "kept", "n_bytes", "spans")
