"""Finds stretches of a text that repeat themselves: the same few words, lines or paragraphs over and over.

A run is a stretch of words that equals itself moved by its smallest period and that
holds the period at least twice. Every completed block of 1, 2, 4, ... words has a
catcher, which watches the words that follow for the block to come again at a distance
between twice and four times its size. Comparing what stands before and after both
places then shows the whole stretch that keeps this distance. If it is long enough, it
holds a square, and squares of one stretch merge into one run. A run always holds such
a block in its first period, so none is missed.

The catchers of one size are advanced together over all documents of an Arrow batch.
Blocks are compared by number: equal blocks have equal numbers at every size, so
nothing depends on hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_AT_ONCE = 500_000
_RUNS = "array<struct<start:int,length:int,period:int>>"
_KEPT = "array<struct<start:int,end:int>>"


class _Blocks:
    """Numbers for all blocks of 1, 2, 4, ... words of a sequence; ``sizes`` ends at half the longest document."""

    def __init__(self, words: np.ndarray, longest: int):
        self.words, self.numbers = words, [words]
        while 4 << (len(self.numbers) - 1) <= longest:
            last, size = self.numbers[-1], 1 << (len(self.numbers) - 1)
            pairs = last[:-size] * (int(last.max()) + 1) + last[size:]
            self.numbers.append(pd.factorize(pairs)[0].astype(np.int64))

    def _equal(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        numbers = self.numbers[level]
        inside = (a >= 0) & (b < len(numbers))
        return inside & (numbers[np.where(inside, a, 0)] == numbers[np.where(inside, b, 0)])

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a < b``."""
        count = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.numbers))):
            for _ in range(2):
                count += self._equal(level, a + count, b + count).astype(np.int64) << level
        return count

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; ``a < b``."""
        count = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.numbers))):
            for _ in range(2):
                size = 1 << level
                count += self._equal(level, a - count - size, b - count - size).astype(np.int64) << level
        return count


def _caught(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that come again, and at which distance, for all catchers of one size."""
    blocks = numbers[::size]
    ahead = np.concatenate([numbers, np.full(5 * size, -1, np.int64)])[2 * size - 1 :]
    seen = np.lib.stride_tricks.sliding_window_view(ahead, 2 * size)[::size][: len(blocks)] == blocks[:, None]
    # Where the block before came again at the same distance, its catcher has the same stretch.
    seen[1:] &= ~seen[:-1]
    block, distance = np.nonzero(seen)
    return block * size, distance + 2 * size - 1


def _runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Rows of start, end and period for all runs of at least ``least`` words."""
    blocks = _Blocks(words, longest)
    found = [np.zeros((0, 3), np.int64)]
    for level, numbers in enumerate(blocks.numbers):
        block, period = _caught(numbers, 1 << level)
        start = block - blocks.alike_before(block, block + period)
        end = block + period + blocks.alike_after(block, block + period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.stack([start[long], end[long], period[long]], axis=1))
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # A multiple of the period gives the same stretch again.
    first = np.ones(len(every), bool)
    first[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    return every[first]


def _lists(owners: np.ndarray, rows: int, **columns: np.ndarray) -> pa.Array:
    """One list of structs per document from columns sorted by document."""
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    values = [pa.array(c.astype(np.int32)) for c in columns.values()]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, list(columns)))


def _search(texts: pa.ListArray, least: int) -> pa.StructArray:
    """Runs and kept stretches of a few documents."""
    lengths = np.diff(texts.offsets.to_numpy())
    count, documents = int(lengths.sum()), len(lengths)
    codes = texts.flatten().dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    # Each document ends in a mark of its own, which no run can cross.
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = np.full(count + documents, -1, np.int64)
    words[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(count)] = codes
    marks = starts + lengths
    words[marks] = codes.max(initial=0) + 1 + np.arange(documents)
    found = _runs(words, int(lengths.max(initial=0)), least)
    start, end, period = found.T
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    owner = np.searchsorted(marks, start)
    runs = _lists(owner, documents, start=start - starts[owner], length=end - start, period=period)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    kept[marks] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    owner = np.searchsorted(marks, first)
    stretches = _lists(owner, documents, start=first - starts[owner], end=last - starts[owner])
    return pa.StructArray.from_arrays([runs, stretches], ["runs", "kept"])


def _parts(lengths: np.ndarray) -> Iterator[slice]:
    """Slices of consecutive documents with a bounded number of words, or of a single longer one."""
    start = total = 0
    for i, length in enumerate(lengths):
        if total and total + length > _WORDS_AT_ONCE:
            yield slice(start, i)
            start, total = i, 0
        total += length + 1
    yield slice(start, len(lengths))


def words(text: str) -> Column:
    """The words of a text column, split at ASCII white space; none for null."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def with_runs(docs: DataFrame, words_col: str = "words", least: int = 12) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, which replace columns of these names.

    ``words_col`` holds the words of each document; null counts as none, and a null word
    as a word of its own. ``runs`` are all runs of at least ``least`` words by start and
    period. ``collapsed`` are the words that are left when every run keeps only its first
    period.
    """
    @F.arrow_udf(f"struct<runs:{_RUNS},kept:{_KEPT}>")
    def search(texts: pa.Array) -> pa.Array:
        lengths = np.diff(texts.offsets.to_numpy())
        return pa.concat_arrays([_search(texts[part], least) for part in _parts(lengths)])

    words = F.coalesce(F.col(words_col), F.array().cast("array<string>"))
    searched = docs.withColumn("runs", search(words))
    stretches = F.transform(F.col("runs")["kept"], lambda s: F.slice(words, s["start"] + 1, s["end"] - s["start"]))
    return searched.withColumn("collapsed", F.flatten(stretches)).withColumn("runs", F.col("runs")["runs"])
