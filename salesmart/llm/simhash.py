"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every document gets a 64-bit fingerprint from its word shingles. Two documents
are linked when their fingerprints differ in at most ``radius`` bits. Links are
searched in BK-trees, whose children are keyed by their integer Hamming distance
to the parent: a search only follows the edges within the radius.

One tree over all fingerprints would visit most of its nodes, so the trees are
sharded. The 64 bits are cut into ``radius + 2`` blocks; two fingerprints within
the radius agree in at least two whole blocks. Each pair of blocks, with its
value, names a shard, and linked fingerprints always meet in some shard. Equal
fingerprints are merged before the search, so copies cost nothing there. A shard
of very many fingerprints, as a large family of near copies makes, is cut into
parts; every two parts then share a tree, so that links across parts are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import saved

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEED = 42
_LEAF = 32
_PART = 8192


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of ``text``: a bit is set when over half of the shingle hashes set it.

    A shingle is ``words`` consecutive words with A-Z in lower case, joined by
    single spaces; repeated shingles count each time. A shorter text is one
    shingle, and a text without words (or null) has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    spans = zip([0, *ends], ends[words - 1 :]) if len(parts) >= words else [(0, len(line) + 1)]
    hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], _SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


class BKTree:
    """BK-tree over distinct 64-bit fingerprints; found members are taken out.

    Nodes with few members stay flat lists. ``take`` removes what it returns, so
    a walk through a whole component looks at each member's neighbours once.
    """

    def __init__(self, values: np.ndarray, members: np.ndarray):
        self.alive = True
        if len(members) <= _LEAF:
            self.members, self.pivot, self.children = members, None, {}
            return
        self.members, self.pivot, self.children = members[:0], members[0], {}
        rest = members[1:]
        distance = np.bitwise_count(values[rest] ^ values[self.pivot])
        order = np.argsort(distance, kind="stable")
        keys, starts = np.unique(distance[order], return_index=True)
        for key, part in zip(keys.tolist(), np.split(rest[order], starts[1:])):
            self.children[key] = BKTree(values, part)

    def take(self, values: np.ndarray, at: np.uint64, radius: int) -> list[int]:
        """Remove and return the members within ``radius`` bits of ``at``."""
        found: list[int] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if node.pivot is None:
                near = np.bitwise_count(values[node.members] ^ at) <= radius
                if near.any():
                    found += node.members[near].tolist()
                    node.members = node.members[~near]
                continue
            distance = int(np.bitwise_count(values[node.pivot] ^ at))
            if node.alive and distance <= radius:
                found.append(int(node.pivot))
                node.alive = False
            for key in range(distance - radius, distance + radius + 1):
                child = node.children.get(key)
                if child is not None:
                    if child.pivot is None and not len(child.members):
                        del node.children[key]
                    else:
                        stack.append(child)
        return found


def _stars(values: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Link every member of a shard to the smallest id that it reaches inside the shard."""
    if len(values) == 2:
        if int(values[0] ^ values[1]).bit_count() <= radius:
            yield int(ids[0]), int(ids[1])
        return
    tree = BKTree(values, np.arange(len(values)))
    for seed in range(len(values)):
        queue = tree.take(values, values[seed], 0)
        group = []
        while queue:
            at = queue.pop()
            group.append(at)
            queue += tree.take(values, values[at], radius)
        if len(group) > 1:
            low = int(ids[group].min())
            yield from ((int(ids[i]), low) for i in group if ids[i] != low)


def _block_masks(radius: int) -> list[int]:
    """One bit mask for each pair of the ``radius + 2`` blocks."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the ``id`` of distinct fingerprints ``bits`` within ``radius``.

    Not every pair is listed, but linked fingerprints are always connected.
    """
    trees = ["key", "shard", "low", "high"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            tree = batch[trees].to_numpy()
            starts = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]).any(1)])
            held = batch.iloc[starts[-1] :]
            yield links(batch, starts)
        if held is not None:
            yield links(held, np.array([0, len(held)]))

    def links(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        values, ids = batch["bits"].to_numpy().view(np.uint64), batch["id"].to_numpy()
        several = np.flatnonzero(np.diff(starts) > 1)
        rows = [link for i in several for link in _stars(values[starts[i] : starts[i + 1]], ids[starts[i] : starts[i + 1]], radius)]
        return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")

    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_block_masks(radius))])
    sharded = prints.select("id", "bits", F.inline(shards))
    parts = F.ceil(F.col("count") / _PART)
    large = saved(sharded.groupBy("shard", "key").count().where(F.col("count") > _PART).select("shard", "key", parts.alias("parts")), "large-shards")
    parts = F.coalesce("parts", F.lit(1))
    placed = (
        sharded.join(large, ["shard", "key"], "left")
        .select("id", "bits", "shard", "key", parts.alias("parts"), F.pmod(F.xxhash64("bits"), parts).alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .where("parts = 1 or part <> other")
        .select("id", "bits", "shard", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return placed.repartition(*trees).sortWithinPartitions(*trees).mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, bits, component_id``: one row for each row of ``docs``.

    ``bits`` is the fingerprint as a signed long and ``component_id`` the smallest
    id reachable over links, the document's own if it has none. Null and empty
    texts share fingerprint 0 and are linked like any others. Rows with a null id
    keep their fingerprint and get the smallest id linked to it, or null.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "bits": bits.view(np.int64)})

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = saved(texts.mapInPandas(prints, f"id {id_type}, bits long"), "fingerprints")
    distinct = every.groupBy("bits").agg(F.min("id").cast("long").alias("id"))
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), radius), "a", "b")
    classes = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").cast(id_type).alias("component_id")
    )
    return every.join(classes, "bits").select(F.col("id").alias(id_col), "bits", "component_id")
