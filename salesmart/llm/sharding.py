"""Range shards of equal size by histogram sort.

Rows are ordered by a hash of their group key and then by id, so that members of
one group lie together. The boundaries between shards are found without sorting:
each round counts the exact bytes that fall between evenly spaced probes, and
the next round probes only the gap that holds a boundary, until every boundary is
within the tolerance of its target. Then the rows are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

_PROBES = 2048


@dataclass
class _Search:
    """The gap in which one boundary lies: keys from ``low`` up to and with ``high``.

    ``below`` bytes come before the gap. ``group`` is set when the gap is one
    hash value, whose rows are then split by id.
    """

    target: int
    low: int
    high: int
    below: int = 0
    group: int | None = None
    found: tuple[int, int] | None = None


def _gap_counts(rows: DataFrame, gaps: list[tuple[int | None, int, int]]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Bytes, lowest and highest key in each cell between the probes of every gap."""
    cells = []
    for number, (group, low, high) in enumerate(gaps):
        key = F.col("_hash") if group is None else F.col("_id")
        inside = key.between(low, high) if group is None else (F.col("_hash") == group) & key.between(low, high)
        # The difference of two longs may overflow in wide gaps, where doubles are exact enough.
        distance = key - F.lit(low) if high - low < 1 << 62 else key.cast("double") - float(low)
        offset = distance / float((high - low) // _PROBES + 1)
        cells.append(F.when(inside, F.struct(F.lit(number).alias("gap"), F.floor(offset).cast("int").alias("cell"), key.alias("key"))))
    found = (
        rows.select("_size", F.explode(F.array_compact(F.array(*cells))).alias("c"))
        .groupBy("c.gap", "c.cell")
        .agg(F.sum("_size"), F.min("c.key"), F.max("c.key"))
    )
    return {(r[0], r[1]): (r[2], r[3], r[4]) for r in found.collect()}


def find_splitters(rows: DataFrame, shards: int, tolerance: int) -> list[tuple[int, int]]:
    """Boundaries between ``shards`` ranges of ``rows`` (``_hash, _id, _size``).

    Shard i holds the rows whose (hash, id) is above boundary i - 1 and not above
    boundary i. The bytes up to a boundary differ from its target by at most
    ``tolerance``, or by the size of the row there if that is larger. A boundary
    only splits a group where the tolerance does not allow to keep it whole.
    """
    total, low, high, last = rows.agg(F.sum("_size"), F.min("_hash"), F.max("_hash"), F.max("_id")).first()
    if total is None:
        return []
    searches = [_Search(round(total * i / shards), low, high) for i in range(1, shards)]
    while open_ := [s for s in searches if s.found is None]:
        gaps = list(dict.fromkeys((s.group, s.low, s.high) for s in open_))
        counts = _gap_counts(rows, gaps)
        for search in open_:
            gap = gaps.index((search.group, search.low, search.high))
            below, before = search.below, None
            for cell in sorted(c for g, c in counts if g == gap):
                size, first, final = counts[gap, cell]
                if below + size >= search.target:
                    break
                below, before = below + size, final
            over, under = below + size - search.target, search.target - below
            whole = final if over <= under or before is None else before
            if min(over, under if before is not None else over) <= tolerance or (first == final and search.group is not None):
                search.found = (whole, last) if search.group is None else (search.group, whole)
            elif first == final:
                ids = rows.where(F.col("_hash") == first).agg(F.min("_id"), F.max("_id")).first()
                search.group, search.low, search.high, search.below = first, ids[0], ids[1], below
            else:
                search.low, search.high, search.below = first, final, below
    return [s.found for s in searches]


def balanced_shards(
    docs: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    id_col: str = "doc_id",
    tolerance: float = 0.002,
    slices: int = 8,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold nearly equal sums of ``size``, a positive long. Rows with equal
    ``group`` share a shard unless keeping them together would miss the target by
    more than ``tolerance`` of a shard's size. ``id_col`` is a long that orders the rows of a
    group; null ids count as the lowest long. Rows equal in both stay together.
    Every shard is written by ``slices`` tasks. An empty table stays empty. Columns
    of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    # The row travels as one value, so its column names meet none of those below.
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in ("shard", "slot")]).alias("_doc"),
        size.cast("long").alias("_size"),
        F.xxhash64(group).alias("_hash"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("_id"),
    )
    sizes = saved(keyed.select("_hash", "_id", "_size"), "shard-sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    splitters = find_splitters(sizes, shards, int(tolerance * total / shards))
    above = [(F.col("_hash") > h) | ((F.col("_hash") == h) & (F.col("_id") > i)) for h, i in splitters]
    shard = sum((a.cast("int") for a in above), F.lit(0))
    placed = saved(
        keyed.withColumn("_part", shard * slices + F.pmod(F.xxhash64("_hash", "_id"), F.lit(slices)).cast("int"))
        .repartition(shards * slices, "_part")
        .sortWithinPartitions("_part")
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_size", "_hash", "_id"),
        "shards",
    )
    rows = {r[0]: (r[1], r[2]) for r in placed.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()}
    shifts, slot = [], 0
    for part in range(shards * slices):
        slot = slot if part % slices else 0
        first, count = rows.get(part, (0, 0))
        shifts.append(F.lit(slot - first).cast("long"))
        slot += count
    slots = F.col("_row") + F.get(F.array(*shifts), F.col("_part"))
    return placed.select("_doc.*", F.floor(F.col("_part") / slices).cast("int").alias("shard"), slots.alias("slot"))
