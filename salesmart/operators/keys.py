"""Gap-free surrogate keys 1..n in a defined total order, computed in parallel.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task. Instead the rows are range-partitioned and sorted on the order
key, each row gets its position inside its partition, and the partition sizes
(one row per partition, a bound fixed by the partition count) are turned into
running offsets and broadcast back. The sorted rows are checkpointed first so
that partition contents, and therefore the numbering, cannot change if a task
is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column | str], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n by ``order``, which must be a total order."""
    ordered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    partition = F.shiftright(F.col("_pos"), _ROW_BITS)
    sizes = ordered.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    row_in_partition = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = ordered.withColumn("_part", partition).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (F.col("_offset") + row_in_partition + 1).cast("long")).drop(
        "_part", "_pos", "_offset"
    )
