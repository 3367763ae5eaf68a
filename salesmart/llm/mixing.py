"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the corpus divided by its
present share. Every document is repeated a Poisson-distributed number of times
with that mean. The number comes from inverting the distribution at a hash of
the seed and the document's id, source and text, so a rerun gives the same corpus.
Rows equal in all three are numbered, and each gets a draw of its own. All copies
are then dealt out in a random order over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import checkpointed, saved

#: Highest mean of one draw; higher rates add several draws, so that the table of each stays short.
_MEAN_PER_DRAW = 8.0
_TERMS = 48
_MOST_BROADCAST = 10_000


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson distribution of ``mean``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add)["steps"]


def repetition_rates(docs: DataFrame, weights: DataFrame | float, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Return ``source, bytes, weight, rate`` for every source of ``docs``.

    ``weights`` is a table ``source, weight``, or an exponent: then a source weighs
    its bytes to that power, which evens out large and small sources below 1.
    The rates keep the expected size of the corpus. Sources without a weight, or
    with one that is not positive, get rate 0. Rows without a source form one.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))
    if isinstance(weights, DataFrame):
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        sources = sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    else:
        sources = sources.withColumn("weight", F.pow("bytes", F.lit(float(weights))))
    sources = checkpointed(sources)
    total = sources.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_bytes"), F.col("all_weight") * F.col("bytes"))
    return sources.join(F.broadcast(total)).select("source", "bytes", "weight", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _numbered_twins(docs: DataFrame) -> DataFrame:
    """Add ``_twin``, which numbers the rows with the same ``_key`` from 1.

    Twins are numbered within their partitions first, so that very many of them are
    never gathered in one task.
    """
    repeated = checkpointed(docs.groupBy("_key").count().where("count > 1").select("_key"))
    keys = repeated.count()
    if not keys:
        return docs.withColumn("_twin", F.lit(1).cast("long"))
    if keys <= _MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    single = docs.join(repeated, "_key", "left_anti").withColumn("_twin", F.lit(1).cast("long"))
    twins = docs.join(repeated, "_key", "left_semi").withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    twins = saved(twins, "twins")
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = twins.groupBy("_key", "_part").agg(F.count("*").alias("_rows"))
    parts = parts.select("_key", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_key", "_part").orderBy("_at"))
    twins = twins.withColumn("_twin", place).join(parts, ["_key", "_part"]).withColumn("_twin", F.col("_before") + F.col("_twin"))
    return single.unionByName(twins.select(single.columns))


def mixed(
    docs: DataFrame,
    weights: DataFrame | float,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    numbered: bool = True,
) -> DataFrame:
    """``docs`` repeated to the target ``weights`` (see ``repetition_rates``) in random order.

    Adds ``copy`` (1 for a row's first copy) and ``copies``. Rows drawn zero times
    are absent; that is how a source above its target shrinks. Every row has its own
    draw, also where ids are null or repeated. Columns of ``docs`` named ``copy`` or
    ``copies`` are replaced; without ``numbered`` they stay and none are added.
    """
    rates = checkpointed(repetition_rates(docs, weights, source_col, text_col).select("source", "rate"))
    draws = F.greatest(F.ceil(F.col("rate") / _MEAN_PER_DRAW), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("_source"), draws.alias("_draws"), _poisson_steps(F.col("rate") / draws).alias("_steps"))
    if rates.count() <= _MOST_BROADCAST:
        tables = F.broadcast(tables)

    def drawn(total: Column, draw: Column) -> Column:
        at = _uniform(F.lit(seed), F.col("_key"), F.col("_twin"), draw)
        return total + F.size(F.filter("_steps", lambda step: step <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), drawn)
    added = ["copy", "copies"] if numbered else []
    # The row travels as one value, so its column names meet none of those below.
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in added]).alias("_row")
    rows = docs.select(row, F.col(source_col).alias("_from"), F.xxhash64(id_col, source_col, text_col).alias("_key"))
    return (
        _numbered_twins(rows).join(tables, F.col("_from").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("_place", F.xxhash64(F.lit(seed), F.lit("place"), F.col("_key"), F.col("_twin"), F.col("copy")))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select("_row.*", *added)
    )
