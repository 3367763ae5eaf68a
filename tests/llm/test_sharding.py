"""Shards are complete, gapless and of nearly equal size, whatever the groups."""

from corpus import documents, odd_texts
from pyspark.sql import functions as F

from salesmart.llm.sharding import balanced_shards


def _shards(df, shards=4, **options):
    sized = df.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    rows = balanced_shards(sized, shards, F.col("size"), F.coalesce("text", F.lit("")), **options).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for part in by_shard.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    return rows, {k: sum(r["size"] for r in part) for k, part in by_shard.items()}


def test_many_small_rows_give_equal_bytes_and_whole_groups(spark):
    texts = [f"text number {i % 1500:05d}" for i in range(3000)]
    rows, sizes = _shards(documents(spark, texts), tolerance=0.01)
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    assert set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / 4 + 40
    homes = {}
    for r in rows:
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) == 0


def test_a_group_larger_than_a_shard_is_split(spark):
    texts = ["the same text"] * 2000 + [f"other text {i}" for i in range(500)]
    _, sizes = _shards(documents(spark, texts))
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values())


def test_odd_rows_and_clashing_columns(spark):
    texts = odd_texts()
    df = documents(spark, texts).withColumns({"shard": F.lit("mine"), "slot": F.lit("mine")})
    rows, _ = _shards(df)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))


def test_empty_table(spark):
    assert _shards(documents(spark, ["x"]).limit(0))[0] == []
