"""Gap-free numbering against a brute-force enumeration, under different layouts."""

import random

from pyspark.sql import functions as F

from salesmart.operators.keys import number_rows


def test_numbering_matches_sorted_enumeration(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["b", "a", "c"]), rng.randrange(5), i) for i in range(500)]
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    for partitions in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        df = spark.createDataFrame(rows, "k string, f int, n int").repartition(partitions)
        got = number_rows(df, [F.col("k"), F.col("f"), F.col("n")], "id").collect()
        assert {(r.k, r.f, r.n): r.id for r in got} == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_numbering_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")], "id").count() == 0


def test_numbering_with_descending_keys_and_nulls(spark):
    rows = [(None, 3), ("x", 1), ("x", 2), ("a", 2), (None, 1), ("a", 9)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = number_rows(df, [F.asc("k"), F.desc("v")], "id").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", -r[1]))
    assert {(r.k, r.v): r.id for r in got} == {r: i + 1 for i, r in enumerate(ordered)}
