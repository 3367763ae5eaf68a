"""The corpus operators applied to a folder of Parquet tables.

Each function takes ``(spark, source_dir)`` and returns one DataFrame over the
whole table, with digests in place of texts so that results are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, epsilon_join, mixing, packing, pii, quality, repeats, sharding, simhash, topk, toxicity, whitening
from salesmart.llm.storage import saved

SHARDS = 16
SOURCE_EXPONENT = 0.5


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    digests = _documents(spark, source_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    shards = sharding.balanced_shards(digests, SHARDS, F.col("size"), F.col("text_hash"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned out, in random order."""
    return mixing.mixed(_documents(spark, source_dir), SOURCE_EXPONENT)


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return piece_digests(packing.packed(_documents(spark, source_dir), tokenizer_file()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their tokens."""
    return pieces.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    base = ("email", "ip", "card", "phone")
    found = pii.detect(_documents(spark, source_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(_documents(spark, source_dir), words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, and its group."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    groups = epsilon_join.near_vectors(vectors, cosine=0.9, vector_col="embedding")
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector by integer inner product."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    found = topk.exact_top_k(vectors.where(finite).withColumn("whole", whole), F.col("vec_id") % 100 == 0, k=10, vector_col="whole")
    return found.select("query_id", "rank", "vec_id", "score")


def _labelled(spark: SparkSession, source_dir: str, label: str, learned: Column, sample: int) -> DataFrame:
    """``text, label`` of a sample of the documents with labels, among those that may be learned from."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(learned).select("doc_id", F.col(label).alias("label"))
    return quality.labelled_texts(_documents(spark, source_dir), labels, sample)


def _part(of: int) -> Column:
    """A fixed part number below ``of`` for every document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, by a model trained on three quarters of the labels."""
    model = quality.fit(_labelled(spark, source_dir, "quality", _part(4) != 2, quality.SAMPLE))
    scores = quality.scored(_documents(spark, source_dir).select("doc_id", "text"), model)
    return scores.select("doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model trained on four fifths of the labels."""
    return toxicity.fit(_labelled(spark, source_dir, "toxic", _part(5) != 0, toxicity.SAMPLE))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model trained on four fifths of the labels."""
    scores = quality.scored(_documents(spark, source_dir).select("doc_id", "text"), toxicity_model(spark, source_dir))
    return scores.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur twice anywhere."""
    cut = repeats.without_repeats(_documents(spark, source_dir), length=200, keep_first=False)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of ten words of the benchmark, and whose passages they are."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    marked = decontamination.contamination(_documents(spark, source_dir).select("doc_id", "text"), benchmark, window=10)
    hits = F.aggregate("benchmark_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_sort(F.transform("benchmark_items", lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, in units of 1/256."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    rows = whitening.whole_vectors(vectors, scale=256).select("vec_id", "whole")
    distinct = saved(rows.select("whole").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, components=4)
    error = whitening.identity_error(distinct, model)
    # sum((n x - S)^2) from sums that fit a long each; the result is null where it does not.
    n, sums = F.lit(model.count).cast("decimal(19,0)"), F.array(*map(F.lit, model.sums)).cast("array<bigint>")
    add = lambda total, x: total + x
    squares = F.aggregate(F.transform("whole", lambda x: x * x), F.lit(0).cast("long"), add)
    products = F.aggregate(F.zip_with("whole", sums, lambda x, s: x.cast("decimal(19,0)") * s), F.lit(0).cast("decimal(38,0)"), lambda t, x: (t + x).cast("decimal(38,0)"))
    constant = F.lit(str(sum(s * s for s in model.sums))).cast("decimal(38,0)")
    deviation = (n * (n * squares - 2 * products) + constant).try_cast("long")
    scored = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened("whole", model)).alias("place", "whitened"))
    shares = F.array(*map(F.lit, model.shares.tolist())).cast("array<double>")
    return scored.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
