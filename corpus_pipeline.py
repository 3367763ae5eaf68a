"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, source_dir)``,
where ``docs`` has the columns of the documents table, and works on everything
the stage before it kept. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import mixing, packing, pii, quality, queries, simhash
from salesmart.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the folder's labels takes for toxic."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return quality.scored(rows, queries.toxicity_model(spark, source_dir)).where("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each SimHash group: one with the smallest id, or without an id if none has any.

    Ids may be null or repeated, so rows are told apart by a number of their own.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    texts = rows.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = simhash.near_duplicates(texts, words=3, radius=3, id_col="row").select("row", "component_id")
    members = texts.select("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("rank")).join(groups, "row")
    first = members.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    dropped = members.join(first, "component_id").where(F.col("row") != F.col("first.row")).select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return pii.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat small sources and thin out large ones, and deal the documents out in random order."""
    return mixing.mixed(docs, queries.SOURCE_EXPONENT, numbered=False)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048."""
    return packing.packed(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents table of ``source_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"pipeline-{name}")
    return docs
