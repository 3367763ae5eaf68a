"""Readers for the warehouse's raw input tables stored as Parquet.

Each table is read with its fixed schema's columns only, so Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas

TABLES = {
    "txn_rows": schemas.TXN_ROWS,
    "rep_roster": schemas.REP_ROSTER,
    "file_manifest": schemas.FILE_MANIFEST,
    "country_regions": schemas.COUNTRY_REGIONS,
}


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of a load: transaction lines, rep roster, file list, regions."""

    txn_rows: DataFrame
    rep_roster: DataFrame
    file_manifest: DataFrame
    country_regions: DataFrame


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, projected to its declared columns."""
    schema = TABLES[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """All four raw inputs from ``source_dir/<table>.parquet``."""
    return Inputs(**{name: read_table(spark, source_dir, name) for name in TABLES})
