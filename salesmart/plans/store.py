"""The stored warehouse: dimension, sales and fact tables as Parquet under one root.

Layout under ``root``::

    <table>/run=<run_id>/            what one run wrote of a table
    <table>/run=<run_id>/year=Y/     the same for sales and facts, which are stored by calendar year
    _commits/<run_id>/               one small JSON table per finished run

A run writes new folders only and commits last, by writing the list of folders
that make up each table from then on. Readers follow the newest commit. A run
stopped midway therefore changes nothing that readers see, an append or a
replaced year appears as a whole, and nothing an earlier run wrote is deleted.

Runs that overlap would undo each other's changes, since each lists the folders
it found. A run therefore refuses to commit when another one has committed since
it began; nothing is lost, and it can be started again.

A filter on ``year`` prunes the other years at the scan. Facts are stored with
their sale counts, so that later changes can be added to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import dimensions as D
from salesmart.operators import facts as FT
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.plans.pipeline import Pipeline
from salesmart.session import new_run_id, path_exists, remove_own_folder, scratch_dir, staged, subfolders, write_by
from salesmart.sources.tables import Inputs, read_inputs

LOAD_TABLES = ["rejects", "products", "countries", "customers", "reps", "country_dimension", "sales"]
FACT_TABLES = ["product_facts", "rep_facts"]
STORED_BY_YEAR = {"sales", "product_facts", "rep_facts"}

STORED = {
    "rejects": schemas.REJECTS,
    "products": schemas.PRODUCTS,
    "countries": schemas.COUNTRIES,
    "customers": schemas.CUSTOMERS,
    "reps": schemas.REPS,
    "country_dimension": schemas.COUNTRY_DIMENSION,
    "sales": schemas.SALES,
    "product_facts": schemas.PRODUCT_FACT_SUMS,
    "rep_facts": schemas.REP_FACT_SUMS,
    "loaded_files": schemas.LOADED_FILES,
    "first_lines": schemas.FIRST_LINES,
    "merged_names": schemas.MERGED_NAMES,
}

Folders = dict[str, list[str]]


class KeyConflictError(ValueError):
    """An append would store a sale key that is already stored."""


class OverlappingRunError(RuntimeError):
    """Another run has changed the warehouse since this one began."""


@dataclass
class Warehouse:
    """A warehouse root folder and the tables of its newest commit."""

    spark: SparkSession
    root: str
    _found: str | None = field(default=None, init=False, repr=False)

    def begin(self) -> str:
        """Start a change, before anything that it depends on is read; returns its run id."""
        run_id, self._found = new_run_id(), self._newest()[0]
        return run_id

    def folders(self) -> Folders:
        """Table name -> the folders (below ``root``) that make it up, by the newest commit; empty if none."""
        return self._newest()[1]

    def _newest(self) -> tuple[str, Folders]:
        """Run id and folders of the newest commit; an empty id if there is none."""
        commits = f"{self.root}/_commits"
        if not path_exists(self.spark, commits):
            return "", {}
        log = self.spark.read.option("recursiveFileLookup", "true").schema(
            "run_id string, table_name string, folders array<string>"
        ).json(commits)
        newest = log.agg(F.max("run_id")).scalar()
        rows = log.where(F.col("run_id") == newest).collect()
        return rows[0].run_id if rows else "", {r.table_name: list(r.folders) for r in rows}

    def commit(self, run_id: str, changed: Folders) -> None:
        """Publish the folders of the changed tables; all other tables stay as they are.

        Raises if another run has committed since ``begin``. Two commits within the
        same few seconds may both pass; jobs that start together need a scheduler's lock.
        """
        newest, current = self._newest()
        if newest > run_id or self._found not in (None, newest):
            raise OverlappingRunError(f"the warehouse at {self.root} was changed by run {newest}; start this run again")
        self._found = None
        rows = [(run_id, name, folders) for name, folders in sorted({**current, **changed}.items())]
        record = self.spark.createDataFrame(rows, "run_id string, table_name string, folders array<string>")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{run_id}")

    def write(self, run_id: str, name: str, df: DataFrame, year: int | None = None) -> list[str]:
        """Write rows of a table into the run's own folder, unseen until committed; returns the new folders.

        Rows that are all of one ``year`` are written to its folder without being dealt out by year.
        """
        folder = f"{name}/run={run_id}"
        rows = df.select(*STORED[name].names)
        if name not in STORED_BY_YEAR:
            rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
            return [folder]
        if year is not None:
            rows.drop("year").write.mode("errorifexists").parquet(f"{self.root}/{folder}/year={year}")
            return [f"{folder}/year={year}"]
        write_by(rows, "year", f"{self.root}/{folder}")
        return [f"{folder}/{year}" for year in subfolders(self.spark, f"{self.root}/{folder}")]

    def read(self, name: str, folders: list[str]) -> DataFrame:
        """The rows of a table in some of its folders, sale counts of facts included."""
        if not folders:
            return self.spark.createDataFrame([], STORED[name])
        paths = [f"{self.root}/{folder}" for folder in folders]
        stored = self.spark.read.schema(STORED[name]).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return stored.select(*STORED[name].names)

    def table(self, name: str) -> DataFrame:
        """A table as readers see it."""
        folders = self.folders()
        if name not in folders:
            raise KeyError(f"the warehouse at {self.root} has no committed table {name!r}")
        return as_reported(name, self.read(name, folders[name]))


def as_reported(name: str, stored: DataFrame) -> DataFrame:
    """Stored rows without what only later changes need."""
    if name == "rep_facts":
        return FT.with_mean_sale(stored)
    return stored.drop("sale_count") if name == "product_facts" else stored


def years_of(folders: list[str], years: set[int]) -> list[str]:
    """The folders that hold any of ``years``."""
    return [f for f in folders if int(f.rpartition("year=")[2]) in years]


def load_store(spark: SparkSession, inputs: Inputs, root: str, on_error: str = "quarantine",
               match_price: bool = True, with_facts: bool = False) -> Warehouse:
    """Load stage: validate, then write rejects, dimensions and year-partitioned sales.

    ``on_error="fail"`` raises before any table is written when a line breaks a
    rule; ``"quarantine"`` stores such lines with their reasons and loads the
    rest. With ``with_facts`` the fact tables are written in the same run.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    staging = f"{root}/_staging/{run_id}"
    try:
        if on_error == "fail":
            Q.require_no_rejects(Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest)))
        flagged = Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest))
        flagged.write.mode("errorifexists").option("compression", "zstd").parquet(staging)
        p = Pipeline(inputs, match_price, flagged=spark.read.parquet(staging))
        new: Folders = {}

        def store(name: str, df: DataFrame) -> DataFrame:
            new[name] = wh.write(run_id, name, df)
            return wh.read(name, new[name])

        store("rejects", p.rejects)
        store("loaded_files", Q.listed_files(inputs.file_manifest).withColumnRenamed("path", "file_name"))
        reps, products = store("reps", p.reps), store("products", p.products)
        firsts = store("first_lines", D.first_lines(p.accepted))
        countries = store("countries", D.dim_countries(firsts))
        customers = store("customers", D.dim_customers(firsts, countries))
        store("country_dimension", D.country_dimension(countries, inputs.country_regions))
        sales = store("sales", FT.resolve_sales(p.accepted, products, customers, match_price))
        if with_facts:
            store("product_facts", FT.product_fact_sums(sales, customers, products))
            store("rep_facts", FT.rep_fact_sums(sales, reps))
        wh.commit(run_id, new)
        return wh
    finally:
        if path_exists(spark, staging):
            remove_own_folder(spark, staging)


def build_warehouse(spark: SparkSession, inputs: Inputs, root: str, on_error: str = "quarantine",
                    match_price: bool = True) -> DataFrame:
    """Full refresh: rejects, five dimensions, partitioned sales and both fact tables.

    Returns one row per written table with its row count.
    """
    return table_counts(load_store(spark, inputs, root, on_error, match_price, with_facts=True), LOAD_TABLES + FACT_TABLES)


def build_fact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Model stage: read the stored dimensions and all sales partitions, write both fact tables.

    Returns one row per fact table with its row count and total revenue.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    sales = wh.table("sales")
    wh.commit(run_id, {
        "product_facts": wh.write(run_id, "product_facts", FT.product_fact_sums(sales, wh.table("customers"), wh.table("products"))),
        "rep_facts": wh.write(run_id, "rep_facts", FT.rep_fact_sums(sales, wh.table("reps"))),
    })
    return table_counts(wh, FACT_TABLES, with_revenue=True)


def table_counts(wh: Warehouse, names: list[str], with_revenue: bool = False) -> DataFrame:
    """Row counts (and optionally revenue totals) of stored tables, one row each."""
    folders, result = wh.folders(), None
    for name in names:
        measures = [F.count(F.lit(1)).alias("row_count")]
        if with_revenue:
            measures.append(F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"))
        part = wh.read(name, folders[name]).agg(*measures).select(F.lit(name).alias("table_name"), "*")
        result = part if result is None else result.unionByName(part)
    return result


def year_summary(sales: DataFrame) -> DataFrame:
    """Per stored year partition: sale count and revenue."""
    return sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total_cost").cast("decimal(18,2)").alias("total_revenue")
    )


def read_sales_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One year of stored sales; the year filter prunes every other partition."""
    return Warehouse(spark, root).table("sales").where(F.col("year") == F.lit(year))


def preview_year(spark: SparkSession, root: str, year: int, n: int = 10) -> DataFrame:
    """Up to ``n`` stored sales of one year, for inspection, in no stated order."""
    return read_sales_year(spark, root, year).limit(n)


def append_sales(spark: SparkSession, root: str, new_sales: DataFrame) -> DataFrame:
    """Append sales of a newly arrived file, refusing keys that are already stored.

    Only the new rows are written, and they appear all at once. Returns the
    whole stored sales table afterwards.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    require_new_keys(wh.table("sales"), new_sales)
    wh.commit(run_id, {"sales": wh.folders()["sales"] + wh.write(run_id, "sales", new_sales)})
    return wh.table("sales")


def require_new_keys(stored: DataFrame, new_sales: DataFrame) -> None:
    """Raise when a new sale's key is stored already or repeated among the new sales."""
    keys = ["file_name", "sale_id"]
    clash = new_sales.select(*keys).join(stored.select(*keys), keys, "left_semi").limit(1).collect()
    if clash:
        raise KeyConflictError(f"sale key already stored: {tuple(clash[0])}")
    repeated = Q.duplicate_keys(new_sales, keys).limit(1).collect()
    if repeated:
        raise KeyConflictError(f"sale key repeated in the new rows: {tuple(repeated[0])[:2]}")


def distinct_years(*tables: DataFrame) -> set[int]:
    """The calendar years in some tables, which are few."""
    return {r.year for df in tables for r in df.select("year").distinct().collect()}


def replaced_years(wh: Warehouse, run_id: str, name: str, years: set[int], rows: DataFrame) -> list[str]:
    """Write ``rows`` in place of what a table holds for ``years``; returns the table's folders from then on."""
    current = wh.folders()[name]
    outdated = set(years_of(current, years))
    return [f for f in current if f not in outdated] + wh.write(run_id, name, rows)


def replace_sales_years(spark: SparkSession, root: str, late_sales: DataFrame, all_sales: DataFrame
                        ) -> DataFrame:
    """Rewrite only the year partitions that ``late_sales`` touch, from ``all_sales``.

    The new partitions are written beside the old ones and switched in at once.
    Returns per stored year: sale count, revenue and whether it was replaced.
    """
    wh, years = Warehouse(spark, root), distinct_years(late_sales)
    run_id = wh.begin()
    wh.commit(run_id, {"sales": replaced_years(wh, run_id, "sales", years, all_sales.where(F.col("year").isin(years)))})
    return year_summary(wh.table("sales")).withColumn("replaced", F.col("year").isin(years))


def merge_sales_file(spark: SparkSession, root: str, file_name: str, corrected: DataFrame) -> DataFrame:
    """Upsert a corrected version of one loaded file, keyed by (file_name, sale_id).

    Matched keys take the corrected row, keys missing from the corrected file
    are deleted, and other files keep their rows. Only the years that either
    version touches are rewritten. Returns the whole stored sales table
    afterwards.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    stored, of_file = wh.table("sales"), F.col("file_name") == F.lit(file_name)
    corrected = corrected.select(*FT.SALES_COLUMNS).where(of_file)
    years = distinct_years(stored.where(of_file), corrected)
    rows = stored.where(F.col("year").isin(years) & ~of_file).unionByName(corrected)
    wh.commit(run_id, {"sales": replaced_years(wh, run_id, "sales", years, rows)})
    return wh.table("sales")


# Jobs over a folder of raw input tables --------------------------------------------

def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh warehouse folder; one row per table with its row count."""
    return build_warehouse(spark, read_inputs(spark, source_dir), scratch_dir(spark, "warehouse"))


def quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lines that break a load rule with every rule they break, and return them as stored."""
    inputs, wh, run_id = read_inputs(spark, source_dir), Warehouse(spark, scratch_dir(spark, "warehouse")), new_run_id()
    rejects = Q.rejected_lines(Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest)))
    wh.commit(run_id, {"rejects": wh.write(run_id, "rejects", rejects)})
    return wh.table("rejects")


def merge_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with names counted once however they were typed; stores which spelling counts under which name."""
    inputs, wh, run_id = read_inputs(spark, source_dir), Warehouse(spark, scratch_dir(spark, "warehouse")), new_run_id()
    flagged = Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest))
    cells = staged(R.monthly_cells(Q.accepted_lines(flagged)), "monthly-cells")
    wh.commit(run_id, {"merged_names": wh.write(run_id, "merged_names", R.replaced_spellings(cells))})
    return R.merged_name_revenue(cells, wh.table("merged_names"))


def load_normalized_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load stage into a fresh folder; one row per year partition with count and revenue."""
    return year_summary(load_store(spark, read_inputs(spark, source_dir), scratch_dir(spark, "warehouse")).table("sales"))


def build_fact_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load stage, then the model stage over the stored tables; one row per fact table."""
    root = scratch_dir(spark, "warehouse")
    load_store(spark, read_inputs(spark, source_dir), root)
    return build_fact_tables(spark, root)


def sales_year_partition_job(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Store the sales partitioned by year, then read back only ``year``."""
    root = scratch_dir(spark, "warehouse")
    load_store(spark, read_inputs(spark, source_dir), root)
    return read_sales_year(spark, root, year)


def preview_year_rows_job(spark: SparkSession, source_dir: str, year: int = 2022, n: int = 10) -> DataFrame:
    """Store the sales partitioned by year, then show ``n`` rows of ``year``."""
    root = scratch_dir(spark, "warehouse")
    load_store(spark, read_inputs(spark, source_dir), root)
    return preview_year(spark, root, year, n)
