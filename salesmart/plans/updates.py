"""Changes to a stored warehouse without a full refresh: files arrive, are corrected or withdrawn.

After each change the warehouse says what a full refresh over the remaining lines
would say; only ids may differ, as issued ids never change. A change reads the tables
it needs, writes new folders and commits once, so a run stopped midway leaves the
warehouse as it was.

Sums of facts are mergeable: a change adds the sums of new sales and takes away those
of removed ones, and only the years it touches are rewritten. First lines are mergeable
too. They tell when a customer's country moves, because its first remaining line names
another one; then all revenue of that customer moves with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import columns as C
from salesmart.operators import dimensions as D
from salesmart.operators import facts as FT
from salesmart.operators import quality as Q
from salesmart.operators.keys import number_rows
from salesmart.plans.store import Folders, Warehouse, distinct_years, replaced_years, years_of
from salesmart.session import staged
from salesmart.sources.tables import Inputs

_MB = 1 << 20


class FileLoadedError(ValueError):
    """A file to load is already in the warehouse."""


class FileNotLoadedError(ValueError):
    """A file to withdraw is not in the warehouse."""


def load_files(spark: SparkSession, root: str, inputs: Inputs) -> None:
    """Load the newly landed files that ``inputs`` lists into the warehouse.

    Stores their rejected lines, extends the dimensions, appends the sales to their
    years and updates both fact tables. A file that is already loaded stops the load.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    files = Q.listed_files(inputs.file_manifest).select(F.col("path").alias("file_name"), "file_rank")
    loaded = files.join(wh.table("loaded_files"), "file_name", "left_semi").limit(1).collect()
    if loaded:
        raise FileLoadedError(f"file already loaded: {loaded[0].file_name}")
    flagged = staged(Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest)), "new-lines")
    folders = wh.folders()
    appended = {
        "rejects": folders["rejects"] + wh.write(run_id, "rejects", Q.rejected_lines(flagged)),
        "loaded_files": folders["loaded_files"] + wh.write(run_id, "loaded_files", files),
    }
    wh.commit(run_id, appended | _changed(wh, run_id, Q.accepted_lines(flagged), regions=inputs.country_regions))


def withdraw_file(spark: SparkSession, root: str, file_name: str) -> None:
    """Take a wrongly delivered file out of the warehouse, with its rejected lines.

    Products, countries and customers that no other file names disappear.
    """
    wh, of_file = Warehouse(spark, root), F.col("file_name") == F.lit(file_name)
    run_id = wh.begin()
    if wh.table("loaded_files").where(of_file).isEmpty():
        raise FileNotLoadedError(f"file not loaded: {file_name}")
    reduced = {name: wh.write(run_id, name, wh.table(name).where(~of_file)) for name in ("rejects", "loaded_files")}
    wh.commit(run_id, reduced | _changed(wh, run_id, spark.createDataFrame([], schemas.ACCEPTED_LINES), removed_file=file_name))


def replay_rejects(spark: SparkSession, root: str, returned: DataFrame, country_regions: DataFrame | None = None) -> None:
    """Load rejected lines that their sender has corrected.

    ``returned`` has the columns of transaction lines. Lines that still break a rule
    stay rejected, with the rules they break now. Lines that are not among the
    rejects, such as those loaded by an earlier replay, are left out.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    rejects = wh.table("rejects")
    checked = staged(Q.recheck_returned(returned, rejects, wh.table("loaded_files")), "returned-lines")
    others = rejects.join(checked, ["file_name", "line_no", "txn_id"], "left_anti")
    left = {"rejects": wh.write(run_id, "rejects", others.unionByName(Q.rejected_lines(checked)))}
    wh.commit(run_id, left | _changed(wh, run_id, Q.accepted_lines(checked), regions=country_regions))


def _changed(wh: Warehouse, run_id: str, added: DataFrame, removed_file: str | None = None,
             regions: DataFrame | None = None) -> Folders:
    """Write what follows from added accepted lines and a removed file; returns the changed tables' folders."""
    folders, new = wh.folders(), {}
    before = {name: wh.read(name, folders[name]) for name in folders}
    of_removed = F.lit(False) if removed_file is None else F.col("file_name") == F.lit(removed_file)
    removed_sales = before["sales"].where(of_removed)

    def store(name: str, rows: DataFrame, append: bool = False) -> DataFrame:
        new[name] = (folders[name] if append else []) + wh.write(run_id, name, rows)
        return wh.read(name, new[name])

    firsts = D.first_lines(added)
    if removed_file is None:
        all_firsts = store("first_lines", firsts, append=True)
    else:
        all_firsts = store("first_lines", before["first_lines"].where(~of_removed).unionByName(firsts))

    is_country = F.col("country") == F.col("country_name")
    fresh = D.dim_countries(firsts.join(before["countries"], is_country, "left_anti"))
    fresh = _numbered_on(fresh, "country_id", before["countries"])
    still_named = before["countries"]
    if removed_file is not None:
        still_named = still_named.join(all_firsts, is_country, "left_semi")
    countries = store("countries", still_named.unionByName(fresh))
    mapped = D.country_dimension(fresh, regions).unionByName(before["country_dimension"])
    store("country_dimension", mapped.join(countries, "country_id", "left_semi"))

    touched = firsts.select("customer_name").union(before["first_lines"].where(of_removed).select("customer_name")).distinct()
    moves = staged(_customer_moves(touched, all_firsts, countries, before["customers"]), "customer-moves")
    newcomers = number_rows(moves.where("old_id IS NULL"), ["customer_name"], "customer_id").withColumn("country_id", F.col("new_country"))
    newcomers = _numbered_on(newcomers, "customer_id", before["customers"]).select("customer_id", "customer_name", "country_id")
    unsettled = moves.where("old_id IS NOT NULL AND NOT old_country <=> new_country")
    all_settled = unsettled.isEmpty()
    if all_settled:
        customers = store("customers", newcomers, append=True)
    else:
        settled = before["customers"].join(unsettled, "customer_name", "left_anti")
        moved = unsettled.where("new_country IS NOT NULL").selectExpr("old_id AS customer_id", "customer_name", "new_country AS country_id")
        customers = store("customers", settled.unionByName(moved).unionByName(newcomers))

    pairs = D.dim_products(added.join(before["products"], ["product_name", "unit_cost"], "left_anti"))
    pairs = _numbered_on(pairs, "product_id", before["products"])
    products = before["products"].unionByName(pairs)

    new_sales = staged(FT.sales_rows(FT.resolve_sales(added, products, customers)), "new-sales")
    if removed_file is None:
        store("sales", new_sales, append=True)
    else:
        years = distinct_years(removed_sales)
        kept = before["sales"].where(F.col("year").isin(years) & ~of_removed)
        new["sales"] = replaced_years(wh, run_id, "sales", years, kept) + wh.write(f"{run_id}-new", "sales", new_sales)

    changes = [
        FT.product_fact_sums(new_sales, customers, products),
        FT.taken_away(FT.product_fact_sums(removed_sales, before["customers"], products)),
    ]
    if not all_settled:
        movers = unsettled.select(F.col("old_id").alias("customer_id"))
        following = before["sales"].where(~of_removed).join(movers, "customer_id", "left_semi")
        changes += [
            FT.taken_away(FT.product_fact_sums(following, before["customers"], products)),
            FT.product_fact_sums(following, customers, products),
        ]
    _merge_facts(wh, run_id, "product_facts", changes, new)
    _merge_facts(wh, run_id, "rep_facts", [
        FT.rep_fact_sums(new_sales, before["reps"]),
        FT.taken_away(FT.rep_fact_sums(removed_sales, before["reps"])),
    ], new)

    if removed_file is None:
        store("products", pairs, append=True)
    else:
        # A product without facts has no sale left.
        store("products", products.join(wh.read("product_facts", new["product_facts"]), "product_id", "left_semi"))
    return new


def _numbered_on(fresh: DataFrame, id_col: str, stored: DataFrame) -> DataFrame:
    """Continue the ids of ``fresh`` (1, 2, ...) after the highest stored one."""
    highest = stored.agg(F.max(id_col)).first()[0] or 0
    return fresh.withColumn(id_col, F.col(id_col) + F.lit(highest))


def _customer_moves(touched: DataFrame, firsts: DataFrame, countries: DataFrame, customers: DataFrame) -> DataFrame:
    """For every touched customer its stored id and country, and the country of its first line now (null: no line left)."""
    now = (
        D.customer_first_lines(firsts.join(touched, "customer_name", "left_semi"))
        .join(countries, F.col("first_country") == F.col("country_name"))
        .select("customer_name", F.col("country_id").alias("new_country"))
    )
    stored = customers.select("customer_name", F.col("customer_id").alias("old_id"), F.col("country_id").alias("old_country"))
    return touched.join(stored, "customer_name", "left").join(now, "customer_name", "left")


def _merge_facts(wh: Warehouse, run_id: str, name: str, changes: list[DataFrame], new: Folders) -> None:
    """Add fact sums to a stored fact table, rewriting only the years they touch."""
    change = staged(reduce(DataFrame.unionByName, changes), f"{name}-changes")
    years = distinct_years(change)
    stored = wh.read(name, years_of(wh.folders()[name], years))
    new[name] = replaced_years(wh, run_id, name, years, FT.added_up(stored.unionByName(change)))


def facts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The stored product facts per product and country name, whatever ids they have."""
    wh = Warehouse(spark, root)
    return wh.table("product_facts").join(wh.table("countries"), "country_id").groupBy("product_name", "country_name", "year", "month").agg(
        C.money_sum("total_revenue").alias("total_revenue"), F.sum("total_units_sold").alias("total_units_sold")
    )


def compact_sales(spark: SparkSession, root: str, small: int = 64 * _MB, target: int = 256 * _MB, large: int = 1024 * _MB) -> DataFrame:
    """Rewrite the sales of years that are spread over many small files into few large ones.

    A year is left alone if it has one file or files of at least ``small`` bytes on
    average, and none above ``large``. Readers see the old files until the new ones
    are committed. Returns per year: sales, revenue, files and bytes.
    """
    wh = Warehouse(spark, root)
    run_id = wh.begin()
    folders = wh.folders()["sales"]
    sizes = _data_files(wh, folders).groupBy("year").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))
    scattered = sizes.where(((F.col("files") > 1) & (F.col("bytes") < small * F.col("files"))) | (F.col("largest") > large)).collect()
    for year in scattered:
        outdated = years_of(folders, {year.year})
        rows = wh.read("sales", outdated).repartition(max(1, year.bytes // target))
        written = wh.write(f"{run_id}-{year.year}", "sales", rows, year=year.year)
        folders = [f for f in folders if f not in outdated] + written
    if scattered:
        wh.commit(run_id, {"sales": folders})
    totals = wh.table("sales").groupBy("year").agg(F.count("*").alias("sale_count"), C.money_sum("total_cost").alias("total_revenue"))
    files = _data_files(wh, folders).groupBy("year").agg(F.count("*").alias("data_files"), F.sum("bytes").alias("stored_bytes"))
    return totals.join(files, "year")


def _data_files(wh: Warehouse, folders: list[str]) -> DataFrame:
    """``year, bytes`` of every data file in some folders of the sales table, from the file listing alone."""
    paths = [f"{wh.root}/{folder}" for folder in folders]
    if not paths:
        return wh.spark.createDataFrame([], "year int, bytes long")
    listed = wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(paths)
    return listed.select(F.regexp_extract("path", r"/year=(\d+)/", 1).cast("int").alias("year"), F.col("length").alias("bytes"))
