"""Dimension tables: products, countries, customers, reps and the country regions.

"First seen" always means the smallest (file_rank, line_no) among accepted
lines; it is computed with ``min``/``min_by`` aggregations, which combine
partially on the map side, so a very frequent product or customer does not
pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.operators.keys import number_rows


def _source_order():
    return F.struct("file_rank", "line_no")


def dim_products(accepted: DataFrame) -> DataFrame:
    """One row per (product name, unit price), numbered by first appearance."""
    pairs = accepted.groupBy("product_name", "unit_cost").agg(F.min(C.line_place()).alias("_first"))
    numbered = number_rows(pairs, ["_first"], "product_id")
    return numbered.select("product_id", "product_name", "unit_cost")


def dim_countries(accepted: DataFrame) -> DataFrame:
    """One row per country named on an accepted line, numbered by first appearance."""
    countries = accepted.groupBy(F.col("country").alias("country_name")).agg(F.min(_source_order()).alias("_first"))
    numbered = number_rows(countries, [F.col("_first.file_rank"), F.col("_first.line_no")], "country_id")
    return numbered.select("country_id", "country_name")


def first_lines(accepted: DataFrame) -> DataFrame:
    """The first line of every customer in every country it was named with, per landing file.

    Countries and customers can be derived from these lines instead of all
    accepted ones, also after files were added or taken away.
    """
    return accepted.groupBy("file_name", "file_rank", "customer_name", "country").agg(F.min("line_no").alias("line_no"))


def first_lines_by_country(accepted: DataFrame) -> DataFrame:
    """The first line of every customer in every country it was named with, over all landing files."""
    firsts = accepted.groupBy("customer_name", "country").agg(F.min(C.line_place()).alias("_first"))
    return firsts.select("customer_name", "country", *C.place_parts("_first"))


def customer_first_lines(accepted: DataFrame) -> DataFrame:
    """Per customer name: its first accepted line, that line's country and its line count."""
    return accepted.groupBy("customer_name").agg(
        F.min(_source_order()).alias("_first"),
        F.min_by("country", _source_order()).alias("first_country"),
        F.count(F.lit(1)).alias("line_count"),
    )


def dim_customers(accepted: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per customer name with the country of its first accepted line.

    Numbered by that country's name (code point order) and then by first
    appearance.
    """
    firsts = customer_first_lines(accepted).drop("line_count")
    with_country = firsts.join(
        countries.withColumnRenamed("country_name", "first_country"), "first_country", "inner"
    )
    numbered = number_rows(
        with_country,
        [F.col("first_country"), F.col("_first.file_rank"), F.col("_first.line_no")],
        "customer_id",
    )
    return numbered.select("customer_id", "customer_name", "country_id")


def roster_versions(roster: DataFrame) -> DataFrame:
    """Distinct roster lines with the number of distinct versions of their rep."""
    distinct_lines = roster.groupBy(*roster.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_rep = distinct_lines.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.any_value(F.struct(*[c for c in roster.columns if c != "rep_id"])).alias("_line"),
    )
    return per_rep


def dim_reps(roster: DataFrame) -> DataFrame:
    """One row per rep whose roster lines agree; conflicting reps are left out."""
    agreed = roster_versions(roster).where(F.col("_versions") == 1)
    return agreed.select(
        "rep_id",
        F.col("_line.first_name").alias("first_name"),
        F.col("_line.last_name").alias("last_name"),
        F.col("_line.territory").alias("region"),
        F.col("_line.phone").alias("phone"),
        F.col("_line.commission_rate").alias("commission_rate"),
        C.parse_hire_date(F.col("_line.hire_date_text")).alias("hire_date"),
    )


def country_dimension(countries: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Countries with their sales region; null where the mapping has none.

    The mapping has one row per country name; the planner broadcasts it when
    its size allows.
    """
    if regions is None:
        return countries.select("country_id", "country_name", F.lit(None).cast("string").alias("region"))
    mapping = regions.select("country_name", "region")
    return countries.join(mapping, "country_name", "left").select(
        "country_id", "country_name", "region"
    )


def rep_full_names(reps: DataFrame) -> DataFrame:
    """Rep display names: first name, a space, last name; a missing part is empty."""
    return reps.select("rep_id", C.rep_display_name("first_name", "last_name").alias("rep_name"))


def raw_product_prices(listed: DataFrame) -> DataFrame:
    """(product, price) pairs as the original loader saw them, missing prices as 0.

    Counts every listed line with a product name, whatever its other faults,
    except lines whose price text is present but malformed.
    """
    usable = listed.where(F.col("prod").isNotNull() & ~C.cost_is_bad("unitcost"))
    return usable.groupBy(
        F.col("prod").alias("product_name"), C.impute_unit_cost("unitcost").alias("unit_cost")
    ).agg(F.count(F.lit(1)).alias("line_count"))


def imputed_unit_costs(listed: DataFrame) -> DataFrame:
    """Every listed line's unit price with missing prices read as 0."""
    return listed.select("file_name", "line_no", C.impute_unit_cost("unitcost").alias("unit_cost"))
