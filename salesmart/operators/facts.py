"""Sales rows and the two fact tables.

Sales are the accepted lines with their product and customer keys resolved.
Fact tables aggregate sales; aggregation runs before any join with a
dimension where the grain allows it, so the joins see one row per group
instead of one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.schemas import MONEY, PRODUCT_FACTS

SALES_COLUMNS = [
    "sale_id",
    "txn_date",
    "product_id",
    "rep_id",
    "customer_id",
    "quantity",
    "total_cost",
    "file_name",
    "year",
]


class AmbiguousProductError(ValueError):
    """A name-only product lookup met a name with several prices."""


def line_totals(accepted: DataFrame) -> DataFrame:
    """Each accepted line's total: quantity times its own unit price, exact."""
    return accepted.select(
        "file_name",
        "line_no",
        "quantity",
        "unit_cost",
        C.line_total("quantity", "unit_cost").alias("total_cost"),
    )


def product_name_matches(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve products by name alone; ``product_id`` only when exactly one row matches.

    Products are collapsed to one row per name before the join, so a name with
    several prices never multiplies a line.
    """
    by_name = products.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("match_count"), F.min("product_id").alias("_only_id")
    )
    joined = accepted.select("file_name", "line_no", "product_name").join(by_name, "product_name", "left")
    return joined.select(
        "file_name",
        "line_no",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"),
        F.when(F.col("match_count") == 1, F.col("_only_id")).alias("product_id"),
    )


def customer_matches(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve each accepted line's customer name to its id and kept country id."""
    return accepted.select("file_name", "line_no", "customer_name").join(
        customers, "customer_name", "left"
    ).select("file_name", "line_no", "customer_id", "country_id")


def resolve_sales(accepted: DataFrame, products: DataFrame, customers: DataFrame,
                  match_price: bool = True) -> DataFrame:
    """Accepted lines with product and customer keys, line total and year.

    Besides the sales columns the result carries ``product_name``,
    ``country_id`` (the customer's kept country) and ``unit_cost`` so that the
    fact tables need no second join with the dimensions.

    With ``match_price`` the product is looked up on (name, unit price); without
    it on the name alone, which fails when a name has several prices.
    """
    if match_price:
        product_keys = products.select("product_id", "product_name", "unit_cost")
        with_product = accepted.join(product_keys, ["product_name", "unit_cost"], "inner")
    else:
        ambiguous = products.groupBy("product_name").count().where(F.col("count") > 1).limit(5).collect()
        if ambiguous:
            names = ", ".join(repr(r.product_name) for r in ambiguous)
            raise AmbiguousProductError(f"product names with several prices: {names}")
        product_keys = products.select("product_id", "product_name")
        with_product = accepted.join(product_keys, "product_name", "inner")
    with_customer = with_product.join(
        customers.select("customer_id", "customer_name", "country_id"), "customer_name", "inner"
    )
    return with_customer.select(
        F.col("txn_id").alias("sale_id"),
        "txn_date",
        "product_id",
        "rep_id",
        "customer_id",
        "quantity",
        C.line_total("quantity", "unit_cost").alias("total_cost"),
        "file_name",
        F.year("txn_date").alias("year"),
        "product_name",
        "unit_cost",
        "country_id",
        "customer_name",
        "line_no",
        "file_rank",
    )


def plain_sales(accepted: DataFrame) -> DataFrame:
    """Accepted lines as sales under their product names, for answers that need no product or customer id."""
    return accepted.select(
        F.col("txn_id").alias("sale_id"),
        "txn_date",
        "product_name",
        "customer_name",
        "rep_id",
        "quantity",
        C.line_total("quantity", "unit_cost").alias("total_cost"),
        "file_name",
        F.year("txn_date").alias("year"),
    )


def monthly_product_totals(sales: DataFrame) -> DataFrame:
    """Monthly revenue and units per product name: the product facts summed over ids and countries."""
    return sales.groupBy("product_name", "year", F.month("txn_date").alias("month")).agg(
        C.money_sum("total_cost").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
    )


def sales_rows(resolved: DataFrame) -> DataFrame:
    """Only the stored sales columns."""
    return resolved.select(*SALES_COLUMNS)


def product_fact_sums(sales: DataFrame, customers: DataFrame | None = None,
                      products: DataFrame | None = None) -> DataFrame:
    """Product facts with ``sale_count``, which tells when a cell has no sale left.

    ``sales`` may already carry ``country_id`` and ``product_name`` (as
    ``resolve_sales`` output does); otherwise they are joined from the
    dimensions.
    """
    if "country_id" not in sales.columns:
        sales = sales.join(customers.select("customer_id", "country_id"), "customer_id", "inner")
    if "product_name" not in sales.columns:
        sales = sales.join(products.select("product_id", "product_name"), "product_id", "inner")
    # The name is fixed by the product id; grouping by both keeps a hash aggregation.
    return sales.groupBy(
        "product_id", "product_name", "country_id",
        F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
    ).agg(
        C.money_sum("total_cost").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.count(F.lit(1)).alias("sale_count"),
    )


def product_facts(sales: DataFrame, customers: DataFrame | None = None,
                  products: DataFrame | None = None) -> DataFrame:
    """Monthly revenue and units per product and the customer's kept country."""
    return product_fact_sums(sales, customers, products).select(*PRODUCT_FACTS.names)


def rep_fact_sums(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Quarterly revenue and ``sale_count`` per known rep.

    Sales are aggregated per (rep, year, quarter) first; the inner join with
    the rep dimension then drops unknown reps from far fewer rows.
    """
    grouped = sales.groupBy(
        "rep_id", F.year("txn_date").alias("year"), C.quarter_of_date("txn_date").alias("quarter")
    ).agg(C.money_sum("total_cost").alias("total_revenue"), F.count(F.lit(1)).alias("sale_count"))
    names = reps.select("rep_id", C.rep_display_name("first_name", "last_name").alias("rep_name"))
    return grouped.join(names, "rep_id", "inner")


def with_mean_sale(rep_sums: DataFrame) -> DataFrame:
    """Rep facts from their sums: a mean cannot be added up, but revenue and sale count can."""
    mean = C.mean_to_cents("total_revenue", "sale_count").alias("avg_amount_per_sale")
    return rep_sums.select("rep_id", "rep_name", "quarter", "year", "total_revenue", mean)


def rep_facts(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Quarterly revenue and mean sale per known rep."""
    return with_mean_sale(rep_fact_sums(sales, reps))


def added_up(sums: DataFrame) -> DataFrame:
    """One row per cell of fact sums that come from several changes, without cells that have no sale left."""
    measures = {"total_revenue": MONEY, "total_units_sold": "long", "sale_count": "long"}
    present = [m for m in measures if m in sums.columns]
    cell = [c for c in sums.columns if c not in measures]
    totals = sums.groupBy(*cell).agg(*[F.sum(m).cast(measures[m]).alias(m) for m in present])
    return totals.where("sale_count > 0").select(*sums.columns)


def taken_away(sums: DataFrame) -> DataFrame:
    """Fact sums that undo ``sums`` when they are added up."""
    measures = ("total_revenue", "total_units_sold", "sale_count")
    return sums.select(*[(-F.col(c)).cast(t).alias(c) if c in measures else F.col(c) for c, t in sums.dtypes])


def sales_star_rows(resolved: DataFrame, country_dim: DataFrame) -> DataFrame:
    """One wide row per sale with product, customer, country and region labels."""
    return (
        resolved.join(country_dim.select("country_id", "country_name", "region"), "country_id", "left")
        .select(
            "file_name",
            "sale_id",
            "txn_date",
            "year",
            "quantity",
            "total_cost",
            "rep_id",
            "product_name",
            "unit_cost",
            "customer_name",
            "country_name",
            "region",
        )
    )


def sale_calendar_keys(sales: DataFrame) -> DataFrame:
    """Year, month and quarter label of every sale."""
    return sales.select(
        "file_name",
        "sale_id",
        F.year("txn_date").alias("year"),
        F.month("txn_date").alias("month"),
        C.quarter_of_date("txn_date").alias("quarter"),
    )


def formatted_sale_dates(sales: DataFrame) -> DataFrame:
    """Each sale date as year-first and month-first text."""
    return sales.select(
        "file_name",
        "sale_id",
        C.iso_date_text("txn_date").alias("iso_text"),
        C.month_first_date_text("txn_date").alias("month_first_text"),
    )
