"""Batch jobs over a folder of raw input tables, one function per question.

Every job takes ``(spark, source_dir)``, reads the raw tables under
``source_dir`` (``txn_rows``, ``rep_roster``, ``file_manifest`` and
``country_regions`` as Parquet), and returns a DataFrame. Jobs that need the
validated lines more than once first stage them; the others stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.operators import approx as A
from salesmart.operators import dimensions as D
from salesmart.operators import facts as FT
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.operators.keys import number_rows
from salesmart.plans.pipeline import Pipeline
from salesmart.session import staged
from salesmart.sources.tables import read_inputs, read_table


def pipeline(spark: SparkSession, source_dir: str) -> Pipeline:
    """The lazily built warehouse pipeline over the raw tables in ``source_dir``."""
    return Pipeline(read_inputs(spark, source_dir))


def single_pass(spark: SparkSession, source_dir: str) -> Pipeline:
    """The same pipeline for jobs that use the validated lines once: they are not staged."""
    inputs = read_inputs(spark, source_dir)
    return Pipeline(inputs, flagged=Q.flag_lines(Q.listed_lines(inputs.txn_rows, inputs.file_manifest)))


# Load rules and data checks -------------------------------------------------

def quarantine_bad_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed lines that break a load rule, with every rule they break."""
    return single_pass(spark, source_dir).rejects


def rejected_lines_by_file_and_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines per landing file and broken rule, to send back to the file's sender."""
    return Q.rejects_by_rule(single_pass(spark, source_dir).rejects)


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that differ only in case or spacing and so split one party's revenue."""
    return Q.name_variants(single_pass(spark, source_dir).accepted)


def accepted_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines that pass every load rule; the input of all dimensions and sales."""
    return single_pass(spark, source_dir).accepted


def validate_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose sale date does not parse; a strict load refuses to write if any exist."""
    return Q.invalid_sale_dates(pipeline(spark, source_dir).listed)


def check_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required values per raw transaction column."""
    return Q.missing_value_counts(pipeline(spark, source_dir).listed)


def check_sale_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction numbers used by more than one line of the same file."""
    return Q.sale_key_violations(pipeline(spark, source_dir).listed)


def check_rep_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep numbers listed more than once in the roster, and whether the lines differ."""
    return Q.rep_key_violations(read_table(spark, source_dir, "rep_roster"))


def check_rep_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales by reps missing from the rep dimension."""
    return single_pass(spark, source_dir).unknown_reps


def check_money_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit prices that are present but not an exact amount in cents."""
    return Q.money_precision_violations(pipeline(spark, source_dir).listed)


def ambiguous_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names sold at more than one price."""
    return Q.ambiguous_product_prices(single_pass(spark, source_dir).accepted)


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers named with several countries, and the one the warehouse keeps."""
    return Q.customer_country_conflicts(single_pass(spark, source_dir).accepted)


def check_export_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact values a SQL target with 8 integer money digits and 255-character names cannot hold."""
    p = pipeline(spark, source_dir)
    return Q.export_fit_violations(p.product_facts, p.rep_facts)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units at every stage, which must agree."""
    p = pipeline(spark, source_dir)
    return R.revenue_reconciliation(p.accepted, p.sales, p.product_facts, p.rep_facts, p.unknown_reps)


def restated_product_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product figures that move when the last file arrives and the first one is withdrawn."""
    accepted = pipeline(spark, source_dir).accepted
    first, last = accepted.agg(F.min("file_rank"), F.max("file_rank")).first()
    return R.restated_product_facts(accepted, F.col("file_rank") != F.lit(last), F.col("file_rank") != F.lit(first))


def file_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed file: lines, accepted, rejected and revenue added."""
    p = single_pass(spark, source_dir)
    return R.file_load_audit(p.inputs.file_manifest, p.flagged)


# Column rules ------------------------------------------------------------------

def parse_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed line's sale date text and its strict parse."""
    listed = pipeline(spark, source_dir).listed
    return listed.select("file_name", "line_no", "date_text", C.parse_sale_date("date_text").alias("txn_date"))


def parse_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct roster hire date text and its strict parse."""
    roster = read_table(spark, source_dir, "rep_roster")
    texts = roster.select("hire_date_text").distinct()
    return texts.select("hire_date_text", C.parse_hire_date("hire_date_text").alias("hire_date"))


def impute_unit_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed line's unit price with missing prices read as 0."""
    return D.imputed_unit_costs(pipeline(spark, source_dir).listed)


def raw_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and price pairs over all listed lines, missing prices as 0."""
    return D.raw_product_prices(pipeline(spark, source_dir).listed)


def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted line's exact total."""
    return FT.line_totals(single_pass(spark, source_dir).accepted)


def format_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale date as year-first and month-first text."""
    return FT.formatted_sale_dates(single_pass(spark, source_dir).plain_sales)


def sale_calendar_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and quarter of every sale."""
    return FT.sale_calendar_keys(single_pass(spark, source_dir).plain_sales)


def rep_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display name of every rep."""
    return D.rep_full_names(pipeline(spark, source_dir).reps)


# Dimensions, sales and facts ------------------------------------------------------

def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one numbered row per (name, unit price)."""
    return single_pass(spark, source_dir).products


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country lookup: one numbered row per country on an accepted line."""
    return single_pass(spark, source_dir).countries


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with each customer's first-seen country."""
    return single_pass(spark, source_dir).customers


def dim_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep dimension from the roster, without conflicting reps."""
    return D.dim_reps(read_table(spark, source_dir, "rep_roster"))


def country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries with their sales region."""
    return single_pass(spark, source_dir).country_dim


def lookup_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name-only product lookup with the number of matching product rows."""
    p = pipeline(spark, source_dir)
    return FT.product_name_matches(p.accepted, p.products)


def lookup_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer id and kept country id of every accepted line."""
    p = pipeline(spark, source_dir)
    return FT.customer_matches(p.accepted, p.customers)


def customer_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first accepted line and number of lines."""
    return R.customer_first_seen(single_pass(spark, source_dir).accepted)


def normalize_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows: parsed dates, resolved keys, exact totals."""
    return pipeline(spark, source_dir).sales


def sales_star_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per sale with its product, customer, country and region."""
    p = pipeline(spark, source_dir)
    return FT.sales_star_rows(p.resolved, p.country_dim)


def product_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product facts per customer country."""
    return pipeline(spark, source_dir).product_facts


def rep_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly rep facts."""
    return single_pass(spark, source_dir).rep_facts


# Reports -------------------------------------------------------------------------------

def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the highest revenue over all years."""
    return R.top_products(single_pass(spark, source_dir).product_totals, 5)


def quarterly_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product and quarter of the latest year."""
    return R.quarterly_product_revenue(staged(single_pass(spark, source_dir).product_totals, "product-totals"))


def product_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product and country over the first and last year."""
    return R.product_country_revenue(pipeline(spark, source_dir).named_facts)


def product_country_revenue_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product and country over the two most recent years."""
    return R.product_country_revenue_recent(pipeline(spark, source_dir).named_facts, n=2)


def year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last year of the product facts."""
    return R.year_range(single_pass(spark, source_dir).plain_sales)


def latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent year of the product facts."""
    return R.latest_year(single_pass(spark, source_dir).plain_sales)


def sale_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years with sales, which decide the year partitions."""
    return R.sale_years(single_pass(spark, source_dir).plain_sales)


def product_year_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue and units per product name."""
    return R.product_year_revenue(single_pass(spark, source_dir).product_totals)


def product_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's yearly revenue against the year before."""
    return R.product_revenue_growth(R.product_year_revenue(single_pass(spark, source_dir).product_totals))


def region_year_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per sales region."""
    return R.region_year_revenue(pipeline(spark, source_dir).named_facts)


def country_quarter_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer country and quarter."""
    return R.country_quarter_revenue(pipeline(spark, source_dir).named_facts)


def territory_quarter_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per rep territory and quarter."""
    p = single_pass(spark, source_dir)
    return R.territory_quarter_revenue(p.rep_facts, p.reps)


def yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, revenue, units and active customers per year."""
    return R.yearly_revenue(single_pass(spark, source_dir).plain_sales)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, revenue and units per month."""
    return R.monthly_revenue(single_pass(spark, source_dir).plain_sales)


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: country, sales, revenue, first and last sale."""
    p = pipeline(spark, source_dir)
    return R.customer_revenue(p.sales, p.customers, p.countries)


def top_products_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-earning products of every year."""
    return R.top_products_per_year(single_pass(spark, source_dir).product_totals, 3)


def top_reps_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-earning reps of every year."""
    return R.top_reps_per_year(single_pass(spark, source_dir).rep_facts, 5)


def reps_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster reps with no accepted sale."""
    p = single_pass(spark, source_dir)
    return R.reps_without_sales(p.reps, p.plain_sales)


def rep_commission_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission that each rep earned per quarter."""
    p = single_pass(spark, source_dir)
    return R.rep_commissions(p.rep_facts, p.reps)


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sale date of every price of a product."""
    return R.product_price_changes(single_pass(spark, source_dir).accepted)


def customer_retention_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country and year who bought again in the following year."""
    return R.customer_retention(pipeline(spark, source_dir).accepted)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that the same customers buy in the same month, to plan joint offers."""
    month = F.struct("customer_name", F.trunc("txn_date", "month")).alias("basket")
    baskets = single_pass(spark, source_dir).accepted.select(month, "product_name").distinct()
    return R.products_bought_together(staged(baskets, "baskets"))


def late_arriving_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, lines that landed more than 60 days after the sale."""
    p = single_pass(spark, source_dir)
    return R.late_arriving_sales(p.accepted, p.inputs.file_manifest, 60)


def analytics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue report as one table of sections.

    Sections, in order: ``year_range`` (first and last year), ``top_products``
    (five best names), ``quarterly_revenue`` (latest year by product and
    quarter) and ``product_country_revenue`` (first and last year by product
    and country). ``position`` orders the rows inside a section.
    """
    p = pipeline(spark, source_dir)
    facts, country_dim = staged(p.product_facts, "product-facts"), p.country_dim
    sections = [
        R.year_range(facts).select(F.lit("year_range").alias("section"), F.lit(1).alias("position"),
                                   "start_year", "end_year"),
        _numbered("top_products", R.top_products(facts, 5), [F.desc("total_revenue"), F.asc("product_name")]),
        _numbered("quarterly_revenue", R.quarterly_product_revenue(facts), [F.asc("product_name"), F.asc("quarter")]),
        _numbered("product_country_revenue", R.product_country_revenue(facts, country_dim),
                  [F.asc("product_name"), F.desc("total_revenue"), F.asc("country_name")]),
    ]
    report = sections[0]
    for section in sections[1:]:
        report = report.unionByName(section, allowMissingColumns=True)
    return report.select("section", "position", "start_year", "end_year", "product_name", "quarter",
                         "country_name", "total_revenue", "total_units")


def _numbered(section: str, df: DataFrame, order) -> DataFrame:
    """Tag ``df`` with its section and a 1-based ``position`` by ``order`` (a total order).

    Positions come from the parallel numbering, not a window over the whole
    section, so a large section is never funnelled into one task.
    """
    return number_rows(df, order, "position").withColumn("section", F.lit(section))


# Estimates ------------------------------------------------------------------------------

def approx_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product name."""
    return A.approx_customers_per_product(single_pass(spark, source_dir).accepted)


def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return A.approx_active_customers_by_month(single_pass(spark, source_dir).accepted)


def approx_sale_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per year."""
    return A.approx_sale_amount_quantiles(single_pass(spark, source_dir).plain_sales)


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least one percent of accepted lines."""
    return A.heavy_customers(single_pass(spark, source_dir).accepted, 0.01)
