"""Revenue reports over sales and the fact tables.

Reports are lazy DataFrames. Year bounds stay inside the plan as scalar
subqueries (``DataFrame.scalar()``), so nothing is collected to the driver and
filters on ``year`` can prune stored partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.operators.quality import folded_name, listed_files
from salesmart.schemas import MONEY
from salesmart.session import sent_if_few, staged


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], tiebreak: str, k: int,
                    fanout: int = 64) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` with a 1-based ``rank``.

    Two phases: rows are first ranked inside (group, hash(tiebreak) % fanout)
    and cut to k, so a group with very many rows is spread over ``fanout``
    tasks; the final ranking then sees at most ``fanout * k`` rows per group.
    ``tiebreak`` must make the order total.
    """
    salt = F.pmod(F.xxhash64(tiebreak), F.lit(fanout))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") <= k)
        .drop("_salt", "_rank")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def revenue_by_product_name(facts: DataFrame) -> DataFrame:
    """Facts summed per product name (ids sharing a name are summed together)."""
    return facts.groupBy("product_name").agg(
        C.money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
    )


def top_products(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue over all years."""
    return revenue_by_product_name(facts).orderBy(F.desc("total_revenue"), F.asc("product_name")).limit(k)


def year_range(facts: DataFrame) -> DataFrame:
    """Earliest and latest year of the facts, as one row (nulls when empty)."""
    return facts.agg(F.min("year").cast("int").alias("start_year"), F.max("year").cast("int").alias("end_year"))


def latest_year(facts: DataFrame) -> DataFrame:
    """Most recent year of the facts, as one row (null when empty)."""
    return facts.agg(F.max("year").cast("int").alias("most_recent_year"))


def quarterly_product_revenue(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per product name and quarter in ``year`` (default: the latest year)."""
    chosen = F.lit(year) if year is not None else facts.agg(F.max("year")).scalar()
    kept = facts.where((F.col("year") == chosen) & F.col("month").isNotNull())
    return (
        kept.groupBy("product_name", C.quarter_of_month("month").alias("quarter"))
        .agg(C.money_sum("total_revenue").alias("total_revenue"))
        .orderBy("product_name", "quarter")
    )


def label_countries(facts: DataFrame, country_dim: DataFrame | None) -> DataFrame:
    """Facts with the country name and region of their country id; facts that carry names stay as they are."""
    if country_dim is None:
        return facts
    return facts.join(country_dim.select("country_id", "country_name", "region"), "country_id", "inner")


def _product_country_revenue(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("product_name", "country_name")
        .agg(C.money_sum("total_revenue").alias("total_revenue"))
        .orderBy(F.asc("product_name"), F.desc("total_revenue"), F.asc("country_name"))
    )


def product_country_revenue(facts: DataFrame, country_dim: DataFrame | None = None,
                            years: list[int] | None = None) -> DataFrame:
    """Revenue per product and country over the first and last year of the facts.

    Years in between are left out; a single-year range counts once.
    """
    if years is None:
        bounds = facts.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
        keep = (F.col("year") == bounds.select("lo").scalar()) | (F.col("year") == bounds.select("hi").scalar())
    else:
        keep = F.col("year").isin(years)
    return _product_country_revenue(label_countries(facts.where(keep), country_dim))


def product_country_revenue_recent(facts: DataFrame, country_dim: DataFrame | None = None, n: int = 2) -> DataFrame:
    """Revenue per product and country over the n most recent years of the facts."""
    recent = facts.select("year").distinct().orderBy(F.desc("year")).limit(n)
    chosen = facts.join(F.broadcast(recent), "year", "left_semi")
    return _product_country_revenue(label_countries(chosen, country_dim))


def product_year_revenue(facts: DataFrame) -> DataFrame:
    """Yearly revenue and units per product name."""
    return facts.groupBy("product_name", "year").agg(
        C.money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
    )


def product_revenue_growth(yearly: DataFrame) -> DataFrame:
    """Each product's yearly revenue next to the year before, with relative growth."""
    previous = yearly.select(
        "product_name", (F.col("year") + 1).alias("year"), F.col("total_revenue").alias("prev_revenue")
    )
    joined = yearly.join(previous, ["product_name", "year"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("total_revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
    )
    return joined.select("product_name", "year", "total_revenue", "prev_revenue", growth.alias("growth"))


def top_products_per_year(facts: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-earning product names of every year, ranked 1..k."""
    yearly = facts.groupBy("year", "product_name").agg(C.money_sum("total_revenue").alias("total_revenue"))
    ranked = top_k_per_group(
        yearly, ["year"], [F.desc("total_revenue"), F.asc("product_name")], "product_name", k
    )
    return ranked.select("year", F.col("rank").cast("int"), "product_name", "total_revenue")


def top_reps_per_year(rep_facts: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-earning reps of every year, ranked 1..k, with display names."""
    # A rep's display name is fixed by its id, so grouping by both keeps a hash aggregation.
    yearly = rep_facts.groupBy("rep_id", "rep_name", "year").agg(C.money_sum("total_revenue").alias("total_revenue"))
    ranked = top_k_per_group(yearly, ["year"], [F.desc("total_revenue"), F.asc("rep_id")], "rep_id", k)
    return ranked.select("year", F.col("rank").cast("int"), "rep_id", "rep_name", "total_revenue")


def region_year_revenue(facts: DataFrame, country_dim: DataFrame | None = None) -> DataFrame:
    """Yearly revenue per sales region; unmapped countries form the null region."""
    labelled = label_countries(facts, country_dim)
    return labelled.groupBy("region", "year").agg(
        C.money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
        F.count_distinct("country_name").alias("country_count"),
    )


def country_quarter_revenue(facts: DataFrame, country_dim: DataFrame | None = None) -> DataFrame:
    """Revenue and units per customer country and quarter."""
    labelled = label_countries(facts, country_dim)
    return labelled.groupBy("country_name", "year", C.quarter_of_month("month").alias("quarter")).agg(
        C.money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").cast("long").alias("total_units"),
    )


def territory_quarter_revenue(rep_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """Revenue per rep territory and quarter with the number of reps who sold."""
    labelled = rep_facts.join(reps.select("rep_id", F.col("region").alias("territory")), "rep_id", "inner")
    return labelled.groupBy("territory", "year", "quarter").agg(
        C.money_sum("total_revenue").alias("total_revenue"),
        F.count_distinct("rep_id").alias("rep_count"),
    )


def sale_years(sales: DataFrame) -> DataFrame:
    """Years with sales and their sale counts."""
    return sales.groupBy(F.year("txn_date").alias("year")).agg(F.count(F.lit(1)).alias("sale_count"))


def yearly_revenue(sales: DataFrame) -> DataFrame:
    """Sales, revenue, units and distinct buying customers per year."""
    return sales.groupBy(F.year("txn_date").alias("year")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        C.money_sum("total_cost").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.count_distinct("customer_name").alias("customer_count"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sales, revenue and units per calendar month."""
    return sales.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        C.money_sum("total_cost").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
    )


def customer_revenue(sales: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Per customer: kept country, sale count, revenue and first and last sale dates."""
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        C.money_sum("total_cost").alias("total_revenue"),
        F.min("txn_date").alias("first_sale"),
        F.max("txn_date").alias("last_sale"),
    )
    return (
        per_customer.join(customers, "customer_id", "inner")
        .join(countries, "country_id", "left")
        .select("customer_id", "customer_name", "country_name", "sale_count", "total_revenue",
                "first_sale", "last_sale")
    )


def reps_without_sales(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Rep dimension rows with no sale at all."""
    idle = reps.join(sales.select("rep_id").distinct(), "rep_id", "left_anti")
    return idle.select("rep_id", C.rep_display_name("first_name", "last_name").alias("rep_name"), "region")


def rep_commissions(rep_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """Every rep fact with the commission it earns; the rate is a percentage of revenue, null if unknown."""
    commission = F.col("total_revenue").cast("double") * F.col("commission_rate") / 100
    return rep_facts.join(reps.select("rep_id", "commission_rate"), "rep_id").select(
        "rep_id", "rep_name", "year", "quarter", "total_revenue", "commission_rate", commission.alias("commission")
    )


def product_price_changes(accepted: DataFrame) -> DataFrame:
    """Each product's prices with the first and last sale date they were charged."""
    return accepted.groupBy("product_name", "unit_cost").agg(
        F.min("txn_date").alias("first_sale"), F.max("txn_date").alias("last_sale")
    )


def customer_retention(accepted: DataFrame) -> DataFrame:
    """Per country and year: customers who bought, and how many of them bought in the next year too.

    A customer counts in the country of its first line. What the latest year's
    customers do next is unknown, so its retention is null.
    """
    customers = accepted.groupBy("customer_name").agg(
        F.min_by("country", F.struct("file_rank", "line_no")).alias("country_name"),
        F.collect_set(F.year("txn_date")).alias("_years"),
    )
    latest = accepted.agg(F.max(F.year("txn_date"))).scalar()
    returned = F.when(F.col("year") < latest, F.col("_returned"))
    return (
        customers.withColumn("year", F.explode("_years"))
        .groupBy("country_name", "year")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.array_contains("_years", F.col("year") + 1)).alias("_returned"),
        )
        .select("country_name", "year", "active_customers", returned.alias("retained_customers"),
                (returned / F.col("active_customers")).alias("retention_rate"))
    )


def customer_first_seen(accepted: DataFrame) -> DataFrame:
    """Each customer's first accepted line, that line's country and its line count."""
    order = F.struct("file_rank", "line_no")
    return accepted.groupBy("customer_name").agg(
        F.min(order).alias("_first"),
        F.min_by("country", order).alias("first_country"),
        F.count(F.lit(1)).alias("line_count"),
    ).select(
        "customer_name",
        F.col("_first.file_rank").alias("first_file_rank"),
        F.col("_first.line_no").alias("first_line_no"),
        "first_country",
        "line_count",
    )


def file_load_audit(manifest: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per manifest row: lines held, accepted, rejected and revenue added (0 when none)."""
    accepted = F.size("reasons") == 0
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(accepted).alias("accepted_count"),
        F.sum(F.when(accepted, C.line_total("qty", "unit_cost"))).alias("_revenue"),
    )
    joined = manifest.join(per_file, manifest["path"] == per_file["file_name"], "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    accepted_count = F.coalesce(F.col("accepted_count"), F.lit(0)).cast("long")
    return joined.select(
        "file_rank",
        "path",
        "landed_at",
        line_count.alias("line_count"),
        accepted_count.alias("accepted_count"),
        (line_count - accepted_count).alias("rejected_count"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def late_arriving_sales(accepted: DataFrame, manifest: DataFrame, days: int = 60) -> DataFrame:
    """Per sale month: lines that landed more than ``days`` after their sale date."""
    landed = listed_files(manifest).select(F.col("path").alias("file_name"), C.utc_date("landed_at").alias("_landed"))
    delay = F.datediff("_landed", "txn_date")
    late = accepted.join(landed, "file_name", "inner").withColumn("_delay", delay).where(F.col("_delay") > days)
    return late.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_count"),
        C.money_sum(C.line_total("quantity", "unit_cost")).alias("late_revenue"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def restated_product_facts(accepted: DataFrame, before: Column, after: Column) -> DataFrame:
    """Monthly product and country figures that differ between two states of the loaded lines.

    ``before`` and ``after`` tell which accepted lines each state holds. A customer's
    sales count in the country of its first line within the state, so a file that
    comes or goes can also move figures from one country to another. A state without
    the product, country and month gives nulls.
    """
    states = {"old": before, "new": after}
    lines = accepted.withColumns({f"_in_{s}": held for s, held in states.items()})
    place = F.struct("file_rank", "line_no")
    countries = staged(lines.groupBy("customer_name").agg(
        *[F.min_by(F.when(F.col(f"_in_{s}"), F.col("country")), F.when(F.col(f"_in_{s}"), place)).alias(f"_{s}_country")
          for s in states]), "state-countries")
    figures = {"revenue": C.line_total("quantity", "unit_cost"), "units": F.col("quantity")}
    sides = F.array(*[
        F.struct(F.col(f"_{s}_country").alias("country_name"),
                 *[(F.when(F.col(f"_in_{t}"), figure) if t == s else F.lit(None)).alias(f"{t}_{m}")
                   for t in states for m, figure in figures.items()])
        for s in states])
    # Sent to the lines, the countries let them be added up before they are shuffled.
    cells = lines.join(sent_if_few(countries), "customer_name").select(
        "product_name", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"), F.inline(sides))
    measures = [F.sum(f"{s}_{m}").cast(MONEY if m == "revenue" else "long").alias(f"{s}_{m}")
                for s in states for m in ("revenue", "units")]
    return cells.groupBy("product_name", "country_name", "year", "month").agg(*measures).where(
        ~(F.col("old_revenue").eqNullSafe(F.col("new_revenue")) & F.col("old_units").eqNullSafe(F.col("new_units"))))


def revenue_reconciliation(accepted: DataFrame, sales: DataFrame, product_facts: DataFrame,
                           rep_facts: DataFrame, unknown_reps: DataFrame) -> DataFrame:
    """One row of revenue and unit totals at every stage of the warehouse.

    Each stage contributes one partial row; the rows are stacked and summed,
    which avoids a cross join of single-row aggregates.
    """
    measures = ["line_revenue", "line_units", "sales_revenue", "product_fact_revenue",
                "product_fact_units", "rep_fact_revenue", "unknown_rep_revenue"]

    def stage(df: DataFrame, **exprs: Column) -> DataFrame:
        return df.agg(*[exprs[m].alias(m) if m in exprs else F.lit(None).alias(m) for m in measures])

    stages = [
        stage(accepted, line_revenue=F.sum(C.line_total("quantity", "unit_cost")), line_units=F.sum("quantity")),
        stage(sales, sales_revenue=F.sum("total_cost")),
        stage(product_facts, product_fact_revenue=F.sum("total_revenue"), product_fact_units=F.sum("total_units_sold")),
        stage(rep_facts, rep_fact_revenue=F.sum("total_revenue")),
        stage(unknown_reps, unknown_rep_revenue=F.sum("revenue")),
    ]
    typed = [s.select(*[F.col(m).cast("long" if m.endswith("units") else "decimal(28,2)").alias(m) for m in measures])
             for s in stages]
    stacked = typed[0]
    for s in typed[1:]:
        stacked = stacked.unionByName(s)
    return stacked.agg(*[
        (F.coalesce(F.sum(m), F.lit(0)).cast("long") if m.endswith("units")
         else F.coalesce(F.sum(m), F.lit(0)).cast(MONEY)).alias(m)
        for m in measures
    ])


def monthly_cells(accepted: DataFrame) -> DataFrame:
    """Every sale's customer, named country, product and month, with its figures and its line's place.

    They are not added up: hardly two sales share all four, so that would only shuffle all lines.
    """
    return accepted.select(
        "customer_name", "country", "product_name", F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
        C.line_total("quantity", "unit_cost").alias("total_revenue"),
        F.col("quantity").alias("total_units_sold"),
        C.line_place().alias("first"),
    )


def facts_by_country_name(sales: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Monthly revenue and units per product and kept customer country, by name and without numbering them.

    ``first_lines`` has every customer's first line in each country it was named with.
    """
    kept = staged(first_lines.groupBy("customer_name").agg(
        F.min_by("country", F.struct("file_rank", "line_no")).alias("country_name")), "kept-countries")
    return sales.join(sent_if_few(kept), "customer_name").groupBy(
        "product_name", "country_name", "year", F.month("txn_date").alias("month")
    ).agg(C.money_sum("total_cost").alias("total_revenue"), F.sum("quantity").cast("long").alias("total_units_sold"))


def replaced_spellings(cells: DataFrame) -> DataFrame:
    """``column_name, name, merged_name`` for every name that has an earlier spelling in other case or spacing."""
    columns = {"cust": "customer_name", "prod": "product_name", "country": "country"}
    named = F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(c).alias("name")) for k, c in columns.items()])
    spellings = cells.select(F.inline(named), "first").groupBy("column_name", "name").agg(F.min("first").alias("first"))
    folded = spellings.withColumn("folded", folded_name("name"))
    earliest = folded.groupBy("column_name", "folded").agg(F.min_by("name", "first").alias("merged_name"))
    return folded.join(earliest, ["column_name", "folded"]).where("name <> merged_name").select("column_name", "name", "merged_name")


def merged_name_revenue(cells: DataFrame, spellings: DataFrame) -> DataFrame:
    """Monthly revenue per product and customer country with every spelling counted under its merged name."""
    def merged(rows: DataFrame, column: str, source: str) -> DataFrame:
        names = spellings.where(F.col("column_name") == source).select(F.col("name").alias(column), "merged_name")
        joined = rows.join(sent_if_few(names), column, "left")
        return joined.withColumn(column, F.coalesce("merged_name", column)).drop("merged_name")

    firsts = cells.groupBy("customer_name", "country").agg(F.min("first").alias("first"))
    named = merged(merged(firsts.withColumn("spelling", F.col("customer_name")), "customer_name", "cust"), "country", "country")
    # A customer's first line tells it from all others and is shorter than its name.
    kept = named.groupBy("customer_name").agg(F.min("first").alias("customer"), F.min_by("country", "first").alias("country_name"))
    known = named.select("customer_name", "spelling").distinct().join(kept, "customer_name")
    customers = staged(known.select(F.col("spelling").alias("customer_name"), "customer", "country_name"), "merged-customers")
    sales = merged(cells.join(sent_if_few(customers), "customer_name"), "product_name", "prod")
    per_customer = sales.groupBy("product_name", "country_name", "year", "month", "customer").agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_units_sold").alias("units"))
    return per_customer.groupBy("product_name", "country_name", "year", "month").agg(
        C.money_sum("revenue").alias("total_revenue"),
        F.sum("units").cast("long").alias("total_units_sold"),
        F.count(F.lit(1)).alias("customer_count"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Pairs of files that hold the same sales under different transaction numbers.

    Only sales found in two or more files are paired. ``shared_lines`` counts a
    sale as often as both files hold it.
    """
    sale = ["txn_date", "customer_name", "product_name", "quantity", "unit_cost", "country", "rep_id"]
    # Dealt out by sale once, the lines need no further shuffle until the pairs are counted.
    held = lines.repartition(*sale).groupBy(*sale, "file_name").agg(F.count(F.lit(1)).alias("n"))
    shared = held.groupBy(*sale).agg(F.collect_list(F.struct("file_name", "n")).alias("_files")).where("size(_files) > 1")
    # A null in a sale is an unknown value, which equals no other.
    known = shared.dropna(subset=sale).select("quantity", "unit_cost", "_files", F.inline("_files").alias("file_a", "n_a"))
    both = F.least("n_a", "n_b")
    pairs = known.select("*", F.inline("_files").alias("file_b", "n_b")).where("file_a < file_b").groupBy("file_a", "file_b").agg(
        F.sum(both).alias("shared_lines"), C.money_sum(C.line_total("quantity", "unit_cost") * both).alias("shared_revenue"))
    sizes = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    for x in "ab":
        pairs = pairs.join(sizes.withColumnsRenamed({"file_name": f"file_{x}", "lines": f"lines_{x}"}), f"file_{x}")
    return pairs.select("file_a", "file_b", "lines_a", "lines_b", "shared_lines", "shared_revenue")


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products in the same baskets (``basket, product_name``, no row twice), and how much more often than by chance.

    A basket holds each product once, so the catalogue bounds the pairs of a
    basket; they are counted before they are shuffled.
    """
    total = baskets.agg(F.count_distinct("basket")).scalar()
    sizes = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("baskets"))
    one, other = (baskets.withColumnRenamed("product_name", f"product_{x}") for x in "ab")
    pairs = one.join(other, "basket").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_baskets"))
    for x in "ab":
        pairs = pairs.join(sizes.withColumnsRenamed({"product_name": f"product_{x}", "baskets": f"baskets_{x}"}), f"product_{x}")
    lift = F.col("pair_baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift"))
