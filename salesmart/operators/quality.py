"""Load rules: which transaction lines may be loaded, and why the others may not.

All row rules are evaluated in one pass. The only rule that needs other rows
is the duplicate sale key, a line whose (file, transaction number) was already
used by an earlier line of the same file. The lines are counted per 64-bit hash of
their key first, as counting the keys themselves would take an executor more memory
than it has for a large input. Only lines whose hash occurs again are then compared
by key. The few keys used twice or more are stored, counted and sent to the
lines, so the lines themselves are not shuffled. Only when there are more such
keys than an executor should hold are lines and keys shuffled together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import columns as C
from salesmart.session import MOST_SENT_ROWS, sent_if_few, staged

# Names of the load rules, in the order they are reported.
RULES = [
    "bad_date",
    "missing_qty",
    "missing_cost",
    "bad_cost",
    "missing_customer",
    "missing_product",
    "missing_country",
    "missing_rep",
    "duplicate_key",
]

SALE_KEY = ["file_name", "txn_id"]

# Raw transaction columns that must be present, in report order.
REQUIRED_COLUMNS = ["txn_id", "date_text", "cust", "prod", "qty", "unitcost", "country", "rep_id"]


def listed_files(manifest: DataFrame) -> DataFrame:
    """One row per listed path with its load position (the first listing wins)."""
    return manifest.groupBy("path").agg(
        F.min("file_rank").alias("file_rank"),
        F.min_by("landed_at", "file_rank").alias("landed_at"),
    )


def listed_lines(txn_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Transaction lines whose file is on the manifest, tagged with ``file_rank``."""
    files = listed_files(manifest).select(F.col("path").alias("file_name"), "file_rank")
    return txn_rows.join(files, "file_name", "inner")


def repeated_keys(listed: DataFrame) -> DataFrame:
    """Sale keys used by two or more lines, with ``_first_line``, the smallest ``line_no`` that uses them."""
    per_key = listed.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("_lines"), F.min("line_no").alias("_first_line"))
    return per_key.where("_lines > 1").drop("_lines")


def first_line_of_key(listed: DataFrame, most_sent: int = MOST_SENT_ROWS) -> DataFrame:
    """Add ``_first_line``: the smallest ``line_no`` that uses the line's (file, transaction number).

    It is null for numbers used once.
    """
    repeated = staged(repeated_keys(possible_repeats(listed, most_sent)), "repeated-keys")
    return listed.join(sent_if_few(repeated, most_sent), SALE_KEY, "left")


def possible_repeats(listed: DataFrame, most_sent: int = MOST_SENT_ROWS) -> DataFrame:
    """The lines whose sale key has the same hash as another line's: all lines of repeated keys and hardly any others."""
    key_hash = F.xxhash64(*SALE_KEY)
    hashes = listed.groupBy(key_hash.alias("_key_hash")).agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    hashes = staged(hashes.select("_key_hash"), "repeated-hashes")
    return listed.join(sent_if_few(hashes, most_sent), key_hash == F.col("_key_hash"), "left_semi")


def flag_lines(listed: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, in rule order (empty when none).

    The parsed ``txn_date`` and ``unit_cost`` are kept beside the raw texts, so
    accepted lines are not parsed a second time.
    """
    return apply_rules(first_line_of_key(listed))


def apply_rules(with_first: DataFrame) -> DataFrame:
    """``flag_lines`` for lines that already carry ``_first_line``."""
    with_first = with_first.withColumns({
        "txn_date": C.parse_sale_date("date_text"),
        "unit_cost": C.parse_unit_cost("unitcost"),
    })
    checks = {
        "bad_date": F.col("txn_date").isNull(),
        "missing_qty": F.col("qty").isNull(),
        "missing_cost": C.cost_is_missing("unitcost"),
        "bad_cost": C.cost_is_bad("unitcost"),
        "missing_customer": F.col("cust").isNull(),
        "missing_product": F.col("prod").isNull(),
        "missing_country": F.col("country").isNull(),
        "missing_rep": F.col("rep_id").isNull(),
        "duplicate_key": F.coalesce(F.col("line_no") > F.col("_first_line"), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in RULES]))
    return with_first.withColumn("reasons", reasons).drop("_first_line")


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """Lines breaking at least one rule, with the rules they break."""
    return flagged.where(F.size("reasons") > 0).select("file_name", "line_no", "txn_id", "reasons")


def recheck_returned(returned: DataFrame, rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Check corrected lines that a sender returned, as ``flag_lines`` does.

    Only lines that are among ``rejects`` (same file, line and transaction
    number) count; others are left out. A line that repeats an earlier
    transaction number of its file still does, as neither can be corrected.
    """
    key = ["file_name", "line_no", "txn_id"]
    repeats = F.array_contains("reasons", "duplicate_key")
    known = rejects.select(*key, F.when(repeats, F.col("line_no") - 1).alias("_first_line"))
    return apply_rules(returned.dropDuplicates(key).join(known, key).join(files, "file_name"))


def rejects_by_rule(rejects: DataFrame) -> DataFrame:
    """Per landing file and broken rule, the number of rejected lines; a line counts under each of its rules."""
    broken = rejects.select("file_name", F.explode("reasons").alias("rule"))
    return broken.groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("line_count"))


def folded_name(name: str) -> Column:
    """A name without differences in case and spacing."""
    return F.upper(F.regexp_replace(F.trim(name), " +", " "))


def name_variants(accepted: DataFrame) -> DataFrame:
    """Customer, product and country names that differ from another only in case or spacing.

    ``first_name`` is the spelling among the variants that was used first.
    """
    columns = {"cust": "customer_name", "prod": "product_name", "country": "country"}
    named = F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(c).alias("name")) for k, c in columns.items()])
    spellings = (
        accepted.select(F.inline(named), "file_rank", "line_no", C.line_total("quantity", "unit_cost").alias("_total"))
        .groupBy("column_name", "name")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            C.money_sum("_total").alias("revenue"),
            F.min(F.struct("file_rank", "line_no")).alias("_first"),
        )
        .withColumn("_folded", folded_name("name"))
    )
    alike = Window.partitionBy("column_name", "_folded")
    return (
        spellings.withColumn("first_name", F.min_by("name", "_first").over(alike))
        .withColumn("_spellings", F.count(F.lit(1)).over(alike))
        .where("_spellings > 1")
        .select("column_name", "name", "first_name", "line_count", "revenue")
    )


def accepted_lines(flagged: DataFrame) -> DataFrame:
    """Typed lines breaking no rule; the input of every dimension and of the sales table."""
    return flagged.where(F.size("reasons") == 0).select(
        "file_rank",
        "file_name",
        "line_no",
        "txn_id",
        "txn_date",
        F.col("cust").alias("customer_name"),
        F.col("prod").alias("product_name"),
        F.col("qty").alias("quantity"),
        "unit_cost",
        "country",
        "rep_id",
    )


def require_no_rejects(flagged: DataFrame) -> None:
    """Raise before any write when a strict load meets a rejected line."""
    bad = rejected_lines(flagged).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r.file_name}:{r.line_no} {list(r.reasons)}" for r in bad)
        raise ValueError(f"transaction lines break the load rules (first ones: {sample})")


def invalid_sale_dates(listed: DataFrame) -> DataFrame:
    """Listed lines whose sale date is missing or does not parse strictly."""
    return listed.where(C.sale_date_is_bad("date_text")).select("file_name", "line_no", "txn_id", "date_text")


def missing_value_counts(listed: DataFrame) -> DataFrame:
    """One row per required raw column with the number of lines missing it.

    A missing unit price also covers the empty text and 'NA'. Computed in one
    aggregation pass and unpivoted, so the table is scanned once.
    """
    def missing(name: str):
        return C.cost_is_missing(name) if name == "unitcost" else F.col(name).isNull()

    counts = listed.agg(*[F.count_if(missing(c)).alias(c) for c in REQUIRED_COLUMNS])
    return counts.unpivot([], REQUIRED_COLUMNS, "column_name", "missing_count").select(
        "column_name", F.col("missing_count").cast("long")
    )


def sale_key_violations(listed: DataFrame) -> DataFrame:
    """Sale keys (file, transaction number) used by two or more lines.

    ``identical`` is true when every line of the key agrees in all columns but
    the line number (nulls agree), found by counting distinct line contents.
    """
    listed = possible_repeats(listed)
    content = [c for c in listed.columns if c not in ("line_no", "file_rank", "file_name", "txn_id")]
    versions = listed.groupBy("file_name", "txn_id", *content).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("line_no").alias("_first")
    )
    return (
        versions.groupBy("file_name", "txn_id")
        .agg(
            F.sum("_lines").alias("line_count"),
            F.min("_first").alias("first_line_no"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("line_count") > 1)
        .select("file_name", "txn_id", F.col("line_count").cast("long"), "first_line_no", "identical")
    )


def rep_key_violations(roster: DataFrame) -> DataFrame:
    """Rep numbers the roster lists more than once, and whether the repeats differ."""
    content = [c for c in roster.columns if c != "rep_id"]
    versions = roster.groupBy("rep_id", *content).agg(F.count(F.lit(1)).alias("_lines"))
    return (
        versions.groupBy("rep_id")
        .agg(F.sum("_lines").cast("long").alias("line_count"), (F.count(F.lit(1)) > 1).alias("conflicting"))
        .where(F.col("line_count") > 1)
    )


def money_precision_violations(listed: DataFrame) -> DataFrame:
    """Listed lines whose unit price is present but not an exact amount in cents."""
    return listed.where(C.cost_is_bad("unitcost")).select("file_name", "line_no", "unitcost")


def ambiguous_product_prices(accepted: DataFrame) -> DataFrame:
    """Product names sold at two or more unit prices (a name-only lookup fails on them)."""
    per_price = accepted.groupBy("product_name", "unit_cost").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_price.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("price_count"),
            F.min("unit_cost").alias("min_cost"),
            F.max("unit_cost").alias("max_cost"),
        )
        .where(F.col("price_count") > 1)
    )


def customer_country_conflicts(accepted: DataFrame) -> DataFrame:
    """Customers named with two or more countries, and the country the warehouse keeps."""
    order = F.struct("file_rank", "line_no")
    per_country = accepted.groupBy("customer_name", "country").agg(F.min(order).alias("_first"))
    return (
        per_country.groupBy("customer_name")
        .agg(
            F.min_by("country", "_first").alias("kept_country"),
            F.count(F.lit(1)).alias("country_count"),
        )
        .where(F.col("country_count") > 1)
    )


def unknown_rep_sales(accepted: DataFrame, reps: DataFrame) -> DataFrame:
    """Accepted sales by reps without a rep dimension row; reported, never rejected."""
    unknown = accepted.join(reps.select("rep_id"), "rep_id", "left_anti")
    return unknown.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        C.money_sum(C.line_total("quantity", "unit_cost")).alias("revenue"),
    )


def export_fit_violations(product_facts: DataFrame, rep_facts: DataFrame, money_digits: int = 8,
                          name_length: int = 255) -> DataFrame:
    """Per checked fact column, how many values an export target with
    ``money_digits`` digits before the point and names of ``name_length``
    characters cannot hold."""
    limit = F.lit(10**money_digits)

    def too_big(c: str):
        return F.count_if(F.abs(F.col(c)) >= limit)

    def too_long(c: str):
        return F.count_if(F.char_length(c) > name_length)

    product = product_facts.agg(too_big("total_revenue").alias("a"), too_long("product_name").alias("b"))
    rep = rep_facts.agg(
        too_big("total_revenue").alias("a"),
        too_big("avg_amount_per_sale").alias("b"),
        too_long("rep_name").alias("c"),
    )
    product_rows = product.selectExpr(
        "stack(2, 'product_facts', 'total_revenue', a, 'product_facts', 'product_name', b)"
        " as (table_name, column_name, violation_count)"
    )
    rep_rows = rep.selectExpr(
        "stack(3, 'rep_facts', 'total_revenue', a, 'rep_facts', 'avg_amount_per_sale', b,"
        " 'rep_facts', 'rep_name', c) as (table_name, column_name, violation_count)"
    )
    return product_rows.unionByName(rep_rows).withColumn("violation_count", F.col("violation_count").cast("long"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row (a primary-key check)."""
    return df.groupBy(*key).count().where(F.col("count") > 1)
