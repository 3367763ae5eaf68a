"""Column expressions for parsing, money, calendar keys and display names.

Every function here returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY, UNIT_COST

# Sale dates: 1-2 digit month, '/', 1-2 digit day, '/', 4-digit year, nothing else.
SALE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SALE_DATE_FORMAT = "M/d/yyyy"

# Hire dates: capitalised English month abbreviation, 1-2 digit day, 4-digit year.
HIRE_DATE_SHAPE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}\z"
HIRE_DATE_FORMAT = "MMM d yyyy"

# The patterns end in \z, as $ would also allow a final line break.
# Unit prices: digits, optionally '.' and one or two digits.
MONEY_SHAPE = r"^[0-9]+(\.[0-9]{1,2})?\z"

# Texts that mean "no unit price" in a landing file.
MISSING_COST_TEXTS = ["", "NA"]

# A line's place is its file rank times the first number plus its line number counted from the smallest long.
_PER_FILE, _LINE_ZERO = Decimal(10**20), Decimal(2**63)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(text: Column | str) -> Column:
    """Strict month/day/year parse; null for any other layout or impossible date."""
    text = _col(text)
    return F.when(text.rlike(SALE_DATE_SHAPE), F.try_to_date(text, SALE_DATE_FORMAT))


def sale_date_is_bad(text: Column | str) -> Column:
    """True when a sale date text is null or does not name a real date."""
    return parse_sale_date(text).isNull()


def parse_hire_date(text: Column | str) -> Column:
    """Strict 'Mon d yyyy' parse; null for anything else, which is not an error."""
    text = _col(text)
    return F.when(text.rlike(HIRE_DATE_SHAPE), F.try_to_date(text, HIRE_DATE_FORMAT))


def cost_is_missing(text: Column | str) -> Column:
    """Null, empty or 'NA' unit price text."""
    text = _col(text)
    return text.isNull() | text.isin(*MISSING_COST_TEXTS)


def cost_is_bad(text: Column | str) -> Column:
    """A present unit price text that is not an exact amount in cents."""
    text = _col(text)
    return ~cost_is_missing(text) & ~text.rlike(MONEY_SHAPE)


def parse_unit_cost(text: Column | str) -> Column:
    """Exact ``decimal(12,2)`` for well-formed prices, otherwise null; never rounds.

    A well-formed price with too many digits stops the job: as null it would
    silently lose its line.
    """
    text = _col(text)
    too_wide = F.raise_error(F.concat(F.lit("unit price has too many digits: "), text)).cast(UNIT_COST)
    return F.when(text.rlike(MONEY_SHAPE), F.coalesce(text.try_cast(UNIT_COST), too_wide))


def impute_unit_cost(text: Column | str) -> Column:
    """As ``parse_unit_cost`` but a missing price reads as 0."""
    text = _col(text)
    return F.when(cost_is_missing(text), F.lit(0).cast(UNIT_COST)).otherwise(parse_unit_cost(text))


def line_total(quantity: Column | str, unit_cost: Column | str) -> Column:
    """Quantity times the line's own unit price, exact in cents."""
    return (_col(quantity).cast("decimal(20,0)") * _col(unit_cost)).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, typed as the warehouse money type."""
    return F.sum(_col(c)).cast(MONEY)


def mean_to_cents(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded once to cents, halves away from zero.

    Works on integer cents so that no intermediate rounding happens:
    ``floor((2 * |cents| + n) / (2 * n))`` is the half-up quotient of ``|cents| / n``.
    """
    total, count = _col(total), _col(count)
    cents = F.abs(total * 100).cast("long")
    n = count.cast("long")
    magnitude = _floor_div(cents * 2 + n, n * 2)
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of two non-negative long columns."""
    exact_multiple = numerator - F.pmod(numerator, denominator)
    return (exact_multiple.cast("decimal(38,0)") / denominator.cast("decimal(38,0)")).cast("long")


def line_place(file_rank: Column | str = "file_rank", line_no: Column | str = "line_no") -> Column:
    """A line's place in load order as one number.

    The minimum of a number is kept in a hash aggregation; that of a struct makes Spark sort all lines.
    """
    from_zero = _col(line_no).cast("decimal(20,0)") + F.lit(_LINE_ZERO).cast("decimal(20,0)")
    return (_col(file_rank).cast("decimal(17,0)") * F.lit(_PER_FILE).cast("decimal(21,0)") + from_zero).cast("decimal(38,0)")


def place_parts(place: Column | str) -> list[Column]:
    """``file_rank`` and ``line_no`` of a ``line_place``."""
    per_file = F.lit(_PER_FILE).cast("decimal(38,0)")
    from_zero = F.pmod(_col(place), per_file)
    file_rank = ((_col(place) - from_zero) / per_file).cast("long")
    line_no = (from_zero - F.lit(_LINE_ZERO).cast("decimal(20,0)")).cast("long")
    return [file_rank.alias("file_rank"), line_no.alias("line_no")]


def quarter_of_date(d: Column | str) -> Column:
    """'Q1'..'Q4' from a date; null stays null."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def quarter_of_month(m: Column | str) -> Column:
    """'Q1'..'Q4' from a month number 1-12; any other value gives null."""
    m = _col(m)
    return (
        F.when(m.between(1, 3), F.lit("Q1"))
        .when(m.between(4, 6), F.lit("Q2"))
        .when(m.between(7, 9), F.lit("Q3"))
        .when(m.between(10, 12), F.lit("Q4"))
    )


def rep_display_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def iso_date_text(d: Column | str) -> Column:
    """'yyyy-MM-dd'."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def month_first_date_text(d: Column | str) -> Column:
    """'MM-dd-yyyy'."""
    return F.date_format(_col(d), "MM-dd-yyyy")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
