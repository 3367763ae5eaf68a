"""Fixed schemas of the inputs and of the warehouse tables.

Nothing is ever inferred: raw text columns stay strings until a rule in
``salesmart.functions`` parses them, so a rejected line keeps its original text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNIT_COST = DecimalType(12, 2)
MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw input tables, as a CSV reader with a fixed schema delivers them.
TXN_ROWS = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("txn_id", LongType()),
    ("date_text", StringType()),
    ("cust", StringType()),
    ("prod", StringType()),
    ("qty", LongType()),
    ("unitcost", StringType()),
    ("country", StringType()),
    ("rep_id", LongType()),
)

REP_ROSTER = _schema(
    ("rep_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("territory", StringType()),
    ("phone", StringType()),
    ("commission_rate", DoubleType()),
    ("hire_date_text", StringType()),
)

FILE_MANIFEST = _schema(
    ("file_rank", LongType()),
    ("path", StringType()),
    ("landed_at", TimestampType()),
)

COUNTRY_REGIONS = _schema(("country_name", StringType()), ("region", StringType()))

# Landing-file layouts: header names in file order, with their reader types.
TXN_FILE_COLUMNS = [
    ("txnID", LongType(), "txn_id"),
    ("date", StringType(), "date_text"),
    ("cust", StringType(), "cust"),
    ("prod", StringType(), "prod"),
    ("qty", LongType(), "qty"),
    ("unitcost", StringType(), "unitcost"),
    ("country", StringType(), "country"),
    ("repID", LongType(), "rep_id"),
]

REP_FILE_COLUMNS = [
    ("repID", LongType(), "rep_id"),
    ("repFN", StringType(), "first_name"),
    ("repLN", StringType(), "last_name"),
    ("repTR", StringType(), "territory"),
    ("repPh", StringType(), "phone"),
    ("repCm", DoubleType(), "commission_rate"),
    ("repHireDate", StringType(), "hire_date_text"),
]

# Warehouse tables.
SALES = _schema(
    ("sale_id", LongType()),
    ("txn_date", DateType()),
    ("product_id", LongType()),
    ("rep_id", LongType()),
    ("customer_id", LongType()),
    ("quantity", LongType()),
    ("total_cost", MONEY),
    ("file_name", StringType()),
    ("year", IntegerType()),
)

PRODUCT_FACTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("country_id", LongType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("total_revenue", MONEY),
    ("total_units_sold", LongType()),
)

PRODUCT_FACT_SUMS = StructType([*PRODUCT_FACTS.fields, StructField("sale_count", LongType(), True)])

REP_FACTS = _schema(
    ("rep_id", LongType()),
    ("rep_name", StringType()),
    ("quarter", StringType()),
    ("year", IntegerType()),
    ("total_revenue", MONEY),
    ("avg_amount_per_sale", MONEY),
)

# Rep facts as stored: the sale count takes the place of the mean, which cannot be added to.
REP_FACT_SUMS = _schema(
    ("rep_id", LongType()),
    ("rep_name", StringType()),
    ("quarter", StringType()),
    ("year", IntegerType()),
    ("total_revenue", MONEY),
    ("sale_count", LongType()),
)

REJECTS = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("txn_id", LongType()),
    ("reasons", ArrayType(StringType())),
)

PRODUCTS = _schema(("product_id", LongType()), ("product_name", StringType()), ("unit_cost", UNIT_COST))

COUNTRIES = _schema(("country_id", LongType()), ("country_name", StringType()))

COUNTRY_DIMENSION = _schema(("country_id", LongType()), ("country_name", StringType()), ("region", StringType()))

CUSTOMERS = _schema(("customer_id", LongType()), ("customer_name", StringType()), ("country_id", LongType()))

REPS = _schema(
    ("rep_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("region", StringType()),
    ("phone", StringType()),
    ("commission_rate", DoubleType()),
    ("hire_date", DateType()),
)

# Typed lines that passed every load rule.
ACCEPTED_LINES = _schema(
    ("file_rank", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("txn_id", LongType()),
    ("txn_date", DateType()),
    ("customer_name", StringType()),
    ("product_name", StringType()),
    ("quantity", LongType()),
    ("unit_cost", UNIT_COST),
    ("country", StringType()),
    ("rep_id", LongType()),
)

# What later changes need to know about the files that were loaded.
LOADED_FILES = _schema(("file_name", StringType()), ("file_rank", LongType()))

FIRST_LINES = _schema(
    ("file_name", StringType()),
    ("file_rank", LongType()),
    ("customer_name", StringType()),
    ("country", StringType()),
    ("line_no", LongType()),
)

# Spellings that count under another one in other case or spacing.
MERGED_NAMES = _schema(("column_name", StringType()), ("name", StringType()), ("merged_name", StringType()))

# Declared keys of the warehouse tables; the checks in operators.quality use them.
KEYS = {
    "products": ["product_id"],
    "reps": ["rep_id"],
    "countries": ["country_id"],
    "customers": ["customer_id"],
    "sales": ["file_name", "sale_id"],
    "country_dimension": ["country_id"],
    "product_facts": ["product_id", "country_id", "year", "month"],
    "rep_facts": ["rep_id", "quarter", "year"],
    "rejects": ["file_name", "line_no"],
}
