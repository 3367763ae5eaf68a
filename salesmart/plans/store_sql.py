"""The stored-warehouse jobs restated as DuckDB SQL over the raw tables, for cross-checking."""

from __future__ import annotations

from salesmart.plans.batch_sql import over_base

# Row counts of the nine tables a full refresh writes.
BUILD_WAREHOUSE = over_base("""
SELECT 'rejects' AS table_name, (SELECT count(*) FROM flagged WHERE len(reasons) > 0) AS row_count
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'countries', (SELECT count(*) FROM countries)
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'reps', (SELECT count(*) FROM reps)
UNION ALL SELECT 'country_dimension', (SELECT count(*) FROM country_dim)
UNION ALL SELECT 'sales', (SELECT count(*) FROM sales)
UNION ALL SELECT 'product_facts', (SELECT count(*) FROM product_facts)
UNION ALL SELECT 'rep_facts', (SELECT count(*) FROM rep_facts)
""")

# Sale count and revenue per stored year partition.
LOAD_NORMALIZED_STORE = over_base("""
SELECT year, count(*) AS sale_count, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_revenue FROM sales GROUP BY year
""")

# Rows and revenue of the two fact tables.
BUILD_FACT_TABLES = over_base("""
SELECT 'product_facts' AS table_name, count(*) AS row_count, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM product_facts
UNION ALL SELECT 'rep_facts', count(*), CAST(sum(total_revenue) AS DECIMAL(18,2)) FROM rep_facts
""")

# The stored sales of 2021.
SALES_YEAR_PARTITION = over_base("SELECT * FROM sales WHERE year = 2021")

# Monthly revenue with every name under its earliest spelling in any case and spacing.
MERGE_NAME_VARIANTS = over_base("""
, spellings AS (
    SELECT column_name, name, min(ord) AS first_ord, upper(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS folded
    FROM (SELECT 'cust' AS column_name, customer_name AS name, ord FROM accepted
          UNION ALL SELECT 'prod', product_name, ord FROM accepted
          UNION ALL SELECT 'country', country, ord FROM accepted)
    GROUP BY column_name, name
),
merged_names AS (
    SELECT column_name, name, first_value(name) OVER (PARTITION BY column_name, folded ORDER BY first_ord) AS merged FROM spellings
),
lines AS (
    SELECT c.merged AS customer, p.merged AS product_name, n.merged AS country, ord, txn_date, line_total, quantity
    FROM accepted a
    JOIN merged_names c ON c.column_name = 'cust' AND c.name = a.customer_name
    JOIN merged_names p ON p.column_name = 'prod' AND p.name = a.product_name
    JOIN merged_names n ON n.column_name = 'country' AND n.name = a.country
),
homes AS (SELECT customer, arg_min(country, ord) AS country_name FROM lines GROUP BY customer)
SELECT product_name, country_name, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       count(DISTINCT customer) AS customer_count
FROM lines JOIN homes USING (customer) GROUP BY ALL
""")
