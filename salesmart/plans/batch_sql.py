"""The batch jobs restated as plain SQL (DuckDB dialect), for cross-checking.

Each constant computes the same table as the job of the same name in
``salesmart.plans.batch``, written independently as set-based SQL over the raw
tables registered as views ``txn_rows``, ``rep_roster``, ``file_manifest`` and
``country_regions``. Tests run both and compare the results.
"""

from __future__ import annotations

# Shared derivation: listed lines, load rules, accepted lines, dimensions, sales, facts.
_BASE = r"""
WITH files AS (
    SELECT path, min(file_rank) AS file_rank, arg_min(landed_at, file_rank) AS landed_at
    FROM file_manifest GROUP BY path
),
listed AS (
    SELECT t.*, f.file_rank FROM txn_rows t JOIN files f ON t.file_name = f.path
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS p_date,
        (unitcost IS NULL OR unitcost IN ('', 'NA')) AS p_cost_missing,
        CASE WHEN regexp_full_match(unitcost, '[0-9]+(\.[0-9]{1,2})?')
             THEN TRY_CAST(unitcost AS DECIMAL(12,2)) END AS p_cost,
        min(line_no) OVER (PARTITION BY file_name, txn_id) AS p_first_line
    FROM listed
),
flagged AS (
    SELECT *,
        list_filter([
            CASE WHEN p_date IS NULL THEN 'bad_date' END,
            CASE WHEN qty IS NULL THEN 'missing_qty' END,
            CASE WHEN p_cost_missing THEN 'missing_cost' END,
            CASE WHEN NOT p_cost_missing AND NOT regexp_full_match(unitcost, '[0-9]+(\.[0-9]{1,2})?')
                 THEN 'bad_cost' END,
            CASE WHEN cust IS NULL THEN 'missing_customer' END,
            CASE WHEN prod IS NULL THEN 'missing_product' END,
            CASE WHEN country IS NULL THEN 'missing_country' END,
            CASE WHEN rep_id IS NULL THEN 'missing_rep' END,
            CASE WHEN line_no > p_first_line THEN 'duplicate_key' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM parsed
),
accepted AS (
    SELECT file_rank, file_name, line_no, txn_id, p_date AS txn_date, cust AS customer_name,
           prod AS product_name, qty AS quantity, p_cost AS unit_cost, country, rep_id,
           CAST(qty * p_cost AS DECIMAL(18,2)) AS line_total,
           file_rank * 10000000000 + line_no AS ord
    FROM flagged WHERE len(reasons) = 0
),
products AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS product_id, product_name, unit_cost
    FROM (SELECT product_name, unit_cost, min(ord) AS first_ord FROM accepted GROUP BY ALL)
),
countries AS (
    SELECT row_number() OVER (ORDER BY first_ord) AS country_id, country_name
    FROM (SELECT country AS country_name, min(ord) AS first_ord FROM accepted GROUP BY country)
),
customer_firsts AS (
    SELECT customer_name, min(ord) AS first_ord, arg_min(country, ord) AS first_country, count(*) AS line_count
    FROM accepted GROUP BY customer_name
),
customers AS (
    SELECT row_number() OVER (ORDER BY f.first_country, f.first_ord) AS customer_id,
           f.customer_name, c.country_id
    FROM customer_firsts f JOIN countries c ON c.country_name = f.first_country
),
roster_versions AS (
    SELECT rep_id, count(*) AS versions, any_value(first_name) AS first_name,
           any_value(last_name) AS last_name, any_value(territory) AS territory,
           any_value(phone) AS phone, any_value(commission_rate) AS commission_rate,
           any_value(hire_date_text) AS hire_date_text
    FROM (SELECT DISTINCT * FROM rep_roster) GROUP BY rep_id
),
reps AS (
    SELECT rep_id, first_name, last_name, territory AS region, phone, commission_rate,
           CASE WHEN regexp_full_match(hire_date_text,
                    '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}')
                THEN try_strptime(hire_date_text, '%b %d %Y')::DATE END AS hire_date
    FROM roster_versions WHERE versions = 1
),
country_dim AS (
    SELECT c.country_id, c.country_name, r.region
    FROM countries c LEFT JOIN country_regions r ON r.country_name = c.country_name
),
sales_wide AS (
    SELECT a.txn_id AS sale_id, a.txn_date, p.product_id, a.rep_id, cu.customer_id, a.quantity,
           a.line_total AS total_cost, a.file_name, CAST(year(a.txn_date) AS INTEGER) AS year,
           p.product_name, cu.country_id, a.unit_cost, a.customer_name
    FROM accepted a
    JOIN products p ON p.product_name = a.product_name AND p.unit_cost = a.unit_cost
    JOIN customers cu ON cu.customer_name = a.customer_name
),
sales AS (
    SELECT sale_id, txn_date, product_id, rep_id, customer_id, quantity, total_cost, file_name, year
    FROM sales_wide
),
product_facts AS (
    SELECT product_id, any_value(product_name) AS product_name, country_id,
           CAST(month(txn_date) AS INTEGER) AS month, CAST(year(txn_date) AS INTEGER) AS year,
           CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold
    FROM sales_wide GROUP BY product_id, country_id, month(txn_date), year(txn_date)
),
rep_groups AS (
    SELECT rep_id, CAST(year(txn_date) AS INTEGER) AS year, 'Q' || quarter(txn_date) AS quarter,
           sum(total_cost) AS revenue, count(*) AS n
    FROM sales GROUP BY ALL
),
rep_facts AS (
    SELECT g.rep_id, coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '') AS rep_name,
           g.quarter, g.year, CAST(g.revenue AS DECIMAL(18,2)) AS total_revenue,
           CAST((CASE WHEN g.revenue < 0 THEN -1 ELSE 1 END)
                * ((2 * CAST(abs(g.revenue) * 100 AS BIGINT) + g.n) // (2 * g.n)) / 100.0 AS DECIMAL(18,2))
               AS avg_amount_per_sale
    FROM rep_groups g JOIN reps r ON r.rep_id = g.rep_id
),
unknown_reps AS (
    SELECT rep_id, count(*) AS sale_count, CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue
    FROM accepted WHERE rep_id NOT IN (SELECT rep_id FROM reps) GROUP BY rep_id
),
labelled_facts AS (
    SELECT f.*, d.country_name, d.region FROM product_facts f JOIN country_dim d USING (country_id)
)
"""


def over_base(select: str) -> str:
    """``select`` preceded by the shared derivation (its CTE names are in scope)."""
    return _BASE + select


_q = over_base


QUARANTINE_BAD_TRANSACTIONS = _q("SELECT file_name, line_no, txn_id, reasons FROM flagged WHERE len(reasons) > 0")

ACCEPTED_TRANSACTIONS = _q(
    "SELECT file_rank, file_name, line_no, txn_id, txn_date, customer_name, product_name, quantity,"
    " unit_cost, country, rep_id FROM accepted"
)

VALIDATE_SALE_DATES = _q("SELECT file_name, line_no, txn_id, date_text FROM parsed WHERE p_date IS NULL")

CHECK_REQUIRED_VALUES = _q("""
SELECT * FROM (
    SELECT 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS missing_count FROM listed
    UNION ALL SELECT 'date_text', count(*) FILTER (WHERE date_text IS NULL) FROM listed
    UNION ALL SELECT 'cust', count(*) FILTER (WHERE cust IS NULL) FROM listed
    UNION ALL SELECT 'prod', count(*) FILTER (WHERE prod IS NULL) FROM listed
    UNION ALL SELECT 'qty', count(*) FILTER (WHERE qty IS NULL) FROM listed
    UNION ALL SELECT 'unitcost', count(*) FILTER (WHERE unitcost IS NULL OR unitcost IN ('', 'NA')) FROM listed
    UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM listed
    UNION ALL SELECT 'rep_id', count(*) FILTER (WHERE rep_id IS NULL) FROM listed
)
""")

CHECK_SALE_KEY = _q("""
SELECT k.file_name, k.txn_id, k.line_count, k.first_line_no, v.versions = 1 AS identical
FROM (SELECT file_name, txn_id, count(*) AS line_count, min(line_no) AS first_line_no
      FROM listed GROUP BY ALL HAVING count(*) > 1) k
JOIN (SELECT file_name, txn_id, count(*) AS versions
      FROM (SELECT DISTINCT file_name, txn_id, date_text, cust, prod, qty, unitcost, country, rep_id FROM listed)
      GROUP BY ALL) v USING (file_name, txn_id)
""")

CHECK_REP_KEY = _q("""
SELECT r.rep_id, r.line_count, v.versions > 1 AS conflicting
FROM (SELECT rep_id, count(*) AS line_count FROM rep_roster GROUP BY rep_id HAVING count(*) > 1) r
JOIN roster_versions v USING (rep_id)
""")

CHECK_REP_REFERENCE = _q("SELECT rep_id, sale_count, revenue FROM unknown_reps")

CHECK_MONEY_PRECISION = _q("""
SELECT file_name, line_no, unitcost FROM parsed
WHERE NOT p_cost_missing AND NOT regexp_full_match(unitcost, '[0-9]+(\\.[0-9]{1,2})?')
""")

AMBIGUOUS_PRODUCT_PRICES = _q("""
SELECT product_name, count(DISTINCT unit_cost) AS price_count, min(unit_cost) AS min_cost, max(unit_cost) AS max_cost
FROM accepted GROUP BY product_name HAVING count(DISTINCT unit_cost) > 1
""")

CUSTOMER_COUNTRY_CONFLICTS = _q("""
SELECT customer_name, arg_min(country, ord) AS kept_country, count(DISTINCT country) AS country_count
FROM accepted GROUP BY customer_name HAVING count(DISTINCT country) > 1
""")

CHECK_EXPORT_FIT = _q("""
SELECT 'product_facts' AS table_name, 'total_revenue' AS column_name,
       count(*) FILTER (WHERE abs(total_revenue) >= 100000000) AS violation_count FROM product_facts
UNION ALL SELECT 'product_facts', 'product_name', count(*) FILTER (WHERE length(product_name) > 255) FROM product_facts
UNION ALL SELECT 'rep_facts', 'total_revenue', count(*) FILTER (WHERE abs(total_revenue) >= 100000000) FROM rep_facts
UNION ALL SELECT 'rep_facts', 'avg_amount_per_sale',
       count(*) FILTER (WHERE abs(avg_amount_per_sale) >= 100000000) FROM rep_facts
UNION ALL SELECT 'rep_facts', 'rep_name', count(*) FILTER (WHERE length(rep_name) > 255) FROM rep_facts
""")

REVENUE_RECONCILIATION = _q("""
SELECT
    (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) FROM accepted) AS line_revenue,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM accepted) AS line_units,
    (SELECT CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18,2)) FROM sales) AS sales_revenue,
    (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) FROM product_facts) AS product_fact_revenue,
    (SELECT CAST(coalesce(sum(total_units_sold), 0) AS BIGINT) FROM product_facts) AS product_fact_units,
    (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) FROM rep_facts) AS rep_fact_revenue,
    (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) FROM unknown_reps) AS unknown_rep_revenue
""")

FILE_LOAD_AUDIT = _q("""
SELECT m.file_rank, m.path, m.landed_at,
       CAST(coalesce(a.line_count, 0) AS BIGINT) AS line_count,
       CAST(coalesce(a.accepted_count, 0) AS BIGINT) AS accepted_count,
       CAST(coalesce(a.line_count, 0) - coalesce(a.accepted_count, 0) AS BIGINT) AS rejected_count,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM file_manifest m LEFT JOIN (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE len(reasons) = 0) AS accepted_count,
           sum(CASE WHEN len(reasons) = 0 THEN qty * p_cost END) AS revenue
    FROM flagged GROUP BY file_name
) a ON a.file_name = m.path
""")

PARSE_SALE_DATES = _q("SELECT file_name, line_no, date_text, p_date AS txn_date FROM parsed")

PARSE_HIRE_DATES = _q("""
SELECT hire_date_text,
       CASE WHEN regexp_full_match(hire_date_text,
                '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}')
            THEN try_strptime(hire_date_text, '%b %d %Y')::DATE END AS hire_date
FROM (SELECT DISTINCT hire_date_text FROM rep_roster)
""")

IMPUTE_UNIT_COST = _q("""
SELECT file_name, line_no, CASE WHEN p_cost_missing THEN CAST(0 AS DECIMAL(12,2)) ELSE p_cost END AS unit_cost
FROM parsed
""")

RAW_PRODUCT_PRICES = _q("""
SELECT prod AS product_name, CASE WHEN p_cost_missing THEN CAST(0 AS DECIMAL(12,2)) ELSE p_cost END AS unit_cost,
       count(*) AS line_count
FROM parsed
WHERE prod IS NOT NULL AND (p_cost_missing OR regexp_full_match(unitcost, '[0-9]+(\\.[0-9]{1,2})?'))
GROUP BY ALL
""")

LINE_TOTALS = _q("SELECT file_name, line_no, quantity, unit_cost, line_total AS total_cost FROM accepted")

FORMAT_DATES = _q("""
SELECT file_name, sale_id, strftime(txn_date, '%Y-%m-%d') AS iso_text, strftime(txn_date, '%m-%d-%Y') AS month_first_text
FROM sales
""")

SALE_CALENDAR_KEYS = _q("""
SELECT file_name, sale_id, year, CAST(month(txn_date) AS INTEGER) AS month, 'Q' || quarter(txn_date) AS quarter
FROM sales
""")

REP_FULL_NAMES = _q("SELECT rep_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS rep_name FROM reps")

DIM_PRODUCTS = _q("SELECT product_id, product_name, unit_cost FROM products")

DIM_COUNTRIES = _q("SELECT country_id, country_name FROM countries")

DIM_CUSTOMERS = _q("SELECT customer_id, customer_name, country_id FROM customers")

DIM_REPS = _q("SELECT rep_id, first_name, last_name, region, phone, commission_rate, hire_date FROM reps")

COUNTRY_DIMENSION = _q("SELECT country_id, country_name, region FROM country_dim")

LOOKUP_PRODUCT_IDS = _q("""
SELECT a.file_name, a.line_no, coalesce(p.n, 0) AS match_count, CASE WHEN p.n = 1 THEN p.id END AS product_id
FROM accepted a LEFT JOIN (SELECT product_name, count(*) AS n, min(product_id) AS id FROM products GROUP BY ALL) p
  ON p.product_name = a.product_name
""")

LOOKUP_CUSTOMER_IDS = _q("""
SELECT a.file_name, a.line_no, c.customer_id, c.country_id
FROM accepted a LEFT JOIN customers c ON c.customer_name = a.customer_name
""")

CUSTOMER_FIRST_SEEN = _q("""
SELECT customer_name, arg_min(file_rank, ord) AS first_file_rank,
       arg_min(line_no, ord) AS first_line_no, arg_min(country, ord) AS first_country, count(*) AS line_count
FROM accepted GROUP BY customer_name
""")

NORMALIZE_SALES = _q("SELECT * FROM sales")

SALES_STAR_ROWS = _q("""
SELECT s.file_name, s.sale_id, s.txn_date, s.year, s.quantity, s.total_cost, s.rep_id,
       p.product_name, p.unit_cost, c.customer_name, d.country_name, d.region
FROM sales s JOIN products p USING (product_id) JOIN customers c USING (customer_id)
JOIN country_dim d ON d.country_id = c.country_id
""")

PRODUCT_FACTS = _q("SELECT * FROM product_facts")

REP_FACTS = _q("SELECT * FROM rep_facts")

TOP_PRODUCTS = _q("""
SELECT product_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units
FROM product_facts GROUP BY product_name ORDER BY total_revenue DESC, product_name LIMIT 5
""")

QUARTERLY_PRODUCT_REVENUE = _q("""
SELECT product_name,
       CASE WHEN month BETWEEN 1 AND 3 THEN 'Q1' WHEN month BETWEEN 4 AND 6 THEN 'Q2'
            WHEN month BETWEEN 7 AND 9 THEN 'Q3' WHEN month BETWEEN 10 AND 12 THEN 'Q4' END AS quarter,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM product_facts WHERE year = (SELECT max(year) FROM product_facts) AND month IS NOT NULL
GROUP BY ALL ORDER BY product_name, quarter
""")

PRODUCT_COUNTRY_REVENUE = _q("""
SELECT product_name, country_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM labelled_facts
WHERE year IN ((SELECT min(year) FROM product_facts), (SELECT max(year) FROM product_facts))
GROUP BY ALL ORDER BY product_name, total_revenue DESC, country_name
""")

PRODUCT_COUNTRY_REVENUE_RECENT = _q("""
SELECT product_name, country_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM labelled_facts
WHERE year IN (SELECT DISTINCT year FROM product_facts ORDER BY year DESC LIMIT 2)
GROUP BY ALL ORDER BY product_name, total_revenue DESC, country_name
""")

YEAR_RANGE = _q("SELECT min(year) AS start_year, max(year) AS end_year FROM product_facts")

LATEST_YEAR = _q("SELECT max(year) AS most_recent_year FROM product_facts")

SALE_YEARS = _q("SELECT year, count(*) AS sale_count FROM sales GROUP BY year")

PRODUCT_YEAR_REVENUE = _q("""
SELECT product_name, year, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units
FROM product_facts GROUP BY ALL
""")

PRODUCT_REVENUE_GROWTH = _q("""
, yearly AS (
    SELECT product_name, year, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM product_facts GROUP BY ALL
)
SELECT y.product_name, y.year, y.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue IS NOT NULL AND p.total_revenue <> 0
            THEN CAST(y.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.product_name = y.product_name AND p.year = y.year - 1
""")

REGION_YEAR_REVENUE = _q("""
SELECT region, year, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units, count(DISTINCT country_id) AS country_count
FROM labelled_facts GROUP BY ALL
""")

COUNTRY_QUARTER_REVENUE = _q("""
SELECT country_name, year,
       CASE WHEN month BETWEEN 1 AND 3 THEN 'Q1' WHEN month BETWEEN 4 AND 6 THEN 'Q2'
            WHEN month BETWEEN 7 AND 9 THEN 'Q3' WHEN month BETWEEN 10 AND 12 THEN 'Q4' END AS quarter,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units
FROM labelled_facts GROUP BY ALL
""")

TERRITORY_QUARTER_REVENUE = _q("""
SELECT r.region AS territory, f.year, f.quarter, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT f.rep_id) AS rep_count
FROM rep_facts f JOIN reps r USING (rep_id) GROUP BY ALL
""")

YEARLY_REVENUE = _q("""
SELECT year, count(*) AS sale_count, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units, count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY year
""")

MONTHLY_REVENUE = _q("""
SELECT year, CAST(month(txn_date) AS INTEGER) AS month, count(*) AS sale_count,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units
FROM sales GROUP BY ALL
""")

CUSTOMER_REVENUE = _q("""
SELECT s.customer_id, c.customer_name, d.country_name, count(*) AS sale_count,
       CAST(sum(s.total_cost) AS DECIMAL(18,2)) AS total_revenue, min(s.txn_date) AS first_sale,
       max(s.txn_date) AS last_sale
FROM sales s JOIN customers c USING (customer_id) LEFT JOIN countries d ON d.country_id = c.country_id
GROUP BY ALL
""")

TOP_PRODUCTS_PER_YEAR = _q("""
SELECT year, rank, product_name, total_revenue FROM (
    SELECT year, product_name, total_revenue,
           CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, product_name) AS INTEGER) AS rank
    FROM (SELECT year, product_name, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
          FROM product_facts GROUP BY ALL)
) WHERE rank <= 3
""")

TOP_REPS_PER_YEAR = _q("""
SELECT year, rank, rep_id, rep_name, total_revenue FROM (
    SELECT year, rep_id, rep_name, total_revenue,
           CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, rep_id) AS INTEGER) AS rank
    FROM (SELECT year, rep_id, any_value(rep_name) AS rep_name,
                 CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue FROM rep_facts GROUP BY year, rep_id)
) WHERE rank <= 5
""")

REPS_WITHOUT_SALES = _q("""
SELECT rep_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS rep_name, region
FROM reps WHERE rep_id NOT IN (SELECT rep_id FROM sales WHERE rep_id IS NOT NULL)
""")

LATE_ARRIVING_SALES = _q("""
SELECT CAST(year(a.txn_date) AS INTEGER) AS year, CAST(month(a.txn_date) AS INTEGER) AS month,
       count(*) AS late_count, CAST(sum(a.line_total) AS DECIMAL(18,2)) AS late_revenue,
       CAST(max(CAST(timezone('UTC', f.landed_at) AS DATE) - a.txn_date) AS INTEGER) AS max_delay_days
FROM accepted a JOIN files f ON f.path = a.file_name
WHERE CAST(timezone('UTC', f.landed_at) AS DATE) - a.txn_date > 60
GROUP BY ALL
""")

REJECTED_LINES_BY_FILE_AND_RULE = _q("""
SELECT file_name, rule, count(*) AS line_count
FROM (SELECT file_name, unnest(reasons) AS rule FROM flagged) GROUP BY ALL
""")

REP_COMMISSION_BY_QUARTER = _q("""
SELECT f.rep_id, f.rep_name, f.year, f.quarter, f.total_revenue, r.commission_rate,
       CAST(f.total_revenue AS DOUBLE) * r.commission_rate / 100 AS commission
FROM rep_facts f JOIN reps r USING (rep_id)
""")

PRODUCT_PRICE_CHANGES = _q("""
SELECT product_name, unit_cost, min(txn_date) AS first_sale, max(txn_date) AS last_sale FROM accepted GROUP BY ALL
""")

CUSTOMER_RETENTION_BY_YEAR = _q("""
, active AS (
    SELECT DISTINCT s.customer_id, d.country_name, s.year
    FROM sales s JOIN customers c USING (customer_id) JOIN countries d ON d.country_id = c.country_id
),
counted AS (
    SELECT a.country_name, a.year, count(*) AS active_customers, count(b.customer_id) AS returned
    FROM active a LEFT JOIN active b ON b.customer_id = a.customer_id AND b.year = a.year + 1
    GROUP BY a.country_name, a.year
)
SELECT country_name, year, active_customers,
       CASE WHEN year < (SELECT max(year) FROM sales) THEN returned END AS retained_customers,
       CASE WHEN year < (SELECT max(year) FROM sales) THEN returned / active_customers END AS retention_rate
FROM counted
""")

NAME_VARIANTS = _q("""
, spellings AS (
    SELECT column_name, name, min(ord) AS first_ord, count(*) AS line_count,
           CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue,
           upper(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS folded
    FROM (SELECT 'cust' AS column_name, customer_name AS name, ord, line_total FROM accepted
          UNION ALL SELECT 'prod', product_name, ord, line_total FROM accepted
          UNION ALL SELECT 'country', country, ord, line_total FROM accepted)
    GROUP BY column_name, name
)
SELECT s.column_name, s.name, g.first_name, s.line_count, s.revenue
FROM spellings s JOIN (
    SELECT column_name, folded, arg_min(name, first_ord) AS first_name
    FROM spellings GROUP BY column_name, folded HAVING count(*) > 1
) g USING (column_name, folded)
""")

RESTATED_PRODUCT_FACTS = over_base("""
, ends AS (SELECT min(file_rank) AS first_rank, max(file_rank) AS last_rank FROM accepted),
old_lines AS (SELECT * FROM accepted WHERE file_rank <> (SELECT last_rank FROM ends)),
new_lines AS (SELECT * FROM accepted WHERE file_rank <> (SELECT first_rank FROM ends)),
old_homes AS (SELECT customer_name, arg_min(country, ord) AS country_name FROM old_lines GROUP BY customer_name),
new_homes AS (SELECT customer_name, arg_min(country, ord) AS country_name FROM new_lines GROUP BY customer_name),
old_facts AS (
    SELECT product_name, country_name, year(txn_date) AS y, month(txn_date) AS m,
           sum(line_total) AS revenue, sum(quantity) AS units
    FROM old_lines JOIN old_homes USING (customer_name) GROUP BY ALL
),
new_facts AS (
    SELECT product_name, country_name, year(txn_date) AS y, month(txn_date) AS m,
           sum(line_total) AS revenue, sum(quantity) AS units
    FROM new_lines JOIN new_homes USING (customer_name) GROUP BY ALL
)
SELECT product_name, country_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(o.revenue AS DECIMAL(18,2)) AS old_revenue, CAST(o.units AS BIGINT) AS old_units,
       CAST(n.revenue AS DECIMAL(18,2)) AS new_revenue, CAST(n.units AS BIGINT) AS new_units
FROM old_facts o FULL JOIN new_facts n USING (product_name, country_name, y, m)
WHERE o.revenue IS DISTINCT FROM n.revenue OR o.units IS DISTINCT FROM n.units
""")

PRODUCTS_BOUGHT_TOGETHER = over_base("""
, baskets AS (SELECT DISTINCT customer_name, date_trunc('month', txn_date) AS month, product_name FROM accepted),
sizes AS (SELECT product_name, count(*) AS n FROM baskets GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_baskets
    FROM baskets a JOIN baskets b USING (customer_name, month) WHERE a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, pair_baskets, a.n AS baskets_a, b.n AS baskets_b,
       pair_baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_name, month FROM baskets)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_name = product_a JOIN sizes b ON b.product_name = product_b
""")
