"""Every batch job agrees with its independent SQL formulation over the smallest tables."""

import pytest

from compare import diff, duck_rows, duckdb_over, spark_rows
from salesmart.plans import batch, batch_sql, store, store_sql

BATCH_NAMES = sorted(n.lower() for n in dir(batch_sql) if n.isupper() and not n.startswith("_"))
STORE_JOBS = {
    "build_warehouse": store.build_warehouse_job,
    "load_normalized_store": store.load_normalized_store_job,
    "build_fact_tables": store.build_fact_tables_job,
    "merge_name_variants": store.merge_name_variants_job,
    "sales_year_partition": store.sales_year_partition_job,
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_over(small_dir)


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_batch_job_matches_sql(spark, small_dir, con, name):
    got = spark_rows(getattr(batch, name)(spark, small_dir))
    assert not diff(got, duck_rows(con, getattr(batch_sql, name.upper())))


@pytest.mark.parametrize("name", sorted(STORE_JOBS))
def test_store_job_matches_sql(spark, small_dir, con, name):
    got = spark_rows(STORE_JOBS[name](spark, small_dir))
    assert not diff(got, duck_rows(con, getattr(store_sql, name.upper())))


def test_report_orders(spark, small_dir):
    rows = batch.product_country_revenue(spark, small_dir).collect()
    keys = [(r.product_name, -r.total_revenue) for r in rows]
    assert keys == sorted(keys)
    q = [(r.product_name, r.quarter) for r in batch.quarterly_product_revenue(spark, small_dir).collect()]
    assert q == sorted(q)
