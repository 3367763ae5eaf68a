"""Reports on small invented lines, against rows worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import inputs, line, rep
from salesmart.operators import approx as A
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def shop(spark):
    """Five sales by two customers and two reps in two files, and one line that breaks two rules."""
    lines = [
        line("f1.csv", 1, date_text="1/5/2020", cust="Acme", qty=1, unitcost="10", rep_id=7),
        line("f1.csv", 2, date_text="2/5/2020", cust="ACME ", qty=2, unitcost="10", rep_id=7),
        line("f1.csv", 3, date_text="1/9/2021", cust="Acme", country="Ghana", qty=3, unitcost="10", rep_id=8),
        line("f2.csv", 1, date_text="5/9/2021", cust="Acme", qty=1, unitcost="20", rep_id=7),
        line("f2.csv", 2, date_text="12/1/2019", cust="Acme", qty=1, unitcost="20", rep_id=8),
        line("f2.csv", 3, date_text="13/1/2021", qty=None),
    ]
    return Pipeline(inputs(spark, lines, reps=[rep(7, rate=2.5), rep(8, first="Bo", rate=None)]))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_counts_each_customer_in_its_first_country(shop):
    assert rows(R.customer_retention(shop.accepted)) == [
        ("Kenya", 2019, 1, 1, 1.0), ("Kenya", 2020, 2, 1, 0.5), ("Kenya", 2021, 1, None, None)]


def test_commission_is_a_percentage_and_null_without_a_rate(shop):
    got = {(r.rep_id, r.year, r.quarter): r.commission for r in R.rep_commissions(shop.rep_facts, shop.reps).collect()}
    assert got == {(7, 2020, "Q1"): 0.75, (7, 2021, "Q2"): 0.5, (8, 2021, "Q1"): None, (8, 2019, "Q4"): None}


def test_late_lines_move_a_price_back(shop):
    assert rows(R.product_price_changes(shop.accepted)) == [
        ("Zolparin", Decimal("10.00"), date(2020, 1, 5), date(2021, 1, 9)),
        ("Zolparin", Decimal("20.00"), date(2019, 12, 1), date(2021, 5, 9))]


def test_a_rejected_line_counts_under_each_of_its_rules(shop):
    assert rows(Q.rejects_by_rule(shop.rejects)) == [("f2.csv", "bad_date", 1), ("f2.csv", "missing_qty", 1)]


def test_names_that_differ_in_case_or_spacing(shop):
    assert rows(Q.name_variants(shop.accepted)) == [
        ("cust", "ACME ", "Acme", 1, Decimal("20.00")), ("cust", "Acme", "Acme", 4, Decimal("80.00"))]


def test_yearly_growth_and_best_reps(shop):
    growth = R.product_revenue_growth(R.product_year_revenue(shop.product_totals))
    assert rows(growth.select("year", "total_revenue", "growth")) == [
        (2019, Decimal("20.00"), None), (2020, Decimal("30.00"), 0.5), (2021, Decimal("50.00"), pytest.approx(2 / 3))]
    best = R.top_reps_per_year(shop.rep_facts, 1)
    assert rows(best.select("year", "rep_id", "total_revenue")) == [
        (2019, 8, Decimal("20.00")), (2020, 7, Decimal("30.00")), (2021, 8, Decimal("30.00"))]


def test_audit_counts_lines_and_revenue_of_each_file(shop):
    audit = R.file_load_audit(shop.inputs.file_manifest, shop.flagged)
    assert rows(audit.select("path", "line_count", "accepted_count", "rejected_count", "revenue")) == [
        ("f1.csv", 3, 3, 0, Decimal("60.00")), ("f2.csv", 3, 2, 1, Decimal("40.00"))]


def test_restated_figures_follow_customers_to_another_country(spark):
    lines = [
        line("f1.csv", 1, date_text="1/5/2020", cust="Acme", country="Kenya", qty=1, unitcost="10"),
        line("f2.csv", 1, date_text="2/5/2020", cust="Acme", country="Ghana", qty=2, unitcost="10"),
        line("f2.csv", 2, date_text="2/5/2020", cust="Bolt", country="Ghana", qty=5, unitcost="10"),
        line("f3.csv", 1, date_text="3/5/2020", cust="Bolt", country="Kenya", qty=3, unitcost="10"),
    ]
    rank = F.col("file_rank")
    moved = R.restated_product_facts(Pipeline(inputs(spark, lines)).accepted, rank != 3, rank != 1)
    got = {(r.country_name, r.month): (r.old_revenue, r.old_units, r.new_revenue, r.new_units) for r in moved.collect()}
    ten = Decimal("10.00")
    assert got == {
        ("Kenya", 1): (ten, 1, None, None),
        ("Kenya", 2): (2 * ten, 2, None, None),
        ("Ghana", 2): (5 * ten, 5, 7 * ten, 7),
        ("Ghana", 3): (None, None, 3 * ten, 3),
    }


def test_estimates_stay_within_their_error(spark):
    lines = [line(line_no=n, cust=f"C{n % 700}", qty=n, unitcost="1") for n in range(1, 2101)]
    p = Pipeline(inputs(spark, lines))
    assert A.approx_customers_per_product(p.accepted).first()[1] == pytest.approx(700, rel=0.05)
    assert A.approx_active_customers_by_month(p.accepted).first().approx_customers == pytest.approx(700, rel=0.05)
    amounts = A.approx_sale_amount_quantiles(p.plain_sales).first()
    assert [float(amounts[q]) for q in ("p50", "p90", "p99")] == pytest.approx([1050, 1890, 2079], rel=0.01)
    assert A.heavy_customers(p.accepted, 0.01).count() == 0


def test_resent_files_count_shared_sales_once_per_pair(spark):
    lines = [line("a.csv", 1), line("a.csv", 2), line("a.csv", 3, cust="Solo"), line("b.csv", 1), line("b.csv", 2), line("b.csv", 3),
             line("c.csv", 1, unitcost="2.5"), line("c.csv", 2, qty=11)]
    pairs = R.resent_files(Pipeline(inputs(spark, lines)).accepted)
    assert sorted((r.file_a, r.file_b, r.lines_a, r.lines_b, r.shared_lines, float(r.shared_revenue)) for r in pairs.collect()) == [
        ("a.csv", "b.csv", 3, 3, 2, 50.0), ("a.csv", "c.csv", 3, 2, 1, 25.0), ("b.csv", "c.csv", 3, 2, 1, 25.0)]


def test_resent_files_shuffle_the_lines_once(spark):
    lines = Pipeline(inputs(spark, [line(), line(file_name="f2.csv", txn_id=5)])).accepted
    plan = R.resent_files(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(txn_date") == 1


def test_spellings_merge_under_the_first_one(spark):
    lines = [line("a.csv", 1, cust="ACME  Ltd", country="Chad"), line("a.csv", 2, cust="Acme Ltd ", country="KENYA", prod="zolparin"),
             line("b.csv", 1, cust="Other", country="Kenya")]
    cells = R.monthly_cells(Pipeline(inputs(spark, lines)).accepted)
    spellings = R.replaced_spellings(cells)
    assert sorted(tuple(r) for r in spellings.collect()) == [
        ("country", "Kenya", "KENYA"), ("cust", "Acme Ltd ", "ACME  Ltd"), ("prod", "zolparin", "Zolparin")]
    rows = R.merged_name_revenue(cells, spellings).collect()
    assert sorted((r.product_name, r.country_name, float(r.total_revenue), r.customer_count) for r in rows) == [
        ("Zolparin", "Chad", 50.0, 1), ("Zolparin", "KENYA", 25.0, 1)]


def test_names_merge_without_shuffling_all_sales_first(spark):
    plan = R.monthly_cells(Pipeline(inputs(spark, [line()])).accepted)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_restated_facts_do_not_shuffle_sales_by_customer(spark):
    accepted = Pipeline(inputs(spark, [line(), line(file_name="f2.csv", txn_id=5)])).accepted
    restated = R.restated_product_facts(accepted, F.col("file_rank") != 2, F.col("file_rank") != 1)
    assert "hashpartitioning(customer_name" not in restated._jdf.queryExecution().executedPlan().toString()


def test_yearly_customers_are_counted_without_customer_ids(spark):
    lines = [line(line_no=1, cust="Acme"), line(line_no=2, cust="Acme"), line(line_no=3, cust="Zed")]
    (year,) = R.yearly_revenue(Pipeline(inputs(spark, lines)).plain_sales).collect()
    assert (year.sale_count, year.customer_count) == (3, 2)
