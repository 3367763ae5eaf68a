"""Load rules and the warehouse's decisions, on small invented rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import inputs, line, rep
from salesmart.operators import dimensions as D
from salesmart.operators import facts as FT
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.plans.pipeline import Pipeline


def _rejects(spark, lines):
    p = Pipeline(inputs(spark, lines))
    return {(r.file_name, r.line_no): list(r.reasons) for r in p.rejects.collect()}, p


def test_every_rule_is_named_in_order(spark):
    lines = [
        line(line_no=1),
        line(line_no=2, date_text="2/30/2021", qty=None),
        line(line_no=3, unitcost="NA", cust=None),
        line(line_no=4, unitcost="1.095", prod=None, country=None, rep_id=None),
        line(line_no=5, txn_id=1001),  # repeats line 1's transaction number
        line(line_no=6, unitcost=""),
        line(line_no=7, date_text=None, unitcost=None),
        line(file_name="f2.csv", line_no=1, txn_id=1001),  # same number, other file: allowed
    ]
    rejects, p = _rejects(spark, lines)
    assert rejects == {
        ("f1.csv", 2): ["bad_date", "missing_qty"],
        ("f1.csv", 3): ["missing_cost", "missing_customer"],
        ("f1.csv", 4): ["bad_cost", "missing_product", "missing_country", "missing_rep"],
        ("f1.csv", 5): ["duplicate_key"],
        ("f1.csv", 6): ["missing_cost"],
        ("f1.csv", 7): ["bad_date", "missing_cost"],
    }
    assert p.accepted.count() + p.rejects.count() == p.listed.count() == len(lines)


def test_unlisted_files_are_not_loaded(spark):
    data = inputs(spark, [line(), line(file_name="stray.csv")], files=[(1, "f1.csv", None)])
    assert Pipeline(data).listed.count() == 1


def test_customer_keeps_first_country_and_all_revenue(spark):
    lines = [
        line(file_name="b.csv", line_no=1, cust="Acme", country="Kenya", qty=1, unitcost="10"),
        line(file_name="a.csv", line_no=1, cust="Acme", country="Ghana", qty=2, unitcost="10"),
        line(file_name="a.csv", line_no=2, cust="Zed", country="Ghana", qty=3, unitcost="10"),
    ]
    files = [(1, "b.csv", None), (2, "a.csv", None)]  # load order is not path order
    p = Pipeline(inputs(spark, lines, files=files))
    countries = {r.country_name: r.country_id for r in p.countries.collect()}
    assert countries == {"Kenya": 1, "Ghana": 2}
    customers = {r.customer_name: (r.customer_id, r.country_id) for r in p.customers.collect()}
    assert customers == {"Zed": (1, 2), "Acme": (2, 1)}  # ordered by country name, then first line
    facts = {r.country_id: r.total_revenue for r in p.product_facts.collect()}
    assert facts == {1: Decimal("30.00"), 2: Decimal("30.00")}
    conflicts = Q.customer_country_conflicts(p.accepted).collect()
    assert [(r.customer_name, r.kept_country, r.country_count) for r in conflicts] == [("Acme", "Kenya", 2)]


def test_two_prices_give_two_products_and_break_name_lookup(spark):
    lines = [line(line_no=1, unitcost="2.5"), line(line_no=2, unitcost="2.50"), line(line_no=3, unitcost="3")]
    p = Pipeline(inputs(spark, lines))
    assert sorted((r.product_id, r.unit_cost) for r in p.products.collect()) == [
        (1, Decimal("2.50")), (2, Decimal("3.00"))]
    assert p.sales.count() == 3
    matches = FT.product_name_matches(p.accepted, p.products).collect()
    assert {(r.match_count, r.product_id) for r in matches} == {(2, None)}
    with pytest.raises(FT.AmbiguousProductError):
        Pipeline(inputs(spark, lines), match_price=False).sales.collect()


def test_unknown_rep_counts_in_product_facts_only(spark):
    lines = [line(line_no=1, rep_id=7, qty=1, unitcost="5"), line(line_no=2, rep_id=99, qty=1, unitcost="7")]
    p = Pipeline(inputs(spark, lines, reps=[rep(7), rep(8, first="Idle")]))
    assert sum(r.total_revenue for r in p.product_facts.collect()) == Decimal("12.00")
    assert [(r.rep_id, r.total_revenue) for r in p.rep_facts.collect()] == [(7, Decimal("5.00"))]
    assert [(r.rep_id, r.revenue) for r in p.unknown_reps.collect()] == [(99, Decimal("7.00"))]
    assert [r.rep_id for r in R.reps_without_sales(p.reps, p.sales).collect()] == [8]


def test_conflicting_roster_lines_drop_the_rep(spark):
    roster = [rep(7), rep(7), rep(8), rep(8, territory="APAC"), rep(9, last=None, hired="Feb 30 2019")]
    p = Pipeline(inputs(spark, [line()], reps=roster))
    reps = {r.rep_id: r for r in p.reps.collect()}
    assert sorted(reps) == [7, 9]
    assert reps[9].hire_date is None and reps[9].last_name is None
    keys = {r.rep_id: (r.line_count, r.conflicting) for r in Q.rep_key_violations(p.inputs.rep_roster).collect()}
    assert keys == {7: (2, False), 8: (2, True)}


def test_region_is_null_without_mapping(spark):
    lines = [line(line_no=1, country="Kenya"), line(line_no=2, country="Atlantis", cust="B")]
    p = Pipeline(inputs(spark, lines, regions=[("Kenya", "Africa"), ("Peru", "Latin America")]))
    assert {r.country_name: r.region for r in p.country_dim.collect()} == {"Kenya": "Africa", "Atlantis": None}


def _facts_for_years(spark, years):
    lines = [line(line_no=i + 1, date_text=f"2/29/{y}" if y % 4 == 0 else f"12/31/{y}", qty=1, unitcost=str(y))
             for i, y in enumerate(years)]
    p = Pipeline(inputs(spark, lines))
    return p


def test_first_last_and_recent_years_differ(spark):
    p = _facts_for_years(spark, [2019, 2020, 2022, 2024])
    first_last = R.product_country_revenue(p.product_facts, p.country_dim).collect()
    recent = R.product_country_revenue_recent(p.product_facts, p.country_dim, 2).collect()
    assert [r.total_revenue for r in first_last] == [Decimal("2019.00") + Decimal("2024.00")]
    assert [r.total_revenue for r in recent] == [Decimal("2022.00") + Decimal("2024.00")]
    assert sorted(r.year for r in R.sale_years(p.sales).collect()) == [2019, 2020, 2022, 2024]
    months = {(r.year, r.month) for r in p.product_facts.collect()}
    assert (2020, 2) in months and (2024, 2) in months


def test_single_year_counts_once(spark):
    p = _facts_for_years(spark, [2021])
    assert [r.total_revenue for r in R.product_country_revenue(p.product_facts, p.country_dim).collect()] == [
        Decimal("2021.00")]


def test_top_k_breaks_ties_by_name(spark):
    names = ["Bb", "Aa", "Cc", "Dd", "Ee", "Ab"]
    lines = [line(line_no=i + 1, prod=n, qty=1, unitcost="10") for i, n in enumerate(names)]
    p = Pipeline(inputs(spark, lines))
    assert [r.product_name for r in R.top_products(p.product_facts, 5).collect()] == ["Aa", "Ab", "Bb", "Cc", "Dd"]
    per_year = R.top_products_per_year(p.product_facts, 3).collect()
    assert [(r.rank, r.product_name) for r in per_year] == [(1, "Aa"), (2, "Ab"), (3, "Bb")]


def test_names_are_compared_exactly(spark):
    names = ["O'Brien & Co", "o'brien & co", "O'Brien & Co ", 'The "Best", Ltd', "Łódź Apteka"]
    lines = [line(line_no=i + 1, cust=n) for i, n in enumerate(names)]
    p = Pipeline(inputs(spark, lines))
    assert sorted(r.customer_name for r in p.customers.collect()) == sorted(names)


def test_empty_input_keeps_schemas(spark):
    p = Pipeline(inputs(spark, []))
    assert p.sales.count() == 0 and p.product_facts.count() == 0
    assert p.sales.columns == FT.SALES_COLUMNS
    assert [tuple(r) for r in R.year_range(p.product_facts).collect()] == [(None, None)]
    assert [tuple(r) for r in R.latest_year(p.product_facts).collect()] == [(None,)]
    assert R.quarterly_product_revenue(p.product_facts).count() == 0


def test_export_fit_counts_large_money_and_long_names(spark):
    long_name = "P" * 256
    lines = [line(line_no=1, prod=long_name, qty=5_000_000, unitcost="25"), line(line_no=2, qty=1, unitcost="1")]
    p = Pipeline(inputs(spark, lines))
    fit = {(r.table_name, r.column_name): r.violation_count
           for r in Q.export_fit_violations(p.product_facts, p.rep_facts).collect()}
    assert fit[("product_facts", "total_revenue")] == 1
    assert fit[("product_facts", "product_name")] == 1
    assert fit[("rep_facts", "total_revenue")] == 1
    assert fit[("rep_facts", "rep_name")] == 0


def test_reconciliation_balances(spark):
    lines = [line(line_no=i + 1, qty=i + 1, unitcost="1.25", rep_id=7 if i % 2 else 42) for i in range(10)]
    p = Pipeline(inputs(spark, lines))
    r = R.revenue_reconciliation(p.accepted, p.sales, p.product_facts, p.rep_facts, p.unknown_reps).first()
    assert r.line_revenue == r.sales_revenue == r.product_fact_revenue == r.rep_fact_revenue + r.unknown_rep_revenue
    assert r.line_units == r.product_fact_units == 55


def test_sale_key_report(spark):
    lines = [line(line_no=1, txn_id=5), line(line_no=2, txn_id=5), line(line_no=3, txn_id=6),
             line(line_no=4, txn_id=6, qty=None)]
    got = {r.txn_id: (r.line_count, r.first_line_no, r.identical)
           for r in Q.sale_key_violations(Pipeline(inputs(spark, lines)).listed).collect()}
    assert got == {5: (2, 1, True), 6: (2, 3, False)}


def test_duplicate_keys_are_exact_when_one_key_is_hot(spark):
    # Made-up lines: one transaction number reused on half of a file's lines, a few
    # re-sent pairs in two files, and otherwise unique numbers.
    lines = []
    for n in range(1, 3001):
        txn = 1 if n % 2 == 0 else (n // 7 if n % 5 == 0 else 100_000 + n)
        lines.append(line(file_name="f1.csv", line_no=n, txn_id=txn))
    lines += [line(file_name="f2.csv", line_no=n, txn_id=n // 2) for n in range(1, 41)]
    first = {}
    for r in lines:
        first.setdefault((r[0], r[2]), r[1])
        first[(r[0], r[2])] = min(first[(r[0], r[2])], r[1])
    expected = {(r[0], r[1]) for r in lines if r[1] > first[(r[0], r[2])]}
    flagged = Q.flag_lines(Pipeline(inputs(spark, lines)).listed)
    got = {(r.file_name, r.line_no) for r in flagged.where(F.array_contains("reasons", "duplicate_key")).collect()}
    assert got == expected
    assert flagged.count() == len(lines)


def test_lines_are_flagged_without_shuffling_them(spark):
    lines = [line(line_no=i, txn_id=1000 + i % 5) for i in range(1, 8)]
    listed = Q.listed_lines(*(getattr(inputs(spark, lines), t) for t in ("txn_rows", "file_manifest")))
    few, many = Q.first_line_of_key(listed), Q.first_line_of_key(listed, most_sent=0)
    assert "BroadcastHashJoin [file_name" in few._jdf.queryExecution().executedPlan().toString()
    found = [sorted((r.line_no, r._first_line) for r in df.where("_first_line IS NOT NULL").collect()) for df in (few, many)]
    assert found[0] == found[1] == [(1, 1), (2, 2), (6, 1), (7, 2)]


def test_first_lines_do_not_grow_with_files(spark):
    p = Pipeline(inputs(spark, [line(file_name=f"f{i}.csv") for i in range(5)]))
    assert [tuple(r) for r in p.first_lines.select("customer_name", "country", "file_rank", "line_no").collect()] == [
        ("Acme Pharmacy", "Kenya", 1, 1)]


def test_only_lines_of_repeated_keys_are_compared_by_key(spark):
    lines = [line(line_no=n, txn_id=7 if n in (3, 5) else n) for n in range(1, 50) if n != 7]
    listed = Pipeline(inputs(spark, lines)).listed
    for most_sent in (10, 0):  # sent to the lines, and shuffled together with them
        assert {r.line_no for r in Q.possible_repeats(listed, most_sent).collect()} == {3, 5}
        assert {(r.line_no, r._first_line) for r in Q.first_line_of_key(listed, most_sent).collect() if r._first_line} == {(3, 3), (5, 3)}


def test_first_lines_are_found_without_sorting_all_lines(spark):
    lines = [line(line_no=n, cust="Acme", country="Kenya" if n % 2 else "Ghana") for n in (4, 3, 2)]
    firsts = D.first_lines_by_country(Pipeline(inputs(spark, lines)).accepted)
    assert {tuple(r) for r in firsts.collect()} == {("Acme", "Kenya", 1, 3), ("Acme", "Ghana", 1, 2)}
    assert "SortAggregate" not in firsts._jdf.queryExecution().executedPlan().toString()
