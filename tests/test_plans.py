"""Physical plan properties the warehouse relies on at scale."""

from builders import inputs, line
from salesmart.operators import reports as R
from salesmart.plans import batch
from salesmart.plans.pipeline import Pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_is_a_top_k_not_a_full_sort(spark):
    p = Pipeline(inputs(spark, [line(line_no=i + 1, prod=f"P{i}") for i in range(20)]))
    assert "TakeOrderedAndProject" in _plan(R.top_products(p.product_facts, 5))


def test_no_python_udfs_and_pruned_scans(spark, small_dir):
    df = batch.product_facts(spark, small_dir)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(batch.check_required_values(spark, small_dir))
    assert "ReadSchema: struct<file_name:string,txn_id:bigint,date_text:string" in scan


def test_rules_pass_reads_only_needed_columns(spark, small_dir):
    plan = _plan(batch.validate_sale_dates(spark, small_dir))
    read_schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert any("date_text" in s and "cust" not in s for s in read_schemas)


def test_report_positions_follow_each_section_order(spark, small_dir):
    rows = batch.analytics_report(spark, small_dir).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    assert [len(sections["year_range"])] == [1]
    orders = {
        "top_products": lambda r: (-r.total_revenue, r.product_name),
        "quarterly_revenue": lambda r: (r.product_name, r.quarter),
        "product_country_revenue": lambda r: (r.product_name, -r.total_revenue, r.country_name or ""),
    }
    for name, key in orders.items():
        by_position = sorted(sections[name], key=lambda r: r.position)
        assert [r.position for r in by_position] == list(range(1, len(by_position) + 1))
        assert by_position == sorted(sections[name], key=key)
