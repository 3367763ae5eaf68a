"""The stored warehouse: full refresh, strict loads, pruning and in-place changes."""

import os

import pytest
from pyspark.sql import functions as F

from builders import inputs, line
from compare import diff, spark_rows
from salesmart.plans import store as S
from salesmart.plans.pipeline import Pipeline


def _lines():
    return [line(line_no=i + 1, txn_id=100 + i, date_text=f"{(i % 12) + 1}/1/{2019 + i % 4}",
                 cust=f"C{i % 3}", qty=i + 1, unitcost="1.50") for i in range(24)] + [
        line(line_no=25, date_text="bad")]


def test_full_refresh_writes_nine_tables_and_reruns_identically(spark, scratch):
    data = inputs(spark, _lines())
    first = {r.table_name: r.row_count for r in S.build_warehouse(spark, data, scratch).collect()}
    wh = S.Warehouse(spark, scratch)
    tables_1 = wh.folders()
    second = {r.table_name: r.row_count for r in S.build_warehouse(spark, data, scratch).collect()}
    tables_2 = wh.folders()
    assert first == second and first["rejects"] == 1 and first["sales"] == 24 and len(first) == 9
    assert tables_1 != tables_2  # a rerun publishes a new version
    for name in tables_1:
        a, b = wh.read(name, tables_1[name]), wh.read(name, tables_2[name])
        assert not diff(spark_rows(a), spark_rows(b)), name
    years = sorted(os.path.basename(folder) for folder in tables_2["sales"])
    assert years == ["year=2019", "year=2020", "year=2021", "year=2022"]


def test_strict_load_writes_nothing_visible(spark, scratch):
    with pytest.raises(ValueError, match="break the load rules"):
        S.load_store(spark, inputs(spark, _lines()), scratch, on_error="fail")
    assert S.Warehouse(spark, scratch).folders() == {}


def test_year_read_prunes_partitions(spark, scratch):
    S.load_store(spark, inputs(spark, _lines()), scratch)
    df = S.read_sales_year(spark, scratch, 2021)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2021" in plan
    assert df.count() == 6 and S.read_sales_year(spark, scratch, 1990).count() == 0
    assert S.preview_year(spark, scratch, 2021, 4).count() == 4


def test_append_refuses_stored_keys(spark, scratch):
    p = Pipeline(inputs(spark, _lines() + [line(file_name="f2.csv", line_no=1, date_text="1/1/2024")]))
    root = scratch
    wh = S.Warehouse(spark, scratch)
    wh.commit("000", {"sales": wh.write("000", "sales", p.sales.where(F.col("file_name") == "f1.csv"))})
    new = p.sales.where(F.col("file_name") == "f2.csv")
    assert S.append_sales(spark, root, new).count() == 25
    with pytest.raises(S.KeyConflictError):
        S.append_sales(spark, root, new)
    assert wh.table("sales").count() == 25


def test_merge_updates_deletes_and_keeps_other_files(spark, scratch):
    lines = _lines() + [line(file_name="f2.csv", line_no=1, txn_id=100, date_text="1/1/2019")]
    p = Pipeline(inputs(spark, lines))
    wh = S.Warehouse(spark, scratch)
    wh.commit("000", {"sales": wh.write("000", "sales", p.sales)})
    corrected = p.sales.where((F.col("file_name") == "f1.csv") & (F.col("sale_id") != 100)).withColumn(
        "quantity", F.col("quantity") + 100)
    after = S.merge_sales_file(spark, scratch, "f1.csv", corrected).collect()
    f1 = [r for r in after if r.file_name == "f1.csv"]
    assert len(f1) == 23 and all(r.quantity > 100 for r in f1)
    assert [r.sale_id for r in after if r.file_name == "f2.csv"] == [100]


def test_replace_years_rewrites_only_touched_years(spark, scratch):
    p = Pipeline(inputs(spark, _lines()))
    wh = S.Warehouse(spark, scratch)
    wh.commit("000", {"sales": wh.write("000", "sales", p.sales.where((F.col("year") != 2020) | (F.col("sale_id") % 2 == 0)))})
    before = wh.folders()["sales"]
    late = p.sales.where(F.col("year") == 2020)
    result = {r.year: (r.sale_count, r.replaced) for r in S.replace_sales_years(spark, scratch, late, p.sales).collect()}
    assert result == {2019: (6, False), 2020: (6, True), 2021: (6, False), 2022: (6, False)}
    assert [f for f in before if f not in wh.folders()["sales"]] == [f for f in before if f.endswith("year=2020")]


def test_warehouse_without_accepted_sales_has_all_tables(spark, scratch):
    counts = {r.table_name: r.row_count for r in S.build_warehouse(spark, inputs(spark, [line(date_text="bad")]), scratch).collect()}
    assert len(counts) == 9 and counts["rejects"] == 1 and counts["sales"] == counts["product_facts"] == 0
    assert S.read_sales_year(spark, scratch, 2021).count() == S.preview_year(spark, scratch, 2022).count() == 0


def test_price_with_too_many_digits_stops_the_load(spark, scratch):
    with pytest.raises(Exception, match="too many digits: 12345678901"):
        S.build_warehouse(spark, inputs(spark, [line(unitcost="12345678901")]), scratch)


def test_price_ending_in_a_line_break_is_rejected(spark):
    assert Pipeline(inputs(spark, [line(unitcost="2.50\n")])).rejects.count() == 1


def test_rows_of_one_year_are_written_into_its_folder(spark, scratch):
    wh = S.load_store(spark, inputs(spark, _lines()), f"{scratch}/wh")
    year = wh.table("sales").agg(F.min("year")).first()[0]
    rows = wh.table("sales").where(F.col("year") == year)
    folders = wh.write("again", "sales", rows, year=year)
    assert folders == [f"sales/run=again/year={year}"]
    assert not diff(spark_rows(wh.read("sales", folders)), spark_rows(rows))


def test_validated_lines_are_kept_compressed_during_a_load(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(S, "remove_own_folder", lambda _, path: kept.extend(os.listdir(path)))
    S.load_store(spark, inputs(spark, [line()]), f"{scratch}/wh")
    parts = [name for name in kept if name.startswith("part-")]
    assert parts and all(name.endswith(".zstd.parquet") for name in parts)


def test_yearly_tables_are_written_without_sorting_the_rows(spark, scratch):
    sales = Pipeline(inputs(spark, _lines())).sales
    wh = S.Warehouse(spark, scratch)
    folders = wh.write("001", "sales", sales)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan.replace("SortMergeJoin", "")
    assert not diff(spark_rows(wh.read("sales", folders)), spark_rows(sales))


def test_more_years_than_open_files_are_all_written(spark, scratch):
    lines = [line(line_no=i + 1, date_text=f"1/1/{1950 + i}") for i in range(40)]
    sales = Pipeline(inputs(spark, lines)).sales.coalesce(1)
    wh = S.Warehouse(spark, scratch)
    folders = wh.write("001", "sales", sales)
    assert len(folders) == 40 and not diff(spark_rows(wh.read("sales", folders)), spark_rows(sales))
