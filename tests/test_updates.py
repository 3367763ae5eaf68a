"""After every change the stored warehouse says what a full refresh over the same lines says."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import inputs, line, rep
from compare import normalized_rows
from salesmart.plans import store as S
from salesmart.plans import updates as U
from salesmart.plans.pipeline import Pipeline

FILES = [(i + 1, f"f{i + 1}.csv", dt.datetime(2024, 1, 1 + i)) for i in range(4)]


def _lines():
    """Made-up sales in which customers, products and countries first appear in different files."""
    f1 = [
        line("f1.csv", 1, cust="Alpha", country="Kenya", prod="P1", date_text="1/5/2020"),
        line("f1.csv", 2, cust="Beta", country="Chad", prod="P2", date_text="2/5/2021", unitcost="3"),
        line("f1.csv", 3, cust="Gone", country="Peru", prod="P3", date_text="3/5/2021", rep_id=99),
        line("f1.csv", 4, cust="Alpha", country="Kenya", prod="P1", date_text="13/5/2021"),
    ]
    f2 = [
        line("f2.csv", 1, cust="Alpha", country="Togo", prod="P1", date_text="1/9/2020", qty=3),
        line("f2.csv", 2, cust="Beta", country="Chad", prod="P2", date_text="7/9/2022", unitcost="4.25", rep_id=8),
        line("f2.csv", 3, cust="Delta", country="Togo", prod="P1", date_text="7/9/2022", qty=None),
        line("f2.csv", 4, 1002, cust="Delta", country="Togo", prod="P4", date_text="7/9/2022", qty=None),
    ]
    f3 = [
        line("f3.csv", 1, cust="Beta", country="Oman", prod="P5", date_text="2/6/2021", qty=7),
        line("f3.csv", 2, cust="New", country="Oman", prod="P2", date_text="2/6/2019", unitcost="3.00"),
        line("f3.csv", 3, cust=None, country="Oman", prod="P2", date_text="2/6/2019"),
    ]
    return f1 + f2 + f3


@pytest.fixture(scope="module")
def data(spark):
    return inputs(spark, _lines(), reps=[rep(7), rep(8, "Bo", None)], files=FILES, regions=[("Kenya", "Africa"), ("Oman", "Asia")])


def _only(data, *names):
    return replace(data, file_manifest=data.file_manifest.where(F.col("path").isin(*names)))


def _says(spark, root):
    """Every table with names in place of ids."""
    wh = S.Warehouse(spark, root)
    tables = {name: [r.asDict() for r in wh.table(name).collect()] for name in S.LOAD_TABLES + S.FACT_TABLES + ["loaded_files"]}
    names = {}
    for name, key, label in (("countries", "country_id", ("country_name",)), ("products", "product_id", ("product_name", "unit_cost")),
                             ("customers", "customer_id", ("customer_name",))):
        names[key] = {r[key]: tuple(r[c] for c in label) for r in tables[name]}
        assert len(names[key]) == len(tables[name]), name
    return {
        name: normalized_rows([[names[c][v] if c in names else v for c, v in sorted(r.items())] for r in rows])
        for name, rows in tables.items()
    }


def _refreshed(spark, data, root):
    S.load_store(spark, data, root, with_facts=True)
    return _says(spark, root)


@pytest.fixture(scope="module")
def full(spark, data, tmp_path_factory):
    return _refreshed(spark, data, str(tmp_path_factory.mktemp("warehouse")))


@pytest.mark.parametrize("name", ["f1.csv", "f3.csv"])
def test_a_file_comes_and_goes(spark, scratch, data, full, name):
    without = _refreshed(spark, _only(data, *[n for _, n, _ in FILES if n != name]), scratch)
    ids = {r.customer_name: r.customer_id for r in S.Warehouse(spark, scratch).table("customers").collect()}
    U.load_files(spark, scratch, _only(data, name))
    assert _says(spark, scratch) == full
    now = {r.customer_name: r.customer_id for r in S.Warehouse(spark, scratch).table("customers").collect()}
    assert ids.items() <= now.items()
    with pytest.raises(U.FileLoadedError):
        U.load_files(spark, scratch, _only(data, name))
    assert _says(spark, scratch) == full
    U.withdraw_file(spark, scratch, name)
    assert _says(spark, scratch) == without
    with pytest.raises(U.FileNotLoadedError):
        U.withdraw_file(spark, scratch, name)


def test_withdrawing_the_only_file_leaves_empty_tables(spark, scratch, data):
    S.load_store(spark, _only(data, "f1.csv"), scratch, with_facts=True)
    U.withdraw_file(spark, scratch, "f1.csv")
    assert [name for name, rows in _says(spark, scratch).items() if rows] == ["reps"]


def test_corrected_lines_load_once(spark, scratch, data):
    S.load_store(spark, data, scratch, with_facts=True)
    lines = data.txn_rows.withColumn("qty", F.coalesce("qty", F.lit(5))).withColumn("date_text", F.regexp_replace("date_text", "^13/", "3/"))
    U.replay_rejects(spark, scratch, lines.where("cust = 'Delta' OR line_no = 4 OR cust IS NULL"), data.country_regions)
    after = _says(spark, scratch)
    assert after == _refreshed(spark, replace(data, txn_rows=lines), f"{scratch}/full")
    assert {tuple(r.reasons) for r in S.Warehouse(spark, scratch).table("rejects").collect()} == {("missing_customer",), ("duplicate_key",)}
    U.replay_rejects(spark, scratch, lines, data.country_regions)
    assert _says(spark, scratch) == after


def test_a_change_stopped_midway_shows_nothing(spark, scratch, data, monkeypatch):
    before = _refreshed(spark, _only(data, "f1.csv"), scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(S.Warehouse, "commit", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        U.load_files(spark, scratch, _only(data, "f3.csv"))
    assert _says(spark, scratch) == before


def test_overlapping_runs_do_not_undo_each_other(spark, scratch, data):
    S.build_warehouse(spark, _only(data, "f1.csv"), scratch)
    slow, early = S.Warehouse(spark, scratch), S.Warehouse(spark, scratch)
    slow_run, early_run = slow.begin(), early.begin()
    folders = slow.folders()
    U.load_files(spark, scratch, _only(data, "f2.csv"))
    after = _says(spark, scratch)
    with pytest.raises(S.OverlappingRunError, match="start this run again"):
        slow.commit(slow_run, {"sales": folders["sales"]})
    early.begin()
    with pytest.raises(S.OverlappingRunError):  # a commit older than the newest would never be read
        early.commit(early_run, {"sales": folders["sales"]})
    assert _says(spark, scratch) == after
    early.commit(early.begin(), {"sales": early.folders()["sales"]})
    assert _says(spark, scratch) == after


def test_small_files_are_joined_once(spark, scratch, data):
    wh = S.Warehouse(spark, scratch)
    sales = Pipeline(data).sales
    parts = [wh.write(f"00{i}", "sales", sales.where(F.col("file_name") == f"f{i}.csv")) for i in (1, 2, 3)]
    wh.commit("000", {"sales": sum(parts, [])})
    before, rows = wh.folders()["sales"], normalized_rows(wh.table("sales").collect())
    years = {r.year: r for r in U.compact_sales(spark, scratch).collect()}
    assert {y: (r.sale_count, r.data_files) for y, r in years.items()} == {2019: (1, 1), 2020: (2, 1), 2021: (3, 1), 2022: (1, 1)}
    after = wh.folders()["sales"]
    assert normalized_rows(wh.table("sales").collect()) == rows
    assert [f for f in before if f.endswith("2019") or f.endswith("2022")] == [f for f in after if f in before]
    U.compact_sales(spark, scratch)
    assert wh.folders()["sales"] == after
